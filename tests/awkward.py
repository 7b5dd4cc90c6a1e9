"""Small synthetic input tables with a high density of edge cases.

They cover nulls, exact boundary values, frequent ties, CSV-unsafe strings, deliberately malformed lines,
timestamps inside a daylight-saving gap, and hot keys that account for a third of all rows.
"""

import random
from datetime import datetime, timedelta

from cardsift.schemas import CARD_PROFILE, PAYMENT_EVENT
from tests.support import HEADER, PROFILE_HEADER, make_file_lines

HOT_CARD_ID = "C200000001"
EDGE_CASE_STRINGS = [
    "",
    " ",
    "POS ",
    "pos",
    "Café",
    "Café",
    "Ａ",
    "\U0001f4b3",
    '"',
    "a\\",
    "#1",
    "null",
]
CSV_UNSAFE_STRINGS = ["a,b", 'say "hi", twice', "two\nlines", "cr\rlf\r\n"]
MALFORMED_VALUES = [
    "N/A",
    "NaN",
    "Infinity",
    "12d",
    "12..5",
    "--3",
    "४५",
    "99999999999999999999",
    "2025-02-30 10:00:00",
]
_DAYS = [
    "2024-12-31",
    "2025-01-01",
    "2025-01-03",
    "2025-03-09",
    "2025-09-30",
    "2025-10-01",
    "2025-11-02",
    "2025-12-31",
]
_TIMES_OF_DAY = [
    "00:00:00",
    "01:30:00",
    "02:30:00",
    "04:59:59",
    "05:00:00",
    "13:00:00",
    "22:59:59",
    "23:00:00",
    "23:59:59",
]


def _random_card_id(rng: random.Random) -> str:
    return rng.choice(
        [
            HOT_CARD_ID,
            f"C{rng.randrange(150)}",
            rng.choice([f"C{rng.randrange(600)}"] * 40 + EDGE_CASE_STRINGS),
        ]
    )


def _random_transaction(rng: random.Random, edge_case_strings: list[str]) -> dict:
    def pick_string(*typical_values: str) -> str:
        return rng.choice(typical_values if rng.random() < 0.85 else edge_case_strings)

    row = {
        "transaction_id": pick_string(
            "T0", f"T{rng.randrange(300)}", f"T{rng.randrange(10**6)}"
        ),
        "transaction_ts": datetime.fromisoformat(
            f"{rng.choice(_DAYS)} {rng.choice(_TIMES_OF_DAY)}"
        ),
        "card_id": _random_card_id(rng),
        "customer_age": rng.choice(
            [-1, 17, 18, 24, 25, 34, 35, 49, 50, 64, 65, 85, 86]
        ),
        "customer_state": pick_string("MH", "KA", "DL", "WB", "ZZ"),
        "merchant_id": pick_string("M0", "M1", "M2", f"M{rng.randrange(40)}"),
        "merchant_category": pick_string(
            "Grocery", "Jewelry", "Gift Cards", "Electronics", "Travel"
        ),
        "channel": pick_string("POS", "Online", "ATM"),
        "amount": rng.choice(
            [
                -5.0,
                -1.0,
                0.0,
                0.01,
                0.02,
                1.15,
                499.99,
                500.0,
                2000.0,
                4999.99,
                5000.0,
                10000.0,
                98765432101.55,
            ]
        ),
        "card_present": rng.choice([0, 1, 1, 2]),
        "distance_from_home_km": rng.choice([-1.0, 0.0, 3.5, 250.0, 900.0]),
        "txn_count_24h": rng.choice([0, 1, 3, 4, 5, 9]),
        "minutes_since_last_txn": rng.choice([0.0, 1.0, 4.9, 5.0, 700.0]),
        "is_international": rng.choice([0, 0, 1, 1, -1]),
        "amount_vs_card_avg": rng.choice([0.0, 0.5, 1.0, 7.25]),
    }
    row["is_fraud"] = rng.choice(
        [0, 1] if row["merchant_id"] == "M1" else [0] * 12 + [1, 1, 2, -1]
    )
    return _inject_nulls(rng, row)


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.06 else value for name, value in row.items()}


def _inject_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_profile(rng: random.Random, card_id: str) -> dict:
    fields = {
        "txns": rng.choice([0, 1, 2, 7, 5_000_000_000]),
        "fraud_txns": rng.choice([0, 1, 2]),
        "avg_amount": rng.choice([-3.5, 0.0, 0.01, 1.15, 812.25]),
        "max_txn_24h": rng.choice([1, 4, 12]),
        "risk_flag": rng.choice(
            ["LOW", "MEDIUM", "HIGH", "high", "HIGH ", "", "ABSENT"]
        ),
    }
    return {"card_id": card_id, **_inject_nulls(rng, fields)}


def _random_file_lines(rng: random.Random, header: str, rows: list[dict]) -> list[dict]:
    def to_fuzzed_line(row: dict) -> str:
        fields = ["" if value is None else str(value) for value in row.values()]
        if rng.random() < 0.2:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_VALUES)
        line = ",".join(fields)
        truncated = line[: rng.randrange(len(line))]
        return rng.choice(
            [line] * 20
            + ["", "  ", "\t", header, line + ",surplus", line + ",", truncated]
        )

    lines = [to_fuzzed_line(row) for row in rows]
    files = {
        "big.csv": lines,
        "_again +50%.csv": lines[:40],
        "grüße=1.csv": lines[40:45],
        "empty.csv": [],
    }
    file_lines = [
        row
        for name, body in files.items()
        for row in make_file_lines(name, [header, *body])
    ]
    rng.shuffle(file_lines)
    return file_lines


def _random_events(rng: random.Random) -> list[dict]:
    offset_seconds = [0, 1, 299, 300, 301, 598, 3600, 9000, 86100, 86101, 86399]

    def make_event(index: int) -> dict:
        txn_ts = datetime(2026, 3, 6) + timedelta(
            rng.choice([0, 1, 2, 3, 6, 25, 26]), rng.choice(offset_seconds)
        )
        txn_ts += timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        row = _random_transaction(rng, EDGE_CASE_STRINGS + CSV_UNSAFE_STRINGS) | {
            "transaction_id": f"{rng.choice(EDGE_CASE_STRINGS)}E{index}",
            "transaction_ts": txn_ts if rng.random() < 0.95 else None,
            "received_ts": txn_ts
            + timedelta(seconds=rng.choice([-0.5, 0, 3600, 3600.000001, 500_000])),
        }
        return {name: row[name] for name in PAYMENT_EVENT.names}

    return _inject_duplicates(rng, [make_event(index) for index in range(900)])


def _random_scores(rng: random.Random) -> list[dict]:
    score_samplers = {
        "spread": rng.random,
        "tied": lambda: rng.choice([0.0, -0.0, 0.25, 0.5, 1.0]),
        "crowded": lambda: 0.5 + rng.random() * 1e-9,
        "tiny": lambda: rng.random() ** 200,
    }
    rows = [
        _random_transaction(rng, EDGE_CASE_STRINGS)
        | {"model": model, **_inject_nulls(rng, {"p": sample_score()})}
        for model, sample_score in score_samplers.items()
        for _ in range(700)
    ]
    base_row = {
        "model": "tied",
        "transaction_ts": datetime(2025, 1, 1),
        "amount": 1.0,
        "is_fraud": 0,
    }
    rows += [
        base_row | {"transaction_id": f"S{index}", "p": rng.choice([0.5, 1.0])}
        for index in range(400)
    ]
    rows += [
        base_row | {"model": "no fraud", "p": 0.3},
        base_row | {"model": "only fraud", "p": 0.3, "is_fraud": 1},
    ]
    return _inject_duplicates(
        rng, rows + [base_row | {"model": "never scored", "p": None}]
    )


def _random_label_event(rng: random.Random, label_id: int) -> dict:
    fields = {
        "transaction_id": rng.choice(
            ["T0", f"T{rng.randrange(330)}", rng.choice(EDGE_CASE_STRINGS)]
        ),
        "is_fraud": rng.choice([0, 0, 1, 1, 2, -1]),
    }
    labelled_ts = datetime.fromisoformat(
        f"{rng.choice(_DAYS)} {rng.choice(_TIMES_OF_DAY)}"
    )
    return {
        "label_id": label_id,
        "labelled_ts": labelled_ts,
        **_inject_nulls(rng, fields),
    }


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate rows for all nine input tables, keyed by table name."""
    rng = random.Random(seed)
    all_strings = EDGE_CASE_STRINGS + CSV_UNSAFE_STRINGS
    update_times = [datetime(2026, 1, day) for day in (5, 6, 7)]
    cell_names = [f"profile:{name}" for name in CARD_PROFILE.names] + [
        "profile:Txns",
        "audit:txns",
        "txns",
    ]
    cell_values = [
        "3",
        "-4",
        "007",
        "2.50",
        "3000000000",
        "HIGH",
        "",
        " ",
        *MALFORMED_VALUES,
    ]
    return {
        "card_txns": _inject_duplicates(
            rng, [_random_transaction(rng, all_strings) for _ in range(1500)]
        ),
        "txn_lines": _random_file_lines(
            rng,
            HEADER,
            [_random_transaction(rng, EDGE_CASE_STRINGS) for _ in range(600)],
        ),
        "txn_corrections": [
            _random_transaction(rng, all_strings)
            | {"correction_id": index, "corrected_ts": rng.choice(update_times)}
            for index in range(120)
        ],
        "auth_events": _random_events(rng),
        "score_log": _random_scores(rng),
        "card_risk": [
            _random_profile(rng, card_id)
            for card_id in sorted({_random_card_id(rng) for _ in range(500)})
        ],
        "card_risk_lines": _random_file_lines(
            rng,
            PROFILE_HEADER,
            [_random_profile(rng, _random_card_id(rng)) for _ in range(300)],
        ),
        "card_risk_puts": [
            {
                "put_id": index,
                "put_ts": rng.choice(update_times),
                "card_id": _random_card_id(rng),
                "cell": rng.choice(cell_names),
                "cell_value": rng.choice(cell_values),
            }
            for index in range(1200)
        ],
        "label_events": [_random_label_event(rng, index) for index in range(900)],
    }
