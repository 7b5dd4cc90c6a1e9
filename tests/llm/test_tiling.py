"""Tests that greedy string tiling matches a reference implementation and detects reordered benchmark items."""

import random

import numpy as np
import pytest

from cardsift.llm.tiling import (
    ContaminationRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
    greedy_string_tiling,
)
from cardsift.session import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ITEM_WORDS = [f"w{i}" for i in range(24)]


def reference_tiles(text, item, min_match):
    text, item, tiles = list(text), list(item), []

    def get_match_length(i, j):
        return next(
            (
                k
                for k, (a, b) in enumerate(zip([*text[i:], -1], [*item[j:], -2]))
                if a != b
            ),
            0,
        )

    while True:
        neg_length, j, i = min(
            (
                (-get_match_length(i, j), j, i)
                for j in range(len(item))
                for i in range(len(text))
            ),
            default=(0, 0, 0),
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((i, j, -neg_length))
        text[i : i - neg_length], item[j : j - neg_length] = [-1] * -neg_length, [
            -2
        ] * -neg_length


def make_benchmark_df(spark, items):
    return local_frame(spark, items, "item_id bigint, text string")


def test_greedy_string_tiling_matches_reference():
    rng = np.random.default_rng(0)
    for _ in range(300):
        text, item = (
            rng.integers(rng.integers(1, 4), size=rng.integers(25)) for _ in range(2)
        )
        assert greedy_string_tiling(text, item, 2) == reference_tiles(text, item, 2)


@pytest.mark.parametrize("block_bytes", [10_000, 250])
def test_finds_all_overlaps_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(1)
    texts, items = (
        [rng.choices("abc", k=rng.randrange(n)) for _ in range(count)]
        for n, count in ((40, 40), (20, 8))
    )
    expected = [
        (doc_id, item_id, covered / len(item), tiles)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for tiles in [reference_tiles(text, item, 3)]
        if tiles and (covered := sum(tile[2] for tile in tiles)) >= 0.6 * len(item)
    ]
    docs_df = make_documents_df(spark, map(" ".join, texts))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert_same_rows(
        find_overlaps(docs_df, benchmark_df, ContaminationRule(3, 0.6, 0), block_bytes),
        expected,
    )


def test_detects_reordered_and_reformatted_items_and_keeps_clean_documents(spark):
    rng = random.Random(2)
    contaminated_docs = [
        (10, f"{random_text(rng, 20_000)} {' '.join(ITEM_WORDS)}"),
        (
            11,
            " so, ".join(
                " ".join(ITEM_WORDS[start : start + 6]).upper() + "."
                for start in (18, 0, 12, 6)
            ),
        ),
        (12, " ".join(ITEM_WORDS[:12])),
        (None, " ".join(ITEM_WORDS)),
    ]
    clean_docs = [
        *EDGE_CASE_TEXTS,
        (13, " ".join(ITEM_WORDS[:11] * 3)),
        (14, " ".join(reversed(ITEM_WORDS))),
        (None, "short"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*clean_docs, *contaminated_docs, contaminated_docs[2]]
        )
    )
    benchmark_df = make_benchmark_df(
        spark,
        [
            (5, " ".join(ITEM_WORDS)),
            (5, " ".join(ITEM_WORDS)),
            (3, " ".join(ITEM_WORDS)),
            (None, None),
            (1, "x"),
        ],
    )

    report = contamination_report(docs_df, benchmark_df).collect()
    flagged = [
        (r.doc_id, r.n_items, r.item_id, r.coverage, len(r.tiles))
        for r in report
        if r.contaminated
    ]
    assert_same_rows(
        flagged,
        [
            (10, 2, 3, 1.0, 1),
            (11, 2, 3, 1.0, 4),
            (None, 2, 3, 1.0, 1),
            *[(12, 2, 3, 0.5, 1)] * 2,
        ],
    )
    assert len(report) == len(clean_docs) + 5
    assert collect_sorted_by_id(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_by_id(
        with_conflicting_columns(make_documents_df(spark, clean_docs))
    )


def test_handles_empty_tables(spark):
    assert contamination_report(
        make_documents_df(spark, []),
        make_benchmark_df(spark, [(1, " ".join(ITEM_WORDS))]),
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [" ".join(ITEM_WORDS)]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )
