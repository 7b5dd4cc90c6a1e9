"""Check that fraud cases are the connected components of the card graph, regardless of topology."""

import random
from collections import defaultdict
from datetime import datetime

from cardsift.operators.components import connected_components
from cardsift.operators.linking import build_fraud_cases
from cardsift.session import local_frame
from tests.support import assert_same_rows, make_df, make_txn


def make_graph_edges():
    """Build an edge list with a long chain, a large star, random pairs, self-loops and duplicate edges."""
    rng = random.Random(2)
    chain_nodes = [f"chain{n}" for n in rng.sample(range(300), 300)]
    star_edges = [("hub", f"ray{n}") for n in range(200)]
    random_edges = [
        (f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(70)
    ]
    return [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *random_edges,
        *random_edges[:5],
        ("loop", "loop"),
        ("", " "),
    ]


def compute_expected_components(edges):
    components = []
    for edge in ({a, b} for a, b in edges if a != b):
        overlapping = [component for component in components if component & edge]
        components = [
            component for component in components if component not in overlapping
        ] + [edge.union(*overlapping)]
    return sorted(map(sorted, components))


def test_contraction_finds_every_component(spark):
    members = defaultdict(list)
    for row in connected_components(
        local_frame(spark, make_graph_edges(), "a string, b string")
    ).collect():
        members[row.component].append(row.node)
    assert sorted(map(sorted, members.values())) == compute_expected_components(
        make_graph_edges()
    )


def test_cards_are_linked_transitively_by_merchant_and_day(spark):
    def make_card_txn(card_id, merchant_id, day, is_fraud=1):
        return make_txn(
            card_id=card_id,
            merchant_id=merchant_id,
            transaction_ts=datetime(2025, 5, day),
            is_fraud=is_fraud,
        )

    rows = [
        make_card_txn("C3", "M1", 1),
        make_card_txn("C2", "M1", 1),
        make_card_txn("C2", "M2", 2),
        make_card_txn("C9", "M2", 2),
        make_card_txn("C4", "M1", 2),
        make_card_txn("C1", "M1", 1, is_fraud=0),
        make_card_txn("C5", None, 1),
    ]
    expected = [
        ("C2", "C2", 3, 4),
        ("C3", "C2", 3, 4),
        ("C9", "C2", 3, 4),
        ("C4", "C4", 1, 1),
    ]
    assert_same_rows(build_fraud_cases(make_df(spark, rows)), expected)
