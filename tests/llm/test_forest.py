"""Tests that LSH Forest clusters match a brute-force comparison, including when leaves overflow."""

import random
import re
from itertools import combinations

import pytest

from cardsift.llm.crowds import find_missed_edges
from cardsift.llm.forest import (
    LSHForestConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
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


def shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_components(nodes, edges):
    components = {node: node for node in nodes}
    for a, b in edges:
        if (min_id := min(components[a], components[b])) != (
            max_id := max(components[a], components[b])
        ):
            components = {
                node: min_id if component_id == max_id else component_id
                for node, component_id in components.items()
            }
    return components


def brute_force_clusters(shingle_sets):
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in enumerate(shingle_sets)
            if shingle_set
        ],
        2,
    )
    return reference_components(
        range(len(shingle_sets)),
        ((i, j) for (i, a), (j, b) in pairs if 9 * len(a & b) >= 4 * (len(a) + len(b))),
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**9)}"
    return words


@pytest.mark.parametrize(("width", "edits"), [(2, 5), (5, 2)])
def test_clusters_match_brute_force(spark, width, edits):
    rng = random.Random(width)
    centre, template, chain_doc = (
        [f"{prefix}{n}" for n in range(100)] for prefix in "ctl"
    )
    # Each variant is a near-duplicate of the centre only, so just one pair in hundreds connects it to the cluster.
    peripheral_docs = [apply_random_edits(rng, centre, edits) for _ in range(120)]
    similar_docs = [apply_random_edits(rng, centre, 1) for _ in range(60)] + [
        apply_random_edits(rng, template, 3 * edits) for _ in range(80)
    ]
    chain = [
        chain_doc := apply_random_edits(rng, chain_doc, edits - 1) for _ in range(25)
    ]
    boundary_docs = [
        [f"b{n}" for n in range(size + width - 1)] for size in (100, 80, 63)
    ]
    texts = [
        *map(
            " ".join, [*peripheral_docs, *similar_docs, *chain, *boundary_docs, centre]
        ),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
    ]
    texts += [random_text(rng, 30) for _ in range(50)] + ["one two three"] * 200

    shingle_sets = [shingles(text, width) for text in texts]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in brute_force_clusters(shingle_sets).items()
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    assert_same_rows(
        find_near_duplicate_groups(docs_df, LSHForestConfig(shingle_words=width)),
        expected,
    )


def test_dense_region_search_is_exact_across_blocks(spark):
    rng = random.Random(1)
    shingle_sets = [set(rng.sample(range(16), 11)) for _ in range(60)] + [
        set(range(100, 111))
    ]
    singletons = [(n, n, [1]) for n in range(len(shingle_sets))]
    region_members_df = local_frame(
        spark, singletons, "doc_id long, component long, regions array<long>"
    )
    shingles_df = local_frame(
        spark, enumerate(map(list, shingle_sets)), "doc_id long, shingles array<long>"
    )
    edges = find_missed_edges(
        region_members_df, shingles_df, 80, block_shingles=100
    ).collect()
    assert reference_components(
        range(len(shingle_sets)), edges
    ) == brute_force_clusters(shingle_sets)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(2)
    text = random_text(rng, 300)
    other_text = random_text(rng, 300)
    expected_rows = [
        (None, text),
        (-4, text),
        (5, other_text),
        (6, None),
        (7, None),
        (8, ""),
    ]
    docs_df = make_documents_df(
        spark, [*expected_rows, (2, text), (3, text + " more"), (5, other_text)]
    )
    expected_df = with_conflicting_columns(make_documents_df(spark, expected_rows))
    assert collect_sorted_by_id(
        drop_near_duplicates(with_conflicting_columns(docs_df))
    ) == collect_sorted_by_id(expected_df)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_config_rejects_too_few_trees_for_threshold():
    with pytest.raises(ValueError, match="more trees"):
        LSHForestConfig(threshold_pct=50)
