"""Tests that text counts match a reference implementation and outlier bounds are set per language and source."""

import random
import re
from collections import Counter

from cardsift.llm.quality_rules import (
    COUNTS,
    apply_quality_rules,
    compute_outlier_bounds,
    build_signal_sketches,
    compute_text_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return (*counts, len(words) < 20 or 100 * num_repeated_words > 30 * len(words))


def test_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a b a b ", "\n", "#<é\n", "\r\n", "\xa0", " \n", "\u2028"]
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 8,
        "w " * 9,
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(150)),
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(with_conflicting_columns(make_documents_df(spark, texts)))
    )
    assert [
        tuple(row[name] for name in (*COUNTS, "base_failed")) for row in rows
    ] == list(map(plain_counts, texts))
    assert not any(row.kept and row.base_failed for row in rows)


def test_detects_outliers_relative_to_source(spark):
    rng = random.Random(2)

    def generate_tabular_text():
        return " | ".join(random_text(rng, 40).split())

    rows = [(n, random_text(rng, 60), "aa", "news") for n in range(200)] + [
        (n, generate_tabular_text(), "aa", None) for n in range(200, 250)
    ]
    rows += [
        (300, generate_tabular_text(), "aa", "news"),
        (301, generate_tabular_text(), "aa", "tiny"),
        (302, generate_tabular_text(), None, None),
    ]
    rows += [(303, random_text(rng, 60), None, None)] * 2 + [
        (None, random_text(rng, 60), "aa", "news")
    ]
    results = collect_sorted_by_id(apply_quality_rules(make_documents_df(spark, rows)))
    assert len(results) == len(rows)
    assert {
        row.doc_id: "symbol_share" in row.outliers for row in results if not row.kept
    } == dict.fromkeys([300, 301, 302], True)


def test_merged_batch_sketches_match_full_dataset(spark):
    rng = random.Random(3)
    counts_df = compute_text_counts(
        make_documents_df(
            spark, [random_text(rng, rng.randint(5, 90)) + " #" * n for n in range(80)]
        )
    )
    assert not re.search("Exchange|Python", get_physical_plan(counts_df))
    batch_sketches_df = build_signal_sketches(
        counts_df.filter("doc_id < 30")
    ).unionByName(build_signal_sketches(counts_df.filter("doc_id >= 30")))
    assert (
        compute_outlier_bounds(batch_sketches_df).collect()
        == compute_outlier_bounds(build_signal_sketches(counts_df)).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).isEmpty()
