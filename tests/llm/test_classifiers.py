"""Tests for the quality and toxicity classifiers on unseen text. The toxic examples are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cardsift.llm import string_kernel
from cardsift.llm.compression import (
    drop_low_quality,
    fit_compression_classifier,
    score_quality,
)
from cardsift.llm.fitting import sample_training_data
from cardsift.llm.toxicity import (
    fit_toxicity_classifier,
    extract_normalized_words,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    labels,
    random_text,
    with_conflicting_columns,
)

INSULTS = ["blockhead", "nincompoop", "dunderpate"]


def random_low_quality_text(rng):
    words = random_text(rng, 80).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 30)]
    )


@pytest.fixture(scope="module")
def quality(spark):
    rng = random.Random(1)
    texts = [
        random_text(rng, 80) if i % 4 else random_low_quality_text(rng)
        for i in range(240)
    ]
    label_values = [int(i % 4 > 0) for i in range(238)] + [None, 7]
    return fit_compression_classifier(
        with_conflicting_columns(make_documents_df(spark, texts)),
        labels(spark, label_values),
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(1)
    sentences = [
        f"{random_text(rng, 5)} {rng.choice(INSULTS) * (n % 5 == 0)} {random_text(rng, 3)}."
        for n in range(400)
    ]
    label_values = [int(n % 5 == 0) for n in range(400)] + [1, None]
    return fit_toxicity_classifier(
        make_documents_df(spark, [*sentences, None, "unlabelled"]),
        labels(spark, label_values),
        64,
    )


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, [f"{n:010d}" for n in range(1000)])
    labels_df = labels(spark, [int(n < 100) for n in range(1000)])
    texts, classes = sample_training_data(
        docs_df, labels_df, max_rows=100, max_bytes=10_000
    )
    assert len(texts) == 100 and 35 <= classes.sum() <= 65
    assert (
        sample_training_data(
            docs_df.repartition(3), labels_df, max_rows=100, max_bytes=255
        )[0]
        == texts[:25]
    )


def test_classifies_unseen_text_and_drops_low_quality(spark, quality):
    rng = random.Random(2)
    texts = [
        random_text(rng, 20 * i + 5) if i % 2 else random_low_quality_text(rng)
        for i in range(60)
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    assert [
        row.predicted for row in collect_sorted_by_id(score_quality(docs_df, quality))
    ] == [0, 1] * 30
    assert (
        collect_sorted_by_id(drop_low_quality(docs_df, quality))
        == collect_sorted_by_id(docs_df)[1::2]
    )


def test_detects_low_quality_text_after_high_quality_prefix(spark, quality):
    rng = random.Random(3)
    text = random_text(rng, 500) + "!! ".join(random_text(rng, 20_000).upper().split())
    assert (
        score_quality(make_documents_df(spark, [text]), quality).first().predicted == 0
    )


def test_string_kernel_matches_reference():
    def build_feature_vector(word):
        padded, weights = f"<{word}>", Counter()
        for indices in combinations(
            range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH
        ):
            if (
                skips := indices[-1] - indices[0] + 1 - len(indices)
            ) <= string_kernel.MAX_SKIPS:
                weights["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**skips
                )
        norm = sum(value**2 for value in weights.values()) ** 0.5
        return Counter({key: value / norm for key, value in weights.items()})

    words = [
        "banana",
        "bandana",
        "aaaaaaaa",
        "a",
        "ab",
        "größe",
        "blockhead",
        "blocxkhead",
    ]
    expected = [
        [
            sum(
                value * build_feature_vector(b)[key]
                for key, value in build_feature_vector(a).items()
            )
            for b in words
        ]
        for a in words
    ]
    assert np.allclose(
        string_kernel.kernel_matrix(pa.array(words), pa.array(words)),
        expected,
        atol=1e-5,
    )


def test_detects_obfuscated_insults_at_any_position_without_false_positives(
    spark, toxicity
):
    rng = random.Random(2)
    obfuscated = [
        "BLOCKHEAD!",
        "blocxkhead",
        "nincomppoop",
        "d.u.n.d.e.r.p.a.t.e",
        "b l o c k h e a d",
        "dunder9pate",
    ]
    texts = [f"{random_text(rng, 12)} {word}" for word in obfuscated] + [
        random_text(rng, 5000) + " blockhead"
    ]
    rows = collect_sorted_by_id(
        score_toxicity(
            make_documents_df(
                spark, texts + [random_text(rng, 300) for _ in range(30)]
            ),
            toxicity,
        )
    )
    assert [row.predicted for row in rows] == [1] * 7 + [0] * 30
    assert [rows[4].worst_word, rows[-1].worst_word] == ["blockhead", None]


def test_windows_cover_long_words_and_spaced_letters_merge_only_within_a_text():
    long_word = "".join(chr(0x4E00 + n) for n in range(70))
    words = extract_normalized_words(pa.array([long_word, "a b", "c d", "w x y z"]))
    words_by_text = [
        words.vocabulary.take(codes).to_pylist()
        for codes in np.split(words.codes, words.offsets[1:-1])
    ]
    assert all(
        any(long_word[start : start + 16] in window for window in words_by_text[0])
        for start in range(70)
    )
    assert [sorted(tokens) for tokens in words_by_text[1:]] == [
        ["a", "b"],
        ["c", "d"],
        ["w", "wxyz", "x", "y", "z"],
    ]


@pytest.mark.parametrize(
    ("model", "score"), [("quality", score_quality), ("toxicity", score_toxicity)]
)
def test_handles_edge_cases_duplicates_and_conflicting_columns(
    spark, request, model, score
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, (7, EDGE_CASE_TEXTS[7])])
    )
    rows = collect_sorted_by_id(score(docs_df, request.getfixturevalue(model)))
    assert len(rows) == 9 and all(
        0 <= row.score <= 1 and row.label == "mine" for row in rows
    )
    assert rows[0].score == rows[1].score and rows[-1] == rows[-2]
    assert score(docs_df.limit(0), request.getfixturevalue(model)).isEmpty()


@pytest.mark.parametrize(
    ("fit", "score"),
    [
        (fit_compression_classifier, score_quality),
        (fit_toxicity_classifier, score_toxicity),
    ],
)
@pytest.mark.parametrize(
    ("marks", "share"), [([], 0.5), ([1, 1], 0.75), ([0, 0], 0.25)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, fit, score, marks, share
):
    docs_df = make_documents_df(spark, ["some text", None])
    assert [
        row.score
        for row in score(docs_df, fit(docs_df, labels(spark, marks))).collect()
    ] == pytest.approx([share] * 2)
