"""Tests for language tagger inference against brute-force enumeration and on unseen and code-switched text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from cardsift.llm.language import fit_language_tagger, forward_backward, tag_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (100, None, "aa"),
        (101, "no language", None),
        (102, "123", "digits"),
        (None, "no id", "zz"),
        rows[0],
    ]
    return fit_language_tagger(
        with_conflicting_columns(make_documents_df(spark, rows)), steps=30
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(6, 3))
    transitions = rng.normal(size=(3, 3))
    lengths = np.array([3, 0, 1, 5, 3])
    codes = rng.integers(6, size=lengths.sum())
    expected = []
    for words in np.split(codes, np.cumsum(lengths)[:-1]):
        mass = np.zeros((len(words), 3))
        for path in product(range(3), repeat=len(words)):
            score = emissions[words, list(path)].sum() + sum(
                transitions[step] for step in pairwise(path)
            )
            mass[range(len(words)), path] += np.exp(score)
        expected.append(mass / mass.sum(axis=1, keepdims=True))
    assert np.allclose(
        forward_backward(emissions, codes, lengths, transitions)[0], np.vstack(expected)
    )


def test_learns_only_languages_with_words_and_favours_self_transitions(tagger):
    assert tagger.languages == ["aa", "bb", "cc"]
    assert (tagger.transitions.argmax(axis=1) == [0, 1, 2]).all()


def test_detects_code_switch_at_end_of_long_text(spark, tagger):
    rng = random.Random(2)
    (row,) = tag_languages(
        make_documents_df(
            spark, [f"{random_text(rng, 9000)} {random_text(rng, 1000, 'cc')}"]
        ),
        tagger,
    ).collect()
    assert (row.lang_pred, row.segments) == (
        "aa",
        [("aa", 0, 9000), ("cc", 9000, 1000)],
    )
    assert row.score == pytest.approx(0.9, abs=0.01)


def test_identifies_language_of_unseen_short_texts(spark, tagger):
    rng = random.Random(3)
    rows = [
        (doc_id, random_text(rng, 4, lang).upper(), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    assert (
        tag_languages(make_documents_df(spark, rows), tagger)
        .filter("lang_pred <> lang")
        .isEmpty()
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, tagger):
    rows = collect_sorted_by_id(
        tag_languages(
            with_conflicting_columns(
                make_documents_df(spark, [*EDGE_CASE_TEXTS, (7, EDGE_CASE_TEXTS[7])])
            ),
            tagger,
        )
    )
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0.0)] * 4
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1 and row["a.b"] == "mine"
        for row in rows[4:]
    )
    assert rows[-1] == rows[-2]


def test_predicts_undetermined_without_training_data(spark):
    empty_df = make_documents_df(spark, [])
    tagger = fit_language_tagger(empty_df)
    assert tag_languages(empty_df, tagger).isEmpty()
    assert (
        tag_languages(make_documents_df(spark, ["words"]), tagger).first().lang_pred
        == "und"
    )
