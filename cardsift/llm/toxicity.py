"""Toxicity scoring with a string-kernel support vector machine (SVM) that is robust to obfuscated spellings.

A sentence's label depends on its most toxic word, so the SVM is trained on labelled sentences as bags of words
(Andrews, Tsochantaridis and Hofmann, "Support vector machines for multiple-instance learning", NeurIPS 2002):
every word of a clean sentence is negative, and one word of a toxic sentence (the witness) is positive.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.batches import Words, map_texts, lengths_to_offsets, concat_ranges
from cardsift.llm.expressions import with_struct_fields
from cardsift.llm.fitting import (
    fit_logistic,
    population_weights,
    smoothed_positive_rate,
    sigmoid,
    sample_training_data,
)
from cardsift.llm.string_kernel import KernelMachine, fit_kernel_machine

# Longer words, such as clauses in scripts without spaces, are split into windows of this size with 50% overlap.
MAX_WORD_LENGTH = 32
# Minimum number of consecutive single letters to treat as one spaced-out word.
MIN_SPACED_LETTERS = 4
STEM_LENGTH = 5
# Number of words that determine a text's score, and the maximum number of witnesses per toxic training document.
TOP_K_WORDS = 3
# Smoothing term for the length feature: word counts well below this are treated as similar.
SHORT_TEXT_WORDS = 30
# Assumed fraction of texts with a toxic word that are labelled clean, and the log odds at which a word is likely toxic.
LABEL_NOISE = 0.05
SUSPECT_LOG_ODDS = 6.0
MINING_ROUNDS = 3
NUM_HARD_NEGATIVES = 2_500
COST = 10.0
OBFUSCATION_COST = 0.1


@dataclass(frozen=True)
class ToxicityClassifier:
    """A word-level SVM with a logistic calibration that maps a text's top margins to its score."""

    machine: KernelMachine
    calibration: np.ndarray
    # Minimum, median and maximum word count of the training texts.
    lengths: tuple[float, float, float] = (0, 0, 0)

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's score and its most toxic word, which is null if no word has a positive margin."""
        words = extract_normalized_words(texts)
        margins, top_codes = _top_k_margins(
            words, self.machine.margins(words.vocabulary)
        )
        features = _build_text_features(margins, words.counts, self.lengths)
        scores = sigmoid(features @ self.calibration[:-1] + self.calibration[-1])
        return np.round(scores, 6), words.vocabulary.take(
            pa.array(top_codes, mask=margins[:, 0] <= 0)
        )


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    landmarks: int = 768,
    max_rows: int = 20_000,
    max_bytes: int = 10 << 20,
) -> ToxicityClassifier:
    """Fit a classifier on the sentences or documents that ``labels`` (doc_id, label) marks toxic (1) or clean (0).

    Training uses a sample of at most ``max_rows`` texts and ``max_bytes``. All sentences in a clean text are
    labelled clean. In a toxic text, the sentences whose words are most associated with toxic texts are labelled
    toxic. Other label values are ignored. If either class is missing, every text scores the smoothed positive rate.
    """
    labels = labels.filter(F.col("label").isin(0, 1))
    return fit_on_sample(
        *sample_training_data(docs, labels, max_rows, max_bytes),
        smoothed_positive_rate(labels),
        landmarks,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, ``worst_word`` and ``predicted`` (1 if ``score >= threshold``) to every row.

    Every word in the text is scored, and ties for ``worst_word`` go to the first occurrence. Null text is treated
    as empty and scores the same as a text of only clean words. Existing columns with these names are overwritten,
    duplicate rows are preserved, and no shuffle is required.
    """
    scored = with_struct_fields(
        docs, map_texts(model.judge, "score double, worst_word string")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_on_sample(
    texts: pa.Array, labels: np.ndarray, prior: float, landmarks: int
) -> ToxicityClassifier:
    """Fit a classifier on sampled texts, where ``prior`` is the fraction of toxic texts in the population."""
    split = pc.split_pattern_regex(texts, r"[.!?]\s+|\n")
    sentences = extract_normalized_words(split.flatten())
    text_indices = split.value_parent_indices().to_numpy()
    docs = replace(
        sentences,
        offsets=sentences.offsets[lengths_to_offsets(split.value_lengths().to_numpy())],
    )
    toxic_freqs, clean_freqs = (
        _document_frequencies(docs, labels == label) for label in (1, 0)
    )
    witnesses = np.empty(0, int)
    if toxic_freqs.any() and clean_freqs.any():
        witnesses = _select_witness_words(
            sentences, text_indices, labels, _compute_toxic_log_odds(docs, labels)
        )
    toxic_codes, toxic_counts = np.unique(witnesses, return_counts=True)
    clean_codes = np.setdiff1d(np.flatnonzero(clean_freqs), toxic_codes)
    if not len(toxic_codes) or not len(clean_codes):
        constant_svm = KernelMachine(np.empty(0, int), np.empty(0), -1.0)
        return ToxicityClassifier(
            constant_svm,
            np.append(np.zeros(TOP_K_WORDS + 1), np.log(prior / (1 - prior))),
        )

    decode = docs.vocabulary.take
    svm = _fit_with_hard_negatives(
        decode(toxic_codes),
        toxic_counts,
        decode(clean_codes),
        clean_freqs[clean_codes],
        landmarks,
    )
    lengths = tuple(np.quantile(docs.counts, [0, 0.5, 1]))
    features = _build_text_features(
        _top_k_margins(docs, svm.margins(docs.vocabulary))[0], docs.counts, lengths
    )
    calibration = fit_logistic(
        features, labels, population_weights(labels, prior), penalty=0.3
    )
    return ToxicityClassifier(svm, calibration, lengths)


def extract_normalized_words(texts: pa.Array) -> Words:
    """Extract letter-only words, joining spaced-out letters and splitting long words into overlapping windows."""
    words = Words.split(texts).folded(r"\pL").non_empty()
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    single_letters = np.flatnonzero(lengths[words.codes] == 1)
    run_starts = np.flatnonzero(
        (np.diff(single_letters, prepend=-2) > 1)
        | np.isin(single_letters, words.offsets)
    )
    runs = np.diff(run_starts, append=len(single_letters))

    positions, extra_words = [], []
    for start, run in zip(
        single_letters[run_starts[runs >= MIN_SPACED_LETTERS]],
        runs[runs >= MIN_SPACED_LETTERS],
    ):
        positions.append(start)
        extra_words.append(
            "".join(words.vocabulary.take(words.codes[start : start + run]).to_pylist())
        )
    for start in np.flatnonzero(lengths[words.codes] > MAX_WORD_LENGTH):
        positions.append(start)
        extra_words.append(
            words.vocabulary[words.codes[start]].as_py()[MAX_WORD_LENGTH // 2 :]
        )
    stride = MAX_WORD_LENGTH // 2
    windows = [
        [
            word[i : i + MAX_WORD_LENGTH]
            for i in range(0, max(len(word) - stride, 1), stride)
        ]
        for word in extra_words
    ]
    positions = np.repeat(
        np.array(positions, int), np.array([len(group) for group in windows], int)
    )

    vocab_parts = [pc.utf8_slice_codeunits(words.vocabulary, 0, MAX_WORD_LENGTH)]
    vocab_parts.append(
        pa.array(
            [window for group in windows for window in group], words.vocabulary.type
        )
    )
    encoded = pa.concat_arrays(vocab_parts).dictionary_encode()
    codes = np.insert(
        words.codes, positions, len(words.vocabulary) + np.arange(len(positions))
    )
    offsets = words.offsets + np.searchsorted(np.sort(positions), words.offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy()[codes], offsets)


def _document_frequencies(words: Words, mask: np.ndarray) -> np.ndarray:
    """Count how many of the texts selected by ``mask`` contain each vocabulary word."""
    counts = np.zeros(len(words.vocabulary), int)
    for row in np.flatnonzero(mask):
        counts[words.codes[words.offsets[row] : words.offsets[row + 1]]] += 1
    return counts


def _compute_toxic_log_odds(words: Words, labels: np.ndarray) -> np.ndarray:
    """Compute each word's log odds of being toxic rather than randomly distributed, boosted by its stem's log odds."""

    def log_odds(terms: Words) -> np.ndarray:
        toxic_evidence = _document_frequencies(terms, labels == 1) * np.log(
            (1 - LABEL_NOISE) / min(labels.mean(), 0.5)
        )
        return toxic_evidence + _document_frequencies(terms, labels == 0) * np.log(
            LABEL_NOISE / max(1 - labels.mean(), 0.5)
        )

    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, STEM_LENGTH
    ).dictionary_encode()
    stem_codes = stems.indices.to_numpy()
    word_scores = log_odds(words)
    stem_scores = log_odds(
        Words(stems.dictionary, stem_codes[words.codes], words.offsets)
    )[stem_codes]
    return word_scores + np.clip(stem_scores, 0, SUSPECT_LOG_ODDS) * (
        word_scores > 0
    ) * (stem_scores > word_scores)


def _select_witness_words(
    sentences: Words, text_indices: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Select the toxic sentences in each toxic text and return their witnesses, the words with the highest log odds."""
    witnesses = []
    bounds = np.searchsorted(text_indices, np.arange(len(labels) + 1))
    for row in np.flatnonzero(labels == 1):
        offsets = sentences.offsets[bounds[row] : bounds[row + 1] + 1]
        bags = (
            bag
            for bag in np.split(
                sentences.codes[offsets[0] : offsets[-1]], offsets[1:-1] - offsets[0]
            )
            if len(bag)
        )
        candidates = sorted(
            {bag[log_odds[bag].argmax()] for bag in bags},
            key=lambda word: (-log_odds[word], word),
        )
        witnesses += [word for word in candidates[:1] if log_odds[word] > 0]
        witnesses += [
            word
            for word in candidates[1:TOP_K_WORDS]
            if log_odds[word] > 2 * SUSPECT_LOG_ODDS
        ]
    return np.array(witnesses, int)


def _fit_with_hard_negatives(
    toxic_words: pa.Array,
    toxic_counts: np.ndarray,
    clean_words: pa.Array,
    clean_counts: np.ndarray,
    landmarks: int,
) -> KernelMachine:
    """Fit the SVM with the most frequent clean words as negatives, then refit with hard negative mining.

    Each toxic word is augmented with a copy containing an inserted character, so the margin allows for obfuscation.
    """
    order = np.argsort(-toxic_counts, kind="stable")
    toxic_words, costs = toxic_words.take(order), np.minimum(toxic_counts[order], 10)
    obfuscated = pa.array(
        [f"{w[: len(w) // 2]}*{w[len(w) // 2 :]}" for w in toxic_words.to_pylist()],
        toxic_words.type,
    )
    toxic_basis = toxic_words[: landmarks // 2]
    negative_ids = np.argsort(-clean_counts, kind="stable")[:NUM_HARD_NEGATIVES]
    basis_ids = np.empty(0, int)
    for _ in range(MINING_ROUNDS + 1):
        svm = fit_kernel_machine(
            pa.concat_arrays([toxic_words, obfuscated, clean_words.take(negative_ids)]),
            np.repeat([1, -1], [2 * len(toxic_words), len(negative_ids)]),
            COST
            * np.concatenate(
                [
                    costs,
                    costs * OBFUSCATION_COST,
                    np.minimum(clean_counts[negative_ids], 10),
                ]
            ),
            pa.concat_arrays([toxic_basis, clean_words.take(basis_ids)]),
        )
        hard_ids = np.argsort(-svm.margins(clean_words), kind="stable")[
            :NUM_HARD_NEGATIVES
        ]
        negative_ids = np.union1d(negative_ids, hard_ids)
        basis_ids = np.append(
            basis_ids,
            hard_ids[~np.isin(hard_ids, basis_ids)][
                : (landmarks - len(toxic_basis)) // MINING_ROUNDS
            ],
        )
    return svm


def _build_text_features(
    margins: np.ndarray, word_counts: np.ndarray, lengths: tuple[float, float, float]
) -> np.ndarray:
    """Return the top margins plus a max-margin and length interaction, since long texts can score high by chance."""
    min_len, median_len, max_len = lengths
    log_length_ratio = np.log(
        (np.clip(word_counts, min_len, max_len) + SHORT_TEXT_WORDS)
        / (median_len + SHORT_TEXT_WORDS)
    )
    return np.column_stack([margins, (margins[:, 0] + 1) * log_length_ratio])


def _top_k_margins(words: Words, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ``TOP_K_WORDS`` highest distinct-word margins, clipped to [-1, 1], and its top word's code."""
    margins = np.minimum(margins, 1)
    positions = np.flatnonzero(margins[words.codes] > -1)
    rows = np.searchsorted(words.offsets, positions, "right") - 1
    _, first = np.unique(
        rows * len(margins) + words.codes[positions], return_index=True
    )
    order = first[
        np.lexsort((first, -margins[words.codes[positions[first]]], rows[first]))
    ]
    rows = rows[order]
    codes = words.codes[positions[order]]
    counts = np.bincount(rows)
    ranks = concat_ranges(np.zeros_like(counts), counts)

    top_margins = np.full((len(words.counts), TOP_K_WORDS), -1.0)
    top_codes = np.zeros(len(words.counts), int)
    in_top_k = ranks < TOP_K_WORDS
    top_margins[rows[in_top_k], ranks[in_top_k]] = margins[codes[in_top_k]]
    top_codes[rows[ranks == 0]] = codes[ranks == 0]
    return top_margins, top_codes
