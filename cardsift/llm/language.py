"""Word-level language identification with a linear-chain conditional random field (CRF)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.batches import (
    SLICE_BYTES,
    Words,
    map_texts,
    code_points_with_boundaries,
    lengths_to_offsets,
    concat_ranges,
)
from cardsift.llm.expressions import with_struct_fields
from cardsift.llm.fitting import sample_training_data

UNDETERMINED = "und"
LETTERS = r"\pL\pM"
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
HASH_BITS = 17
LEXICON_WORDS = 20_000

SEQUENCES_PER_STEP = 256
RUNS_PER_SEQUENCE = 2
LEARNING_RATE = 0.15

RESULT_SCHEMA = "lang_pred string, score double, segments array<struct<lang: string, first_word: int, n_words: int>>"


@dataclass(frozen=True)
class LanguageTagger:
    """CRF model with per-language feature weights and language transition weights.

    The rows of ``weights`` are hashed n-grams and affixes, then the lexicon words, then one out-of-vocabulary row.
    """

    languages: list[str]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return n-gram feature ids per character, affix and lexicon feature ids per word, and word lengths."""
        code_points, lengths = code_points_with_boundaries(words)
        offsets = lengths_to_offsets(lengths)
        remaining = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))
        hashes = np.zeros(len(code_points), np.uint32)
        ngram_features = []
        word_features = []
        for shift in range(MAX_AFFIX_LENGTH + 1):
            hashes = (
                (hashes ^ (hashes >> 15))
                + np.roll(code_points, -shift) * (remaining > shift)
            ) * np.uint32(0x9E3779B1)
            buckets = hashes >> (32 - HASH_BITS)
            if shift < MAX_NGRAM_LENGTH:
                ngram_features.append(buckets)
            if shift:
                word_features += [
                    buckets[offsets[:-1]],
                    buckets[np.maximum(offsets[1:] - 1 - shift, offsets[:-1])],
                ]
        word_features.append(
            (1 << HASH_BITS)
            + pc.index_in(words, self.lexicon).fill_null(len(self.lexicon)).to_numpy()
        )
        return np.array(ngram_features), np.array(word_features), lengths

    def emissions(
        self, ngram_features: np.ndarray, word_features: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute per-language emission scores by summing each word's feature weights."""
        char_scores = sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in ngram_features
        )
        return np.add.reduceat(
            char_scores, lengths_to_offsets(lengths)[:-1]
        ) + self.weights.take(word_features, axis=0).sum(axis=0)

    def tag(self, texts: pa.Array) -> tuple:
        """Tag a batch of texts and return the fields of ``RESULT_SCHEMA``."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
        words = Words.split(texts).folded(LETTERS)
        has_letter = _has_letter(words.vocabulary)
        emissions = (
            self.emissions(*self.features(words.vocabulary)) * has_letter[:, None]
        )
        marginals, _ = forward_backward(
            emissions, words.codes, words.counts, self.transitions
        )

        text_ids = words.owners
        is_scored = has_letter[words.codes]
        totals = np.column_stack(
            [
                np.bincount(text_ids, column * is_scored, len(texts))
                for column in marginals.T
            ]
        )
        scored_counts = np.bincount(text_ids, is_scored, len(texts))
        names = pa.array([*self.languages, UNDETERMINED])
        labels = np.where(
            scored_counts[text_ids] > 0, marginals.argmax(axis=1), len(self.languages)
        )
        starts = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(text_ids, prepend=-1)
        )
        segments = pa.StructArray.from_arrays(
            [
                names.take(labels[starts]),
                starts - words.offsets[text_ids[starts]],
                np.diff(starts, append=len(labels)),
            ],
            ["lang", "first_word", "n_words"],
        )
        return (
            names.take(
                np.where(scored_counts > 0, totals.argmax(axis=1), len(self.languages))
            ),
            np.round(
                np.minimum(totals.max(axis=1) / np.maximum(scored_counts, 1), 1), 4
            ),
            pa.ListArray.from_arrays(np.searchsorted(starts, words.offsets), segments),
        )


def fit_language_tagger(
    docs: DataFrame,
    steps: int = 80,
    mean_run_length: int = 16,
    max_rows: int = 4_000,
    max_bytes: int = 6 << 20,
) -> LanguageTagger:
    """Train on the ``text`` and non-null ``lang`` of a sample capped at ``max_rows`` documents and ``max_bytes``.

    Documents are monolingual, so code-switched sequences are synthesised by concatenating runs of
    ``mean_run_length`` words on average. Each step applies an AdaGrad update using the exact likelihood
    gradient of a batch of these sequences. Languages with no word containing a letter are excluded.
    """
    texts, labels = sample_training_data(
        docs, docs.select("doc_id", F.col("lang").alias("label")), max_rows, max_bytes
    )
    words = Words.split(texts).folded(LETTERS)
    has_letter = _has_letter(words.vocabulary)[words.codes]
    names, text_labels = np.unique(labels, return_inverse=True)
    lang_ids, word_labels, lang_sizes = np.unique(
        text_labels[words.owners[has_letter]], return_inverse=True, return_counts=True
    )
    codes_by_lang = words.codes[has_letter][np.argsort(word_labels, kind="stable")]
    word_freqs = np.bincount(codes_by_lang)
    lexicon = words.vocabulary.take(
        np.argsort(-word_freqs, kind="stable")[
            : min(LEXICON_WORDS, (word_freqs > 1).sum())
        ]
    )

    n_langs = len(lang_ids)
    weights = np.zeros(((1 << HASH_BITS) + len(lexicon) + 1, n_langs), np.float32)
    model = LanguageTagger(
        names[lang_ids].tolist(),
        lexicon,
        weights,
        np.zeros((n_langs, n_langs), np.float32),
    )
    accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    rng = np.random.default_rng(0)
    for _ in range(steps if n_langs > 1 else 0):
        run_lengths = rng.geometric(
            1 / mean_run_length, SEQUENCES_PER_STEP * RUNS_PER_SEQUENCE
        )
        targets = np.repeat(rng.integers(n_langs, size=len(run_lengths)), run_lengths)
        indices = (
            lengths_to_offsets(lang_sizes)[targets]
            + concat_ranges(rng.integers(1 << 40, size=len(run_lengths)), run_lengths)
            % lang_sizes[targets]
        )
        vocab_ids, codes = np.unique(codes_by_lang[indices], return_inverse=True)
        batch = Words(
            words.vocabulary.take(vocab_ids),
            codes,
            lengths_to_offsets(run_lengths)[::RUNS_PER_SEQUENCE],
        )
        for param, grad, accumulator in zip(
            (model.weights, model.transitions),
            _compute_gradients(model, batch, targets),
            accumulators,
        ):
            accumulator += grad**2
            param += LEARNING_RATE * grad / np.sqrt(accumulator)
    return model


def tag_languages(docs: DataFrame, model: LanguageTagger) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments``, computed independently from each row's full text.

    ``segments`` are runs of words with the same most likely language; words without letters are labelled from
    their neighbours. ``lang_pred`` is the language with the highest mean probability (``score``) over words with
    letters, with ties broken by name. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if the model has no languages. Existing columns with these names are overwritten, and duplicate rows
    are preserved.
    """
    # Memory per slice scales with words * languages, so use smaller slices for more languages.
    return with_struct_fields(
        docs,
        map_texts(
            model.tag, RESULT_SCHEMA, 2 * SLICE_BYTES // max(len(model.languages), 2)
        ),
    )


def forward_backward(
    emissions: np.ndarray,
    codes: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's label marginals (given its full sequence) and forward probabilities (given its prefix).

    ``codes`` holds the emission row index of each word in a batch of sequences. Sequences are packed in
    time-major order, longest first, so one matrix multiplication advances all active sequences.
    """
    timesteps = concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = lengths_to_offsets(np.bincount(timesteps))
    packed_indices = step_offsets[timesteps] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    packed_codes = np.empty_like(codes)
    packed_codes[packed_indices] = codes
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True)).take(
        packed_codes, axis=0
    )
    exp_transitions = np.exp(transitions)
    ones = np.ones_like(transitions)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        """Return slices for the words at ``step`` that have a successor, and for those successors."""
        start, middle, end = step_offsets[step : step + 3].tolist()
        return slice(start, start + end - middle), slice(middle, end)

    forward = potentials / (potentials @ ones)
    backward = np.ones_like(potentials)
    for prev, curr in map(get_step_slices, range(len(step_offsets) - 2)):
        alpha = (forward[prev] @ exp_transitions) * potentials[curr]
        forward[curr] = alpha / (alpha @ ones)
    for prev, curr in map(get_step_slices, reversed(range(len(step_offsets) - 2))):
        beta = (potentials[curr] * backward[curr]) @ exp_transitions.T
        backward[prev] = beta / (beta @ ones)
    backward *= forward
    backward /= backward @ ones
    return backward.take(packed_indices, axis=0), forward.take(packed_indices, axis=0)


def _compute_gradients(
    model: LanguageTagger, batch: Words, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute log-likelihood gradients (observed minus expected counts) for the feature and transition weights."""
    ngram_features, word_features, lengths = model.features(batch.vocabulary)
    emissions = model.emissions(ngram_features, word_features, lengths)
    marginals, forward = forward_backward(
        emissions, batch.codes, batch.counts, model.transitions
    )
    observed = np.eye(len(model.languages), dtype=np.float32)[targets]

    feature_ids = np.concatenate([ngram_features.ravel(), word_features.ravel()])
    vocab_ids = np.arange(len(lengths))
    word_ids = np.concatenate(
        [
            np.tile(np.repeat(vocab_ids, lengths), len(ngram_features)),
            np.tile(vocab_ids, len(word_features)),
        ]
    )
    errors = (np.bincount(batch.codes, column) for column in (observed - marginals).T)
    weight_grad = np.column_stack(
        [
            np.bincount(feature_ids, error[word_ids], len(model.weights))
            for error in errors
        ]
    )

    successors = np.delete(np.arange(len(targets)), batch.offsets[:-1])
    exp_transitions = np.exp(model.transitions)
    prev_forward = forward[successors - 1]
    expected = exp_transitions * (
        prev_forward.T @ (marginals[successors] / (prev_forward @ exp_transitions))
    )
    return weight_grad, observed[successors - 1].T @ observed[successors] - expected


def _has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
