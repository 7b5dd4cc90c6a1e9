"""Compression-based quality classification: compare how well each class's dictionary compresses a text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.batches import map_texts
from cardsift.llm.expressions import with_struct_fields
from cardsift.llm.fitting import (
    fit_logistic,
    population_weights,
    smoothed_positive_rate,
    sigmoid,
    sample_training_data,
)

COMPRESSION_LEVEL = 3
FOLDS = 3
# Compress texts in chunks. In a long stream, the text would soon act as its own dictionary.
CHUNK_BYTES = 512
# Bytes added to each denominator, so that very short texts provide only weak evidence.
SMOOTHING = 64


@dataclass(frozen=True)
class CompressionClassifier:
    """Zstandard dictionaries for bad and good text, with a logistic calibration from compression features to scores."""

    dictionaries: tuple[bytes, bytes]
    calibration: np.ndarray
    # Baseline gain: the median compression gain of good texts with the good dictionary.
    usual_gain: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good."""
        features = _clip_to_baseline_gain(
            compute_compression_features(self.dictionaries, _encode_texts(texts)),
            self.usual_gain,
        )
        return np.round(
            sigmoid(features @ self.calibration[:-1] + self.calibration[-1]), 6
        )


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    dictionary_bytes: int = 64 << 10,
    max_rows: int = 6_000,
    max_bytes: int = 12 << 20,
) -> CompressionClassifier:
    """Train on the documents that ``labels`` (doc_id, label) marks good (1) or bad (0); other labels are ignored.

    Training uses a sample of at most ``max_rows`` texts and ``max_bytes``. The calibration is fitted on
    out-of-fold features, weighted to match the class distribution of all labels. If either class has fewer
    than two examples, the model returns the smoothed positive rate for every text.
    """
    labels = labels.filter(F.col("label").isin(0, 1))
    positive_rate = smoothed_positive_rate(labels)
    texts, sample_labels = sample_training_data(docs, labels, max_rows, max_bytes)
    texts_by_class = [
        _encode_texts(texts.filter(sample_labels == label)) for label in (0, 1)
    ]
    if min(map(len, texts_by_class)) < 2:
        return CompressionClassifier(
            (b"", b""), np.array([0, 0, 0, np.log(positive_rate / (1 - positive_rate))])
        )

    features, targets = [], []
    for fold in range(FOLDS):
        fold_dictionaries = tuple(
            _train_dictionary(
                np.delete(class_texts, np.s_[fold::FOLDS]), dictionary_bytes
            )
            for class_texts in texts_by_class
        )
        for label, class_texts in enumerate(texts_by_class):
            features.append(
                compute_compression_features(
                    fold_dictionaries, class_texts[fold::FOLDS]
                )
            )
            targets += [label] * len(features[-1])
    features = np.vstack(features)
    targets = np.array(targets)
    baseline_gain = np.median(features[targets == 1, 1])
    calibration = fit_logistic(
        _clip_to_baseline_gain(features, baseline_gain),
        targets,
        population_weights(targets, positive_rate),
        1e-3,
    )
    dictionaries = tuple(
        _train_dictionary(class_texts, dictionary_bytes)
        for class_texts in texts_by_class
    )
    return CompressionClassifier(dictionaries, calibration, baseline_gain)


def score_quality(
    docs: DataFrame, model: CompressionClassifier, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability that the text is good) and ``predicted`` (1 if ``score >= threshold``).

    Texts are never truncated. Null texts are scored as empty strings, and identical texts get identical
    scores. Existing columns with these names are replaced. No shuffle is required.
    """
    scored = with_struct_fields(
        docs, map_texts(lambda texts: [model.scores(texts)], "score double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: CompressionClassifier, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts as good, with all columns unchanged."""
    return docs.filter(
        map_texts(lambda texts: [model.scores(texts)], "score double").score
        >= threshold
    )


def compute_compression_features(
    dictionaries: tuple[bytes, bytes], texts: np.ndarray
) -> np.ndarray:
    """Compute three compression features per text.

    1. The relative gain of the good dictionary over the bad one. This is the main signal.
    2. Its relative gain over no compression. This detects repetitions of good words, which both dictionaries
       compress about equally well.
    3. The smoothed inverse length. This indicates when a text is too short for either gain to be reliable.
    """
    bad_sizes, good_sizes = (
        _compressed_sizes(dictionary, texts) for dictionary in dictionaries
    )
    raw_sizes = np.fromiter(map(len, texts), float, len(texts))
    gains = (
        (sizes - good_sizes) / (sizes + good_sizes + SMOOTHING)
        for sizes in (bad_sizes, raw_sizes)
    )
    return np.column_stack([*gains, SMOOTHING / (raw_sizes + SMOOTHING)])


def _clip_to_baseline_gain(features: np.ndarray, baseline_gain: float) -> np.ndarray:
    """Keep only the compression gain above the baseline, so that incompressible random bytes are not rewarded."""
    return np.column_stack(
        [features[:, 0], np.maximum(features[:, 1] - baseline_gain, 0), features[:, 2]]
    )


def _compressed_sizes(dictionary: bytes, texts: np.ndarray) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    return np.fromiter(
        (
            sum(map(len, map(compressor.compress, _split_into_chunks(text))))
            for text in texts
        ),
        float,
        len(texts),
    )


def _train_dictionary(texts: np.ndarray, dictionary_bytes: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text)]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, chunks, k=50, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough data to train a dictionary, so fall back to using the raw text as one.
        return b"\n".join(texts)[-dictionary_bytes:]


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def _encode_texts(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
