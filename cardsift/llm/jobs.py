"""Jobs that apply the text operators to a directory of corpus tables. Each job returns one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.compression import (
    CompressionClassifier,
    fit_compression_classifier,
    score_quality,
)
from cardsift.llm.forest import LSHForestConfig, find_near_duplicate_groups
from cardsift.llm.labelers import DETECTORS
from cardsift.llm.language import fit_language_tagger, tag_languages
from cardsift.llm.pieces import PieceTokenizer, encode_pieces
from cardsift.llm.pii import find_personal_data, fit_span_classifier
from cardsift.llm.quality_rules import apply_quality_rules
from cardsift.llm.tables import read_corpus_table
from cardsift.llm.tiling import contamination_report
from cardsift.llm.toxicity import fit_toxicity_classifier, score_toxicity

# The fold held out from training for each model, as (number of folds, fold index).
LANGUAGE_FOLD = (3, 1)
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (3, 1)


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether the document is in the given fold, based on the CRC-32 of its id cast to a string."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its per-language word segments from its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tagged = tag_languages(
        docs, fit_language_tagger(docs.filter(~held_out(*LANGUAGE_FOLD)))
    )
    return tagged.select(
        "doc_id", held_out(*LANGUAGE_FOLD), "lang_pred", "score", "segments"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the base spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span.base)
    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *(count_base_spans(detector.kind) for detector in DETECTORS if detector.base),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    """Train the compression classifier on the quality labels outside ``QUALITY_FOLD``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_compression_classifier(
        docs, _read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality, and the prediction at a threshold of 0.3."""
    scored = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        train_quality_model(spark, data_dir),
        0.3,
    )
    return scored.select("doc_id", held_out(*QUALITY_FOLD), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark items, and which item it overlaps most."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(docs, PieceTokenizer.load(model_path), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction at a threshold of 0.7, and top contributing word."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_classifier(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    )
    scored = score_toxicity(docs, model, 0.7)
    return scored.select(
        "doc_id", held_out(*TOXICITY_FOLD), "score", "predicted", "worst_word"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it meets the thresholds for its language and source."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 over two-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        LSHForestConfig(shingle_words=2),
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout_fold: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out(*holdout_fold)
    )
    return labels.select("doc_id", F.col(label_col).alias("label"))
