"""Convert raw documents to training tokens: filter by quality, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of the corpus tables. All stages except the last preserve the columns of ``docs``, including extra ones,
and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.batches import SMALL_SLICE_BYTES
from cardsift.llm.compression import drop_low_quality
from cardsift.llm.forest import drop_near_duplicates
from cardsift.llm.jobs import train_quality_model
from cardsift.llm.pieces import PieceTokenizer, encode_pieces
from cardsift.llm.pii import fit_span_classifier, mask_personal_data
from cardsift.llm.tables import read_corpus_table
from cardsift.llm.tiling import drop_contaminated
from cardsift.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a compression classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no words or no ID are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a benchmark item, in any order. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    masked = mask_personal_data(docs, fit_span_classifier(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``n_tokens``, ``ids`` and byte ``bounds``. Null text yields only the EOS token."""
    # Use small slices because earlier stages have already grown each executor's heap to its maximum size.
    encoded = encode_pieces(docs, PieceTokenizer.load(), slice_bytes=SMALL_SLICE_BYTES)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "bounds"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
