"""Quality rules with adaptive thresholds per language and source. Built-in Spark functions only."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.llm.expressions import let, sanitize_text
from cardsift.operators.skew import skew_join
from cardsift.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PCT = 30
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each signal is (numerator, denominator, minimum interquartile range). The minimum is needed because most
# documents have no symbols or repeats, and an IQR of zero would reject any document with even one.
SIGNALS = {
    "word_length": ("word_chars", "n_words", 1.0),
    "symbol_share": ("n_symbols", "word_chars", 0.02),
    "capital_share": ("n_capitals", "word_chars", 0.08),
    "letter_share": ("n_letters", "word_chars", 0.08),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.15),
    "repeat_share": ("n_repeat_words", "n_words", 0.08),
    "stutter_share": ("n_stutters", "n_words", 0.06),
}

# This bucket growth factor keeps quantiles within 1% relative error. Values below the minimum are clamped to it.
BUCKET_GROWTH = 1.02
MIN_SKETCH_VALUE = 1e-4


def apply_quality_rules(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Return ``doc_id``, the ``COUNTS``, ``base_failed``, ``kept`` and ``outliers`` for each input row.

    ``base_failed`` flags texts that fail the global length or repetition threshold. ``outliers`` lists the signals
    outside the inclusive bounds that ``compute_outlier_bounds`` gives for the row's language and source.
    ``kept`` is true if the row passes both checks.

    The full text is evaluated. Null or empty text has no words and fails the base rule. A null language or source
    forms its own group. Duplicate rows are each counted and evaluated, and other columns are ignored.
    """
    counts_df = materialize(compute_text_counts(docs))
    bounds_df = compute_outlier_bounds(
        materialize(build_signal_sketches(counts_df)), iqr_multiplier, min_documents
    )
    keyed_bounds = materialize(
        bounds_df.select(
            _null_safe_join_key("lang", "source").alias("stratum"), "limits"
        )
    )
    joined = skew_join(
        counts_df.withColumn("stratum", _null_safe_join_key("lang", "source")),
        keyed_bounds,
        "stratum",
    )

    def flag_outlier(name: str) -> Column:
        bounds = F.col("limits")[name]
        return F.when(~_signal_ratio(name).between(bounds.low, bounds.high), name)

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * n_words
    )
    outliers = F.array_compact(F.array(*map(flag_outlier, SIGNALS)))
    passed = ~base_failed & (F.size(outliers) == 0)
    result_columns = {"base_failed": base_failed, "kept": passed, "outliers": outliers}
    return joined.withColumns(result_columns).select("doc_id", *COUNTS, *result_columns)


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the per-row counts used to compute the signals."""

    def build_counts(
        text: Column, words: Column, lines: Column, characters: Column
    ) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(characters),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": F.length(F.regexp_replace(characters, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": F.regexp_count(characters, F.lit(r"\p{Lu}")),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def split_and_count(text: Column) -> Column:
        return let(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
            lambda lines: let(
                F.regexp_extract_all(text, F.lit(WORD), 0),
                lambda words: let(
                    F.array_join(words, ""),
                    lambda characters: build_counts(text, words, lines, characters),
                ),
            ),
        )

    counts_df = docs.select(
        "doc_id",
        "lang",
        "source",
        let(sanitize_text(), split_and_count).alias("counts"),
    )
    return counts_df.select("doc_id", "lang", "source", "counts.*")


def build_signal_sketches(counts_df: DataFrame) -> DataFrame:
    """Build quantile sketches ``(lang, source, signal, bucket, documents)`` over texts with at least one word.

    Each sketch is a log-scale histogram (Masson, Rim and Lee, "DDSketch", VLDB 2019) of a few hundred
    rows, regardless of document count. Sketches merge by summing counts, so tasks pre-aggregate them
    before the shuffle, and sketches from different batches can be combined with ``unionByName``.
    """
    ratios = counts_df.filter(F.col("n_words") > 0).select(
        "lang", "source", *(_signal_ratio(n).alias(n) for n in SIGNALS)
    )
    bucket = F.rint(
        F.log(F.greatest("value", F.lit(MIN_SKETCH_VALUE))) / math.log(BUCKET_GROWTH)
    ).cast("int")
    return (
        ratios.unpivot(["lang", "source"], list(SIGNALS), "signal", "value")
        .groupBy("lang", "source", "signal", bucket.alias("bucket"))
        .agg(F.count("*").alias("documents"))
    )


def compute_outlier_bounds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Return ``(lang, source, limits)`` with ``low`` and ``high`` bounds for each signal.

    Bounds lie ``iqr_multiplier`` IQRs beyond the quartiles. Groups with fewer than ``min_documents`` fall back to
    the merged sketch for their language, or to the corpus-wide sketch if the language is also too small.
    """
    group_key = _null_safe_join_key("lang", "source")
    lang_key = _null_safe_join_key("lang")
    corpus_key = F.lit("all")
    merged = (
        sketches.withColumn(
            "stratum", F.explode(F.array(group_key, lang_key, corpus_key))
        )
        .groupBy("stratum", "signal", "bucket")
        .agg(F.sum("documents").alias("documents"))
    )
    window = Window.partitionBy("stratum", "signal")
    ranked = merged.withColumns(
        {
            "rank": F.sum("documents").over(window.orderBy("bucket")),
            "total": F.sum("documents").over(window),
        }
    )

    def quantile(q: float) -> Column:
        return F.pow(
            BUCKET_GROWTH,
            F.min(F.when(F.col("rank") >= q * F.col("total"), F.col("bucket"))),
        )

    min_iqrs = F.create_map(
        *(
            F.lit(value)
            for name, (*_, min_iqr) in SIGNALS.items()
            for value in (name, min_iqr)
        )
    )
    margin = iqr_multiplier * F.greatest(
        quantile(0.75) - quantile(0.25), min_iqrs[F.col("signal")]
    )
    bounds = F.struct(
        (quantile(0.25) - margin).alias("low"), (quantile(0.75) + margin).alias("high")
    )
    bounds_df = materialize(
        ranked.filter(
            (F.col("total") >= min_documents) | (F.col("stratum") == corpus_key)
        )
        .groupBy("stratum", "signal")
        .agg(bounds.alias("fence"))
        .groupBy("stratum")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", "fence"))).alias(
                "limits"
            )
        )
    )
    corpus_bounds = (
        bounds_df.filter(F.col("stratum") == corpus_key).select("limits").scalar()
    )
    return (
        sketches.select(
            "lang", "source", group_key.alias("own"), lang_key.alias("language")
        )
        .distinct()
        .join(bounds_df.toDF("own", "own_limits"), "own", "left")
        .join(bounds_df.toDF("language", "language_limits"), "language", "left")
        .select(
            "lang",
            "source",
            F.coalesce("own_limits", "language_limits", corpus_bounds).alias("limits"),
        )
    )


def _signal_ratio(name: str) -> Column:
    numerator, denominator, _ = SIGNALS[name]
    return F.try_divide(numerator, denominator)


def _null_safe_join_key(*columns: str) -> Column:
    """Build a non-null join key that distinguishes null from any string value."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once in the text."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.window.isin(
                F.get(sorted_ngrams, i - 1).window, F.get(sorted_ngrams, i + 1).window
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        sorted_ngrams = F.sort_array(indexed_ngrams)
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    ngrams = F.transform(
        starts,
        lambda i: F.concat_ws(" ", *(words[i + k] for k in range(REPEAT_WINDOW))),
    )
    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(ngrams, count_from_ngrams)
    )
