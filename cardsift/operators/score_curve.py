"""Cumulative counts and fraud amounts at each score threshold, used by all ranking metrics.

Functions that take scores expect a score ``p``, a label ``is_fraud``, an ``amount`` and non-null
``by`` columns. Each ``by`` group, such as a model, is processed independently.
"""

from collections.abc import Sequence
from math import inf, nextafter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.functions.exact import total
from cardsift.operators.ordering import with_band
from cardsift.operators.skew import broadcast_if_small, coalesce_for_sketch
from cardsift.session import shuffle_partitions

# The same measures at three levels: per curve point, cumulative from the highest score, and group total.
POINT_COLUMNS = ("txns", "frauds", "fraud_amount")
CUMULATIVE_COLUMNS = ("flagged", "caught_fraud", "caught_amount")
TOTAL_COLUMNS = ("scored", "all_frauds", "all_fraud_amount")

MIN_BANDS = 64
MAX_BANDS = 10_000


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a non-null score and a valid label."""
    return scores.filter(F.col("p").isNotNull() & signals.is_labelled())


def point_aggregates() -> list[Column]:
    """Build the aggregate expressions that compute ``POINT_COLUMNS`` from scored rows."""
    aggregates = (
        F.count("*"),
        F.count_if(signals.is_fraud()),
        total(signals.fraud_money()),
    )
    return [expr.alias(name) for expr, name in zip(aggregates, POINT_COLUMNS)]


def with_cumulative_totals(
    steps: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``CUMULATIVE_COLUMNS`` and ``TOTAL_COLUMNS``. The number of points per group must be bounded."""
    window = Window.partitionBy(*by)
    running_totals = {
        name: F.sum(measure).over(window.orderBy(F.desc(order_col)))
        for measure, name in zip(POINT_COLUMNS, CUMULATIVE_COLUMNS)
    }
    return steps.withColumns(
        running_totals
        | {
            name: F.sum(measure).over(window)
            for measure, name in zip(POINT_COLUMNS, TOTAL_COLUMNS)
        }
    )


def score_curve(scores: DataFrame, by: Sequence[str], predicate: Column) -> DataFrame:
    """Compute the exact curve points matching ``predicate``, with one row per group and distinct score.

    Scores are bucketed into quantile bands, which form a small, coarse curve with the same columns.
    Single-score bands, which cover all heavily tied scores, are already exact points. Other bands are
    pruned by ``predicate``, then shuffled once and sorted, each within a single task. ``predicate``
    must therefore be true for a band whenever it is true for any score in that band.
    """
    banded_scores = _with_bands(filter_labelled_scores(scores))
    band_keys = [*by, "band"]
    output_columns = [*by, "p", *POINT_COLUMNS, *CUMULATIVE_COLUMNS, *TOTAL_COLUMNS]
    score_aggregates = F.max("p").alias("p"), (F.min("p") < F.max("p")).alias("mixed")
    band_totals = banded_scores.groupBy(*band_keys).agg(
        *point_aggregates(), *score_aggregates
    )
    coarse_curve = broadcast_if_small(
        with_cumulative_totals(band_totals, by, "band").filter(predicate)
    )
    preceding_totals = (
        (F.col(name) - F.col(measure)).alias(name)
        for measure, name in zip(POINT_COLUMNS, CUMULATIVE_COLUMNS)
    )
    offsets = coarse_curve.filter("mixed").select(
        *band_keys, *preceding_totals, *TOTAL_COLUMNS
    )

    band_window = (
        Window.partitionBy(*band_keys)
        .orderBy(F.desc("p"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    refined_curve = (
        banded_scores.join(offsets, band_keys, "left_semi")
        .repartition(*band_keys)
        .groupBy(*band_keys, "p")
        .agg(*point_aggregates())
        .withColumn(
            "inside",
            F.struct(
                *(
                    F.sum(measure).over(band_window).alias(measure)
                    for measure in POINT_COLUMNS
                )
            ),
        )
        .join(offsets, band_keys)
        .withColumns(
            {
                name: F.col(name) + F.col("inside")[measure]
                for measure, name in zip(POINT_COLUMNS, CUMULATIVE_COLUMNS)
            }
        )
        .filter(predicate)
    )
    return refined_curve.select(*output_columns).unionByName(
        coarse_curve.filter(~F.col("mixed")).select(*output_columns)
    )


def _with_bands(scores: DataFrame) -> DataFrame:
    """Add a ``band`` increasing with score. Each quantile value gets its own band; boundaries never affect results."""
    num_bands = min(max(shuffle_partitions(scores.sparkSession), MIN_BANDS), MAX_BANDS)
    quantiles = coalesce_for_sketch(scores).approxQuantile(
        "p", [i / num_bands for i in range(1, num_bands)], 0.25 / num_bands
    )
    return with_band(
        scores,
        F.col("p"),
        [*quantiles, *(nextafter(p, inf) for p in quantiles)],
        "band",
    )
