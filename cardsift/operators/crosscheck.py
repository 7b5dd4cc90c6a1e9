"""Independently recompute and reconcile channel totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.exact import to_money


def recount_channels(df: DataFrame) -> DataFrame:
    """Return transaction count, fraud count and fraud amount per channel, by descending fraud count.

    To be an independent check, this shares no logic with the summaries: it detects headers by
    their content, and counts rows labelled 1 rather than summing labels. A channel without
    fraud has a null amount.
    """
    is_fraud = F.col("is_fraud") == 1
    return (
        df.filter(~F.col("transaction_id").isin("", "transaction_id"))
        .groupBy("channel")
        .agg(
            F.count("*").alias("txns"),
            F.count_if(is_fraud).alias("fraud_txns"),
            F.sum(F.when(is_fraud, to_money(F.col("amount"))))
            .cast("double")
            .alias("fraud_amount"),
        )
        .orderBy(F.desc("fraud_txns"), "channel")
    )


def compare_channels(a: DataFrame, b: DataFrame) -> DataFrame:
    """Full outer join two tables of ``channel, txns, fraud_txns`` and add a ``status`` per channel.

    The status is ``only_a``, ``only_b``, ``equal`` or ``different``. The join is null-safe.
    """
    counts_match = (F.col("a.txns") == F.col("b.txns")) & (
        F.col("a.fraud_txns") == F.col("b.fraud_txns")
    )
    status = (
        F.when(F.col("b.txns").isNull(), "only_a")
        .when(F.col("a.txns").isNull(), "only_b")
        .when(counts_match, "equal")
        .otherwise("different")
    )
    joined = a.alias("a").join(
        b.alias("b"), F.col("a.channel").eqNullSafe(F.col("b.channel")), "full"
    )
    return joined.select(
        F.coalesce("a.channel", "b.channel").alias("channel"),
        *(
            F.col(f"{side}.{metric}").alias(f"{metric}_{side}")
            for side in "ab"
            for metric in ("txns", "fraud_txns")
        ),
        status.alias("status"),
    )
