"""Group defrauded cards into cases for investigators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.operators.components import connected_components
from cardsift.operators.skew import skew_join
from cardsift.sources.scratch import materialize


def build_fraud_cases(transactions: DataFrame) -> DataFrame:
    """Return one row per defrauded card, with its case id and case size.

    Cards with fraud at the same merchant on the same day are linked, and a case is a connected component,
    identified by its minimum card id. Each card gets an edge only to the minimum card id of a
    merchant-day, which gives the same components as linking all pairs, with one edge per card.
    """
    fraud_counts = materialize(
        transactions.filter(signals.is_fraud())
        .dropna(subset=["card_id", "merchant_id", "transaction_ts"])
        .groupBy(
            "card_id",
            F.concat_ws(" ", signals.txn_date(), "merchant_id").alias("scene"),
        )
        .agg(F.count("*").alias("frauds"))
    )
    hubs = fraud_counts.groupBy("scene").agg(F.min("card_id").alias("b"))
    edges = skew_join(fraud_counts, hubs, "scene", "inner").select(
        F.col("card_id").alias("a"), "b"
    )

    cards = materialize(
        fraud_counts.groupBy("card_id")
        .agg(F.sum("frauds").alias("frauds"))
        .join(
            connected_components(edges).withColumnRenamed("node", "card_id"),
            "card_id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "card_id"))
    )
    cases = cards.groupBy("component").agg(
        F.min("card_id").alias("case_id"),
        F.count("*").alias("case_cards"),
        F.sum("frauds").alias("case_frauds"),
    )
    return skew_join(cards, cases, "component", "inner").select(
        "card_id", "case_id", "case_cards", "case_frauds"
    )
