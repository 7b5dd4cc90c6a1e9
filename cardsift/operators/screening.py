"""Backtest the screening rules recommended by the fraud report."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.functions.exact import percent, total
from cardsift.operators.ordering import with_row_number
from cardsift.operators.skew import skew_join
from cardsift.operators.tallies import MEASURES, to_measures, roll_up
from cardsift.sources.scratch import materialize

RESALE_CATEGORIES = ("Gift Cards", "Jewelry", "Electronics")
HIGH_VALUE_AMOUNT = 5000


def screening_rules() -> dict[str, Column]:
    """Return the row-level screening rules, which need no card history."""
    return {
        "online_not_present": (F.col("channel") == "Online")
        & (F.col("card_present") == 0),
        "night": signals.is_night(),
        "international_velocity": (F.col("is_international") == 1)
        & signals.is_high_velocity(),
    }


def _first_high_value_counts(measures: DataFrame) -> DataFrame:
    """Aggregate high-value purchases that are a card's first purchase in a resale category.

    Both sides are aggregated before the join to avoid skew from high-volume cards.
    """
    join_keys = ["card_id", "merchant_category", "transaction_ts"]
    resale_purchases = measures.filter(
        F.col("merchant_category").isin(*RESALE_CATEGORIES)
    ).dropna(subset=join_keys)
    first_purchases = resale_purchases.groupBy("card_id", "merchant_category").agg(
        F.min("transaction_ts").alias("transaction_ts")
    )
    high_value_totals = roll_up(
        resale_purchases.filter(F.col("amount") >= HIGH_VALUE_AMOUNT), *join_keys, "any"
    )
    return high_value_totals.join(first_purchases, join_keys, "left_semi")


def backtest_rules(transactions: DataFrame) -> DataFrame:
    """Evaluate each screening rule, and all rules combined, on labelled transactions."""
    row_rules = {
        name: signals.flag(rule) == 1 for name, rule in screening_rules().items()
    }
    row_rules["any"] = reduce(or_, row_rules.values())
    measures = to_measures(transactions.filter(signals.is_labelled())).withColumns(
        row_rules
    )

    # To avoid double counting, a first purchase counts toward "any" only if no other rule flagged it.
    first_purchases = _first_high_value_counts(measures).select(
        F.lit(True).alias("first_high_value"), (~F.col("any")).alias("any"), *MEASURES
    )
    rule_totals = roll_up(measures, *row_rules).withColumn(
        "all_frauds", F.col("fraud_txns")
    )

    def build_rule_metrics(rule: str) -> Column:
        source_columns = {
            "flagged": "txns",
            "caught_fraud": "fraud_txns",
            "caught_amount": "fraud_amount",
        }
        return F.struct(
            F.lit(rule).alias("rule_name"),
            *(
                total(F.when(F.col(rule), F.col(measure))).alias(name)
                for name, measure in source_columns.items()
            ),
        )

    rule_metrics = F.array(*map(build_rule_metrics, ["first_high_value", *row_rules]))
    return (
        rule_totals.unionByName(first_purchases, allowMissingColumns=True)
        .agg(rule_metrics.alias("outcomes"), F.sum("all_frauds").alias("all_frauds"))
        .select(F.inline("outcomes"), "all_frauds")
        .withColumns(
            {
                "caught_amount": F.col("caught_amount").cast("double"),
                "precision_pct": percent(F.col("caught_fraud"), F.col("flagged")),
                "recall_pct": percent(F.col("caught_fraud"), F.col("all_frauds")),
            }
        )
        .drop("all_frauds")
    )


def with_rule_hit(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``rule_hit``, true if any rule flags the row. ``history`` determines first purchases and must include ``df``."""
    category = F.col("merchant_category")
    is_resale = category.isin(*RESALE_CATEGORIES) & F.col("card_id").isNotNull()
    first_timestamps = (
        F.min(F.when(category == name, F.col("transaction_ts")))
        for name in RESALE_CATEGORIES
    )
    first_ts_by_category = F.map_from_arrays(
        F.lit(list(RESALE_CATEGORIES)), F.array(*first_timestamps)
    ).alias("first_uses")
    first_purchases = (
        history.filter(is_resale).groupBy("card_id").agg(first_ts_by_category)
    )

    # Only the few high-value resale purchases need card history; other rows skip the join to avoid a shuffle.
    needs_history = (
        signals.flag(is_resale & (F.col("amount") >= HIGH_VALUE_AMOUNT)) == 1
    )
    joined = df.filter(~needs_history).unionByName(
        skew_join(df.filter(needs_history), first_purchases, "card_id"),
        allowMissingColumns=True,
    )
    rule_hit = reduce(
        or_,
        screening_rules().values(),
        F.col("first_uses")[category] == F.col("transaction_ts"),
    )
    return joined.select(*df.columns, (signals.flag(rule_hit) == 1).alias("rule_hit"))


def compare_policies(scores: DataFrame, pct: int = 1) -> DataFrame:
    """Compare five review policies on labelled rows that have a score ``p`` and a ``rule_hit`` flag.

    The policies are the top ``pct`` percent (``model``), ``rules``, ``both``, ``either``, and the model's queue
    extended to the size of ``either`` (``model_same_size``), which is the baseline for the combined policy.
    """
    df = materialize(
        scores.select("p", "rule_hit", "is_fraud", signals.fraud_money().alias("lost"))
    )
    ranked = with_row_number(df, [F.desc("p"), F.xxhash64(*df.columns)], "place")
    model_hit = F.col("place") <= (df.count() * pct + 99) // 100
    rule_hit = F.col("rule_hit")
    policies = {
        "model": model_hit,
        "rules": rule_hit,
        "both": model_hit & rule_hit,
        "either": model_hit | rule_hit,
    }
    policies["model_same_size"] = (
        F.col("place") <= ranked.filter(policies["either"]).count()
    )

    def build_policy_metrics(policy: str, is_flagged: Column) -> Column:
        return F.struct(
            F.lit(policy).alias("policy"),
            F.count("*").alias("test_rows"),
            F.count_if(signals.is_fraud()).alias("test_frauds"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(is_flagged & signals.is_fraud()).alias("caught_fraud"),
            total(F.when(is_flagged, F.col("lost")))
            .cast("double")
            .alias("caught_amount"),
        )

    policy_metrics = ranked.agg(
        F.array(*(build_policy_metrics(*policy) for policy in policies.items())).alias(
            "outcomes"
        )
    )
    caught_fraud = F.col("caught_fraud")
    return policy_metrics.select(F.inline("outcomes")).withColumns(
        {
            "precision_pct": percent(caught_fraud, F.col("flagged")),
            "recall_pct": percent(caught_fraud, F.col("test_frauds")),
        }
    )
