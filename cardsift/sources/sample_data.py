"""Synthetic transactions at any scale, for trying the library where real data is not allowed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.rule_score import rule_score
from cardsift.functions.signals import flag
from cardsift.operators.quality import AGE_RANGE, CATEGORIES, CHANNELS, STATES
from cardsift.schemas import TRANSACTION

TXNS_PER_CARD = 12
TXNS_PER_MERCHANT = 200
SECONDS_PER_YEAR = 365 * 24 * 3600


def sample_transactions(
    spark: SparkSession, num_rows: int, seed: int = 1, year: int = 2025
) -> DataFrame:
    """Generate a year of valid transactions in time order, using the rule score as the fraud probability.

    Values are derived from hashes of the seed and row ID, so the data does not depend on partitioning.
    """

    def uniform(salt: str, key_col: str = "id") -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(key_col, F.lit(f"{salt}/{seed}")), 12) + 0.5
        ) / 2**52

    def random_int(upper_bound: int, draw: Column) -> Column:
        return F.floor(draw * upper_bound)

    def random_choice(values: Sequence[str], draw: Column) -> Column:
        return F.lit(list(values))[random_int(len(values), draw).cast("int")]

    def exponential(salt: str, mean: Column | float) -> Column:
        return -F.log(uniform(salt)) * mean

    def log_logistic(salt: str, median: float, spread: float) -> Column:
        return median * F.pow(1 / uniform(salt) - 1, spread)

    def format_id(prefix: str, number: Column) -> Column:
        return F.concat(
            F.lit(prefix), F.lpad(number.cast("string"), len(str(num_rows)), "0")
        )

    min_age, max_age = AGE_RANGE
    offset_seconds = F.floor(
        (F.col("id") + uniform("time")) * (SECONDS_PER_YEAR / num_rows)
    )
    is_online = F.col("channel") == "Online"
    base_columns = {
        "transaction_id": format_id("T", F.col("id")),
        "transaction_ts": F.lit(f"{year}-01-01").cast("timestamp_ntz")
        + F.make_dt_interval(secs=offset_seconds),
        "card_id": format_id(
            "C", random_int(num_rows // TXNS_PER_CARD, uniform("card"))
        ),
        "merchant_id": format_id(
            "M", random_int(num_rows // TXNS_PER_MERCHANT, uniform("merchant"))
        ),
        "merchant_category": random_choice(CATEGORIES, uniform("category")),
        "channel": random_choice(CHANNELS, uniform("channel")),
    }
    feature_columns = {
        "customer_age": min_age
        + random_int(max_age - min_age + 1, uniform("age", "card_id")),
        "customer_state": random_choice(STATES, uniform("state", "card_id")),
        "amount": F.round(1 + log_logistic("amount", 800, 0.55), 2),
        "card_present": flag(~is_online),
        "distance_from_home_km": F.round(
            exponential("distance", F.when(is_online, 60).otherwise(10)), 1
        ),
        "txn_count_24h": 1 + F.floor(exponential("count", 1.5)),
        "minutes_since_last_txn": F.round(1 + log_logistic("gap", 400, 1.0), 1),
        "is_international": flag(uniform("abroad") < 0.04),
        "amount_vs_card_avg": F.round(0.01 + log_logistic("ratio", 1, 0.3), 2),
    }
    return (
        spark.range(num_rows)
        .withColumns(base_columns)
        .withColumns(feature_columns)
        .withColumn("is_fraud", flag(uniform("label") < rule_score()))
        .select(*(F.col(field.name).cast(field.dataType) for field in TRANSACTION))
    )
