"""Common point of purchase analysis: detect merchants where card details were compromised.

The merchant where a card is misused is seldom the one that leaked it. A compromised merchant is
instead one whose legitimate customers have an unusually high rate of subsequent fraud.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.functions.confidence import binomial_tail_neg_log10
from cardsift.functions.exact import percent
from cardsift.operators.skew import skew_join
from cardsift.sources.scratch import materialize

LEAK_WINDOW_DAYS = 30
MIN_MERCHANT_CARDS = 20
SIGNIFICANCE_LEVEL = 0.05


def merchant_exposure(
    transactions: DataFrame,
    window_days: int = LEAK_WINDOW_DAYS,
    min_cards: int = MIN_MERCHANT_CARDS,
    significance_level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Count subsequently defrauded cards per merchant with legitimate payments from at least ``min_cards`` cards.

    A card counts as defrauded for a merchant if its first fraud occurred within ``window_days`` after a
    legitimate payment there. ``surprise`` is -log10 of the binomial p-value under the overall rate, so 3
    means p = 0.001. The ``is_suspect`` threshold is Bonferroni-corrected for the number of merchants
    tested: if none is compromised, the probability of any false positive stays below
    ``significance_level``.
    """
    txn_ts = F.col("transaction_ts")
    valid_txns = transactions.dropna(subset=["card_id", "transaction_ts"])
    frauds = valid_txns.filter(signals.is_fraud())
    first_frauds = materialize(
        frauds.groupBy("card_id").agg(F.min(txn_ts).alias("first_fraud"))
    )
    legitimate_txns = valid_txns.filter(F.col("is_fraud") == 0).dropna(
        subset="merchant_id"
    )

    window = F.make_dt_interval(days=F.lit(window_days))
    precedes_fraud = (txn_ts < F.col("first_fraud")) & (
        F.col("first_fraud") - txn_ts <= window
    )
    merchants = materialize(
        skew_join(legitimate_txns, first_frauds, "card_id")
        .groupBy("merchant_id", "card_id")
        .agg(F.bool_or(precedes_fraud).alias("defrauded"))
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("cards"),
            F.count_if("defrauded").alias("defrauded_cards"),
        )
    )

    cards = F.col("cards")
    defrauded = F.col("defrauded_cards")
    overall_pct = merchants.agg(percent(F.sum(defrauded), F.sum(cards))).scalar()
    num_tests = merchants.agg(F.count_if(cards >= min_cards)).scalar()
    score = binomial_tail_neg_log10(defrauded, cards, F.col("overall_pct") / 100)
    return (
        merchants.filter(cards >= min_cards)
        .withColumns(
            {"defrauded_pct": percent(defrauded, cards), "overall_pct": overall_pct}
        )
        .withColumns(
            {
                "surprise": F.round(score, 3),
                "is_suspect": score > F.log10(num_tests / significance_level),
            }
        )
    )
