"""An interpretable risk score with fixed weights, used as the baseline for trained models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsift.functions import signals

# Scorecard parameters in log-odds: the intercept, then the weight of each signal and categorical value.
BASE_LOG_ODDS = -8.3
SIGNAL_WEIGHTS = {
    "night": 0.9,
    "overspend": 1.3,
    "size": 0.45,
    "distance": 0.012,
    "international": 1.4,
    "extra_txns": 0.55,
    "rapid_repeat": 1.1,
}
CHANNEL_WEIGHTS = {"Online": 0.9, "ATM": 0.5}
CATEGORY_WEIGHTS = {
    "Grocery": -0.6,
    "Fuel": -0.2,
    "Restaurant": -0.4,
    "Utilities": -0.8,
    "Healthcare": -0.7,
    "Apparel": 0.0,
    "Travel": 0.5,
    "Electronics": 0.9,
    "Jewelry": 1.2,
    "Gift Cards": 1.5,
    "Entertainment": 0.1,
    "Online Services": 0.4,
}
DISTANCE_CAP_KM = 250
BASELINE_TXNS_24H = 3


def _excess_over(column: str, threshold: float) -> Column:
    return F.greatest(F.col(column).cast("double") - threshold, F.lit(0.0))


def _signal_strengths() -> dict[str, Column]:
    """Return the unweighted value of each signal. A null input gives 0."""
    return {
        "night": signals.flag(signals.is_night()),
        "overspend": F.log1p(2 * _excess_over("amount_vs_card_avg", 1)),
        "size": F.log1p(_excess_over("amount", 0) / 1000),
        "distance": F.least(
            F.zeroifnull("distance_from_home_km"), F.lit(DISTANCE_CAP_KM)
        ),
        "international": F.zeroifnull("is_international"),
        "extra_txns": _excess_over("txn_count_24h", BASELINE_TXNS_24H),
        "rapid_repeat": signals.flag(signals.is_rapid_repeat()),
    }


def _lookup_weight(column: str, weights: dict[str, float]) -> Column:
    cases = [
        F.when(F.col(column) == value, weight) for value, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def rule_contributions() -> dict[str, Column]:
    """Return each scorecard term's contribution to a row's log-odds. Contributions are never null."""
    return {
        "channel": _lookup_weight("channel", CHANNEL_WEIGHTS),
        "category": _lookup_weight("merchant_category", CATEGORY_WEIGHTS),
        **{
            name: SIGNAL_WEIGHTS[name] * strength
            for name, strength in _signal_strengths().items()
        },
    }


def rule_score() -> Column:
    """Return the scorecard's fraud probability for a transaction."""
    log_odds = sum(rule_contributions().values(), F.lit(BASE_LOG_ODDS))
    return 1 / (1 + F.exp(-log_odds))


def rule_reasons() -> Column:
    """Return the scorecard terms as ``(reason, log_odds)``, sorted by descending contribution, then by name.

    Both fields are null for a term that does not increase the row's score.
    """

    def build_reason(name: str, contribution: Column) -> Column:
        reason = F.when(contribution > 0, name)
        log_odds = F.when(contribution > 0, contribution)
        return F.struct(
            (-contribution).alias("order"),
            reason.alias("reason"),
            log_odds.alias("log_odds"),
        )

    return F.sort_array(
        F.array(
            *(build_reason(name, value) for name, value in rule_contributions().items())
        )
    )
