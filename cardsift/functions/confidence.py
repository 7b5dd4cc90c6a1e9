"""Confidence bounds and significance tests that distinguish high rates from small-sample noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.96


def wilson_lower_pct(successes: Column, trials: Column, z: float = Z_95) -> Column:
    """Return the lower bound of the Wilson score interval as a percentage. ``trials`` must be positive."""
    n = trials.cast("double")
    rate = successes / n
    margin = z * F.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))
    return 100 * ((rate + z * z / (2 * n) - margin) / (1 + z * z / n))


def binomial_tail_neg_log10(successes: Column, trials: Column, rate: Column) -> Column:
    """Return -log10 of the binomial upper-tail p-value, or 0 unless the observed rate exceeds ``rate``.

    The p-value is never underestimated. The first term of the tail is bounded by Stirling's formula and the rest by
    a geometric series. The bound is accurate to a few percent in the far tail, where accuracy matters.
    """
    n = trials.cast("double")
    failures = trials - successes
    divergence = successes * F.log(successes / (n * rate)) + F.zeroifnull(
        failures * F.log(failures / (n * (1 - rate)))
    )
    first_term = F.when(
        failures > 0, 1 / F.sqrt(2 * F.pi() * successes * failures / n)
    ).otherwise(1)
    series = (successes + 1) * (1 - rate) / (successes + 1 - (n + 1) * rate)
    neg_log10_p = divergence / F.log(F.lit(10)) - F.log10(
        F.least(first_term * series, F.lit(1))
    )
    return F.when(successes / n > rate, neg_log10_p).otherwise(0.0)
