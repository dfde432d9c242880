"""Exact binomial tail probabilities and confidence bounds as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    struct,
    when,
)

_TERMS_PER_BLOCK = 4096
_BISECTION_STEPS = 32


def log_cdf(events: Column, trials: Column, rate: Column) -> Column:
    """Return the natural log probability of at most ``events`` in ``trials``, for 0 < rate < 1.

    Every term is summed, in log space to avoid underflow and in blocks to avoid building a large
    array.
    """
    log_odds = log(rate) - log1p(-rate)
    log_prob_zero = trials * log1p(-rate)

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] + log((trials - count + 1) / count) + log_odds
        total = greatest(acc["total"], term) + log1p(exp(-F.abs(acc["total"] - term)))
        return struct(term.alias("term"), total.alias("total"))

    def add_block(acc: Column, block_start: Column) -> Column:
        block_end = least(block_start + (_TERMS_PER_BLOCK - 1), events)
        return aggregate(sequence(block_start, block_end), acc, add_term)

    block_starts = sequence(lit(1), events, lit(_TERMS_PER_BLOCK))
    initial = struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return when(
        events > 0, aggregate(block_starts, initial, add_block)["total"]
    ).otherwise(log_prob_zero)


def is_significantly_below(
    events: Column, trials: Column, rate: Column, alpha: float
) -> Column:
    """Test whether the true rate is below ``rate`` at significance level ``alpha``."""
    # Short-circuit to skip the CDF sum where it would be most expensive.
    is_below_mean = events < trials * rate
    return is_below_mean & (log_cdf(events, trials, rate) <= math.log(alpha))


def upper_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Return the one-sided Clopper-Pearson bound: the lowest rejected rate, or 1 if none is."""

    def bisect_interval(interval: Column, _: Column) -> Column:
        midpoint = (interval[0] + interval[1]) / 2
        is_too_high = is_significantly_below(events, trials, midpoint, alpha)
        return when(is_too_high, array(interval[0], midpoint)).otherwise(
            array(midpoint, interval[1])
        )

    steps = sequence(lit(1), lit(_BISECTION_STEPS))
    return aggregate(steps, lit([0.0, 1.0]).cast("array<double>"), bisect_interval)[1]
