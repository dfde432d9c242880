"""Tests that check rounding and outlier thresholds against exact rational arithmetic."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col, lit

from searchlens.functions.exact import percent, prorate
from searchlens.functions.spread import CountMoments
from tests.building import create_df
from tests.comparing import collect_as_map, collect_sorted_rows


def round_half_away_from_zero(value: Fraction, digits: int) -> Fraction:
    units = math.floor(abs(value) * 10**digits + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**digits)


def test_prorate_rounds_from_exact_value(spark):
    rng = random.Random(1)
    cases = [(500, 1, 1), (-500, 1, 1), (1500, 1, 3), (500, 10**12 - 1, 10**12)]
    for _ in range(2000):
        whole = rng.randint(1, 10 ** rng.randint(1, 12))
        cases.append((rng.randint(-(10**15), 10**15), rng.randint(0, whole), whole))
    rows = (
        {
            "n": n,
            "amount": Decimal(unscaled_amount).scaleb(-9),
            "part": part,
            "whole": whole,
        }
        for n, (unscaled_amount, part, whole) in enumerate(cases)
    )
    shares = create_df(
        spark, rows, "n int, amount decimal(38,9), part long, whole long"
    ).withColumn("share", prorate("amount", col("part"), col("whole"), 6))
    assert collect_as_map(shares, "n", "share") == {
        n: round_half_away_from_zero(Fraction(unscaled_amount * part, whole * 10**9), 6)
        for n, (unscaled_amount, part, whole) in enumerate(cases)
    }


def test_percent_rounds_half_away_from_zero(spark):
    expected = [(-201, 20_000, -1.01), (0, 0, None), (1, 3, 33.33), (201, 20_000, 1.01)]
    rows = ({"part": part, "whole": whole} for part, whole, _ in expected)
    counts = create_df(spark, rows, "part long, whole long")
    assert (
        collect_sorted_rows(counts.withColumn("pct", percent("part", "whole")))
        == expected
    )


def test_count_at_threshold_is_not_an_outlier(spark):
    counts = create_df(spark, ({"n": n} for n in (8, 10, 12, None)), "n long")
    moments = CountMoments.of(col("n"))
    outlier_flags = (
        moments.is_outlier(lit(n), 2).alias(f"is_{n}") for n in (5, 6, 14, 15)
    )
    result_df = counts.agg(moments.upper_limit(3).alias("limit"), *outlier_flags)
    assert collect_sorted_rows(result_df) == [(16, True, False, False, True)]
