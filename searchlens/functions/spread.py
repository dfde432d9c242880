"""Mean and sample standard deviation of integer counts, with exact comparisons."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, sqrt, try_divide

from searchlens.functions.exact import INTEGER_DECIMAL


@dataclass(frozen=True)
class CountMoments:
    """Sample size, sum and sum of squares for a column of counts.

    Counts often fall exactly on a threshold: 14 is exactly two standard deviations from the mean of
    8, 10 and 12. Using these three integers avoids floating-point error in such boundary cases.
    """

    size: Column
    total: Column
    squares: Column

    @classmethod
    def of(cls, counts: Column) -> CountMoments:
        """Aggregate a column of counts, skipping nulls."""
        values = counts.cast(INTEGER_DECIMAL)
        return cls(count(values), F.sum(values), F.sum(values * values))

    @property
    def mean(self) -> Column:
        return self.total.cast("double") / self.size

    @property
    def deviation(self) -> Column:
        """Sample standard deviation, or null for fewer than two counts."""
        return sqrt(
            try_divide(self._scatter.cast("double"), self.size * (self.size - 1))
        )

    def upper_limit(self, num_stddevs: int) -> Column:
        """Return ``mean + num_stddevs * stddev`` rounded to a long; stddev is 0 for one count."""
        return round_with_tolerance(
            self.mean + num_stddevs * coalesce(self.deviation, lit(0.0))
        )

    def is_outlier(self, value: Column, num_stddevs: int) -> Column:
        """Check if ``value`` is more than ``num_stddevs`` standard deviations from the mean."""
        scaled_diff = value.cast(INTEGER_DECIMAL) * self.size - self.total
        return (
            scaled_diff * scaled_diff * (self.size - 1)
            > self._scatter * self.size * num_stddevs**2
        )

    @property
    def _scatter(self) -> Column:
        return self.squares * self.size - self.total * self.total


def round_with_tolerance(value: Column) -> Column:
    """Round half away from zero, treating values within floating-point error of .5 as ties."""
    return F.round(F.round(value, 9)).cast("long")
