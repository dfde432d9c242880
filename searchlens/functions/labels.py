"""Column expressions that map conditions and numeric values to labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def first_matching_label(
    cases: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, treating null conditions as false."""
    (label, condition), *remaining_cases = cases
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def label_by_threshold(
    value: Column | str, thresholds: Mapping[str, float], default: str | None
) -> Column:
    """Return the label of the highest threshold that the value strictly exceeds."""
    value = col(value) if isinstance(value, str) else value
    sorted_labels = sorted(thresholds, key=thresholds.__getitem__, reverse=True)
    return first_matching_label(
        ((label, value > thresholds[label]) for label in sorted_labels), default
    )


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))
