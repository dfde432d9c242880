"""Column expressions for text processing. Whitespace and case handling are ASCII-only."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    transform,
    translate,
    when,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` when the text is pure ASCII."""
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def build_window_slices(words: Column, length: int) -> list[Column]:
    """Return ``length`` equal-sized arrays, where array i holds word i of each sliding window."""
    n_windows = greatest(size(words) - (length - 1), lit(0))
    return [F.slice(words, i + 1, n_windows).alias(f"word_{i}") for i in range(length)]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it for each array element."""
    return transform(array(value), func)[0]
