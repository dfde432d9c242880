"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "words",
    "row",
    "key",
    "salt",
    "size",
    "digest",
    "kept",
    "text_hash",
    "a.b",
    "count",
)

# Null IDs and text, blank text, unusual whitespace and Unicode, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (
        9004,
        "ÉCOLE İstanbul ΟΔΟΣ straße no\u00a0break em\u2003space \x1c\x85 😀 nul\x00l",
    ),
    (9005, "twice the same row"),
    (9005, "twice the same row"),
    (9006, "one id"),
    (9006, "but two texts"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
]


def create_df(
    spark: SparkSession, rows: Sequence[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with the given columns plus ``CONFLICTING_COLUMNS``."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    return create_df(
        spark,
        rows,
        doc_id=pa.int64(),
        **dict.fromkeys(("text", *extra_columns), pa.string()),
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def assign_ids(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def uses_python_execution(plans: Iterable[str]) -> bool:
    return any(re.search("Python|Pandas|Arrow|ExistingRDD", plan) for plan in plans)
