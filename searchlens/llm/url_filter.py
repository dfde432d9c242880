"""Classify URLs against allow and block rules using an equi-join on short hash prefixes.

Each URL is expanded into lookup expressions that combine a host suffix with a path prefix, limited
to the shapes (host label count and path length) that occur in the rules. The first bytes of an
expression's SHA-256 are the join key for candidate rules, the full digest confirms a match, and
precedence decides between matches. The cost per URL therefore does not grow with the rule count.

Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    sequence,
    sha2,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    zip_with,
)

from searchlens.llm.frames import column, join_lookup
from searchlens.llm.text import lower_ascii

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or
    any subdomain whose path starts with the rule's path; a null path matches every path. The
    longest rule takes precedence, then the longer host, then block over allow. Unmatched pages get
    a null rule and the default verdict. Rules with no host, an unknown verdict, or a path that does
    not start with a slash are ignored.

    Returns one row per input row, so duplicate rows and null ids are preserved and empty input
    gives empty output. A null URL, or one without ``://``, has an empty host and path and matches
    no rule. URLs are never truncated, and other columns are ignored regardless of their names.
    """
    rules = _normalize_valid_rules(rules)
    url = coalesce(column(url_col).cast("string"), lit(""))
    urls = pages.select(
        column(id_col).alias("page_id"),
        lower_ascii(regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
    )
    # Group duplicate rows only within their input partition, so they don't all go to one task.
    probes = urls.withColumn("partition", spark_partition_id())
    probes = probes.select(
        "*", posexplode_outer(_build_lookup_expressions(rules)).alias("number", "rule")
    )
    probes = _with_hash_prefix(probes, prefix_bytes).drop("rule")

    precedence = struct(length("rule"), length("host"), "verdict", "rule", "digest")
    rule_index = _with_hash_prefix(rules, prefix_bytes).groupBy("prefix")
    rule_index = rule_index.agg(collect_set(precedence).alias("candidates"))
    matching_rules = F.filter(
        "candidates", lambda rule: rule["digest"] == col("digest")
    )
    is_first_probe = coalesce("number", lit(0)) == 0
    return (
        join_lookup(probes, rule_index, "prefix", *urls.columns)
        .withColumn("best", array_max(matching_rules))
        .where(is_first_probe | col("best").isNotNull())
        .groupBy(*urls.columns, "partition")
        .agg(F.max("best").alias("best"), count_if(is_first_probe).alias("repeats"))
        .withColumn("repeat", explode(sequence(lit(1), "repeats")))
        .select(
            *urls.columns,
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def _normalize_valid_rules(rules: DataFrame) -> DataFrame:
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    is_valid = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    return rules.where(is_valid & col("verdict").isin(ALLOW, BLOCK)).select(
        host.alias("host"),
        path.alias("path"),
        "verdict",
        concat(host, path).alias("rule"),
    )


def _build_lookup_expressions(rules: DataFrame) -> Column:
    """Build an array that combines a URL's host suffix and path prefix for each rule shape.

    A shape is a (host label count, path length) pair. The longest rule bounds the number of shapes.
    """
    shapes = (
        rules.select(size(split("host", r"\.")), length("path")).distinct().collect()
    )
    label_counts, path_lengths = (
        lit([shape[i] for shape in shapes]).cast("array<int>") for i in (0, 1)
    )

    def build_expression(label_count: Column, path_length: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -label_count
        )
        return concat(host_suffix, left("path", path_length))

    return array_distinct(zip_with(label_counts, path_lengths, build_expression))


def _with_hash_prefix(df: DataFrame, prefix_bytes: int) -> DataFrame:
    df = df.withColumn("digest", sha2("rule", 256))
    return df.withColumn("prefix", substring("digest", 1, 2 * prefix_bytes))
