"""Test the results and shuffle behavior of the shared join helpers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col, spark_partition_id, when

from searchlens.llm.frames import (
    join_salted,
    semi_join_documents,
    materialize,
    select_texts,
)
from tests.comparing import get_final_plan
from tests.llm.building import collect_row_counts


def test_semi_join_deduplicates_without_extra_shuffle(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    subset_df = materialize(select_texts(docs_df, "doc_id", "text").where("doc_id < 5"))
    deduped_df = semi_join_documents(docs_df, subset_df, drop_repeats=True)
    assert get_final_plan(deduped_df).count("- Exchange") == 2
    assert deduped_df.count() == 5


def test_salted_join_spreads_skewed_null_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(4000).withColumn("key", when(col("id") < 3, col("id")))
    lookup_df = session.range(2).selectExpr("nullif(id, 0) AS key", "id AS fact")
    joined_df = join_salted(skewed_df, lookup_df, "key", "id").withColumn(
        "task", spark_partition_id()
    )
    assert collect_row_counts(joined_df, "key", "fact") == {
        (None, 0): 3997,
        (1, 1): 1,
        (0, None): 1,
        (2, None): 1,
    }
    assert max(Counter(row.task for row in joined_df.collect()).values()) < 1000
