"""Test skew handling on corpora where many rows share an ID or are exact duplicates."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from searchlens.llm.exact_dedup import find_exact_duplicates
from searchlens.llm.frames import semi_join_documents, materialize, select_texts
from searchlens.llm.queries import URL_RULES
from searchlens.llm.simhash import find_near_duplicates
from searchlens.llm.substring_dedup import remove_repeated_passages
from searchlens.llm.url_filter import classify_urls
from tests.comparing import get_final_plan
from tests.llm.building import (
    create_documents_df,
    create_df,
    assign_ids,
    generate_text,
    collect_row_counts,
)

HOT_ROWS = 900


@pytest.fixture
def uncoalesced(spark):
    """Return a session without auto-broadcast or coalescing, so small inputs shuffle as at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def get_max_task_share(df):
    """Return the largest fraction of output rows produced by a single task."""
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize("hot_id", [None, 5000])
def test_passages_are_grouped_by_text_not_id(uncoalesced, hot_id):
    rng = Random(20)
    texts = [generate_text(rng, 60) for _ in range(300)]
    rows = assign_ids(texts) + [
        (hot_id, f"{texts[n % 300]} end{n}") for n in range(HOT_ROWS)
    ]
    result_df = remove_repeated_passages(create_documents_df(uncoalesced, rows))
    hot_key_df = result_df.where(col("doc_id").eqNullSafe(hot_id))
    assert collect_row_counts(hot_key_df, "n_removed") == {
        (60 if hot_id else 0,): HOT_ROWS
    }
    assert get_max_task_share(result_df) < 0.3


def test_exact_dedup_keeps_one_duplicate_without_skew(uncoalesced):
    result_df = find_exact_duplicates(
        create_documents_df(uncoalesced, [(None, "a  b")] * HOT_ROWS + [(1, "a b")])
    )
    assert collect_row_counts(result_df, "doc_id", "keep_id", "kept") == {
        (None, None, True): 1,
        (None, None, False): HOT_ROWS - 1,
        (1, None, False): 1,
    }
    assert get_max_task_share(result_df) < 0.3


def test_near_dedup_assigns_component_to_duplicates_without_skew(uncoalesced):
    result_df = find_near_duplicates(
        create_documents_df(uncoalesced, [(None, "a b")] * HOT_ROWS + [(1, "A b")])
    )
    assert collect_row_counts(result_df, "component_id", "kept") == {
        (1, True): 1,
        (1, False): HOT_ROWS,
    }
    assert get_max_task_share(result_df) < 0.3


def test_classifies_duplicate_pages_without_skew(uncoalesced):
    rows = [(None, "http://example.com/de/")] * HOT_ROWS
    pages_df = create_df(
        uncoalesced, rows, page_id=pa.int64(), url=pa.string()
    ).repartition(40)
    rules_df = create_df(
        uncoalesced, URL_RULES, host=pa.string(), path=pa.string(), verdict=pa.string()
    )
    result_df = classify_urls(pages_df, rules_df)
    assert collect_row_counts(result_df, "page_id", "verdict") == {
        (None, "block"): HOT_ROWS
    }
    assert get_max_task_share(result_df) < 0.4


def test_semi_join_drops_duplicates_before_shuffle(uncoalesced):
    docs_df = materialize(
        create_documents_df(uncoalesced, [(None, "again")] * HOT_ROWS + [(1, "once")])
    )
    deduped_df = semi_join_documents(
        docs_df, select_texts(docs_df, "doc_id", "text"), drop_repeats=True
    )
    assert collect_row_counts(deduped_df, "doc_id", "text") == {
        (None, "again"): 1,
        (1, "once"): 1,
    }
    pre_shuffle_plan = get_final_plan(deduped_df).split("- Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_semi_join_spreads_retained_duplicates_across_tasks(uncoalesced):
    uncoalesced.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100"
    )
    uncoalesced.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    docs_df = materialize(
        create_documents_df(uncoalesced, [(None, "again")] * HOT_ROWS)
    )
    matched_df = semi_join_documents(docs_df, select_texts(docs_df, "doc_id", "text"))
    assert matched_df.count() == HOT_ROWS
    assert get_max_task_share(matched_df) < 0.7
