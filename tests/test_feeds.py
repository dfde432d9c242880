"""Tests for reading feeds: file formats, directory layouts and time-based pruning."""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from searchlens import Period, Settings
from searchlens.functions.times import utc_date
from searchlens.periods import EPOCH, HOUR
from searchlens.settings import DEFAULTS
from searchlens.sources.feeds import Feeds
from searchlens.sources.schemas import FEED_SCHEMAS
from tests.building import append_feed_file, ago, event, create_feed_df
from tests.comparing import collect_sorted_rows

HOURLY_EVENTS = [event(ago(hours=hours)) for hours in range(100)]


def get_scan_metric(df, metric_name):
    """Execute ``df`` and return a metric from its file scan. The plan must have no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(metric_name).value()


@pytest.mark.parametrize(
    "encoding",
    [
        {"coerce_timestamps": "us"},
        {"coerce_timestamps": "ms"},
        {"use_deprecated_int96_timestamps": True},
    ],
)
def test_period_filters_work_across_timestamp_encodings(spark, data_dir, encoding):
    table = pa.Table.from_pylist(HOURLY_EVENTS)
    pq.write_table(
        table, f"{data_dir}/raw_events.parquet", row_group_size=10, **encoding
    )
    feeds = Feeds(spark, data_dir)
    events = feeds.events(DEFAULTS.last(HOUR), Period.at(DEFAULTS.as_of - 99 * HOUR))
    assert collect_sorted_rows(events, "event_timestamp") == [
        (ago(hours=hours),) for hours in (99, 1, 0)
    ]
    assert feeds.events(Period(end=DEFAULTS.as_of)).count() == 99
    assert feeds.events(Period(start=DEFAULTS.as_of)).count() == 1
    assert feeds.events(Period(start=EPOCH)).count() == 100


def test_nanosecond_timestamps_raise_instead_of_being_silently_skipped(spark, data_dir):
    feed_dir = append_feed_file(data_dir, "raw_events", HOURLY_EVENTS).parent
    table = pa.Table.from_pylist(HOURLY_EVENTS)
    table = table.set_column(0, "event_timestamp", table[0].cast(pa.timestamp("ns")))
    pq.write_table(table, feed_dir / "nanoseconds.parquet")
    with pytest.raises(Exception, match="PARQUET_COLUMN_DATA_TYPE_MISMATCH"):
        Feeds(spark, data_dir).events(DEFAULTS.last(HOUR)).collect()


def test_period_filter_prunes_date_partitions(spark, data_dir):
    raw_df = create_feed_df(spark, "raw_events", HOURLY_EVENTS).withColumn(
        "event_date", utc_date()
    )
    raw_df.write.partitionBy("event_date").parquet(f"{data_dir}/raw_events.parquet")
    events = Feeds(spark, data_dir).events(DEFAULTS.last(16 * HOUR))
    assert events.count() == 17
    assert get_scan_metric(events, "numPartitions") == 2


def test_arrivals_include_late_events_regardless_of_event_time(spark, data_dir):
    late_event = event(ago(days=3), delay=timedelta(days=3))
    pq.write_table(
        pa.Table.from_pylist([late_event, event()]), f"{data_dir}/raw_events.parquet", 1
    )
    arrivals = Feeds(spark, data_dir).arrivals(Period.at(DEFAULTS.as_of))
    assert collect_sorted_rows(arrivals, "event_timestamp") == [(ago(days=3),)]


@pytest.mark.parametrize("feed_format", ["json", "orc"])
def test_reads_non_parquet_feed_formats(spark, data_dir, feed_format):
    raw_df = create_feed_df(spark, "raw_events", HOURLY_EVENTS)
    raw_df.write.format(feed_format).save(f"{data_dir}/raw_events.{feed_format}")
    feeds = Feeds(spark, data_dir, Settings(feed_format=feed_format))
    requests = feeds.requests(DEFAULTS.last(HOUR))
    assert collect_sorted_rows(requests, "event_timestamp", "user_name") == [
        (ago(hours=1), "ann"),
        (ago(hours=0), "ann"),
    ]


def test_history_feed_is_optional_but_events_and_data_dir_are_required(spark, data_dir):
    assert Feeds(spark, data_dir).read("rollup_archive").isEmpty()
    for directory, name in (
        (data_dir, "raw_events"),
        (f"{data_dir}/mistyped", "rollup_archive"),
    ):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            Feeds(spark, directory).read(name)


def test_declared_schema_columns_exist_in_feeds(spark, sample_dir):
    for name in FEED_SCHEMAS:
        file_columns = pq.read_schema(f"{sample_dir}/{name}.parquet").names
        assert set(Feeds(spark, sample_dir).read(name).columns) <= set(file_columns)
