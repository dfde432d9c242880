"""Streaming alerts on the event log, recomputed when late events change their windows."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from searchlens.functions.times import EVENT_TIME
from searchlens.operators import behavior, cooldown, replay
from searchlens.operators.merges import find_missing_rows, upserted
from searchlens.operators.requests import CALLER, OUTCOME, SERVICE
from searchlens.operators.skew import semi_join_null_safe
from searchlens.operators.tallies import build_histograms
from searchlens.periods import MINUTE, Period, Ticks
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.batch_tables import BATCH, BatchSpec, BatchTable
from searchlens.sources.feeds import Feeds
from searchlens.sources.schemas import ALERT_STATE_SCHEMA
from searchlens.sources.tables import Store, TableSpec, with_shared_store
from searchlens.streaming.batches import for_each_batch
from searchlens.streaming.ingest import get_request_stream
from searchlens.streaming.totals import update_totals, build_totals_spec

__all__ = ["stream_p95_alerts", "stream_abuse_alerts", "stream_alert_state"]

CHECK_INTERVAL = 5 * MINUTE

_SERVICE_SLOT_KEYS = ("slot_start", "service_name")
_CALLER_MINUTE_SCHEMA = """minute_bucket timestamp, user_name string, role_name string,
    service_name string, requests_per_minute bigint"""


def _merge_counts(count: str, entries: DataFrame) -> DataFrame:
    return entries.groupBy(*entries.drop(count, BATCH).columns).agg(
        F.sum(count).alias(count)
    )


SLOT_LATENCIES = BatchSpec(
    "slot_latencies",
    "slot_start timestamp, service_name string, response_time_ms bigint, requests bigint",
    time_column="slot_start",
    order=("service_name",),
    merge=partial(_merge_counts, "requests"),
)
P95_ALERTS = TableSpec(
    "p95_alerts",
    "evaluated_at timestamp, service_name string, p95_latency_ms double, request_count bigint",
    time_column="evaluated_at",
    unit="month",
    order=("service_name",),
)
MINUTE_COUNTS = BatchSpec(
    "minute_counts",
    _CALLER_MINUTE_SCHEMA,
    time_column="minute_bucket",
    order=("user_name",),
    merge=partial(_merge_counts, "requests_per_minute"),
)
ABUSE_ALERTS = TableSpec(
    "abuse_alerts",
    f"{_CALLER_MINUTE_SCHEMA}, abuse_classification string",
    time_column="minute_bucket",
    order=("user_name",),
)
SLOT_TOTALS = build_totals_spec(
    "slot_totals", "month", slot_start="timestamp", service_name="string"
)
FLEET_SLOT_TOTALS = build_totals_spec(
    "fleet_slot_totals", "month", slot_start="timestamp"
)
SERVICE_ALERT_STATE = TableSpec(
    "service_alert_state", f"service_name string, {ALERT_STATE_SCHEMA}"
)


def stream_p95_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five-minute checks where a service's 15-minute p95 latency exceeded 3 seconds.

    Requests are stored as latency histograms, which are used to recompute the windows affected by
    each batch. A late event can therefore raise or retract an alert.
    """
    store = Store.of(spark, settings)
    ticks = settings.ticks(CHECK_INTERVAL)
    latencies = BatchTable(store, SLOT_LATENCIES)
    alerts = store.table(P95_ALERTS)
    window = replay.P95_WINDOW

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if days := latencies.add(
            build_histograms(batch_df, _SERVICE_SLOT_KEYS), batch_id
        ):
            periods = [Period(period.start, period.end + window) for period in days]
            histograms = latencies.entries(
                *(Period(p.start - window, p.end) for p in periods)
            )
            # Also store checks after ``as_of``, since their events will not be redelivered.
            extended_ticks = replace(ticks, until=periods[-1].end)
            affected_ticks = replay.get_p95_check_ticks(
                latencies.batch(batch_id, *days), extended_ticks
            )
            breaches = replay.with_tick_times(
                replay.detect_p95_breaches(histograms, extended_ticks, affected_ticks),
                ticks,
            )
            recomputed_checks = replay.with_tick_times(affected_ticks, ticks)
            unaffected_alerts = find_missing_rows(
                alerts.read(*periods), recomputed_checks, ["evaluated_at"]
            )
            alerts.replace(unaffected_alerts.unionByName(breaches), periods)

    feeds = Feeds(spark, data_dir, settings)
    requests = get_request_stream(P95_ALERTS.name, feeds, store, SERVICE, *OUTCOME)
    stream = requests.select(_slot_start(ticks), SERVICE, *OUTCOME)
    for_each_batch(stream, P95_ALERTS.name, store, settings, process_batch)
    return alerts.read(settings.history)


def stream_abuse_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an alert for each minute in which a caller sent a service more than 50 requests."""
    store = Store.of(spark, settings)
    counts = BatchTable(store, MINUTE_COUNTS)
    alerts = store.table(ABUSE_ALERTS)
    keys = ("minute_bucket", *behavior.ABUSE_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if days := counts.add(behavior.count_requests_per_minute(batch_df), batch_id):
            # Recompute whole minutes: unlike callers, they have low cardinality at any volume.
            batch_counts = counts.batch(batch_id, *days)
            affected_counts = semi_join_null_safe(
                counts.entries(*days), batch_counts, ["minute_bucket"]
            )
            new_alerts = behavior.detect_rate_abuse(
                MINUTE_COUNTS.merge(affected_counts)
            )
            alerts.replace(upserted(alerts.read(*days), new_alerts, keys), days)

    requests = get_request_stream(
        ABUSE_ALERTS.name, Feeds(spark, data_dir, settings), store, *CALLER
    )
    for_each_batch(
        requests.select(EVENT_TIME, *CALLER),
        ABUSE_ALERTS.name,
        store,
        settings,
        process_batch,
    )
    return alerts.read()


def stream_alert_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each service's error alert status: last firing, last resolution, state and count.

    A late event can change a past check and every subsequent cooldown, so states are fully
    recomputed once the stream has caught up, from totals with one row per service and check.
    """
    settings = with_shared_store(spark, settings)
    ticks = settings.ticks(CHECK_INTERVAL)
    totals = slot_totals(Feeds(spark, data_dir, settings), per_service=True)
    firings = cooldown.apply_cooldown(
        replay.detect_service_error_spikes(totals, ticks), ticks, SERVICE
    )
    states = Store.of(spark, settings).table(SERVICE_ALERT_STATE)
    states.overwrite(cooldown.get_alert_states(firings, SERVICE))
    return states.read()


def slot_totals(feeds: Feeds, per_service: bool = False) -> DataFrame:
    """Process new events and return totals per check interval, using defaults for null fields."""
    if feeds.settings.stream_interval:
        raise ValueError(
            "alert states hold for one instant, so run this periodically instead"
        )
    keys = {"slot_start": _slot_start(feeds.settings.ticks(CHECK_INTERVAL))}
    if per_service:
        return update_totals(
            feeds, SLOT_TOTALS, keys | {SERVICE: col(SERVICE)}, stand_ins=True
        )
    return update_totals(feeds, FLEET_SLOT_TOTALS, keys, stand_ins=True)


def _slot_start(ticks: Ticks) -> Column:
    return ticks.time_of(ticks.slot_of(EVENT_TIME)).alias("slot_start")
