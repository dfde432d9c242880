"""Alert definitions: the metric and evaluation interval of each alert."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from searchlens.functions.times import EVENT_TIME
from searchlens.operators import alert_rules as rules
from searchlens.operators import baselines, check_runs, freshness, health, replay
from searchlens.operators.requests import CALLER, OUTCOME, with_defaults
from searchlens.periods import DAY, HOUR, MINUTE, WEEK, Period, floor_timestamp
from searchlens.session import cached
from searchlens.settings import Settings
from searchlens.sources.feeds import Feeds

STALE_INDEX = "stale_index"
MONITORING_STALE = "monitoring_stale"
DAILY_COST = "daily_cost"
SILENCE = "silence"


@dataclass(frozen=True)
class AlertInputs:
    """Inputs for alert evaluation: the feeds and the last hour's requests, which most alerts use."""

    feeds: Feeds
    settings: Settings
    last_hour: DataFrame

    def last(self, lookback: timedelta) -> DataFrame:
        """Filter the last hour's requests to the trailing ``lookback`` window."""
        return self.last_hour.where(self.settings.last(lookback).contains(EVENT_TIME))


@contextmanager
def alert_inputs(feeds: Feeds) -> Iterator[AlertInputs]:
    """Yield alert inputs, caching the last hour's requests so they are read and parsed only once."""
    fields = (*CALLER, *OUTCOME)
    requests = feeds.requests(feeds.settings.last(HOUR), fields=fields)
    with cached(requests.select(EVENT_TIME, *fields)) as last_hour:
        yield AlertInputs(feeds, feeds.settings, last_hour)


@dataclass(frozen=True)
class Alert:
    """An alert's evaluation interval and the function that computes its measurements."""

    every: timedelta
    readings: Callable[[AlertInputs], DataFrame]
    per_entity: bool = False

    def summary(self, inputs: AlertInputs) -> DataFrame:
        """Return exactly one measurement; for per-entity alerts, the count of breaching entities."""
        measurements = self.readings(inputs)
        return (
            rules.count_breaching_entities(measurements)
            if self.per_entity
            else measurements
        )


def _measure_latency_spike(inputs: AlertInputs) -> DataFrame:
    return rules.check_slow_requests(inputs.last(replay.SPIKE_WINDOW))


def _measure_service_p95(inputs: AlertInputs) -> DataFrame:
    return rules.service_p95(inputs.last(replay.P95_WINDOW))


def _measure_error_spike(inputs: AlertInputs) -> DataFrame:
    return rules.check_error_rate(with_defaults(inputs.last(replay.SPIKE_WINDOW)))


def _measure_guarded_error_spike(inputs: AlertInputs) -> DataFrame:
    requests = inputs.last(replay.GUARDED_WINDOW)
    return rules.check_error_rate(requests, needs_over=rules.MIN_REQUESTS_FOR_RATE)


def _measure_relative_volume(inputs: AlertInputs) -> DataFrame:
    as_of = inputs.settings.as_of
    baseline_requests = inputs.feeds.request_times(Period(as_of - WEEK, as_of - DAY))
    return rules.check_volume_ratio(inputs.last_hour, baseline_requests)


def _measure_seasonal_volume(inputs: AlertInputs) -> DataFrame:
    """Compare request volume with the same hour in previous weeks, scanning only those hours."""
    current_hour = floor_timestamp(inputs.settings.as_of, HOUR)
    baseline_start = baselines.get_baseline_period(inputs.settings.as_of).start
    hour_starts = (
        current_hour - weeks * WEEK for weeks in range(1, baselines.BASELINE_WEEKS + 1)
    )
    baseline_periods = (
        Period(max(start, baseline_start), start + HOUR) for start in hour_starts
    )
    baseline = baselines.volume_baseline(inputs.feeds.request_times(*baseline_periods))
    return rules.check_volume_against_baseline(inputs.last_hour, baseline)


def _measure_index_staleness(inputs: AlertInputs) -> DataFrame:
    return rules.check_stale_indexes(
        freshness.freshness_status(inputs.feeds.snapshots())
    )


def _measure_monitoring_staleness(inputs: AlertInputs) -> DataFrame:
    """Check monitoring data freshness, scanning older events only if the last hour is empty."""
    feeds = inputs.feeds
    requests = (
        feeds.newest_request_times() if inputs.last_hour.isEmpty() else inputs.last_hour
    )
    freshness_checks = health.check_data_freshness(
        feeds.read("rollup_archive"), requests, inputs.settings.as_of
    )
    return rules.check_critical_health(freshness_checks)


def _measure_check_failures(inputs: AlertInputs) -> DataFrame:
    runs = check_runs.summarize_runs(inputs.feeds.read("check_results"))
    return rules.check_run_failures(
        runs.where(inputs.settings.last(HOUR).contains("completed_at"))
    )


def _measure_daily_cost(inputs: AlertInputs) -> DataFrame:
    today = Period(
        floor_timestamp(inputs.settings.as_of, DAY), inputs.settings.history.end
    )
    return rules.credits_used(inputs.feeds.own_metering(today))


STANDING_ALERTS = {
    replay.LATENCY_SPIKE: Alert(5 * MINUTE, _measure_latency_spike),
    replay.ERROR_SPIKE: Alert(5 * MINUTE, _measure_error_spike),
    "volume_spike": Alert(
        30 * MINUTE, lambda inputs: rules.check_request_volume(inputs.last_hour)
    ),
    "seasonal_volume": Alert(30 * MINUTE, _measure_seasonal_volume),
    "user_abuse": Alert(
        2 * MINUTE,
        lambda inputs: rules.check_user_volume(inputs.last_hour),
        per_entity=True,
    ),
    STALE_INDEX: Alert(10 * MINUTE, _measure_index_staleness, per_entity=True),
    MONITORING_STALE: Alert(HOUR, _measure_monitoring_staleness, per_entity=True),
    "check_failures": Alert(HOUR, _measure_check_failures, per_entity=True),
    DAILY_COST: Alert(HOUR, _measure_daily_cost),
    SILENCE: Alert(
        15 * MINUTE,
        lambda inputs: rules.check_no_traffic(inputs.last(replay.SILENCE_WINDOW)),
    ),
}

# Additional signals for the same incidents. They are reported as evidence but send no notifications.
ADVISORY_ALERTS = {
    "service_p95": Alert(5 * MINUTE, _measure_service_p95, per_entity=True),
    replay.GUARDED_ERROR_SPIKE: Alert(5 * MINUTE, _measure_guarded_error_spike),
    "relative_volume": Alert(30 * MINUTE, _measure_relative_volume),
    "caller_rate": Alert(
        2 * MINUTE,
        lambda inputs: rules.check_caller_peak_rate(inputs.last_hour),
        per_entity=True,
    ),
}
