"""Traffic baselines, anomaly detection and volume forecasting."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    when,
)

from searchlens.functions.labels import first_matching_label, null_as_false
from searchlens.functions.spread import CountMoments, round_with_tolerance
from searchlens.functions.times import (
    EVENT_TIME,
    day_of_week,
    count_hour_boundaries,
    hour_of_day,
    utc_date,
    utc_hour,
)
from searchlens.operators.pricing import DEFAULT_CREDITS_PER_REQUEST, USD_PER_CREDIT
from searchlens.operators.traffic import daily_volume
from searchlens.periods import DAY, HOUR, WEEK, Period

SPIKE_DEVIATIONS = 3
BASELINE_WEEKS = 4
ANOMALY_HISTORY = 30 * DAY


def get_baseline_period(as_of: datetime) -> Period:
    """Return the last four weeks, excluding the last day so a spike cannot skew its baseline."""
    return Period(as_of - BASELINE_WEEKS * WEEK, as_of - DAY)


def volume_baseline(
    requests: DataFrame, num_stddevs: int = SPIKE_DEVIATIONS
) -> DataFrame:
    """Compute baseline volume and a spike threshold per weekday and hour, ignoring empty hours."""
    hourly_counts = requests.groupBy(utc_hour().alias("hour")).agg(
        count("*").alias("requests")
    )
    moments = CountMoments.of(col("requests"))
    return hourly_counts.groupBy(
        day_of_week(utc_date("hour")).alias("dow"), hour_of_day("hour").alias("hr")
    ).agg(
        round_with_tolerance(moments.mean).alias("avg_requests"),
        round_with_tolerance(moments.deviation).alias("stddev_requests"),
        moments.upper_limit(num_stddevs).alias("spike_threshold"),
    )


def volume_anomalies(
    requests: DataFrame,
    as_of: datetime,
    lookback: timedelta = ANOMALY_HISTORY,
    warning_stddevs: int = 2,
    anomaly_stddevs: int = 3,
) -> DataFrame:
    """Compare each service's volume in the last hour with its baseline for that hour of day.

    The last hour can span two clock hours, and each partial hour is compared with full baseline
    hours, so results are most reliable when ``as_of`` falls on an hour boundary.
    """
    current_period = Period.last(as_of, HOUR)
    baseline_period = Period(as_of - lookback, current_period.start)
    has_service_name = col("service_name").isNotNull()
    hourly_counts = (
        requests.where(hour_of_day().isin(current_period.start.hour, as_of.hour))
        .groupBy("service_name", utc_hour().alias("hour"))
        .agg(
            count_if(current_period.contains(EVENT_TIME)).alias("current"),
            count_if(baseline_period.contains(EVENT_TIME) & has_service_name).alias(
                "earlier"
            ),
        )
    )
    volume = F.sum("current")
    baseline = CountMoments.of(when(col("earlier") > 0, col("earlier")))
    status_rules = [
        ("INSUFFICIENT_DATA", coalesce(baseline.deviation, lit(0.0)) == 0),
        ("ANOMALY", baseline.is_outlier(volume, anomaly_stddevs)),
        ("WARNING", baseline.is_outlier(volume, warning_stddevs)),
    ]
    return (
        hourly_counts.groupBy("service_name", hour_of_day("hour").alias("hour_of_day"))
        .agg(
            volume.alias("current_volume"),
            baseline.mean.alias("avg_volume"),
            baseline.deviation.alias("stddev_volume"),
            first_matching_label(status_rules, "NORMAL").alias("anomaly_status"),
        )
        .where(col("current_volume") > 0)
    )


def silent_services(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each service's current traffic gap with its longest past gap, in full clock hours.

    ``volume_anomalies`` returns no row for a service whose traffic has stopped. A service with only
    one hour of traffic has no past gap to compare with, so it is never flagged as unusual.
    """
    active_hours = (
        requests.where(col("service_name").isNotNull())
        .groupBy(
            "service_name", count_hour_boundaries(EVENT_TIME, as_of).alias("hours_ago")
        )
        .agg(F.max(EVENT_TIME).alias("newest"))
    )
    # Each window partition has at most one row per hour.
    prev_hours_ago = lead("hours_ago").over(
        Window.partitionBy("service_name").orderBy("hours_ago")
    )
    service_gaps = (
        active_hours.withColumn("gap", prev_hours_ago - col("hours_ago") - 1)
        .groupBy("service_name")
        .agg(
            F.max("newest").alias("last_request"),
            greatest(F.min("hours_ago") - 1, lit(0)).alias("silent_hours"),
            F.max("gap").alias("longest_earlier_hours"),
        )
    )
    is_unusual = col("silent_hours") > col("longest_earlier_hours")
    return service_gaps.withColumn("is_unusual", null_as_false(is_unusual))


def volume_forecast(
    requests: DataFrame,
    as_of: datetime,
    days: int = 30,
    credits_per_request: float = DEFAULT_CREDITS_PER_REQUEST,
) -> DataFrame:
    """Forecast daily request volume and cost using least-squares linear regression.

    With fewer than two days of traffic the fit is undefined, so the forecast is null rather than 0.
    """
    today = lit(as_of.date())
    days_from_today = datediff("day_bucket", today)
    regression = daily_volume(requests).agg(
        regr_slope("requests", days_from_today).alias("slope"),
        regr_intercept("requests", days_from_today).alias("today"),
    )
    predicted = _clamp_non_negative(col("today") + col("slope") * col("ahead"))
    credits = predicted * credits_per_request
    return regression.withColumn("ahead", explode(sequence(lit(1), lit(days)))).select(
        date_add(today, "ahead").alias("forecast_date"),
        predicted.alias("predicted_daily_requests"),
        credits.alias("predicted_daily_credits"),
        (credits * USD_PER_CREDIT).alias("predicted_daily_cost_usd"),
    )


def _clamp_non_negative(value: Column) -> Column:
    return when(value < 0, 0.0).otherwise(value)
