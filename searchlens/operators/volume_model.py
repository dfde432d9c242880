"""Model each service's daily traffic with a level, weekly seasonality and a constant growth rate.

All services are fitted at once using aggregates and window functions over their daily counts; no
window partition exceeds one service's training days. Seasonality and growth are shrunk toward the
global estimates for low-traffic services, while high-traffic services rely on their own data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from searchlens.functions.times import day_of_week, utc_date
from searchlens.periods import Period

# Half-life of the exponentially decaying weights used to estimate the level.
HALF_LIFE_DAYS = 5
# Traffic at which a service's own growth or seasonality has the same weight as the global prior.
GROWTH_PRIOR_REQUESTS = 5000
SEASONALITY_PRIOR_DAILY_REQUESTS = 500
# Parameter bounds that keep the model stable on a short or noisy history.
DAILY_GROWTH_RANGE = (0.95, 1.05)
DISPERSION_RANGE = (0.01, 0.25)
# In training, a day's count is capped at this multiple of the highest neighboring day's count.
SPIKE_CAP = 1.5
# Traffic above this multiple of the busiest training day is an anomaly regardless of variance.
HARD_ANOMALY_RATIO = 3

# 97.5% quantile of Student's t for the weights' effective sample size of 14 days.
FORECAST_DEVIATIONS = 2.145
ANOMALY_DEVIATIONS = 4.0


def daily_requests(requests: DataFrame) -> DataFrame:
    """Count requests per non-null service and day, for model training and evaluation."""
    service_requests = requests.where(col("service_name").isNotNull())
    grouped = service_requests.groupBy("service_name", utc_date().alias("day_bucket"))
    return grouped.agg(count("*").alias("daily_requests"))


def fit(daily_counts: DataFrame, training_period: Period) -> DataFrame:
    """Fit every service with traffic in the period, returning one row per service and weekday.

    ``level`` is the expected traffic on that weekday as of ``trained_through``. The variance of
    a day with ``m`` expected requests is ``m + dispersion * m**2``.
    """
    num_days = (training_period.last_day - training_period.first_day).days + 1
    if num_days < 14:
        raise ValueError("learning a weekly rhythm and a trend needs at least 14 days")
    series = _with_seasonality(
        _with_trend(_build_training_series(daily_counts, training_period), num_days)
    )

    weight = F.pow(lit(0.5), col("age") / HALF_LIFE_DAYS)
    seasonal_trend = col("trend") * col("rhythm")
    weighted_requests = F.sum(weight * col("requests")).over(_service_window())
    fitted = series.withColumn(
        "scale",
        weighted_requests / F.sum(weight * seasonal_trend).over(_service_window()),
    )

    mean = col("scale") * seasonal_trend
    excess_variance = F.sum(weight * (F.pow(col("requests") - mean, 2) - mean)).over(
        _service_window()
    )
    dispersion = try_divide(
        excess_variance, F.sum(weight * mean * mean).over(_service_window())
    )
    fitted = fitted.withColumns(
        {
            "dispersion": _clamp(dispersion, DISPERSION_RANGE),
            "busiest_day": F.max("daily_requests").over(_service_window()),
        }
    )
    # Round to remove floating-point differences caused by summation order across tasks.
    return fitted.where(col("age") < 7).select(
        "service_name",
        "dow",
        lit(training_period.last_day).alias("trained_through"),
        F.round(col("scale") * col("rhythm"), 4).alias("level"),
        F.round("daily_growth", 8).alias("daily_growth"),
        F.round("dispersion", 8).alias("dispersion"),
        "busiest_day",
    )


def predict(model: DataFrame, period: Period) -> DataFrame:
    """Predict requests per service and day, with a 95% prediction interval.

    The interval covers daily noise, level estimation error and drift over the forecast horizon,
    as in standard exponential smoothing, with continuity and right-skew corrections for counts.
    """
    alpha = 1 - 0.5 ** (1 / HALF_LIFE_DAYS)
    drift = greatest(col("days_ahead") - 1, lit(0)) * alpha**2
    variance = col("variance") * (1 + alpha / (2 - alpha) + drift)
    expected = col("expected_requests")
    margin = FORECAST_DEVIATIONS * sqrt(variance) + 0.5
    skew_correction = _compute_skew_correction(FORECAST_DEVIATIONS) * (
        1 + 2 * col("dispersion") * expected
    )
    return _predict_with_bounds(
        model, period, expected - margin, expected + margin + skew_correction
    )


def predict_normal_range(model: DataFrame, period: Period) -> DataFrame:
    """Predict requests per service and day, with lower and upper anomaly thresholds."""
    expected = col("expected_requests")
    margin = ANOMALY_DEVIATIONS * sqrt("variance")
    hard_limit = col("busiest_day") * HARD_ANOMALY_RATIO
    upper = least(
        expected + margin + _compute_skew_correction(ANOMALY_DEVIATIONS), hard_limit
    )
    return _predict_with_bounds(model, period, expected - margin, upper)


def forecast(model: DataFrame, daily_counts: DataFrame, period: Period) -> DataFrame:
    """Return the daily forecast and its 95% prediction interval, joined with actual counts."""
    return _with_actuals(predict(model, period), daily_counts).withColumnsRenamed(
        {
            "day_bucket": "forecast_date",
            "daily_requests": "actual_requests",
            "expected_requests": "predicted_requests",
        }
    )


def flag_anomalies(
    model: DataFrame, daily_counts: DataFrame, period: Period
) -> DataFrame:
    """Return the normal range per service and day, flagging days with traffic outside it."""
    is_normal = col("daily_requests").between(col("lower_bound"), col("upper_bound"))
    scored = _with_actuals(predict_normal_range(model, period), daily_counts)
    return scored.withColumn("is_anomaly", ~is_normal)


def _predict_with_bounds(
    model: DataFrame, period: Period, lower: Column, upper: Column
) -> DataFrame:
    """Predict requests per service and day using the given bound expressions.

    The bounds may reference ``days_ahead``, ``expected_requests`` and ``variance``.
    """
    expected = col("expected_requests")
    return (
        model.withColumn("day_bucket", _explode_days(period))
        .where(day_of_week("day_bucket") == col("dow"))
        .withColumn("days_ahead", datediff("day_bucket", "trained_through"))
        .withColumn(
            "expected_requests", col("level") * F.pow("daily_growth", "days_ahead")
        )
        .withColumn("variance", expected + col("dispersion") * expected * expected)
        .select(
            "service_name",
            "day_bucket",
            expected,
            greatest(lower, lit(0.0)).alias("lower_bound"),
            greatest(upper, expected).alias("upper_bound"),
        )
    )


def _compute_skew_correction(num_stddevs: float) -> float:
    """Return the amount by which a symmetric margin understates small, right-skewed counts."""
    return (num_stddevs**2 - 1) / 6


def _build_training_series(
    daily_counts: DataFrame, training_period: Period
) -> DataFrame:
    """Build one row per service and training day, with one-day spikes capped in ``requests``."""
    training_counts = daily_counts.where(training_period.touches("day_bucket"))
    date_spine = (
        training_counts.select("service_name")
        .distinct()
        .withColumn("day_bucket", _explode_days(training_period))
    )
    day_window = _service_window().orderBy("day_bucket")
    neighbor_counts = (
        lag("daily_requests", offset).over(day_window) for offset in (-7, -1, 1, 7)
    )
    cap = (greatest(*neighbor_counts) + 2) * SPIKE_CAP
    return _with_actuals(date_spine, training_counts).withColumns(
        {
            "requests": least("daily_requests", cap),
            "age": datediff(lit(training_period.last_day), "day_bucket"),
            "dow": day_of_week("day_bucket"),
        }
    )


def _with_trend(series: DataFrame, num_days: int) -> DataFrame:
    """Add growth and trend columns, estimated week over week so that seasonality cancels out."""
    later_total = F.sum(when(col("age") < num_days - 7, col("requests")))
    earlier_total = F.sum(when(col("age") >= 7, col("requests")))
    global_growth = series.agg((later_total + 1) / (earlier_total + 1)).scalar()
    with_totals = series.withColumns(
        {
            "later": later_total.over(_service_window()),
            "earlier": earlier_total.over(_service_window()),
        }
    )
    weekly_growth = (col("later") + global_growth * GROWTH_PRIOR_REQUESTS) / (
        col("earlier") + GROWTH_PRIOR_REQUESTS
    )
    with_growth = with_totals.withColumn(
        "daily_growth", _clamp(F.pow(weekly_growth, 1 / 7), DAILY_GROWTH_RANGE)
    )
    return with_growth.withColumn("trend", F.pow("daily_growth", -col("age")))


def _with_seasonality(series: DataFrame) -> DataFrame:
    """Add the seasonal index ``rhythm``: a weekday's detrended traffic relative to the average."""
    detrended_mean = avg(col("requests") / col("trend"))
    # Seven rows, one per weekday, so both the window and the broadcast are bounded.
    weekday_means = series.groupBy("dow").agg(detrended_mean.alias("usual"))
    global_seasonality = weekday_means.select(
        "dow",
        (col("usual") / avg("usual").over(Window.partitionBy())).alias("fleet_rhythm"),
    )
    service_weekday_mean = detrended_mean.over(
        Window.partitionBy("service_name", "dow")
    )
    seasonal_index = (
        service_weekday_mean + col("fleet_rhythm") * SEASONALITY_PRIOR_DAILY_REQUESTS
    ) / (detrended_mean.over(_service_window()) + SEASONALITY_PRIOR_DAILY_REQUESTS)
    return series.join(broadcast(global_seasonality), "dow").withColumn(
        "rhythm", seasonal_index
    )


def _with_actuals(df: DataFrame, daily_counts: DataFrame) -> DataFrame:
    join_keys = ["service_name", "day_bucket"]
    other_columns = [name for name in df.columns if name not in join_keys]
    actual = coalesce("daily_requests", lit(0)).alias("daily_requests")
    return df.join(daily_counts, join_keys, "left").select(
        *join_keys, actual, *other_columns
    )


def _service_window() -> WindowSpec:
    return Window.partitionBy("service_name")


def _explode_days(period: Period) -> Column:
    return explode(sequence(lit(period.first_day), lit(period.last_day)))


def _clamp(value: Column, bounds: tuple[float, float]) -> Column:
    lower, upper = bounds
    return least(greatest(value, lit(lower)), lit(upper))
