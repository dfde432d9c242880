"""Train the request volume model and evaluate it on a holdout week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import volume_model
from searchlens.operators.requests import SERVICE
from searchlens.periods import DAY, WEEK, Period
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds
from searchlens.sources.tables import Store, TableSpec

__all__ = ["learned_volume_forecast", "learned_volume_anomalies"]

TRAINING_WEEKS = 5

DAILY_REQUESTS = TableSpec(
    "volume_model_series", "service_name string, day_bucket date, daily_requests bigint"
)
VOLUME_MODEL = TableSpec(
    "volume_model",
    """service_name string, dow int, trained_through date, level double, daily_growth double,
    dispersion double, busiest_day bigint""",
)


def learned_volume_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each service's last seven complete days, training on the preceding five weeks."""
    return volume_model.forecast(*_train(Feeds(spark, data_dir, settings)))


def learned_volume_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag anomalies in each service's last seven days, training on the preceding five weeks."""
    return volume_model.flag_anomalies(*_train(Feeds(spark, data_dir, settings)))


def forecast_from_stored_model(
    spark: SparkSession, settings: Settings, days: Period
) -> DataFrame:
    """Forecast requests for ``days`` with a 95% interval, without retraining or reading the log."""
    model = Store.of(spark, settings).table(VOLUME_MODEL).read()
    return volume_model.predict(model, days)


def score_with_stored_model(
    spark: SparkSession, data_dir: str, settings: Settings, days: Period
) -> DataFrame:
    """Flag anomalies in ``days`` with the stored model, reading only those days of the log."""
    model = Store.of(spark, settings).table(VOLUME_MODEL).read()
    requests = Feeds(spark, data_dir, settings).requests(days, fields=[SERVICE])
    return volume_model.flag_anomalies(
        model, volume_model.daily_requests(requests), days
    )


def _train(feeds: Feeds) -> tuple[DataFrame, DataFrame, Period]:
    """Store the daily counts and the fitted model; return the model, counts and holdout period."""
    yesterday = feeds.settings.yesterday
    holdout_period = Period.of_days(yesterday - WEEK + DAY, yesterday)
    training_period = Period(
        holdout_period.start - TRAINING_WEEKS * WEEK, holdout_period.start
    )

    store = Store.of(feeds.spark, feeds.settings)
    series_table = store.table(DAILY_REQUESTS)
    model_table = store.table(VOLUME_MODEL)
    requests = feeds.requests(
        Period(training_period.start, holdout_period.end), fields=[SERVICE]
    )
    series_table.overwrite(volume_model.daily_requests(requests))
    daily_counts = series_table.read()
    model_table.overwrite(volume_model.fit(daily_counts, training_period))
    return model_table.read(), daily_counts, holdout_period
