"""Jobs that update the manually maintained pricing and SLA tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from searchlens.operators.merges import upserted
from searchlens.operators.pricing import DEFAULT_PRICE, PRICE_KEY
from searchlens.operators.sla_edits import ADDED_BY_EDIT, apply_sla_edits
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds
from searchlens.sources.literals import create_literal_df
from searchlens.sources.schemas import FEED_SCHEMAS
from searchlens.sources.tables import Store, TableSpec

__all__ = ["pricing_default_merge", "sla_edits_merge"]

PRICING = TableSpec("pricing", FEED_SCHEMAS["pricing"])
SLAS = TableSpec("slas", f"{FEED_SCHEMAS['slas']}, {ADDED_BY_EDIT} boolean")


def pricing_default_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Insert the default search price if its key is missing, and return the full pricing table.

    The table is seeded from the ``pricing`` feed. Existing prices are never updated.
    """
    prices = Feeds(spark, data_dir, settings).read("pricing")
    table = Store.of(spark, settings).seeded(PRICING, prices)
    table.insert_missing(_build_default_pricing(spark), PRICE_KEY)
    return table.read()


def refresh_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> None:
    """Overwrite the pricing table with the current feed, adding the default price if missing."""
    prices = Feeds(spark, data_dir, settings).read("pricing")
    table = Store.of(spark, settings).table(PRICING)
    table.overwrite(upserted(_build_default_pricing(spark), prices, PRICE_KEY))


def sla_edits_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply operator edits to the stored SLA targets and return the updated targets.

    The table is seeded from the ``slas`` feed, or from default targets if the feed is missing.
    """
    feeds = Feeds(spark, data_dir, settings)
    seed_slas = feeds.read("slas").withColumn(ADDED_BY_EDIT, lit(False))
    table = Store.of(spark, settings).seeded(SLAS, seed_slas)
    table.overwrite(apply_sla_edits(table.read(), feeds.read("sla_edits")))
    return table.read().drop(ADDED_BY_EDIT)


def _build_default_pricing(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, [DEFAULT_PRICE], PRICING.schema)
