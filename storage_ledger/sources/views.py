"""Temporary views for SQL users.

``register_views`` names the four tables and the latest price lookup in the
session, so reports can also be written as Spark SQL, for example::

    SELECT gcp_project, COUNT(DISTINCT bucket_name) AS buckets, SUM(total_bytes) AS bytes
    FROM bucket_snapshots
    GROUP BY gcp_project
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from storage_ledger.operators import reports as report_ops
from storage_ledger.operators.pricing import price_lookup
from storage_ledger.schemas import TABLE_SCHEMAS
from storage_ledger.sources.tables import read_table, table_path

# View of the highest monthly GiB price per region and storage-class key.
PRICES_VIEW = "storage_prices"


# Report views that ``register_views(..., reports=True)`` adds, by name.
REPORT_VIEWS = [
    "priced_snapshots",
    "daily_cost",
    "daily_cost_by_bucket",
    "latest_snapshot",
    "storage_growth",
]


def register_views(spark: SparkSession, folder: str, reports: bool = False) -> list[str]:
    """Register each table in ``folder`` and the price lookup as temp views.

    With ``reports`` the main reports are registered too, as lazy views
    over the same tables, so SQL can filter or join them further.
    """
    for name, schema in TABLE_SCHEMAS.items():
        read_table(spark, table_path(folder, name), schema).createOrReplaceTempView(name)
    prices = price_lookup(spark.table("pricing_export"))
    prices.createOrReplaceTempView(PRICES_VIEW)
    names = [*TABLE_SCHEMAS, PRICES_VIEW]
    if reports:
        priced = report_ops.priced_snapshots(spark.table("bucket_snapshots"), prices)
        snapshots = spark.table("bucket_snapshots")
        views = {
            "priced_snapshots": priced,
            "daily_cost": report_ops.daily_cost(priced),
            "daily_cost_by_bucket": report_ops.daily_cost(priced, by_bucket=True),
            "latest_snapshot": report_ops.latest_snapshot(snapshots),
            "storage_growth": report_ops.storage_growth(snapshots),
        }
        for name in REPORT_VIEWS:
            views[name].createOrReplaceTempView(name)
        names += REPORT_VIEWS
    return names
