"""Jobs over a folder that holds the landed tables as ``<name>.parquet``.

Each job takes ``(spark, folder)``, reads the tables it needs with fixed
schemas and returns its result as a DataFrame. Jobs that write (appends,
streams) write into a fresh folder inside the session's checkpoint folder,
then return what they wrote, read back from storage.

The tables are ``metric_series`` (landed monitoring series),
``bucket_snapshots`` (the snapshot history), ``collection_runs`` (the run
log) and ``pricing_export`` (the versioned price list).
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from storage_ledger.operators import budgeting, diagnostics, growth, pricing, reports, usage
from storage_ledger.operators import points as point_ops
from storage_ledger.operators.validation import rejected, validate
from storage_ledger.plans import collection
from storage_ledger.schemas import SNAPSHOT_COLUMNS
from storage_ledger.session import new_work_folder
from storage_ledger import sources
from storage_ledger.sources import (
    create_snapshot_table,
    read_collection_runs,
    read_metric_series,
    read_pricing_export,
    read_snapshot_table,
    read_snapshots,
    table_path,
)
from storage_ledger.streaming import daily_snapshots_stream as snapshot_stream
from storage_ledger.streaming import read_daily_snapshots
from storage_ledger.streaming import read_snapshot_versions, snapshot_versions_stream
from storage_ledger.streaming.daily_snapshots import daily_series_sizes
from storage_ledger.streaming.daily_snapshots import daily_snapshots as snapshot_backfill

# Destination that the logged runs append the snapshot history to.
HISTORY_DATASET = "storage_costs"
HISTORY_TABLE = "bucket_snapshots"


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return read_metric_series(spark, table_path(folder, "metric_series"))


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_snapshots(spark, table_path(folder, "bucket_snapshots"))


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection_runs(spark, table_path(folder, "collection_runs"))


def _pricing(spark: SparkSession, folder: str) -> DataFrame:
    return read_pricing_export(spark, table_path(folder, "pricing_export"))


# Landed series and points.


def metric_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed point, one row each, with its series fields."""
    return point_ops.metric_points(_series(spark, folder))


def metric_points_in_window(
    spark: SparkSession, folder: str, project: str, as_of: str
) -> DataFrame:
    """One project's bucket-size points in the 24 hours ending at ``as_of``."""
    return point_ops.points_in_window(_series(spark, folder), project, as_of)


def point_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed bucket-size point as a snapshot row."""
    return point_ops.point_snapshots(_series(spark, folder))


def validate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed point's snapshot row with its first broken rule."""
    return validate(point_ops.point_snapshots(_series(spark, folder)))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed points that break a snapshot rule, with all broken rules."""
    snapshots = point_ops.point_snapshots(_series(spark, folder))
    return rejected(snapshots).select("scope_project", *SNAPSHOT_COLUMNS, "errors")


# Prices.


def latest_pricing_export(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newest price list version."""
    return pricing.latest_pricing_export(_pricing(spark, folder))


def storage_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly storage SKUs of the newest price list, first-tier price."""
    return pricing.storage_skus(_pricing(spark, folder))


def unnested_skus(spark: SparkSession, folder: str) -> DataFrame:
    """One row per storage SKU and location, without ``global``."""
    return pricing.unnested_skus(_pricing(spark, folder))


def normalized_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Storage SKU locations with region and storage-class join keys."""
    return pricing.normalized_pricing(_pricing(spark, folder))


def price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Highest monthly GiB price per region and storage-class key."""
    return pricing.price_lookup(_pricing(spark, folder))


def storage_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's prices over all exports, with the period in which each held."""
    return pricing.price_history(_pricing(spark, folder))


# Reports over the snapshot history.


def priced_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot with its price and monthly cost; unpriced rows stay."""
    return reports.priced_snapshots(
        _snapshots(spark, folder), pricing.price_lookup(_pricing(spark, folder))
    )


def _daily_cost_over(snapshots: DataFrame, prices: DataFrame, by_bucket: bool) -> DataFrame:
    return reports.daily_cost(reports.priced_snapshots(snapshots, prices), by_bucket=by_bucket)


def daily_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Daily size and monthly cost per project, region and storage class."""
    prices = pricing.price_lookup(_pricing(spark, folder))
    return _daily_cost_over(_snapshots(spark, folder), prices, by_bucket=False)


def daily_cost_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Daily size and monthly cost per bucket."""
    prices = pricing.price_lookup(_pricing(spark, folder))
    return _daily_cost_over(_snapshots(spark, folder), prices, by_bucket=True)


def daily_cost_at_historical_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cost per bucket at the prices in force when each size was observed."""
    history = pricing.price_history(_pricing(spark, folder))
    priced = reports.snapshots_at_historical_prices(_snapshots(spark, folder), history)
    return reports.daily_cost(priced, by_bucket=True)


def storage_cost_by_project_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated monthly bill per project, with the size that it leaves unpriced."""
    daily = reports.daily_cost(priced_snapshots(spark, folder), by_bucket=True, ordered=False)
    return reports.cost_by_project_month(daily)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at the history's latest observation time, largest first."""
    return reports.latest_snapshot(_snapshots(spark, folder))


def latest_snapshot_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each bucket's rows at its own latest observation time."""
    return reports.latest_snapshot_per_bucket(_snapshots(spark, folder))


def storage_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Mean GiB per bucket and UTC day."""
    return reports.storage_growth(_snapshots(spark, folder))


def usage_over_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets and sizes of each project over 1, 7 and 28 days, from stored daily summaries."""
    location = usage.create_summaries(spark, f"{new_work_folder(spark, 'usage')}/summaries")
    usage.add_snapshots(spark, _snapshots(spark, folder), location)
    return usage.trailing_usage(usage.read_summaries(spark, location))


def snapshot_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows with the time rendered as UTC text."""
    return reports.snapshot_export_rows(_snapshots(spark, folder))


# Writing the snapshot table.


def append_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Append the snapshot history to a new partitioned table; read it back."""
    location = create_snapshot_table(spark, f"{new_work_folder(spark, 'snapshots')}/table")
    sources.append_snapshots(_snapshots(spark, folder), location)
    return read_snapshot_table(spark, location)


def collect_snapshots(
    spark: SparkSession,
    folder: str,
    project: str,
    as_of: str,
    table_location: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """One collection run; the appended rows.

    They go to the standing table at ``table_location``, made if it isn't there and
    registered as ``table_name`` if that is given, or else to a new table.
    """
    location = table_location or f"{new_work_folder(spark, 'collect')}/table"
    create_snapshot_table(spark, location, table_name)
    return collection.collect_snapshots(
        spark, _series(spark, folder), project, as_of, location, table_name=table_name
    ).written


def collect_snapshots_quarantine(
    spark: SparkSession,
    folder: str,
    project: str,
    as_of: str,
) -> DataFrame:
    """One collection run that quarantines invalid rows; the appended rows."""
    work = new_work_folder(spark, "collect")
    location = create_snapshot_table(spark, f"{work}/table")
    collection.collect_snapshots(
        spark, _series(spark, folder), project, as_of, location, f"{work}/quarantine"
    )
    return read_snapshot_table(spark, location).select(*SNAPSHOT_COLUMNS)


# Replaying the run log.


def validate_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged run's entry error, or null."""
    return collection.validate_runs(_runs(spark, folder))


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each logged run retrieved and wrote."""
    return collection.run_counts(_runs(spark, folder), _series(spark, folder))


def _replay(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    work = new_work_folder(spark, "scheduled")
    collected = collection.scheduled_collection(
        spark,
        table_path(folder, "collection_runs"),
        _series(spark, folder),
        f"{work}/tables",
        f"{work}/checkpoint",
    )
    return collected, f"{work}/tables"


def scheduled_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged run replayed and appended to its destination table."""
    collected, _ = _replay(spark, folder)
    return collected


def _history_after_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot history plus every row the logged runs appended to it."""
    _, tables = _replay(spark, folder)
    appended = collection.destination_snapshots(spark, tables, HISTORY_DATASET, HISTORY_TABLE)
    return _snapshots(spark, folder).unionByName(appended)


def daily_collection_job(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """A day's logged runs appended to a named table that holds the history.

    Returns the whole table, read by its name. ``day`` is the last day in the run
    log unless given.
    """
    work = new_work_folder(spark, "standing")
    name = f"{HISTORY_DATASET}_{uuid4().hex}.{HISTORY_TABLE}"
    location = create_snapshot_table(spark, f"{work}/table", name)
    sources.append_snapshots(_snapshots(spark, folder), location, table_name=name)
    collection.collect_day(
        _runs(spark, folder),
        _series(spark, folder),
        location,
        (HISTORY_DATASET, HISTORY_TABLE),
        day,
        name,
    )
    return spark.table(name)


def backfill_missing_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that fill the gaps left in the history after all logged runs."""
    location = create_snapshot_table(spark, f"{new_work_folder(spark, 'gaps')}/table")
    sources.append_snapshots(_history_after_runs(spark, folder), location)
    return collection.backfill_missing(spark, _series(spark, folder), location)


def daily_cost_after_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cost over the history refreshed by the logged runs."""
    prices = pricing.price_lookup(_pricing(spark, folder))
    return _daily_cost_over(_history_after_runs(spark, folder), prices, by_bucket=False)


def latest_snapshot_after_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Latest snapshot report over the history refreshed by the logged runs."""
    return reports.latest_snapshot(_history_after_runs(spark, folder))


def storage_growth_after_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Growth report over the history refreshed by the logged runs."""
    return reports.storage_growth(_history_after_runs(spark, folder))


# Daily windows.


def daily_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill of every daily window's snapshots."""
    return snapshot_backfill(_series(spark, folder))


def daily_bucket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Full size and monthly cost of each bucket in every daily window."""
    prices = pricing.price_lookup(_pricing(spark, folder))
    return reports.daily_bucket_totals(daily_snapshots(spark, folder), prices)


def class_change_savings(spark: SparkSession, folder: str) -> DataFrame:
    """What each bucket would save in a cheaper storage class."""
    listed = _pricing(spark, folder)
    return budgeting.class_change_savings(
        daily_bucket_totals(spark, folder), pricing.price_lookup(listed), listed
    )


def cost_change_explained(spark: SparkSession, folder: str) -> DataFrame:
    """Why the storage bill changed within a week, by project and storage class."""
    history = pricing.price_history(_pricing(spark, folder))
    totals = daily_bucket_totals(spark, folder)
    # Stored, as the comparison reads them several times.
    location = f"{new_work_folder(spark, 'totals')}/totals"
    totals.write.parquet(location)
    return budgeting.cost_changes(spark.read.schema(totals.schema).parquet(location), history)


def cost_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly storage cost of every project for the next 30 days."""
    return budgeting.cost_forecast(daily_bucket_totals(spark, folder))


def growth_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The periods of steady growth of every bucket."""
    return growth.growth_breaks(daily_series_sizes(_series(spark, folder)))


def daily_snapshots_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily snapshots computed by a stream over the landed series."""
    work = new_work_folder(spark, "daily-stream")
    query = snapshot_stream(
        spark,
        table_path(folder, "metric_series"),
        f"{work}/sink",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return read_daily_snapshots(spark, f"{work}/sink")


def daily_snapshot_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each daily window as first published, and every later correction."""
    work = new_work_folder(spark, "versions")
    query = snapshot_versions_stream(
        spark, table_path(folder, "metric_series"), f"{work}/sink", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return read_snapshot_versions(spark, f"{work}/sink")


# Diagnostics.


def unpriced_snapshot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot keys that no latest storage price matches."""
    prices = pricing.price_lookup(_pricing(spark, folder))
    return diagnostics.unpriced_snapshot_keys(_snapshots(spark, folder), prices)


def bucket_daily_change(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change of each bucket's average size."""
    return diagnostics.bucket_daily_change(reports.storage_growth(_snapshots(spark, folder)))


def collection_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, retries, manual starts and rows written per project and day."""
    runs = _runs(spark, folder)
    counts = collection.run_counts(runs, _series(spark, folder))
    return diagnostics.collection_coverage(runs, counts)


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged run, rows whose points landed only after the run began."""
    return collection.late_landings(_runs(spark, folder), _series(spark, folder))
