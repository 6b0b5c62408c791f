"""Reports that explain gaps in the cost and collection reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storage_ledger.functions import bytes_to_gib, utc_date
from storage_ledger.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def unpriced_snapshot_keys(
    snapshots: DataFrame, prices: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Snapshot (region, storage_class) keys that no price matches.

    These rows get a null cost in the daily cost report: classes the price
    list names differently (``STANDARD``), the ``unknown`` label, missing
    keys and locations without a storage SKU. Per key: rows, distinct
    buckets, the largest single size in GiB and the first and last time seen.
    Largest row count first.
    """
    lookup = broadcast_if_small(prices.select("region", "storage_class"), max_broadcast_rows)
    unpriced = snapshots.join(lookup, ["region", "storage_class"], "left_anti")
    return (
        unpriced.groupBy("region", "storage_class")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("bucket_name").alias("buckets"),
            F.max(bytes_to_gib(F.col("total_bytes"))).alias("max_gibibytes"),
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
        )
        .orderBy(F.desc("rows"), F.asc_nulls_last("region"), F.asc_nulls_last("storage_class"))
    )


def bucket_daily_change(growth: DataFrame) -> DataFrame:
    """Day-over-day change of each bucket's average size.

    ``growth`` is the storage growth report (date, bucket_name, avg_gb).
    Each row gets the bucket's previous reported day, its average and the
    change since; the first day of a bucket has nulls. Rows without a date
    are left out. The window is per bucket over its days only, so even the
    busiest bucket holds one row per day.
    """
    by_day = Window.partitionBy("bucket_name").orderBy("date")
    dated = growth.where(F.col("date").isNotNull())
    return dated.select(
        "date",
        "bucket_name",
        "avg_gb",
        F.lag("date").over(by_day).alias("previous_date"),
        F.lag("avg_gb").over(by_day).alias("previous_avg_gb"),
        (F.col("avg_gb") - F.lag("avg_gb").over(by_day)).alias("change_gb"),
    ).orderBy(F.desc("date"), F.asc_nulls_last("bucket_name"))


def collection_coverage(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Per project and UTC day of start: how the logged runs went.

    ``counts`` is the run counts report. Per group: runs, retries (attempt
    above 0), manual starts, runs that wrote rows, and rows written. A day
    with runs but no writing run shows where the snapshot history has gaps.
    """
    joined = runs.join(counts, "run_id", "left")
    return (
        joined.groupBy(
            "scope_project", utc_date(F.col("started_at")).alias("run_date")
        )
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count(F.when(F.col("task_attempt") > 0, True)).alias("retries"),
            F.count(F.when(F.col("trigger") == "manual", True)).alias("manual_runs"),
            F.count(F.when(F.col("rows_written") > 0, True)).alias("writing_runs"),
            F.coalesce(F.sum("rows_written"), F.lit(0).cast("long")).alias("rows_written"),
        )
        .orderBy(F.asc_nulls_last("scope_project"), F.asc_nulls_last("run_date"))
    )
