"""The daily collection as one backfill or as an incremental stream.

A run at instant ``E`` keeps each series' newest point in ``(E - 1 day, E]``.
Repeating it every day at the same time of day gives consecutive windows;
both functions here compute all of them at once, grouped by Spark's
``window`` over the point time minus one microsecond, which turns Spark's
``[start, end)`` windows into the run's ``(start, end]``.

The stream form reads landed series in arrival order, holds one struct per
series and open window in the state store, and appends each window once
the watermark (greatest point time seen minus the allowed lateness) has
passed its end. For large state use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storage_ledger.functions import utc_date
from storage_ledger.operators.newest import newest_per_series, newest_points
from storage_ledger.operators.points import series_points, snapshot_labels
from storage_ledger.operators.validation import is_invalid
from storage_ledger.schemas import METRIC_SERIES, SERIES_KEY, SNAPSHOT, SNAPSHOT_COLUMNS, TOTAL_BYTES_METRIC
from storage_ledger.sources import read_stream

# Seconds after UTC midnight at which the daily windows end: 02:00 UTC.
DEFAULT_ANCHOR_SECONDS = 7200
# How late a point may land after newer points and still be counted.
DEFAULT_LATENESS = "4 days"

DAILY_SNAPSHOTS = T.StructType(
    [T.StructField("window_end", T.TimestampType()), T.StructField("scope_project", T.StringType())]
    + SNAPSHOT.fields
)
DAILY_SNAPSHOT_COLUMNS = [f.name for f in DAILY_SNAPSHOTS.fields]


def _check_anchor(anchor_seconds: int) -> int:
    if not 0 <= anchor_seconds < 86_400:
        raise ValueError("the anchor must be in [0, 86400) seconds after UTC midnight")
    return anchor_seconds


def _timed_points(series: DataFrame) -> DataFrame:
    """Points with a time, plus ``window_time``: one microsecond earlier."""
    points = series_points(series, timed_only=True).where(F.col("point_time").isNotNull())
    points = points.withColumn("total_bytes", F.coalesce(F.col("double_value"), F.lit(0.0)))
    shifted = F.timestamp_micros(F.unix_micros(F.col("point_time")) - F.lit(1))
    return points.withColumn("window_time", shifted)


def _daily_window(anchor_seconds: int) -> Column:
    return F.window("window_time", "1 day", startTime=f"{anchor_seconds} seconds")


def _is_total_bytes_point() -> Column:
    """Metric type test, written so that it stays above a watermark.

    A plain equality would be pushed below the watermark and would hide
    the other metric types' points from it; the watermark is meant to
    follow the greatest point time of all landed rows. The ``when`` makes
    the predicate read the event-time column, which keeps it in place.
    """
    return F.when(
        F.col("window_time").isNotNull(), F.col("metric_type") == F.lit(TOTAL_BYTES_METRIC)
    )


def daily_snapshot_rows(points: DataFrame, anchor_seconds: int) -> DataFrame:
    """Newest point per scope, daily window and series, as snapshot rows."""
    newest = newest_per_series(points, by=[_daily_window(anchor_seconds).alias("window")])
    return newest.select(
        F.col("window.end").alias("window_end"), "scope_project", *SNAPSHOT_COLUMNS
    )


def daily_snapshots(series: DataFrame, anchor_seconds: int = DEFAULT_ANCHOR_SECONDS) -> DataFrame:
    """Backfill: every daily window's snapshots from all landed series."""
    _check_anchor(anchor_seconds)
    points = _timed_points(series.where(F.col("metric_type") == F.lit(TOTAL_BYTES_METRIC)))
    return daily_snapshot_rows(points, anchor_seconds)


def daily_series_sizes(series: DataFrame, anchor_seconds: int = DEFAULT_ANCHOR_SECONDS) -> DataFrame:
    """The backfill's rows that break no snapshot rule, each with its ``series`` key.

    Keeps the windows that end between the least and the greatest ``fetched_at`` of
    ``series``: earlier and later ones are known in part only.
    """
    _check_anchor(anchor_seconds)
    points = _timed_points(series.where(F.col("metric_type") == F.lit(TOTAL_BYTES_METRIC)))
    landed = series.agg(F.struct(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))).scalar()
    newest = newest_points(
        points, [_daily_window(anchor_seconds).alias("window")], ["point_time", "total_bytes"]
    ).where(F.col("window.end").between(landed["first"], landed["last"]))
    rows = newest.select(
        F.col("window.end").alias("window_end"), "scope_project", F.struct(*SERIES_KEY).alias("series"),
        F.col("newest.point_time").alias("observed_at"), *snapshot_labels(), F.col("newest.total_bytes").alias("total_bytes"),
    )
    return rows.where(~is_invalid())


def read_daily_snapshots(spark: SparkSession, sink_location: str) -> DataFrame:
    """Committed rows of a daily snapshot sink."""
    stored = T.StructType(DAILY_SNAPSHOTS.fields + [T.StructField("window_date", T.DateType())])
    return spark.read.schema(stored).parquet(sink_location).select(*DAILY_SNAPSHOT_COLUMNS)


def daily_snapshots_stream(
    spark: SparkSession,
    series_path: str,
    sink_location: str,
    checkpoint_location: str,
    anchor_seconds: int = DEFAULT_ANCHOR_SECONDS,
    lateness: str = DEFAULT_LATENESS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
    file_format: str = "parquet",
):
    """Start the incremental daily snapshots over the landed series at a path.

    Closed windows are appended to a Parquet sink partitioned by the UTC day
    of ``window_end``; the sink and ``checkpoint_location`` together make
    every window appear exactly once across stops and restarts. Returns the
    running query; with ``available_now`` it stops after the files present.

    ``state_partitions`` sets how many partitions hold the state, for this
    query only; it is fixed by the first start and kept in the checkpoint.
    By default the session's ``spark.sql.shuffle.partitions`` applies.
    Landings may be Parquet or JSON lines (``file_format``).
    """
    _check_anchor(anchor_seconds)
    series = read_stream(
        spark, series_path, METRIC_SERIES, max_files_per_trigger, file_format
    )
    points = _timed_points(series).withWatermark("window_time", lateness)
    rows = daily_snapshot_rows(points.where(_is_total_bytes_point()), anchor_seconds)
    writer = (
        rows.withColumn("window_date", utc_date(F.col("window_end")))
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("window_date")
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    if state_partitions is None:
        return writer.start(sink_location)
    # A query runs on a copy of the session taken when it starts, so the
    # setting applies to this query and the session is restored at once.
    session_value = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start(sink_location)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", session_value)
