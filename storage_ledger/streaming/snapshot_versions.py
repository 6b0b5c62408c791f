"""Daily snapshots published on time, and again whenever a late landing changes them.

The stream reads landings in the order of ``fetched_at``, which is also its clock.
Once the clock has passed a window's end, what is known of the window is published as
version 1; a landing that changes a published window publishes the next version at
once, however late it is. Each micro-batch is one grouped pass over its points, the
windows that still wait and the versions published for the same days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storage_ledger.functions import MICROS_PER_DAY, MICROS_PER_SECOND, utc_date
from storage_ledger.functions.time import floor_div
from storage_ledger.operators.points import NANOS_SLACK_SECONDS, total_bytes_points
from storage_ledger.schemas import METRIC_SERIES, SERIES_KEY, TOTAL_BYTES_METRIC
from storage_ledger.sources import make_folder, read_stream
from storage_ledger.streaming.daily_snapshots import DEFAULT_ANCHOR_SECONDS

LABELS = [name for name in SERIES_KEY if name not in ("scope_project", "metric_type")]
SNAPSHOT_VERSION = ", ".join(
    ["window_end timestamp", "version int", "known_at timestamp", "scope_project string"]
    + [f"{name} string" for name in LABELS]
    + ["observed_at timestamp", "total_bytes double"]
)
VERSION_COLUMNS = [column.split()[0] for column in SNAPSHOT_VERSION.split(", ")]

# A series in one window. All its versions lie in one task.
_SERIES_WINDOW = ["scope_project", *LABELS, "window_end"]


def _window_end(point_time: Column, anchor_seconds: int) -> Column:
    anchor = anchor_seconds * MICROS_PER_SECOND
    days = floor_div(F.unix_micros(point_time) - F.lit(1 + anchor), MICROS_PER_DAY)
    return (days + F.lit(1)) * F.lit(MICROS_PER_DAY) + F.lit(anchor)


def _instants(versions: DataFrame) -> DataFrame:
    """Stored versions with their point as one value; a version of 0 isn't published yet."""
    return versions.select(*_SERIES_WINDOW, "known_at", F.struct("observed_at", "total_bytes").alias("point"), "version")


def _new_versions(instants: DataFrame, clock: int) -> DataFrame:
    """The versions that follow the published ones among ``instants``.

    Windows that the clock (epoch microseconds) hasn't passed get version 0.
    """
    history = Window.partitionBy(*_SERIES_WINDOW).orderBy(F.desc("version"), "known_at")
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    changes = (
        instants.repartition(*_SERIES_WINDOW)
        .groupBy(*_SERIES_WINDOW, "known_at", "version")
        .agg(F.max("point").alias("point"))
        .withColumn("before", F.max("point").over(earlier))
        .withColumn("published", F.first("version").over(history))
        .where((F.col("version") == 0) & (F.col("before").isNull() | (F.col("point") > F.col("before"))))
    )
    waits = (F.col("published") == 0) & (F.unix_micros("window_end") >= F.lit(clock))
    version = F.when(waits, F.lit(0)).otherwise(F.col("published") + F.row_number().over(history))
    return changes.withColumn("next", version).select(
        "window_end", F.col("next").alias("version"), "known_at", "scope_project", *LABELS, "point.observed_at", "point.total_bytes"
    )


def _read_sink(spark: SparkSession, sink_location: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_VERSION + ", batch bigint, window_date date").parquet(sink_location)


def read_snapshot_versions(spark: SparkSession, sink_location: str) -> DataFrame:
    """Every version published so far."""
    return _read_sink(spark, sink_location).select(*VERSION_COLUMNS)


def snapshot_versions_stream(
    spark: SparkSession,
    series_path: str,
    sink_location: str,
    checkpoint_location: str,
    anchor_seconds: int = DEFAULT_ANCHOR_SECONDS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start publishing versions of the daily windows of the series that land at a path.

    Files must land in the order of ``fetched_at``, rows of one fetch together. The
    versions go to a Parquet sink partitioned by micro-batch and the UTC day of
    ``window_end``. A batch that is repeated after a stop overwrites its own partition,
    so each version appears exactly once. Windows that wait for their end are kept in
    ``checkpoint_location``. Nothing is validated, and labels stay as they landed, nulls
    included; a null size counts as 0. Returns the running query; with
    ``available_now`` it stops after the files present.
    """
    if not 0 <= anchor_seconds < 86_400:
        raise ValueError("the anchor must be in [0, 86400) seconds after UTC midnight")
    kept = f"{checkpoint_location.rstrip('/')}/windows/batch="

    def publish(landings: DataFrame, batch: int) -> None:
        session = landings.sparkSession
        wanted = F.col("metric_type") == F.lit(TOTAL_BYTES_METRIC)
        seen = landings.agg(
            F.unix_micros(F.max("fetched_at")).alias("clock"),
            F.min(F.when(wanted, F.array_min("point_end_seconds"))).alias("first"),
        ).first()
        end = F.timestamp_micros(_window_end(F.col("point_time"), anchor_seconds))
        points = total_bytes_points(landings, timed_only=True).where(F.col("point_time").isNotNull())
        instants = points.select(
            "scope_project", *LABELS, end.alias("window_end"), F.greatest(end, "fetched_at").alias("known_at"),
            F.struct(F.col("point_time").alias("observed_at"), "total_bytes").alias("point"), F.lit(0).alias("version"),
        )
        if batch > 0:
            waiting = session.read.schema(SNAPSHOT_VERSION).parquet(f"{kept}{batch - 1}").where("version = 0")
            instants = instants.unionByName(_instants(waiting))
        if batch > 0 and seen["first"] is not None:
            first_day = utc_date(F.timestamp_seconds(F.lit(seen["first"] - NANOS_SLACK_SECONDS)))
            published = _read_sink(session, sink_location).where((F.col("batch") < batch) & (F.col("window_date") >= first_day))
            instants = instants.unionByName(_instants(published))
        _new_versions(instants, seen["clock"] or 0).write.mode("overwrite").parquet(f"{kept}{batch}")
        (
            session.read.schema(SNAPSHOT_VERSION).parquet(f"{kept}{batch}").where("version > 0")
            .withColumn("window_date", utc_date(F.col("window_end")))
            .hint("rebalance", "window_date")
            .write.mode("overwrite").partitionBy("window_date").parquet(f"{sink_location.rstrip('/')}/batch={batch}")
        )

    make_folder(spark, sink_location)
    writer = (
        read_stream(spark, series_path, METRIC_SERIES, max_files_per_trigger)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
