"""Flatten landed series into points, and points into snapshot rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storage_ledger.functions import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    is_blank_text,
    label_or_unknown,
    point_time,
)
from storage_ledger.schemas import SERIES_KEY, TOTAL_BYTES_METRIC


# The four point lists of a landed series, with their element types;
# element i of each list is point i.
POINT_LISTS = {
    "point_end_seconds": "bigint",
    "point_end_nanos": "int",
    "point_double_values": "double",
    "point_int64_values": "bigint",
}


def _list_or_empty(name: str) -> Column:
    """The list, or an empty list of its element type when it is null."""
    return F.coalesce(F.col(name), F.array().cast(f"array<{POINT_LISTS[name]}>")).alias(name)


# Lists that a point needs in order to have a time and a value.
TIMED_POINT_LISTS = ["point_end_seconds", "point_end_nanos", "point_double_values"]


def series_points(series: DataFrame, timed_only: bool = False) -> DataFrame:
    """One row per point of every series row, with all series columns.

    Point i pairs element i of the four point lists; a row has as many points
    as its longest list, and a null list counts as empty, so its elements
    are null. Rows whose lists are all null or empty give no row; repeated
    landings give repeated points. Adds ``point_time`` (microseconds),
    ``double_value`` (null kept) and keeps ``fetched_at``.

    With ``timed_only`` the int64 list is not read: a point beyond the time
    lists has no time, so callers that drop untimed points lose nothing.
    """
    names = TIMED_POINT_LISTS if timed_only else list(POINT_LISTS)
    points = F.arrays_zip(*[_list_or_empty(name) for name in names])
    return series.select(*SERIES_KEY, "fetched_at", F.explode(points).alias("point")).select(
        *SERIES_KEY,
        point_time(F.col("point.point_end_seconds"), F.col("point.point_end_nanos")).alias(
            "point_time"
        ),
        F.col("point.point_double_values").alias("double_value"),
        "fetched_at",
    )


def metric_points(series: DataFrame) -> DataFrame:
    """Every point of every landed series, labels under their snapshot names."""
    return series_points(series).select(
        "scope_project",
        "metric_type",
        F.col("project_id").alias("gcp_project"),
        "bucket_name",
        F.col("location").alias("region"),
        "storage_class",
        "point_time",
        "double_value",
        "fetched_at",
    )


def total_bytes_points(
    series: DataFrame, project: str | None = None, timed_only: bool = False
) -> DataFrame:
    """Points of the bucket-size metric, optionally of one scope project.

    Both tests are exact equalities on top-level columns, so they reach the
    Parquet scan as pushed filters before anything is exploded.
    """
    wanted = F.col("metric_type") == F.lit(TOTAL_BYTES_METRIC)
    if project is not None:
        wanted = wanted & (F.col("scope_project") == F.lit(project))
    return series_points(series.where(wanted), timed_only).withColumn(
        "total_bytes", F.coalesce(F.col("double_value"), F.lit(0.0))
    )


def snapshot_labels() -> list[Column]:
    """Snapshot label columns from the series labels; missing is ``unknown``."""
    return [
        label_or_unknown(F.col("location")).alias("region"),
        label_or_unknown(F.col("project_id")).alias("gcp_project"),
        label_or_unknown(F.col("bucket_name")).alias("bucket_name"),
        label_or_unknown(F.col("storage_class")).alias("storage_class"),
    ]


def point_snapshots(series: DataFrame) -> DataFrame:
    """Every landed bucket-size point as a snapshot row, with its scope."""
    return total_bytes_points(series).select(
        "scope_project",
        F.col("point_time").alias("observed_at"),
        *snapshot_labels(),
        "total_bytes",
    )


def window_bounds(as_of: datetime | str) -> tuple[int, int]:
    """``(lo, hi)`` in epoch microseconds of the 24 hours ending at ``as_of``.

    ``hi`` is ``as_of`` cut to a whole second and ``lo`` is 86,400 s earlier;
    a point counts when ``lo < t <= hi``. A naive ``as_of`` is read as UTC.
    """
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    delta = as_of - datetime(1970, 1, 1, tzinfo=timezone.utc)
    whole_seconds = delta.days * 86_400 + delta.seconds
    hi = whole_seconds * MICROS_PER_SECOND
    return hi - MICROS_PER_DAY, hi


# Message of a run whose project parameter is missing.
MISSING_PROJECT = "GCP_PROJECT_ID environment variable must be set"

# Seconds by which a point's nanoseconds can move it, either way: an int
# nanosecond field shifts a time by less than three seconds.
NANOS_SLACK_SECONDS = 3


def may_have_points_between(lo: int, hi: int | None = None) -> Column:
    """Row test: some point may lie in ``(lo, hi]`` (epoch microseconds).

    A cheap test on the seconds list before anything is exploded. It keeps
    every row that can hold such a point, with slack for the nanoseconds,
    so the exact test on each point afterwards decides; rows without one
    are never exploded. Without ``hi`` the range is open above.
    """
    low = lo // MICROS_PER_SECOND - NANOS_SLACK_SECONDS
    if hi is None:
        return F.exists("point_end_seconds", lambda s: s >= F.lit(low))
    high = hi // MICROS_PER_SECOND + NANOS_SLACK_SECONDS
    return F.exists("point_end_seconds", lambda s: (s >= F.lit(low)) & (s <= F.lit(high)))


def require_project(project: str | None) -> str:
    """The project id, or ``ValueError`` when it is null or blank."""
    if is_blank_text(project):
        raise ValueError(MISSING_PROJECT)
    return project


def in_window(points: DataFrame, as_of: datetime | str) -> DataFrame:
    """Points whose time lies in the collection window ending at ``as_of``."""
    lo, hi = window_bounds(as_of)
    micros = F.unix_micros(F.col("point_time"))
    return points.where((micros > F.lit(lo)) & (micros <= F.lit(hi)))


def points_in_window(series: DataFrame, project: str, as_of: datetime | str) -> DataFrame:
    """One project's bucket-size points inside the window, as snapshot rows."""
    require_project(project)
    nearby = series.where(may_have_points_between(*window_bounds(as_of)))
    return in_window(total_bytes_points(nearby, project, timed_only=True), as_of).select(
        F.col("point_time").alias("observed_at"),
        *snapshot_labels(),
        "total_bytes",
        "fetched_at",
    )
