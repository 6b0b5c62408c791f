"""As-of pairing of landed points with many collection runs at once.

A run ending at ``hi`` keeps, per series of its project, the newest point with
``hi - 86400 s < t <= hi``. Points meet the runs of their project by the UTC day
of the window end; the newest-point aggregation then chooses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storage_ledger.functions import MICROS_PER_DAY, floor_div, whole_seconds_micros


def _utc_day(micros):
    """Day number since the epoch of a microsecond instant, exactly."""
    return floor_div(micros, MICROS_PER_DAY)


def run_ends(runs: DataFrame) -> DataFrame:
    """Runs with the end of their window in microseconds and its UTC day."""
    hi = whole_seconds_micros(F.col("started_at"))
    return runs.withColumn("window_end", hi).withColumn(
        "end_day", _utc_day(F.col("window_end"))
    )


def points_in_run_windows(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Each point paired with every run whose 24-hour window holds it.

    The pairs then go through the newest-point aggregation keyed by run and
    series, so the points of a series are split over tasks by run. A point at
    ``t`` can only be in windows ending in ``[t, t + 1 day)``, so it is paired
    by (project, UTC day of the window end) for at most two days, and the exact
    window test decides. ``runs`` comes from ``run_ends``; ``points`` carries
    the series columns, ``point_time``, ``total_bytes`` and ``fetched_at``.
    """
    start = F.unix_micros(F.col("point_time"))
    days = F.sequence(_utc_day(start), _utc_day(start + F.lit(MICROS_PER_DAY - 1)))
    timed = points.where(F.col("point_time").isNotNull()).withColumn(
        "end_day", F.explode(days)
    )
    r, p = runs.alias("r"), timed.alias("p")
    point_micros = F.unix_micros(F.col("p.point_time"))
    in_window = (
        (F.col("r.scope_project") == F.col("p.scope_project"))
        & (F.col("r.end_day") == F.col("p.end_day"))
        & (point_micros > F.col("r.window_end") - F.lit(MICROS_PER_DAY))
        & (point_micros <= F.col("r.window_end"))
    )
    point_columns = [f"p.{c}" for c in timed.columns if c != "end_day"]
    return r.join(p, in_window, "inner").select(
        "r.run_id", F.col("r.started_at").alias("run_started_at"), *point_columns
    )
