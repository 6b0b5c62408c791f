"""Newest point per series: the collection's top-1 reduction.

The newest point is the one with the greatest time and, on a tie, the greater
value: the greatest (time, value) pair of the series. That is one aggregation, in
batches and streams alike. Its points are shuffled before they are sorted by series:
few share a group, so combining them first would sort each scan task's whole input
in memory and save little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storage_ledger.operators.points import snapshot_labels
from storage_ledger.schemas import SERIES_KEY


def newest_points(points: DataFrame, by: list[str | Column], compared: list[str | Column]) -> DataFrame:
    """The greatest ``compared`` struct, as ``newest``, of each series and ``by`` group."""
    grouped = points.where(F.col("point_time").isNotNull()).select(
        *by, *SERIES_KEY, F.struct(*compared).alias("compared")
    )
    keys = [name for name in grouped.columns if name != "compared"]
    return grouped.repartition(*keys).groupBy(*keys).agg(F.max("compared").alias("newest"))


def newest_per_series(
    points: DataFrame, by: list[str | Column] | None = None, first_landing: bool = False
) -> DataFrame:
    """One snapshot row per series (and per ``by`` group) from its newest point.

    ``points`` carries the series columns, ``point_time`` and ``total_bytes``.
    Points without a time are ignored. With ``first_landing`` the row also
    gets ``first_fetched_at``: the earliest ``fetched_at`` of the landings
    that carried the chosen point.
    """
    compared = ["point_time", "total_bytes"]
    if first_landing:
        # Negated, so that the greatest triple has the earliest fetch.
        compared.append((-F.unix_micros("fetched_at")).alias("fetched_before"))
    newest = (
        newest_points(points, by or [], compared)
        .withColumn("observed_at", F.col("newest.point_time"))
        .withColumn("newest_bytes", F.col("newest.total_bytes"))
    )
    if first_landing:
        newest = newest.withColumn(
            "first_fetched_at", F.timestamp_micros(-F.col("newest.fetched_before"))
        )
    newest = newest.drop("newest")
    group_columns = [
        c
        for c in newest.columns
        if c not in SERIES_KEY and c not in ("observed_at", "newest_bytes", "first_fetched_at")
    ]
    extra = ["first_fetched_at"] if first_landing else []
    return newest.select(
        *group_columns,
        "scope_project",
        "observed_at",
        *snapshot_labels(),
        F.col("newest_bytes").alias("total_bytes"),
        *extra,
    )
