"""Flattening point lists, including odd shapes."""

from __future__ import annotations

from storage_ledger.operators.newest import newest_per_series
from storage_ledger.operators.points import metric_points, point_snapshots, series_points, total_bytes_points
from storage_ledger.schemas import METRIC_SERIES, TOTAL_BYTES_METRIC
from storage_ledger.streaming.daily_snapshots import daily_series_sizes, daily_snapshots
from tests.builders import series_frame, series_row, utc


def row(bucket, seconds, nanos, doubles, ints, metric=TOTAL_BYTES_METRIC):
    return ("p", metric, "REGIONAL", "live", "gcs_bucket", "p", bucket, "r1",
            seconds, nanos, doubles, ints, utc(2024, 1, 2))


# Made-up landings, one per odd shape of the point lists.
ODD = [
    row("full", [10, 20], [0, 5000], [1.0, 2.0], [None, None]),
    row("no-seconds", None, [0], [3.0], [None]),
    row("no-nanos", [30], None, [4.0], [None]),
    row("no-doubles", [40], [0], None, [7]),
    row("short-doubles", [50, 60], [0, 0], [5.0], [None, None]),
    row("empty", [], [], [], []),
    row("null", None, None, None, None),
    row("other", [70], [0], [6.0], [None], metric="other/metric"),
]


def test_points_follow_the_longest_list_and_keep_nulls(spark):
    df = spark.createDataFrame(ODD, METRIC_SERIES)
    got = sorted(
        (r.bucket_name, None if r.point_time is None else round(r.point_time.timestamp() * 1e6),
         r.double_value)
        for r in metric_points(df).collect()
    )
    assert got == sorted([
        ("full", 10_000_000, 1.0), ("full", 20_000_005, 2.0),
        ("no-seconds", None, 3.0),
        ("no-nanos", None, 4.0),
        ("no-doubles", 40_000_000, None),
        ("short-doubles", 50_000_000, 5.0), ("short-doubles", 60_000_000, None),
        ("other", 70_000_000, 6.0),
    ])


def test_point_snapshots_default_the_value_and_keep_untimed_points(spark):
    df = spark.createDataFrame(ODD, METRIC_SERIES)
    got = {(r.bucket_name, r.observed_at is None, r.total_bytes)
           for r in point_snapshots(df).collect()}
    assert ("no-doubles", False, 0.0) in got
    assert ("no-seconds", True, 3.0) in got
    assert not any(bucket == "other" for bucket, _, _ in got)


def test_timed_points_skip_only_untimed_rows(spark):
    df = spark.createDataFrame(ODD, METRIC_SERIES)
    all_points = {(r.bucket_name, r.point_time) for r in series_points(df).collect()
                  if r.point_time is not None}
    timed = {(r.bucket_name, r.point_time) for r in series_points(df, timed_only=True).collect()
             if r.point_time is not None}
    assert timed == all_points


def test_points_are_shuffled_before_they_are_sorted(spark):
    # Sorting first would take memory for all points of a scanned file split.
    series = series_frame(spark, [series_row("a", [(utc(2024, 1, 2), 0, 1.0)])])
    for newest in (newest_per_series(total_bytes_points(series)), daily_snapshots(series), daily_series_sizes(series)):
        above, *below = newest._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
        assert "SortAggregate" in above
        assert len(below) == 1 and "Sort" not in below[0]
