"""Versions of daily windows, against a replay of every fetch in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from storage_ledger.streaming.daily_snapshots import daily_snapshots
from storage_ledger.streaming.snapshot_versions import _instants, _new_versions, read_snapshot_versions, snapshot_versions_stream, SNAPSHOT_VERSION
from tests.builders import as_utc, series_frame, series_row, utc

ANCHOR = 7200
DAY = timedelta(days=1)


def window_end(moment):
    end = moment.replace(hour=2, minute=0, second=0, microsecond=0)
    return end if moment <= end else end + DAY


def expected_versions(rows):
    """Versions by the definition: what is known at each instant that could change it."""
    clock = max(row[-1] for row in rows)
    landed = defaultdict(list)
    for row in rows:
        for seconds, value in zip(row[8] or [], row[10] or []):
            moment = utc(1970, 1, 1) + timedelta(seconds=seconds)
            if row[1].endswith("total_bytes"):
                landed[row[:1] + row[2:8], window_end(moment)].append((row[-1], moment, value or 0.0))
    versions = set()
    for (series, end), points in landed.items():
        known, version = None, 0
        for instant in sorted({end} | {fetched for fetched, _, _ in points if fetched > end}):
            now = max((p[1:] for p in points if p[0] <= instant), default=None)
            if end < clock and now != known:
                known, version = now, version + 1
                versions.add((end, version, instant, *series, *now))
    return versions


def found_versions(frame):
    rows = frame.collect()
    found = {tuple(as_utc(v) if hasattr(v, "tzinfo") else v for v in row) for row in rows}
    assert len(found) == len(rows)
    return found


def made_up_landings():
    """Six files in fetch order. Points land early, on time, days late, twice, and on the bounds."""
    draw = random.Random(11)
    files = []
    for day in range(2, 8):
        rows = []
        for fetch in sorted(draw.sample(range(24 * 60), 12)) + [1439]:
            fetched = utc(2024, 1, day) + timedelta(minutes=fetch, microseconds=draw.choice([0, 1, 999_999]))
            for _ in range(3):
                times = [utc(2024, 1, day) + timedelta(hours=draw.randrange(-60, 30)) for _ in range(draw.randrange(3))]
                points = [(moment, 0, draw.choice([None, 0.0, 1.0, 2.0])) for moment in times]
                rows.append(series_row(draw.choice(["a", "b", None]), points, fetched_at=fetched, storage_class=draw.choice([None, "REGIONAL"])))
        rows.append(series_row("other", [(utc(2024, 1, day), 0, 5.0)], metric="another", fetched_at=rows[-1][-1]))
        files.append(rows)
    # The clock also follows landings without points of this metric: here 1 us after a window's end.
    files.append([series_row("quiet", None, metric="another", fetched_at=utc(2024, 1, 8, 2, 0, 0, 1))])
    return files


def run(spark, scratch):
    query = snapshot_versions_stream(
        spark, f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/checkpoint", anchor_seconds=ANCHOR, max_files_per_trigger=1
    )
    query.awaitTermination()
    return read_snapshot_versions(spark, f"{scratch}/sink")


def test_versions_follow_the_definition_across_restarts(spark, scratch):
    files, rows = made_up_landings(), []
    for start, stop in ((0, 3), (3, 3), (3, len(files))):  # The second start finds nothing new.
        for landed in files[start:stop]:
            series_frame(spark, landed).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        rows = [row for landed in files[:stop] for row in landed]
        versions = run(spark, scratch)
        assert found_versions(versions) == expected_versions(rows)
    assert versions.agg(F.max("version")).first()[0] > 2

    newest = versions.groupBy("window_end", "scope_project", "project_id", "bucket_name", "location", "storage_class", "series_type", "resource_type").agg(
        F.max_by(F.struct("observed_at", "total_bytes"), "version").alias("v")
    )
    unknown = lambda name: F.coalesce(name, F.lit("unknown"))
    daily = daily_snapshots(series_frame(spark, rows), ANCHOR).where(F.col("window_end") < F.lit(max(row[-1] for row in rows)))
    want = daily.select("window_end", "bucket_name", "storage_class", "observed_at", "total_bytes")
    got = newest.select("window_end", unknown("bucket_name"), unknown("storage_class"), "v.observed_at", "v.total_bytes")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_all_series_are_handled_in_one_shuffle_without_python(spark):
    plan = _new_versions(_instants(spark.createDataFrame([], SNAPSHOT_VERSION)), 0)._jdf.queryExecution()
    analyzed, planned = plan.analyzed().toString(), plan.sparkPlan().toString()
    assert analyzed.count("Repartition") == 1
    assert "Python" not in planned and "Pandas" not in planned
