"""Daily snapshots: the stream over landings equals the backfill on closed windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from storage_ledger.streaming import daily_snapshots, daily_snapshots_stream, read_daily_snapshots
from tests.builders import as_utc, series_frame, series_row, utc

LATENESS_DAYS = 4


def landings():
    """Ten daily landings, fetched in order; one lands two days late.

    Samples are taken at 02:00:17, off the 02:00 window ends, so the greatest
    point time minus the lateness is not itself a window end.
    """
    days = []
    for day in range(1, 11):
        fetched = utc(2024, 1, day, 3, 0, 17)
        rows = [
            series_row(
                bucket, [(fetched - timedelta(hours=1), 0, float(day)),
                         (fetched - timedelta(hours=13), 0, float(day) + 0.5)],
                scope=scope, project_id=scope, fetched_at=fetched,
            )
            for scope in ("p1", "p2")
            for bucket in ("a", "b")
        ]
        if day == 6:
            # A late landing: points from two days before this fetch.
            rows.append(series_row("late", [(utc(2024, 1, 4, 12), 0, 42.0)],
                                   scope="p1", project_id="p1", fetched_at=fetched))
        rows.append(series_row("x", [(fetched - timedelta(hours=2), 0, 1.0)],
                               metric="other/metric", fetched_at=fetched))
        days.append(rows)
    return days


def closed_windows(spark, rows, anchor):
    batch = daily_snapshots(series_frame(spark, rows), anchor)
    latest = max(utc(1970, 1, 1) + timedelta(seconds=s) for r in rows for s in (r[8] or []))
    return batch.where(F.col("window_end") <= F.lit(latest - timedelta(days=LATENESS_DAYS)))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def run_stream(spark, landing, sink, checkpoint, anchor):
    query = daily_snapshots_stream(
        spark, landing, sink, checkpoint, anchor_seconds=anchor,
        lateness=f"{LATENESS_DAYS} days", max_files_per_trigger=1,
    )
    query.awaitTermination()


def test_stream_with_restart_equals_backfill_of_closed_windows(spark, scratch):
    anchor = 7200
    landing, sink, checkpoint = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    all_rows = []
    days = landings()
    for rows in days[:5]:
        series_frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        all_rows += rows
    run_stream(spark, landing, sink, checkpoint, anchor)
    first = rows_of(read_daily_snapshots(spark, sink))
    assert first == rows_of(closed_windows(spark, all_rows, anchor))

    for rows in days[5:]:
        series_frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        all_rows += rows
    run_stream(spark, landing, sink, checkpoint, anchor)
    final = read_daily_snapshots(spark, sink)
    assert rows_of(final) == rows_of(closed_windows(spark, all_rows, anchor))
    assert final.count() == final.distinct().count()
    assert final.where(F.col("bucket_name") == "late").count() == 1

    # A restart with nothing new changes nothing.
    run_stream(spark, landing, sink, checkpoint, anchor)
    assert rows_of(read_daily_snapshots(spark, sink)) == rows_of(final)


def test_windows_end_at_the_anchor_and_include_their_end(spark):
    rows = [
        series_row("a", [(utc(2024, 1, 2, 2), 0, 1.0)]),
        series_row("b", [(utc(2024, 1, 2, 2, 0, 1), 0, 2.0)]),
    ]
    got = {(r.bucket_name, as_utc(r.window_end))
           for r in daily_snapshots(series_frame(spark, rows), 7200).collect()}
    assert got == {("a", utc(2024, 1, 2, 2)), ("b", utc(2024, 1, 3, 2))}


def test_stop_between_batches_and_resume_loses_and_repeats_nothing(spark, scratch):
    import time

    anchor = 7200
    landing, sink, checkpoint = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    all_rows = []
    for rows in landings():
        series_frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        all_rows += rows
    running = daily_snapshots_stream(
        spark, landing, sink, checkpoint, anchor_seconds=anchor,
        lateness=f"{LATENESS_DAYS} days", max_files_per_trigger=1, available_now=False,
    )
    deadline = time.time() + 120
    while (running.lastProgress is None or running.lastProgress["batchId"] < 2) and \
            time.time() < deadline:
        time.sleep(0.2)
    running.stop()
    run_stream(spark, landing, sink, checkpoint, anchor)
    final = read_daily_snapshots(spark, sink)
    assert rows_of(final) == rows_of(closed_windows(spark, all_rows, anchor))


def test_state_partitions_apply_to_the_query_only(spark, scratch):
    series_frame(spark, landings()[0]).write.parquet(f"{scratch}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = daily_snapshots_stream(
        spark, f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt", state_partitions=3
    )
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state_operator = query.lastProgress["stateOperators"][0]
    assert state_operator["numShufflePartitions"] == 3


def test_windows_follow_any_anchor(spark):
    import pytest

    rows = [series_row("a", [(utc(2024, 1, 2, 0, 0, 0), 0, 1.0)]),
            series_row("b", [(utc(2024, 1, 2, 23, 59, 59), 0, 2.0)])]
    series = series_frame(spark, rows)
    at_midnight = {(r.bucket_name, as_utc(r.window_end))
                   for r in daily_snapshots(series, 0).collect()}
    assert at_midnight == {("a", utc(2024, 1, 2)), ("b", utc(2024, 1, 3))}
    last_second = {(r.bucket_name, as_utc(r.window_end))
                   for r in daily_snapshots(series, 86_399).collect()}
    assert last_second == {("a", utc(2024, 1, 2, 23, 59, 59)), ("b", utc(2024, 1, 2, 23, 59, 59))}
    with pytest.raises(ValueError):
        daily_snapshots(series, 86_400)
