"""Usage of date ranges from daily summaries, against exact counts."""

from __future__ import annotations

import random
from datetime import date, timedelta

from storage_ledger.operators import usage
from tests.builders import GIB, snapshot_frame, utc


def row(day, project, bucket, size, hour=12):
    return utc(2024, 1, day, hour), "iowa", project, bucket, "REGIONAL", size


def made_up_rows():
    draw = random.Random(3)
    rows = [
        row(day, draw.choice(["p", "p", "p", "q", None]), f"bucket-{draw.randrange(3000)}", float(draw.randrange(10**6)))
        for day in range(1, 31) if day % 9 for _ in range(400)
    ]
    return rows + [
        row(2, "empty", "", None), row(2, "empty", None, None), row(2, "empty", "b", None, hour=0),
        (None, "iowa", "p", "untimed", "REGIONAL", 1.0),
    ]


def check(found, rows, project, first, last):
    kept = [r for r in rows if r[0] and r[2] == project and first <= r[0].date() <= last]
    buckets = len({r[3] for r in kept if r[3] is not None})
    sizes = [r[5] / GIB for r in kept if r[5] is not None]
    assert found.snapshot_rows == len(kept)
    assert abs(found.buckets - buckets) <= max(1, 0.05 * buckets)
    for value, rank in ((found.median_gib, 0.5), (found.p95_gib, 0.95)):
        if not sizes:
            assert value is None
            continue
        assert value in sizes
        assert sum(s < value for s in sizes) <= (rank + 0.02) * len(sizes)
        assert sum(s <= value for s in sizes) >= (rank - 0.02) * len(sizes)


def test_ranges_match_exact_counts_after_several_additions(spark, scratch):
    rows = made_up_rows()
    location = usage.create_summaries(spark, f"{scratch}/summaries")
    for part in (rows[::2], rows[1::2], []):
        usage.add_snapshots(spark, snapshot_frame(spark, part), location)
    summaries = usage.read_summaries(spark, location)
    kept = {(r[2], r[0].date()) for r in rows if r[0]}
    assert summaries.count() == len(kept)

    found = usage.trailing_usage(summaries).collect()
    assert sorted((str(r.gcp_project), r.date, r.days) for r in found) == sorted(
        (str(project), day, days) for project, day in kept for days in (1, 7, 28)
    )
    for r in found:
        check(r, rows, r.gcp_project, r.date - timedelta(days=r.days - 1), r.date)

    between = usage.usage_between(summaries, date(2024, 1, 3), date(2024, 1, 20)).collect()
    assert {r.gcp_project for r in between} == {"p", "q", None}
    for r in between:
        check(r, rows, r.gcp_project, date(2024, 1, 3), date(2024, 1, 20))


def test_new_snapshots_leave_other_days_alone(spark, scratch):
    import os

    location = usage.create_summaries(spark, f"{scratch}/summaries")
    files = lambda day: sorted(n for n in os.listdir(f"{location}/date=2024-01-0{day}") if n.endswith(".parquet"))
    usage.add_snapshots(spark, snapshot_frame(spark, [row(1, "p", "a", 1.0), row(2, "p", "a", 1.0)]), location)
    first, second = files(1), files(2)
    usage.add_snapshots(spark, snapshot_frame(spark, [row(2, "p", "b", 3.0)]), location)
    assert files(1) == first and files(2) != second
    got = {r.date.day: (r.snapshot_rows, r.buckets) for r in usage.trailing_usage(usage.read_summaries(spark, location), (1,)).collect()}
    assert got == {1: (1, 1), 2: (2, 2)}
