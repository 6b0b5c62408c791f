"""Breaks in growth, against every possible split of small histories."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from storage_ledger.operators.growth import RUN_FEE, growth_breaks
from storage_ledger.streaming.daily_snapshots import daily_series_sizes
from tests.builders import GIB, as_utc, series_frame, series_row, utc

SIZES = "window_end timestamp, scope_project string, gcp_project string, bucket_name string, series string, total_bytes double"


def error(points):
    x, y = np.array(points, dtype=float).T
    slope, level = np.polyfit(x, y, 1)
    return float(((y - level - slope * x) ** 2).sum())


def least_cost(points):
    """The best total over all splits, by trying each."""
    if not points:
        return 0.0
    cuts = range(3, len(points) + 1)
    return min((error(points[:n]) + RUN_FEE + least_cost(points[n:]) for n in cuts), default=math.inf)


def test_splits_cost_no_more_than_any_other(spark):
    draw, rows, sizes = random.Random(5), [], defaultdict(dict)
    for bucket in range(25):
        log, trend = draw.uniform(0, 30), 0.0
        for day in sorted(draw.sample(range(20), draw.randrange(1, 14))):
            if draw.random() < 0.3:
                log, trend = log + draw.uniform(-2, 2), draw.uniform(-0.3, 0.3)
            log = max(0.0, log + trend + draw.gauss(0, 0.05))
            sizes[str(bucket)][day] = math.exp(log)
            # Every day has a series of its own, so that none is filled in.
            rows.append((utc(2024, 1, 1, 2) + timedelta(days=day), "s", "p", str(bucket), f"{bucket}-{day}", math.exp(log)))
    found = defaultdict(list)
    for r in growth_breaks(spark.createDataFrame(rows, SIZES)).collect():
        day = lambda moment: (as_utc(moment) - utc(2024, 1, 1, 2)).days
        found[r.bucket_name].append((day(r.first_window), day(r.last_window), r))
    assert set(found) == {bucket for bucket, days in sizes.items() if len(days) >= 3}
    for bucket, runs in found.items():
        points = [(day, math.log1p(size)) for day, size in sizes[bucket].items()]
        parts = [[p for p in points if first <= p[0] <= last] for first, last, _ in sorted(runs, key=lambda run: run[0])]
        assert [p for part in parts for p in part] == points and min(map(len, parts)) >= 3
        assert sum(error(part) + RUN_FEE for part in parts) == pytest.approx(least_cost(points), abs=1e-8)
        for first, last, r in runs:
            part = [p for p in points if first <= p[0] <= last]
            assert r.daily_factor == pytest.approx(math.exp(np.polyfit(*zip(*part), 1)[0]))
            assert r.start_gibibytes == sizes[bucket][first] / GIB and r.end_gibibytes == sizes[bucket][last] / GIB


def test_a_jump_is_found_and_gaps_are_filled(spark):
    rows = []
    for day in range(1, 13):
        landed = {"fetched_at": utc(2024, 1, day, 3)}
        size = 100.0 * GIB if day < 7 else 900.0 * GIB
        rows.append(series_row("a", [(utc(2024, 1, day, 1), 0, size)], **landed))
        if day in (2, 5, 12):  # Missing in between, and once with an invalid size.
            rows.append(series_row("a", [(utc(2024, 1, day, 1), 0, 50.0 * GIB if day != 5 else -1.0)], series_type="noncurrent", **landed))
        rows.append(series_row(" ", [(utc(2024, 1, day, 1), 0, size)], **landed))
    sizes = daily_series_sizes(series_frame(spark, rows))
    assert sizes.where("bucket_name = ' '").count() == 0
    runs = sorted(growth_breaks(sizes).collect(), key=lambda r: r.first_window)
    # The window that ends before the first landing is left out.
    got = [(as_utc(r.first_window).day, as_utc(r.last_window).day, r.start_gibibytes, r.end_gibibytes) for r in runs]
    assert got == [(2, 6, 150.0, 150.0), (7, 12, 950.0, 950.0)]
