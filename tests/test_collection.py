"""One collection run: window, newest point, labels, validation and writes."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from storage_ledger.operators.points import window_bounds
from tests.builders import as_utc, series_row, utc

AS_OF = datetime(2024, 1, 3, 2, 0, 0, 750000, tzinfo=timezone.utc)

SERIES = [
    # Oldest point first: the newest still wins.
    series_row("a", [(utc(2024, 1, 2, 10), 0, 9.0), (utc(2024, 1, 2, 20), 0, 5.0)]),
    # Same bucket, another series (a label the snapshot does not keep).
    series_row("a", [(utc(2024, 1, 2, 20), 0, 7.0)], series_type="noncurrent"),
    # On the lower bound, which is excluded.
    series_row("b", [(utc(2024, 1, 2, 2), 0, 1.0)]),
    # On the upper bound (kept) and past it (dropped).
    series_row("c", [(utc(2024, 1, 3, 2), 0, 2.0), (utc(2024, 1, 3, 2), 500_000_000, 3.0)]),
    # No points and a blank location: no row and no error.
    series_row("d", None, location=" "),
    series_row("d", [], location=" "),
    # Missing labels become unknown.
    series_row("e", [(utc(2024, 1, 2, 12), 0, 4.0)], location=None, storage_class=None),
    # Another metric type and another scope are out.
    series_row("f", [(utc(2024, 1, 2, 12), 0, 6.0)], metric="other/metric"),
    series_row("g", [(utc(2024, 1, 2, 12), 0, 8.0)], scope="other-project"),
    # Nanoseconds are cut to microseconds; an unset value is 0.0.
    series_row("h", [(utc(2024, 1, 2, 12), 123_456_789, None)]),
]

EXPECTED = {
    (utc(2024, 1, 2, 20), "us-central1", "my-project", "a", "REGIONAL", 5.0),
    (utc(2024, 1, 2, 20), "us-central1", "my-project", "a", "REGIONAL", 7.0),
    (utc(2024, 1, 3, 2), "us-central1", "my-project", "c", "REGIONAL", 2.0),
    (utc(2024, 1, 2, 12), "unknown", "my-project", "e", "unknown", 4.0),
    (datetime(2024, 1, 2, 12, 0, 0, 123456, tzinfo=timezone.utc), "us-central1", "my-project",
     "h", "REGIONAL", 0.0),
}


def as_set(df):
    return {
        (as_utc(r.observed_at),) + tuple(r)[1:]
        for r in df.select("observed_at", "region", "gcp_project", "bucket_name",
                           "storage_class", "total_bytes").collect()
    }


def test_window_is_24_hours_ending_at_the_whole_second():
    lo, hi = window_bounds(AS_OF)
    assert hi == 1704247200 * 1_000_000
    assert hi - lo == 86_400 * 1_000_000
    assert window_bounds("2024-01-03T02:00:00.750+00:00") == (lo, hi)
