"""Diagnostic reports on small hand-built inputs."""

from __future__ import annotations

from datetime import date

from storage_ledger.operators import diagnostics, pricing, reports
from tests.builders import (
    PRICE_LIST,
    REPORT_SNAPSHOTS,
    pricing_frame,
    snapshot_frame,
)


def test_unpriced_keys_are_the_classes_the_price_list_does_not_name(spark):
    prices = pricing.price_lookup(pricing_frame(spark, PRICE_LIST))
    rows = diagnostics.unpriced_snapshot_keys(snapshot_frame(spark, REPORT_SNAPSHOTS), prices)
    got = {(r.region, r.storage_class, r.rows, r.buckets, r.max_gibibytes) for r in rows.collect()}
    assert got == {
        ("us-central1", "STANDARD", 1, 1, 10.0),
        ("us-central1", "unknown", 1, 1, 5.0),
    }


def test_daily_change_compares_each_bucket_with_its_previous_day(spark):
    growth = reports.storage_growth(snapshot_frame(spark, REPORT_SNAPSHOTS))
    rows = {r.bucket_name + r.date.isoformat(): r for r in
            diagnostics.bucket_daily_change(growth).collect()}
    changed = rows["a2024-01-02"]
    assert (changed.previous_date, changed.previous_avg_gb, changed.change_gb) == (
        date(2024, 1, 1), 150.0, 150.0
    )
    first = rows["a2024-01-01"]
    assert (first.previous_date, first.change_gb) == (None, None)
    assert len(rows) == 7
    assert rows["c2024-01-01"].avg_gb == 1000.0
