"""Cost, latest-size and growth reports on a small history."""

from __future__ import annotations

from datetime import date

from storage_ledger.operators import pricing, reports
from tests.builders import GIB, PRICE_LIST, REPORT_SNAPSHOTS, pricing_frame, snapshot_frame


def history(spark):
    return snapshot_frame(spark, REPORT_SNAPSHOTS)


def prices(spark):
    return pricing.price_lookup(pricing_frame(spark, PRICE_LIST))


def test_daily_cost_takes_maxima_per_project_region_and_class(spark):
    rows = reports.daily_cost(reports.priced_snapshots(history(spark), prices(spark))).collect()
    got = [
        (r.observation_date, r.gcp_project, r.gibibytes, r.monthly_cost_usd, r.region,
         r.storage_class)
        for r in rows
    ]
    jan1, jan2 = date(2024, 1, 1), date(2024, 1, 2)
    assert got[:2] == [
        (jan1, "p1", 1000.0, 26.0, "us", "MULTI_REGIONAL"),
        (jan1, "p1", 200.0, 4.0, "us-central1", "REGIONAL"),
    ]
    assert set(got[2:4]) == {
        (jan1, "p1", 10.0, None, "us-central1", "STANDARD"),
        (jan1, "p2", 5.0, None, "us-central1", "unknown"),
    }
    assert got[4:] == [
        (jan2, "p1", 300.0, 6.0, "us-central1", "REGIONAL"),
        (jan2, "p2", 40.0, 0.0, "us-west1", "REGIONAL"),
    ]


def test_daily_cost_by_bucket_adds_the_bucket_grain(spark):
    priced = reports.priced_snapshots(history(spark), prices(spark))
    by_bucket = reports.daily_cost(priced, by_bucket=True)
    assert by_bucket.columns[:3] == ["observation_date", "gcp_project", "bucket_name"]
    rows = {(r.bucket_name, r.gibibytes, r.monthly_cost_usd) for r in by_bucket.collect()}
    assert ("b", 50.0, 1.0) in rows
    assert by_bucket.count() == 7


def test_repeated_snapshots_do_not_change_daily_cost(spark):
    once = reports.daily_cost(reports.priced_snapshots(history(spark), prices(spark)))
    twice = reports.daily_cost(
        reports.priced_snapshots(history(spark).unionByName(history(spark)), prices(spark))
    )
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_priced_snapshots_keep_every_row(spark):
    doubled = history(spark).unionByName(history(spark))
    assert reports.priced_snapshots(doubled, prices(spark)).count() == 2 * len(REPORT_SNAPSHOTS)


def test_latest_snapshot_uses_one_global_maximum(spark):
    rows = reports.latest_snapshot(history(spark)).collect()
    assert [(r.bucket_name, r.total_gb) for r in rows] == [("a", 300.0), ("e", 40.0)]


def test_latest_snapshot_per_bucket_uses_each_buckets_maximum(spark):
    rows = reports.latest_snapshot_per_bucket(history(spark)).collect()
    assert [(r.bucket_name, r.total_gb) for r in rows] == [
        ("c", 1000.0), ("a", 300.0), ("b", 50.0), ("e", 40.0), ("d", 10.0), ("f", 5.0)
    ]


def test_storage_growth_averages_then_converts(spark):
    rows = reports.storage_growth(history(spark)).collect()
    assert [(r.date.isoformat(), r.bucket_name, r.avg_gb) for r in rows] == [
        ("2024-01-02", "a", 300.0),
        ("2024-01-02", "e", 40.0),
        ("2024-01-01", "c", 1000.0),
        ("2024-01-01", "a", 150.0),
        ("2024-01-01", "b", 50.0),
        ("2024-01-01", "d", 10.0),
        ("2024-01-01", "f", 5.0),
    ]


def test_export_rows_render_utc_text(spark):
    rows = reports.snapshot_export_rows(history(spark)).collect()
    assert rows[0].observed_at == "2024-01-01 10:00:00.000000"
    assert rows[5].observed_at == "2024-01-01 23:59:59.999999"
    assert rows[0].total_bytes == 100.0 * GIB


def test_empty_history_gives_no_latest_rows(spark):
    empty = snapshot_frame(spark, [])
    assert reports.latest_snapshot(empty).count() == 0
