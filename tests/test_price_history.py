"""Prices over time and the reports that use them, on hand-built rows."""

from __future__ import annotations

from storage_ledger.operators import pricing, reports
from storage_ledger.plans import jobs
from tests.builders import GIB, as_utc, pricing_frame, sku_row, snapshot_frame, utc

DAYS = [utc(2024, 1, day) for day in range(1, 6)]


def price_lists(spark):
    """Iowa costs 1, 1, 2, nothing listed, 2; the last list also names Oslo, without a price."""
    iowa = [("Standard Storage Iowa", ["iowa"], [p], DAYS[i]) for i, p in [(0, 1.0), (1, 1.0), (2, 2.0), (4, 2.0)]]
    rows = [sku_row(*row) for row in iowa]
    rows.append(sku_row("Instance", ["iowa"], [9.0], DAYS[3], service="Compute Engine"))
    rows.append(sku_row("Standard Storage Oslo", ["oslo"], None, DAYS[4]))
    return pricing_frame(spark, rows + rows[:1])


def test_periods_end_with_a_new_price_or_a_list_without_the_key(spark):
    got = {
        (r.region, r.usd_per_gibibyte_per_month, as_utc(r.valid_from), as_utc(r.valid_to))
        for r in pricing.price_history(price_lists(spark)).collect()
    }
    assert got == {
        ("iowa", 1.0, DAYS[0], DAYS[2]),
        ("iowa", 2.0, DAYS[2], DAYS[3]),
        ("iowa", 2.0, DAYS[4], None),
        ("oslo", None, DAYS[4], None),
    }


def test_current_periods_are_the_price_lookup(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    current = jobs.storage_price_history(spark, folder).where("valid_to is null")
    lookup = jobs.price_lookup(spark, folder)
    assert sorted(map(str, current.select(*lookup.columns).collect())) == sorted(
        map(str, lookup.collect())
    )


def test_snapshots_take_the_price_of_their_own_time(spark):
    times = [None, utc(2023, 12, 31), DAYS[0], utc(2024, 1, 2, 23), DAYS[2], DAYS[3], utc(2025, 1, 1)]
    rows = [(t, "iowa", "p", str(i), "REGIONAL", 3.0 * GIB) for i, t in enumerate(times)]
    priced = reports.snapshots_at_historical_prices(
        snapshot_frame(spark, rows), pricing.price_history(price_lists(spark))
    )
    costs = [r.monthly_cost_usd for r in priced.orderBy("bucket_name").collect()]
    assert costs == [None, None, 3.0, 3.0, 6.0, None, 6.0]


def test_monthly_bill_adds_buckets_and_averages_days(spark):
    daily = spark.createDataFrame(
        [
            ("2024-01-01", "p", "a", 10.0, 1.0),
            ("2024-01-01", "p", "b", 20.0, 2.0),
            ("2024-01-02", "p", "c", 30.0, None),
            ("2024-02-01", "p", "c", None, None),
            (None, "p", "a", 8.0, 4.0),
            (None, None, "a", 1.0, 1.0),
        ],
        "day string, gcp_project string, bucket_name string, gibibytes double, monthly_cost_usd double",
    ).selectExpr("*", "cast(day as date) as observation_date")
    got = {
        (r.gcp_project, str(r.month)): (r.days_seen, r.gibibytes, r.unpriced_gibibytes, r.monthly_cost_usd)
        for r in reports.cost_by_project_month(daily).collect()
    }
    assert got == {
        ("p", "2024-01-01"): (2, 30.0, 15.0, 1.5),
        ("p", "2024-02-01"): (1, 0.0, 0.0, None),
        ("p", "None"): (1, 8.0, 0.0, 4.0),
        (None, "None"): (1, 1.0, 0.0, 1.0),
    }


def test_bucket_totals_add_series_and_leave_out_invalid_rows(spark):
    row = (utc(2024, 1, 2, 2), "s", utc(2024, 1, 2), "iowa", "p", "a", "REGIONAL")
    daily = spark.createDataFrame(
        [(*row, 2.0 * GIB), (*row, 2.0 * GIB), (*row, -1.0), (*row[:3], "rome", *row[4:], 1.0 * GIB)],
        "window_end timestamp, scope_project string, observed_at timestamp, region string,"
        " gcp_project string, bucket_name string, storage_class string, total_bytes double",
    )
    totals = reports.daily_bucket_totals(daily, pricing.price_lookup(price_lists(spark)))
    got = {(r.region, r.gibibytes, r.monthly_cost_usd) for r in totals.collect()}
    assert got == {("iowa", 4.0, 8.0), ("rome", 1.0, None)}
