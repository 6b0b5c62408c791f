"""Savings, changes and forecasts of storage costs, on hand-built rows."""

from __future__ import annotations

import pytest

from storage_ledger.operators import budgeting, pricing, reports
from storage_ledger.plans import jobs
from tests.builders import as_utc, pricing_frame, sku_row, utc

TOTALS = (
    "window_end timestamp, scope_project string, gcp_project string, bucket_name string, region string,"
    " storage_class string, gibibytes double, monthly_cost_usd double"
)
PRICES = "region string, storage_class string, usd_per_gibibyte_per_month double"


def total(day, bucket, size, cost=None, storage_class="REGIONAL", scope="s", project="p"):
    return utc(2024, 1, day), scope, project, bucket, "iowa", storage_class, size, cost


def test_savings_count_cheaper_classes_and_retrieval_fees(spark):
    totals = spark.createDataFrame(
        [total(1, "a", 5.0), total(2, "a", 10.0), total(1, "b", 4.0, storage_class="NEARLINE"), total(1, "c", 1.0, storage_class="STANDARD")],
        TOTALS,
    )
    prices = spark.createDataFrame(
        [("iowa", "REGIONAL", 4.0), ("iowa", "NEARLINE", 2.0), ("iowa", "COLDLINE", 1.0), ("iowa", "ARCHIVE", 0.0), ("oslo", "COLDLINE", 0.5)], PRICES
    )
    fees = [("Nearline Data Retrieval", 0.5), ("Nearline Retrieval old", 0.25)]
    rows = [sku_row(name, ["iowa"], [fee], utc(2024, 1, 1), unit="GIBIBYTE") for name, fee in fees]
    found = budgeting.class_change_savings(totals, prices, pricing_frame(spark, rows)).collect()
    got = {(r.bucket_name, r.new_class): (r.gibibytes, r.monthly_saving_usd, r.break_even_reads) for r in found}
    assert got == {
        ("a", "NEARLINE"): (10.0, 20.0, 4.0), ("a", "COLDLINE"): (10.0, 30.0, None), ("b", "COLDLINE"): (4.0, 4.0, None),
    }


def test_cost_changes_add_up_at_each_level(spark):
    totals = spark.createDataFrame(
        [total(1, "a", 10.0), total(1, "gone", 2.0), total(8, "a", 12.0), total(8, "new", 3.0, project="q"), total(9, "a", 50.0)], TOTALS
    )
    history = spark.createDataFrame(
        [("iowa", "REGIONAL", 1.0, utc(2024, 1, 1), utc(2024, 1, 8)), ("iowa", "REGIONAL", 2.0, utc(2024, 1, 8), None)],
        PRICES + ", valid_from timestamp, valid_to timestamp",
    )
    found = budgeting.cost_changes(totals, history).collect()
    assert {as_utc(r.window_end) for r in found} == {utc(2024, 1, 8)}
    got = {(r.level, r.gcp_project, r.region): tuple(r)[6:] for r in found}
    assert got == {
        ("scope", None, None): (12.0, 6.0, -2.0, 2.0, 12.0, 30.0),
        ("project", "p", None): (12.0, 0.0, -2.0, 2.0, 12.0, 24.0),
        ("project", "q", None): (0.0, 6.0, 0.0, 0.0, 0.0, 6.0),
        ("class", "p", "iowa"): (12.0, 0.0, -2.0, 2.0, 12.0, 24.0),
        ("class", "q", "iowa"): (0.0, 6.0, 0.0, 0.0, 0.0, 6.0),
    }


def test_forecast_follows_the_median_trend(spark):
    rows = [total(day, "a", 1.0, 10.0 + day) for day in range(1, 8)] + [total(8, "a", 1.0, 500.0)]
    rows += [total(8, "b", 1.0, 3.0, scope="once"), total(8, "c", 1.0, None, scope="unpriced")]
    rows += [total(day, "d", 1.0, float(20 - 3 * day), scope="falling") for day in range(1, 6)]
    found = budgeting.cost_forecast(spark.createDataFrame(rows, TOTALS), days=2).collect()
    got = {(r.scope_project, as_utc(r.window_end).day): tuple(r)[2:] for r in found}
    assert got["s", 9] == pytest.approx((19.0, 19.0, 19.0)) and got["s", 10] == pytest.approx((20.0, 20.0, 20.0))
    assert got["once", 10] == (3.0, 3.0, 3.0) and got["falling", 9] == (0.0, 0.0, 0.0)
    assert len(got) == 6


def test_reports_plan_no_needless_work(spark):
    snapshots = spark.createDataFrame([], "observed_at timestamp, region string, gcp_project string, bucket_name string, storage_class string, total_bytes double")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert plan(reports.latest_snapshot_per_bucket(snapshots)).count("Aggregate") <= 1
    priced = snapshots.selectExpr("*", "total_bytes as gibibytes", "total_bytes as monthly_cost_usd")
    assert "Sort" not in plan(reports.cost_by_project_month(reports.daily_cost(priced, by_bucket=True, ordered=False)))


def test_cost_changes_read_the_series_once(spark, data_dir):
    # The comparison takes the stored totals, however often it reads them.
    read = jobs.cost_change_explained(spark, f"{data_dir}/sf0.001").inputFiles()
    assert read and not [path for path in read if "metric_series" in path]
