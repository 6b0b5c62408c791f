"""Physical plans: pushdown, pruning, broadcast and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.comparison import run_job

from storage_ledger.operators import pricing, reports
from storage_ledger.plans import jobs
from tests.builders import REPORT_SNAPSHOTS, snapshot_frame

# Jobs that only build a plan (nothing is written before they return).
PLAN_ONLY_JOBS = [
    "metric_points", "metric_points_in_window", "point_snapshots", "validate_snapshots",
    "rejected_rows", "latest_pricing_export", "storage_skus", "unnested_skus",
    "normalized_pricing", "price_lookup", "priced_snapshots", "daily_cost",
    "daily_cost_by_bucket", "latest_snapshot", "latest_snapshot_per_bucket", "storage_growth",
    "snapshot_export_rows", "validate_runs", "run_counts", "daily_snapshots",
    "unpriced_snapshot_keys", "bucket_daily_change", "collection_coverage", "late_landings",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("job", PLAN_ONLY_JOBS)
def test_no_python_function_runs_in_any_job(spark, folder, job):
    text = plan_text(run_job(job, spark, folder))
    for python_operator in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_operator not in text


def test_price_list_filters_reach_the_scan(spark, folder):
    text = plan_text(jobs.price_lookup(spark, folder))
    assert "EqualTo(service_description,Cloud Storage)" in text
    assert "StringContains(sku_description,Storage)" in text
    assert "Not(StringContains(sku_description,Egress))" in text


def test_price_join_broadcasts_the_lookup_and_prunes_columns(spark, folder):
    text = plan_text(jobs.daily_cost(spark, folder))
    assert "BroadcastHashJoin LeftOuter BuildRight" in text
    snapshot_scan = [line for line in text.splitlines() if "ReadSchema: struct<observed_at" in line]
    assert snapshot_scan and "bucket_name" not in snapshot_scan[0]


def test_large_lookup_is_not_broadcast(spark):
    prices = snapshot_frame(spark, REPORT_SNAPSHOTS).selectExpr(
        "region", "storage_class", "total_bytes AS usd_per_gibibyte_per_month"
    )
    text = plan_text(reports.priced_snapshots(snapshot_frame(spark, REPORT_SNAPSHOTS), prices,
                                              max_broadcast_rows=3))
    assert "BroadcastHashJoin" not in text


def test_per_run_replay_broadcasts_the_runs(spark, folder):
    text = plan_text(jobs.run_counts(spark, folder))
    assert "BroadcastHashJoin Inner BuildLeft" in text


def test_pricing_chain_has_one_latest_export_subquery(spark, folder):
    text = plan_text(pricing.storage_skus(jobs._pricing(spark, folder)))
    assert "Subquery" in text
