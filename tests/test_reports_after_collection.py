"""The reports over a history that logged collection runs have refreshed."""

from __future__ import annotations

import pytest

from storage_ledger.plans import jobs
from tests.builders import (
    GIB,
    PRICE_LIST,
    RUNS,
    landed_series,
    pricing_frame,
    run_frame,
    series_frame,
    snapshot_frame,
    utc,
)

# Made up: bucket a was seen before the first run, and once more on the day of the retried run.
HISTORY = [
    (utc(2024, 1, 1, 5), "us-central1", "p1", "a", "REGIONAL", 7.0),
    (utc(2024, 1, 2, 5), "us-central1", "p1", "a", "REGIONAL", 50.0),
]


@pytest.fixture
def folder(spark, scratch):
    tables = {
        "bucket_snapshots": snapshot_frame(spark, HISTORY),
        "collection_runs": run_frame(spark, RUNS),
        "metric_series": series_frame(spark, landed_series()),
        "pricing_export": pricing_frame(spark, PRICE_LIST),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_latest_snapshot_is_of_the_last_run(spark, folder):
    (row,) = jobs.latest_snapshot_after_collection(spark, folder).collect()
    assert (row.bucket_name, row.total_gb * GIB) == ("bad", 5.0)


def test_growth_counts_the_rows_of_a_retry_again(spark, folder):
    rows = jobs.storage_growth_after_collection(spark, folder).collect()
    # Bucket a on day 2: 50 from the history, 20 from the run and 20 from its retry.
    assert {(r.date.day, r.bucket_name): round(r.avg_gb * GIB, 6) for r in rows} == {
        (1, "a"): 7.0, (2, "a"): 30.0, (2, "b"): 20.0, (3, "bad"): 5.0
    }


def test_daily_cost_is_of_the_largest_snapshot(spark, folder):
    rows = jobs.daily_cost_after_collection(spark, folder).collect()
    assert [(r.observation_date.day, r.gcp_project, r.gibibytes * GIB) for r in rows] == [
        (1, "p1", 7.0), (2, "p1", 50.0), (3, "p2", 5.0)
    ]
    assert [r.monthly_cost_usd / r.gibibytes for r in rows] == pytest.approx([0.02] * 3)
