"""SQL over the registered views."""

from __future__ import annotations

from storage_ledger.plans import jobs
from storage_ledger.sources import register_views
from tests.builders import utc
from tests.comparison import spark_rows


def same(left, right):
    return sorted(spark_rows(left)[1], key=repr) == sorted(spark_rows(right)[1], key=repr)


def test_sql_reads_the_snapshot_view(spark, data_dir, scratch):
    rows = [
        (utc(2024, 1, 1), "r", "p1", "a", "standard", 5.0),
        (utc(2024, 1, 1), "r", "p1", "b", "standard", 7.0),
        (utc(2024, 1, 2), "r", "p2", "c", "standard", 1.0),
    ]
    schema = (
        "observed_at timestamp, region string, gcp_project string, bucket_name string,"
        " storage_class string, total_bytes double"
    )
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/bucket_snapshots.parquet")
    for name in ("metric_series", "collection_runs", "pricing_export"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert "storage_prices" in register_views(spark, scratch)
    totals = spark.sql("SELECT gcp_project, SUM(total_bytes) FROM bucket_snapshots GROUP BY 1")
    assert {tuple(row) for row in totals.collect()} == {("p1", 12.0), ("p2", 1.0)}


def test_report_views_equal_the_jobs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = register_views(spark, folder, reports=True)
    assert "daily_cost" in names and "storage_growth" in names
    assert same(spark.table("daily_cost"), jobs.daily_cost(spark, folder))
