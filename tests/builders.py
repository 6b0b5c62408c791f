"""Small hand-built inputs for the tests.

All names, projects, buckets, prices and times here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from storage_ledger.schemas import (
    COLLECTION_RUNS,
    METRIC_SERIES,
    PRICING_EXPORT,
    SNAPSHOT,
    TOTAL_BYTES_METRIC,
)

GIB = 1024**3


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def as_utc(value: datetime | None) -> datetime | None:
    """A collected timestamp, which Python gets in its local zone, in UTC."""
    return None if value is None else value.astimezone(timezone.utc)


def epoch_seconds(moment: datetime) -> int:
    return int((moment - utc(1970, 1, 1)).total_seconds() // 1)


def series_row(
    bucket="a",
    points=(),
    scope="my-project",
    metric=TOTAL_BYTES_METRIC,
    storage_class="REGIONAL",
    series_type="live",
    project_id="my-project",
    location="us-central1",
    fetched_at=None,
):
    """One landed series. ``points`` holds (time, nanos, double value) triples;
    None gives null point lists."""
    if points is None:
        lists = (None, None, None, None)
    else:
        lists = (
            [epoch_seconds(t) for t, _, _ in points],
            [n for _, n, _ in points],
            [v for _, _, v in points],
            [None for _ in points],
        )
    return (
        scope,
        metric,
        storage_class,
        series_type,
        "gcs_bucket",
        project_id,
        bucket,
        location,
        *lists,
        fetched_at or utc(2024, 1, 3, 3),
    )


def series_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), METRIC_SERIES)


def snapshot_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), SNAPSHOT)


def run_frame(spark: SparkSession, rows) -> DataFrame:
    """Rows of (run_id, project, started_at[, dataset, table])."""
    full = []
    for row in rows:
        run_id, project, started = row[:3]
        dataset, table = (row[3], row[4]) if len(row) > 3 else ("storage_costs", "bucket_snapshots")
        full.append((run_id, project, dataset, table, "schedule", 0, 0, started))
    return spark.createDataFrame(full, COLLECTION_RUNS)


def sku_row(
    description,
    regions,
    tiers,
    export_time=None,
    service="Cloud Storage",
    unit="GIBIBYTE_MONTH",
    sku_id=None,
):
    return (
        export_time or utc(2024, 1, 2),
        "svc-1",
        service,
        sku_id or description,
        description,
        "REGIONAL",
        regions,
        unit,
        "USD",
        None if tiers is None else [1.0 for _ in tiers],
        None if tiers is None else [0.0 for _ in tiers],
        tiers,
    )


def pricing_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), PRICING_EXPORT)


# The price list of the pricing examples: storage SKUs that must reach the
# lookup, and decoys that cost 9.0 so that any leak shows in the result.
PRICE_LIST = [
    sku_row("Standard Storage Iowa", ["us-central1"], [0.02, 0.03]),
    sku_row("Nearline Storage Americas", ["us-central1", "us-west1"], [0.01]),
    sku_row("Coldline Storage Iowa", ["us-central1", "global"], [0.004]),
    sku_row("Archive Storage Iowa", ["us-central1"], [0.0012]),
    sku_row("Standard Storage US Multi-region", ["us-central1", "us-west1"], [0.026]),
    sku_row("Nearline Storage US Multi-region", ["us-central1"], [0.015]),
    sku_row("Standard Storage Europe Multi-region", ["europe-west1"], [0.025]),
    sku_row("Standard Storage Asia Multi-region", ["global"], [9.0]),
    sku_row("Standard Storage Iowa Dual-region", ["us-central1"], [9.0]),
    sku_row("Durable Storage Iowa", ["us-central1"], [0.03]),
    sku_row("Multi-region Standard Storage", ["us-west1"], [0.05]),
    sku_row("Standard Storage Oregon", ["us-west1"], [0.0, 0.02]),
    sku_row("Standard Storage Belgium", [], [9.0]),
    sku_row("Standard Storage Operations", ["us-central1"], [9.0]),
    sku_row("Standard Storage Network", ["us-central1"], [9.0]),
    sku_row("Standard Storage Egress", ["us-central1"], [9.0]),
    sku_row("Standard Storage Retrieval", ["us-central1"], [9.0]),
    sku_row("Standard Storage Replication", ["us-central1"], [9.0]),
    sku_row("Standard Storage Autoclass", ["us-central1"], [9.0]),
    sku_row("Standard storage Iowa", ["us-central1"], [9.0]),
    sku_row("Standard Storage Iowa", ["us-central1"], [9.0], unit="COUNT", sku_id="count"),
    sku_row("Standard Storage Iowa", ["us-central1"], [9.0], service="Compute Engine", sku_id="ce"),
    sku_row("Standard Storage Iowa", ["us-central1"], [9.0], export_time=utc(2024, 1, 1)),
]

EXPECTED_LOOKUP = {
    ("us-central1", "REGIONAL"): 0.02,
    ("us-central1", "NEARLINE"): 0.01,
    ("us-central1", "COLDLINE"): 0.004,
    ("us-central1", "ARCHIVE"): 0.0012,
    ("us-central1", "UNKNOWN"): 0.03,
    ("us-west1", "REGIONAL"): 0.0,
    ("us-west1", "NEARLINE"): 0.01,
    ("us", "MULTI_REGIONAL"): 0.026,
    ("europe", "MULTI_REGIONAL"): 0.025,
    (None, "MULTI_REGIONAL"): 0.05,
}

# Snapshot history of the report examples; sizes are whole GiB.
REPORT_SNAPSHOTS = [
    (utc(2024, 1, 1, 10), "us-central1", "p1", "a", "REGIONAL", 100.0 * GIB),
    (utc(2024, 1, 1, 22), "us-central1", "p1", "a", "REGIONAL", 200.0 * GIB),
    (utc(2024, 1, 1, 10), "us-central1", "p1", "b", "REGIONAL", 50.0 * GIB),
    (utc(2024, 1, 1, 10), "us", "p1", "c", "MULTI_REGIONAL", 1000.0 * GIB),
    (utc(2024, 1, 1, 10), "us-central1", "p1", "d", "STANDARD", 10.0 * GIB),
    (datetime(2024, 1, 1, 23, 59, 59, 999999, tzinfo=timezone.utc), "us-central1", "p2", "f",
     "unknown", 5.0 * GIB),
    (utc(2024, 1, 2), "us-central1", "p1", "a", "REGIONAL", 300.0 * GIB),
    (utc(2024, 1, 2), "us-west1", "p2", "e", "REGIONAL", 40.0 * GIB),
]


def landed_series():
    """Three days of two projects; bucket bad of p2 reports a negative size on day 2."""
    rows = []
    for day in (1, 2, 3):
        fetched = utc(2024, 1, day + 1, 3)
        for bucket in ("a", "b"):
            rows.append(series_row(
                bucket,
                [(utc(2024, 1, day, 9), 0, float(day * 10)), (utc(2024, 1, day, 1), 0, 1.0)],
                scope="p1", project_id="p1", fetched_at=fetched,
            ))
        rows.append(series_row(
            "bad", [(utc(2024, 1, day, 9), 0, -1.0 if day == 2 else 5.0)],
            scope="p2", project_id="p2", fetched_at=fetched,
        ))
    return rows


RUNS = [
    (1, "p1", utc(2024, 1, 2, 10)),
    (2, "p1", utc(2024, 1, 2, 10, 5)),  # a retry: its window overlaps run 1
    (3, "p2", utc(2024, 1, 2, 10)),  # sees the negative size: writes nothing
    (4, "p2", utc(2024, 1, 3, 10)),
    (5, " ", utc(2024, 1, 3, 10)),  # blank project: never starts
    (6, "p1", utc(2024, 1, 3, 10), "storage_costs", "bucket_snapshots_test"),
    (7, "nobody", utc(2024, 1, 3, 10)),
]
