"""Runs that append to a snapshot table which already holds rows."""

from __future__ import annotations

from datetime import date

from storage_ledger.__main__ import main
from tests.builders import  utc

HISTORY = [(utc(2024, 1, 1, 5), "us-central1", "p1", "a", "REGIONAL", 7.0)]
DESTINATION = ("storage_costs", "bucket_snapshots")


def sizes(df):
    return sorted((r.bucket_name, r.total_bytes) for r in df.collect())


def test_two_commands_append_to_one_named_table(spark, data_dir, scratch):
    name = "standing_commands.snapshots"
    for day in (14, 15):
        main(["collect_snapshots", f"{data_dir}/sf0.001", f"{scratch}/{day}",
              "--project", "brisk-badger-000001", "--as-of", f"2025-03-{day}T10:00:00+00:00",
              "--table-location", f"{scratch}/commands/table", "--table-name", name])
    written = [spark.read.parquet(f"{scratch}/{day}").count() for day in (14, 15)]
    assert min(written) > 0
    assert spark.table(name).count() == sum(written)
