"""Incremental versions of the collection, on Structured Streaming."""

from storage_ledger.streaming.daily_snapshots import (
    daily_snapshot_rows,
    daily_snapshots,
    daily_snapshots_stream,
    read_daily_snapshots,
)
from storage_ledger.streaming.snapshot_versions import read_snapshot_versions, snapshot_versions_stream

__all__ = [
    "daily_snapshot_rows",
    "daily_snapshots",
    "daily_snapshots_stream",
    "read_daily_snapshots",
    "read_snapshot_versions",
    "snapshot_versions_stream",
]
