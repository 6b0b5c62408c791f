"""Readers and writers at the edges of every pipeline."""
from storage_ledger.sources.views import PRICES_VIEW, register_views
from storage_ledger.sources.tables import (
    make_folder,
    read_collection_runs,
    read_metric_series,
    read_pricing_export,
    read_snapshots,
    read_stream,
    read_table,
    table_path,
)

__all__ = [
    "PRICES_VIEW",
    "register_views",
    "make_folder",
    "read_collection_runs",
    "read_metric_series",
    "read_pricing_export",
    "read_snapshots",
    "read_stream",
    "read_table",
    "table_path",
]
