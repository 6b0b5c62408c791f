"""Landed tables read with fixed schemas from Parquet or JSON lines."""

from __future__ import annotations

import pytest

from storage_ledger.operators.points import metric_points
from storage_ledger.sources import read_metric_series, read_stream, read_table
from storage_ledger.schemas import METRIC_SERIES
from storage_ledger.streaming import daily_snapshots, daily_snapshots_stream, read_daily_snapshots
from tests.builders import series_frame, series_row, utc
from tests.comparison import spark_rows


def landing(spark):
    return series_frame(spark, [
        series_row("a", [(utc(2024, 1, 2, 9), 123_456_789, 5.0), (utc(2024, 1, 1, 9), 0, None)]),
        series_row("b", None, location=None),
        series_row("c", [(utc(2024, 1, 2, 9), 0, 7.0)], storage_class="\t"),
    ])


def test_json_landing_reads_the_same_rows_as_parquet(spark, scratch):
    frame = landing(spark)
    frame.write.parquet(f"{scratch}/parquet")
    frame.write.json(f"{scratch}/json")
    from_parquet = metric_points(read_metric_series(spark, f"{scratch}/parquet"))
    from_json = metric_points(read_metric_series(spark, f"{scratch}/json", file_format="json"))
    assert sorted(spark_rows(from_json)[1], key=repr) == sorted(spark_rows(from_parquet)[1], key=repr)


def test_json_landing_streams_like_parquet(spark, scratch):
    frame = landing(spark)
    frame.write.json(f"{scratch}/json")
    query = daily_snapshots_stream(
        spark, f"{scratch}/json", f"{scratch}/sink", f"{scratch}/ckpt",
        lateness="0 seconds", file_format="json",
    )
    query.awaitTermination()
    streamed = read_daily_snapshots(spark, f"{scratch}/sink")
    assert streamed.count() == 1  # only the 2024-01-02 window closes
    assert read_stream(spark, f"{scratch}/json", METRIC_SERIES, file_format="json").isStreaming
    assert daily_snapshots(frame).count() == 3


def test_unknown_format_is_refused(spark, scratch):
    with pytest.raises(ValueError, match="file format"):
        read_table(spark, scratch, METRIC_SERIES, "csv")
