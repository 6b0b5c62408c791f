"""Nested response pages read as landed series. All pages are made up for the tests."""

from __future__ import annotations

import json
import math
import os

import pytest

from storage_ledger.schemas import METRIC_SERIES
from storage_ledger.sources.response_pages import read_response_pages, series_of_pages
from tests.builders import as_utc, utc

FULL = {
    "scope_project": "p",
    "metric": {"type": "m", "labels": {"storage_class": "REGIONAL", "type": "live"}},
    "resource": {"type": "gcs_bucket", "labels": {"project_id": "q", "bucket_name": "b\n é", "location": ""}},
    "points": [
        {"interval": {"end_time": {"seconds": 2**62, "nanos": 999_999_999}}, "value": {"double_value": "NaN"}},
        {"interval": {"end_time": {"seconds": 5}}, "value": {"int64_value": -(2**63)}},
        {"value": {"double_value": "-Infinity"}},
        {},
    ],
    "fetched_at": "2024-01-02T03:04:05.678901Z",
}
BARE = {"metric": {"type": "m"}}


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write(text)


def test_pages_give_one_row_per_series(spark, scratch):
    pages = [{"time_series": [FULL, BARE]}, {"time_series": []}, {}, {"time_series": [FULL, {**BARE, "points": []}]}]
    write(f"{scratch}/pages", "a.json", "\n".join(json.dumps(page) for page in pages))
    found = series_of_pages(read_response_pages(spark, f"{scratch}/pages"))
    assert [(f.name, f.dataType.simpleString()) for f in found.schema] == [
        (f.name, f.dataType.simpleString()) for f in METRIC_SERIES
    ]
    rows = found.collect()
    full = [r for r in rows if r.scope_project]
    assert len(rows) == 4 and len(full) == 2
    for r in full:
        assert tuple(r)[:8] == ("p", "m", "REGIONAL", "live", "gcs_bucket", "q", "b\n é", "")
        assert r.point_end_seconds == [2**62, 5, None, None]
        assert r.point_end_nanos == [999_999_999, None, None, None]
        assert math.isnan(r.point_double_values[0]) and r.point_double_values[1:] == [None, -math.inf, None]
        assert r.point_int64_values == [None, -(2**63), None, None]
        assert as_utc(r.fetched_at) == utc(2024, 1, 2, 3, 4, 5, 678901)
    bare = sorted((tuple(r) for r in rows if not r.scope_project), key=str)
    assert bare == sorted([(None, "m") + (None,) * 11, (None, "m") + (None,) * 6 + ([], [], [], [], None)], key=str)


def test_one_page_per_file_and_broken_pages(spark, scratch):
    write(f"{scratch}/pages", "a.json", json.dumps({"time_series": [FULL]}, indent=2))
    write(f"{scratch}/pages", "b.json", json.dumps({"time_series": [BARE, BARE]}, indent=2))
    assert series_of_pages(read_response_pages(spark, f"{scratch}/pages", page_per_file=True)).count() == 3
    write(f"{scratch}/broken", "a.json", '{"time_series": [')
    with pytest.raises(Exception, match="MALFORMED_RECORD|Malformed"):
        series_of_pages(read_response_pages(spark, f"{scratch}/broken")).collect()
