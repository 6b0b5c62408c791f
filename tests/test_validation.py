"""The six ordered snapshot rules and the blank test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from storage_ledger.operators.validation import rejected, validate
from tests.builders import snapshot_frame, utc

# A made-up snapshot row that passes every rule.
ROW = {
    "observed_at": utc(2024, 1, 3),
    "region": "us-central1",
    "gcp_project": "my-project",
    "bucket_name": "my-bucket",
    "storage_class": "ARCHIVE",
    "total_bytes": 1048576.0,
}


def first_error(spark, **changes):
    row = dict(ROW, **changes)
    df = snapshot_frame(spark, [tuple(row.values())])
    return validate(df).first().error


@pytest.mark.parametrize(
    "changes, message",
    [
        ({"observed_at": None}, "observedAt cannot be null"),
        ({"region": ""}, "region cannot be null or empty"),
        ({"gcp_project": None}, "gcpProjectId cannot be null or empty"),
        ({"bucket_name": "\t"}, "bucketName cannot be null or empty"),
        ({"storage_class": "\u2003"}, "storageClass cannot be null or empty"),
        ({"total_bytes": -1.0}, "totalBytes cannot be negative"),
        ({"region": "", "total_bytes": -1.0}, "region cannot be null or empty"),
        ({"region": "\n\x0b\x0c\r\x1c\x1f\u1680\u2028\u2029\u205f\u3000"},
         "region cannot be null or empty"),
    ],
)
def test_first_failing_rule_is_named(spark, changes, message):
    assert first_error(spark, **changes) == message


@pytest.mark.parametrize(
    "changes",
    [
        {"total_bytes": 0.0},
        {"total_bytes": -0.0},
        {"total_bytes": math.nan},
        {"total_bytes": math.inf},
        {"bucket_name": "\u00a0"},
        {"bucket_name": "\u2007"},
        {"bucket_name": "\u202f"},
        {"region": "unknown"},
        {"region": " x "},
    ],
)
def test_values_that_pass(spark, changes):
    assert first_error(spark, **changes) is None


def test_rejected_rows_list_every_broken_rule_in_order(spark):
    rows = [
        tuple(dict(ROW, region="", total_bytes=-1.0).values()),
        tuple(ROW.values()),
        tuple(dict(ROW, observed_at=None, bucket_name=" ").values()),
    ]
    got = [r.errors for r in rejected(snapshot_frame(spark, rows)).orderBy(F.col("region")).collect()]
    assert sorted(got) == sorted([
        "region cannot be null or empty; totalBytes cannot be negative",
        "observedAt cannot be null; bucketName cannot be null or empty",
    ])


def test_spark_and_python_blank_tests_agree(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from storage_ledger.functions import is_blank
    from storage_ledger.functions.text import WHITESPACE_CHARS, is_blank_text

    alphabet = st.sampled_from(
        sorted(WHITESPACE_CHARS) + ["\u00a0", "\u2007", "\u202f", "\u0085", "a", "\U0001F600"]
    )

    @settings(max_examples=5, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.text(alphabet=alphabet, max_size=4), min_size=1, max_size=40))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [r.blank for r in df.select(is_blank(F.col("v")).alias("blank")).collect()]
        assert got == [is_blank_text(v) for v in values]

    check()
