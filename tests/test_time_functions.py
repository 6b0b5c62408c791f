"""Zone-free time helpers against Python's own UTC arithmetic."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storage_ledger.functions import point_time, utc_date, utc_text

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

instants = st.integers(min_value=-2_000_000_000_000_000, max_value=4_000_000_000_000_000)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(instants, min_size=1, max_size=20))
def test_utc_date_and_text_match_python(spark, micros):
    micros += [0, -1, 951_782_400_000_000, 951_868_799_999_999]  # epoch edges, 2000-02-29
    df = spark.createDataFrame([(m,) for m in micros], "m bigint").select(
        "m", F.timestamp_micros("m").alias("ts")
    )
    for row in df.select("m", utc_date(F.col("ts")).alias("d"),
                         utc_text(F.col("ts")).alias("t")).collect():
        moment = EPOCH + timedelta(microseconds=row.m)
        assert row.d == moment.date()
        assert row.t == moment.strftime("%Y-%m-%d %H:%M:%S.%f")


def test_point_time_truncates_nanoseconds(spark):
    schema = T.StructType([T.StructField("s", T.LongType()), T.StructField("n", T.IntegerType())])
    rows = [(1, 999), (1, 1000), (1, 999_999_999), (0, 0), (None, 5), (5, None)]
    got = [
        r.t for r in spark.createDataFrame(rows, schema)
        .select(F.unix_micros(point_time(F.col("s"), F.col("n"))).alias("t")).collect()
    ]
    assert got == [1_000_000, 1_000_001, 1_999_999, 0, None, None]
