"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storage_ledger.plans import jobs

TABLES = ["metric_series", "bucket_snapshots", "collection_runs", "pricing_export"]
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


# DuckDB type of each Spark result type.
DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "date": "DATE",
    "array<string>": "VARCHAR[]",
}


def duckdb_types(folder: str, sql: str) -> list[str]:
    con = _connect(folder)
    return [str(row[1]) for row in con.execute(f"DESCRIBE ({sql})").fetchall()]


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    result = _connect(folder).execute(sql)
    columns = [d[0] for d in result.description]
    return columns, [tuple(_norm(v) for v in row) for row in result.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Rows with timestamps as epoch microseconds, so no zone is involved."""
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.TimestampType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.columns, [tuple(_norm(v) for v in row) for row in df.select(*cols).collect()]


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return (value - EPOCH) // timedelta(microseconds=1)
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def assert_same_rows(df: DataFrame, folder: str, sql: str) -> int:
    spark_cols, got = spark_rows(df)
    duck_cols, want = duckdb_rows(folder, sql)
    assert spark_cols == duck_cols, (spark_cols, duck_cols)
    spark_types = [DUCKDB_TYPES[f.dataType.simpleString()] for f in df.schema.fields]
    assert spark_types == duckdb_types(folder, sql)
    got_c, want_c = Counter(got), Counter(want)
    if got_c != want_c:
        extra = list((got_c - want_c).elements())[:5]
        missing = list((want_c - got_c).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
        )
    return len(got)


#: Parameters of the jobs that collect one project's day, as their SQL has them.
_DAY = "2025-03-15T10:00:00+00:00"
JOB_PARAMETERS = {
    "metric_points_in_window": {"project": "brisk-badger-000001", "as_of": _DAY},
    "collect_snapshots": {"project": "brisk-badger-000001", "as_of": _DAY},
    "collect_snapshots_quarantine": {"project": "keen-quarry-prod-990001", "as_of": _DAY},
}


def run_job(name, spark, folder):
    """The result of a job over a folder of tables."""
    return getattr(jobs, name)(spark, folder, **JOB_PARAMETERS.get(name, {}))
