"""Landed response pages of a monitoring API as ``metric_series`` rows.

A page is one JSON object with a list of nested time series. Pages lie in any
number of files, one page per line, or one per file with ``page_per_file``.
Fields that an API leaves out of a page are null in the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storage_ledger.schemas import METRIC_SERIES

RESPONSE_PAGE = """
    time_series array<struct<
        scope_project: string,
        metric: struct<type: string, labels: map<string, string>>,
        resource: struct<type: string, labels: map<string, string>>,
        points: array<struct<
            interval: struct<end_time: struct<seconds: bigint, nanos: int>>,
            value: struct<double_value: double, int64_value: bigint>>>,
        fetched_at: timestamp>>
"""
# Written and read with microseconds, which Spark's default format cuts off.
PAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_response_pages(spark: SparkSession, path: str, page_per_file: bool = False) -> DataFrame:
    """The pages at ``path``, with a fixed schema. A page that isn't JSON fails the read."""
    reader = spark.read.schema(RESPONSE_PAGE).option("timestampFormat", PAGE_TIME_FORMAT)
    return reader.option("mode", "FAILFAST").option("multiLine", page_per_file).json(path)


def series_of_pages(pages: DataFrame) -> DataFrame:
    """One ``metric_series`` row per series of each page; repeated series stay.

    Points keep their order. A series without a list of points has null lists, one
    with an empty list has empty ones. Pages without series give no row.
    """
    series = pages.select(F.explode("time_series").alias("s"))
    label = lambda part, name: F.try_element_at(F.col(f"s.{part}.labels"), F.lit(name))

    def of_points(field: str) -> Column:
        def value(point: Column) -> Column:
            for name in field.split("."):
                point = point[name]
            return point

        return F.transform("s.points", value)

    columns = {
        "scope_project": F.col("s.scope_project"),
        "metric_type": F.col("s.metric.type"),
        "storage_class": label("metric", "storage_class"),
        "series_type": label("metric", "type"),
        "resource_type": F.col("s.resource.type"),
        "project_id": label("resource", "project_id"),
        "bucket_name": label("resource", "bucket_name"),
        "location": label("resource", "location"),
        "point_end_seconds": of_points("interval.end_time.seconds"),
        "point_end_nanos": of_points("interval.end_time.nanos"),
        "point_double_values": of_points("value.double_value"),
        "point_int64_values": of_points("value.int64_value"),
        "fetched_at": F.col("s.fetched_at"),
    }
    return series.select(*[columns[field.name].alias(field.name) for field in METRIC_SERIES.fields])
