"""Bucket counts and sizes of any date range, from one small summary per project and day.

A summary holds a day's exact row count and two mergeable sketches: one of the
distinct bucket names, one of the sizes. A range is answered by merging the
summaries of its days, so the snapshots are read once, on the day they arrive.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from storage_ledger.functions import bytes_to_gib, utc_date

# With 2^14 registers, counts of distinct buckets have a standard error of 0.8%;
# with this size, 99% of the quantiles lie within 0.7% of their rank.
COUNT_REGISTERS_LOG2 = 14
QUANTILE_SKETCH_SIZE = 400

SUMMARY_SCHEMA = "gcp_project string, snapshot_rows bigint, buckets binary, sizes binary, date date"
RANGE_DAYS = (1, 7, 28)


def daily_summaries(snapshots: DataFrame) -> DataFrame:
    """One summary per project (null is one too) and UTC day of ``observed_at``.

    Rows without a time are left out. Null names and null or NaN sizes count as
    rows only.
    """
    # The prefix keeps an empty name, which the sketch would skip.
    name = F.concat(F.lit("="), F.col("bucket_name"))
    return (
        snapshots.where(F.col("observed_at").isNotNull())
        .groupBy("gcp_project", utc_date(F.col("observed_at")).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("snapshot_rows"),
            F.hll_sketch_agg(name, COUNT_REGISTERS_LOG2).alias("buckets"),
            F.kll_sketch_agg_double("total_bytes", QUANTILE_SKETCH_SIZE).alias("sizes"),
        )
        .select("gcp_project", "snapshot_rows", "buckets", "sizes", "date")
    )


def _merged(window: WindowSpec | None = None) -> list[Column]:
    """The columns of merged summaries, of a group or of each row's window."""
    merged = {
        "snapshot_rows": F.sum("snapshot_rows"),
        "buckets": F.hll_union_agg("buckets"),
        "sizes": F.kll_merge_agg_double("sizes"),
    }
    return [(column.over(window) if window else column).alias(name) for name, column in merged.items()]


def read_summaries(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(location)


def create_summaries(spark: SparkSession, location: str) -> str:
    """Make an empty summary table, partitioned by day; a no-op when it exists."""
    empty = spark.createDataFrame([], SUMMARY_SCHEMA)
    empty.write.mode("append").partitionBy("date").parquet(location)
    return location


def add_snapshots(spark: SparkSession, snapshots: DataFrame, location: str) -> None:
    """Merge new snapshot rows into the stored summaries of their own days.

    Other days are neither read nor written. Like an append to the snapshot table,
    a call that is repeated counts its rows again.
    """
    added = daily_summaries(snapshots)
    days = [row.date for row in snapshots.select(utc_date(F.col("observed_at")).alias("date")).distinct().collect()]
    stored = read_summaries(spark, location).where(F.col("date").isin(days))
    (
        stored.unionByName(added)
        .groupBy("gcp_project", "date")
        .agg(*_merged())
        .repartition("date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(location)
    )


def _answers() -> list[Column]:
    """The figures of a merged summary. Quantiles are sizes that occur; null without any."""
    sizes = F.when(F.kll_sketch_get_n_double("sizes") > 0, F.col("sizes"))
    quantile = lambda rank: bytes_to_gib(F.kll_sketch_get_quantile_double(sizes, F.lit(rank)))
    return [
        F.col("snapshot_rows"),
        F.hll_sketch_estimate("buckets").alias("buckets"),
        quantile(0.5).alias("median_gib"),
        quantile(0.95).alias("p95_gib"),
    ]


def usage_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Each project's usage from ``first`` to ``last``, both included."""
    days = summaries.where(F.col("date").between(F.lit(first), F.lit(last)))
    return days.groupBy("gcp_project").agg(*_merged()).select("gcp_project", *_answers())


def trailing_usage(summaries: DataFrame, lengths: tuple[int, ...] = RANGE_DAYS) -> DataFrame:
    """Each project's usage in the last ``days`` days up to each of its dates.

    A task sorts the summaries of whole projects, which have one row per day
    however many snapshots the project has.
    """
    by_day = Window.partitionBy("gcp_project").orderBy(F.unix_date("date"))
    ranges = [
        F.struct(F.lit(days).alias("days"), *_merged(by_day.rangeBetween(1 - days, 0)))
        for days in lengths
    ]
    return (
        summaries.select("gcp_project", "date", F.array(*ranges).alias("ranges"))
        .select("gcp_project", "date", F.inline("ranges"))
        .select("gcp_project", "date", "days", *_answers())
    )
