"""Periods of steady growth in each bucket's history, and the breaks between them.

On a logarithmic scale steady growth is a straight line. A bucket's daily sizes are
split into runs, each with its own line, so that the squared errors plus a fee for
every run have the least possible total; the fee keeps noise from making runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storage_ledger.functions import MICROS_PER_DAY, bytes_to_gib

BUCKET = ["scope_project", "gcp_project", "bucket_name"]
RUN_FEE = 0.1
SHORTEST_RUN = 3


def daily_bucket_bytes(sizes: DataFrame) -> DataFrame:
    """Bytes of each bucket per daily window, with its series added up.

    ``sizes`` has a row per ``series`` and window. A series that is missing from
    windows between two of its own counts there with its last earlier size.
    """
    end = F.unix_micros("window_end")
    following = F.lead(end).over(Window.partitionBy("series").orderBy("window_end"))
    until = F.coalesce(following - F.lit(MICROS_PER_DAY), end)
    filled = sizes.select(*BUCKET, "total_bytes", end.alias("from"), until.alias("until")).select(
        *BUCKET, "total_bytes", F.explode(F.sequence("from", "until", F.lit(MICROS_PER_DAY))).alias("micros")
    )
    return filled.groupBy(*BUCKET, "micros").agg(F.sum("total_bytes").alias("total_bytes"))


def _line(before: Column, upto: Column) -> tuple[Column, Column]:
    """Slope and squared error of the best line through the points between two running sums."""
    n, x, y, xx, xy, yy = (upto[name] - before[name] for name in ("n", "x", "y", "xx", "xy", "yy"))
    slope = (xy - x * y / n) / (xx - x * x / n)
    return slope, F.greatest(yy - y * y / n - slope * (xy - x * y / n), F.lit(0.0))


def growth_breaks(sizes: DataFrame, fee: float = RUN_FEE, shortest: int = SHORTEST_RUN) -> DataFrame:
    """One row per run of steady growth, with its sizes at both ends and daily factor.

    A run has at least ``shortest`` windows (two or more); buckets with fewer are left
    out. The runs of a bucket cover all its windows. A bucket's history is one
    row with an element per day, however many series the bucket has.
    """
    days = Window.partitionBy(*BUCKET).orderBy("micros")
    first = lambda name: F.first(name).over(days)
    # Relative to the first window, so that the sums stay small and exact.
    points = (
        daily_bucket_bytes(sizes)
        .withColumn("log", F.log1p("total_bytes"))
        .withColumn("x", (F.col("micros") - first("micros")) / F.lit(MICROS_PER_DAY))
        .withColumn("y", F.col("log") - first("log"))
    )
    x, y = F.col("x"), F.col("y")
    terms = {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    running = F.struct("micros", "total_bytes", *[F.sum(term).over(days).alias(name) for name, term in terms.items()])
    start = F.struct(
        F.lit(0).cast("bigint").alias("micros"), F.lit(0.0).alias("total_bytes"), *[F.lit(0.0).alias(name) for name in terms]
    )
    # sums[i] has the sums of the first i windows, and window i's own time and size.
    buckets = (
        points.select(*BUCKET, running.alias("point"))
        .groupBy(*BUCKET)
        .agg(F.sort_array(F.collect_list("point")).alias("points"))
        .where(F.size("points") >= shortest)
        .select(*BUCKET, F.concat(F.array(start), "points").alias("sums"), F.size("points").alias("n"))
    )

    # best[i]: least cost of the first i windows, and where the last run begins in it.
    def entry(cost: Column, begin: Column) -> Column:
        return F.struct(cost.cast("double").alias("cost"), begin.cast("int").alias("begin"))

    def extended(best: Column, upto: Column) -> Column:
        def with_last_run(begin: Column) -> Column:
            _, error = _line(F.col("sums")[begin], F.col("sums")[upto])
            return entry(best[begin]["cost"] + error + F.lit(fee), begin)

        return F.array_append(best, F.array_min(F.transform(F.sequence(F.lit(0), upto - F.lit(shortest)), with_last_run)))

    too_short = [entry(F.lit(float("inf")), F.lit(0))] * (shortest - 1)
    best = F.aggregate(F.sequence(F.lit(shortest), "n"), F.array(entry(F.lit(0), F.lit(0)), *too_short), extended)

    # From the last run back to the first.
    def step_back(runs: Column, _: Column) -> Column:
        end = F.element_at(runs, -1)["begin"]
        previous = F.struct(F.col("best")[end]["begin"].alias("begin"), end.alias("end"))
        return F.when(end > 0, F.array_append(runs, previous)).otherwise(runs)

    last = F.array(F.struct(F.col("best")[F.col("n")]["begin"].alias("begin"), F.col("n").alias("end")))
    runs = buckets.withColumn("best", best).withColumn("run", F.explode(F.aggregate(F.sequence(F.lit(1), "n"), last, step_back)))
    before, opening, closing = (F.col("sums")[place] for place in (F.col("run.begin"), F.col("run.begin") + 1, F.col("run.end")))
    return runs.select(
        *BUCKET,
        F.timestamp_micros(opening["micros"]).alias("first_window"),
        F.timestamp_micros(closing["micros"]).alias("last_window"),
        bytes_to_gib(opening["total_bytes"]).alias("start_gibibytes"),
        bytes_to_gib(closing["total_bytes"]).alias("end_gibibytes"),
        F.exp(_line(before, closing)[0]).alias("daily_factor"),
    )
