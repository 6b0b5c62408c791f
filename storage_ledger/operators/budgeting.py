"""What storage costs will be, why they changed, and how to lower them.

All three start from the full daily size and monthly cost of each bucket (see
``reports.daily_bucket_totals``). Costs are monthly rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storage_ledger.operators.joins import broadcast_if_small
from storage_ledger.operators.pricing import latest_export

CLASSES = ["REGIONAL", "NEARLINE", "COLDLINE", "ARCHIVE"]
BUCKET = ["scope_project", "gcp_project", "bucket_name", "region", "storage_class"]
FORECAST_DAYS = 30


def retrieval_prices(pricing: DataFrame) -> DataFrame:
    """The newest list's price for reading a GiB back, per region and storage class."""
    sku = F.col("sku_description")
    named = F.coalesce(*[F.when(sku.contains(name.capitalize()), name) for name in CLASSES[1:]])
    return (
        latest_export(pricing)
        .where((F.col("service_description") == "Cloud Storage") & (F.col("pricing_unit") == "GIBIBYTE"))
        .where(sku.contains("Retrieval") & named.isNotNull())
        .select(F.explode("geo_regions").alias("region"), named.alias("storage_class"), F.get("tier_usd_amounts", F.lit(0)).alias("usd"))
        .groupBy("region", "storage_class").agg(F.max("usd").alias("retrieval_usd"))
    )


def class_change_savings(totals: DataFrame, prices: DataFrame, pricing: DataFrame) -> DataFrame:
    """What each bucket would save per month in each cheaper storage class.

    Takes the newest window of each bucket, region and class. ``break_even_reads``
    is how often a month all data may be read before retrieval fees use up the
    saving; null if a fee is unknown or the new class has no higher one. A price of
    zero marks a free first tier and is no saving.
    """
    newest = totals.groupBy(*BUCKET).agg(
        F.max("window_end").alias("window_end"), F.max_by("gibibytes", "window_end").alias("gibibytes")
    )
    fees = prices.where(F.col("storage_class").isin(CLASSES)).join(
        retrieval_prices(pricing), ["region", "storage_class"], "left"
    ).select(
        "region", "storage_class", F.col("usd_per_gibibyte_per_month").alias("usd"),
        F.when(F.col("storage_class") == "REGIONAL", 0.0).otherwise(F.col("retrieval_usd")).alias("fee"),
    )
    changes = fees.join(fees.toDF("region", "new_class", "new_usd", "new_fee"), "region").where("new_usd < usd and new_usd <> 0")
    less, more = F.col("usd") - F.col("new_usd"), F.col("new_fee") - F.col("fee")
    return newest.join(broadcast_if_small(changes), ["region", "storage_class"]).select(
        *BUCKET, "new_class", "window_end", "gibibytes", (F.col("gibibytes") * less).alias("monthly_saving_usd"),
        F.when(more > 0, less / more).alias("break_even_reads"),
    )


def cost_changes(totals: DataFrame, history: DataFrame, days: int = 7) -> DataFrame:
    """Why the bill of each window differs from the one ``days`` earlier.

    Sizes are priced with the list in force at their window's end; unpriced ones
    don't count. Buckets that came or went are added or removed; for the others a
    change of size is priced at the old price and a change of price at the new size,
    so the four effects add up to the difference. ``level`` is scope, project or
    class, with subtotals from one aggregation.
    """
    price, end = F.col("usd_per_gibibyte_per_month"), F.col("window_end")
    in_force = (F.col("valid_from") <= end) & (F.col("valid_to").isNull() | (end < F.col("valid_to")))
    base = totals.join(broadcast_if_small(history.where(price.isNotNull())), ["region", "storage_class"]).where(in_force)
    now = F.struct(F.col("gibibytes").alias("g"), price.alias("p"))
    none = F.lit(None).cast("struct<g: double, p: double>")
    both = base.select(*BUCKET, "window_end", none.alias("old"), now.alias("new")).unionByName(
        base.select(*BUCKET, (end + F.make_dt_interval(F.lit(days))).alias("window_end"), now.alias("old"), none.alias("new"))
    )
    ends = base.select("window_end").distinct()
    compared = ends.intersect(ends.select((end + F.make_dt_interval(F.lit(days))).alias("window_end")))
    pairs = both.groupBy("window_end", *BUCKET).agg(F.max("old").alias("old"), F.max("new").alias("new")).join(
        broadcast_if_small(compared), "window_end"
    )
    g0, p0, g1, p1 = (F.col(name) for name in ("old.g", "old.p", "new.g", "new.p"))
    values = {
        "cost_before": g0 * p0, "added": F.when(g0.isNull(), g1 * p1), "removed": F.when(g1.isNull(), -g0 * p0),
        "size_effect": (g1 - g0) * p0, "price_effect": g1 * (p1 - p0), "cost_after": g1 * p1,
    }
    scope, project, finest = (["window_end", *BUCKET[:n]] for n in (1, 2, 2))
    finest = [*finest, "region", "storage_class"]
    sums = [F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in values]
    level = F.when(F.grouping("gcp_project") == 1, "scope").when(F.grouping("region") == 1, "project").otherwise("class")
    columns = lambda names: [F.col(name) for name in names]
    return (
        pairs.select(*finest, *[value.alias(name) for name, value in values.items()])
        .groupingSets([columns(scope), columns(project), columns(finest)], *finest)
        .agg(level.alias("level"), *sums)
        .select("window_end", "level", *finest[1:], *values)
    )


def cost_forecast(totals: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """The monthly cost of each scope project for the next ``days`` days.

    The trend is a line through the medians: its slope is the median change per day
    over all pairs of windows, so single outliers don't bend it. The range is the median
    distance of the windows from the line. Nothing falls below zero.
    """
    last = totals.agg(F.max("window_end").alias("last"))
    costs = totals.where(F.col("monthly_cost_usd").isNotNull()).groupBy("scope_project", "window_end").agg(
        F.sum("monthly_cost_usd").alias("y")
    )
    age = (F.unix_micros("window_end") - F.unix_micros(last.scalar())) / F.lit(86_400_000_000)
    # A list has an element for each day of history.
    points = costs.groupBy("scope_project").agg(F.collect_list(F.struct(age.alias("x"), "y")).alias("points"))
    slopes = F.flatten(
        F.transform("points", lambda p, i: F.transform(
            F.slice("points", i + 2, F.size("points")), lambda q: (q["y"] - p["y"]) / (q["x"] - p["x"])
        ))
    )
    slope, level = F.col("slope"), F.col("level")
    lines = (
        points.withColumn("slope", F.coalesce(_median(slopes), F.lit(0.0)))
        .withColumn("level", _median(F.transform("points", lambda p: p["y"] - slope * p["x"])))
        .withColumn("miss", _median(F.transform("points", lambda p: F.abs(p["y"] - level - slope * p["x"]))))
    )
    expected = F.col("level") + F.col("slope") * F.col("n")
    floor = lambda value: F.greatest(value, F.lit(0.0))
    return lines.drop("points").select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("n")).select(
        "scope_project", (last.scalar() + F.make_dt_interval(F.col("n"))).alias("window_end"),
        floor(expected).alias("expected_usd"), floor(expected - F.col("miss")).alias("low_usd"),
        floor(expected + F.col("miss")).alias("high_usd"),
    )


def _median(values: Column) -> Column:
    """Of a list; the mean of the middle two if their number is even, null if there are none."""
    ordered, size = F.array_sort(values), F.size(values)
    at = lambda place: F.get(ordered, F.floor(place / 2).cast("int"))
    return (at(size - 1) + at(size)) / 2
