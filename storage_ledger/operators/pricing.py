"""From a nested, versioned price list to one price per region and class.

Each step is one DataFrame transformation, so the whole chain is a single
Catalyst plan: the latest version is a scalar subquery, the storage filter
reaches the Parquet scan, and the lookup is aggregated before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Service and pricing unit of monthly storage SKUs.
STORAGE_SERVICE = "Cloud Storage"
MONTHLY_GIB_UNIT = "GIBIBYTE_MONTH"

# A storage SKU's description contains this word and none of the excluded
# ones, which mark operation, network, retrieval and similar charges.
STORAGE_WORD = "Storage"
EXCLUDED_WORDS = ["Operations", "Network", "Egress", "Retrieval", "Replication", "Autoclass"]

# Location that stands for "everywhere" and is covered by the multi-regions.
GLOBAL_LOCATION = "global"

# Region key of a multi-region SKU: the word just before whitespace and
# "Multi-region". Whitespace here is space, tab, LF, FF and CR.
MULTI_REGION_PATTERN = r"([A-Za-z0-9_]+)[ \t\n\f\r]+Multi-region"
DUAL_REGION_PREFIX = "Dual Region Not used - "
DUAL_REGION_CLASS = "DUAL_REGION_UNUSED"

# Storage-class key from the description: the first marker found wins.
CLASS_MARKERS = [
    ("Multi-region", "MULTI_REGIONAL"),
    ("Dual-region", DUAL_REGION_CLASS),
    ("Nearline", "NEARLINE"),
    ("Coldline", "COLDLINE"),
    ("Archive", "ARCHIVE"),
    ("Standard", "REGIONAL"),
]
OTHER_CLASS = "UNKNOWN"


def latest_export(pricing: DataFrame) -> DataFrame:
    """Rows of the newest export version, over all services; repeats stay."""
    newest = pricing.select(F.max("export_time")).scalar()
    return pricing.where(F.col("export_time") == newest)


def latest_pricing_export(pricing: DataFrame) -> DataFrame:
    """The newest export version with the columns later steps look at."""
    return latest_export(pricing).select(
        "export_time",
        "service_description",
        "sku_id",
        "sku_description",
        "pricing_unit",
        F.col("geo_regions").alias("regions"),
    )


def is_storage_sku() -> Column:
    """Monthly GiB storage SKU test; a null field makes it null, which fails.

    The test is a plain conjunction so that Parquet gets each part as a
    pushed filter.
    """
    description = F.col("sku_description")
    test = (
        (F.col("service_description") == F.lit(STORAGE_SERVICE))
        & (F.col("pricing_unit") == F.lit(MONTHLY_GIB_UNIT))
        & description.contains(STORAGE_WORD)
    )
    for word in EXCLUDED_WORDS:
        test = test & ~description.contains(word)
    return test


def first_tier_price(tiers: Column) -> Column:
    """Price of the first tier; null for a null list, an error for an empty one."""
    return F.when(
        tiers.isNotNull() & (F.size(tiers) == 0),
        F.raise_error(F.lit("a storage SKU has an empty list of price tiers")),
    ).otherwise(F.get(tiers, 0))


def _priced_skus(exports: DataFrame) -> DataFrame:
    return exports.where(is_storage_sku()).select(
        "export_time",
        "sku_description",
        F.col("geo_regions").alias("regions"),
        first_tier_price(F.col("tier_usd_amounts")).alias("usd_unit_price"),
    )


def storage_skus(pricing: DataFrame) -> DataFrame:
    """Monthly storage SKUs of the newest export with their first-tier price."""
    return _priced_skus(latest_export(pricing)).drop("export_time")


def _located_skus(exports: DataFrame) -> DataFrame:
    return (
        _priced_skus(exports)
        .select(
            "export_time",
            "sku_description",
            "usd_unit_price",
            F.explode("regions").alias("raw_location"),
        )
        .where(F.col("raw_location") != F.lit(GLOBAL_LOCATION))
    )


def unnested_skus(pricing: DataFrame) -> DataFrame:
    """One row per storage SKU and listed location, without ``global``."""
    return _located_skus(latest_export(pricing)).drop("export_time")


def region_key(description: Column, raw_location: Column) -> Column:
    """Region key that matches the monitoring location label."""
    multi_region_word = F.nullif(F.regexp_extract(description, MULTI_REGION_PATTERN, 1), F.lit(""))
    return (
        F.when(description.contains("Multi-region"), F.lower(multi_region_word))
        .when(description.contains("Dual-region"), F.concat(F.lit(DUAL_REGION_PREFIX), description))
        .otherwise(raw_location)
    )


def class_key(description: Column) -> Column:
    """Storage-class key that matches the monitoring storage_class label."""
    chain = None
    for marker, key in CLASS_MARKERS:
        test = description.contains(marker)
        chain = F.when(test, F.lit(key)) if chain is None else chain.when(test, F.lit(key))
    return chain.otherwise(F.lit(OTHER_CLASS))


def _keyed_skus(exports: DataFrame) -> DataFrame:
    description = F.col("sku_description")
    return _located_skus(exports).select(
        "export_time",
        "sku_description",
        "usd_unit_price",
        "raw_location",
        region_key(description, F.col("raw_location")).alias("region_key"),
        class_key(description).alias("class_key"),
    )


def normalized_pricing(pricing: DataFrame) -> DataFrame:
    """Unnested storage SKUs with their region and storage-class keys."""
    return _keyed_skus(latest_export(pricing)).drop("export_time")


def _highest_prices(exports: DataFrame, *by: str) -> DataFrame:
    return (
        _keyed_skus(exports)
        .where(F.col("class_key") != F.lit(DUAL_REGION_CLASS))
        .groupBy(
            *by, F.col("region_key").alias("region"), F.col("class_key").alias("storage_class")
        )
        .agg(F.max("usd_unit_price").alias("usd_per_gibibyte_per_month"))
    )


def price_lookup(pricing: DataFrame) -> DataFrame:
    """Highest price per (region, storage class) key; dual-region rows dropped.

    Several SKUs can share a key (every class of a multi-region does); the
    highest price wins, so the estimate errs on the high side.
    """
    return _highest_prices(latest_export(pricing))


def price_history(pricing: DataFrame) -> DataFrame:
    """The price of each (region, storage class) key with the period it held.

    Every distinct export time is one price list, whatever services it covers.
    A period is the longest run of consecutive lists with the key at one price;
    a null price or region is a value like any other, and a list without the key
    ends the run. ``valid_to`` is the time of the next list, null for a period
    that includes the newest one: those rows are ``price_lookup``.

    Only the export times, a row for each published list, are put in one order;
    the prices are ordered per key.
    """
    in_order = Window.orderBy("export_time")
    lists = (
        pricing.select("export_time")
        .distinct()
        .select(
            "export_time",
            F.row_number().over(in_order).alias("list"),
            F.lead("export_time").over(in_order).alias("next_time"),
        )
    )
    by_key = Window.partitionBy("region", "storage_class").orderBy("list")
    price = F.col("usd_per_gibibyte_per_month")
    goes_on = (F.lag("list").over(by_key) == F.col("list") - 1) & F.lag(price).over(
        by_key
    ).eqNullSafe(price)
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    return (
        _highest_prices(pricing, "export_time")
        .join(lists, "export_time")
        .withColumn("starts", starts)
        .withColumn("period", F.sum("starts").over(by_key))
        .groupBy("region", "storage_class", "period")
        .agg(
            F.max(price).alias("usd_per_gibibyte_per_month"),
            F.min("export_time").alias("valid_from"),
            F.max_by("next_time", "list").alias("valid_to"),
        )
        .drop("period")
    )
