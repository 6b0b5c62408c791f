"""Price list to lookup: filters, unnesting, keys and the highest price."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from storage_ledger.operators import pricing
from tests.builders import EXPECTED_LOOKUP, PRICE_LIST, pricing_frame, sku_row, utc


def lookup_dict(df):
    return {(r.region, r.storage_class): r.usd_per_gibibyte_per_month for r in df.collect()}


def test_lookup_keeps_only_monthly_storage_prices_of_the_newest_export(spark):
    result = lookup_dict(pricing.price_lookup(pricing_frame(spark, PRICE_LIST)))
    assert result == EXPECTED_LOOKUP


def test_newest_export_is_taken_over_all_services(spark):
    newer_other_service = sku_row(
        "Compute instance", ["us-central1"], [1.0], export_time=utc(2024, 1, 3),
        service="Compute Engine", unit="HOUR",
    )
    lookup = pricing.price_lookup(pricing_frame(spark, PRICE_LIST + [newer_other_service]))
    assert lookup.count() == 0


def test_empty_first_tier_list_fails_the_job(spark):
    rows = [sku_row("Standard Storage Iowa", ["us-central1"], [])] + PRICE_LIST[1:]
    with pytest.raises(PySparkException, match="empty list of price tiers"):
        pricing.price_lookup(pricing_frame(spark, rows)).collect()


def test_null_tier_list_gives_a_null_price(spark):
    rows = [sku_row("Archive Storage Oslo", ["north1"], None)]
    skus = pricing.storage_skus(pricing_frame(spark, rows)).collect()
    assert [(r.sku_description, r.usd_unit_price) for r in skus] == [("Archive Storage Oslo", None)]


def test_keys_follow_the_first_matching_marker(spark):
    rows = [
        sku_row("Archive Nearline Storage X", ["x1"], [1.0]),
        sku_row("Standard Storage Dual-region Multi-region", ["x1"], [2.0]),
        sku_row("Storage EU\tMulti-region", ["x1"], [3.0]),
        sku_row("Storage Dual-region North", ["x1"], [4.0]),
    ]
    got = {
        (r.sku_description, r.region_key, r.class_key)
        for r in pricing.normalized_pricing(pricing_frame(spark, rows)).collect()
    }
    assert got == {
        ("Archive Nearline Storage X", "x1", "NEARLINE"),
        ("Standard Storage Dual-region Multi-region", "region", "MULTI_REGIONAL"),
        ("Storage EU\tMulti-region", "eu", "MULTI_REGIONAL"),
        ("Storage Dual-region North", "Dual Region Not used - Storage Dual-region North",
         "DUAL_REGION_UNUSED"),
    }


def test_global_only_sku_gives_no_location(spark):
    rows = [sku_row("Standard Storage Asia Multi-region", ["global"], [9.0])]
    assert pricing.unnested_skus(pricing_frame(spark, rows)).count() == 0


def test_repeated_rows_change_nothing_in_the_lookup(spark):
    doubled = pricing_frame(spark, PRICE_LIST + PRICE_LIST)
    assert lookup_dict(pricing.price_lookup(doubled)) == EXPECTED_LOOKUP
    assert pricing.latest_pricing_export(doubled).count() == 2 * (len(PRICE_LIST) - 1)


def test_null_location_element_is_dropped_with_global(spark):
    rows = [sku_row("Nearline Storage Oslo", [None, "north1", "global"], [0.01])]
    got = [r.raw_location for r in pricing.unnested_skus(pricing_frame(spark, rows)).collect()]
    assert got == ["north1"]
