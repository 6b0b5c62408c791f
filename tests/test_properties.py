"""Properties of the pipelines on generated inputs."""

from __future__ import annotations

import random
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storage_ledger.operators import pricing, reports
from storage_ledger.operators.points import point_snapshots
from storage_ledger.operators.validation import rejected, validate
from tests.builders import (
    PRICE_LIST,
    pricing_frame,
    series_frame,
    series_row,
    snapshot_frame,
    utc,
)

SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)
AS_OF = utc(2024, 1, 3, 2)

point = st.tuples(
    st.integers(min_value=-30, max_value=30),  # hours before as_of
    st.sampled_from([0, 999, 500_000_000]),
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 5.0, -2.0, 1e12])),
)
series = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.sampled_from(["REGIONAL", None, " "]),
        st.lists(point, max_size=4),
    ),
    max_size=8,
)


def build(rows, shuffle_seed=None):
    built = []
    for bucket, storage_class, points in rows:
        triples = [(AS_OF - timedelta(hours=h), n, v) for h, n, v in points]
        if shuffle_seed is not None:
            random.Random(shuffle_seed).shuffle(triples)
        built.append(series_row(bucket, triples, storage_class=storage_class))
    return built


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(series)
def test_valid_plus_rejected_rows_are_the_input(spark, rows):
    snapshots = point_snapshots(series_frame(spark, build(rows)))
    validated = validate(snapshots)
    valid = validated.where(F.col("error").isNull()).drop("error")
    bad = rejected(snapshots).drop("errors")
    assert rows_of(valid.unionByName(bad)) == rows_of(snapshots)
    first = {tuple(r)[:-1]: r.error for r in validated.where(F.col("error").isNotNull()).collect()}
    for row in rejected(snapshots).collect():
        assert row.errors.split("; ")[0] == first[tuple(row)[:-1]]


sizes = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.sampled_from(["us-central1", "us", "us-west1", None]),
        st.sampled_from(["p1", "p2"]),
        st.sampled_from(["a", "b"]),
        st.sampled_from(["REGIONAL", "MULTI_REGIONAL", "STANDARD", None]),
        st.integers(0, 10**6),
    ),
    max_size=10,
)


def snapshots_of(rows):
    return [(utc(2024, 1, 1 + d, 5), r, p, b, c, float(n)) for d, r, p, b, c, n in rows]


@SETTINGS
@given(sizes)
def test_price_join_keeps_rows_and_repeats_do_not_change_daily_cost(spark, rows):
    prices = pricing.price_lookup(pricing_frame(spark, PRICE_LIST))
    history = snapshot_frame(spark, snapshots_of(rows))
    assert reports.priced_snapshots(history, prices).count() == len(rows)
    once = reports.daily_cost(reports.priced_snapshots(history, prices))
    twice = reports.daily_cost(reports.priced_snapshots(history.unionByName(history), prices))
    assert rows_of(once) == rows_of(twice)


descriptions = st.lists(
    st.tuples(
        st.sampled_from([
            "Standard Storage", "Nearline Storage", "Standard Storage US Multi-region",
            "Coldline Storage EU Multi-region", "Archive Storage Dual-region", "Storage",
        ]),
        st.lists(st.sampled_from(["us", "us-west1", "global", "eu"]), max_size=3),
        st.lists(st.sampled_from([0.0, 0.01, 0.02]), min_size=1, max_size=2),
    ),
    max_size=8,
)


@SETTINGS
@given(descriptions)
def test_lookup_has_one_row_per_key(spark, skus):
    from tests.builders import sku_row

    frame = pricing_frame(spark, [sku_row(d, r, t, sku_id=str(i)) for i, (d, r, t) in enumerate(skus)])
    lookup = pricing.price_lookup(frame)
    keys = [(r.region, r.storage_class) for r in lookup.collect()]
    assert len(keys) == len(set(keys))


edge_point = st.tuples(
    st.sampled_from([-86_400, 0]),  # near the lower or the upper bound
    st.integers(min_value=-4, max_value=4),  # seconds off that bound
    st.integers(min_value=-(2**31), max_value=2**31 - 1),  # any int nanoseconds
    st.floats(min_value=0, max_value=1e12, allow_nan=False),
)
