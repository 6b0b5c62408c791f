"""Cost, latest-size and growth reports over the snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storage_ledger.functions import bytes_to_gib, utc_date, utc_text
from storage_ledger.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from storage_ledger.operators.validation import is_invalid
from storage_ledger.schemas import SNAPSHOT_COLUMNS


def priced_snapshots(
    snapshots: DataFrame, prices: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Every snapshot row with its price, size in GiB and monthly cost.

    A left join on (region, storage_class), exact and not null-safe: rows
    with no price stay, with null cost. The lookup has one row per key, so
    the row count is unchanged; it is broadcast once its size is checked.
    """
    lookup = broadcast_if_small(prices, max_broadcast_rows)
    return _with_cost(
        snapshots.select(*SNAPSHOT_COLUMNS).join(lookup, ["region", "storage_class"], "left")
    )


def _with_cost(priced: DataFrame) -> DataFrame:
    gibibytes = bytes_to_gib(F.col("total_bytes"))
    return priced.select(
        *SNAPSHOT_COLUMNS,
        "usd_per_gibibyte_per_month",
        gibibytes.alias("gibibytes"),
        (gibibytes * F.col("usd_per_gibibyte_per_month")).alias("monthly_cost_usd"),
    )


def snapshots_at_historical_prices(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """``priced_snapshots`` with the price that held when each row was observed.

    ``history`` is ``pricing.price_history``. Periods of a key don't overlap, so
    a row matches one at most. It stays unpriced without a time, before the first
    price list, and when the list of its time lacks its key.
    """
    periods = broadcast_if_small(history).alias("p")
    rows = snapshots.select(*SNAPSHOT_COLUMNS).alias("s")
    in_force = (
        (F.col("s.region") == F.col("p.region"))
        & (F.col("s.storage_class") == F.col("p.storage_class"))
        & (F.col("s.observed_at") >= F.col("p.valid_from"))
        & (F.col("p.valid_to").isNull() | (F.col("s.observed_at") < F.col("p.valid_to")))
    )
    return _with_cost(
        rows.join(periods, in_force, "left").select("s.*", "p.usd_per_gibibyte_per_month")
    )


def daily_cost(priced: DataFrame, by_bucket: bool = False, ordered: bool = True) -> DataFrame:
    """Largest single snapshot's size and monthly cost per day and key.

    Groups by UTC day, project, region and class (and bucket with
    ``by_bucket``); both values are maxima, not sums, so repeated rows change
    nothing. Cost is a monthly rate seen that day; never sum it over days.
    Sorted by day, then cost descending with nulls last, unless not ``ordered``,
    as for further aggregation.
    """
    keys = ["gcp_project"] + (["bucket_name"] if by_bucket else [])
    days = (
        priced.groupBy(
            utc_date(F.col("observed_at")).alias("observation_date"),
            *keys,
            "region",
            "storage_class",
        )
        .agg(
            F.max("gibibytes").alias("gibibytes"),
            F.max("monthly_cost_usd").alias("monthly_cost_usd"),
        )
        .select(
            "observation_date", *keys, "gibibytes", "monthly_cost_usd", "region", "storage_class"
        )
    )
    if not ordered:
        return days
    return days.orderBy(F.asc("observation_date"), F.desc_nulls_last("monthly_cost_usd"))


def cost_by_project_month(daily: DataFrame) -> DataFrame:
    """Estimated monthly bill of each project from ``daily_cost`` per bucket.

    A daily cost is a full month's rate, so buckets are added within a day and
    the days averaged. A bucket without a snapshot on some day counts as zero
    that day, and unpriced ones add size but no cost; ``unpriced_gibibytes`` says
    how much. Rows without a date form a month of their own, of one day. Days are
    added up first, so a large project is spread over many groups.
    """
    size, cost = F.col("gibibytes"), F.col("monthly_cost_usd")
    days = daily.groupBy("gcp_project", "observation_date").agg(
        F.sum(size).alias("size"),
        F.sum(F.when(cost.isNull(), size)).alias("unpriced"),
        F.sum(cost).alias("cost"),
    )
    month = F.trunc("observation_date", "month").alias("month")
    seen = F.count(F.lit(1))
    return days.groupBy("gcp_project", month).agg(
        seen.alias("days_seen"),
        (F.coalesce(F.sum("size"), F.lit(0.0)) / seen).alias("gibibytes"),
        (F.coalesce(F.sum("unpriced"), F.lit(0.0)) / seen).alias("unpriced_gibibytes"),
        (F.sum("cost") / seen).alias("monthly_cost_usd"),
    )


def daily_bucket_totals(daily: DataFrame, prices: DataFrame) -> DataFrame:
    """Full size and monthly cost of each bucket in each daily window.

    ``daily`` has one row per series, so a bucket's live, noncurrent, soft-deleted
    and multipart data are added up. Rows that break a snapshot rule don't count.
    The cost is a monthly rate; never sum it over days.
    """
    keys = ["window_end", "scope_project", "gcp_project", "bucket_name", "region", "storage_class"]
    totals = daily.where(~is_invalid()).groupBy(*keys).agg(
        bytes_to_gib(F.sum("total_bytes")).alias("gibibytes")
    )
    cost = F.col("gibibytes") * F.col("usd_per_gibibyte_per_month")
    return totals.join(
        broadcast_if_small(prices), ["region", "storage_class"], "left"
    ).select(*keys, "gibibytes", cost.alias("monthly_cost_usd"))


def _latest_columns(rows: DataFrame) -> DataFrame:
    return rows.orderBy(F.desc_nulls_last("total_bytes")).select(
        "bucket_name",
        "storage_class",
        "region",
        bytes_to_gib(F.col("total_bytes")).alias("total_gb"),
        "observed_at",
    )


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows at the table's single greatest ``observed_at``, largest first.

    The greatest time is a scalar subquery. When the input is the stored
    table, partitioned by the UTC day of ``observed_at``, the greatest day
    comes from partition values alone, and both the greatest time and the
    rows are then read from that one day's partition.
    """
    if "observation_date" in snapshots.columns:
        newest_day = snapshots.select(F.max("observation_date")).scalar()
        snapshots = snapshots.where(F.col("observation_date") == newest_day)
    newest = F.col("observed_at") == snapshots.select(F.max("observed_at")).scalar()
    return _latest_columns(snapshots.where(newest))


def latest_snapshot_per_bucket(snapshots: DataFrame) -> DataFrame:
    """Each bucket's rows at that bucket's own greatest ``observed_at``.

    The per-bucket maximum is an aggregate (combined map-side), and rows are
    kept by a semi join on (bucket, time), so a bucket with very many rows is spread
    over tasks by time instead of landing in one window partition. The maxima are
    computed once; adaptive execution broadcasts them if they turn out small.
    """
    newest = snapshots.groupBy("bucket_name").agg(F.max("observed_at").alias("newest_at"))
    kept = snapshots.alias("s").join(
        newest.alias("n"),
        F.col("s.bucket_name").eqNullSafe(F.col("n.bucket_name"))
        & (F.col("s.observed_at") == F.col("n.newest_at")),
        "left_semi",
    )
    return _latest_columns(kept)


def storage_growth(snapshots: DataFrame) -> DataFrame:
    """Mean size in GiB per UTC day and bucket, newest day first.

    Averages bytes first and converts after; a bucket's classes and regions
    are averaged together and repeated rows count each time.
    """
    return (
        snapshots.groupBy(utc_date(F.col("observed_at")).alias("date"), "bucket_name")
        .agg((F.avg("total_bytes") / F.pow(F.lit(1024), F.lit(3))).alias("avg_gb"))
        .orderBy(F.desc_nulls_last("date"), F.desc_nulls_last("avg_gb"))
    )


def snapshot_export_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with ``observed_at`` as UTC text with microseconds.

    ``sources.export_snapshot_rows`` writes the same rows as JSON lines.
    """
    return snapshots.select(
        utc_text(F.col("observed_at")).alias("observed_at"), *SNAPSHOT_COLUMNS[1:]
    )
