"""The six ordered snapshot rules, as column expressions.

A row is valid when no rule fails. ``first_error`` names the first failing
rule, as a validating constructor would; ``all_errors`` lists every failing
rule in order, for rejected-row reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storage_ledger.functions import is_blank


def _rules() -> list[tuple[Column, str]]:
    """(fails-when, message) pairs in rule order."""
    return [
        (F.col("observed_at").isNull(), "observedAt cannot be null"),
        (is_blank(F.col("region")), "region cannot be null or empty"),
        (is_blank(F.col("gcp_project")), "gcpProjectId cannot be null or empty"),
        (is_blank(F.col("bucket_name")), "bucketName cannot be null or empty"),
        (is_blank(F.col("storage_class")), "storageClass cannot be null or empty"),
        (F.col("total_bytes") < F.lit(0.0), "totalBytes cannot be negative"),
    ]


def first_error() -> Column:
    """Message of the first rule the row breaks, or null."""
    chain = None
    for fails, message in _rules():
        chain = F.when(fails, F.lit(message)) if chain is None else chain.when(fails, message)
    return chain


def all_errors() -> Column:
    """Messages of every rule the row breaks, in order, joined by '; '."""
    listed = F.concat_ws("; ", *[F.when(fails, F.lit(message)) for fails, message in _rules()])
    return F.nullif(listed, F.lit(""))


def is_invalid() -> Column:
    """True when any rule fails."""
    return first_error().isNotNull()


def validate(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with ``error``: the first failing rule, or null."""
    return snapshots.withColumn("error", first_error())


def rejected(snapshots: DataFrame) -> DataFrame:
    """Rows breaking any rule, each with ``errors`` listing every broken rule."""
    return snapshots.withColumn("errors", all_errors()).where(F.col("errors").isNotNull())
