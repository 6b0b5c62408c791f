"""Fixed schemas of every dataset the library reads or writes.

Readers always pass one of these to ``spark.read.schema(...)`` so that nothing
is inferred and an empty table still has its columns.
"""

from pyspark.sql import types as T

# Metric type of the bucket-size series the collection job keeps.
TOTAL_BYTES_METRIC = "storage.googleapis.com/storage/v2/total_bytes"

# Landed monitoring series: one row per series per landing; element i of the
# four point lists is one point, normally newest first.
METRIC_SERIES = T.StructType(
    [
        T.StructField("scope_project", T.StringType()),
        T.StructField("metric_type", T.StringType()),
        T.StructField("storage_class", T.StringType()),
        T.StructField("series_type", T.StringType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("bucket_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("point_end_seconds", T.ArrayType(T.LongType())),
        T.StructField("point_end_nanos", T.ArrayType(T.IntegerType())),
        T.StructField("point_double_values", T.ArrayType(T.DoubleType())),
        T.StructField("point_int64_values", T.ArrayType(T.LongType())),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Columns that identify one time series: the request scope, the metric type
# and every label column. Equal values (null equal to null) are one series.
SERIES_KEY = [
    "scope_project",
    "metric_type",
    "storage_class",
    "series_type",
    "resource_type",
    "project_id",
    "bucket_name",
    "location",
]

# One snapshot row, as the collection job appends it.
SNAPSHOT = T.StructType(
    [
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("gcp_project", T.StringType()),
        T.StructField("bucket_name", T.StringType()),
        T.StructField("storage_class", T.StringType()),
        T.StructField("total_bytes", T.DoubleType()),
    ]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]

# The stored snapshot table adds the UTC day as its partition column.
SNAPSHOT_TABLE = T.StructType(
    SNAPSHOT.fields + [T.StructField("observation_date", T.DateType())]
)

# Column descriptions of the snapshot table.
SNAPSHOT_COMMENTS = {
    "observed_at": "End time of the newest point collected, not the run time",
    "region": "Bucket location label, or unknown",
    "gcp_project": "Project that owns the bucket, or unknown",
    "bucket_name": "Bucket name label, or unknown",
    "storage_class": "Storage class label, or unknown",
    "total_bytes": "Bytes stored in the bucket",
    "observation_date": "UTC date of observed_at; the partition column",
}

# Run log of the collection job: one row per task attempt.
COLLECTION_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("scope_project", T.StringType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("table_id", T.StringType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("task_index", T.IntegerType()),
        T.StructField("task_attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

# Price list export: one row per SKU per export version; element i of the
# three tier lists is one tier.
PRICING_EXPORT = T.StructType(
    [
        T.StructField("export_time", T.TimestampType()),
        T.StructField("service_id", T.StringType()),
        T.StructField("service_description", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("sku_description", T.StringType()),
        T.StructField("geo_type", T.StringType()),
        T.StructField("geo_regions", T.ArrayType(T.StringType())),
        T.StructField("pricing_unit", T.StringType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("tier_unit_quantities", T.ArrayType(T.DoubleType())),
        T.StructField("tier_start_amounts", T.ArrayType(T.DoubleType())),
        T.StructField("tier_usd_amounts", T.ArrayType(T.DoubleType())),
    ]
)

TABLE_SCHEMAS = {
    "metric_series": METRIC_SERIES,
    "bucket_snapshots": SNAPSHOT,
    "collection_runs": COLLECTION_RUNS,
    "pricing_export": PRICING_EXPORT,
}
