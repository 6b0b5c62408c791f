"""Scans of the landed tables, always with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storage_ledger.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


# File formats a landed table can be read from: columnar Parquet, or JSON
# lines as an API export is often landed.
FILE_FORMATS = ("parquet", "json")


def _check_format(file_format: str) -> str:
    if file_format not in FILE_FORMATS:
        raise ValueError(f"file format must be one of {FILE_FORMATS}, not {file_format!r}")
    return file_format


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, file_format: str = "parquet"
) -> DataFrame:
    """Scan with an explicit schema: nothing is inferred, in either format."""
    return spark.read.schema(schema).format(_check_format(file_format)).load(path)


def read_metric_series(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    return read_table(spark, path, TABLE_SCHEMAS["metric_series"], file_format)


def read_snapshots(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    return read_table(spark, path, TABLE_SCHEMAS["bucket_snapshots"], file_format)


def read_collection_runs(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    return read_table(spark, path, TABLE_SCHEMAS["collection_runs"], file_format)


def read_pricing_export(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    return read_table(spark, path, TABLE_SCHEMAS["pricing_export"], file_format)


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, as Spark's own readers see them."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, path: str) -> str:
    """Make an empty folder at ``path`` unless it exists, on any file system."""
    located, files = _hadoop_path(spark, path)
    files.mkdirs(located)
    return path


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """The files of the table at ``path`` as a stream, oldest file first.

    A table is a folder of files, possibly partitioned, in which more may land,
    or a single file. One that doesn't exist is an error.
    """
    located, files = _hadoop_path(spark, path)
    if not files.exists(located):
        raise FileNotFoundError(f"no table at {path}")
    reader = spark.readStream.schema(schema).format(_check_format(file_format))
    if files.getFileStatus(located).isFile():  # Streams read folders only.
        reader = reader.option("pathGlobFilter", located.getName())
        path = located.getParent().toString()
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
