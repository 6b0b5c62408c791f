"""Reading a folder of tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storage_ledger.session import new_work_folder

#: Text that a task works on at once, in bytes; arrays of a word or position
#: take some tens of times as much.
CHUNK_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema for ``mapInArrow``; made where the session is."""
    return to_arrow_schema(StructType.fromDDL(schema))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, computed once and kept in the session's shared checkpoint folder.

    Unlike ``checkpoint()``, which runs an uncached plan twice, this runs it
    once. Lost executors don't lose the rows. The folder stays, as Spark's own
    checkpoints do, since lazily evaluated results still read it.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_chunks(
    batches: Iterable[pa.RecordBatch], text: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Slices of the batches with the UTF-8 bytes of their texts.

    A slice ends once it holds ``chunk_bytes``, so a longer text is alone or
    last in its slice; no text is cut.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
        start, size, values = 0, 0, []
        for row, value in enumerate(column):
            values.append(value.as_py())
            size += len(values[-1] or b"")
            if size >= chunk_bytes:
                yield batch.slice(start, row + 1 - start), values
                start, size, values = row + 1, 0, []
        if values:
            yield batch.slice(start), values


def map_text(
    df: DataFrame,
    function: Callable[[pa.RecordBatch, list[bytes | None]], Iterable[pa.RecordBatch]],
    schema: str,
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function`` to slices of bounded text size, as ``mapInArrow`` does."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in text_chunks(batches, text, chunk_bytes):
            yield from function(batch, values)

    return df.mapInArrow(run, schema)
