"""Cut a table of documents into contiguous shards of nearly equal bytes.

Documents are range-partitioned by id. Each partition's total size is summed,
prefix sums over the few totals give where each partition starts, and a
document's shard follows from its own place among all bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storage_ledger.llm.tables import stored

SHARDS = 24
#: Bytes that each document takes besides its text.
RECORD_BYTES = 8


def balanced_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give each document a shard from 0 and a slot in it, in doc_id order.

    Returns doc_id, size, text_crc32, shard and slot, one row for each document.
    A size is the text's UTF-8 bytes plus ``RECORD_BYTES``; null counts as empty.
    A document belongs to the shard that holds its middle byte, so shards differ
    by about one document. Rows that share a doc_id stay next to each other; null
    ids come first. A document longer than a shard can leave others empty. Other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = stored(
        sized.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text_crc32")
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")),
        "sizes",
    )
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy("row")
    ends = F.col("bytes_before") + F.sum("size").over(within)
    middle = (2 * ends - F.col("size")) * shards / (2 * F.col("all_bytes"))
    numbered = placed.join(starts, "part").select(
        "doc_id", "size", "text_crc32",
        F.least(F.floor(middle), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("place"),
    )
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    # At most one row for each shard.
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
