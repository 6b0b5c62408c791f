"""Write web archives and read their records back in parallel.

An archive is one long file of records. A task that starts somewhere inside can't
tell a record from a payload that looks like one: the magic line may stand in a
payload too. So tasks emit every candidate with the offset where its successor
would start, and only candidates that a chain from the start of the file reaches
are records. Pointer jumping follows all chains at once: each round doubles the
length of every jump, so n records take about log2(n) rounds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storage_ledger.llm.tables import stored
from storage_ledger.operators.joins import broadcast_if_small
from storage_ledger.session import new_work_folder

#: Starts a record. No end of it is a start of it, so two never overlap, and reading
#: between them finds each one, in a payload too.
MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Stretch of an archive by which parts of split payloads are matched.
STRETCH_BYTES = 1 << 16
#: Shorter payloads are always stored, as a revisit record would save nothing.
LEAST_REVISIT_BYTES = 100

_HEADER = re.compile(rb"(?im)^([A-Za-z-]+):[ \t]*(.*?)[ \t]*\r?$")
_PAGE = re.compile(rb"<urn:page:(-?\d+)>")
CANDIDATE_SCHEMA = (
    "file string, block bigint, start bigint, next bigint, stop bigint, page_id bigint,"
    " record_type string, refers_to bigint, payload_start bigint, payload_bytes bigint, digest string"
)


def write_archives(pages: DataFrame, folder: str, least_revisit: int = LEAST_REVISIT_BYTES) -> None:
    """Write one record for each page, an archive for each partition, to ``folder``.

    Of pages with equal payloads of at least ``least_revisit`` bytes the smallest
    page_id is stored as a response, and the others refer to it. A null payload is
    an empty one. Rows that share page_id and payload are alike. White space and
    control characters in a URL are left out of its header, and one that ends like the
    magic line gets an equal form.
    """
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    long = digested.where(F.col("size") >= least_revisit)
    copies = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    # Stored, so that the join below knows its size and moves no payloads if it is small.
    revisits = stored(
        long.join(copies.where("first < last"), "digest").where("page_id > first")
        .select("page_id", "digest", "first").distinct(),
        "revisits",
    )
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    rows = rows.join(revisits, ["page_id", "digest"], "left")
    again = F.col("first").isNotNull()
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "")
    uri = F.regexp_replace(uri, r"WARC/1\.1$", "WARC/1%2E1")
    header = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.when(again, F.lit(0)).otherwise(F.octet_length("payload")).cast("string"),
    )
    record = F.concat(header, F.lit(BREAK), F.when(again, "").otherwise(F.col("payload")))
    # Spark's text writer ends each row with the given separator, as records end.
    rows.select(record.alias("value")).write.option("lineSep", BREAK).text(folder)


def _candidate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What stands between magic lines, with its file and the block it was read from."""
    return spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("value").cast("binary").alias("value"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def _located(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """File, block, place within what the block holds, and content of each candidate."""
    place, at = None, 0
    for batch in batches:
        for value, file, block in zip(*(column.to_pylist() for column in batch.columns)):
            if (file, block) != place:
                place, at = (file, block), 0
            yield file, block, at, value
            at += len(value) + len(MAGIC)


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in CANDIDATE_SCHEMA.split(", ")]
    rows: list[dict] = []
    for file, block, at, content in _located(batches):
        row = dict.fromkeys(names) | {
            "file": file, "block": block, "start": at - len(MAGIC), "stop": at + len(content) + len(MAGIC),
        }
        end = content.find(BREAK.encode())
        fields = {name.lower(): value for name, value in _HEADER.findall(content[: max(0, end)])}
        size = fields.get(b"content-length", b"")
        if size.isdigit() and len(size) < 18:
            start, size = end + len(BREAK), int(size)
            page, other = (_PAGE.search(fields.get(k, b"")) for k in (b"warc-record-id", b"warc-refers-to"))
            whole = start + size <= len(content)
            row |= {
                "next": at + start + size + len(BREAK),
                "page_id": page and int(page[1]),
                "record_type": fields.get(b"warc-type", b"").decode("utf-8", "replace"),
                "refers_to": other and int(other[1]),
                "payload_start": at + start,
                "payload_bytes": size,
                "digest": hashlib.sha256(content[start : start + size]).hexdigest() if whole else None,
            }
        rows.append(row)
        if len(rows) == 5000:
            yield from _batches(rows)
            rows = []
    yield from _batches(rows)


def _batches(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "bigint": pa.int64()}
    schema = pa.schema([(n, kinds[k]) for n, k in (x.split() for x in CANDIDATE_SCHEMA.split(", "))])
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _block_starts(candidates: DataFrame) -> DataFrame:
    """How far into its file the contents of each block begin."""
    ends = candidates.groupBy("file", "block").agg(F.max("stop").alias("size"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return ends.select("file", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))


def reachable(candidates: DataFrame) -> DataFrame:
    """file and start of the candidates that the start of their file leads to.

    ``candidates`` has file, start and next, the start of the successor.
    """
    jumps = candidates.select("file", "start", "next").where("next is not null")
    reached = candidates.where("start = 0").select("file", "start")
    frontier = [reached]
    while True:
        met = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        # Chains end at the end of the file or at an offset without a candidate.
        new = stored(met.join(candidates, ["file", "start"], "left_semi"), "reached")
        if new.isEmpty():
            return reached
        frontier.append(new)
        reached = reached.unionByName(new)
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = stored(
            jumps.join(further, ["file", "next"]).select("file", "start", F.col("after").alias("next")),
            "jumps",
        )


def _torn_digests(spark: SparkSession, folder: str, torn: DataFrame, bases: DataFrame) -> DataFrame:
    """Digests of payloads that hold the magic line, put together from their parts."""

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, block, at, content in _located(batches):
            yield pa.RecordBatch.from_pylist([{"file": file, "block": block, "at": at, "content": content}])

    def digest(record: pd.DataFrame) -> pd.DataFrame:
        record = record.sort_values("at")
        joined = MAGIC.encode().join([*record["content"], b""])
        begin = int(record["payload_start"].iloc[0] - record["at"].iloc[0])
        payload = joined[begin : begin + int(record["payload_bytes"].iloc[0])]
        found = {"file": record["file"].iloc[0], "start": record["start"].iloc[0]}
        return pd.DataFrame([found | {"whole_digest": hashlib.sha256(payload).hexdigest()}])

    stretch = lambda at: F.expr(f"{at} div {STRETCH_BYTES}")
    spans = torn.select(
        "file", "start", "next", "payload_start", "payload_bytes",
        F.explode(F.sequence(stretch("start"), stretch("next"))).alias("stretch"),
    )
    pieces = _candidate_texts(spark, folder).mapInArrow(
        parts, "file string, block bigint, at bigint, content binary"
    )
    pieces = pieces.join(broadcast_if_small(bases), ["file", "block"]).withColumn("at", F.col("at") + F.col("base"))
    inside = (F.col("at") >= F.col("start")) & (F.col("at") < F.col("next"))
    # Few spans go to the contents, so that only those of split payloads move.
    return (
        pieces.withColumn("stretch", stretch("at")).join(broadcast_if_small(spans), ["file", "stretch"]).where(inside)
        .groupBy("file", "start").applyInPandas(digest, "file string, start bigint, whole_digest string")
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``.

    Returns page_id, payload_bytes, payload_digest (SHA-256 in lower-case hex, of
    the payload as read), record_type and refers_to. A revisit has the size and
    digest of the response that it refers to.
    """
    found = stored(_candidate_texts(spark, folder).mapInArrow(_candidates, CANDIDATE_SCHEMA), "candidates")
    bases = _block_starts(found)
    moved = [(F.col(name) + F.col("base")).alias(name) for name in ("start", "next", "payload_start")]
    placed = found.join(bases, ["file", "block"]).select(
        "file", *moved, "page_id", "record_type", "refers_to", "payload_bytes", "digest"
    )
    records = stored(placed.join(reachable(stored(placed, "placed")), ["file", "start"], "left_semi"), "records")
    torn = records.where("digest is null")
    if not torn.isEmpty():
        whole = _torn_digests(spark, folder, torn, bases)
        records = records.join(whole, ["file", "start"], "left").withColumn(
            "digest", F.coalesce("digest", "whole_digest")
        )
    responses = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.max_by("payload_bytes", F.struct("payload_bytes", "digest")).alias("response_bytes"),
        F.max_by("digest", F.struct("payload_bytes", "digest")).alias("response_digest"),
    )
    columns = ["page_id", "payload_bytes", "digest", "record_type", "refers_to"]
    revisits = records.where("refers_to is not null").join(responses, "refers_to", "left").select(
        "page_id", F.col("response_bytes").alias("payload_bytes"),
        F.col("response_digest").alias("digest"), "record_type", "refers_to",
    )
    stored_whole = records.where("refers_to is null").select(columns)
    return stored_whole.unionByName(revisits).withColumnRenamed("digest", "payload_digest")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to new archives and read them back."""
    folder = new_work_folder(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
