"""Group near-duplicate documents with MinHash, banding and star contraction.

Each document is a set of word shingles. Its signature holds the minimum of
many universal hash functions over the set; documents that agree on all minima
of some band are candidates, their signatures are compared, and what passes is
confirmed on the full sets. Confirmed links are contracted to connected
components with alternating large-star and small-star steps.

Documents with equal sets are one class throughout, so copies cost nothing.
All members of a bucket are compared unless a component joins them already. First
each meets one pivot, which settles most buckets. Where the others still belong to
several components, their texts meet in blocks: a matrix product counts the
shingles that each two share, so no pairs are listed there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storage_ledger.llm.tables import map_text, stored, text_chunks
from storage_ledger.llm.words import BETWEEN_SPACES, mixed, powers, words_of
from storage_ledger.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
#: Least Jaccard similarity of linked documents, in percent.
SIMILARITY_PERCENT = 75
#: 28 bands of 4 minima miss a pair at the least similarity once in 40,000.
BANDS, BAND_ROWS = 28, 4
#: The signature of a pair may fall this far below the least similarity: nearly five
#: standard deviations of its estimate, so that this loses fewer pairs than the bands.
SIGNATURE_SLACK = 0.2
#: Shingles of a bucket's members that meet in one block, and columns of the matrix
#: that are multiplied at once.
BLOCK_SHINGLES, BLOCK_COLUMNS = 1 << 17, 1 << 12

SIGNATURE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_key binary, signature binary, bands array<bigint>"
)


def shingle_sets(texts: list[bytes | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words has its whole sequence as one shingle; a null text or
    one without words has none.
    """
    words = words_of(texts, BETWEEN_SPACES)
    hashes, bounds = words.hashes, words.bounds
    factors = powers(size)
    shingles = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for place in range(size):
        shingles += hashes[place : place + len(shingles)] * factors[place]
    shingles = mixed(shingles)
    sets = []
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(shingles[start : end - size + 1]))
        else:
            short = hashes[start:end] * factors[: end - start]
            sets.append(mixed(short.sum(keepdims=True) + np.uint64(end - start))[: end - start])
    return sets


def _universal_hashes(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of ``count`` multiply-shift hash functions."""
    numbers = np.random.Generator(np.random.PCG64(20240229)).integers(
        0, 2**64, (2, count), dtype=np.uint64
    )
    return numbers[0] | np.uint64(1), numbers[1]


def signatures(documents: DataFrame, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """Set size, set key, minima and band hashes of each document."""
    multipliers, offsets = _universal_hashes(bands * rows)

    def sign(batch: pa.RecordBatch, texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
        sets = shingle_sets(texts)
        sizes = np.array([len(x) for x in sets])
        full = np.flatnonzero(sizes)
        minima = np.zeros((len(sets), bands * rows), dtype=np.uint32)
        if len(full):
            members = np.concatenate(sets)
            starts = (np.cumsum(sizes) - sizes)[full]
            for k in range(bands * rows):
                hashed = (members * multipliers[k] + offsets[k]) >> np.uint64(32)
                minima[full, k] = np.minimum.reduceat(hashed, starts)
        grouped = minima.reshape(len(sets), bands, rows).astype(np.uint64) + np.uint64(1)
        keys = mixed((grouped * powers(rows)).sum(axis=2) + np.arange(bands, dtype=np.uint64))
        set_keys = [
            b"%016x%016x" % (int(x.sum()), int(mixed(x * multipliers[0]).sum())) for x in sets
        ]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(set_keys, pa.binary()),
                pa.array([x.tobytes() for x in minima], pa.binary()),
                pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "set_key", "signature", "bands"],
        )

    return map_text(documents.select("doc_id", "text"), sign, SIGNATURE_SCHEMA)


def _similar_signatures(pairs: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) whose signatures agree on a share of at least ``least`` minima."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, two = (
                np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32) for i in (2, 3)
            )
            agree = (one == two).reshape(batch.num_rows, -1).mean(axis=1) >= least
            yield batch.select([0, 1]).filter(pa.array(agree))

    return pairs.select("a", "b", "signature_a", "signature_b").mapInArrow(
        compare, "a bigint, b bigint"
    )


def _confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach the similarity."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for start in range(0, batch.num_rows, 32):
                part = batch.slice(start, 32)
                one, two = (
                    shingle_sets(part.column(i).cast(pa.binary()).to_pylist()) for i in (2, 3)
                )
                for x, y in zip(one, two):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    union = len(x) + len(y) - shared
                    keep.append(shared > 0 and 100 * shared >= percent * union)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    # Few pairs go to the texts, so that only the texts of pairs are shuffled.
    few = broadcast_if_small(pairs)
    sides = [
        documents.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")).join(few, side)
        for side in ("a", "b")
    ]
    joined = sides[0].join(sides[1], ["a", "b"]).select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(confirm, "a bigint, b bigint")


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it reaches.

    ``links`` has columns a and b, in any order and with repeats. Large-star
    links a node's larger neighbours to the smallest one, small-star its smaller
    ones; they alternate until no link changes. Both are one aggregation and one
    join, in which adaptive execution splits a node of very many links over tasks.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        both = ordered.unionByName(ordered.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both if large else ordered
        smallest = near.groupBy("a").agg(F.min("b").alias("root"))
        smallest = smallest.select("a", F.least("a", "root").alias("root"))
        # By -a, as the aggregation leaves its rows dealt by a: only sides that are
        # shuffled for the join itself can be split where they are skewed.
        to = smallest.select((-F.col("a")).alias("minus"), "root")
        moved = near.join(to, -F.col("a") == F.col("minus")).drop("minus")
        if large:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
                smallest.toDF("a", "b")
            )
        return moved.where("a <> b").distinct()

    def print_of(edges: DataFrame) -> tuple:
        return tuple(
            edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        )

    edges, before = links.select("a", "b").where("a <> b"), None
    while True:
        edges = stored(star(star(edges, large=True), large=False), "components")
        after = print_of(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches over links of the least similarity."""
    count = len(sets)
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(count), sizes)
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = holders > 1  # A shingle of one set alone is never shared.
    column, owner = (np.cumsum(several) - 1)[column][several[column]], owner[several[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((count, count), dtype=np.float32)
    for first in range(0, int(several.sum()), BLOCK_COLUMNS):
        low, high = np.searchsorted(column, [first, first + BLOCK_COLUMNS])
        held = np.zeros((count, BLOCK_COLUMNS), dtype=np.float32)
        held[owner[low:high], column[low:high] - first] = 1
        shared += held @ held.T
    roots = np.full(count, -1)
    for root in range(count):
        reached = np.array([root]) if roots[root] < 0 else np.zeros(0, dtype=np.int64)
        while len(reached):
            roots[reached] = root
            both = shared[reached].astype(np.int64)
            union = sizes[reached, None] + sizes - both
            near = ((both > 0) & (100 * both >= percent * union)).any(axis=0)
            reached = np.flatnonzero(near & (roots < 0))
    return roots


def _links_in_blocks(members: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all similar members of each bucket.

    ``members`` has band, node, n_shingles and component. Buckets of one component
    are left out. A large bucket is dealt into parts, and each two parts meet in a
    block, so that every two members do.
    """
    spread = members.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.expr(f"1 + sum(n_shingles) div {BLOCK_SHINGLES}").alias("parts"),
    )
    part, other = F.pmod(F.xxhash64("node"), F.col("parts")), F.col("other")
    blocks = (
        members.join(spread.where("low < high").select("band", "parts"), "band")
        .select("band", "node", "parts", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .where((F.col("parts") == 1) | (F.col("part") != other))
        .select("band", "node", F.least("part", other).alias("one"), F.greatest("part", other).alias("two"))
        .distinct()
    )

    def link(table: pa.Table) -> pa.Table:
        sets = []
        for _, texts in text_chunks(table.to_batches(), "text"):
            sets += shingle_sets(texts)
        nodes = table["node"].to_numpy()
        roots = nodes[linked_sets(sets, percent)]
        return pa.table({"a": nodes, "b": roots}).filter(pa.array(nodes != roots))

    texts = documents.select(F.col("doc_id").alias("node"), "text")
    return (
        texts.join(blocks, "node").select("band", "one", "two", "node", "text")
        .groupBy("band", "one", "two").applyInArrow(link, "a bigint, b bigint")
    )


def near_duplicate_groups(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Each document with the smallest document that it is linked with.

    Returns doc_id, n_shingles, component_id and kept, one row for each
    document. Documents with a Jaccard similarity of at least ``percent`` are
    linked. Null texts and texts without words have no shingles and are alone.
    Rows that repeat a doc_id are one node of the graph. Other columns are
    ignored.
    """
    signed = stored(signatures(documents), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    nodes = filled.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    members = nodes.select(F.explode("bands").alias("band"), F.col("doc_id").alias("node"), "n_shingles")
    pivots = members.groupBy("band").agg(
        F.min(F.struct(F.xxhash64("node"), "node", "n_shingles")).alias("pivot"), F.count("*").alias("members")
    )
    same = (F.col("node") == F.col("pivot.node")) & (F.col("n_shingles") == F.col("pivot.n_shingles"))
    members = stored(members.join(pivots.where("members > 1").drop("members"), "band").where(~same), "buckets")
    smaller = F.least("n_shingles", "pivot.n_shingles")
    larger = F.greatest("n_shingles", "pivot.n_shingles")
    sketches = nodes.select("doc_id", "signature")
    pairs = (
        members.where(100 * smaller >= percent * larger)
        .select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b"))
        .distinct()
        .join(sketches.toDF("a", "signature_a"), "a")
        .join(sketches.toDF("b", "signature_b"), "b")
    )
    near = stored(_similar_signatures(pairs, percent / 100 - SIGNATURE_SLACK), "pairs")
    found = stored(_confirmed(near, documents, percent), "links")
    components = connected_components(found)
    rest = members.drop("pivot").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    found = stored(_links_in_blocks(rest, documents, percent), "links")
    components = connected_components(components.toDF("a", "b").unionByName(found))
    groups = classes.join(components, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component")
    )
    alone = F.col("n_shingles") == 0
    result = signed.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component"))
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )
