"""Exact nearest vectors by inner product, without random access.

Every component of a block of vectors is a sorted list. Lists are read in step,
from the end that a query's weight prefers. What has been read, and the values
where reading stands, bound each vector's score from below and above; reading
goes deeper only for queries with outsiders that could still qualify. The bounds
of many queries and vectors are matrix products. Queries go to the vectors in groups
of bounded size, so vectors are never shuffled, and what a query has found in earlier
blocks narrows the search in later ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storage_ledger.llm.tables import stored

#: Vectors of a block, and queries met by a block at once.
BLOCK_ROWS, QUERY_ROWS = 8192, 512
#: Numbers of the queries that are sent to the tasks at once, in bytes.
GROUP_BYTES = 32 << 20
#: Shares of the lists that are read before scores are checked again.
DEPTHS = (1 / 8, 1 / 2, 1.0)

BLOCK_SCHEMA = "ids binary, width int, numbers binary"


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and floor(scale * component) of each complete, finite vector."""
    finite = F.forall(
        "embedding",
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))),
    )
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select(
        "vec_id", scaled.alias("numbers")
    )


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors packed into matrices of at most ``rows`` rows, zeros filling short ones."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                lists = batch.column(1)
                lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
                width = int(lengths.max())
                matrix = np.zeros((batch.num_rows, width))
                matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
                ids = batch.column(0).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids.tobytes()], pa.binary()),
                        pa.array([width], pa.int32()),
                        pa.array([matrix.tobytes()], pa.binary()),
                    ],
                    names=["ids", "width", "numbers"],
                )

    return vectors.mapInArrow(pack, BLOCK_SCHEMA)


def _best(
    query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k greatest scores of each query, ties to smaller ids."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[top], ids[top], score[top]


def best_of_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    k: int,
    least_scores: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each query: numbers of the queries, row ids and scores.

    A row with the query's own id is no candidate; ties go to smaller ids. Rows
    below a query's score in ``least_scores`` may be left out.
    """
    if least_scores is None:
        least_scores = np.full(len(queries), -np.inf)
    lists = np.sort(rows, axis=0)
    least, most = lists[0], lists[-1]
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    waiting = np.arange(len(queries))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for depth in DEPTHS:
        read = max(1, int(depth * len(rows)))
        high, low = lists[-read], lists[read - 1]
        upper = up[waiting] @ np.maximum(rows, high).T + down[waiting] @ np.minimum(rows, low).T
        own = query_ids[waiting][:, None] == ids
        upper[own] = -np.inf
        if read == len(rows):
            lower = upper
        else:
            lower = (
                up[waiting] @ np.where(rows >= high, rows, least).T
                + down[waiting] @ np.where(rows <= low, rows, most).T
            )
            lower[own] = -np.inf
        bar = least_scores[waiting, None]
        if k < len(rows):
            bar = np.maximum(bar, np.partition(lower, len(rows) - k, axis=1)[:, [len(rows) - k]])
        able = (upper >= bar) & ~own
        done = able.sum(axis=1) <= k if read < len(rows) else np.ones(len(waiting), bool)
        query, row = np.nonzero(able & done[:, None])
        score = (queries[waiting[query]] * rows[row]).sum(axis=1)
        found.append(_best(waiting[query], ids[row], score, k))
        waiting = waiting[~done]
        if not len(waiting):
            break
    return tuple(np.concatenate(column) for column in zip(*found))


def _matrix(block: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and numbers of a block, with zeros up to ``width`` columns."""
    ids = np.frombuffer(block["ids"], np.int64)
    numbers = np.frombuffer(block["numbers"]).reshape(len(ids), block["width"])
    return ids, np.pad(numbers, ((0, 0), (0, width - block["width"])))


def _groups(queries: DataFrame, group_bytes: int) -> Iterator[list[dict]]:
    """Blocks of queries, as many at a time as hold about ``group_bytes``."""
    group, size = [], 0
    for row in _blocks(queries, QUERY_ROWS).toLocalIterator():
        group.append(row.asDict())
        size += len(row["numbers"])
        if size >= group_bytes:
            yield group
            group, size = [], 0
    if group:
        yield group


def _nearest(asked: list[dict], vectors: DataFrame, k: int) -> DataFrame:
    """The k best vectors of each partition for every query in the blocks ``asked``."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)) for _ in asked]
        for batch in batches:
            for start in range(batch.num_rows):
                rows = batch.slice(start, 1).to_pylist()[0]
                for at, block in enumerate(asked):
                    width = max(1, block["width"], rows["width"])
                    one, two = _matrix(block, width), _matrix(rows, width)
                    query, _, score = best[at]
                    counts = np.bincount(query, minlength=len(one[0]))
                    least, full = np.full(len(counts), -np.inf), counts == k
                    least[full] = score[np.cumsum(counts)[full] - 1]
                    more = best_of_block(*one, *two, k, least)
                    best[at] = _best(*map(np.concatenate, zip(best[at], more)), k)
        for block, (query, vector, score) in zip(asked, best):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.frombuffer(block["ids"], np.int64)[query]),
                    pa.array(vector), pa.array(score.astype(np.int64)),
                ],
                names=["query_id", "vec_id", "score"],
            )

    return _blocks(vectors, BLOCK_ROWS).mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")


def nearest_vectors(
    queries: DataFrame, vectors: DataFrame, k: int = 5, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """The k vectors with the greatest inner product for each query.

    Both tables have vec_id and numbers, lists of whole numbers (see
    ``whole_numbers``) whose products sum to less than 2**53. Returns query_id,
    rank from 1, vec_id and score; all other vectors if there are fewer than k,
    ties to the smaller vec_id. Missing components count as zero. The vectors are
    read once for each ``group_bytes`` of queries; only the best of each partition
    are shuffled.
    """
    best = None
    for asked in _groups(queries, group_bytes):
        # Stored, so that the queries of one group at a time are held.
        found = stored(_nearest(asked, vectors, k), "nearest")
        best = found if best is None else best.unionByName(found)
    if best is None:
        best = _nearest([], vectors, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
