"""Remove byte strings that a document with a smaller id holds too.

A string of ``length`` bytes repeats if it also starts in a document with a smaller
id. Strings are compared by column-wise construction of a Burrows-Wheeler order
over many short texts: each round puts one more symbol in front of every text,
re-sorts them by it, and updates how many symbols neighbours have in common.
Where neighbours share a whole string, the smallest document id keeps it.

What makes this work on many machines are anchors. Every string holds the places
where a hash of ``ANCHOR`` bytes is least among its neighbours, so equal strings
have the same anchors at the same places. Texts are cut to the surroundings of
those anchors that several documents have, and an anchor's texts meet in one
task. They are aligned there, so a round only sorts strings that start in the same
column. A task first settles what its own documents share and passes on only what
is new among them. Beside a passage that very many documents have, each has a text
of its own, so there is much new around its outer anchors; those strings meet by
the hash of the whole string instead, which spreads them over all tasks.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storage_ledger.llm.hash_arrays import packed, unpacked
from storage_ledger.llm.words import mixed, powers

LENGTH, ANCHOR = 50, 26
#: Symbols beside an anchor in a string, and the places an anchor can have in it.
BESIDE, PLACES = LENGTH - ANCHOR, LENGTH - ANCHOR + 1
#: Text of a block of documents, and text whose anchors meet in one task.
BLOCK_BYTES, BUCKET_BYTES = 8 << 20, 16 << 20
#: Anchor hashes travel as their low bytes; a chance match only costs work.
HASH_BITS = 48
#: The strings around an anchor that so many documents have meet by their own hashes.
FREQUENT_DOCUMENTS = 100_000
_STEP_BYTES = 1 << 20
_LAST = np.iinfo(np.int64).max

#: What texts around anchors travel as; covered ones are settled already. Rows are
#: numbered in the order of their keys in a block.
_AROUND = (
    "bucket bigint, block bigint, hashes binary, ids binary, rows binary, places binary,"
    " valid binary, texts binary, covered_rows binary, covered_places binary, covered binary"
)
_LISTED = "bucket bigint, block bigint, hashes binary, documents binary"
_SHARED = "block bigint, hashes binary, frequent binary"
_COVERED = "block bigint, rows binary, places binary, covered binary"


def _least_of(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` neighbours."""
    span, size = values, 1
    while 2 * size <= width:
        span, size = pick(span[:-size], span[size:]), 2 * size
    count = len(values) - width + 1
    return pick(span[:count], span[width - size : width - size + count])


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes that start at each place."""
    base = np.array([0x9E3779B97F4A7C15], dtype=np.uint64)
    power, size = data.astype(np.uint64) + np.uint64(1), 1
    count = len(data) - ANCHOR + 1
    total, done = np.zeros(count, dtype=np.uint64), 0
    while size <= ANCHOR:
        if ANCHOR & size:
            total = total * base + power[done : done + count]
            done += size
        power, base, size = power[:-size] * base + power[size:], base * base, 2 * size
    return mixed(total)


def anchors(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Index, places and hashes of the anchors of each text of at least ``LENGTH`` bytes."""
    long = [i for i, text in enumerate(texts) if len(text) >= LENGTH]
    while long:
        part, size = [], 0
        while long and size < _STEP_BYTES:
            part.append(long.pop(0))
            size += len(texts[part[-1]])
        data = np.frombuffer(b"".join(texts[i] for i in part), dtype=np.uint8)
        sizes = np.array([len(texts[i]) for i in part])
        ends = np.cumsum(sizes)
        hashes = _anchor_hashes(data)
        least = _least_of(hashes, PLACES, np.minimum)
        for end in ends[:-1].tolist():  # No string reaches into the next text.
            least[end - LENGTH + 1 : end] = 0
        around = np.zeros(PLACES - 1, dtype=np.uint64)
        bar = _least_of(np.concatenate([around, least, around]), PLACES, np.maximum)
        chosen = np.flatnonzero(hashes == bar)
        bounds = np.searchsorted(chosen, np.concatenate([[0], ends]))
        for i, start, low, high in zip(part, ends - sizes, bounds, bounds[1:]):
            yield i, chosen[low:high] - start, hashes[chosen[low:high]] & np.uint64(2**HASH_BITS - 1)


def _string_hashes(texts: np.ndarray) -> np.ndarray:
    """For each row a hash of the ``LENGTH`` bytes from each of the first ``PLACES`` columns."""
    weights = powers(texts.shape[1])
    sums = np.cumsum((texts.astype(np.uint64) + np.uint64(1)) * weights, axis=1)
    sums = np.concatenate([np.zeros((len(texts), 1), np.uint64), sums], axis=1)
    return mixed((sums[:, LENGTH:] - sums[:, :PLACES]) * weights[PLACES - 1 :: -1]) & np.uint64(2**HASH_BITS - 1)


def _is_among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is in order."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _exact_groups(groups: np.ndarray, anchors_: np.ndarray) -> np.ndarray:
    """``groups`` told apart by the anchors' bytes where equal hashes hide different ones."""
    _, first, group = np.unique(groups, return_index=True, return_inverse=True)
    if (anchors_ == anchors_[first][group]).all():
        return groups
    together = np.concatenate([groups.astype("<u8").view(np.uint8).reshape(-1, 8), anchors_], axis=1)
    return np.unique(np.ascontiguousarray(together), axis=0, return_inverse=True)[1].ravel()


def repeated_starts(groups: np.ndarray, ids: np.ndarray, valid: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where strings start that a smaller id of the same group has at the same column.

    ``texts`` has a row for each text: ``BESIDE`` symbols, the anchor, and as many
    again. ``valid`` and the result have a bit for each column where a string can
    start. The columns lie in a file that is read from its end, one for each round.
    """
    found = np.zeros(len(groups), dtype=np.uint32)
    _, group, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    several = np.flatnonzero(sizes[group] > 1)
    if not len(several):
        return found
    if len(several) < len(groups):  # A text alone in its group repeats nothing.
        found[several] = repeated_starts(groups[several], ids[several], valid[several], texts[several])
        return found
    groups, count = _exact_groups(groups, texts[:, BESIDE:LENGTH]), len(groups)
    with tempfile.TemporaryFile() as columns:
        for side in (texts[:, :BESIDE], texts[:, LENGTH:]):
            columns.write(np.ascontiguousarray(side.T))
        order = np.argsort(groups, kind="stable")
        number = np.cumsum(np.diff(groups[order], prepend=groups[order[:1]]) != 0)
        # Symbols in common with the neighbour before; the first of a group has none.
        common = np.zeros(count + 1, dtype=np.int16)
        fresh = np.diff(number, prepend=-1) != 0
        for column in range(2 * BESIDE - 1, -1, -1):
            columns.seek(column * count)
            # The transform: what stands before each text, in the texts' present order.
            transform = np.frombuffer(columns.read(count), dtype=np.uint8)[order]
            keys = number * 256 + transform
            moved = np.argsort(keys, kind="stable")
            same = np.flatnonzero(np.diff(keys[moved], prepend=-1) == 0)
            common[:count][fresh] = 0
            updated = np.zeros(count + 1, dtype=np.int16)
            if len(same):
                spans = np.stack([moved[same - 1] + 1, moved[same] + 1], axis=1).ravel()
                updated[same] = np.minimum(np.minimum.reduceat(common, spans)[::2] + 1, BESIDE)
                if column == 2 * BESIDE - 1:
                    updated[same] = 1
            order, common = order[moved], updated
            if column < PLACES:
                starts = np.flatnonzero(common[:count] < BESIDE)
                able = (valid[order] >> np.uint32(column)) & np.uint32(1) == 1
                smallest = np.minimum.reduceat(np.where(able, ids[order], _LAST), starts)
                smallest = np.repeat(smallest, np.diff(starts, append=count))
                again = order[able & (smallest < ids[order])]
                found[again] |= np.uint32(1 << column)
    return found


def _split(values: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places of its hashes."""
    bucket = (values % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    yield from zip(names.tolist(), np.split(order, starts[1:]))


def _by_key(table: pa.Table) -> pa.Table:
    """The rows of a block in an order that is the same each time."""
    return table.sort_by("key")


def _table(rows: list[dict], schema: str) -> pa.Table:
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    fields = [(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(","))]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def _texts(table: pa.Table) -> list[bytes]:
    return [text or b"" for text in table["text"].cast(pa.binary()).to_pylist()]


def repeated_spans(documents: DataFrame, carried: Sequence[str] = (), block_bytes: int | None = None) -> DataFrame:
    """Each document with the bytes that stay after repeats are taken out.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (binary),
    text, the readable remainder, and carried, a struct of the columns named there (doc_id
    if there are none).
    The remainder keeps every character of which a byte stays; a null stays null. A byte goes if some string of ``LENGTH`` bytes over it also
    starts in a document with a smaller doc_id; repeats within a document stay,
    and so do those among rows with the same doc_id. A null text counts as empty,
    a null doc_id as the greatest. Other columns are left out. A task works on about
    ``block_bytes`` of text at once; the result is the same for any.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = 1 + size // (block_bytes or BLOCK_BYTES), 1 + size // BUCKET_BYTES
    key = F.xxhash64("doc_id", "text")
    # One shuffle of the texts serves all three passes over them.
    texts = documents.select(
        "doc_id", "text", key.alias("key"), F.pmod(key, F.lit(blocks)).alias("block"),
        F.struct(*(carried or ["doc_id"])).alias("carried"),
    ).repartition("block")

    def block_anchors(table: pa.Table) -> pa.Table:
        found = [np.unique(hashes) for _, _, hashes in anchors(_texts(table))]
        hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        block = table["block"][0].as_py()
        return _table(
            [
                {"bucket": b, "block": block, "hashes": packed(hashes[at], ascending=True), "documents": packed(counts[at])}
                for b, at in _split(hashes, buckets)
            ],
            _LISTED,
        )

    def shared_anchors(table: pa.Table) -> pa.Table:
        lists = [unpacked(data, ascending=True) for data in table["hashes"].to_pylist()]
        counts = np.concatenate([unpacked(data) for data in table["documents"].to_pylist()])
        together = np.concatenate(lists)
        order = np.argsort(together, kind="stable")
        names, first = np.unique(together[order], return_index=True)
        times = np.add.reduceat(counts[order], first)
        shared, frequent = names[times > 1], names[times >= FREQUENT_DOCUMENTS]
        rows = []
        for block, hashes in zip(table["block"].to_pylist(), lists):
            hashes = hashes[_is_among(hashes, shared)]
            if len(hashes):
                often = hashes[_is_among(hashes, frequent)]
                rows.append(
                    {"block": block, "hashes": packed(hashes, ascending=True), "frequent": packed(often, ascending=True)}
                )
        return _table(rows, _SHARED)

    def texts_around(table: pa.Table, shared: pa.Table) -> pa.Table:
        known, frequent = (
            np.sort(np.concatenate([np.zeros(0, np.uint64), *(unpacked(x, ascending=True) for x in shared[name].to_pylist())]))
            for name in ("hashes", "frequent")
        )
        if not len(known) or not table.num_rows:
            return _table([], _AROUND)
        table = _by_key(table)
        values = _texts(table)
        order_ids = table["doc_id"].fill_null(_LAST).to_numpy()
        parts: list[tuple] = []
        for i, places, hashes in anchors(values):
            at = _is_among(hashes, known)
            places, hashes = places[at], hashes[at]
            data = np.frombuffer(values[i], dtype=np.uint8)
            around = data[np.clip(places[:, None] + np.arange(-BESIDE, LENGTH), 0, len(data) - 1)]
            begins = places[:, None] - BESIDE + np.arange(PLACES)
            able = (begins >= 0) & (begins + LENGTH <= len(data))
            valid = (able << np.arange(PLACES)).sum(axis=1).astype(np.uint32)
            parts.append((hashes, np.full(len(places), i), places, valid, around))
        hashes, owners, places, valid, around = map(np.concatenate, zip(*parts))
        parts.clear()
        covered = repeated_starts(hashes, order_ids[owners], valid, around)
        block, done = table["block"][0].as_py(), covered > 0
        new = np.flatnonzero(covered != valid)
        often = _is_among(hashes[new], frequent)
        # A string around a frequent anchor is an entry of its own.
        split = new[often]
        open_bits = (valid[split] & ~covered[split])[:, None] >> np.arange(PLACES, dtype=np.uint32) & np.uint32(1)
        which, column = np.nonzero(open_bits)
        groups = np.concatenate([hashes[new[~often]], _string_hashes(around[split])[which, column]])
        valid = np.concatenate([valid[new[~often]], np.uint32(1) << column.astype(np.uint32)])
        new = np.concatenate([new[~often], split[which]])
        rows = []
        for bucket, at in _split(groups, buckets):
            at = at[np.argsort(groups[at], kind="stable")]
            rows.append(
                {
                    "bucket": bucket, "block": block, "hashes": packed(groups[at], ascending=True),
                    "ids": packed(order_ids[owners[new[at]]]), "rows": packed(owners[new[at]]),
                    "places": packed(places[new[at]]), "valid": packed(valid[at]),
                    "texts": pa.compress(around[new[at]].tobytes(), codec="zstd", asbytes=True),
                }
            )
        rows.append(
            {
                "bucket": block % buckets, "block": block, "covered_rows": packed(owners[done]),
                "covered_places": packed(places[done]), "covered": packed(covered[done]),
            }
        )
        return _table(rows, _AROUND)

    def settle(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        result = [
            {"block": row["block"], "rows": row["covered_rows"], "places": row["covered_places"], "covered": row["covered"]}
            for row in rows if row["covered"]
        ]
        rows = [row for row in rows if row["hashes"]]
        if rows:
            valid = [unpacked(row["valid"]).astype(np.uint32) for row in rows]
            width = LENGTH + BESIDE
            around = [
                np.frombuffer(pa.decompress(row["texts"], len(x) * width, "zstd"), np.uint8).reshape(-1, width)
                for row, x in zip(rows, valid)
            ]
            hashes = np.concatenate([unpacked(row["hashes"], ascending=True) for row in rows])
            ids = np.concatenate([unpacked(row["ids"]).view(np.int64) for row in rows])
            covered = repeated_starts(hashes, ids, np.concatenate(valid), np.concatenate(around))
            for row, found in zip(rows, np.split(covered, np.cumsum([len(x) for x in valid])[:-1])):
                at = np.flatnonzero(found)
                if len(at):
                    result.append(
                        {
                            "block": row["block"], "rows": packed(unpacked(row["rows"])[at]),
                            "places": packed(unpacked(row["places"])[at]), "covered": packed(found[at]),
                        }
                    )
        return _table(result, _COVERED)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        table = _by_key(table)
        owners, places, covered = (
            np.concatenate([np.zeros(0, np.uint64), *map(unpacked, found[name].to_pylist())]).astype(np.int64)
            for name in ("rows", "places", "covered")
        )
        order = np.argsort(owners, kind="stable")
        owners, places, covered = owners[order], places[order], covered[order]
        bounds = np.searchsorted(owners, np.arange(table.num_rows + 1)).tolist()
        rows = []
        for text, low, high in zip(_texts(table), bounds, bounds[1:]):
            row, column_of = np.nonzero((covered[low:high, None] >> np.arange(PLACES)) & 1)
            begins = np.unique(places[low:high][row] - BESIDE + column_of)
            if not len(begins):
                rows.append({"n_bytes": len(text), "n_removed": 0, "n_spans": 0, "kept": text, "text": text})
                continue
            steps = np.zeros(len(text) + 1, dtype=np.int64)
            steps[begins] += 1
            steps[begins + LENGTH] -= 1
            gone = np.cumsum(steps)[:-1] > 0
            data = np.frombuffer(text, dtype=np.uint8)
            # A character stays if one of its bytes does.
            first = np.flatnonzero((data & 0xC0) != 0x80)
            whole = np.repeat(np.logical_and.reduceat(gone, first), np.diff(first, append=len(data)))
            rows.append(
                {
                    "n_bytes": len(text), "n_removed": int(gone.sum()),
                    "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                    "kept": data[~gone].tobytes(), "text": data[~whole].tobytes(),
                }
            )
        result = _table(rows, "n_bytes bigint,n_removed bigint,n_spans bigint,kept binary,text binary")
        text = pa.compute.if_else(table["text"].is_null(), None, result["text"].cast(pa.string()))
        return pa.table(
            {"doc_id": table["doc_id"].cast(pa.int64())}
            | {name: result[name] for name in ("n_bytes", "n_removed", "n_spans", "kept")}
            | {"text": text, "carried": table["carried"]}
        )

    by_block = texts.groupBy("block")
    listed = by_block.applyInArrow(block_anchors, _LISTED)
    shared = listed.groupBy("bucket").applyInArrow(shared_anchors, _SHARED)
    around = by_block.cogroup(shared.groupBy("block")).applyInArrow(texts_around, _AROUND)
    covered = around.groupBy("bucket").applyInArrow(settle, _COVERED)
    result = StructType.fromDDL(
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, text string"
    ).add(texts.schema["carried"])
    return by_block.cogroup(covered.groupBy("block")).applyInArrow(cut, result)
