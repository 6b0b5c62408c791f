"""Pack documents into sequences of a fixed number of tokens, in order.

A task joins its documents into one stream of token ids and chooses where to cut
it by dynamic programming. Cuts lie after documents or sentences. A cut costs
the padding that it leaves before it, and a penalty if it splits a document. The
best cut before each possible one is the least of a sliding window, which a
monotone queue keeps at hand, so the work is linear.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from storage_ledger.llm.tables import text_chunks
from storage_ledger.llm.tokens import BytePairEncoder

SEQUENCE_TOKENS = 2048
#: Follows each document.
END_TOKEN = 1
#: Costs in padding tokens of a cut inside a document: after a sentence, and
#: inside a sentence that is longer than ``LONGEST_SENTENCE`` tokens.
SENTENCE_PENALTY, WORD_PENALTY = 8, 32
LONGEST_SENTENCE = 128

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint,"
    " sequence_id bigint, offset bigint"
)


def best_cuts(places: np.ndarray, penalties: np.ndarray, room: int) -> list[int]:
    """The cheapest way from the first place to the last in steps of at most ``room``.

    Returns indexes of the places to cut at, the last one included. Neighbouring
    places may not be further apart than ``room``.
    """
    place, penalty = places.tolist(), penalties.tolist()
    reach, before = [place[0]] * len(place), [0] * len(place)
    queue = deque([0])
    for at in range(1, len(place)):
        here = place[at]
        while here - place[queue[0]] > room:
            queue.popleft()
        before[at] = queue[0]
        # The cost up to here, plus this place: what later cuts compare.
        reach[at] = key = reach[queue[0]] + room + penalty[at]
        while queue and reach[queue[-1]] >= key:
            queue.pop()
        queue.append(at)
    cuts, at = [], len(place) - 1
    while at:
        cuts.append(at)
        at = before[at]
    return cuts[::-1]


@dataclass
class _Stream:
    """Token ids not yet packed, and the documents that they belong to."""

    ids: np.ndarray
    doc_ids: list
    starts: np.ndarray  # ids of the document before the stream's part of it
    lengths: np.ndarray
    totals: np.ndarray


def _cut_places(stream: _Stream, sentence_ends: np.ndarray, room: int) -> tuple:
    """Allowed cuts of a stream, from 0 to its end, with their penalties."""
    ends = np.cumsum(stream.lengths)
    cost = np.full(len(stream.ids) + 1, -1, dtype=np.int64)
    cost[np.flatnonzero(sentence_ends[stream.ids]) + 1] = SENTENCE_PENALTY
    cost[ends], cost[0] = 0, 0
    places = np.flatnonzero(cost >= 0)
    step = min(LONGEST_SENTENCE, room)
    extra = (np.diff(places) - 1) // step
    more = np.repeat(places[:-1], extra) + step * (
        np.arange(int(extra.sum())) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    )
    cost[more] = WORD_PENALTY
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def _pieces(stream: _Stream, cuts: np.ndarray, first_sequence: int) -> pa.RecordBatch:
    """One row for each part of a document that lies in one sequence."""
    ends = np.cumsum(stream.lengths)
    stops = np.union1d(cuts, ends[ends <= cuts[-1]])
    begins = np.concatenate([[0], stops[:-1]])
    document = np.searchsorted(ends, begins, side="right")
    sequence = np.searchsorted(cuts, begins, side="right")
    sequence_starts = np.concatenate([[0], cuts])[sequence]
    data = stream.ids.astype("<u4")
    return pa.RecordBatch.from_arrays(
        [
            pa.array([stream.doc_ids[i] for i in document], pa.int64()),
            pa.array(stream.starts[document] + begins - (ends - stream.lengths)[document]),
            pa.array(stops - begins),
            pa.array([data[a:b].tobytes() for a, b in zip(begins, stops)], pa.binary()),
            pa.array(stream.totals[document]),
            pa.array(first_sequence + sequence),
            pa.array(begins - sequence_starts),
        ],
        names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )


def _rest(stream: _Stream, cut: int) -> _Stream:
    """What the stream holds after ``cut``."""
    ends = np.cumsum(stream.lengths)
    first = int(np.searchsorted(ends, cut, side="right"))
    lengths, starts = stream.lengths[first:].copy(), stream.starts[first:].copy()
    if len(lengths):
        used = cut - int(ends[first] - lengths[0])
        lengths[0] -= used
        starts[0] += used
    return _Stream(stream.ids[cut:], stream.doc_ids[first:], starts, lengths, stream.totals[first:])


def pack_documents(
    documents: DataFrame, tokenizer_path: str, room: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``room`` tokens.

    Returns doc_id, start (the document's ids before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset. A
    document's ids are those of its text and ``END_TOKEN``; a null or empty text
    has only that. Each id is in one piece. Documents keep the order in which
    they are read, and no sequence spans two tasks. ``tokenizer_path`` names a
    byte-level BPE file of ``tokenizers`` that every executor has. Other columns
    are ignored.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(tokenizer_path)
        size = encoder.tokenizer.get_vocab_size()
        sentence_ends = np.array(
            [
                text.rstrip().endswith((".", "!", "?")) or text.endswith("\n")
                for text in encoder.tokenizer.decode_batch([[i] for i in range(size)])
            ]
        )
        sequence = TaskContext.get().partitionId() << 33
        none = np.zeros(0, dtype=np.int64)
        stream = _Stream(none.astype(np.uint32), [], none, none, none)

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal stream, sequence
            if not len(stream.ids):
                return
            places, penalties = _cut_places(stream, sentence_ends, room)
            cuts = places[best_cuts(places, penalties, room)]
            if not last:  # The last sequence may still take more.
                cuts = cuts[:-1]
            if len(cuts):
                yield _pieces(stream, cuts, sequence)
                stream, sequence = _rest(stream, int(cuts[-1])), sequence + len(cuts)

        for batch, texts in text_chunks(batches, "text"):
            ids = encoder.encode([(text or b"").decode("utf-8", "replace") for text in texts])
            lengths = np.array([len(x) + 1 for x in ids])
            end = np.array([END_TOKEN], dtype=np.uint32)
            stream = _Stream(
                np.concatenate([stream.ids, *(part for x in ids for part in (x, end))]),
                stream.doc_ids + batch.column(0).to_pylist(),
                np.concatenate([stream.starts, np.zeros(len(ids), dtype=np.int64)]),
                np.concatenate([stream.lengths, lengths]),
                np.concatenate([stream.totals, lengths]),
            )
            yield from packed(last=False)
        yield from packed(last=True)

    return documents.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
