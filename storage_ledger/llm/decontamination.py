"""Find test-set text in training documents with a positional inverted index.

The index is kept in segments. A segment covers some megabytes of documents
and stores, for each indexed word, the list of places where it stands; a word's
place counts through the segment, with a gap between documents, so that one
integer names both document and position. A phrase is found by shifting the
lists of its words by their offsets and intersecting them, the shortest first.
Phrases with a word that a segment lacks are left out there before any list is
read, and the others are looked up many at a time.
Segments are searched independently, each in one task, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storage_ledger.llm.tables import map_text, stored
from storage_ledger.llm.words import words_of

#: Words of a matched phrase; a test item of fewer words is matched whole.
WINDOW = 13
#: A document is contaminated when at least one word in so many is hit.
WORDS_PER_HIT = 20
#: Test-set text sent to the tasks at once; a larger set is searched in blocks.
BLOCK_BYTES = 4 << 20

#: Text of the documents in one segment of the index.
SEGMENT_BYTES = 4 << 20
#: Phrases looked up in a segment together, and places tried for them at once.
PHRASES_AT_ONCE, PLACES_AT_ONCE = 1 << 16, 1 << 20

SEGMENT_SCHEMA = (
    "doc_ids array<bigint>, n_words array<bigint>, places array<bigint>,"
    " terms binary, bounds binary, postings binary"
)
MATCH_SCHEMA = "doc_id bigint, n_words bigint, hits array<int>, items array<string>"


def build_index(
    documents: DataFrame, vocabulary: np.ndarray | None = None, gap: int = WINDOW
) -> DataFrame:
    """Segments with the postings of every word, or of those in ``vocabulary``.

    ``vocabulary`` holds sorted word hashes. Words outside a test set's own
    vocabulary can't take part in its matches, so an index for one test set may
    leave them out. Null and empty texts have no words but keep their entry.
    """

    def segment(batch: pa.RecordBatch, texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
        words = words_of(texts)
        counts = words.counts
        first = np.cumsum(counts + gap) - counts - gap
        places = np.arange(len(words.hashes)) + np.repeat(gap * np.arange(len(texts)), counts)
        hashes = words.hashes
        if vocabulary is not None:
            known = _in_sorted(hashes, vocabulary)
            hashes, places = hashes[known], places[known]
        order = np.argsort(hashes, kind="stable")
        terms, bounds = np.unique(hashes[order], return_index=True)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                pa.array([counts], pa.list_(pa.int64())),
                pa.array([first], pa.list_(pa.int64())),
                pa.array([terms.tobytes()], pa.binary()),
                pa.array([np.append(bounds, len(order)).astype(np.int64).tobytes()], pa.binary()),
                pa.array([places[order].astype(np.uint32).tobytes()], pa.binary()),
            ],
            names=["doc_ids", "n_words", "places", "terms", "bounds", "postings"],
        )

    return map_text(documents.select("doc_id", "text"), segment, SEGMENT_SCHEMA, chunk_bytes=SEGMENT_BYTES)


def _in_sorted(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), dtype=bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


@dataclass
class Phrases:
    """Test phrases: runs of ``length`` words from ``first`` on, with the item of each.

    ``words`` holds the word hashes of all items, ``names`` their sorted distinct ids.
    """

    words: np.ndarray
    first: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str]


def item_phrases(rows: Iterable[tuple[object, str | None]], window: int = WINDOW) -> Phrases:
    """Each run of ``window`` words of an item, or all words of a shorter one.

    An item without words, or with a null text, has no phrase.
    """
    rows = list(rows)
    words = words_of([text and text.encode("utf-8", "replace") for _, text in rows])
    names, name = np.unique(np.array([str(item) for item, _ in rows], dtype=object), return_inverse=True)
    counts = np.asarray(words.counts, dtype=np.int64)
    phrases = np.where(counts > 0, np.maximum(1, counts - window + 1), 0)
    within = np.arange(phrases.sum()) - np.repeat(np.cumsum(phrases) - phrases, phrases)
    return Phrases(
        words.hashes,
        np.repeat(np.cumsum(counts) - counts, phrases) + within,
        np.repeat(np.minimum(counts, window), phrases),
        np.repeat(name, phrases),
        names.tolist(),
    )


class Segment:
    """One row of the index in memory."""

    def __init__(self, row: dict) -> None:
        self.terms = np.frombuffer(row["terms"], dtype=np.uint64)
        self.bounds = np.frombuffer(row["bounds"], dtype=np.int64)
        self.postings = np.frombuffer(row["postings"], dtype=np.uint32).astype(np.int64)
        # Term and place in one number: all lists together are one sorted array.
        self.entries = np.repeat(np.arange(len(self.terms)) << 32, np.diff(self.bounds)) + self.postings

    def occurring(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """The term number of each test word, and the phrases whose words all occur."""
        if not len(self.terms):
            return np.zeros(len(phrases.words), np.int64), np.zeros(0, np.int64)
        term = np.minimum(np.searchsorted(self.terms, phrases.words), len(self.terms) - 1)
        missing = np.append(0, np.cumsum(self.terms[term] != phrases.words))
        return term, np.flatnonzero(missing[phrases.first + phrases.length] == missing[phrases.first])

    def exact(self, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Phrases and the places of their words, where these stand one after the other."""
        term, able = self.occurring(phrases)
        sizes = np.diff(self.bounds)
        for length in np.unique(phrases.length[able]).tolist():
            alike = able[phrases.length[able] == length]
            for start in range(0, len(alike), PHRASES_AT_ONCE):
                chosen = alike[start : start + PHRASES_AT_ONCE]
                terms = term[phrases.first[chosen][:, None] + np.arange(length)]
                order = np.argsort(sizes[terms], axis=1, kind="stable")
                rarest = terms[np.arange(len(chosen)), order[:, 0]]
                ends = np.cumsum(sizes[rarest])
                low = 0
                while low < len(chosen):
                    # As many phrases as have a bounded number of places to try, at least one.
                    tried = ends[low - 1] if low else 0
                    high = max(low + 1, int(np.searchsorted(ends, tried + PLACES_AT_ONCE, side="right")))
                    row, place = self._intersected(terms[low:high], order[low:high], rarest[low:high])
                    places = place[:, None] + np.arange(length)
                    yield np.repeat(chosen[low + row], length), places.ravel()
                    low = high

    def _intersected(
        self, terms: np.ndarray, order: np.ndarray, rarest: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``terms`` with the places where they start: the rarest term's list, less what other lists lack."""
        sizes = np.diff(self.bounds)[rarest]
        row = np.repeat(np.arange(len(terms)), sizes)
        within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = self.postings[self.bounds[rarest][row] + within] - order[row, 0]
        row, place = row[place >= 0], place[place >= 0]
        for step in range(1, terms.shape[1]):
            if not len(row):
                break
            offset = order[row, step]
            there = _in_sorted((terms[row, offset] << 32) + place + offset, self.entries)
            row, place = row[there], place[there]
        return row, place

    def nearby(self, phrases: Phrases, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Phrases and the places of their rarest word with each other word at most ``distance`` away."""
        term, able = self.occurring(phrases)
        for phrase in able.tolist():
            first = phrases.first[phrase]
            terms = np.unique(term[first : first + phrases.length[phrase]])
            lists = sorted((self.postings[self.bounds[i] : self.bounds[i + 1]] for i in terms), key=len)
            found = lists[0]
            for other in lists[1:]:
                low = np.searchsorted(other, found - distance)
                high = np.searchsorted(other, found + distance, side="right")
                found = found[low < high]
            yield np.full(len(found), phrase), found


def phrase_matches(index: DataFrame, phrases: Phrases) -> DataFrame:
    """For each document its hit word positions and the items that it repeats.

    Every word of an occurring phrase is hit. Documents without hits stay, with
    empty lists.
    """
    return _matches(index, phrases, Segment.exact)


def proximity_matches(index: DataFrame, phrases: Phrases, distance: int) -> DataFrame:
    """Like ``phrase_matches``, for the words of a phrase in any order.

    A hit is a place of the phrase's rarest word with each of its other words
    at most ``distance`` words away. The index needs a gap of at least
    ``distance`` between documents.
    """
    return _matches(index, phrases, lambda segment, phrases: segment.nearby(phrases, distance))


def _matches(
    index: DataFrame,
    phrases: Phrases,
    find: Callable[[Segment, Phrases], Iterable[tuple[np.ndarray, np.ndarray]]],
) -> DataFrame:
    names = pa.array(phrases.names, pa.string())

    def lists(documents: np.ndarray, count: int, values: pa.Array) -> pa.ListArray:
        """``values``, in the order of their documents, as a list for each document."""
        bounds = np.searchsorted(documents, np.arange(count + 1))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                starts = np.array(row["places"], dtype=np.int64)
                hits, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for phrase, place in find(Segment(row), phrases):
                    document = np.searchsorted(starts, place, side="right") - 1
                    hits.append(np.unique(place))
                    items.append(np.unique(document * len(names) + phrases.item[phrase]))
                hit, item = np.unique(np.concatenate(hits)), np.unique(np.concatenate(items))
                document = np.searchsorted(starts, hit, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["n_words"], pa.int64()),
                        lists(document, len(starts), pa.array(hit - starts[document], pa.int32())),
                        lists(item // max(1, len(names)), len(starts), names.take(pa.array(item % max(1, len(names))))),
                    ],
                    names=["doc_id", "n_words", "hits", "items"],
                )

    return index.mapInArrow(search, MATCH_SCHEMA)


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[object, str | None]]]:
    """The items in blocks of about ``block_bytes`` of text."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def contamination(
    documents: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    words_per_hit: int = WORDS_PER_HIT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """How much of each document repeats text of the test items.

    Returns doc_id, n_words, n_hit, items (sorted ids as strings) and
    contaminated, one row for each document. A document is contaminated if it
    has a hit and at least one word in ``words_per_hit`` is hit. Null and empty
    texts have no words and are clean; an empty test set leaves all clean. Items
    that repeat or share an id count once. Other columns are ignored.
    """
    found = []
    for block in _blocks(items, block_bytes):
        phrases = item_phrases(block, window)
        index = stored(build_index(documents, np.unique(phrases.words), window), "word-index")
        found.append(phrase_matches(index, phrases))
    if not found:
        found = [phrase_matches(build_index(documents, np.zeros(0, np.uint64)), item_phrases([]))]
    matches = found[0]
    if len(found) > 1:
        for more in found[1:]:
            matches = matches.unionByName(more)
        united = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name))))
        matches = matches.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"), united("hits").alias("hits"),
            united("items").alias("items"),
        )
    n_hit = F.size("hits").cast("long")
    return matches.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "items",
        ((n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words"))).alias("contaminated"),
    )
