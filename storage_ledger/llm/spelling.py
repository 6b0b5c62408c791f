"""Group spelling variants: rare words that differ by one letter from a frequent one.

A block of words is indexed in slices of bits: for each position and letter, the set
of words that have it there. To find what lies one edit from a word, its letters are
read once. After each, the set of words that agree so far and the three sets that
agree but for one replaced, missing or added letter are updated with the slices at
the same position, the one before and the one after. One machine operation advances
64 words.

Words one edit apart share their first or their last half, so only words with a half
in common meet in a block. Each pair counts in one place: with the first half if that
is equal, with the last half otherwise. Nothing is capped: a half that very many
words share is dealt into parts, and each two parts meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storage_ledger.llm.tables import stored, text_chunks
from storage_ledger.operators.joins import broadcast_if_small

#: Letters of a word, once A-Z are lower-case.
LETTERS = "a-zÀ-ÿ"
_LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
#: Words that meet in one block, and words that a task counts before it passes them on.
BLOCK_WORDS, COUNTED_WORDS = 2048, 200_000

_ONE = np.uint64(1)


def word_counts(documents: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """Each word of at least ``min_letters`` letters with its number of occurrences.

    A word is a maximal run of letters with only A-Z lower-cased. Those that occur
    fewer than ``min_count`` times are left out. A null text has no words.
    """
    runs = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
        )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for _, texts in text_chunks(batches, "text"):
            counts.update(runs.findall(b" ".join(text or b"" for text in texts).translate(_LOWER).decode()))
            if len(counts) >= COUNTED_WORDS:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    counted = documents.select("text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class BitSlices:
    """Sets of words, a bit for each, by position and letter and by length."""

    def __init__(self, words: list[str], kinds: np.ndarray) -> None:
        """``kinds`` tells apart words of equal length that are looked up separately."""
        self.width = (len(words) + 63) // 64
        lengths = np.array([len(word) for word in words])
        owner = np.repeat(np.arange(len(words)), lengths)
        self.letters, self._letter_bits = self._slices(_placed_letters(words), owner)
        self.ends, self._end_bits = self._slices(2 * lengths + kinds, np.arange(len(words)))

    def _slices(self, keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names, row = np.unique(keys, return_inverse=True)
        bits = np.zeros((len(names) + 1, self.width), dtype=np.uint64)  # The last set is empty.
        np.bitwise_or.at(bits, (row, owner >> 6), _ONE << (owner & 63).astype(np.uint64))
        return names, bits

    @staticmethod
    def _at(names: np.ndarray, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        row = np.minimum(np.searchsorted(names, keys), len(names) - 1)
        return bits[np.where(names[row] == keys, row, len(names))]

    def with_letter(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each letter the words that have it at ``position``."""
        return self._at(self.letters, self._letter_bits, (position << 21) + letters)

    def of_length(self, lengths: np.ndarray, kind: int) -> np.ndarray:
        return self._at(self.ends, self._end_bits, 2 * lengths + kind)


def _placed_letters(words: list[str]) -> np.ndarray:
    """All letters in order, each with its position in the word above it."""
    lengths = np.array([len(word) for word in words], dtype=np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    return ((np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)) << 21) + letters


def one_edit_away(slices: BitSlices, words: list[str], longer: np.ndarray, same_half: bool) -> np.ndarray:
    """For each of ``words`` the set of indexed words at one edit.

    A block pairs words of equal length, and shorter with longer ones; ``longer``
    marks those that take part as the longer word, here and as the kind in the
    index. Only pairs whose first halves, by the shorter word, are equal count, or
    only the others.
    """
    lengths = np.array([len(word) for word in words], dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    lengths, longer = lengths[order], longer[order]
    letters = _placed_letters(words) & ((1 << 21) - 1)
    starts = (np.cumsum([0] + [len(word) for word in words])[:-1])[order]
    shape = len(words), slices.width
    every = np.full(shape, ~np.uint64(0))
    agree, replaced, missing, added, half = every, np.zeros(shape, np.uint64), np.zeros(shape, np.uint64), every.copy(), every.copy()
    middle = (lengths - longer) // 2
    for position in range(int(lengths[0]) if len(words) else 0):
        active = int(np.searchsorted(-lengths, -position))  # Words longer than this.
        here = letters[starts[:active] + position]
        same = slices.with_letter(position, here)
        before = agree[:active].copy()
        agree[:active] &= same
        replaced[:active] = (replaced[:active] & same) | (before & ~same)
        if position:
            missing[:active] &= slices.with_letter(position - 1, here)
        missing[:active] |= before
        added[:active] = (added[:active] & slices.with_letter(position + 1, here)) | agree[:active]
        reached = np.flatnonzero(middle[:active] == position + 1)
        half[reached] = agree[reached]
    equal_or_longer = (replaced & slices.of_length(lengths, 0)) | (added & slices.of_length(lengths + 1, 1))
    found = np.where(longer[:, None] == 1, missing & slices.of_length(lengths - 1, 0), equal_or_longer)
    found &= half if same_half else ~half
    result = np.empty_like(found)
    result[order] = found
    return result


def _blocks(words: DataFrame) -> DataFrame:
    """Each word in the blocks in which it is asked for or indexed."""
    size = F.length("word")
    entries = []
    for longer in (0, 1):  # As the longer word it shares a half of one with a letter less.
        shorter = size - longer
        first = F.floor(shorter / 2).cast("int")
        entries += [
            F.struct(F.lit(0).alias("last"), F.lit(longer).alias("longer"), F.xxhash64(shorter, F.substring("word", F.lit(1), first)).alias("half")),
            F.struct(F.lit(1).alias("last"), F.lit(longer).alias("longer"), F.xxhash64(shorter, F.substring("word", size - shorter + first + 1, size)).alias("half")),
        ]
    buckets = 1 + words.count() * 2 // BLOCK_WORDS
    rows = words.select("word", "n", F.explode(F.array(*entries)).alias("e")).select(
        "word", "n", "e.last", "e.longer", F.pmod("e.half", F.lit(buckets)).alias("bucket")
    )
    large = rows.groupBy("last", "bucket").agg(F.expr(f"1 + count(*) div {2 * BLOCK_WORDS}").alias("parts")).where("parts > 1")
    rows = rows.join(broadcast_if_small(stored(large, "large_blocks")), ["last", "bucket"], "left")
    parts = F.coalesce("parts", F.lit(1))
    part, others = F.pmod(F.xxhash64("word"), parts), F.sequence(F.lit(0).cast("bigint"), parts - 1)

    def place(one: Column, two: Column, asked: bool, indexed: bool) -> Column:
        return F.struct(one.alias("one"), two.alias("two"), F.lit(asked).alias("asked"), F.lit(indexed).alias("indexed"))

    zero = F.lit(0).cast("bigint")
    places = F.when(parts == 1, F.array(place(zero, zero, True, True))).otherwise(
        F.concat(F.transform(others, lambda x: place(part, x, True, False)), F.transform(others, lambda x: place(x, part, False, True)))
    )
    return rows.withColumn("place", F.explode(places)).select("word", "n", "last", "longer", "bucket", "place.*")


def near_words(words: DataFrame) -> DataFrame:
    """Words with others at one edit: their number and the most frequent one.

    ``words`` has word, unique, and n. Words differ by one edit if one code point
    is inserted, deleted or replaced. Returns word, n_near, near and near_n; of
    equally frequent words near is the first in code-point order.
    """

    def meet(table: pa.Table) -> pa.Table:
        texts, counts = table["word"].to_pylist(), table["n"].to_pylist()
        longer = table["longer"].to_numpy().astype(np.int64)
        # The best word has the lowest bit.
        indexed = np.flatnonzero(table["indexed"].to_numpy()).tolist()
        indexed.sort(key=lambda i: (-counts[i], texts[i]))
        asked = np.flatnonzero(table["asked"].to_numpy())
        rows = {"word": [], "n_near": [], "near": [], "near_n": []}
        if indexed and len(asked):
            slices = BitSlices([texts[i] for i in indexed], longer[indexed])
            sets = one_edit_away(slices, [texts[i] for i in asked], longer[asked], table["last"][0].as_py() == 0)
            near = np.bitwise_count(sets).sum(axis=1)
            met = np.flatnonzero(near)
            word = (sets[met] != 0).argmax(axis=1)
            lowest = sets[met, word]
            best = 64 * word + np.bitwise_count((lowest & -lowest) - _ONE)
            best = [indexed[i] for i in best]
            rows = {
                "word": [texts[i] for i in asked[met]], "n_near": near[met],
                "near": [texts[i] for i in best], "near_n": [counts[i] for i in best],
            }
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.table([pa.array(x, kind) for x, kind in zip(rows.values(), kinds)], names=list(rows))

    met = _blocks(words).groupBy("last", "bucket", "one", "two").applyInArrow(
        meet, "word string, n_near bigint, near string, near_n bigint"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Where the forms (word, form) lead to in the end. Each round doubles the steps."""
    reached = forms.toDF("word", "root")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(reached.join(further, "root", "left"), "roots")
        reached = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return reached


def spelling_variants(
    documents: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10
) -> DataFrame:
    """Each word of the documents with the more frequent word that it is a variant of.

    A word's form is the most frequent word at one edit, if that occurs at least
    ``times`` as often; its root is where forms lead in the end, the word itself if
    it has none. Returns word, form, root, n, n_near and form_n. Empty or null texts
    add no words, repeated rows count as often as they occur, ties go to the first
    word in code-point order, and other columns are ignored.
    """
    words = stored(word_counts(documents, min_letters, min_count), "words")
    near = stored(
        words.join(near_words(words), "word", "left").withColumn("varies", F.col("near_n") >= times * F.col("n")), "near_words"
    )
    roots = _roots(near.where("varies").select("word", "near"))
    return near.join(roots, "word", "left").select(
        "word", F.expr("if(varies, near, null)").alias("form"), F.coalesce("root", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.expr("if(varies, near_n, null)").alias("form_n"),
    )
