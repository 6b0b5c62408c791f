"""Score text quality with a factorisation machine.

A document's features are its hashed words, shares that describe its structure,
and its length. The model gives each feature a weight and a short vector; the
product of two features' vectors weighs their joint presence. The sum over all
pairs is half of the squared sum less the sum of squares, so a score takes time
in proportion to the features.

The model is fitted on a bounded sample of labelled documents, so it fits in one
process; every document is then scored in its own task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storage_ledger.llm.tables import map_text, text_chunks
from storage_ledger.llm.words import words_of

#: Slots for hashed words, and length of a feature's vector.
WORD_SLOTS, FACTORS = 1 << 16, 8
#: Most labelled documents that the model is fitted on.
SAMPLE_DOCUMENTS = 8000
#: Least score of a document that is worth keeping.
THRESHOLD = 0.7

_CLASSES = np.full(256, 5, dtype=np.uint8)  # 5: symbols
for _span, _class in (
    (range(0x61, 0x7B), 0), (range(0x80, 0x100), 0), (range(0x41, 0x5B), 1),
    (range(0x30, 0x3A), 2), (range(0x00, 0x21), 3), (b".,;:'\"-", 4),
):
    _CLASSES[list(_span)] = _class
_CLASS_COUNT = 6
#: Structure features: shares of the character classes, distinct words, repeated
#: word pairs, mean word length, words, lines a word, and a constant.
STRUCTURE = _CLASS_COUNT + 6
#: Length of a text's word features, where a structure feature's spread is one.
#: Words are many and each is rare, so they may only refine what structure says.
WORD_SCALE = 0.3


def features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word slots of all texts, their bounds, and one row of structure for each."""
    words = words_of(texts)
    slots = (words.hashes >> np.uint64(48)).astype(np.int32)
    structure = np.zeros((len(texts), STRUCTURE), dtype=np.float32)
    pairs = words.hashes[:-1] * np.uint64(3) + words.hashes[1:]
    for i, text in enumerate(texts):
        start, end = words.bounds[i], words.bounds[i + 1]
        data = np.frombuffer(text or b"", dtype=np.uint8)
        count, size = max(1, end - start), max(1, len(data))
        row = structure[i]
        row[:_CLASS_COUNT] = np.bincount(_CLASSES[data], minlength=_CLASS_COUNT) / size
        row[_CLASS_COUNT:] = (
            len(np.unique(slots[start:end])) / count,
            1 - len(np.unique(pairs[start : max(start, end - 1)])) / max(1, count - 1),
            min(1, size / count / 20),
            np.log1p(end - start) / 12,
            min(1, np.count_nonzero(data == 10) / count * 5),
            1,
        )
    return slots, words.bounds, structure


@dataclass
class FactorisationMachine:
    """Weights and vectors; the last ``STRUCTURE`` rows are for structure features.

    Structure features count in their spread over the training texts.
    """

    weights: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def scaled(self, structure: np.ndarray) -> np.ndarray:
        """Structure features around 0, extreme ones cut off."""
        return np.clip((structure - self.centre) / self.spread, -4, 4)

    def parts(
        self, slots: np.ndarray, bounds: np.ndarray, structure: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Raw scores, summed vectors, and the value of each text's words."""
        counts = np.diff(bounds)
        value = (WORD_SCALE / np.sqrt(np.maximum(counts, 1))).astype(np.float32)

        def summed(rows: np.ndarray) -> np.ndarray:
            total = np.zeros((len(counts), *rows.shape[1:]), dtype=np.float32)
            full = counts > 0
            if full.any():
                total[full] = np.add.reduceat(rows, bounds[:-1][full], axis=0)
            return total

        vectors = self.vectors[:WORD_SLOTS]
        squares = (vectors**2).sum(axis=1)
        sums = summed(vectors[slots]) * value[:, None] + structure @ self.vectors[WORD_SLOTS:]
        own = summed(squares[slots]) * value**2 + structure**2 @ (
            self.vectors[WORD_SLOTS:] ** 2
        ).sum(axis=1)
        linear = summed(self.weights[:WORD_SLOTS][slots]) * value
        raw = linear + structure @ self.weights[WORD_SLOTS:] + ((sums**2).sum(axis=1) - own) / 2
        return raw, sums, value

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """The likelihood of good quality, from 0 to 1, of each text."""
        slots, bounds, structure = features(texts)
        raw = self.parts(slots, bounds, self.scaled(structure))[0].astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(
    slots: list[np.ndarray], structure: np.ndarray, labels: np.ndarray,
    rounds: int = 12, step: float = 0.05, batch: int = 128,
) -> FactorisationMachine:
    """Fit by stochastic gradients with a step size for each weight.

    Without both labels there is nothing to tell apart; the model then gives
    every text the share of label 1, or a half if there are no rows.
    """
    generator = np.random.Generator(np.random.PCG64(7))
    model = FactorisationMachine(
        np.zeros(WORD_SLOTS + STRUCTURE, dtype=np.float32),
        generator.normal(0, 0.01, (WORD_SLOTS + STRUCTURE, FACTORS)).astype(np.float32),
        np.zeros(STRUCTURE, dtype=np.float32),
        np.ones(STRUCTURE, dtype=np.float32),
    )
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model.weights[-1] = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        model.vectors[:] = 0
        return model
    # The last feature is the constant.
    model.centre[:-1] = structure[:, :-1].mean(axis=0)
    model.spread[:-1] = structure[:, :-1].std(axis=0) + 1e-3
    structure = model.scaled(structure)
    past = np.full((WORD_SLOTS + STRUCTURE, FACTORS + 1), 1e-6, dtype=np.float32)
    for _ in range(rounds):
        order = generator.permutation(len(labels))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            counts = np.array([len(slots[i]) for i in rows])
            bounds = np.concatenate([[0], np.cumsum(counts)])
            words = np.concatenate([slots[i] for i in rows])
            shape = structure[rows]
            raw, sums, value = model.parts(words, bounds, shape)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) / len(rows)
            scaled = error * value
            owner = np.repeat(np.arange(len(rows)), counts)
            used, place = np.unique(words, return_inverse=True)
            gradient = np.zeros((len(used) + STRUCTURE, FACTORS + 1), dtype=np.float32)
            gradient[: len(used), 0] = np.bincount(place, scaled[owner], len(used))
            for k in range(FACTORS):
                gradient[: len(used), k + 1] = np.bincount(
                    place, (scaled * sums[:, k])[owner], len(used)
                )
            own = np.bincount(place, (scaled * value)[owner], len(used))[:, None]
            gradient[: len(used), 1:] -= own * model.vectors[used]
            gradient[len(used) :, 0] = error @ shape
            gradient[len(used) :, 1:] = shape.T @ (error[:, None] * sums) - (
                error @ shape**2
            )[:, None] * model.vectors[WORD_SLOTS:]
            at = np.concatenate([used, WORD_SLOTS + np.arange(STRUCTURE)])
            past[at] += gradient**2
            change = step * gradient / np.sqrt(past[at])
            model.weights[at] -= change[:, 0]
            model.vectors[at] -= change[:, 1:]
    return model


def train(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> FactorisationMachine:
    """Fit on at most ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and quality (0 or 1); null labels are left out.
    """
    chosen = (
        labels.where("quality in (0, 1)").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def describe(batch: pa.RecordBatch, texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
        slots, bounds, structure = features(texts)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(2).cast(pa.int32()),
                pa.array([slots[a:b].astype(np.uint16).tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                pa.array([row.tobytes() for row in structure], pa.binary()),
            ],
            names=["doc_id", "quality", "slots", "structure"],
        )

    table = map_text(
        sample, describe, "doc_id bigint, quality int, slots binary, structure binary"
    ).toArrow().sort_by("doc_id")
    slots = [np.frombuffer(x, np.uint16).astype(np.int32) for x in table["slots"].to_pylist()]
    structure = np.frombuffer(b"".join(table["structure"].to_pylist()), np.float32)
    return fit(slots, structure.reshape(-1, STRUCTURE), table["quality"].to_numpy())


def text_scorer(spark: SparkSession, model: FactorisationMachine) -> Callable[..., Column]:
    """A function from a text column to its scores; null and empty texts have one too."""
    shared = spark.sparkContext.broadcast(
        (model.weights, model.vectors, model.centre, model.spread)
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        machine = FactorisationMachine(*shared.value)
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        found = [machine.scores(values) for _, values in text_chunks([batch], "text")]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return score


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, a fixed quarter by hash of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Score every document with a model that saw none of the held-out labels.

    Returns doc_id, held_out, score and predicted (1 if the score reaches
    ``threshold``), one row for each document. Labels teach only; they, the
    language, the source and the id are no features. Other columns are ignored.
    """
    model = train(documents, labels.where(~held_out(F.col("doc_id"))))
    score = text_scorer(documents.sparkSession, model)
    return documents.select("doc_id", score("text").alias("score")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
