"""Score texts with an interpolated Kneser-Ney model of word pairs.

A token's probability is its discounted count after the token before, plus what the
discounts leave over times its probability regardless of context. That one rests on
how many different tokens it follows, is discounted likewise, and leaves a share for
unknown words. Three discounts, for counts of one, two and more, follow from how many
pairs and tokens have small counts.

Documents lie in blocks. A block sends each distinct pair and token once to the shard
of its hash, with its count in the block. Shards add up, keep sorted arrays of hashes
and numbers in files of the shared model folder, map them into memory and answer all
blocks from them. So no task needs the whole model, which grows with the documents, and
a frequent token is one entry for each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storage_ledger.llm.hash_arrays import HEADER, HashArrays, count_files, packed, unpacked
from storage_ledger.llm.tables import text_chunks
from storage_ledger.llm.words import BETWEEN_SPACES, mixed, words_of

#: Text of a block, and text whose pairs and tokens meet in one shard.
BLOCK_BYTES = 16 << 20
#: Stands for the end of a text, and so also before its first word.
END = np.uint64(0x5851F42D4C957F2D)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Pairs are told apart within their shard by the upper 48 bits of their hash.
_PAIR_SHIFT = np.uint64(16)
#: Numbers kept for a token: its count, the counts of pairs that it begins, how many of
#: those occur once, twice and more often, and how many tokens it follows.
TOKEN_NUMBERS = 6

_REQUEST = "shard bigint, block bigint, keys binary, numbers binary"
_ANSWER = "block bigint, kind string, shard bigint, numbers binary, sums binary"


class _Block:
    """The tokens of a block's documents, its distinct pairs and its distinct tokens."""

    def __init__(self, table: pa.Table) -> None:
        parts, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, texts in text_chunks(table.to_batches(), "text"):
            words = words_of(texts, BETWEEN_SPACES)
            tokens = np.full(len(words.hashes) + len(texts), END)
            tokens[np.arange(len(words.hashes)) + np.repeat(np.arange(len(texts)), words.counts)] = words.hashes
            parts.append(tokens)
            sizes.append(words.counts + 1)
        tokens, self.sizes = np.concatenate(parts), np.concatenate(sizes)
        self.learnt = np.repeat(table["learnt"].fill_null(False).to_numpy(), self.sizes)
        self.tokens, token = np.unique(tokens, return_inverse=True)
        self.token = token.astype(np.int32)  # Halves what a block takes.
        self.before = np.roll(self.token, 1)  # The last token of a block is an end.
        pairs = mixed(self.tokens[self.before] * _FACTOR + tokens)
        self.pairs, self.first, pair = np.unique(pairs, return_index=True, return_inverse=True)
        self.pair = pair.astype(np.int32)


def _dealt(keys: np.ndarray, shards: int) -> list[np.ndarray]:
    """Which of the keys each shard has."""
    shard = (keys % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    return np.split(order, np.searchsorted(shard[order], np.arange(1, shards)))


def _requests(table: pa.Table, keys: np.ndarray, shift: np.uint64, numbers: np.ndarray, shards: int) -> pa.Table:
    """A row for every shard, also without keys, as its sums are needed everywhere."""
    dealt = _dealt(keys, shards)
    return pa.table(
        {
            "shard": pa.array(range(shards), pa.int64()),
            "block": pa.array([table["block"][0].as_py()] * shards, pa.int64()),
            "keys": pa.array([packed(keys[at] >> shift, ascending=True) for at in dealt], pa.binary()),
            "numbers": pa.array([packed(numbers[:, at].ravel()) for at in dealt], pa.binary()),
        }
    )


def small_counts(counts: np.ndarray) -> list[int]:
    """How many of the counts are 1, 2, 3 and 4."""
    return [int((counts == k).sum()) for k in range(1, 5)]


def discounts(one: float, two: float, three: float, four: float) -> np.ndarray:
    """What to take off a count of 0, 1, 2 and more, from how many have 1 to 4.

    Where too few counts are small, 0.5, 1 and 1.5 are taken off.
    """
    usual = np.array([0, 0.5, 1, 1.5])
    if not (one and two and three):
        return usual
    share = one / (one + 2 * two)
    found = np.array([0, 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three])
    return found if ((found >= 0) & (found <= range(4))).all() else usual


def _probabilities(b: _Block, pairs: np.ndarray, tokens: np.ndarray, pair_sums: np.ndarray, token_sums: np.ndarray) -> np.ndarray:
    """Of the second token of each distinct pair of a block, after the first."""
    _, distinct, followed = token_sums[:3]
    off, off_token = discounts(*pair_sums[:4]), discounts(*token_sums[3:7])
    alone = np.full(len(b.tokens), 1 / (distinct + 1))
    if followed:
        once, twice = token_sums[3:5]
        left = off_token[1:] @ [once, twice, distinct - once - twice] / followed
        alone = (tokens[5] - off_token[np.minimum(tokens[5], 3)]) / followed + left * alone
    total = np.maximum(tokens[1], 1)
    left = np.where(tokens[1] > 0, off[1:] @ tokens[2:5] / total, 1)
    before, after = b.before[b.first], b.token[b.first]
    return (pairs - off[np.minimum(pairs, 3)]) / total[before] + left[before] * alone[after]


def score_documents(documents: DataFrame, model: str, learnt: Column | None = None) -> DataFrame:
    """The log10 probability of each document's text.

    With ``learnt``, the model is first learnt from the rows where that holds, and kept
    in the folder ``model``, which all workers must reach. Without it, the model that
    the folder holds is used. Tokens are words between ASCII white space with A-Z
    lower-cased, and then one end; a null or empty text has only the end. Returns
    doc_id, n_tokens, n_known (tokens that the model has met), train_tokens (all that it
    learnt from), base_score (with each token alone, by its count plus one) and score, one
    row for each row. Repeated rows count each time. Without anything learnt every token
    has probability 1. Other columns are ignored.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    learns = learnt is not None
    shards = blocks if learns else count_files(model, "pairs")
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
    chosen = (learnt if learns else F.lit(False)).alias("learnt")
    # One shuffle of the texts serves all three passes over them.
    texts = documents.select("doc_id", "text", chosen, block).repartition("block")

    def ask_for_pairs(table: pa.Table) -> pa.Table:
        b = _Block(table)
        counts = np.bincount(b.pair[b.learnt], minlength=len(b.pairs))
        return _requests(table, b.pairs, _PAIR_SHIFT, counts[None], shards)

    def ask_for_tokens(table: pa.Table, answers: pa.Table) -> pa.Table:
        b = _Block(table)
        found = _collected(answers, "pairs", b.pairs, 1, shards)[0][0]
        counts, mine = found // 2, np.flatnonzero((found % 2 == 1) & (found > 1))
        before, after, counts = b.before[b.first[mine]], b.token[b.first[mine]], counts[mine]
        each = lambda at, values=None: np.bincount(at, values, minlength=len(b.tokens))
        numbers = [each(b.token[b.learnt]), each(before, counts)]
        numbers += [each(before[which]) for which in (counts == 1, counts == 2, counts > 2)]
        return _requests(table, b.tokens, np.uint64(0), np.stack([*numbers, each(after)]).astype(np.uint64), shards)

    def settle(kind: str, columns: int):
        def answer(table: pa.Table) -> pa.Table:
            table = table.sort_by("block")
            name = f"{kind}-{table['shard'][0].as_py()}"
            asked = [unpacked(keys, ascending=True) for keys in table["keys"].to_pylist()]
            ends = np.cumsum([len(keys) for keys in asked])
            first = np.zeros(ends[-1], dtype=np.int64)
            if learns:
                numbers = [unpacked(data).reshape(columns, -1) for data in table["numbers"].to_pylist()]
                keys, at, place = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
                first[at] = 1  # One block alone passes on what a pair adds to its tokens.
                added = np.concatenate(numbers, axis=1)
                total = np.stack([np.bincount(place, row, minlength=len(keys)) for row in added])
                met = total[0] > 0
                sums = small_counts(total[0])
                if kind == "tokens":
                    sums = [total[0].sum(), met.sum(), total[5].sum(), *small_counts(total[5])]
                HashArrays(keys[met], total[:, met], np.array(sums, dtype=float)).save(model, name)
            known = HashArrays.load(model, name, columns)
            numbers = [known.find(keys) for keys in asked]
            if kind == "pairs":
                numbers = [2 * found + own for found, own in zip(numbers, np.split(first, ends[:-1]))]
            return pa.table(
                {
                    "block": table["block"], "kind": pa.array([kind] * len(asked), pa.string()), "shard": table["shard"],
                    "numbers": pa.array([packed(found.ravel()) for found in numbers], pa.binary()),
                    "sums": pa.array([known.sums.tobytes()] * len(asked), pa.binary()),
                }
            )

        return answer

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        b = _Block(table)
        pairs, pair_sums = _collected(answers, "pairs", b.pairs, 1, shards)
        tokens, token_sums = _collected(answers, "tokens", b.tokens, TOKEN_NUMBERS, shards)
        likely = np.log10(_probabilities(b, pairs[0] // 2, tokens, pair_sums, token_sums))
        alone = np.log10(tokens[0] + 1) - np.log10(token_sums[0] + token_sums[1] + 1)
        each = lambda values: np.add.reduceat(values, np.cumsum(b.sizes) - b.sizes)
        return pa.table(
            {
                "doc_id": table["doc_id"].cast(pa.int64()), "n_tokens": b.sizes, "n_known": each((tokens[0] > 0).astype(np.int64)[b.token]),
                "train_tokens": np.full(len(b.sizes), int(token_sums[0])),
                "base_score": each(alone[b.token]), "score": each(likely[b.pair]),
            }
        )

    by_block = texts.groupBy("block")
    pairs = by_block.applyInArrow(ask_for_pairs, _REQUEST).groupBy("shard").applyInArrow(settle("pairs", 1), _ANSWER)
    tokens = by_block.cogroup(pairs.groupBy("block")).applyInArrow(ask_for_tokens, _REQUEST)
    tokens = tokens.groupBy("shard").applyInArrow(settle("tokens", TOKEN_NUMBERS), _ANSWER)
    return by_block.cogroup(pairs.unionByName(tokens).groupBy("block")).applyInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )


def _collected(answers: pa.Table, kind: str, keys: np.ndarray, columns: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of each key, and the sums over all shards."""
    found, sums = np.zeros((columns, len(keys)), dtype=np.int64), np.zeros(HEADER)
    dealt = _dealt(keys, shards)
    rows = answers.filter(pa.compute.equal(answers["kind"], kind)).sort_by("shard")
    for shard, numbers, part in zip(*(rows[name].to_pylist() for name in ("shard", "numbers", "sums"))):
        found[:, dealt[shard]] = unpacked(numbers).astype(np.int64).reshape(columns, -1)
        sums += np.frombuffer(part)
    return found, sums
