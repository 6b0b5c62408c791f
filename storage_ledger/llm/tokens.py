"""Token ids of many texts, encoding each distinct word once.

Byte-level BPE splits a text into words by character class and encodes each
word on its own. Here the words of a whole slice of texts are found with array
operations, and only words that the worker hasn't seen lately go through the
tokenizer.
"""

from __future__ import annotations

import os
import re
import unicodedata
from itertools import chain

import numpy as np

from storage_ledger.llm.words import mixed, powers

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
#: Unicode's White_Space.
_WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that form a word of their own after an apostrophe.
_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
_CACHE_SLOTS = 1 << 20


def _character_classes() -> np.ndarray:
    groups = {"L": _LETTER, "N": _NUMBER}
    classes = np.fromiter(
        (groups.get(unicodedata.category(chr(code))[0], _OTHER) for code in range(0x110000)),
        dtype=np.uint8, count=0x110000,
    )
    classes[_WHITE] = _SPACE
    return classes


class BytePairEncoder:
    """A ``tokenizers`` file of the byte-level BPE kind, with a cache of words."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [str(x) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.classes = _character_classes()
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(_CACHE_SLOTS, dtype=np.uint64)
        self.starts = np.zeros(_CACHE_SLOTS, dtype=np.int64)
        self.lengths = np.zeros(_CACHE_SLOTS, dtype=np.int64)
        self.pool = np.zeros(_CACHE_SLOTS, dtype=np.uint32)
        self.used = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens around them."""
        special = [bool(self.added and self.added.search(text)) for text in texts]
        plain = self._encode_plain(["" if odd else text for text, odd in zip(texts, special)])
        return [
            np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
            if odd else ids
            for text, ids, odd in zip(texts, plain, special)
        ]

    def _word_starts(self, codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Where words start; texts are joined, and each starts a word."""
        classes = self.classes[codes]
        first = np.zeros(len(codes) + 1, dtype=bool)
        first[text_starts] = True
        change = np.diff(classes, prepend=classes[:1] + 1) != 0
        change |= first[:-1]
        space = classes == _SPACE
        after_space = np.zeros(len(codes), dtype=bool)
        after_space[1:] = space[:-1]
        # A word takes one blank before it; other white space that a word
        # follows leaves its last character to a word of its own.
        enters = change & ~space & after_space & ~first[:-1]
        places = np.flatnonzero(enters)
        blank = codes[places - 1] == 0x20
        change[places[blank]] = False
        change[places - 1] = True
        # An apostrophe with an ending, unless a blank comes before it.
        quotes = np.flatnonzero((codes == 0x27) & change)
        for place in quotes.tolist():
            following = codes[place + 1 : place + 3]
            word = "".join(map(chr, following.tolist()))
            for ending in _ENDINGS:
                if word.startswith(ending) and not first[place + 1 : place + 1 + len(ending)].any():
                    after = place + 1 + len(ending)
                    change[place + 1 : after] = False
                    if after < len(codes) and not space[after]:
                        change[after] = True
                    break
        return np.flatnonzero(change)

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        joined = "".join(texts)
        sizes = np.array([len(text) for text in texts])
        if not joined:
            return [np.zeros(0, dtype=np.uint32) for _ in texts]
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        text_starts = np.cumsum(sizes) - sizes
        starts = self._word_starts(codes, text_starts)
        lengths = np.diff(starts, append=len(codes))
        place = np.arange(len(codes)) - np.repeat(starts, lengths)
        terms = (codes.astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[place]
        hashes = mixed(np.add.reduceat(terms, starts))
        slots = (hashes >> np.uint64(44)).astype(np.int64)
        known = self.keys[slots] == hashes
        id_starts, id_lengths = self.starts[slots], self.lengths[slots]
        missing = np.flatnonzero(~known)
        if len(missing):
            distinct, example, which = np.unique(
                hashes[missing], return_index=True, return_inverse=True
            )
            example = missing[example]
            words = [
                joined[start : start + length]
                for start, length in zip(starts[example].tolist(), lengths[example].tolist())
            ]
            new = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            counts = np.array([len(ids) for ids in new])
            flat = np.array(list(chain.from_iterable(new)), dtype=np.uint32)
            if self.used + len(flat) > len(self.pool):
                more = np.zeros(len(self.pool) + len(flat), dtype=np.uint32)
                self.pool = np.concatenate([self.pool[: self.used], more])
            self.pool[self.used : self.used + len(flat)] = flat
            new_starts = self.used + np.cumsum(counts) - counts
            self.used += len(flat)
            id_starts[missing], id_lengths[missing] = new_starts[which], counts[which]
            slots = (distinct >> np.uint64(44)).astype(np.int64)
            slots, last = np.unique(slots, return_index=True)
            self.keys[slots], self.starts[slots] = distinct[last], new_starts[last]
            self.lengths[slots] = counts[last]
        ends = np.cumsum(id_lengths)
        shift = np.repeat(id_starts - (ends - id_lengths), id_lengths)
        ids = self.pool[np.arange(len(shift)) + shift]
        cuts = np.searchsorted(starts, text_starts)
        id_cuts = np.concatenate([[0], ends])[cuts]
        if self.used > 8 * _CACHE_SLOTS:
            self._clear()
        return np.split(ids, id_cuts[1:])
