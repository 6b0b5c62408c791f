"""Words of many texts at once, as 64-bit hashes in flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _table(separators: list[range]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for span in separators:
        table[span.start : span.stop] = False
    return table


#: Bytes of words of letters and digits: ASCII digits and lower-case letters,
#: and everything outside ASCII.
ALPHANUMERIC = _table([range(0x00, 0x30), range(0x3A, 0x61), range(0x7B, 0x80)])
#: Bytes of words between ASCII white space.
BETWEEN_SPACES = _table([range(0x09, 0x0E), range(0x20, 0x21)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(count: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The first ``count`` powers of an odd number, modulo 2**64."""
    table = np.full(count, base, dtype=np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table)


@dataclass
class Words:
    """The words of some texts in order; text i has bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def words_of(texts: list[bytes | None], word_bytes: np.ndarray = ALPHANUMERIC) -> Words:
    """Lower-case A-Z and hash each maximal run of ``word_bytes``.

    A null text has no words. Equal words get equal hashes in every process.
    """
    joined = b" ".join(text or b"" for text in texts) + b" "
    data = np.frombuffer(joined.translate(_LOWER), dtype=np.uint8)
    inside = word_bytes[data].view(np.int8)
    steps = np.diff(inside, prepend=np.int8(0))
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    text_ends = np.cumsum([len(text or b"") + 1 for text in texts])
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    if not len(starts):
        return Words(np.zeros(0, dtype=np.uint64), bounds)
    lengths = ends - starts
    place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    terms = (data[inside.view(bool)].astype(np.uint64) + np.uint64(1)) * powers(
        int(lengths.max())
    )[place]
    return Words(mixed(np.add.reduceat(terms, np.cumsum(lengths) - lengths)), bounds)
