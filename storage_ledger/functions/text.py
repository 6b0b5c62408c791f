"""String predicates with the exact semantics the collection job relies on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace for a blank test: tab, LF, VT, FF, CR,
# the four information separators U+001C to U+001F, and the Unicode space,
# line and paragraph separators except the no-break spaces U+00A0, U+2007 and
# U+202F. This is Java's Character.isWhitespace. Inclusive code point ranges:
WHITESPACE_RANGES = [
    (0x0009, 0x000D),
    (0x001C, 0x001F),
    (0x0020, 0x0020),
    (0x1680, 0x1680),
    (0x2000, 0x2006),
    (0x2008, 0x200A),
    (0x2028, 0x2029),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
]
WHITESPACE_CHARS = frozenset(
    chr(code) for low, high in WHITESPACE_RANGES for code in range(low, high + 1)
)
WHITESPACE_CLASS = "".join(
    rf"\x{{{low:04X}}}" if low == high else rf"\x{{{low:04X}}}-\x{{{high:04X}}}"
    for low, high in WHITESPACE_RANGES
)

# A value is blank when it is empty or holds only those characters. \A and \z
# anchor at the very ends; $ would also match before a final line terminator.
BLANK_PATTERN = r"\A[" + WHITESPACE_CLASS + r"]*\z"

# Label value used when a series lacks a label.
UNKNOWN = "unknown"


def is_blank(value: Column) -> Column:
    """True when ``value`` is null, empty or only whitespace."""
    return value.isNull() | value.rlike(BLANK_PATTERN)


def is_blank_text(value: str | None) -> bool:
    """Driver-side twin of ``is_blank`` for parameters such as a project id."""
    return value is None or all(ch in WHITESPACE_CHARS for ch in value)


def label_or_unknown(label: Column) -> Column:
    """The label value verbatim, or ``unknown`` when the label is missing."""
    return F.coalesce(label, F.lit(UNKNOWN))
