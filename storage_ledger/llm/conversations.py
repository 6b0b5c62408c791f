"""Repair the structure of chat conversations at the least cost.

A sound conversation is empty, or users and assistants take turns, a user first and
an assistant last, after one system turn at most. Rows can be kept, given the role
of user or assistant, or deleted, and empty turns can be inserted.

The edits are found by interval parsing. The grammar is in Chomsky normal form: a
symbol stands for what leads from one state of a conversation to another, and is made
of two symbols that meet in a state between. A span of rows has a cell with the
cheapest edits for each symbol, insertions before and after included. As there is a
symbol for every two states, any one split of a span gives its best cell, so cells are
combined from the bottom up, each round doubling the length of the spans. Parts
of a long conversation are parsed in several tasks, and their cells then combined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storage_ledger.llm.tables import arrow_schema, stored

BLANKS = " \t\n\x0b\x0c\r"
RETAG_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: What follows each state on a turn of a system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
_ENDS = (START, ASSISTANT)

#: Cheapest (cost, edits) by (state before, state after).
Cell = dict[tuple[int, int], tuple[int, str]]


def _cheapest(options: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for states, found in options:
        if states not in cell or found < cell[states]:
            cell[states] = found
    return cell


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans.

    Edits of equal cost never start with one another, so the first in order of two
    stays first whatever follows.
    """
    return _cheapest(
        ((a, d), (cost + more, edits + further))
        for (a, b), (cost, edits) in left.items()
        for (c, d), (more, further) in right.items()
        if b == c
    )


def _insertions() -> Cell:
    """The cheapest insertions between any two states."""
    none: Cell = {(state, state): (0, "") for state in range(4)}
    one = {(a, b): (INSERT_COST, "I") for (a, role), b in _NEXT.items() if role in "ua"}
    closure = none
    for _ in range(3):
        closure = _cheapest([*none.items(), *combined(closure, none | one).items()])
    return closure


INSERTIONS = _insertions()

_PART = (
    "conv_id bigint, part bigint, cell array<struct<before: int, after: int, cost: bigint, edits: string>>,"
    " first string, last string, illegal bigint"
)
_EDITS = "conv_id bigint, cost bigint, audit string, illegal bigint"
_REPAIRED = "conv_id bigint, seq bigint, edit string, role string, text string"


def _row(kind: str) -> Cell:
    """The cell of a single row."""
    edits: list[tuple[tuple[int, int], tuple[int, str]]] = [((s, s), (DELETE_COST, "D")) for s in range(4)]
    if kind != "x":
        extra = TRUNCATED_COST if kind.isupper() else 0
        for (before, role), after in _NEXT.items():
            if role == kind.lower():
                edits.append(((before, after), (extra, "K")))
            if role in "ua":
                edits.append(((before, after), (extra + RETAG_COST, "R")))
    return combined(combined(INSERTIONS, _cheapest(edits)), INSERTIONS)


def parsed(kinds: str) -> Cell:
    """The cell of a span of rows, a letter each.

    x must be deleted; others are the initial of the role, or o for any other role,
    in upper case if the text is truncated.
    """
    rows = {kind: _row(kind) for kind in set(kinds)}
    cells = [rows[kind] for kind in kinds] or [INSERTIONS]
    while len(cells) > 1:
        cells = [combined(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def cheapest_edits(cell: Cell) -> tuple[int, str]:
    """Cost and edits that make a sound conversation of a span."""
    return min(cell[START, end] for end in _ENDS if (START, end) in cell)


def marked_turns(turns: DataFrame) -> DataFrame:
    """The rows of ``turns`` in order, with their first fault.

    Returns conv_id, place (ascending within a conversation), turn, role, text, fault
    (blank, duplicate, truncated or null) and kind (see ``parsed``). Rows are ordered
    by turn, nulls first, then role and text. A null role or text counts as a blank.
    A text is blank if it has no character but ASCII white space, a duplicate if an
    earlier row has its role and text, and truncated if it ends without one of ``.!?``.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    end = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault = (
        F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(*".!?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin(*"sua"), initial).otherwise("o")
    kind = (
        F.when(F.col("fault").isin("blank", "duplicate"), "x")
        .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    )
    return (
        rows.withColumn("copy", copy).withColumn("fault", fault)
        .orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")
        .select("conv_id", F.monotonically_increasing_id().alias("place"), "turn", "role", "text", "fault", kind.alias("kind"))
    )


def _illegal(initials: Iterable[str]) -> int:
    """How many adjacent turns can't follow one another."""
    found = list(initials)
    return sum(x + y not in ("su", "ua", "au") for x, y in zip(found, found[1:]))


def _edits(marked: DataFrame) -> DataFrame:
    """Cost and edits (audit) of each conversation, and its illegal changes of role."""
    part_schema, edit_schema = arrow_schema(_PART), arrow_schema(_EDITS)
    # A task sorted at most one part of a conversation.
    part = F.shiftright("place", 33)
    letters = F.array_sort(F.collect_list(F.struct("place", "kind", F.substring("role", 1, 1).alias("initial"))))
    parts = marked.groupBy("conv_id", part.alias("part")).agg(letters.alias("rows")).select(
        "conv_id", "part", F.array_join("rows.kind", "").alias("kinds"),
        F.transform("rows.initial", lambda x: F.when(x == "", " ").otherwise(x)).alias("initials"),
    )

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                initials = row["initials"]
                cell = [
                    {"before": a, "after": b, "cost": cost, "edits": edits}
                    for (a, b), (cost, edits) in parsed(row["kinds"]).items()
                ]
                rows.append(
                    {
                        "conv_id": row["conv_id"], "part": row["part"], "cell": cell,
                        "first": initials[0], "last": initials[-1], "illegal": _illegal(initials),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, part_schema)

    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                found = [
                    {(c["before"], c["after"]): (c["cost"], c["edits"]) for c in part["cell"]} for part in row["parts"]
                ]
                cost, audit = cheapest_edits(reduce(combined, found))
                between = [(x["last"], y["first"]) for x, y in zip(row["parts"], row["parts"][1:])]
                illegal = sum(part["illegal"] for part in row["parts"]) + sum(map(_illegal, between))
                rows.append({"conv_id": row["conv_id"], "cost": cost, "audit": audit, "illegal": illegal})
            yield pa.RecordBatch.from_pylist(rows, edit_schema)

    cells = parts.mapInArrow(parse, _PART)
    together = F.array_sort(F.collect_list(F.struct("part", "cell", "first", "last", "illegal"))).alias("parts")
    return cells.groupBy("conv_id").agg(together).mapInArrow(combine, _EDITS)


def _with_edits(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations."""
    schema = arrow_schema(_REPAIRED)
    # Each conversation's edits come before its rows.
    audits = edits.select("conv_id", F.lit(-1).cast("bigint").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    together = audits.unionByName(marked.select("conv_id", "place", "role", "text"))

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, turns, done, system = "", 0, 0, 0
        for batch in batches:
            rows: list[dict] = []

            def add(conv_id: int, edit: str, role: str | None = None, text: str = "") -> None:
                nonlocal turns, system
                if turns == 0:
                    system = int(role is not None and role.startswith("s"))
                role = role or ("assistant" if (turns - system) % 2 else "user")
                rows.append({"conv_id": conv_id, "seq": turns, "edit": edit, "role": role, "text": text})
                turns += 1

            def insert(conv_id: int) -> None:
                nonlocal done
                while audit[done : done + 1] == "I":
                    add(conv_id, "I")
                    done += 1

            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place < 0:
                    audit, turns, done, system = text, 0, 0, 0
                else:
                    edit = audit[done]
                    done += 1
                    if edit != "D":
                        add(conv_id, edit, role if edit == "K" else None, text)
                insert(conv_id)
            yield pa.RecordBatch.from_pylist(rows, schema)

    return together.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(repair, _REPAIRED)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the turns of the repaired ones.

    ``turns`` has conv_id, turn, role and text; see ``marked_turns`` for the order of
    rows, nulls and faults. Blank and duplicate rows are deleted. The report has
    conv_id, gaps (missing turn numbers), the numbers of blank, duplicate and truncated
    rows, illegal (turns that can't follow the one before), cost, and audit: the edits
    in order, K for keep, R for another role, D for delete, I for insert; of equally
    cheap ones the first in order. The turns have conv_id, seq from 0, edit, role and
    text, with each conversation's in order in one partition. An empty table gives two
    empty ones. Other columns are ignored.
    """
    marked = stored(marked_turns(turns), "marked_turns")
    edits = stored(_edits(marked), "edits")
    number = lambda fault: F.count_if(F.col("fault").eqNullSafe(fault)).alias(fault)
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).alias("gaps"), number("blank"), number("duplicate"), number("truncated")
    )
    report = faults.join(edits, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    return report, _with_edits(marked, edits)


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as lines of ``role:text``, with no break at the end.

    ``turns`` holds each conversation in order in one partition, as the repaired ones
    do, so it is read as a stream and never held as a whole.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            found: list[tuple[int, str]] = []
            for conv_id, seq, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if seq == 0:
                    if state is not None:
                        found.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield rows(found)
        if state is not None:
            yield rows([(current, state.hexdigest())])

    def rows(found: list[tuple[int, str]]) -> pa.RecordBatch:
        ids, digests = ([x[i] for x in found] for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "sha256"])

    return turns.select("conv_id", "seq", "role", "text").mapInArrow(digest, "conv_id bigint, sha256 string")
