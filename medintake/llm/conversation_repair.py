"""Repair of conversations whose turns don't follow one another as they should.

A sound conversation is empty, or holds an optional system turn and then pairs
of a user turn and an assistant turn.  A generalised LR parser reads the turns
of a damaged one in order and tries every edit at once: keep a turn, give it
the other role, delete it, or insert an empty turn.  Where two ways of editing
reach the same top of the parse stack, the cheaper one stays, and on ties the
one whose edits come first in the alphabet, because both can go on in the same
ways.

Turns stream through a task in order.  Edits on which all remaining ways agree
are written out at once, so memory does not grow with the conversation.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICES = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}

#: Added when a turn that breaks off stays.
TRUNCATED_PRICE = 3

ROLES = {"u": "user", "a": "assistant"}

#: First letters of roles that may follow each other.
LEGAL = ("su", "ua", "au")

# Parse table of: conversation -> nothing | pairs; pairs -> pair | s pair | pairs pair; pair -> u a.
# States: 0 start, 1 after s, 2 after pairs, 3 after u, 4 to 7 end a rule.
SHIFT = {(0, "s"): 1, (0, "u"): 3, (1, "u"): 3, (2, "u"): 3, (3, "a"): 4}
REDUCE = {4: ("pair", 2), 5: ("pairs", 1), 6: ("pairs", 2), 7: ("pairs", 2)}
GO_TO = {(0, "pair"): 5, (1, "pair"): 6, (2, "pair"): 7, (0, "pairs"): 2}
ACCEPTING = (0, 2)

#: From another top, the same turns cost at most this much more: a pair inserted and a system turn deleted.
BRIDGE = 2 * PRICES[INSERT] + PRICES[DELETE]

#: Turns held back before the edits that all ways share are written out.
HELD_BACK = 256

EDITS = T.StructType(
    [
        T.StructField("step", T.LongType()),
        T.StructField("edit", T.StringType()),
        T.StructField("old_role", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("fault", T.StringType()),
        T.StructField("price", T.IntegerType()),
    ]
)


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


def push(stack: tuple[int, ...], symbol: str) -> tuple[int, ...] | None:
    """The stack after reading ``symbol``, or None where the grammar has no place for it."""
    state = SHIFT.get((stack[-1], symbol))
    if state is None:
        return None
    stack += (state,)
    while stack[-1] in REDUCE:
        name, length = REDUCE[stack[-1]]
        stack = stack[:-length]
        stack += (GO_TO[stack[-1], name],)
    return stack


class Repair:
    """The cheapest edits of one conversation, read turn by turn."""

    def __init__(self) -> None:
        # By top of the stack: cost, edits since the last ones written out, and the stack.
        self.tops = {0: (0, "", (0,))}
        self.waiting: list[Turn] = []
        self.written = (0,)  # the stack after the edits written out
        self._insert()

    @staticmethod
    def _offer(tops: dict, cost: int, edits: str, stack: tuple[int, ...] | None) -> bool:
        if stack is None or (stack[-1] in tops and tops[stack[-1]][:2] <= (cost, edits)):
            return False
        tops[stack[-1]] = (cost, edits, stack)
        return True

    def _insert(self) -> None:
        """Let every top go on with inserted turns as far as that is cheapest."""
        changed = True
        while changed:
            changed = False
            for cost, edits, stack in list(self.tops.values()):
                for symbol in ROLES:
                    changed |= self._offer(self.tops, cost + PRICES[INSERT], edits + INSERT, push(stack, symbol))

    def add(self, turn: Turn) -> Iterator[tuple[str, str | None, Turn | None]]:
        """Read the next turn; gives the edits that are certain by now."""
        after: dict = {}
        stays = turn.fault not in ("blank", "duplicate")
        extra = TRUNCATED_PRICE if turn.fault == "truncated" else 0
        for cost, edits, stack in self.tops.values():
            self._offer(after, cost + PRICES[DELETE], edits + DELETE, stack)
            if stays:
                self._offer(after, cost + extra, edits + KEEP, push(stack, turn.role[:1]))
                for symbol in ROLES:
                    self._offer(after, cost + extra + PRICES[REROLE], edits + REROLE, push(stack, symbol))
        limit = min(cost for cost, _, _ in after.values()) + BRIDGE
        self.tops = {top: way for top, way in after.items() if way[0] <= limit}
        self._insert()
        self.waiting.append(turn)
        if len(self.waiting) >= HELD_BACK:
            shared = len(os.path.commonprefix([edits for _, edits, _ in self.tops.values()]))
            if shared:
                yield from self._write(next(iter(self.tops.values()))[1][:shared])
                self.tops = {top: (cost, edits[shared:], stack) for top, (cost, edits, stack) in self.tops.items()}

    def end(self) -> Iterator[tuple[str, str | None, Turn | None]]:
        """The remaining edits of the cheapest way that ends a conversation."""
        yield from self._write(min(self.tops[top][:2] for top in ACCEPTING if top in self.tops)[1])

    def _write(self, edits: str) -> Iterator[tuple[str, str | None, Turn | None]]:
        """Each edit with the role it leaves and the turn it concerns."""
        used = 0
        for edit in edits:
            turn = None
            if edit != INSERT:
                turn, used = self.waiting[used], used + 1
            if edit == DELETE:
                yield edit, None, turn
                continue
            # The grammar leaves one role for a turn that is inserted or changed.
            symbol = turn.role[:1] if edit == KEEP else next(s for s in ROLES if push(self.written, s))
            self.written = push(self.written, symbol)
            yield edit, turn.role if edit == KEEP else ROLES[symbol], turn
        del self.waiting[:used]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The edits of all conversations of one partition, whose turns come in order."""
    repair, conv_id, step = None, None, 0

    def numbered(edits: Iterator[tuple]) -> Iterator[tuple]:
        nonlocal step
        for edit, role, turn in edits:
            place, old_role, text, fault = turn or (None, None, "", None)
            price = PRICES[edit] + (TRUNCATED_PRICE if fault == "truncated" and edit != DELETE else 0)
            yield conv_id, place, step, edit, old_role, role, text, fault, price
            step += 1

    for part in batches:
        columns = [part.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "fault")]
        for found_id, *turn in zip(*columns, strict=True):
            if repair is None or found_id != conv_id:
                if repair:
                    yield from numbered(repair.end())
                repair, conv_id, step = Repair(), found_id, 0
            yield from numbered(repair.add(Turn(*turn)))
    if repair:
        yield from numbered(repair.end())


def _edits(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    size = 0
    for row in _read(batches):
        rows.append(row)
        size += len(row[6])
        if len(rows) >= 4096 or size >= 1 << 23:
            yield _batch(rows, schema)
            rows, size = [], 0
    yield _batch(rows, schema)


def _batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault`` with the rows of each conversation together and in order.

    ``fault`` is ``blank`` (nothing but white space), ``duplicate`` (an earlier
    turn has this role and text), ``truncated`` (does not end a sentence) or
    null.  Turns are ordered by ``turn``, nulls first, then by role and text.
    Null roles and texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    # One shuffle: both the search for repeats and the final order keep conversations whole.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(trimmed, -1, 1).isin(*SENTENCE_ENDS), "truncated")
    )
    ordered = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    return ordered.select("conv_id", "turn", "role", "text", "fault")


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation of ``turns (conv_id, turn, role, text)`` sound.

    One row for each edit, ``step`` counting from 0: ``edit`` is K (keep), R
    (other role), D (delete) or I (insert), ``role`` is null for deleted turns,
    and ``old_role`` and ``turn`` are null for inserted ones.  The repaired
    conversation is the rows that have a role.  Blank and repeated turns always
    go; :func:`find_faults` says what these are and how nulls count.  Other
    columns are left out.  A role is known by its first letter, and turns of
    unknown roles are changed or deleted.  Rows of a conversation stay together
    and in order within a partition.
    """
    rows = find_faults(turns)
    types = {name: rows.schema[name].dataType for name in ("conv_id", "turn")}
    schema = T.StructType([*[T.StructField(name, kind) for name, kind in types.items()], *EDITS.fields])
    return rows.mapInArrow(partial(_edits, schema=to_arrow_schema(schema)), schema)


class Summary:
    """Counts over the edits of one conversation, added in order."""

    def __init__(self, conv_id) -> None:
        self.conv_id = conv_id
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.initial = None
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.separator = ""

    def add(self, turn, edit, old_role, role, text, fault, price) -> None:
        self.audit.append(edit)
        self.cost += price
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            self.illegal += self.initial is not None and self.initial + old_role[:1] not in LEGAL
            self.initial = old_role[:1]
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        if role is not None:
            self.digest.update(f"{self.separator}{role}:{text}".encode())
            self.separator = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        counts = (gaps, *self.faults.values(), self.illegal, self.cost)
        return self.conv_id, *counts, "".join(self.audit), self.digest.hexdigest()


def _summaries(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    current = None
    for part in batches:
        done = []
        columns = [part.column(name).to_pylist() for name in ("conv_id", "step", "turn", *EDITS.fieldNames()[1:])]
        for conv_id, step, *edit in zip(*columns, strict=True):
            if step == 0:
                if current:
                    done.append(current.row())
                current = Summary(conv_id)
            current.add(*edit)
        yield _batch(done, schema)
    if current:
        yield _batch([current.row()], schema)


def summarize(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and a digest of what it became.

    ``edits`` comes straight from :func:`repair`.  Returns ``conv_id``, ``gaps``
    (numbers missing between the first and last turn), the faults found,
    ``illegal`` (neighbouring turns whose roles may not follow each other),
    ``cost``, ``audit`` (the edits as one word) and ``repaired_sha256`` (of the
    repaired turns as lines ``role:text``).
    """
    schema = T.StructType([edits.schema["conv_id"]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, T.LongType())
    schema = schema.add("audit", T.StringType()).add("repaired_sha256", T.StringType())
    return edits.mapInArrow(partial(_summaries, schema=to_arrow_schema(schema)), schema)
