"""Repair the structure of conversations with the fewest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. The cheapest way there is a shortest path over four states, so
each turn keeps one best path per state. Paths are held as a tree of steps with
reference counts. As soon as all surviving paths share a beginning, its edits are
final: they are written out and forgotten. So a conversation of any length streams
through a task, which holds only the part that is still open.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # for a turn that breaks off and is not deleted

# What a conversation has so far: nothing, a system turn, or a user or assistant turn last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
# The role that must come next, and the state it leads to.
NEXT = {EMPTY: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
INITIALS = {EMPTY: {"u": USER, "s": SYSTEM}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# DETOUR[y][x]: at most this much more, state y can go on to an end as cheaply as state x.
DETOUR = ((0, 0, 5, 0), (10, 0, 5, 10), (7, 5, 0, 5), (2, 0, 5, 0))

SPACE = " \t\n\x0b\x0c\r"
EDIT_SCHEMA = "conv_id {id}, step bigint, edit string, turn bigint, role string, text string"
REPORT_SCHEMA = (
    "conv_id {id}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string")


class Step:
    """Edits of one turn on a path: the step before it and how many steps or survivors hold on to it."""

    __slots__ = ("before", "edits", "holders")

    def __init__(self, before: Step | None, edits: tuple):
        self.before, self.edits, self.holders = before, edits, 0


def _release(step: Step | None) -> None:
    """Give up one hold on a step, and on those before it that nothing else needs."""
    while step is not None:
        step.holders -= 1
        if step.holders:
            return
        step = step.before


class Repair:
    """The repair of one conversation, turn by turn.

    ``write(edit, turn, role, text)`` gets every edit once it is final. Survivors
    are kept in the alphabetical order of their whole edit strings. No string
    of one is the beginning of another's, as both end with the same turn. So two
    equally cheap ways into a state compare as the paths they come from do.
    """

    def __init__(self, write: Callable):
        self.write = write
        self.root = Step(None, ())
        self.root.holders = 1
        self.paths = [(EMPTY, 0, self.root)]  # state, cost and last step, in alphabetical order

    def _advance(self, options: list[tuple]) -> None:
        """Take the best (cost, place of the path before, letters) into each state."""
        best: dict[int, tuple] = {}
        for option in options:
            state = option[0]
            if state not in best or option[1:4] < best[state][1:4]:
                best[state] = option
        kept = [o for o in best.values() if not any(best[y][1] + DETOUR[y][o[0]] < o[1] for y in best)]
        kept.sort(key=lambda o: o[2:4])
        paths = []
        for state, cost, place, _, edits in kept:
            before = self.paths[place][2]
            before.holders += 1
            step = Step(before, edits)
            step.holders = 1
            paths.append((state, cost, step))
        for _, _, step in self.paths:
            _release(step)
        self.paths = paths
        self._settle()

    def _settle(self) -> None:
        """Write out the beginning that all surviving paths share."""
        if self.root.holders > 1:
            return
        trail, step = [], self.paths[0][2]
        while step is not self.root:
            trail.append(step)
            step = step.before
        while trail and self.root.holders == 1:
            self.root = trail.pop()
            for edit in self.root.edits:
                self.write(*edit)
            self.root.before, self.root.edits = None, ()

    def _after_insert(self) -> Iterator[tuple]:
        for place, (state, cost, _) in enumerate(self.paths):
            yield place, state, cost, "", ()
            role, to = NEXT[state]
            yield place, to, cost + COST[INSERT], INSERT, ((INSERT, None, role, ""),)

    def add(self, turn, role: str, text: str, must_go: bool, truncated: bool) -> None:
        options = []
        for place, state, cost, letters, edits in self._after_insert():
            options.append((state, cost + COST[DELETE], place, letters + DELETE, (*edits, (DELETE, turn, None, None))))
            if must_go:
                continue
            cost += TRUNCATED_COST * truncated
            to = INITIALS[state].get((role or "")[:1])
            if to is not None:
                options.append((to, cost, place, letters + KEEP, (*edits, (KEEP, turn, role, text))))
            needed, to = NEXT[state]
            options.append((to, cost + COST[REROLE], place, letters + REROLE, (*edits, (REROLE, turn, needed, text))))
        self._advance(options)

    def end(self) -> int:
        """Write the remaining edits and return the cost of all."""
        ends = [o for o in self._after_insert() if o[1] in (EMPTY, ASSISTANT)]
        place, state, cost, letters, edits = min(ends, key=lambda o: (o[2], o[0], o[3]))
        self._advance([(state, cost, place, letters, edits)])
        return cost


def _ordered(turns: DataFrame, id_col: str) -> DataFrame:
    """Turns with their faults, each conversation together and in order."""
    rows = turns.select(
        F.col(id_col).alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("place"))
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE)), F.lit(1))
    # Spreading by conversation also brings equal turns together, so texts move once.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"), "place")
    fault = F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return rows.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "place")


class Edits:
    """Takes the turns of one conversation and adds its edits to ``out``."""

    def __init__(self, key, out: list):
        self.key, self.out, self.steps = key, out, 0
        self.repair = Repair(self.write)

    def write(self, edit: str, turn, role: str, text: str) -> None:
        self.out.append((self.key, self.steps, edit, turn, role, text))
        self.steps += 1

    def add(self, turn, role: str, text: str, fault: str) -> None:
        self.repair.add(turn, role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def end(self) -> None:
        self.repair.end()


class Report(Edits):
    """Takes the turns of one conversation and adds one row on its faults and repair to ``out``."""

    def __init__(self, key, out: list):
        super().__init__(key, out)
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.initial = None
        self.numbers = self.illegal = 0
        self.audit, self.digest, self.written = io.StringIO(), hashlib.sha256(), False

    def write(self, edit: str, turn, role: str, text: str) -> None:
        self.audit.write(edit)
        if edit != DELETE:
            self.digest.update(f"{chr(10) * self.written}{role}:{text}".encode())
            self.written = True

    def add(self, turn, role: str, text: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        initial = (role or " ")[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if fault:
            self.faults[fault] += 1
        super().add(turn, role, text, fault)

    def end(self) -> None:
        cost = self.repair.end()
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        self.out.append((self.key, gaps, *self.faults.values(), self.illegal, cost, self.audit.getvalue(), self.digest.hexdigest()))


def _repaired(turns: DataFrame, id_col: str, taker: type[Edits], schema: str) -> DataFrame:
    """Run every conversation of a sorted stream of turns through its own ``taker``."""
    ordered = _ordered(turns, id_col)
    schema = schema.format(id=ordered.schema["conv_id"].dataType.simpleString())
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        current = None

        def written() -> pa.RecordBatch:
            columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds.types)]
            out.clear()
            return pa.record_batch(columns, schema=kinds)

        for batch in batches:
            for key, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
                if current is None or current.key != key:
                    if current is not None:
                        current.end()
                    current = taker(key, out)
                current.add(*turn)
            yield written()
        if current is not None:
            current.end()
            yield written()

    return ordered.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The edits that repair each conversation, in order.

    ``turns`` has the columns ``turn``, ``role`` and ``text``; others are
    ignored. Turns are taken by number, those without one first; turns with the
    same number keep their input order. A turn is blank, or repeats the role and
    text of an earlier one (both are always deleted), or breaks off without
    ``.``, ``!`` or ``?``. Roles count by their first letter.

    Returns ``conv_id``, ``step`` (from 0), ``edit`` (``K`` keep, ``R`` change
    the role, ``D`` delete, ``I`` insert), the number of the ``turn`` concerned,
    and its ``role`` and ``text`` afterwards (null if deleted). Of equally cheap
    repairs, the first in alphabetical order of all its edits is taken. Rows
    without a conversation are taken as one.
    """
    return _repaired(turns, id_col, Edits, EDIT_SCHEMA)


def report_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row on the faults and the repair of each conversation.

    Takes the same input as ``repair_conversations``. ``gaps`` counts missing turn
    numbers, ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault, ``illegal`` counts neighbours whose roles may not follow each other.
    ``cost`` and ``audit`` are the price and the letters of the edits, and
    ``repaired_sha256`` is a digest of the repaired turns.
    """
    return _repaired(turns, id_col, Report, REPORT_SCHEMA)
