"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user
turn and an assistant turn.  Each turn is kept (K), gets another role (R) or is deleted
(D), and empty turns may be inserted (I).  The letters of the edits, in order, are the
conversation's audit.

The cheapest edits are a shortest path: its nodes are the last role so far, its steps the
edits.  The weight of a path is one integer.  The high digits hold the cost.  The low
digits hold the audit, one digit for each letter from the left, with zeros behind.  So
the lesser integer is the cheaper path, or at equal cost the one whose audit comes first
in ASCII order, and ``min`` decides everything.

Turns are read in order.  As soon as all paths that are left agree on the first letters,
these edits are put out and forgotten, so a conversation of any length takes little memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
ROLES = {"u": "user", "a": "assistant"}
# The state is the initial of the last role, empty at the start; these may follow it.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_PAIRS = ("su", "ua", "au")
SOUND_ENDS = ("", "a")
# Digits of the edits; zero stays free, so a shorter audit comes before a longer one.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
LETTERS = {digit: letter for letter, digit in DIGITS.items()}
BITS = 3
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
ROOM = 64  # letters that a weight has room for at first
# From any state, two insertions or a deletion reach what any other can reach.
LEAD = DELETE_COST + 2 * INSERT_COST
OUT_ROWS = 2000

REPAIR_SCHEMA = ("conv_id bigint, place bigint, edit string, turn bigint, role string, fault string, cost bigint, "
                 "repaired_role string, repaired_text string")
REPORT_SCHEMA = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                 "cost bigint, audit string, repaired_sha256 string")


class EditPaths:
    """The cheapest paths to each state, and the letters on which they all agree."""

    def __init__(self) -> None:
        self.room = ROOM
        self.paths = {"": (0, ROOM)}  # weight, and free digits at its low end
        self._insert()

    def _step(self, path: tuple[int, int], letter: str, cost: int) -> tuple[int, int]:
        weight, free = path
        return weight + (cost << BITS * self.room) + (DIGITS[letter] << BITS * (free - 1)), free - 1

    def _insert(self) -> None:
        for state in ("", "s", "a", "u", "a"):
            if state in self.paths:
                for role in NEXT[state]:
                    if role in ROLES:
                        found = self._step(self.paths[state], "I", INSERT_COST)
                        self.paths[role] = min(found, self.paths.get(role, found))

    def read(self, initial: str, deleted: bool, truncated: bool) -> str:
        """Take the next turn; return the letters that are settled by now."""
        settled = ""
        if min(free for _, free in self.paths.values()) < 8:
            settled = self._settle()
        extra = TRUNCATED_COST if truncated else 0
        found: dict[str, list[tuple[int, int]]] = {}
        for state, path in self.paths.items():
            found.setdefault(state, []).append(self._step(path, "D", DELETE_COST))
            if not deleted:
                for role in NEXT[state]:
                    if role == initial:
                        found.setdefault(role, []).append(self._step(path, "K", extra))
                    if role in ROLES:
                        found.setdefault(role, []).append(self._step(path, "R", RELABEL_COST + extra))
        self.paths = {state: min(paths) for state, paths in found.items()}
        self._insert()
        return settled

    def _settle(self) -> str:
        high = BITS * self.room
        least = min(weight >> high for weight, _ in self.paths.values())
        self.paths = {s: p for s, p in self.paths.items() if (p[0] >> high) <= least + LEAD}
        letters = [weight & (1 << high) - 1 for weight, _ in self.paths.values()]
        apart = 0
        for other in letters[1:]:
            apart |= other ^ letters[0]
        agreed = min((high - apart.bit_length()) // BITS, *(self.room - free for _, free in self.paths.values()))
        if agreed:
            cut = (1 << high - BITS * agreed) - 1
            self.paths = {state: ((weight >> high << high) + ((weight & cut) << BITS * agreed), free + agreed)
                          for state, (weight, free) in self.paths.items()}
        if agreed < self.room // 2:
            self.paths = {state: (weight << high, free + self.room) for state, (weight, free) in self.paths.items()}
            self.room *= 2
        return self._spell(letters[0], high, agreed)

    @staticmethod
    def _spell(letters: int, high: int, count: int) -> str:
        return "".join(LETTERS[letters >> high - BITS * i & (1 << BITS) - 1] for i in range(1, count + 1))

    def finish(self) -> str:
        """The letters still open, now that all turns are read."""
        weight, free = min(self.paths[state] for state in SOUND_ENDS if state in self.paths)
        return self._spell(weight, BITS * self.room, self.room - free)


def fault_of(text: str, seen: bool) -> str | None:
    """The first fault of a turn: blank, duplicate or truncated."""
    text = text.rstrip(SPACE)
    if not text:
        return "blank"
    if seen:
        return "duplicate"
    return None if text.endswith(SENTENCE_ENDS) else "truncated"


def repair_conversation(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of one conversation, in order, for its (turn, role, text, seen before)."""
    paths, waiting, state, place = EditPaths(), deque(), "", 0

    def edits(letters: str) -> Iterator[tuple]:
        nonlocal state, place
        for letter in letters:
            turn, role, text, fault = (None, None, "", None) if letter == "I" else waiting.popleft()
            cost = {"K": 0, "R": RELABEL_COST, "D": DELETE_COST, "I": INSERT_COST}[letter]
            new_role = None
            if letter == "D":
                text = None
            else:
                cost += TRUNCATED_COST if fault == "truncated" else 0
                state = role[0] if letter == "K" else NEXT[state][-1]
                new_role = role if letter == "K" else ROLES[state]
            yield place, letter, turn, role, fault, cost, new_role, text
            place += 1

    for turn, role, text, seen in turns:
        fault = fault_of(text, seen)
        deleted = fault in ("blank", "duplicate")
        waiting.append((turn, role, None if deleted else text, fault))
        yield from edits(paths.read(role[:1], deleted, fault == "truncated"))
    yield from edits(paths.finish())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    types = {"bigint": pa.int64(), "string": pa.string()}
    fields = [column.split() for column in schema.split(", ")]
    waiting: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*waiting)
        return pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)],
                                          [name for name, _ in fields])

    for row in rows:
        waiting.append(row)
        if len(waiting) == OUT_ROWS:
            yield batch()
            waiting = []
    if waiting:
        yield batch()


def repair_turns(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """The edits that make each conversation of (conv_id, turn, role, text) sound.

    One row for each edit, ``place`` by place: the turn as it was, its first fault
    (blank, duplicate, truncated or null), the edit with its cost, and the turn as it is
    now, null where it was deleted.  Rows of a conversation follow each other in order in
    one partition.

    A conversation without edits, because it has no turns, gives one row with nulls only.
    That can happen to those of ``expected``, a table with conv_id, which may repeat.

    Turns are ordered by ``turn``, null ones first, then by role and text.  A null role
    or text counts as one space; an empty role fits nowhere.  Rows without a conv_id form one conversation.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    given = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"), F.lit(True).alias("given"))
    if expected is not None:
        given = given.unionByName(expected.select("conv_id", F.lit(False).alias("given")), allowMissingColumns=True)
    order = ["conv_id", "turn", "role", "text"]
    # Both sorts spill, and the window needs no shuffle of its own.
    same = Window.partitionBy("conv_id", "role", "text", "given").orderBy("turn")
    rows = (given.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1)
            .sortWithinPartitions(*order, "seen").select(*order, "seen", "given"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            for conv_id, group in groupby(_rows(batches), itemgetter(0)):
                empty = True
                for edit in repair_conversation(row[1:5] for row in group if row[5]):
                    empty = False
                    yield conv_id, *edit
                if empty:
                    yield conv_id, *[None] * 8

        yield from _batches(edits(), REPAIR_SCHEMA)

    return rows.mapInArrow(repair, REPAIR_SCHEMA)


def _report(rows: Iterator[tuple]) -> tuple:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    digest, audit = hashlib.sha256(), []
    least = last = before = None
    distinct = illegal = total = repaired = 0
    for _, _, edit, turn, role, fault, cost, new_role, text in rows:
        if edit is None:
            continue
        audit.append(edit)
        total += cost
        if edit != "I":
            if before is not None and before[:1] + role[:1] not in SOUND_PAIRS:
                illegal += 1
            before = role
            if fault:
                faults[fault] += 1
            if turn is not None and turn != last:
                distinct, least, last = distinct + 1, turn if least is None else least, turn
        if new_role is not None:
            digest.update(f"{chr(10) if repaired else ''}{new_role}:{text}".encode("utf-8", "surrogatepass"))
            repaired += 1
    gaps = last - least + 1 - distinct if distinct else 0
    return gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()


def report_repairs(repairs: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_turns`: what was wrong and what was done.

    ``gaps`` counts turn numbers missing between the least and the greatest, ``illegal``
    neighbouring turns whose roles don't fit, ``repaired_sha256`` covers the repaired
    turns as ``role:text``, one a line.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((conv_id, *_report(group)) for conv_id, group in groupby(_rows(batches), itemgetter(0))),
                            REPORT_SCHEMA)

    return repairs.mapInArrow(report, REPORT_SCHEMA)
