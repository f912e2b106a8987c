"""Conversation repair against all possible edits; every turn is made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tonality.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit int, seen int"


def cheapest(turns):
    """Cost and audit of the best of all edit sequences."""
    insertions = [(), *[(("I", 2, r),) for r in "ua"], (("I", 2, "u"), ("I", 2, "a"))]
    choices = []
    for _, role, text, seen in turns:
        fault = repair.fault_of(text, seen)
        extra = fault == "truncated"
        kept = [("K", extra, role[:1] or "-"), ("R", 2 + extra, "u"), ("R", 2 + extra, "a")]
        choices.append([("D", 3, ""), *(kept if fault in (None, "truncated") else [])])
    found = []
    for edits in itertools.product(*choices):
        for gaps in itertools.product(insertions, repeat=len(turns) + 1):
            steps = [*gaps[0], *(s for edit, gap in zip(edits, gaps[1:]) for s in (edit, *gap))]
            if re.fullmatch("(s?(ua)+)?", "".join(role for _, _, role in steps)):
                found.append((sum(cost for _, cost, _ in steps), "".join(letter for letter, _, _ in steps)))
    return min(found)


def random_turns(rng, count, repeated=0.15):
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "cut short", " \n"]
    return [(i, rng.choice(roles), rng.choice(texts), rng.random() < repeated) for i in range(count)]


def test_edits_are_the_cheapest_and_the_first_in_order():
    rng = random.Random(1)
    for _ in range(150):
        turns = random_turns(rng, rng.randint(0, 3))
        edits = list(repair.repair_conversation(iter(turns)))
        assert (sum(e[5] for e in edits), "".join(e[1] for e in edits)) == cheapest(turns)


@pytest.mark.parametrize("repeated", [0.1, 0.95])
def test_settling_edits_early_changes_nothing(monkeypatch, repeated):
    turns = random_turns(random.Random(2), 900, repeated)
    audits = set()
    for room in (8, 64, 4096):
        monkeypatch.setattr(repair, "ROOM", room)
        audits.add("".join(e[1] for e in repair.repair_conversation(iter(turns))))
    assert len(audits) == 1


def test_reports_on_odd_conversations(spark):
    long = "word " * 200_000 + "end."
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 4, "assistant", long), (1, 4, "assistant", long),
            (2, None, "user", "Who?"), (2, None, None, None), (2, 7, "user", "Me.\t"), (None, 1, "assistant", "So."),
            (3, 1, "assistant", "unfinished"), (3, 2, "assistant", "")]
    turns = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)
    expected = spark.createDataFrame([(1,), (4,), (4,)], "conv_id bigint")
    found = {r.conv_id: tuple(r)[1:] for r in
             repair.report_repairs(repair.repair_turns(turns, expected)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (2, 0, 1, 0, 1, 3, "KKKD", digest(f"system:Be brief.\nuser:Hi?\nassistant:{long}")),
        2: (0, 1, 0, 0, 2, 5, "DKR", digest("user:Who?\nassistant:Me.\t")),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:\nassistant:So.")),
        3: (0, 1, 0, 1, 1, 6, "DD", digest("")),
        4: (0, 0, 0, 0, 0, 0, "", digest(""))}
    assert repair.report_repairs(repair.repair_turns(turns.limit(0))).count() == 0


def test_turns_keep_their_place_and_text(spark):
    turns = spark.createDataFrame([(1, 2, "user", "Then?"), (1, 1, "user", "Now?")],
                                  "conv_id bigint, turn bigint, role string, text string")
    edits = repair.repair_turns(turns).orderBy("place").select("edit", "turn", "repaired_role", "repaired_text").collect()
    assert list(map(tuple, edits)) == [("K", 1, "user", "Now?"), ("R", 2, "assistant", "Then?")]
