"""Conversation repair against all possible edits of short conversations."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from shelfspark.llm import conversations
from shelfspark.llm.conversations import COUNTS, repair_summaries, repaired_turns

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, edit string, place string"
NO_TEXT = hashlib.sha256(b"").hexdigest()


def faults(rows):
    """The first fault of each (role, text)."""
    for i, (role, text) in enumerate(rows):
        words = text.strip(" \t\n\v\f\r")
        yield "blank" if not words else "duplicate" if (role, text) in rows[:i] else None if words[-1] in ".!?" else "truncated"


@lru_cache(None)
def every_repair(rows, kinds):
    """The lightest (cost, letters, turns) over all edits, with up to two inserts in every gap."""
    options = [(0, "", ())]
    for (role, text), fault in zip([*rows, (None, None)], [*kinds, None]):
        for _ in range(2):
            options += [(cost + 5, edits + "I", (*turns, (new, ""))) for cost, edits, turns in options
                        if len(turns) < len(rows) + 2 for new in ("user", "assistant")]
        if role is not None:
            more = 5 if fault == "truncated" else 0
            options = [(cost + c, edits + e, (*turns, *((new, text),) * (e != "D"))) for cost, edits, turns in options
                       for c, e, new in ((2, "D", None), (more, "K", role), (1 + more, "R", "user"), (1 + more, "R", "assistant"))
                       if e == "D" or fault not in ("blank", "duplicate")]
        best = {}
        for option in sorted(set(options)):
            # Of equal turns' roles so far only the lightest can matter; longer ones keep their own entry.
            best.setdefault((option[0], tuple(r[:1] for r, _ in option[2]), option[1]), option)
        options = [o for o in best.values() if o[0] <= 2 * len(rows)]
    return min(o for o in options if SOUND.fullmatch("".join(r[:1] or "?" for r, _ in o[2])))


def summary(rows):
    """Expected counts, letters and digest of (turn, role, text) rows in order."""
    rows = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    plain = tuple(r[1:] for r in rows)
    kinds = tuple(faults(list(plain)))
    cost, letters, turns = every_repair(plain, kinds)
    numbers = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")),
            illegal, cost, letters, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in turns).encode()).hexdigest())


@pytest.fixture(scope="module")
def talks():
    """Invented short conversations with every kind of fault, missing values and repeated turn numbers."""
    draw = random.Random(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Well", "so? ", "", "\t", None, "One. Two"]
    return {i: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"Text {k}.")
                for k in range(draw.randint(1, 5))] for i in range(250)}


@pytest.mark.parametrize("stretch", [256, 1, 2])
def test_repairs_match_all_possible_edits(talks, stretch, monkeypatch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    for rows in talks.values():
        repair = conversations.Repair()
        ordered = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                         key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        edits = [e for turn in ordered for e in repair.add(*turn)] + list(repair.finish())
        want = summary(rows)
        assert (sum(e[6] for e in edits), "".join(e[5] for e in edits)) == want[5:7], rows
        assert hashlib.sha256("\n".join(f"{e[1]}:{e[2]}" for e in edits if e[5] != "D").encode()).hexdigest() == want[7]


def test_table_of_conversations(spark, talks):
    rows = [(i, *turn, "x", "y") for i, turns in talks.items() for turn in turns]
    random.Random(1).shuffle(rows)
    got = {r[0]: tuple(r)[1:] for r in repair_summaries(repaired_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == {i: summary(turns) for i, turns in talks.items()}


def test_long_conversation_is_given_in_stretches():
    """Invented talk of 5,000 turns in which every 50th is missing: memory holds few of them."""
    repair, given = conversations.Repair(), 0
    for i in range(5000):
        if i % 50 != 7:
            given += sum(1 for _ in repair.add(i, ("user", "assistant")[i % 2], f"Turn {i}."))
            assert len(repair.stretches) <= 2
    rest = list(repair.finish())
    assert given > 4000 and rest[-1][1] == "assistant"


def test_no_rows_and_no_keys(spark):
    assert repair_summaries(repaired_turns(spark.createDataFrame([], SCHEMA))).collect() == []
    rows = [(None, 1, "user", "Hello.", "", ""), (None, None, "assistant", " ", "", "")]
    row, = repair_summaries(repaired_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert row.conversation is None and row.audit == "DD" and row.repaired_sha256 == NO_TEXT and [row[c] for c in COUNTS] == [0, 1, 0, 0, 0, 4]
