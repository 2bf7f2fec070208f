"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation may begin with a system turn; after it, user and assistant turns alternate and
the assistant has the last word. The edits that lead there are found as a lightest derivation: an
item says how far the conversation is repaired and whose turn was last, and each edit derives an item
from another one. Items leave an agenda in the order of their weight, so the first derivation of an
item is its lightest, and the search ends when the goal leaves the agenda.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# What keeping a truncated turn costs on top.
UNFINISHED = 5
ROLES = {"u": "user", "a": "assistant"}
# Whose turn may follow each state: nothing yet, a system turn, a user turn, an assistant turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
# An item that costs more than the lightest one beside it by this much can't win: two inserts lead from any state to any turn.
HOPELESS = 2 * COST[INSERT]
# A conversation is repaired in stretches of this many turns or characters.
STRETCH, STRETCH_CHARS = 256, 1 << 22

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
TURNS = "turn bigint, role string, text string, fault string, misplaced boolean, edit string, cost int"


@dataclass
class Turn:
    """A turn as it came, and its first fault: blank, duplicate, truncated or none."""

    turn: int | None
    role: str
    text: str
    fault: str | None
    misplaced: bool


@dataclass(frozen=True)
class Derivation:
    """The lightest edits of one stretch that end in some state; ``before`` are those of earlier stretches."""

    before: "Derivation | None"
    cost: int
    edits: str
    state: str


def inserted(state: str) -> str:
    """The state after the one turn that can be inserted in ``state``."""
    return "a" if state == "u" else "u"


def deductions(state: str, turn: Turn) -> Iterator[tuple[int, str, str]]:
    """Every way to take one more turn: (cost, edits, new state).

    Inserts come only right before a turn that stays: elsewhere they cost the same and read later.
    """
    yield COST[DELETE], DELETE, state
    if turn.fault in ("blank", "duplicate"):
        return
    cost = UNFINISHED if turn.fault == "truncated" else 0
    for edits in ("", INSERT):
        if edits:
            state, cost = inserted(state), cost + COST[INSERT]
        if turn.role[:1] and turn.role[0] in NEXT[state]:
            yield cost + COST[KEEP], edits + KEEP, turn.role[0]
        yield cost + COST[REROLE], edits + REROLE, inserted(state)


def closing(state: str) -> str:
    """The inserts that complete a conversation which ends in ``state``."""
    return {"u": INSERT, "s": 2 * INSERT}.get(state, "")


def lightest(turns: list[Turn], starts: list[Derivation | None], last: bool) -> list[Derivation]:
    """The lightest derivation of every state after ``turns``, or only of the goal if these are the last.

    ``starts`` are the derivations reached before, ties in the order of their edits (None: nothing
    before). Weights are (cost, place in ``starts``, edits). They only grow along a derivation, and a
    lighter part never makes a heavier whole: two derivations of one item with equal cost have equally
    many inserts, so neither one's edits begin with all of the other's.
    """
    goal = (len(turns) + 1, "")
    agenda = [(start.cost if start else 0, place, "", 0, start.state if start else "") for place, start in enumerate(starts)]
    heapq.heapify(agenda)
    done, reached = set(), []
    while agenda:
        cost, place, edits, at, state = heapq.heappop(agenda)
        if (at, state) in done:
            continue
        done.add((at, state))
        if (at, state) == goal:
            return [Derivation(starts[place], cost, edits, state)]
        if at < len(turns):
            for more, added, after in deductions(state, turns[at]):
                if (at + 1, after) not in done:
                    heapq.heappush(agenda, (cost + more, place, edits + added, at + 1, after))
        elif last:
            more = closing(state)
            heapq.heappush(agenda, (cost + len(more) * COST[INSERT], place, edits + more, *goal))
        else:
            reached.append((place, edits, Derivation(starts[place], cost, edits, state)))
    least = min(found.cost for _, _, found in reached)
    return [found for _, _, found in sorted(reached, key=lambda x: x[:2]) if found.cost <= least + HOPELESS]


def edited(turns: list[Turn], edits: str, state: str) -> Iterator[tuple]:
    """The rows of :data:`TURNS` for one stretch: every edit with the turn that it leaves or removes."""
    waiting = iter(turns)
    for edit in edits:
        if edit == INSERT:
            state = inserted(state)
            yield None, ROLES[state], "", None, False, edit, COST[edit]
            continue
        turn = next(waiting)
        role, cost = turn.role, COST[edit]
        if edit == REROLE:
            state = inserted(state)
            role = ROLES[state]
        elif edit == KEEP:
            state = role[0]
        if edit != DELETE and turn.fault == "truncated":
            cost += UNFINISHED
        yield turn.turn, role, turn.text, turn.fault, turn.misplaced, edit, cost


class Repair:
    """One conversation, taken turn by turn; gives its edited turns as soon as they are certain."""

    def __init__(self):
        self.seen: set[int] = set()
        self.initial: str | None = None
        self.turns: list[Turn] = []
        self.chars = 0
        self.stretches: list[list[Turn]] = []
        self.found: list[Derivation | None] = [None]
        self.state = ""

    def add(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        words, code = text.rstrip(SPACE), hash((role, text))
        fault = ("blank" if not words else "duplicate" if code in self.seen else
                 None if words.endswith(SENTENCE_ENDS) else "truncated")
        misplaced = self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.seen.add(code)
        self.initial = role[:1]
        self.turns.append(Turn(turn, role, text, fault, misplaced))
        self.chars += len(text)
        if len(self.turns) >= STRETCH or self.chars > STRETCH_CHARS:
            yield from self.settle(False)

    def finish(self) -> Iterator[tuple]:
        return self.settle(True)

    def settle(self, last: bool) -> Iterator[tuple]:
        """Repair the waiting turns, and give the stretches on which all remaining derivations agree."""
        self.found = lightest(self.turns, self.found, last)
        self.stretches.append(self.turns)
        self.turns, self.chars = [], 0
        chains = [self._recent(found) for found in self.found]
        while self.stretches and all(chain[-1] is chains[0][-1] for chain in chains):
            certain = chains[0][-1]
            yield from edited(self.stretches.pop(0), certain.edits, self.state)
            self.state = certain.state
            for chain in chains:
                chain.pop()

    def _recent(self, found: Derivation) -> list[Derivation]:
        """The derivations of the stretches that are not given yet, latest first."""
        chain = []
        for _ in self.stretches:
            chain.append(found)
            found = found.before
        return chain


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 12) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def repaired_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation sound, one row per edit, in order.

    Keeping a turn costs 0 (``K``), giving it the user's or assistant's role 1 (``R``), deleting it 2 (``D``)
    and inserting an empty turn of either role 5 (``I``). Blank turns and repeats of an earlier turn
    (equal role and text) must go; a turn that does not end a sentence costs 5 more if it stays. Of equally
    cheap repairs, the one whose letters come first is taken. Roles are told by their first letter.

    Returns ``conversation``, ``place`` (from 0), ``turn``, ``role`` (after the edit), ``text``, ``fault``
    (blank, duplicate, truncated or null), ``misplaced`` (the role could not follow the one before, as
    the turns came), ``edit`` and ``cost``. Turns are taken by number, nulls first, ties by role and text. A null role
    or text counts as one space. Null keys form one conversation. Other columns are not read.

    Rows are sorted by conversation and read as a stream. A very long conversation is repaired in
    stretches, which are given as soon as no other repair is left for them, so memory holds a few
    stretches and a hash of each distinct turn.
    """
    ordered = (rows.select(F.col(key).alias("conversation"), F.col(turn).cast("bigint").alias("turn"),
                           *(F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))))
               .repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text"))
    kind = ordered.schema["conversation"].dataType
    ddl = f"conversation {kind.simpleString()}, place bigint, {TURNS}"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conversation, turns in groupby(rows, key=itemgetter(0)):
            repair = Repair()
            edits = chain.from_iterable(repair.add(*turn) for _, *turn in turns)
            for place, row in enumerate(chain(edits, repair.finish())):
                yield conversation, place, *row

    return ordered.mapInArrow(lambda batches: _in_batches(repaired(batches), schema), ddl)


def repair_summaries(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repaired_turns`, whose rows must still be in their order.

    ``gaps`` (numbers missing between the lowest and the highest turn), ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` (misplaced) turns as they came, ``cost``, ``audit`` (the letters of all
    edits) and ``repaired_sha256`` (a digest of the repaired turns as ``role:text`` lines).
    """
    kind = turns.schema["conversation"].dataType.simpleString()
    ddl = f"conversation {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, audit string, repaired_sha256 string"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conversation, edits in groupby(rows, key=itemgetter(0)):
            counts, letters, digest, lines = dict.fromkeys(COUNTS, 0), [], hashlib.sha256(), 0
            before = None
            for _, _, turn, role, text, fault, misplaced, edit, cost in edits:
                letters.append(edit)
                counts["cost"] += cost
                counts["illegal"] += misplaced
                if fault:
                    counts[fault] += 1
                if turn is not None:
                    counts["gaps"] += max(0, turn - before - 1) if before is not None else 0
                    before = turn
                if edit != DELETE:
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
            yield conversation, *counts.values(), "".join(letters), digest.hexdigest()

    return turns.mapInArrow(lambda batches: _in_batches(summed(batches), schema), ddl)
