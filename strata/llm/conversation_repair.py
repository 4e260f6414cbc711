"""Repairs the structure of conversations by the cheapest edits.

A sound conversation is empty, or one optional system turn followed by pairs of
a user's and an assistant's turn; roles are told by their first letter.  Each
turn can be kept, given the role due at its place, or deleted, and empty turns
can be inserted.  Blank turns and turns seen before must be deleted; a turn kept
although its text breaks off costs a little.  Among the cheapest ways the one
whose letters come first in ASCII order is taken, so every run agrees.

The search is iterative-deepening A*: a depth-first search in the order of the
letters, under a bound that rises until a way is found.  A table remembers for
each failed state what it needs at least.  Long conversations are searched in
blocks, keeping the best way into each state between two blocks.

Null roles and texts count as one space, so such turns are blank or lack a role.
Turns go by number, those without one first; turns with equal numbers go by role,
then text, so repeated rows lie side by side and the later ones are deleted.  Turns
without a conversation id form one conversation.  Further columns are ignored;
an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Letters of the edits, in ASCII order, and what each costs.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
BREAKS_OFF = 1
# Where a conversation stands: nothing yet, or after a turn of that role.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (START, ASSISTANT)
LEGAL_NEIGHBOURS = ("su", "ua", "au")
# What a turn's flaw means to the search.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# How turns of a conversation follow each other.
ORDER = ["turn", "role", "beginning", "digest"]
# Turns searched at once; the time grows with its square.
BLOCK_TURNS = 16
SENTENCE_ENDS = ".!?"


def due(state: int) -> int:
    """The role that an inserted or changed turn gets."""
    return ASSISTANT if state == USER else USER


def kept(state: int, initial: str) -> int | None:
    """Where a turn leads that keeps its role; None if it can't stand here."""
    if initial == "s" and state == START:
        return SYSTEM
    return due(state) if initial == " ua"[due(state) - 1] else None


def cheapest_edits(turns: list[tuple[str, int]], start: int = START, ends: tuple[int, ...] = COMPLETE) -> tuple[int, str]:
    """Cost and letters of the cheapest way from ``start`` through all turns to one of ``ends``.

    A turn is its role's first letter and its flaw.
    """
    least = [0] * (len(turns) + 1)
    for at in range(len(turns) - 1, -1, -1):
        flaw = turns[at][1]
        least[at] = least[at + 1] + (0 if flaw == SOUND else BREAKS_OFF if flaw == TRUNCATED else COSTS[DELETE])
    needs: dict[tuple[int, int], float] = {}
    path: list[str] = []

    def needed(at: int, state: int, budget: float) -> float:
        """0 once a way within ``budget`` lies in ``path``, else what is needed at least."""
        known = needs.get((at, state), least[at])
        if known > budget:
            return known
        if at == len(turns) and state in ends:
            return 0
        steps = [(INSERT, at, due(state), COSTS[INSERT])]
        if at < len(turns):
            initial, flaw = turns[at]
            steps.insert(0, (DELETE, at + 1, state, COSTS[DELETE]))
            if flaw in (SOUND, TRUNCATED):
                extra = BREAKS_OFF if flaw == TRUNCATED else 0
                if (follows := kept(state, initial)) is not None:
                    steps.append((KEEP, at + 1, follows, COSTS[KEEP] + extra))
                steps.append((REROLE, at + 1, due(state), COSTS[REROLE] + extra))
        best = math.inf
        for letter, following, follows, cost in steps:
            if cost > budget:
                best = min(best, cost + least[following])
                continue
            path.append(letter)
            more = needed(following, follows, budget - cost)
            if more <= budget - cost:
                return 0
            path.pop()
            best = min(best, cost + more)
        needs[at, state] = best
        return best

    bound: float = least[0]
    while (more := needed(0, start, bound)) > bound:
        bound = more
    return int(bound), "".join(path)


class Search:
    """Finds the edits of one conversation while its turns arrive."""

    def __init__(self):
        self.ways = {START: (0, "")}
        self.block: list[tuple[str, int]] = []

    def add(self, initial: str, flaw: int) -> None:
        if len(self.block) == BLOCK_TURNS:
            self.ways = {end: min(ways) for end in range(4) if (ways := self.ways_to((end,)))}
            self.block = []
        self.block.append((initial, flaw))

    def ways_to(self, ends: tuple[int, ...]) -> list[tuple[int, str]]:
        """The cheapest ways to ``ends`` from each state before the block."""
        system_turn = any(initial == "s" and flaw in (SOUND, TRUNCATED) for initial, flaw in self.block)
        ways = []
        for state, (cost, letters) in self.ways.items():
            # no turn leads back to the start, and only a system turn to SYSTEM
            if ends == (START,) and state != START or ends == (SYSTEM,) and not (
                    state == SYSTEM or state == START and system_turn):
                continue
            more, further = cheapest_edits(self.block, state, ends)
            ways.append((cost + more, letters + further))
        return ways

    def result(self) -> tuple[int, str]:
        return min(self.ways_to(COMPLETE))


class Plan:
    """What is known of one conversation while its turns arrive in order."""

    def __init__(self, key):
        self.key, self.search = key, Search()
        self.flaws = [0] * 4
        self.first = self.last = None
        self.numbers = self.illegal = 0
        self.initial: str | None = None

    def add(self, turn: int | None, initial: str, flaw: int) -> None:
        self.search.add(initial, flaw)
        self.flaws[flaw] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if self.initial is not None and self.initial + initial not in LEGAL_NEIGHBOURS:
            self.illegal += 1
        self.initial = initial

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.key, gaps, *self.flaws[BLANK:], self.illegal, *self.search.result())


class Repair:
    """Applies a conversation's edits to its turns while they arrive in order."""

    def __init__(self, key, audit: str):
        self.key, self.letters, self.state, self.position = key, iter(audit), START, 0

    def next_edit(self) -> Iterator[tuple]:
        """The turns that go in before the next given one; ends by setting ``letter`` to that one's edit."""
        for self.letter in self.letters:
            if self.letter != INSERT:
                return
            self.state = due(self.state)
            yield self.turn(ROLE_NAMES[self.state], "")

    def turn(self, role: str, text: str) -> tuple:
        self.position += 1
        return self.key, self.position, self.letter, role, text

    def add(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.next_edit()
        if self.letter == KEEP:
            self.state = kept(self.state, role[:1])
            yield self.turn(role, text)
        elif self.letter == REROLE:
            self.state = due(self.state)
            yield self.turn(ROLE_NAMES[self.state], text)


def _streamed(ordered: DataFrame, schema: str, start: Callable[[], Callable]) -> DataFrame:
    """Pass the rows of each partition, then None, to a function that ``start`` makes and that gives rows of ``schema``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            rows = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                rows += function(row)
            yield from packed(rows)
        yield from packed(function(None))

    names = [part.split()[0] for part in schema.split(", ")]
    types = to_arrow_schema(StructType.fromDDL(schema)).types

    def packed(rows) -> Iterator[pa.RecordBatch]:
        if rows := list(rows):
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), types)], names)

    return ordered.mapInArrow(run, schema)


def _prepared(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The columns id, turn, role and text, and two that order turns of equal number and role by their text."""
    def text(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(" "))
    return turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), text(role_col).alias("role"),
                        text(text_col).alias("text")).withColumns(
        {"beginning": F.substring("text", 1, 64), "digest": F.md5("text")})


def plan_repairs(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Find each conversation's flaws and the cheapest edits that repair it.

    Returns one row per ``id``: ``gaps`` (numbers missing between the first and
    the last turn), the turns whose first flaw is ``blank``, ``duplicate`` or
    ``truncated``, ``illegal`` neighbours, the ``cost`` and the edits' letters
    ``audit``.  Texts stay where they are; only their beginnings and digests move.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    same = Window.partitionBy("id", "role", "digest").orderBy("turn")
    flaw = (F.when(F.col("last") == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
            .when(~F.col("last").isin(*SENTENCE_ENDS), TRUNCATED).otherwise(SOUND))
    ordered = (_prepared(turns, id_col, turn_col, role_col, text_col).withColumn("last", last).drop("text")
               .repartition("id").withColumn("flaw", flaw).sortWithinPartitions("id", *ORDER)
               .select("id", "turn", F.substring("role", 1, 1).alias("initial"), "flaw"))

    def start() -> Callable:
        plan = None

        def add(row: tuple | None) -> Iterator[tuple]:
            nonlocal plan
            if plan is not None and (row is None or row[0] != plan.key):
                yield plan.row()
                plan = None
            if row is not None:
                plan = plan or Plan(row[0])
                plan.add(*row[1:])
        return add

    return _streamed(ordered, f"id {turns.schema[id_col].dataType.simpleString()}, gaps long, blank long, duplicate long, "
                              "truncated long, illegal long, cost long, audit string", start)


def repaired_turns(turns: DataFrame, plans: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Apply the edits that :func:`plan_repairs` found: the turns of the sound conversations.

    Returns ``id``, ``position`` (from 1), ``edit``, ``role`` and ``text``.  Each
    conversation lies within one partition, in order.
    """
    edits = plans.select("id", F.lit(0).alias("kind"), "audit")
    ordered = (_prepared(turns, id_col, turn_col, role_col, text_col).withColumn("kind", F.lit(1))
               .unionByName(edits, allowMissingColumns=True)
               .repartition("id").sortWithinPartitions("id", "kind", *ORDER)
               .select("id", "audit", "role", "text"))

    def start() -> Callable:
        repair = None

        def add(row: tuple | None) -> Iterator[tuple]:
            nonlocal repair
            if row is not None and row[1] is None:
                yield from repair.add(*row[2:])
                return
            # a row with edits starts the next conversation
            if repair is not None:
                yield from repair.next_edit()
            repair = row and Repair(*row[:2])
        return add

    return _streamed(ordered, f"id {turns.schema[id_col].dataType.simpleString()}, position long, edit string, "
                              "role string, text string", start)
