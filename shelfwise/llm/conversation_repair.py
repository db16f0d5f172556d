"""Repairing the structure of conversations with the cheapest edits.

A conversation should be an optional system turn, then user and assistant
turns in alternation, the assistant's last.  Turns can be kept, given another
role or deleted, and empty ones can be inserted.  The edits form a lattice of
places between turns and roles so far, with integer costs.  An auction finds
the price of every place, which is the cost of the rest of the way: a path
grows from a place along its cheapest arc, and shrinks where the price of its
end turns out too low.  Arcs that the final prices make tight are those of
the cheapest repairs, and of these the first by letters is taken.

A conversation's turns stream through one task in order, which remembers a
few bytes for each, never their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

WHITE = r"\x20\x09-\x0D"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
NAMES = {"u": "user", "a": "assistant"}
#: Roles that may follow, by the last role so far.
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
PLACES = list(FOLLOW)
END = "end"
PLAN = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])
TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _arcs(role: str, fault: str, place: str) -> Iterator[tuple[int, str, bool, str]]:
    """Cost, letter, whether it leads past the turn, and the last role after it."""
    for new in FOLLOW[place]:
        if new in NAMES:
            yield INSERT_COST, INSERT, False, new
    if role == END:
        if place in ("", "a"):
            yield 0, "", True, ""
        return
    yield DELETE_COST, DELETE, True, place
    if fault in ("blank", "duplicate"):
        return
    more = TRUNCATED_COST if fault == "truncated" else 0
    for new in FOLLOW[place]:
        if new == role:
            yield more, KEEP, True, new
        if new in NAMES:
            yield REROLE_COST + more, REROLE, True, new


@lru_cache(maxsize=100_000)
def settle(role: str, fault: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], dict]:
    """Prices of the places before a turn, from those after it, and the step to take from each.

    Prices come as the least of them and what the others cost more, so few
    different calls are made however long conversations are.
    """
    arcs = {p: list(_arcs(role, fault, p)) for p in PLACES}
    price, final = dict.fromkeys(PLACES, 0), dict(zip(PLACES, after))
    settled = set()
    length = lambda arc: arc[0] + (final if arc[2] else price)[arc[3]]
    for origin in PLACES:
        path = [origin]
        while not settled.issuperset(path):
            at = path[-1]
            best = min(arcs[at], key=length)
            if price[at] < length(best):
                price[at] = length(best)
                path = path[:-1] or path
            elif best[2] or best[3] in settled:
                settled.update(path)
            else:
                path.append(best[3])
    steps = {p: min(a[1:] for a in arcs[p] if length(a) == price[p]) for p in PLACES}
    least = min(price.values())
    return least, tuple(price[p] - least for p in PLACES), steps


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for turns given as the role's initial and the fault."""
    cost, after, steps = 0, (0,) * len(PLACES), []
    for role, fault in [(END, ""), *reversed(turns)]:
        least, after, step = settle(role, fault, after)
        cost += least
        steps.append(step)
    place, letters = "", []
    for step in reversed(steps):
        past = False
        while not past:
            letter, past, place = step[place]
            letters.append(letter)
    return cost + after[0], "".join(letters)


def _together(rows: DataFrame) -> DataFrame:
    """Rows with plain column names, a conversation's in one partition."""
    return rows.repartition("conv_id")


def _named(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    words = F.coalesce(text, F.lit(" "))
    return turns.select(F.col(conv_id).cast("bigint").alias("conv_id"), F.col(turn).cast("bigint").alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), words.alias("text"), F.xxhash64(words).alias("text_hash"))


def plan(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults and the cheapest edits of each conversation.

    ``gaps`` is how many turn numbers are missing between the smallest and
    the largest.  A turn counts for its first fault: ``blank`` (nothing but
    white space), ``duplicate`` (role and text stand earlier) or
    ``truncated`` (no closing ``.``, ``!`` or ``?``).  ``illegal`` counts
    neighbours whose roles don't follow each other.  ``audit`` has a letter
    for each edit: K keeps, R changes the role, D deletes, I inserts.

    Null roles and texts count as one space, null turns come first, and rows
    that share a turn go by role, then by a hash of the text.  Rows without
    a ``conv_id`` are one conversation.  Other columns are ignored, and an
    empty table gives no rows.
    """
    fault = (F.when(~F.col("text").rlike(f"[^{WHITE}]"), "blank")
             .when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), "truncated").otherwise(""))
    rows = _together(_named(turns, conv_id, turn, role, text).withColumn("fault", fault)
                     .withColumn("check", F.hash("text")).drop("text"))
    same = Window.partitionBy("conv_id", "role", "text_hash", "check").orderBy(F.asc_nulls_first("turn"))
    rows = rows.withColumn("copy", F.row_number().over(same)).withColumn(
        "fault", F.when((F.col("copy") > 1) & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault")))
    ordered = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text_hash", "copy")

    def run(batches):
        current = None
        for batch in batches:
            done = []
            for conv, number, name, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv:
                    done += [current.row()] if current else []
                    current = _Conversation(conv)
                current.add(number, name[:1], fault)
            yield pa.RecordBatch.from_pylist(done, PLAN)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], PLAN)

    return ordered.select("conv_id", "turn", "role", "fault").mapInArrow(run, from_arrow_schema(PLAN))


class _Conversation:
    """What is known of a conversation after some of its turns."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.numbers, self.first, self.last = conv_id, [], 0, None, None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)

    def add(self, number, initial, fault):
        if number is not None and number != self.last:
            self.numbers += 1
            self.first, self.last = number if self.first is None else self.first, number
        if fault:
            self.counts[fault] += 1
        self.counts["illegal"] += bool(self.turns) and self.turns[-1][0] + initial not in ("su", "ua", "au")
        self.turns.append(_shared(initial if initial in ("s", "u", "a") else "-", fault))

    def row(self) -> dict:
        cost, audit = cheapest(self.turns)
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": cost, "audit": audit}


@lru_cache(maxsize=100)
def _shared(initial: str, fault: str) -> tuple[str, str]:
    """One tuple for all equal turns, so that a turn costs a reference only."""
    return initial, fault


class _Edits:
    """Follows the letters of a plan while a conversation's turns go by."""

    def __init__(self, conv_id, audit: str):
        self.conv_id, self.letters, self.last, self.position = conv_id, iter(audit), "", 0

    def next(self, name: str | None = None, text: str | None = None) -> Iterator[tuple]:
        """Rows that come of a turn, and of what is inserted after it; without a turn, what comes before the first."""
        if name is not None and self.letter != DELETE:
            yield self.turn(name if self.letter == KEEP else None, text)
        self.letter = next(self.letters, None)
        while self.letter == INSERT:
            yield self.turn(None, "")
            self.letter = next(self.letters, None)

    def turn(self, name: str | None, text: str) -> tuple:
        self.last = name[0] if name else "a" if self.last == "u" else "u"
        self.position += 1
        return self.conv_id, self.position - 1, name or NAMES[self.last], text


def repaired(turns: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns after the edits that ``plans`` (see :func:`plan`) has for them.

    Returns ``conv_id``, ``position`` (from 0), ``role`` and ``text``.  Rows
    of a conversation come together and in order.  Its plan travels ahead of
    its turns as a row of its own, so no turn carries a copy of it.
    """
    rows = _named(turns, conv_id, turn, role, text)
    heads = plans.select("conv_id", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:]), "audit")
    ordered = _together(rows.withColumn("audit", F.lit(None).cast("string")).unionByName(heads)).sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "text_hash")

    def run(batches):
        for batch in batches:
            made = []
            for conv, name, words, audit in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is not None:
                    edits = _Edits(conv, audit)
                made += edits.next(name, words)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), TURNS.types)], schema=TURNS) if made else TURNS.empty_table().to_batches()[0]

    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(run, from_arrow_schema(TURNS))


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the ``role:text`` lines of each conversation that :func:`repaired` returns.

    The lines are hashed as they stream by, so no conversation is held whole.
    """
    types = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def run(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for conv, position, name, words in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    done += [(current, state.hexdigest())] if state else []
                    current, state = conv, sha256()
                state.update(f"{chr(10) * (position > 0)}{name}:{words}".encode())
            yield pa.RecordBatch.from_pylist([dict(zip(types.names, d)) for d in done], types)
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip(types.names, (current, state.hexdigest())))], types)

    return turns.select("conv_id", "position", "role", "text").mapInArrow(run, from_arrow_schema(types))
