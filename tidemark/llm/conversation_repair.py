"""Repair of conversations whose turns are missing, empty, repeated, cut short or out of order.

A repaired conversation may open with one system turn and then alternates between user
and assistant, the assistant last; it may also be empty. The cheapest edits are found by
dynamic programming from the last turn to the first: for each state that the turns before
may have left (nothing yet, system, user or assistant spoke last), what the rest costs.
Only differences between these costs matter, and few combinations of differences exist.
So their change over every possible block of turns is tabulated once, blocks are passed
by one lookup each, and a block is expanded backward only to choose the edits in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns in a block.
BLOCK = 4
#: Costs of the edits; a turn that is cut short costs CUT_SHORT more if it stays.
RELABEL, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
#: States: which role spoke last. ANSWER tells who is due after each, if not the system.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: What a turn can be: a letter for its role (o: any other), upper case where it is cut short, x to be deleted, - for none.
SYMBOLS = "suaoSUAOx-"
#: Turns of a conversation that are gathered at once on their way into one string.
GATHERED = 1 << 16

WHITE = r"\x20\x09-\x0D"


def options(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What may become of a turn in a state: the edit's letter, its cost and the state after it."""
    yield "D", DELETE, state
    if symbol != "x":
        extra = CUT_SHORT if symbol.isupper() else 0
        kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol.lower())
        if kept == DUE[state] or (kept == SYSTEM and state == START):
            yield "K", extra, kept
        yield "R", RELABEL + extra, DUE[state]


def before(symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost of the rest in each state before a turn, from the costs after it."""
    costs = after if symbol == "-" else tuple(min(c + after[to] for _, c, to in options(symbol, q)) for q in DUE)
    for _ in range(2):  # turns may be inserted ahead of it
        costs = tuple(min(costs[q], INSERT + costs[DUE[q]]) for q in DUE)
    return costs


class Tables:
    """Every reachable vector of cost differences, and what one turn or one block does to it."""

    def __init__(self):
        end = before("-", (0, 99, 99, 0))  # nothing at all, or the assistant last
        self.vectors, turn, cost = [end], [], []
        for vector in self.vectors:  # grows while it is read
            for symbol in SYMBOLS:
                new = before(symbol, vector)
                least = min(new)
                new = tuple(c - least for c in new)
                if new not in self.vectors:
                    self.vectors.append(new)
                turn.append(self.vectors.index(new))
                cost.append(least)
        shape = (len(self.vectors), len(SYMBOLS))
        self.turn, one = np.array(turn).reshape(shape), np.array(cost).reshape(shape)
        self.block, self.cost = self.turn, one
        for _ in range(BLOCK - 1):  # one more turn ahead of those so far, as the leading digit of the block's number
            self.cost = (self.cost[:, None, :] + one[self.block].transpose(0, 2, 1)).reshape(shape[0], -1)
            self.block = self.turn[self.block].transpose(0, 2, 1).reshape(shape[0], -1)
        self.outcomes: list[tuple[str, int, int]] = []
        choice = [self._choose(v, s, q) for v in self.vectors for s in SYMBOLS[:-1] for q in DUE]
        self.choice = np.array([self.outcomes.index(c) for c in choice], np.uint8).reshape(shape[0], shape[1] - 1, 4)
        self.state = np.array([to for _, _, to in self.outcomes])

    def _choose(self, after: tuple[int, ...], symbol: str, state: int) -> tuple[str, int, int]:
        """The first in alphabetical order of the cheapest edits up to and with this turn: letters, state before, state after."""
        costs, letters, now = before(symbol, after), "", state
        while not letters or letters[-1] == "I":
            ways = [(letter, to) for letter, c, to in options(symbol, now) if c + after[to] == costs[now]]
            if INSERT + costs[DUE[now]] == costs[now]:
                ways.append(("I", DUE[now]))
            letter, now = min(ways)
            letters += letter
        if (found := (letters, state, now)) not in self.outcomes:
            self.outcomes.append(found)
        return found


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


def ending(state: int) -> list[str]:
    """The roles of the turns to add after the last one."""
    return {START: [], SYSTEM: ["user", "assistant"], USER: ["assistant"], ASSISTANT: []}[state]


def cheapest_edits(turns: list[str]) -> Iterator[tuple[int, str, str, str]]:
    """For each conversation, a string of SYMBOLS: cost, edits, a letter for each turn's outcome, and the roles to add."""
    known = tables()
    lengths = np.array([len(t) for t in turns], np.int64)
    blocks = -(-lengths // BLOCK)
    ends = np.cumsum(blocks)
    code = np.full(256, SYMBOLS.index("o"))
    code[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))
    text = "".join(t.rjust(n * BLOCK, "-") for t, n in zip(turns, blocks.tolist()))
    symbols = code[np.frombuffer(text.encode(), np.uint8)].reshape(-1, BLOCK)
    numbers = symbols @ (len(SYMBOLS) ** np.arange(BLOCK)[::-1])

    edge = np.zeros(len(symbols) + 1, np.int64)  # the costs after each block, as a vector's number
    vector, cost = np.zeros(len(turns), np.int64), np.zeros(len(turns), np.int64)
    order = np.argsort(-blocks, kind="stable")
    for step in range(int(blocks.max(initial=0))):  # the blocks at one distance from the end, of all conversations
        own = order[:np.searchsorted(-blocks[order], -step, "left")]
        at = ends[own] - 1 - step
        edge[at] = vector[own]
        cost[own] += known.cost[vector[own], numbers[at]]
        vector[own] = known.block[vector[own], numbers[at]]
    cost += np.array([v[START] for v in known.vectors])[vector]

    after = np.zeros(symbols.shape, np.int64)
    now = edge[:-1]
    for place in reversed(range(BLOCK)):  # all blocks are expanded at once
        after[:, place] = now
        now = known.turn[now, symbols[:, place]]
    after, symbols = after.ravel(), symbols.ravel()

    outcome, state = np.zeros(len(symbols), np.uint8), np.full(len(turns), START)
    order = np.argsort(-lengths, kind="stable")
    first = ends * BLOCK - lengths
    for step in range(int(lengths.max(initial=0))):
        own = order[:np.searchsorted(-lengths[order], -step, "left")]
        at = first[own] + step
        outcome[at] = known.choice[after[at], symbols[at], state[own]]
        state[own] = known.state[outcome[at]]
    letters = [name for name, _, _ in known.outcomes]
    for i, (start, end) in enumerate(zip(first.tolist(), (ends * BLOCK).tolist())):
        own, added = outcome[start:end], ending(int(state[i]))
        yield (int(cost[i]), "".join([letters[k] for k in own]) + "I" * len(added), (own + 65).tobytes().decode(),
               "\n".join(f"{role}:" for role in added))


def edited(turns: Column) -> Column:
    """``cost``, ``audit``, ``outcomes`` and ``added`` of a column of conversations, each a string of SYMBOLS."""
    def find(rows: pa.Array) -> pa.Array:
        cost, audit, outcomes, added = zip(*cheapest_edits(rows.to_pylist())) if len(rows) else ([],) * 4
        return pa.StructArray.from_arrays([pa.array(cost, pa.int64()), *(pa.array(x, pa.string()) for x in (audit, outcomes, added))],
                                          ["cost", "audit", "outcomes", "added"])

    return F.arrow_udf(find, "cost long, audit string, outcomes string, added string")(turns)


def rewritten(outcome: Column, role: Column, text: Column) -> Column:
    """A turn after its outcome, with turns inserted ahead of it; null where it is deleted."""
    turn = F.lit(None).cast("string")
    for number, (letters, state, after) in enumerate(tables().outcomes):
        ahead = ""
        for _ in letters[:-1]:
            state = DUE[state]
            ahead += f"{NAMES[state]}:\n"
        if letters[-1] != "D":
            own = role if letters[-1] == "K" else F.lit(NAMES[after])
            turn = F.when(outcome == chr(65 + number), F.concat(F.lit(ahead), own, F.lit(":"), text)).otherwise(turn)
    return turn


def in_order(place: str, value: str) -> Column:
    """The strings of a group, joined in the order of ``place``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, value))), lambda x: x[value]), "")


def digest(key: tuple, turns: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of a conversation's turns, joined by line breaks as they stream past."""
    whole, begun = hashlib.sha256(), False
    for batch in turns:
        for turn in batch.column("turn").drop_null().to_pylist():
            whole.update(b"\n" * begun + turn.encode())
            begun = True
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([whole.hexdigest()])], names=["id", "repaired_sha256"])


def repair_turns(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audit of every conversation, and its turns after repair.

    ``df`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.
    Turns go by their number, nulls first, then by role and text. A null role or text
    counts as one space; rows without a ``conv_id`` are left out.

    The audit has one row for each ``id``: ``gaps`` (numbers missing between the first and
    last), how many turns are ``blank``, ``duplicate`` (role and text were there before) and
    ``truncated`` (no full stop, exclamation or question mark at the end), each turn counted
    under the first that applies; ``illegal`` neighbours, the ``cost`` of the cheapest edits
    and ``audit``, their letters: D delete, I insert, K keep, R give another role. The turns
    are ``id``, ``position`` and ``turn``, a text that starts with ``role:``, null if deleted.
    """
    space = F.lit(" ")
    rows = df.select(F.col("conv_id").cast("long").alias("id"), F.col("turn").cast("long").alias("number"),
                     F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")).where("id is not null")
    along = Window.partitionBy("id").orderBy(F.asc_nulls_first("number"), "role", "text")
    initial = F.substring("role", 1, 1)
    placed = rows.select(
        "*", F.row_number().over(along).alias("position"),
        F.lag("number").over(along).alias("last_number"), F.lag(initial).over(along).alias("last_initial"))
    again = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("position")) > 1
    blank = ~F.col("text").rlike(f"[^{WHITE}]")
    fault = (F.when(blank, "blank").when(F.col("again"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), "truncated").otherwise(""))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbols = placed.withColumn("again", again).select(
        "id", "number", "last_number", "position", fault.alias("fault"), F.concat("last_initial", initial).alias("pair"), known.alias("known")
    ).withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("known")).otherwise(F.col("known")))

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    sums = ["blank", "duplicate", "truncated", "illegal", "numbers"]
    parts = symbols.groupBy("id", F.floor(F.col("position") / GATHERED).alias("part")).agg(
        in_order("position", "symbol").alias("symbols"), F.min("number").alias("first"), F.max("number").alias("last"),
        *[count(F.col("fault") == name).alias(name) for name in sums[:3]],
        count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        count(F.col("number").isNotNull() & ~F.col("number").eqNullSafe(F.col("last_number"))).alias("numbers"))
    whole = parts.groupBy("id").agg(
        edited(in_order("part", "symbols")).alias("edits"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"), *[F.sum(name).alias(name) for name in sums[:4]])
    audits = whole.select("id", "gaps", *sums[:4], "edits.*")

    outcome = F.substring(F.col("outcomes"), F.col("position"), F.lit(1))
    added = F.when((F.col("position") == F.length("outcomes")) & (F.col("added") != ""), F.col("added"))
    own = F.array_compact(F.array(rewritten(outcome, F.col("role"), F.col("text")), added))
    turns = placed.select("id", "position", "role", "text").join(audits.select("id", "outcomes", "added"), "id").select(
        "id", "position", F.when(F.size(own) > 0, F.array_join(own, "\n")).alias("turn"))
    return audits.drop("outcomes", "added"), turns


def audit_conversations(df: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """The audit of ``repair_turns`` with ``repaired_sha256``, the digest of all turns after repair, joined by line breaks.

    ``every`` may name (in its column ``conv_id``) conversations to report even if no turn is
    left: their counts are zero, the audit is empty, the digest is that of an empty text.
    A conversation's digest is taken by one task, turn by turn, since SHA-256 cannot be split.
    """
    audits, turns = repair_turns(df)
    digests = turns.repartition("id").sortWithinPartitions("id", "position").groupBy("id").applyInArrow(digest, "id long, repaired_sha256 string")
    found = audits.join(digests, "id")
    if every is not None:
        ids = every.select(F.col("conv_id").cast("long").alias("id")).where("id is not null").distinct()
        found = ids.join(found, "id", "left").fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    return found
