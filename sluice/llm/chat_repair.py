"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has an optional system turn and then pairs of a user and an assistant
turn.  Turns can be kept, given another role, deleted or inserted, at fixed costs.  What the
rest of a conversation costs depends only on the state that it is entered in, so the costs
from any place on are a vector of four numbers, and few such vectors differ by more than a
constant.  As in the method of the Four Russians, tables hold what a block of ``BLOCK`` turns
does to each of these normalised vectors.  A conversation is read from its end by one lookup
a block; the blocks are then expanded to choose the edits, with ties settled by letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.exact_dedup import WHITE_SPACE
from sluice.llm.storage import saved

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn is added where one may stand.
NEXT = (USER, USER, ASSISTANT, USER)
#: Role initials that may follow each state, with the state after them.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: A turn's symbol: its role's initial, four more if it is truncated; or that it has to go.
ROLES, GONE = "sua-", 8
SYMBOLS, BLOCK = 9, 4
#: Faults of a turn; ``FIRST`` marks where a text is said for the first time.
BLANK, REPEATED, TRUNCATED, FIRST = 1, 2, 3, -1
REPORT = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "audit": "string"}


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs from a place on when turns may be inserted first."""
    for _ in range(3):
        costs = [min(costs[q], INSERT_COST + costs[NEXT[q]]) for q in range(4)]
    return tuple(costs)


def _choices(symbol: int, state: int, after: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """Edits of a turn in a state: letter, cost with all that follows, next state."""
    found = [(DELETE, DELETE_COST + after[state], state)]
    if symbol != GONE:
        extra = TRUNCATED_COST if symbol >= 4 else 0
        kept = FOLLOWS[state].get(ROLES[symbol % 4])
        if kept is not None:
            found.append((KEEP, extra + after[kept], kept))
        found.append((REROLE, extra + REROLE_COST + after[NEXT[state]], NEXT[state]))
    return found


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    return _with_inserts([min(c[1] for c in _choices(symbol, q, after)) for q in range(4)])


class BlockTables:
    """What turns and blocks of turns do to every normalised cost vector that can occur."""

    def __init__(self):
        at_end = _with_inserts([0, 1 << 20, 1 << 20, 0])
        self.vectors, self.number = [at_end], {at_end: 0}
        step, added = [], []
        for vector in self.vectors:  # grows while new vectors turn up
            row = [_before(s, vector) for s in range(SYMBOLS)]
            low = [min(v) for v in row]
            for v, least in zip(row, low):
                normal = tuple(c - least for c in v)
                if normal not in self.number:
                    self.number[normal] = len(self.vectors)
                    self.vectors.append(normal)
            step.append([self.number[tuple(c - least for c in v)] for v, least in zip(row, low)])
            added.append(low)
        self.step, self.added = np.array(step), np.array(added)
        # joined one symbol at a time, from the end of the block to its start
        block, cost = self.step, self.added
        for _ in range(BLOCK - 1):
            cost = (cost[:, None, :] + self.added[block].transpose(0, 2, 1)).reshape(len(block), -1)
            block = self.step[block].transpose(0, 2, 1).reshape(len(block), -1)
        self.block, self.cost, self.step, self.added = block.tolist(), cost.tolist(), step, added
        self.edits = [[[self._edit(s, q, v) for q in range(4)] for s in range(SYMBOLS)] for v in self.vectors]
        self.last = []
        for q in range(4):
            inserts = ""
            while q not in (START, ASSISTANT):
                inserts, q = inserts + INSERT, NEXT[q]
            self.last.append(inserts)

    def _edit(self, symbol: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
        """Letters up to and with the turn's own edit, the least of the cheapest ones, and the next state."""
        here, letters = _before(symbol, after), ""
        while True:
            found = [(letter, to) for letter, cost, to in _choices(symbol, state, after) if cost == here[state]]
            if INSERT_COST + here[NEXT[state]] == here[state]:
                found.append((INSERT, NEXT[state]))
            letter, state = min(found)
            letters += letter
            if letter != INSERT:
                return letters, state


@lru_cache(maxsize=1)
def tables() -> BlockTables:
    return BlockTables()


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation, given its turns' symbols."""
    t = tables()
    head = len(symbols) % BLOCK
    blocks = (np.frombuffer(symbols, np.uint8)[head:].reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()
    vector, cost, parts = 0, 0, []
    for i in range(len(blocks) - 1, -1, -1):
        parts.append((head + i * BLOCK, head + (i + 1) * BLOCK, vector))
        cost += t.cost[vector][blocks[i]]
        vector = t.block[vector][blocks[i]]
    parts.append((0, head, vector))
    for symbol in reversed(symbols[:head]):
        cost += t.added[vector][symbol]
        vector = t.step[vector][symbol]
    cost += t.vectors[vector][START]
    letters, state = [], START
    for first, stop, vector in reversed(parts):
        after = []
        for symbol in reversed(symbols[first:stop]):
            after.append(vector)
            vector = t.step[vector][symbol]
        for symbol, vector in zip(symbols[first:stop], reversed(after)):
            edit, state = t.edits[vector][symbol][state]
            letters.append(edit)
    return cost, "".join(letters) + t.last[state]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _typed(function):
    """Tells the function the type of the first column, which the conversations' ids keep."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield from function(chain([first], batches), first.schema.field(0).type)
    return run


def _report(batches: Iterator[pa.RecordBatch], conv_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """One row for each conversation; of its turns only their symbols are held."""
    def batch(found: list) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * len(REPORT)
        types = [conv_type, *[pa.int64()] * 6, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv", *REPORT])

    found = []
    for conv, turns in groupby(_rows(batches), key=itemgetter(0)):
        symbols, faults, illegal = bytearray(), [0, 0, 0], 0
        first = last = role_before = None
        distinct, new = 0, False
        for _, turn, sign in turns:
            if sign == FIRST:
                new = True
                continue
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            role, fault = divmod(sign, 4)
            illegal += role_before is not None and ROLES[role_before] + ROLES[role] not in ("su", "ua", "au")
            if fault != BLANK and not new:
                fault = REPEATED
            if fault:
                faults[fault - 1] += 1
            symbols.append(role if not fault else role + 4 if fault == TRUNCATED else GONE)
            role_before, new = role, False
        cost, audit = cheapest_edits(bytes(symbols))
        found.append((conv, last - first + 1 - distinct if distinct else 0, faults[BLANK - 1], faults[REPEATED - 1], faults[TRUNCATED - 1], illegal, cost, audit))
        if len(found) == 10_000:
            yield batch(found)
            found = []
    yield batch(found)


def _repaired(batches: Iterator[pa.RecordBatch], conv_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Applies each conversation's edits, which come before its turns, while the turns stream by."""
    def batch(rows: list) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (conv_type, pa.int64(), pa.string(), pa.string()))], ["conv", "place", "role", "text"])

    rows, size = [], 0
    for conv, turns in groupby(_rows(batches), key=itemgetter(0)):
        edits, place, initial = iter(next(turns)[3]), 0, ""
        for _, role, text, _ in chain(turns, [(conv, None, None, None)]):
            for edit in edits:
                if edit != DELETE:
                    said = (role if edit == KEEP else "assistant" if initial == "u" else "user", "" if edit == INSERT else text)
                    rows.append((conv, place, *said))
                    place, initial, size = place + 1, said[0][:1], size + len(said[1])
                if edit != INSERT:
                    break
            if len(rows) >= 10_000 or size > 1 << 22:
                yield batch(rows)
                rows, size = [], 0
    yield batch(rows)


def _digests(batches: Iterator[pa.RecordBatch], conv_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    convs, digests = [], []
    for conv, turns in groupby(_rows(batches), key=itemgetter(0)):
        digest = hashlib.sha256()
        for _, place, role, text in turns:
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        convs.append(conv)
        digests.append(digest.hexdigest())
    yield pa.RecordBatch.from_arrays([pa.array(convs, conv_type), pa.array(digests, pa.string())], ["conv", "sha256"])


def _turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns under plain names, with two hashes of what they say; a null role or text is one space."""
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit(" ")).alias("role"), F.coalesce(F.col(text_col).cast("string"), F.lit(" ")).alias("text"))
    return rows.withColumn("high", F.xxhash64("role", "text")).withColumn("low", F.xxhash64(F.lit(1), "role", "text"))


def _streamed(rows: DataFrame, order: list[str], function, columns: list[str], schema: str) -> DataFrame:
    """Passes each conversation's rows in order through one task; the function holds a batch at a time."""
    out = T.StructType([rows.schema["conv"], *T.StructType.fromDDL(schema).fields])
    return rows.repartition("conv").sortWithinPartitions("conv", *order).select(*columns).mapInArrow(_typed(function), out)


def repair_report(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults of every conversation and the cheapest edits that make it sound.

    Turns are taken by number, nulls first; equal numbers by role and a hash of the text.  The
    first fault of a turn counts: ``blank`` (white space only), ``duplicate`` (the same role
    and text came earlier) or ``truncated`` (the last character isn't one of ``.!?``).
    ``illegal`` counts neighbouring roles that don't alternate, ``gaps`` missing turn numbers.
    ``audit`` has the initial of each edit in order: keep (free), rerole to user or assistant
    (1), delete (2, the only way with blank and repeated turns) and insert an empty turn (5); a truncated turn that stays costs 5 more.
    Of equally cheap audits the least in ASCII is taken.  Null roles and texts are one space.
    A null conversation id is an id like any other; an empty table has no conversations.
    """
    rows = _turns(turns, conv_col, turn_col, role_col, text_col)
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = rows.select("conv", "turn", "high", "low", (role * 4 + fault).cast("int").alias("sign"))
    # what was said first is marked by a row of its own just before it, so no join meets a hot conversation
    said_first = rows.groupBy("conv", "high", "low").agg(F.min(F.struct("turn")).alias("at")).select("conv", "at.turn", "high", "low", F.lit(FIRST).alias("sign"))
    report = _streamed(rows.union(said_first), ["turn", "high", "low", "sign"], _report, ["conv", "turn", "sign"], ", ".join(f"{c} {t}" for c, t in REPORT.items()))
    return saved(report, "chat_report").withColumnRenamed("conv", conv_col)


def repaired_turns(turns: DataFrame, report: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns after the edits of ``report``: conversation, ``place`` from 0, ``role`` and ``text``.

    The turns of a conversation follow each other in order within one partition.
    """
    rows = _turns(turns, conv_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string")).withColumn("kind", F.lit(1))
    edits = report.select(F.col(conv_col).alias("conv"), "audit", F.lit(0).alias("kind"))
    return _streamed(
        rows.unionByName(edits, allowMissingColumns=True), ["kind", "turn", "high", "low"], _repaired,
        ["conv", "role", "text", "audit"], "place long, role string, text string").withColumnRenamed("conv", conv_col)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines, straight from ``repaired_turns``.

    The digest of a conversation depends on all its text in order, so one task reads it, a batch at a time.
    """
    return repaired.mapInArrow(_typed(_digests), T.StructType([repaired.schema[0], T.StructField("sha256", T.StringType())]))
