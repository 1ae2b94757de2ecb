"""Repair the structure of conversations: the cheapest edits after which roles alternate as they should.

A well-formed conversation is empty or has an optional system turn, then user and assistant in turn, ending with
the assistant. Each turn can be kept, given another role or deleted, and empty turns can be inserted. Turns that
are blank, or that repeat an earlier turn's role and text, have to go; a turn that breaks off costs more to keep.

The edits are found by divide and conquer in linear space. Only four things can have happened so far in a
well-formed conversation (`STATES`), so two vectors of four costs say what the best edits cost from the start to
the middle and from the middle to the end. They meet in the middle, where the state with the least sum is the one
to pass through, and each half is solved in the same way. Of equally cheap edits those count whose initials come
first in the alphabet. For that, the forward vector also ranks its four states by the initials on the way there.
Every way to the middle ends with an edit of the same turn, so none begins another and ranks decide alone.

A conversation may have any number of turns. Turns are sorted across tasks and packed into blocks, each within one
task. Most conversations lie inside a block. For the others, every block is summed up as costs between states, the
same division chooses the states at the borders of blocks, and then all blocks are solved on their own.

Nulls count as one space, turns without a number come first, and turns with equal numbers are ordered by role and
text. Columns other than conv_id, turn, role and text are left out. Without turns there are no results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir

#: What has been said so far: nothing, a system turn, a user turn last, an assistant turn last.
STATES = NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn whose role begins with a letter.
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER,
        (USER, "a"): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
WHITE = " \t\n\v\f\r"

#: Ways from state to state: their cost, and what ranks equally cheap ones from the same state.
Moves = tuple[tuple[int, int, int, object], ...]


def _other(state: int) -> int:
    """The state after the one turn of a user or assistant that may follow."""
    return ASSISTANT if state == USER else USER


def _least(moves: list[tuple[int, int, int, object]]) -> Moves:
    best = {}
    for a, b, cost, label in moves:
        best[a, b] = min(best.get((a, b), (inf, label)), (cost, label))
    return tuple((a, b, *found) for (a, b), found in best.items())


@cache
def turn_moves(initial: str, fault: str | None) -> Moves:
    """Ways past one turn, insertions before it included."""
    moves = []
    for start in STATES:
        state = start
        for inserted in range(4):
            cost, before = inserted * COST[INSERT], inserted * INSERT
            moves.append((start, state, cost + COST[DELETE], before + DELETE))
            if fault not in ("blank", "duplicate"):
                cost += TRUNCATED_COST if fault == "truncated" else 0
                if (state, initial) in NEXT:
                    moves.append((start, NEXT[state, initial], cost + COST[KEEP], before + KEEP))
                moves.append((start, _other(state), cost + COST[REROLE], before + REROLE))
            state = _other(state)
    return _least(moves)


#: Ways to end a conversation: it may be empty or end with the assistant. They lead to the state NOTHING.
END: Moves = ((NOTHING, NOTHING, 0, ""), (ASSISTANT, NOTHING, 0, ""), (USER, NOTHING, COST[INSERT], INSERT),
              (SYSTEM, NOTHING, 2 * COST[INSERT], 2 * INSERT))


@lru_cache(100_000)
def _forward(costs: tuple, ranks: tuple, moves: Moves) -> tuple[tuple, tuple, int]:
    """Costs and ranks of the four states after one more step, and how much all costs were lowered by."""
    best = [(inf, 4, "")] * 4
    for a, b, cost, label in moves:
        if costs[a] < inf:
            best[b] = min(best[b], (costs[a] + cost, ranks[a], label))
    low = min(b[0] for b in best)
    order = sorted(STATES, key=lambda s: (best[s][0] == inf, best[s][1:]))
    return tuple(b[0] - low for b in best), tuple(order.index(s) for s in STATES), low


@lru_cache(100_000)
def _backward(costs: tuple, moves: Moves) -> tuple:
    """Costs from the four states to the end, one step earlier."""
    best = [inf] * 4
    for a, b, cost, _ in moves:
        best[a] = min(best[a], cost + costs[b])
    low = min(best)
    return tuple(b - low for b in best)


def _only(state: int) -> tuple:
    return tuple(0 if s == state else inf for s in STATES)


def states_passed(steps: Sequence[Moves], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way from start to end, by division in the middle."""
    passed = [end] * len(steps)
    halves = [(0, len(steps), start, end)]
    while halves:
        first, last, start, end = halves.pop()
        if last - first < 2:
            continue
        middle = (first + last) // 2
        costs, ranks, after = _only(start), (0, 0, 0, 0), _only(end)
        for moves in steps[first:middle]:
            costs, ranks, _ = _forward(costs, ranks, moves)
        for moves in reversed(steps[middle:last]):
            after = _backward(after, moves)
        meet = min(STATES, key=lambda s: (costs[s] + after[s], ranks[s]))
        passed[middle - 1] = meet
        halves += [(first, middle, start, meet), (middle, last, meet, end)]
    return passed


def cheapest_edits(steps: Sequence[Moves], start: int = NOTHING, end: int = NOTHING) -> list[str]:
    """For each step the initials of its edits: insertions, then what happens to the turn itself."""
    edits, state = [], start
    for moves, following in zip(steps, states_passed(steps, start, end), strict=True):
        edits.append(next(label for a, b, _, label in moves if (a, b) == (state, following)))
        state = following
    return edits


def _summed_up(steps: Sequence[Moves]) -> Moves:
    """Ways through a whole block, as if it were one step."""
    moves = []
    for start in STATES:
        costs, ranks, total = _only(start), (0, 0, 0, 0), 0
        for step in steps:
            costs, ranks, low = _forward(costs, ranks, step)
            total += low
        moves += [(start, s, int(costs[s] + total), ranks[s]) for s in STATES if costs[s] < inf]
    return tuple(moves)


def _digest(role: str, text: str) -> bytes:
    return hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()


def _faults(turns: list[dict], earlier: set[bytes]) -> list[str | None]:
    """What is wrong with each turn. `earlier` has digests of turns in blocks before, and gets those of this one."""
    faults = []
    for turn in turns:
        said, own = turn["text"].rstrip(WHITE), _digest(turn["role"], turn["text"])
        faults.append("blank" if not said else "duplicate" if own in earlier else
                      None if said[-1] in ".!?" else "truncated")
        earlier.add(own)
    return faults


def _steps(turns: list[dict], faults: list[str | None]) -> list[Moves]:
    return [turn_moves(turn["role"][:1], fault) for turn, fault in zip(turns, faults, strict=True)]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring turns of a conversation in one row. Those at the ends of a batch may go on in another one."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = pc.dictionary_encode(batch.column("conv_id"), null_encoding="encode").indices.to_numpy()
        first = np.append(0, np.flatnonzero(np.diff(codes)) + 1)
        inner = np.ones(len(first), dtype=bool)
        inner[[0, -1]] = False
        turns = pa.StructArray.from_arrays([batch.column(c) for c in ("turn", "role", "text")], ["turn", "role", "text"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(block + np.arange(len(first))), pa.array(inner), batch.column("conv_id").take(pa.array(first)),
             pa.ListArray.from_arrays(pa.array(np.append(first, len(codes)), pa.int32()), turns)],
            ["block", "inner", "conv_id", "turns"])
        block += len(first)


_EDITS = "array<struct<edit:string,fault:string,turn:bigint,was:string,role:string,text:string>>"


def _edited(turns: list[dict], faults: list[str | None], edits: list[str], state: int) -> list[dict]:
    """A row for each edit; `was` is the role before it."""
    rows = []
    for turn, fault, initials in zip([*turns, None], [*faults, None], [*edits, ""][: len(turns) + 1], strict=True):
        for edit in initials:
            if edit == INSERT:
                state = _other(state)
                rows.append({"edit": edit, "role": ROLES[state], "text": ""})
                continue
            role = turn["role"]
            if edit != DELETE:
                state = NEXT[state, role[:1]] if edit == KEEP else _other(state)
            rows.append({"edit": edit, "fault": fault, "turn": turn["turn"], "was": role,
                         "role": ROLES[state] if edit == REROLE else role, "text": turn["text"]})
    return rows


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each block: of a whole conversation, or from one state to another if they are given."""
    fields = pa.list_(pa.struct([("edit", pa.string()), ("fault", pa.string()), ("turn", pa.int64()),
                                 ("was", pa.string()), ("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        parts = "enter" in batch.schema.names
        for at in range(0, batch.num_rows, 256):
            some, edits = batch.slice(at, 256), []
            for row in some.drop_columns(["conv_id"]).to_pylist():
                faults = _faults(row["turns"], set(row["earlier"] or ()) if parts else set())
                start, end = (row["enter"], row["leave"]) if parts else (NOTHING, None)
                steps = _steps(row["turns"], faults) + ([END] if end is None else [])
                found = cheapest_edits(steps, start, NOTHING if end is None else end)
                edits.append(_edited(row["turns"], faults, found, start))
            yield pa.RecordBatch.from_arrays(
                [some.column("conv_id"), some.column("block"), pa.array(edits, fields)], ["conv_id", "block", "edits"])


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """States at which to enter and leave each block of a conversation."""
    for batch in batches:
        for blocks in batch.column("blocks").to_pylist():
            steps = [tuple(zip(*[iter(b["moves"])] * 4, strict=True)) for b in blocks]
            passed = states_passed([*steps, END], NOTHING, NOTHING)[:-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b["block"] for b in blocks], pa.int64()), pa.array([NOTHING, *passed[:-1]], pa.int32()),
                 pa.array([*passed[:-1], None], pa.int32())], ["block", "enter", "leave"])


def _block_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        moves = [[x for move in _summed_up(_steps(row["turns"], _faults(row["turns"], set(row["earlier"] or ()))))
                  for x in move] for row in batch.select(["turns", "earlier"]).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("block"),
                                          pa.array(moves, pa.list_(pa.int64()))], ["conv_id", "block", "moves"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = [list({_digest(t["role"], t["text"]) for t in turns}) for turns in batch.column("turns").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("block"),
                                          pa.array(own, pa.list_(pa.binary()))], ["conv_id", "block", "said"])


def repair(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """The edits of each conversation: columns conv_id, block, edits and whole.

    `edits` has, in order, the edit (K keeps, R gives another role, D deletes, I inserts), the turn's fault
    (blank, duplicate, truncated), its number, its role before and after, and its text. A conversation has one
    row if `whole` is true, else several that follow each other by `block`.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    # The last key spreads equal turns, which may be many, over tasks.
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text", "spread"]
    kind = rows.schema["conv_id"].dataType.simpleString()
    path = work_dir(spark, "conversations")
    rows.withColumn("spread", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order) \
        .drop("spread").mapInArrow(_pack, f"block long, inner boolean, conv_id {kind}, "
                                          "turns array<struct<turn:bigint,role:string,text:string>>") \
        .write.parquet(path)
    blocks = spark.read.parquet(path)
    result = f"conv_id {kind}, block long, edits {_EDITS}"
    inner = blocks.where("inner").select("conv_id", "block", "turns").mapInArrow(_solve, result)

    # Few conversations touch the border of a batch; a very long one has many blocks.
    outer = blocks.where("not inner").select("conv_id", "block", "turns")
    said = outer.mapInArrow(_digests, f"conv_id {kind}, block long, said array<binary>") \
        .select("conv_id", "block", F.explode("said").alias("said"))
    first = said.groupBy(F.col("conv_id").alias("conv"), F.col("said").alias("again")) \
        .agg(F.min("block").alias("first"), F.count("*").alias("blocks")).where("blocks > 1")
    earlier = said.join(first, F.expr("conv_id <=> conv and said = again and block > first")) \
        .groupBy("block").agg(F.collect_list("said").alias("earlier"))
    outer = outer.join(earlier, "block", "left")
    states = outer.mapInArrow(_block_moves, f"conv_id {kind}, block long, moves array<bigint>") \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "moves"))).alias("blocks")) \
        .select("blocks").mapInArrow(_borders, "block long, enter int, leave int")
    outer = outer.join(states, "block").select("conv_id", "block", "turns", "earlier", "enter", "leave") \
        .mapInArrow(_solve, result)
    return inner.withColumn("whole", F.lit(True)).union(outer.withColumn("whole", F.lit(False)))


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, in order by conv_id, block and place."""
    return repaired.select("conv_id", "block", F.posexplode("edits").alias("place", "edit")) \
        .where(F.col("edit.edit") != DELETE).select("conv_id", "block", "place", "edit.role", "edit.text")


class _Report:
    """Figures of one conversation, whose edits come in order."""

    NAMES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def __init__(self) -> None:
        self.counts = dict.fromkeys(self.NAMES, 0)
        self.audit: list[str] = []
        self._digest, self._written = hashlib.sha256(), False
        self._turn, self._role = None, None

    def add(self, edits: list[dict]) -> None:
        counts = self.counts
        self.audit.append("".join(e["edit"] for e in edits))
        for e in edits:
            edit, fault, role = e["edit"], e["fault"], e["was"]
            counts["cost"] += COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            if fault:
                counts[fault] += 1
            if edit != INSERT:
                counts["illegal"] += self._role is not None and self._role + role[:1] not in ("su", "ua", "au")
                self._role = role[:1]
                if e["turn"] is not None:
                    counts["gaps"] += max(0, e["turn"] - self._turn - 1) if self._turn is not None else 0
                    self._turn = e["turn"]
            if edit != DELETE:
                self._digest.update(f"{chr(10) * self._written}{e['role']}:{e['text']}".encode())
                self._written = True

    def row(self) -> tuple:
        return *self.counts.values(), "".join(self.audit), self._digest.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each stretch of neighbouring rows of a conversation."""
    names = [*_Report.NAMES, "audit", "repaired_sha256"]

    def table(conv: list, rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [pa.int64()] * len(_Report.NAMES) + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(conv, kind), *[pa.array([r[i] for r in rows], k)
                                                                   for i, k in enumerate(kinds)]], ["conv_id", *names])

    current, report, kind = None, None, None
    for batch in batches:
        conv, rows, kind = [], [], batch.schema.field("conv_id").type
        for at in range(batch.num_rows):
            own = batch.column("conv_id")[at].as_py()
            if report is not None and own != current:
                conv.append(current)
                rows.append(report.row())
                report = None
            current, report = own, report or _Report()
            report.add(batch.column("edits")[at].as_py())
        yield table(conv, rows, kind)
    if report is not None:
        yield table([current], [report.row()], kind)


def repair_report(repaired: DataFrame) -> DataFrame:
    """For each conversation what was wrong with it, the edits' cost and initials, and a digest of the result.

    `gaps` counts turn numbers that are missing in between, `illegal` neighbours whose roles may not follow each
    other, `blank`, `duplicate` and `truncated` faulty turns. `repaired_sha256` is that of the lines `role:text`.
    A digest has to be computed in order, so a conversation's blocks are read one after the other by one task.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, " + ", ".join(f"{n} long" for n in _Report.NAMES) + ", audit string, repaired_sha256 string"
    rows = repaired.select("conv_id", "block", "edits")
    parts = rows.where(~repaired["whole"]).repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return rows.where(repaired["whole"]).mapInArrow(_reports, schema).union(parts.mapInArrow(_reports, schema))
