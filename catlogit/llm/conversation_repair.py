"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Turns can be kept, given another role, deleted or inserted, each
at its own cost; the cheapest sequence of edits is a shortest path (Viterbi) through four
states: nothing yet, after a system turn, after a user turn, after an assistant turn.

Conversations are sorted across the cluster by ranges, so one of any length is spread
over tasks and split into chunks.  The costs of finishing run backwards, and a chunk does
not know those of the chunk behind it.  All chunks therefore start from a guess, and
fix-up passes run them again with their neighbour's vector.  Only differences between
states decide, so the passes end once all vectors agree up to a constant, which takes a
few turns and not the whole conversation.  Each chunk is then traced from its entry state.
Conversations that lie within one chunk, nearly all, are finished in the first pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catlogit.llm.tables import stored

_BLANKS = " \t\n\v\f\r"
_NAMES = {2: "user", 3: "assistant"}
#: State after the next turn of a sound conversation, by state; and where a kept turn leads, by initial and state.
_FOLLOWING = (2, 2, 3, 2)
_KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_DELETE, _INSERT, _REROLE, _TRUNCATED = 3, 2, 2, 1
#: Costs of finishing after the last turn: a system turn lacks a pair, a user turn its answer.
_END = (0, 2 * _INSERT, _INSERT, 0)
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns", "cost")
_LINES = "array<struct<role: string, text: string>>"


@lru_cache(maxsize=None)
def _step(kind: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int, int], ...]]:
    """Costs before a turn, less the smallest, and by state the best edit, its next state and its cost.

    ``kind`` is the role's initial after a mark: ``-`` if the turn must go, ``+`` if it is truncated.
    Of equally cheap edits the first in the alphabet is taken.
    """
    options = []
    for state in range(4):
        found = {"D": (_DELETE + after[state], state, _DELETE)}
        if kind[0] != "-":
            extra = _TRUNCATED * (kind[0] == "+")
            if state in _KEPT.get(kind[1:], {}):
                to = _KEPT[kind[1:]][state]
                found["K"] = (extra + after[to], to, extra)
            to = _FOLLOWING[state]
            found["R"] = (_REROLE + extra + after[to], to, _REROLE + extra)
        options.append(found)
    costs = [min(found.values())[0] for found in options]
    for state in (2, 3, 0, 1):
        costs[state] = min(costs[state], _INSERT + costs[_FOLLOWING[state]])
    edits = []
    for state, found in enumerate(options):
        to = _FOLLOWING[state]
        found["I"] = (_INSERT + costs[to], to, _INSERT)
        edits.append(next((edit, found[edit][1], found[edit][2]) for edit in sorted(found) if found[edit][0] == costs[state]))
    return tuple(c - min(costs) for c in costs), tuple(edits)


def _costs_before(kinds: list[str], after: tuple[int, ...]) -> tuple[int, ...]:
    for kind in reversed(kinds):
        after = _step(kind, after)[0]
    return after


def _trace(kinds: list[str], after: tuple[int, ...], state: int, last: bool) -> tuple[list[tuple[str, int, int]], int]:
    """Best edits from ``state`` as (edit, state reached, cost), and the state behind the chunk."""
    best = []
    for kind in reversed(kinds):
        after, edits = _step(kind, after)
        best.append(edits)
    path = []
    for edits in reversed(best):
        while True:
            path.append(edits[state])
            state = edits[state][1]
            if path[-1][0] != "I":
                break
    while last and state in (1, 2):
        state = _FOLLOWING[state]
        path.append(("I", state, _INSERT))
    return path, state


def _repaired(path: list[tuple[str, int, int]], roles: list[str], texts: list[str]) -> dict:
    """What a traced path makes of the turns."""
    turns = zip(roles, texts)
    lines = []
    for edit, state, _ in path:
        role, text = (_NAMES[state], "") if edit == "I" else next(turns)
        if edit != "D":
            lines.append({"role": _NAMES[state] if edit == "R" else role, "text": text})
    return {"cost": sum(cost for _, _, cost in path), "audit": "".join(edit for edit, _, _ in path), "repaired": lines}


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


class _Chunk:
    """Consecutive turns of one conversation."""

    def __init__(self, conv, number: int):
        self.conv, self.number, self.bytes = conv, number, 0
        self.kinds, self.roles, self.texts, self.turns = [], [], [], []
        self.counts = dict.fromkeys(_COUNTS, 0)

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        end = text.rstrip(_BLANKS)[-1:]
        fault = "blank" if not end else "duplicate" if again else "truncated" if end not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        if self.kinds:
            self.counts["illegal"] += _illegal(self.roles[-1][:1], role[:1])
        self.counts["turns"] += turn is not None and (not self.turns or turn != self.turns[-1])
        if turn is not None:
            self.turns = [self.turns[0] if self.turns else turn, turn]
        self.kinds.append({None: " ", "truncated": "+"}.get(fault, "-") + role[:1])
        self.roles.append(role)
        self.texts.append(text)
        self.bytes += len(text) + len(role)

    def row(self, whole: bool) -> dict:
        """The finished conversation, or the chunk with costs that rest on a guess."""
        row = {"conv": self.conv, "whole": whole, "chunk": self.number, **self.counts,
               "first_turn": self.turns[0] if self.turns else None, "last_turn": self.turns[-1] if self.turns else None}
        if whole:
            return row | _repaired(_trace(self.kinds, _END, 0, True)[0], self.roles, self.texts)
        return row | {"kinds": self.kinds, "roles": self.roles, "texts": self.texts, "costs": _costs_before(self.kinds, _END)}


def _all_edges(chunks: pa.Table) -> pa.Table:
    """Entry state of every chunk of one conversation, and what only shows between two chunks."""
    state, before, rows = 0, None, []
    for row in sorted(chunks.to_pylist(), key=lambda r: r["chunk"]):
        same_turn = before is not None and before["last"] is not None and before["last"] == row["first_turn"]
        rows.append({"conv": row["conv"], "chunk": row["chunk"], "entry": state, "turns_shared": int(same_turn),
                     "illegal_between": int(before is not None and _illegal(before["role"], row["first_role"]))})
        state = row["exits"][state]
        before = {"last": row["last_turn"] if row["last_turn"] is not None else before and before["last"], "role": row["last_role"]}
    return pa.Table.from_pylist(rows, schema=pa.schema([("conv", chunks.schema.field("conv").type), ("chunk", pa.int64()),
                                                        ("entry", pa.int32()), ("turns_shared", pa.int64()), ("illegal_between", pa.int64())]))


def _finish_split(chunks: DataFrame, conv_type: str) -> DataFrame:
    """Repair the conversations whose turns lie in several chunks."""
    order = Window.partitionBy("conv").orderBy("chunk")
    arrow_conv = {}

    def run_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                last = row["after"] is None
                after = _END if last else tuple(row["after"])
                costs = _costs_before(row["kinds"], after)
                row["changed"] = list(costs) != row["costs"]
                row["costs"] = list(costs)
                row["exits"] = [_trace(row["kinds"], after, state, last)[1] for state in range(4)]
            fields = [batch.schema.field(n) for n in ("conv", "chunk", "kinds", "costs", "after")]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([*fields, ("changed", pa.bool_()), ("exits", pa.list_(pa.int32()))]))

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                last = row["after"] is None
                path, _ = _trace(row["kinds"], _END if last else tuple(row["after"]), row["entry"], last)
                rows.append({"conv": row["conv"], "chunk": row["chunk"], **_repaired(path, row["roles"], row["texts"])})
            line = pa.struct([("role", pa.string()), ("text", pa.string())])
            yield pa.RecordBatch.from_pylist(rows, pa.schema([batch.schema.field("conv"), ("chunk", pa.int64()), ("cost", pa.int64()),
                                                              ("audit", pa.string()), ("repaired", pa.list_(line))]))

    vectors = chunks.select("conv", "chunk", "kinds", "costs")
    while True:
        seen = vectors.select("conv", "chunk", "kinds", "costs", F.lead("costs").over(order).alias("after"))
        vectors = stored(seen.mapInArrow(run_again, f"conv {conv_type}, chunk long, kinds array<string>, costs array<int>, after array<int>, "
                                                    "changed boolean, exits array<int>"), "conversation-costs")
        if vectors.where("changed").isEmpty():
            break
    edges = (vectors.join(chunks.select("conv", "chunk", "first_turn", "last_turn", F.substring(F.element_at("roles", 1), 1, 1).alias("first_role"),
                                        F.substring(F.element_at("roles", -1), 1, 1).alias("last_role")), ["conv", "chunk"])
             .drop("kinds", "costs", "after", "changed").groupBy("conv")
             .applyInArrow(_all_edges, f"conv {conv_type}, chunk long, entry int, turns_shared long, illegal_between long"))
    edges = stored(edges, "conversation-edges")
    traced = (chunks.select("conv", "chunk", "kinds", "roles", "texts").join(vectors.select("conv", "chunk", "after"), ["conv", "chunk"])
              .join(edges.select("conv", "chunk", "entry"), ["conv", "chunk"])
              .mapInArrow(trace, f"conv {conv_type}, chunk long, cost long, audit string, repaired {_LINES}"))
    pieces = traced.groupBy("conv").agg(F.sum("cost").alias("cost"), F.array_sort(F.collect_list(F.struct("chunk", "audit", "repaired"))).alias("p"))
    counts = chunks.join(edges, ["conv", "chunk"]).groupBy("conv").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")), (F.sum("illegal") + F.sum("illegal_between")).alias("illegal"),
        (F.sum("turns") - F.sum("turns_shared")).alias("turns"), F.min("first_turn").alias("first_turn"), F.max("last_turn").alias("last_turn"))
    return counts.join(pieces, "conv").withColumns({"audit": F.array_join("p.audit", ""), "repaired": F.flatten("p.repaired")}).drop("p")


def repair_conversations(turns: DataFrame, chunk_turns: int = 4096, chunk_bytes: int = 4 << 20) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id, turn, role, text``) with faults, cheapest repair and result.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired``.
    Turns are read in the order of ``turn``, NULL first; rows that share a turn come in a
    fixed order of their contents.  Each turn counts under its first fault: ``blank`` (no
    text), ``duplicate`` (role and text seen earlier), ``truncated`` (does not end in one of
    ``.!?``).  ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose
    roles cannot follow each other.  Blank and repeated turns must be deleted (3), any other
    turn may be; a new role costs 2, an inserted empty turn 2, a truncated turn that stays 1.
    ``audit`` has the initial of every edit (Keep, Rerole, Delete, Insert), the first in the
    alphabet among the cheapest, and ``repaired`` the turns that result.  A NULL role or text is
    read as one space, an empty role is no role and has to go; no turns give no rows; other
    columns are ignored.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select(F.col("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumns({"content": F.xxhash64("role", "text"), "place": F.coalesce("turn", F.lit(-(1 << 63)).cast("long"))})
    repeated = rows.groupBy("conv", "content").agg(F.min("place").alias("first_place"), F.count("*").alias("n")).where("n > 1").drop("n")
    key = ["conv", "place", "content"]
    ordered = (rows.join(repeated, ["conv", "content"], "left").withColumn("again", F.coalesce(F.col("place") > F.col("first_place"), F.lit(False)))
               .select("conv", "place", "content", "turn", "role", "text", "again").repartitionByRange(*key).sortWithinPartitions(*key))

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        schema = None
        # The first conversation of a range may have begun in the range before, the last may go on in the next.
        chunk, before, split, out = None, None, True, []
        for batch in batches:
            if schema is None:
                line = pa.struct([("role", pa.string()), ("text", pa.string())])
                schema = pa.schema([batch.schema.field("conv"), ("whole", pa.bool_()), ("chunk", pa.int64()), *((c, pa.int64()) for c in _COUNTS),
                                    ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("audit", pa.string()), ("repaired", pa.list_(line)),
                                    *((c, pa.list_(pa.string())) for c in ("kinds", "roles", "texts")), ("costs", pa.list_(pa.int32()))])
            for row in batch.to_pylist():
                if chunk is not None and row["conv"] != chunk.conv:
                    out.append(chunk.row(not split))
                    chunk, split = None, False
                elif chunk is not None and (len(chunk.kinds) >= chunk_turns or chunk.bytes >= chunk_bytes):
                    out.append(chunk.row(False))
                    chunk, split = None, True
                if chunk is None:
                    number += 1
                    chunk = _Chunk(row["conv"], number)
                same = (row["conv"], row["place"], row["content"])
                chunk.add(row["turn"], row["role"], row["text"], row["again"] or same == before)
                before = same
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if chunk is not None:
            yield pa.RecordBatch.from_pylist([chunk.row(False)], schema)

    counts = ", ".join(f"{c} long" for c in _COUNTS)
    chunks = stored(ordered.mapInArrow(chunked, f"conv {conv_type}, whole boolean, chunk long, {counts}, first_turn long, last_turn long, audit string, "
                                                f"repaired {_LINES}, kinds array<string>, roles array<string>, texts array<string>, costs array<int>"),
                    "conversation-chunks")
    done = chunks.where("whole").unionByName(_finish_split(chunks.where("NOT whole"), conv_type), allowMissingColumns=True)
    gaps: Column = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns"), F.lit(0).cast("long"))
    return done.select(F.col("conv").alias("conv_id"), gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired")
