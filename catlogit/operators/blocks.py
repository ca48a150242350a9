"""Passes and losses over blocks of examples, for models of any size.

A model with millions of tokens is too large to send to every task, and joining it with every
token of every example moves the whole log twice a pass.  Here the examples stay where they
are.  They are grouped once into blocks of bounded size, by the token of their most varied
field, so that most tokens occur in a single block.  A pass then is::

    model -> join (block, token) pairs -> shuffle to the blocks
      -> per block: margins, gradients and summed proposals (NumPy)
      -> add up per token

What is shuffled are numbers per token and block, never examples, and nothing passes through
Spark's driver.  Several settings share a pass; each has its slot in the numbers of a token.
"""

from __future__ import annotations

from copy import copy
from itertools import accumulate
from typing import Optional, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catlogit.functions import logistic, tokens
from catlogit.functions.logistic import Arrays
from catlogit.session import default_partitions

#: Examples that a block holds on average; more blocks are made of a larger log.
BLOCK_EXAMPLES = 1 << 16
#: Places of the token list among which the most varied field is looked for; a block's later places are worked on together.
FIRST_PLACES = 32
#: Examples, in all and for each block, by which the most varied field and its frequent tokens are
#: found.  They only decide which examples share a block.
LAYOUT_EXAMPLES, LAYOUT_BLOCK_EXAMPLES = 1 << 18, 100

_BLOCK = pa.schema([("block", pa.int64()), ("labels", pa.list_(pa.float64())), ("sizes", pa.list_(pa.int32())), ("codes", pa.list_(pa.int32())),
                    ("used", pa.list_(pa.bool_())), ("vocabulary", pa.list_(pa.string()))])
_BLOCK_SCHEMA = "block long, labels array<double>, sizes array<int>, codes array<int>, used array<boolean>, vocabulary array<string>"


def _as_block(key: tuple[pa.Scalar, ...], examples: pa.Table) -> pa.Table:
    """One row with all examples of a block, their tokens numbered within it (-1: NULL)."""
    flat = examples["tokens"].combine_chunks()
    coded = pc.dictionary_encode(pc.list_flatten(flat))
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    columns = [[key[0].as_py()], [examples["label"].to_numpy()], [pc.fill_null(pc.list_value_length(flat), 0).to_numpy(zero_copy_only=False)],
               [pc.fill_null(coded.indices, -1).to_numpy()], [pc.list_flatten(examples["used"]).to_numpy()], [coded.dictionary]]
    arrays = [pa.array(columns[0], pa.int64())]
    for (values,), field in zip(columns[1:], list(_BLOCK)[1:]):
        values = pa.array(values, field.type.value_type) if isinstance(values, np.ndarray) else values
        arrays.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
    return pa.Table.from_arrays(arrays, schema=_BLOCK)


class _Examples:
    """A block's examples as arrays: for each place the examples with a token there, and those tokens."""

    def __init__(self, block: pa.Table, conditions: int):
        values = {c: block[c].combine_chunks().flatten() for c in _BLOCK.names[1:]}
        self.vocabulary = values["vocabulary"]
        self.labels, sizes, codes = (values[c].to_numpy() for c in ("labels", "sizes", "codes"))
        self.used = values["used"].to_numpy(zero_copy_only=False).reshape(len(self.labels), conditions)
        starts, rows = np.cumsum(sizes) - sizes, np.flatnonzero(sizes)
        # One place at a time is small enough for the processor's cache.
        self.pieces = []
        for place in range(min(FIRST_PLACES, sizes.max(initial=0))):
            self._add(place, rows, codes[starts[rows] + place])
            rows = rows[sizes[rows] > place + 1]
        if len(rows):
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(codes)) - starts[row]
            late = place >= FIRST_PLACES
            self._add(place[late], row[late], codes[late])

    def _add(self, place, row: np.ndarray, code: np.ndarray) -> None:
        there = code >= 0
        self.pieces.append((place[there] if isinstance(place, np.ndarray) else place, row[there], code[there].astype(np.intp)))

    def of(self, condition: Optional[int], without: tuple):
        """Which examples count, and the occurrences (examples, tokens) of those in pieces."""
        chosen = np.ones(len(self.labels), bool) if condition is None else self.used[:, condition]
        pieces = []
        for place, row, code in self.pieces:
            left_out = np.isin(place, without)
            if left_out.any() or condition is not None:
                kept = chosen[row] & ~left_out
                row, code = row[kept], code[kept]
            if len(row):
                pieces.append((row, code))
        return chosen, pieces

    def per_row(self, values: np.ndarray, pieces: list) -> np.ndarray:
        """Sum of the tokens' values for each example."""
        return sum((np.bincount(row, values[code], len(self.labels)) for row, code in pieces), np.zeros(len(self.labels)))

    def states(self, model: Optional[pa.Table], width: int) -> np.ndarray:
        """``width`` numbers for each token of the vocabulary, 0 where the model lacks it."""
        found = np.zeros((width, len(self.vocabulary)))
        if model is not None and model.num_rows:
            found[:, model["code"].to_numpy()] = model["state"].combine_chunks().flatten().to_numpy().reshape(-1, width).T
        return found


class Blocks:
    """Encoded examples (``label, tokens``) in blocks, kept in memory and on disk.

    ``rows`` are conditions on the examples' columns; passes name them by number.  ``part`` numbers
    examples from 0 to below ``parts``: those of different parts share no block, so that passes can go
    over one part alone, see ``of_part``.  ``sizes`` counts the examples of each.
    """

    def __init__(self, encoded: DataFrame, rows: Sequence[Column] = (), num_partitions: Optional[int] = None,
                 part: Optional[Column] = None, parts: int = 1):
        spark = encoded.sparkSession
        self.rows, self.conditions = rows, len(rows)
        used = F.array(*(F.coalesce(r, F.lit(False)) for r in rows)) if rows else F.array_repeat(F.lit(True), 0)
        places = min(encoded.schema["tokens"].metadata.get("places", FIRST_PLACES), FIRST_PLACES)
        part = (F.lit(0) if part is None else part.cast("int")).alias("part")
        found = {0: encoded.count()} if parts == 1 else dict(encoded.groupBy(part).count().collect())
        self.sizes = [found.get(k, 0) for k in range(parts)]
        blocks = [max(size // BLOCK_EXAMPLES + 1, spark.sparkContext.defaultParallelism) for size in self.sizes]
        self.first = [0, *accumulate(blocks)]
        # A pass over one part has no work for more tasks than that part has blocks.
        n = min(num_partitions or default_partitions(spark), max(blocks))

        def of_its_part(values: Sequence[int]) -> Column:
            return F.get(F.array(*map(F.lit, values)), F.col("part"))

        most = of_its_part([size // count + 1 for size, count in zip(self.sizes, blocks)])
        share = min(1.0, max(LAYOUT_EXAMPLES, LAYOUT_BLOCK_EXAMPLES * sum(blocks)) / max(sum(self.sizes), 1))
        some = (encoded.sample(share, seed=0) if share < 1 else encoded).select("tokens", part).persist(StorageLevel.MEMORY_AND_DISK)
        kinds = some.agg(*(F.approx_count_distinct(F.get("tokens", F.lit(i))) for i in range(places))).first()
        # Among similarly varied fields the first: later ones may combine it with others.
        home = next(i for i, k in enumerate(kinds) if 2 * k >= max(kinds))
        token = F.coalesce(F.get("tokens", F.lit(home)), F.lit("")).alias("home")
        examples = encoded.select("label", "tokens", used.alias("used"), part, token)
        # Examples of a token that would overfill a block are spread; there are fewer such tokens than blocks.
        counts = some.groupBy("part", token).agg((F.count(F.lit(1)) / share).alias("count")).where(F.col("count") > most)
        often = spark.createDataFrame(counts.select("part", "home", F.ceil(F.col("count") / most).alias("pieces")).toArrow())
        some.unpersist()
        piece = F.pmod(F.monotonically_increasing_id(), F.coalesce("pieces", F.lit(1)))
        placed = examples.join(F.broadcast(often), ["part", "home"], "left").select(
            (of_its_part(self.first[:-1]) + F.pmod(F.xxhash64("home", piece), of_its_part(blocks))).alias("block"), "label", "tokens", "used")
        self.examples = (placed.groupBy("block").applyInArrow(_as_block, _BLOCK_SCHEMA)
                         .repartition(n, "block").sortWithinPartitions("block").persist(StorageLevel.MEMORY_AND_DISK))
        self.pairs = (self.examples.select(F.col("block").alias("owner"), F.posexplode("vocabulary").alias("code", "feature"))
                      .repartition(n, "feature").sortWithinPartitions("feature").persist(StorageLevel.MEMORY_AND_DISK))

    def number(self, condition: Optional[Column]) -> Optional[int]:
        """The number of one of ``rows``; None stands for all examples."""
        return None if condition is None else next(k for k, row in enumerate(self.rows) if row is condition)

    def of_part(self, part: int) -> Blocks:
        """The blocks of one part; they are released with all others."""
        chosen, (start, end) = copy(self), self.first[part : part + 2]
        chosen.examples = self.examples.where(F.col("block").between(start, end - 1))
        chosen.pairs = self.pairs.where(F.col("owner").between(start, end - 1))
        return chosen

    def release(self) -> None:
        self.pairs.unpersist()
        self.examples.unpersist()

    def _with_states(self, state: Optional[DataFrame], work, schema: str) -> DataFrame:
        """``work(block, states)`` for every block, with the ``feature, state`` rows of its tokens."""
        if state is None:
            return self.examples.groupBy("block").applyInArrow(lambda block: work(block, None), schema)
        needed = self.pairs.join(state.hint("merge"), "feature").select("owner", "code", "state")
        return self.examples.groupBy("block").cogroup(needed.groupBy("owner")).applyInArrow(work, schema)

    def run(self, slots: Sequence[tuple], state: Optional[DataFrame]) -> DataFrame:
        """One pass from ``state``: per token ``w0, b0, c0, l0, w1`` ..., the means of all slots.

        A slot is ``(rule, condition, without, with_loss)``.  NULL stands for tokens that its
        examples lack; ``l`` is the mean loss before the pass and stands with ``bias`` only.
        """
        names = [f"{name}{s}" for s, slot in enumerate(slots) for name in ("nwbcl" if slot[3] else "nwbc")]
        conditions = self.conditions

        def work(block: pa.Table, model: pa.Table) -> pa.Table:
            examples = _Examples(block, conditions)
            states, size, sums = examples.states(model, 3 * len(slots)), len(examples.vocabulary), []
            seen = np.zeros(size, bool)
            bias = pc.index(examples.vocabulary, tokens.BIAS).as_py()
            with np.errstate(all="ignore"):
                for s, (rule, condition, without, with_loss) in enumerate(slots):
                    chosen, pieces = examples.of(condition, without)
                    start = states[3 * s : 3 * s + 3]
                    p = logistic.sigmoid(examples.per_row(start[0], pieces), Arrays)
                    g = rule.gradient(examples.labels, p, Arrays)
                    proposed = np.zeros((4, size))
                    for row, code in pieces:
                        proposed[0] += np.bincount(code, minlength=size)
                        for total, new in zip(proposed[1:], rule.propose(*(values[code] for values in start), g[row], Arrays)):
                            total += np.bincount(code, new, size)
                    sums += list(proposed)
                    seen |= proposed[0] > 0
                    if not with_loss:
                        continue
                    losses = np.zeros(size)
                    if bias >= 0:
                        loss = rule.row_loss(examples.labels, p, Arrays)
                        if rule.regularized_loss:
                            loss = loss + rule.penalty(*(examples.per_row(w, pieces) for w in (np.abs(start[0]), start[0] ** 2)), Arrays)
                        losses[bias] = loss[chosen].sum()
                    sums.append(losses)
            return pa.table([examples.vocabulary.filter(pa.array(seen)), *(pa.array(values[seen]) for values in sums)], ["feature", *names])

        parts = self._with_states(state, work, "feature string, " + ", ".join(f"{name} double" for name in names))
        sums = parts.groupBy("feature").agg(*(F.sum(name).alias(name) for name in names))
        means = [F.when(F.col(f"n{s}") > 0, F.col(f"{name}{s}") / F.col(f"n{s}")).alias(f"{name}{s}") for s in range(len(slots)) for name in "wbc"]
        means += [F.when((F.col("feature") == tokens.BIAS) & (F.col(f"n{s}") > 0), F.col(f"l{s}") / F.col(f"n{s}")).alias(f"l{s}")
                  for s, slot in enumerate(slots) if slot[3]]
        return sums.select("feature", *means)

    def scored(self, state: DataFrame, models: int = 1) -> DataFrame:
        """``label, probability`` of every example under one model, given as ``feature, state`` with one weight each.

        With several models a token's state holds its weight in each, and their probabilities are named
        ``probability0``, ``probability1`` ...
        """
        names = ["probability"] if models == 1 else [f"probability{m}" for m in range(models)]
        conditions = self.conditions

        def work(block: pa.Table, model: pa.Table) -> pa.Table:
            examples = _Examples(block, conditions)
            pieces = examples.of(None, ())[1]
            with np.errstate(over="ignore"):
                found = [logistic.sigmoid(examples.per_row(weights, pieces), Arrays) for weights in examples.states(model, models)]
            return pa.table([examples.labels, *found], ["label", *names])

        return self._with_states(state, work, "label double, " + ", ".join(f"{name} double" for name in names))

    def losses(self, models: DataFrame, slots: Sequence[tuple]) -> list[tuple[int, Optional[float]]]:
        """Rows and mean log loss of each slot ``(condition, without)``; ``models`` has its weights in ``state``."""
        conditions = self.conditions

        def work(block: pa.Table, model: pa.Table) -> pa.Table:
            examples = _Examples(block, conditions)
            states, found = examples.states(model, len(slots)), []
            with np.errstate(all="ignore"):
                for weights, (condition, without) in zip(states, slots):
                    chosen, pieces = examples.of(condition, without)
                    loss = logistic.row_log_loss(examples.labels, logistic.sigmoid(examples.per_row(weights, pieces), Arrays), on=Arrays)
                    found.append((int(chosen.sum()), float(loss[chosen].sum())))
            rows, sums = zip(*found)
            return pa.table({"slot": pa.array(range(len(slots)), pa.int32()), "rows": pa.array(rows, pa.int64()), "loss": pa.array(sums, pa.float64())})

        parts = self._with_states(models, work, "slot int, rows long, loss double")
        sums = {r.slot: (r.rows, r.loss / r.rows if r.rows else None) for r in parts.groupBy("slot").agg(F.sum("rows").alias("rows"), F.sum("loss").alias("loss")).collect()}
        return [sums.get(s, (0, None)) for s in range(len(slots))]
