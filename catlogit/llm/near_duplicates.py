"""Near-duplicate groups from SimHash fingerprints and BK-trees.

Equal fingerprints are joined first, so trees hold distinct ones only.  The 64 bits
are cut into blocks; two fingerprints within the radius agree on at least
``blocks - radius`` of them, so each choice of that many blocks gives a shard key
and every close pair meets in a shard.  A shard's fingerprints are put into BK-trees
of bounded size: a child hangs on its parent by their Hamming distance, and a search
follows only edges within the radius.  A shard larger than one tree is cut into
parts, and each part's tree is sent to the tasks that hold the other parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.llm.graph import components
from catlogit.llm.tables import read_table, small_batches, stored


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text as a signed number: the majority bits of its shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate([[0], np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) + 1])
    ends = np.append(starts[1:] - 1, len(joined))
    hashed = xxhash.xxh64_intdigest
    pairs = zip(starts[: max(1, len(words) - shingle + 1)].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    hashes = np.array([hashed(joined[a:b], 42) for a, b in pairs], "<u8")
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


#: Fingerprints are signed in Spark; their difference is counted on these bits.
_BITS = (1 << 64) - 1


class BKTree:
    """Fingerprints arranged by Hamming distance to their parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = ((node[0] ^ value) & _BITS).bit_count()
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All stored values at most ``radius`` bits from ``value``."""
        stack = [self.root] if self.root else []
        while stack:
            held, children = stack.pop()
            distance = ((held ^ value) & _BITS).bit_count()
            if distance <= radius:
                yield held
            if children:
                if len(children) > 2 * radius + 1:
                    stack += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
                else:
                    stack += [c for d, c in children.items() if -radius <= d - distance <= radius]


def _local_links(own: list[int], other: list[int] | None, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within the radius: at most one per fingerprint and tree."""
    tree, group = BKTree(), {}

    def top(x: int) -> int:
        while group.setdefault(x, x) != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    if other is not None:
        for value in own:
            tree.add(value)
    for value in own if other is None else other:
        for near in tree.within(value, radius):
            a, b = top(value), top(near)
            if a != b:
                group[max(a, b)] = min(a, b)
                yield value, near
        if other is None:
            tree.add(value)


def close_links(prints: DataFrame, radius: int, blocks: int = 6, tree_size: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` within the radius."""
    if not 0 <= radius < blocks <= 64:
        raise ValueError("blocks must be more than radius and at most 64")
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    keys = []
    for k, chosen in enumerate(combinations(masks, blocks - radius)):
        mask = sum(chosen)
        keys.append(F.struct(F.lit(k).alias("k"), F.col("fp").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bits")))
    shards = prints.select("fp", F.explode(F.array(*keys)).alias("key")).select("fp", "key.k", "key.bits")
    # Shards beyond one tree are few: at most one per ``tree_size`` rows.
    large = (shards.groupBy("k", "bits").count().where(F.col("count") > tree_size)
             .select("k", "bits", F.ceil(F.col("count") / tree_size).cast("int").alias("parts")))
    cut = shards.join(large, ["k", "bits"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least("part", other).alias("x"), F.greatest("part", other).alias("y")))
    placed = (cut.withColumn("part", part).withColumn("pair", F.explode(pairs))
              .select("k", "bits", "pair.x", "pair.y", "part", "fp"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, ([], [])

        def flush(out: list) -> None:
            if key is not None and len(rows[0]) + len(rows[1]) > 1:
                out += _local_links(rows[0], None if key[2] == key[3] else rows[1], radius)

        for batch in batches:
            found: list[tuple[int, int]] = []
            columns = batch.to_pydict()
            for *now, part, fp in zip(*(columns[c] for c in ("k", "bits", "x", "y", "part", "fp"))):
                if now != key:
                    flush(found)
                    key, rows = now, ([], [])
                rows[part != now[2]].append(fp)
            yield _link_batch(found)
        found = []
        flush(found)
        yield _link_batch(found)

    by = ["k", "bits", "x", "y"]
    return placed.repartition(*by).sortWithinPartitions(*by).mapInArrow(link, "a long, b long")


def _link_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                          radius: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (hex) and ``component_id``.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links.  NULL and empty texts
    have fingerprint zero and link like any other.  Rows with a NULL id take part in
    linking; their group's id is NULL only if no row of the group has one.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([fingerprint(t, shingle) for t in texts], pa.int64())], ["doc_id", "fp"])

    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
                  .mapInArrow(prints, f"doc_id {id_type}, fp long"), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = stored(components(close_links(distinct.select("fp"), radius)), "roots")
    grouped = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(grouped.join(lowest, "root").select("fp", "component_id"), "groups")
    return rows.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, at most four differing bits."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
