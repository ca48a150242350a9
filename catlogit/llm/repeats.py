"""Remove passages that repeat an earlier document, found with suffix trees.

Every word position starts a suffix.  Two documents share a passage of ``size``
words exactly when two of their suffixes meet in a tree node at that depth or below.

* Documents are dealt into buckets of a few megabytes.
* A first exchange sorts out suffixes that cannot meet another document: each window
  names the smallest hash among its short word runs, and only windows whose name turns
  up in two documents go on.  Equal windows have equal names, so none is lost.
* The remaining suffixes are split by a variable-length prefix, which ends at a word
  picked by its hash, into groups that fit in memory.  A group is sorted, which is the
  leaf order of its suffix tree; the common length of neighbours gives the inner nodes.
  A node at full depth is a repeat, and its smallest document keeps the passage.

Equal windows of one bucket travel once, so a passage that a third of all documents
share adds at most one entry per bucket to its group.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.llm.tables import read_table
from catlogit.llm.words import Words, mix, split_words, window_hashes

_ONE = np.uint64(1)
#: Words of the runs that name a window, and the share (one in so many) of words that end a prefix.
_RUN, _PREFIX_END = 5, np.uint64(4)
_LAST_ID = np.iinfo(np.int64).max


def _ordered(table: pa.Table) -> pa.Table:
    """A bucket's documents in an order that each exchange finds again."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def _column(table: pa.Table, name: str) -> pa.Array:
    chunks = table.column(name).combine_chunks()
    return chunks.chunk(0) if isinstance(chunks, pa.ChunkedArray) else chunks


def _named_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Name and first word of every window of ``size`` words within one document."""
    run = min(_RUN, size)
    runs, at = window_hashes(words, run)
    spread = size - run + 1
    n = len(runs) - spread + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    names = runs[:n].copy()
    for k in range(1, spread):
        np.minimum(names, runs[k : k + n], out=names)
    inside = words.rows[at[:n]] == words.rows[at[spread - 1 :]]
    return names[inside] & ~_ONE, at[:n][inside]


def _distinct_names(names: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sorted distinct names; the lowest bit says that two documents of the bucket share one."""
    if not len(names):
        return names
    change = np.append(True, (names[1:] != names[:-1]) | (rows[1:] != rows[:-1]))
    names, rows = names[change], rows[change]
    order = np.lexsort((rows, names))
    names, rows = names[order], rows[order]
    first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    return names[first] | (np.minimum.reduceat(rows, first) != np.maximum.reduceat(rows, first)).astype(np.uint64)


def _parts_of(names: np.ndarray, parts: int) -> np.ndarray:
    """Bounds that cut sorted names into ``parts`` equal ranges of the hash space."""
    limits = [min(i * (1 << 64) // parts, (1 << 64) - 1) for i in range(1, parts)]
    return np.concatenate([[0], np.searchsorted(names, np.array(limits, np.uint64)), [len(names)]])


def remove_repeats(docs: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text",
                   bucket_bytes: int = 6 << 20) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_text``.

    A word goes when a window of ``size`` words covers it whose words also stand in a
    document with a smaller id.  Windows are judged on the input.  ``kept_text`` joins the
    kept words by single spaces.  Ids are whole numbers; a NULL id counts as larger than
    all others, rows with the same id never remove each other's words, and NULL or empty
    texts have no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = total // bucket_bytes + 1
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("doc_id"), text.alias("text"),
                        F.col(id_col).isNull().alias("no_id"))
    texts = texts.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)))

    def ask_names(table: pa.Table) -> pa.Table:
        table = _ordered(table)
        words = split_words(_column(table, "text"))
        windows, at = _named_windows(words, size)
        names = _distinct_names(windows, words.rows[at])
        cuts = _parts_of(names, parts)
        return pa.table({"bucket": pa.array(np.full(parts, table.column("bucket")[0].as_py())), "part": pa.array(np.arange(parts)),
                         "names": pa.array([names[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def answer_names(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x, np.uint64) for x in table.column("names").to_pylist()]
        names = np.concatenate(asked)
        order = np.argsort(names | _ONE, kind="stable")
        ordered = names[order]
        same = np.append(False, (ordered[1:] | _ONE) == (ordered[:-1] | _ONE)) if len(names) else np.zeros(0, bool)
        shared = same | (ordered & _ONE).astype(bool)
        shared[:-1] |= same[1:]
        found = np.empty(len(names), bool)
        found[order] = shared
        cuts = np.cumsum([0, *map(len, asked)])
        return pa.table({"bucket": table.column("bucket"), "part": table.column("part"),
                         "shared": pa.array([np.packbits(found[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def ask_trees(table: pa.Table, answers: pa.Table) -> pa.Table:
        schema = pa.schema({"bucket": pa.int64(), "part": pa.int64(), "labels": pa.binary(), "ids": pa.binary(), "places": pa.binary()})
        if not len(table):
            return schema.empty_table()
        table = _ordered(table)
        words = split_words(_column(table, "text"))
        windows, at = _named_windows(words, size)
        names = _distinct_names(windows, words.rows[at])
        cuts = _parts_of(names, parts)
        shared = np.zeros(len(names), bool)
        for part, bits in zip(answers.column("part").to_pylist(), answers.column("shared").to_pylist()):
            a, b = cuts[part], cuts[part + 1]
            shared[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        names = names[shared] & ~_ONE
        if len(names):
            at = at[names[np.minimum(np.searchsorted(names, windows), len(names) - 1)] == windows]
        else:
            at = at[:0]
        ids = np.asarray(_column(table, "doc_id"))[words.rows[at]]
        whole = np.zeros(len(at), np.uint64)
        prefix, ended = np.zeros(len(at), np.uint64), np.zeros(len(at), bool)
        for k in range(size):
            word = words.hashes[at + k]
            whole = mix(whole, word)
            prefix = np.where(ended, prefix, mix(prefix, word))
            ended |= (word % _PREFIX_END == 0) & (k > 0)
        # Within the bucket the smallest document answers for each window; larger ones lose it right away.
        order = np.lexsort((ids, whole))
        first = np.flatnonzero(np.append(True, whole[order][1:] != whole[order][:-1])) if len(at) else order
        lowest = np.empty(len(at), np.int64)
        lowest[order] = np.repeat(ids[order][first], np.diff(np.append(first, len(at))))
        lost, open_ = at[ids > lowest], ids == lowest
        at, ids, whole = at[open_], ids[open_], whole[open_]
        part = (prefix[open_] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        at, ids, whole = at[order], ids[order], whole[order]
        # One byte for each word orders the tree; the hash of all words tells labels apart.
        labels = np.empty((len(at), size + 8), np.uint8)
        for k in range(size):
            labels[:, k] = words.hashes[at + k] >> np.uint64(56)
        labels[:, size:] = whole.view(np.uint8).reshape(-1, 8)
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        bucket = table.column("bucket")[0].as_py()
        out = [(bucket, p, labels[a:b].tobytes(), ids[a:b].tobytes(), at[a:b].astype(np.int32).tobytes())
               for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        if len(lost):
            out.append((bucket, bucket, b"", b"", lost.astype(np.int32).tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema) if out else schema.empty_table()

    def repeats_in_tree(table: pa.Table) -> pa.Table:
        columns = table.to_pydict()
        labels = np.frombuffer(b"".join(columns["labels"]), np.uint8).reshape(-1, size + 8)
        ids = np.frombuffer(b"".join(columns["ids"]), np.int64)
        repeated = np.zeros(len(ids), bool)
        if len(ids):
            leaves = np.argsort(labels.view(f"S{size + 8}").ravel(), kind="stable")
            same = labels[leaves[1:]] == labels[leaves[:-1]]
            depth = np.logical_and.accumulate(same, axis=1).sum(axis=1)
            node = np.flatnonzero(np.append(True, depth < size + 8))
            lowest = np.minimum.reduceat(ids[leaves], node)
            repeated[leaves] = ids[leaves] > np.repeat(lowest, np.diff(np.append(node, len(ids))))
        places, at = [], 0
        for own, place in zip(columns["ids"], columns["places"]):
            n = len(own) // 8
            held = np.frombuffer(place, np.int32)
            places.append((held[repeated[at : at + n]] if n else held).tobytes())
            at += n
        return pa.table({"bucket": table.column("bucket"), "places": pa.array(places, pa.binary())})

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        schema = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()})
        if not len(table):
            return schema.empty_table()
        table = _ordered(table)
        split = [t.split() for t in _column(table, "text").cast(pa.binary()).to_pylist()]
        ends = np.cumsum([len(w) for w in split])
        starts = np.frombuffer(b"".join(found.column("places").to_pylist()), np.int32)
        change = np.bincount(starts, minlength=ends[-1] + size + 1) - np.bincount(starts + size, minlength=ends[-1] + size + 1)
        keep = np.cumsum(change)[: ends[-1]] == 0
        rows = []
        for doc, no_id, words, end in zip(table.column("doc_id").to_pylist(), table.column("no_id").to_pylist(), split, ends):
            own = keep[end - len(words) : end]
            n = int(own.sum())
            kept = words if n == len(words) else compress(words, own)
            rows.append((None if no_id else doc, len(words), len(words) - n, b" ".join(kept).decode()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    by_bucket = texts.groupBy("bucket")
    names = by_bucket.applyInArrow(ask_names, "bucket long, part long, names binary")
    answers = names.groupBy("part").applyInArrow(answer_names, "bucket long, part long, shared binary")
    suffixes = by_bucket.cogroup(answers.groupBy("bucket")).applyInArrow(
        ask_trees, "bucket long, part long, labels binary, ids binary, places binary")
    found = suffixes.groupBy("part").applyInArrow(repeats_in_tree, "bucket long, places binary")
    return by_bucket.cogroup(found.groupBy("bucket")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after removing 13-word passages of earlier documents."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
