"""Maximal repeated byte strings between documents, from enhanced suffix arrays.

* Documents are dealt into buckets of a few megabytes.  Every window of ``size`` bytes is
  anchored at the smallest hash of the 16-byte strings inside it; neighbouring windows
  mostly share their anchor and travel together as one piece of text.
* A first exchange sorts out pieces whose anchor only one document has.  Equal windows
  have equal anchors, so none is lost.
* The other pieces are dealt by anchor.  Their suffixes are sorted, and one scan of the
  common prefix lengths with a stack gives the intervals of the prefix tree.  An interval
  whose occurrences follow different bytes cannot be extended to the left: it is a maximal
  repeat, and the interval holds all its occurrences, not only neighbours.

Only slices that hold something are exchanged, so the rows sent stay below the number of
pieces.  Equal pieces of one bucket travel once when repeats are removed, so a passage
that a third of all documents share adds at most one piece per bucket to its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.llm.tables import read_table, text_buffers
from catlogit.llm.words import mix

_GRAM = 16
#: Bytes hashed at a time; an anchor's place within them takes the low bits of its sort key.
_SLICE, _PLACE = 1 << 20, np.uint64((1 << 21) - 1)
_ONE = np.uint64(1)
#: Suffixes sorted at a time, and bytes of their longest key.
_SORTED = 1 << 17
_LAST_ID = np.iinfo(np.int64).max
_PIECES = {"texts": np.uint8, "lengths": np.int32, "windows": np.int32, "lefts": np.int16, "ids": np.int64, "rows": np.int32, "places": np.int32}
_SPANS = {"rows": np.int32, "places": np.int32, "lengths": np.int32}


def _eight(data: np.ndarray) -> np.ndarray:
    """The 8-byte strings at all places of ``data`` as numbers."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", np.ascontiguousarray(data), strides=(1,))


def _pieces(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: first and last window start, and the anchor's hash."""
    found = []
    reach = size - _GRAM + 1
    for at in range(0, len(data) - size + 1, _SLICE):
        part = _eight(data[at : at + _SLICE + size - 1])
        hashes = mix(mix(part[:-8], np.uint64(size)), part[8:])
        low = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= reach:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[: len(hashes) - reach + 1], low[reach - width :])
        anchors = (low & _PLACE).astype(np.int64)
        change = np.append(True, anchors[1:] != anchors[:-1])
        starts = offsets[(offsets >= at) & (offsets < at + len(anchors))] - at
        change[starts] = True
        first = np.flatnonzero(change)
        last = np.append(first[1:], len(anchors)) - 1
        found.append((first + at, last + at, hashes[anchors[first]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first, last, hashes = map(np.concatenate, zip(*found))
    last = np.minimum(last, offsets[np.searchsorted(offsets, first, "right")] - size)
    inside = last >= first
    return first[inside], last[inside], hashes[inside]


def _names(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part (upper half) and name within it (lower half, even) of anchors."""
    hashes = mix(hashes, np.uint64(parts))
    part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    return part << np.uint64(32) | hashes & np.uint64(0xFFFFFFFE)


def _slices(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The parts that occur in a sorted array, each with its range."""
    first = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(parts) else []
    for a, b in zip(first, [*first[1:], len(parts)]):
        yield int(parts[a]), slice(a, b)


def _groups(values: np.ndarray) -> np.ndarray:
    """First places of equal neighbours in a sorted array that is not empty."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _intervals(common: list[int], size: int) -> tuple[np.ndarray, ...]:
    """Length, first and last suffix of all prefix intervals at least ``size`` deep.

    ``common[i]`` is the length of the common prefix of the sorted suffixes ``i`` and ``i + 1``.
    """
    stack, out = [], []
    for i, depth in enumerate([*common, 0]):
        first = i
        while stack and stack[-1][0] > depth:
            length, first = stack.pop()
            out.append((length, first, i))
        if depth >= size and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))
    return tuple(np.array(out, np.int64).reshape(-1, 3).T)


def _enhanced_suffixes(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of suffixes of ``text`` and the common prefix lengths of neighbours."""
    width = -(-int(lengths.max()) // 8)
    eight = _eight(text)
    masks = np.array([0, *((0xFFFFFFFFFFFFFFFF << 8 * (8 - k)) & 0xFFFFFFFFFFFFFFFF for k in range(1, 9))], np.uint64)
    keys = np.empty((len(starts), width), ">u8")
    for k in range(width):
        keys[:, k] = eight[np.minimum(starts + 8 * k, len(eight) - 1)].byteswap() & masks[np.clip(lengths - 8 * k, 0, 8)]
    order = np.lexsort([lengths, *(keys[:, k].astype(np.uint64) for k in reversed(range(width)))])
    chars = keys[order].view(np.uint8)
    differ = chars[1:] != chars[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), 8 * width)
    return order, np.minimum(common, np.minimum(lengths[order][1:], lengths[order][:-1]))


def _maximal(pieces: dict[str, np.ndarray], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Maximal repeats of at least two documents: per batch their lengths, smallest ids, sizes and all occurrences.

    Occurrences are given as piece and offset within it.
    """
    ends = np.cumsum(pieces["lengths"], dtype=np.int64)
    begins = ends - pieces["lengths"]
    text = np.append(pieces["texts"], np.zeros(8, np.uint8))
    of = np.repeat(np.arange(len(ends)), pieces["windows"])
    offset = np.arange(len(of)) - np.repeat(np.cumsum(pieces["windows"]) - pieces["windows"], pieces["windows"])
    starts = begins[of] + offset
    eight = _eight(text)
    whole = np.zeros(len(starts), np.uint64)
    for k in [*range(0, size - 8, 8), size - 8]:
        whole = mix(whole, eight[starts + k])
    order = np.argsort(whole)
    first = _groups(whole[order])
    # An unknown byte before a suffix (-1) differs from every other.
    left = np.where(offset > 0, text[starts - 1], pieces["lefts"][of]).astype(np.int16)
    ids = pieces["ids"][of]
    least, most = (f.reduceat(left[order], first) for f in (np.minimum, np.maximum))
    shared = np.minimum.reduceat(ids[order], first) < np.maximum.reduceat(ids[order], first)
    open_ = shared & ((least < most) | (least < 0))
    sizes = np.diff(np.append(first, len(order)))
    members, sizes = order[np.repeat(open_, sizes)], sizes[open_]
    cuts = np.cumsum(sizes)
    at = 0
    while at < len(members):
        # Prefix intervals never leave a group of suffixes that start alike.
        stop = int(cuts[min(np.searchsorted(cuts, at + _SORTED), len(cuts) - 1)])
        batch = members[at:stop]
        at = stop
        leaves, common = _enhanced_suffixes(text, starts[batch], ends[of[batch]] - starts[batch])
        leaves = batch[leaves]
        length, low, high = _intervals(common.tolist(), size)
        before = left[leaves]
        changes = np.cumsum(np.append(0, (before[1:] != before[:-1]) | (before[1:] < 0)))
        length, low, high = (x[changes[high] > changes[low]] for x in (length, low, high))
        if not len(length):
            continue
        bounds = np.stack([low, high + 1], axis=1).ravel()
        owners = np.append(ids[leaves], _LAST_ID)
        smallest, largest = np.minimum.reduceat(owners, bounds)[::2], np.maximum.reduceat(owners, bounds)[::2]
        length, smallest, low, high = (x[smallest < largest] for x in (length, smallest, low, high))
        count = high - low + 1
        places = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        yield length, smallest, count, of[leaves[places]], offset[leaves[places]]


def _joined(table: pa.Table, types: dict) -> dict[str, np.ndarray]:
    return {n: np.frombuffer(b"".join(table.column(n).to_pylist()), t) for n, t in types.items()}


class _Exchange:
    """The buckets of a document table and the pieces that they have in common."""

    def __init__(self, docs: DataFrame, size: int, id_col: str, text_col: str, bucket_bytes: int):
        if size < _GRAM + 1:
            raise ValueError(f"size must be above {_GRAM}")
        text = F.coalesce(F.col(text_col), F.lit(""))
        total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
        self.size, self.parts = size, total // bucket_bytes + 1
        texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("doc_id"), text.alias("text"), F.col(id_col).isNull().alias("no_id"))
        self.buckets = texts.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.parts))).groupBy("bucket")

    @staticmethod
    def ordered(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """A bucket's documents in an order that each exchange finds again, their bytes and offsets."""
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        return table, *text_buffers(table.column("text").combine_chunks())

    def pieces(self, copies: bool, reach: int) -> DataFrame:
        """Rows of ``bucket, part`` and packed pieces whose anchor another document has too.

        Without ``copies``, equal pieces of a bucket are sent for their smallest document only; for
        the others a row without texts names them as repeats.  Pieces go on for ``reach`` bytes.
        """
        size, parts, ordered = self.size, self.parts, self.ordered

        def ask(table: pa.Table) -> pa.Table:
            table_, data, offsets = ordered(table)
            first, _, hashes = _pieces(data, offsets, size)
            names, rows = _names(hashes, parts), np.searchsorted(offsets, first, "right")
            order = np.lexsort((rows, names))
            names, rows = names[order], rows[order]
            at = _groups(names) if len(names) else order
            several = rows[np.append(at[1:], len(names)) - 1] != rows[at] if len(names) else at.astype(bool)
            names = names[at] | several.astype(np.uint64)
            out = [(part, names[cut].astype(np.uint32).tobytes()) for part, cut in _slices(names >> np.uint64(32))]
            bucket = table_.column("bucket")[0].as_py()
            return pa.table({"bucket": pa.array([bucket] * len(out), pa.int64()), "part": pa.array([p for p, _ in out], pa.int64()),
                             "names": pa.array([n for _, n in out], pa.binary())})

        def answer(table: pa.Table) -> pa.Table:
            asked = [np.frombuffer(x, np.uint32) for x in table.column("names").to_pylist()]
            names = np.concatenate(asked)
            order = np.argsort(names | np.uint32(1), kind="stable")
            names = names[order]
            first = _groups(names | np.uint32(1))
            sizes = np.diff(np.append(first, len(names)))
            shared = np.empty(len(names), bool)
            shared[order] = np.repeat((sizes > 1) | np.bitwise_or.reduceat(names & np.uint32(1), first).astype(bool), sizes)
            cuts = np.cumsum([0, *map(len, asked)])
            return pa.table({"bucket": table.column("bucket"), "part": table.column("part"),
                             "names": pa.array([(n[shared[a:b]]).tobytes() for n, a, b in zip(asked, cuts, cuts[1:])], pa.binary())})

        schema = pa.schema([("bucket", pa.int64()), ("part", pa.int64()), *((n, pa.binary()) for n in _PIECES)])

        def send(table: pa.Table, answers: pa.Table) -> pa.Table:
            if not len(table) or not len(answers):
                return schema.empty_table()
            table, data, offsets = ordered(table)
            first, last, hashes = _pieces(data, offsets, size)
            names = _names(hashes, parts)
            shared = np.concatenate([np.frombuffer(n, np.uint32).astype(np.uint64) & ~_ONE | np.uint64(p) << np.uint64(32)
                                     for p, n in zip(answers.column("part").to_pylist(), answers.column("names").to_pylist())])
            keep = np.isin(names, shared)
            first, last, names = first[keep], last[keep], names[keep]
            if not len(first):
                return schema.empty_table()
            rows = np.searchsorted(offsets, first, "right") - 1
            ends = np.minimum(last + size + reach, offsets[rows + 1])
            held = {"lengths": ends - first, "windows": last - first + 1, "ids": np.asarray(table.column("doc_id").combine_chunks())[rows],
                    "rows": rows, "places": first - offsets[rows], "lefts": np.where(first > offsets[rows], data[first - 1], -1) if copies else np.full(len(first), -1)}
            bucket, out, raw = table.column("bucket")[0].as_py(), [], memoryview(np.ascontiguousarray(data))
            order = np.argsort(names, kind="stable")
            if not copies:
                equal = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(first.tolist(), ends.tolist())], np.uint64)
                order = np.lexsort((held["ids"], equal))
                at = _groups(equal[order])
                lost = held["ids"][order] > np.repeat(held["ids"][order][at], np.diff(np.append(at, len(order))))
                gone, order = order[lost], order[~lost]
                order = order[np.argsort(names[order], kind="stable")]
                if len(gone):
                    out.append([bucket, bucket, b"", *(held[n][gone].astype(t).tobytes() if n in _SPANS else b"" for n, t in _PIECES.items() if n != "texts")])
            first, ends = first.tolist(), ends.tolist()
            for part, cut in _slices(names[order] >> np.uint64(32)):
                own = order[cut]
                out.append([bucket, part, b"".join(raw[first[i] : ends[i]] for i in own.tolist()),
                            *(held[n][own].astype(t).tobytes() for n, t in _PIECES.items() if n != "texts")])
            return pa.table([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

        answers = self.buckets.applyInArrow(ask, "bucket long, part long, names binary").groupBy("part").applyInArrow(
            answer, "bucket long, part long, names binary")
        return self.buckets.cogroup(answers.groupBy("bucket")).applyInArrow(
            send, "bucket long, part long, " + ", ".join(f"{n} binary" for n in _PIECES))


def maximal_repeats(docs: DataFrame, size: int = 50, reach: int = 1000, id_col: str = "doc_id", text_col: str = "text",
                    bucket_bytes: int = 4 << 20) -> DataFrame:
    """All occurrences of the maximal byte strings that documents have in common: ``repeat_id, length, doc_id, start``.

    A repeat has at least ``size`` bytes, occurs in two documents or more, and cannot be
    extended on either side without losing an occurrence.  ``start`` counts bytes from 0.
    Repeats are followed for ``size + reach`` bytes at least; longer ones end there.  Ids are whole numbers, and
    rows with a NULL id count as one document.  NULL and short texts have no repeats.
    """
    def groups(table: pa.Table) -> pa.Table:
        pieces = _joined(table, _PIECES)
        schema = pa.schema([("repeat_id", pa.int64()), ("length", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64())])
        found, number = [schema.empty_table()], table.column("part")[0].as_py() << 32
        for length, _, count, piece, offset in _maximal(pieces, size):
            ids = np.repeat(np.arange(number, number + len(count)), count)
            number += len(count)
            owners = pieces["ids"][piece]
            found.append(pa.table([ids, np.repeat(length, count), pa.array(owners, mask=owners == _LAST_ID), (pieces["places"][piece] + offset).astype(np.int64)], schema=schema))
        return pa.concat_tables(found)

    pieces = _Exchange(docs, size, id_col, text_col, bucket_bytes).pieces(True, reach)
    return pieces.groupBy("part").applyInArrow(groups, "repeat_id long, length long, doc_id long, start long")


def remove_common_strings(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = 4 << 20) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    A byte goes when a string of ``size`` bytes covers it that also starts in a document with a
    smaller id; strings are judged on the input.  ``n_spans`` counts the longest removed runs and
    ``kept`` holds the remaining bytes, which need not be valid text.  Ids are whole numbers; a
    NULL id counts as larger than all others, rows with the same id never remove each other's
    bytes, and NULL or empty texts have none.
    """
    def repeats(table: pa.Table) -> pa.Table:
        """Spans of each bucket's pieces that an earlier document has."""
        sent = table.column("texts").to_numpy() != b""
        given = table.filter(pa.array(~sent))
        buckets = given.column("bucket").to_pylist()
        out = [(b, *(given.column(n)[i].as_py() for n in _SPANS)) for i, b in enumerate(buckets)]
        table = table.filter(pa.array(sent))
        if len(table):
            pieces = _joined(table, _PIECES)
            spans = [np.zeros((3, 0), np.int64)]
            for length, smallest, count, piece, offset in _maximal(pieces, size):
                lost = pieces["ids"][piece] > np.repeat(smallest, count)
                spans.append(np.stack([piece, offset, np.repeat(length, count)])[:, lost])
            piece, offset, length = np.concatenate(spans, axis=1)
            # Of the repeats that start at one place the longest covers all.
            order = np.lexsort((-length, offset, piece))
            piece, offset, length = piece[order], offset[order], length[order]
            if len(piece):
                longest = _groups(piece << 32 | offset)
                piece, offset, length = piece[longest], offset[longest], length[longest]
            sizes = [len(x) // 4 for x in table.column("places").to_pylist()]
            cuts = np.searchsorted(piece, np.cumsum([0, *sizes]))
            for bucket, a, b in zip(table.column("bucket").to_pylist(), cuts, cuts[1:]):
                if a < b:
                    own = piece[a:b]
                    out.append((bucket, pieces["rows"][own].tobytes(), (pieces["places"][own] + offset[a:b]).astype(np.int32).tobytes(), length[a:b].astype(np.int32).tobytes()))
        types = [pa.int64(), *[pa.binary()] * 3]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, types)], names=["bucket", *_SPANS])

    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        if not len(table):
            return schema.empty_table()
        table, data, offsets = _Exchange.ordered(table)
        spans = _joined(found, _SPANS)
        starts = offsets[spans["rows"]] + spans["places"]
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + spans["lengths"], -1)
        gone = np.cumsum(change[:-1]) > 0
        left = np.append(0, np.cumsum(~gone))[offsets]
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        begins = offsets[:-1][np.diff(offsets) > 0]
        opens[begins] = gone[begins]
        runs = np.append(0, np.cumsum(opens))[offsets]
        kept = pa.Array.from_buffers(pa.large_binary(), len(table), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone].tobytes())])
        ids = table.column("doc_id").combine_chunks()
        ids = pa.array(np.asarray(ids), mask=np.asarray(table.column("no_id").combine_chunks()))
        return pa.table([ids, np.diff(offsets), np.diff(offsets) - np.diff(left), np.diff(runs), kept.cast(pa.binary())], schema=schema)

    exchange = _Exchange(docs, size, id_col, text_col, bucket_bytes)
    found = exchange.pieces(False, 0).groupBy("part").applyInArrow(repeats, "bucket long, rows binary, places binary, lengths binary")
    return exchange.buckets.cogroup(found.groupBy("bucket")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_common_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after removing 50-byte strings of earlier documents."""
    cut = remove_common_strings(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
