"""Find documents that contain benchmark items, also reworded ones.

Latent semantic retrieval in three steps:

* Benchmark passages become TF-IDF vectors; document frequencies come from the whole
  corpus.  A randomized singular value decomposition, whose products Spark sums over the
  passages, gives a small latent space.
* Every window of every document is projected into that space and compared with all
  passages by cosine.
* Each candidate is checked word by word: the longest common subsequence must cover most
  of the item, or about half of it together with the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.llm.tables import read_table, small_batches
from catlogit.llm.words import Words, split_words

#: Letters and digits as they are compared; everything else separates words.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)
_SLOTS = 1 << 20
_BLOCK = 16  # words; a window is three blocks
_WINDOW = 3 * _BLOCK
_GATHERED = 256  # blocks summed at a time
#: Part of a passage's length in latent space that a candidate window must reach along it.
_LEAST_PART = 0.3


def _slots(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(_SLOTS)).astype(np.int32)


@dataclass
class Item:
    """A benchmark item: word hashes of its text and of its answer."""

    item_id: int
    words: list[int]
    answer: list[int]


def common_length(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, one machine-word step per word of ``words``."""
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in words:
        hit = row & where.get(word, 0)
        if hit:
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _answers(texts: list[str], given: list[str | None]) -> list[str]:
    """The given answer, or the item's last sentence."""
    return [a or [s for s in t.replace("\n", " ").split(".") if s.strip()][-1:] and [s for s in t.replace("\n", " ").split(".") if s.strip()][-1]
            for t, a in zip(texts, given)]


def _word_lists(texts: list[str]) -> list[list[int]]:
    words = split_words(pa.array(texts, pa.string()), _FOLD)
    return [part.tolist() for part in np.split(words.hashes, np.cumsum(words.counts)[:-1])] if texts else []


def passage_frequencies(docs: DataFrame, wanted: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each wanted slot occurs, and the number of documents."""
    index = np.full(_SLOTS, -1, np.int32)
    index[wanted] = np.arange(len(wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(len(wanted) + 1, np.int64), 0
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"), _FOLD)
            at = index[_slots(words)]
            held = at >= 0
            pairs = np.unique(words.rows[held] * (len(wanted) + 1) + at[held])
            found += np.bincount(pairs % (len(wanted) + 1), minlength=len(found))
            rows += len(batch)
        found[-1] = rows
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["slot", "n"])

    sums = docs.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(wanted) + 1)
    out[sums["slot"]] = sums["n"]
    return out[:-1], int(out[-1])


def latent_space(passages: DataFrame, weights: np.ndarray, rank: int, power: int = 1) -> np.ndarray:
    """Right singular basis of the weighted passages (``slots array<int>``), one row per term.

    Randomized range finding: each step multiplies the current basis with the passage
    matrix and its transpose.  Spark sums the products; they have as many rows as the
    benchmark has terms, however many passages there are.
    """
    terms = len(weights)
    rank = min(rank, terms)
    basis = np.random.default_rng(7).standard_normal((terms, rank))
    for _ in range(power + 1):
        held = passages.sparkSession.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            total = np.zeros((terms, rank))
            for batch in batches:
                for slots in batch.column("slots").to_pylist():
                    at, counts = np.unique(np.array(slots, int), return_counts=True)
                    row = counts * weights[at]
                    row /= max(np.linalg.norm(row), 1e-9)
                    total[at] += np.outer(row, row @ held.value[at])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([x.tobytes() for x in total[used]], pa.binary())], ["term", "x"])

        def add(table: pa.Table) -> pa.Table:
            used, at = np.unique(table.column("term").to_numpy(), return_inverse=True)
            total = np.zeros((len(used), rank))
            np.add.at(total, at, np.frombuffer(b"".join(table.column("x").to_pylist())).reshape(-1, rank))
            return pa.table({"term": pa.array(used), "x": pa.array([x.tobytes() for x in total], pa.binary())})

        parts = passages.mapInArrow(multiply, "term long, x binary")
        sums = parts.groupBy(F.col("term") % 64).applyInArrow(add, "term long, x binary").toArrow()
        product = np.zeros((terms, rank))
        product[sums.column("term").to_numpy()] = np.frombuffer(b"".join(sums.column("x").to_pylist())).reshape(-1, rank)
        basis = np.linalg.qr(product)[0]
    return basis.astype(np.float32)


def _block_vectors(words: Words, index: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summed term vectors of all windows, with each window's first word and row."""
    counts = words.counts
    first_word = np.append(0, np.cumsum(counts))[:-1]
    blocks = -(-counts // _BLOCK)
    first_block = np.append(0, np.cumsum(blocks))
    block = first_block[words.rows] + (np.arange(len(words.rows)) - first_word[words.rows]) // _BLOCK
    at = index[_slots(words)]
    held = np.flatnonzero(at >= 0)
    n = int(first_block[-1])
    sums = np.zeros((n + 2, vectors.shape[1]), np.float32)
    if len(held):
        starts = np.flatnonzero(np.append(True, np.diff(block[held]) > 0))
        # A few blocks at a time, so that the gathered vectors stay in the processor's cache.
        for a in range(0, len(starts), _GATHERED):
            own = starts[a : a + _GATHERED]
            stop = starts[a + _GATHERED] if a + _GATHERED < len(starts) else len(held)
            sums[block[held[own]]] = np.add.reduceat(vectors[at[held[own[0] : stop]]], own - own[0], axis=0)
    rows = np.repeat(np.arange(len(counts)), blocks)
    same = np.append(rows, [-1, -1])
    windows = sums[:n].copy()
    windows += sums[1 : n + 1] * (same[1 : n + 1] == rows)[:, None]
    windows += sums[2 : n + 2] * (same[2 : n + 2] == rows)[:, None]
    return windows, first_word[rows] + (np.arange(n) - first_block[rows]) * _BLOCK, rows


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", answer_col: str | None = None, rank: int = 128, min_cosine: float = 0.3,
                       min_common: float = 0.75, min_common_with_answer: float = 0.5, items_at_once: int = 5000) -> DataFrame:
    """Rows ``doc_id, item_id, common_share, answer_found, first_word`` for each item found in a document.

    An item counts as found where ``min_common`` of its words stand in order in a stretch
    of the document little longer than the item, or ``min_common_with_answer`` of them and
    its answer (without an answer column, its last sentence).  Case, marks and white space
    do not matter.  NULL and empty texts on either side match nothing; repeated rows each
    give their own result.  Large benchmarks are compared in blocks of ``items_at_once``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"), answer.alias("answer")).where("text IS NOT NULL")
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(-(-items.count() // items_at_once) or 1))
    blocks = [r[0] for r in items.select(block.alias("b")).distinct().orderBy("b").collect()]
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {benchmark.schema[item_col].dataType.simpleString()}, common_share double, answer_found boolean, first_word long"
    found = [_search(texts, items.where(block == b), rank, min_cosine, min_common, min_common_with_answer, schema) for b in blocks]
    result = spark.createDataFrame([], schema)
    for part in found:
        result = result.union(part)
    return found[0] if len(found) == 1 else result


def _search(texts: DataFrame, items: DataFrame, rank: int, min_cosine: float, min_common: float, min_with_answer: float, schema: str) -> DataFrame:
    rows = items.orderBy("item_id", "text").collect()
    answers = _answers([r.text for r in rows], [r.answer for r in rows])
    known = [Item(r.item_id, w, a) for r, w, a in zip(rows, _word_lists([r.text for r in rows]), _word_lists([a or "" for a in answers])) if w]
    passages = [(k, item.words[i : i + _WINDOW]) for k, item in enumerate(known)
                for i in range(0, max(1, len(item.words) - _WINDOW // 2), _WINDOW // 2)]
    slots = [np.array(p, np.uint64) % np.uint64(_SLOTS) for _, p in passages]
    vocabulary = np.unique(np.concatenate(slots)).astype(np.int64) if slots else np.zeros(0, np.int64)
    frequency, n_docs = passage_frequencies(texts.select("text"), vocabulary)
    weights = np.log((n_docs + 1) / (frequency + 1)) + 0.01
    terms = [np.searchsorted(vocabulary, s.astype(np.int64)) for s in slots]
    table = texts.sparkSession.createDataFrame([(t.tolist(),) for t in terms], "slots array<int>")
    vectors = latent_space(table, weights, rank) * weights[:, None].astype(np.float32) if len(terms) else np.zeros((0, 1), np.float32)
    latent = np.array([vectors[t].sum(axis=0) for t in terms], np.float32).reshape(len(terms), -1)
    sizes = np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
    latent /= sizes[:, None]
    index = np.full(_SLOTS, -1, np.int32)
    index[vocabulary] = np.arange(len(vocabulary))
    held = texts.sparkSession.sparkContext.broadcast((known, [k for k, _ in passages], vectors, latent, _LEAST_PART * sizes, index))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, owner, vectors, latent, least, index = held.value
        for batch in small_batches(batches, "text", 2 << 20):
            words = split_words(batch.column("text"), _FOLD)
            windows, first, row = _block_vectors(words, index, vectors)
            limits = np.append(0, np.cumsum(words.counts))
            best: dict[tuple[int, int], tuple[float, bool, int]] = {}
            for a in range(0, len(windows), 8192):
                part = windows[a : a + 8192]
                near = part @ latent.T >= np.maximum(min_cosine * np.linalg.norm(part, axis=1, keepdims=True), least)
                for w, p in zip(*np.nonzero(near)):
                    item, at = items[owner[p]], first[a + w]
                    doc = row[a + w]
                    start = max(limits[doc], at - len(item.words))
                    stretch = words.hashes[start : min(limits[doc + 1], at + _WINDOW + len(item.words))].tolist()
                    verdict = compare(item, stretch, min_common, min_with_answer)
                    key = (int(doc), owner[p])
                    if verdict and verdict[0] > best.get(key, (0.0,))[0]:
                        best[key] = (verdict[0], verdict[1], int(start - limits[doc]) + verdict[2])
            keys = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([k[0] for k in keys], pa.int64())), pa.array([items[k[1]].item_id for k in keys], id_type),
                 pa.array([best[k][0] for k in keys], pa.float64()), pa.array([best[k][1] for k in keys], pa.bool_()),
                 pa.array([best[k][2] for k in keys], pa.int64())], ["doc_id", "item_id", "common_share", "answer_found", "first_word"])

    id_type = items.select("item_id").limit(0).toArrow().schema.field(0).type
    return texts.mapInArrow(search, schema)


def compare(item: Item, stretch: list[int], min_common: float, min_with_answer: float) -> tuple[float, bool, int] | None:
    """Share of the item's words found in order, whether its answer is there, and where it starts."""
    size = len(item.words)
    if common_length(item.words, stretch) < min_with_answer * size:
        return None
    span, step = size + size // 4 + 2, max(1, size // 8)
    starts = range(0, max(1, len(stretch) - span + step), step)
    common, start = max((common_length(item.words, stretch[s : s + span]), -s) for s in starts)
    answered = bool(item.answer) and common_length(item.answer, stretch[-start : -start + span]) >= 0.8 * len(item.answer)
    if common < (min_with_answer if answered else min_common) * size:
        return None
    return common / size, answered, -start


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
