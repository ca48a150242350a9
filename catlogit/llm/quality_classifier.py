"""Quality classifier by co-training on two views of a document.

The content view sees word statistics of the text; the metadata view sees only the
document's other columns.  Both start from labelled documents.  In each round either
view labels all unlabelled documents that it is sure of, for the other to learn from.
Only sums over these documents travel: they give the slope of the other view's loss and a
bound on its curvature, so a round takes in the whole corpus in bounded memory.
Held-back labels then calibrate the views and weigh them into one score.

Toxic documents are learnt in the same way as a target of their own.  An insult can stand
in otherwise good prose, so for them the content view also sees the telling words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.llm.quality_rules import word_statistics
from catlogit.llm.tables import free_name, read_table, small_batches, stored
from catlogit.llm.words import split_words

#: Numbers that describe a text, and hashed columns of the metadata view.
_MEASURES, _SLOTS = 10, 64
#: Words that the content view sees of a toxic text, and in how many labelled texts each must occur.
_TELLING, _LEAST_TEXTS = 128, 3
#: A view labels a document at log odds beyond ``_SURE``, if they also leave the base rate by ``_NEWS``.
_SURE, _NEWS = 2.944, 1.0
#: Weight of a document labelled by a view, and of all of them together against the labelled ones.
_TRUST = 0.3
#: Words are compared in lower case and without ASCII marks.
_PLAIN = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_MARKS = np.array([b < 128 and not (65 <= b <= 90 or 97 <= b <= 122 or b in b" \t\n\v\f\r") for b in range(256)])


def content_view(texts: pa.Array) -> np.ndarray:
    """Word statistics, letter case, marks and vocabulary of every text."""
    counts = word_statistics(texts).astype(float)
    words = split_words(texts)
    n = np.maximum(counts[:, 0], 1)
    chars = np.maximum(counts[:, 1], 1)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(mask[words.data]))[words.offsets]) / chars

    order = np.lexsort((words.hashes, words.rows))
    rows, hashes = words.rows[order], words.hashes[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))[: len(rows)]
    distinct = np.bincount(rows[new], minlength=len(n)) / n
    return np.column_stack([np.ones(len(n)), np.log1p(counts[:, 0]), chars / n / 5, np.sqrt(counts[:, 2] / n), np.sqrt(counts[:, 3] / n),
                            np.sqrt(counts[:, 4] / n), np.sqrt(share(_UPPER)), np.sqrt(share(_MARKS)), distinct, counts[:, 0] < 50])


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct plain word of every text."""
    words = split_words(texts, _PLAIN)
    order = np.lexsort((words.hashes, words.rows))
    rows, hashes = words.rows[order], words.hashes[order].view(np.int64)
    new = np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))[: len(rows)]
    return rows[new], hashes[new]


def word_view(texts: pa.Array, telling: np.ndarray) -> np.ndarray:
    """Which of the ``telling`` words (sorted hashes) every text has."""
    out = np.zeros((len(texts), len(telling)))
    if len(telling):
        words = split_words(texts, _PLAIN)
        hashes = words.hashes.view(np.int64)
        at = np.minimum(np.searchsorted(telling, hashes), len(telling) - 1)
        found = telling[at] == hashes
        out[words.rows[found], at[found]] = 1
    return out


def metadata_view(columns: list[pa.Array]) -> np.ndarray:
    """Hashed indicators of the metadata columns; numbers enter by their order of magnitude."""
    out = np.zeros((len(columns[0]) if columns else 0, _SLOTS + 1))
    out[:, _SLOTS] = 1
    for k, column in enumerate(columns):
        number = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
        known: dict[object, int] = {}
        for i, value in enumerate(column.to_pylist()):
            if number and value is not None and value == value:
                value = int(np.log2(abs(value) + 1))
            if value not in known:
                known[value] = xxhash.xxh64_intdigest(f"{k}={value}") % _SLOTS
            out[i, known[value]] = 1
    return out


def _chance(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, more: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps.

    ``more`` stands for further rows: weights, and the slope and curvature of their loss there.
    """
    start, more_slope, more_curve = more or (np.zeros(x.shape[1]), 0.0, np.zeros((x.shape[1], x.shape[1])))
    w = start.copy()
    for _ in range(12):
        p = _chance(x @ w)
        slope = x.T @ (p - y) + ridge * w + more_slope + more_curve @ (w - start)
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)) + more_curve
        w -= np.linalg.solve(curve, slope)
    return w


def shared_labels(views: list[np.ndarray], weights: list[np.ndarray], prior: float) -> list[np.ndarray]:
    """For either view: the number of rows that the other one labels, the slope of their loss and its greatest curvature, in one row."""
    sums = []
    for view, w, other, v in zip(views, weights, views[::-1], weights[::-1]):
        margin = other @ v
        sure = (np.abs(margin) > _SURE) & (np.sign(margin) * (margin - prior) > _NEWS)
        x = view[sure]
        sums.append(np.concatenate([[len(x)], x.T @ (_chance(x @ w) - (margin[sure] > 0)), (x.T @ x / 4).ravel()]))
    return sums


def _held_back(keys: list[object]) -> np.ndarray:
    """A fifth of the documents, whose labels only calibrate."""
    return np.array([xxhash.xxh64_intdigest(str(k)) % 5 == 0 for k in keys], bool)


def telling_words(sample: DataFrame, label: str) -> np.ndarray:
    """Sorted hashes of the words that tell the classes of ``label`` best apart in ``sample`` (``key, text, label``)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            batch = batch.filter(pa.array(~_held_back(batch.column("key").to_pylist())))
            rows, hashes = distinct_words(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), batch.column(label).take(pa.array(rows))], ["word", "label"])

    known = sample.where(F.col(label) >= 0)
    rate = known.agg(F.avg(label)).first()[0]
    if not rate or rate == 1:
        return np.zeros(0, np.int64)
    counts = known.select("key", "text", label).mapInArrow(split, "word long, label int").groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("k"))
    surprise = F.pow(F.col("k") - F.col("n") * rate, F.lit(2)) / F.col("n")
    best = counts.where(F.col("n") >= _LEAST_TEXTS).orderBy(surprise.desc(), "word").limit(_TELLING)
    return np.sort(np.array([r.word for r in best.collect()], np.int64))


def _matrices(content: pa.Array, flags: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The views of stored rows: content, metadata and telling ``words``."""
    width = _SLOTS + 1 + words
    bits = np.frombuffer(b"".join(flags.to_pylist()), np.uint8).reshape(-1, -(-width // 8))
    bits = np.unpackbits(bits, axis=1, count=width).astype(float)
    return np.array(content.to_pylist(), float).reshape(-1, _MEASURES), bits[:, : _SLOTS + 1], bits[:, _SLOTS + 1 :]


def _pair(target: str, content: np.ndarray, metadata: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    return [np.hstack([content, words]) if target == "toxic" else content, metadata]


def _sums_over(rows: DataFrame, words: int, weights: dict[str, list[np.ndarray]], priors: dict[str, float]) -> dict[tuple[str, int], np.ndarray]:
    """``shared_labels`` of every target, summed over all rows (``content, flags``)."""
    slots = [(target, view) for target in weights for view in (0, 1)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [0.0] * len(slots)
        for batch in batches:
            if len(batch):
                views = _matrices(batch.column(0), batch.column(1), words)
                found = [part for t in weights for part in shared_labels(_pair(t, *views), weights[t], priors[t])]
                sums = [total + part for total, part in zip(sums, found)]
        for slot, total in enumerate(sums):
            places = np.flatnonzero(total)
            if len(places):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), slot)), pa.array(places), pa.array(total[places])], ["slot", "place", "value"])

    # As many rows as the views' sizes squared, however many documents there are.
    totals = rows.mapInArrow(add_up, "slot long, place long, value double").groupBy("slot", "place").agg(F.sum("value").alias("value")).toPandas()
    out = {}
    for slot, (target, view) in enumerate(slots):
        d = len(weights[target][view])
        out[target, view] = np.zeros(1 + d + d * d)
        own = totals[totals["slot"] == slot]
        out[target, view][own["place"].to_numpy(int)] = own["value"]
    return out


def co_train(labelled: dict[str, tuple[list[np.ndarray], np.ndarray]], rows: DataFrame, words: int, rounds: int = 3) -> dict[str, list[np.ndarray]]:
    """Weights of both views for every target.

    ``labelled`` holds each target's views and 0/1 labels, ``rows`` the stored views of all
    documents without labels, with ``words`` telling words.  Each round reads them once.
    """
    weights = {target: [_fit(x, y) for x in views] for target, (views, y) in labelled.items()}
    rates = {target: np.clip(y.mean(), 1e-6, 1 - 1e-6) for target, (_, y) in labelled.items()}
    for _ in range(rounds if weights else 0):
        sums = _sums_over(rows, words, weights, {target: float(np.log(r / (1 - r))) for target, r in rates.items()})
        for target, (views, y) in labelled.items():
            new = []
            for k, (x, w) in enumerate(zip(views, weights[target])):
                n, slope, curve = np.split(sums[target, k], [1, 1 + len(w)])
                trust = _TRUST * min(1.0, len(y) / max(n[0], 1.0))
                new.append(_fit(x, y, more=(w, trust * slope, trust * curve.reshape(len(w), len(w)))))
            weights[target] = new
    return weights


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                     metadata_cols: tuple[str, ...] = ("lang", "source", "n_chars"), labelled: int = 8000,
                     accept: float = 0.5, toxic_col: str | None = None) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and ``accepted`` (the score reaches ``accept``).

    The models start from at most ``labelled`` labelled documents, those with the smallest
    hashes of their ids, and go on to learn from all others; all documents are scored.
    NULL and empty texts count as texts without words, NULL metadata as a value of its own.
    Rows with a NULL id are scored but not learnt from; of several labels for one id one
    counts.  Without labels of both classes every document gets 0.5 and is accepted.
    With ``toxic_col``, a 0/1 column of ``labels``, the result also has ``toxic_score`` and
    ``toxic`` (the score reaches 0.5); without labels of both classes no document is toxic.
    The new columns' names are lengthened by ``_`` where ``docs`` has them already.
    """
    targets = {"label": label_col} | ({"toxic": toxic_col} if toxic_col else {})
    known = [F.when(F.col(c).cast("int").isin(0, 1), F.col(c).cast("int")).alias(t) for t, c in targets.items()]
    truth = labels.select(F.col(id_col).alias("key"), *known).where(F.col("key").isNotNull() & F.coalesce(*targets).isNotNull())
    truth = truth.groupBy("key").agg(*(F.coalesce(F.max(t), F.lit(-1)).alias(t) for t in targets)).orderBy(F.xxhash64("key"), "key").limit(labelled)
    # At most ``labelled`` rows, so they can be broadcast.
    truth = F.broadcast(stored(truth, "labels"))
    telling = np.zeros(0, np.int64)
    if toxic_col:
        telling = telling_words(stored(docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(truth, "key"), "labelled"), "toxic")

    content, flags = free_name(docs, "content"), free_name(docs, "flags")
    names = [*docs.columns, content, flags]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            texts = batch.column(text_col)
            bits = np.hstack([metadata_view([batch.column(c) for c in metadata_cols]), word_view(texts, telling)]).astype(np.uint8)
            added = [pa.array(list(content_view(texts)), pa.list_(pa.float64())), pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names)

    schema = docs.select("*", F.lit(None).cast("array<double>").alias(content), F.lit(None).cast("binary").alias(flags)).schema
    measured = stored(docs.mapInArrow(measure, schema), "measured")
    views = measured.select(F.col(id_col).alias("key"), F.col(content).alias("content"), F.col(flags).alias("flags")).where("key IS NOT NULL")

    rows = views.join(truth, "key").toPandas().drop_duplicates("key").sort_values("key")
    matrices = _matrices(pa.array(rows["content"].to_list(), pa.list_(pa.float64())), pa.array(rows["flags"].to_list(), pa.binary()), len(telling))
    held, learnt, pairs = _held_back(rows["key"].to_list()), {}, {}
    for target in targets:
        y = rows[target].to_numpy(float)
        pairs[target] = _pair(target, *matrices), y
        if {0.0, 1.0} <= set(y):
            use = (y >= 0) & ~held
            learnt[target] = [x[use] for x in pairs[target][0]], y[use]
    models = {}
    for target, weights in co_train(learnt, views.join(truth, "key", "left_anti").select("content", "flags"), len(telling)).items():
        both, y = pairs[target]
        margins = np.column_stack([*(x @ w for x, w in zip(both, weights)), np.ones(len(y))])
        judged = held & (y >= 0)
        judged = judged if len(set(y[judged])) > 1 else y >= 0
        models[target] = weights, _fit(margins[judged], y[judged], ridge=0.1)

    @F.arrow_udf(", ".join(f"{t} double" for t in targets))
    def score(content: pa.Array, flags: pa.Array) -> pa.Array:
        found, scores = _matrices(content, flags, len(telling)), []
        for target in targets:
            if target in models:
                weights, joint = models[target]
                margins = np.column_stack([*(x @ w for x, w in zip(_pair(target, *found), weights)), np.ones(len(content))])
                scores.append(pa.array(_chance(margins @ joint)))
            else:
                scores.append(pa.array(np.full(len(content), 0.0 if target == "toxic" else 0.5)))
        return pa.StructArray.from_arrays(scores, list(targets))

    scores = free_name(measured, "scores")
    added = [F.col(f"{scores}.label").alias(free_name(docs, "quality_score"))]
    added.append((F.col(f"{scores}.label") >= (accept if "label" in models else 0.0)).alias(free_name(docs, "accepted")))
    if toxic_col:
        added += [F.col(f"{scores}.toxic").alias(free_name(docs, "toxic_score")), (F.col(f"{scores}.toxic") >= 0.5).alias(free_name(docs, "toxic"))]
    return measured.withColumn(scores, score(content, flags)).select(*docs.columns, *added)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of every document, each as a score and a verdict."""
    scored = classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), toxic_col="toxic")
    return scored.select("doc_id", "quality_score", "accepted", "toxic_score", "toxic")
