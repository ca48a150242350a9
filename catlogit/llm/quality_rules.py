"""Quality rules: word statistics and robust multivariate outliers.

Fixed rules drop very short and very repetitive texts.  The others are judged against
their own kind: for each language and source, a minimum-covariance-determinant estimate
describes the bulk of the transformed statistics, and texts far from it by Mahalanobis
distance are rejected.  The estimate rests on the tightest half of a group, so up to
nearly half of it may be junk.  Many starts are tried on a sample of each group; the best
of them are refined and compared by aggregations over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.llm.tables import read_table, small_batches, stored
from catlogit.llm.words import split_words, window_hashes, mix

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_WORD_CHAR = np.array([b not in b" \t\n\v\f\r" and b & 0xC0 != 0x80 for b in range(256)])

#: Smallest spread that counts for each transformed statistic: where most texts agree
#: exactly, smaller differences are no sign of a bad text.
FLOORS = [0.5, 0.1, 0.12, 0.12, 0.12]
#: Quantiles of the chi-square distribution with five degrees of freedom.
_CHI2_HALF, _CHI2_975, _CHI2_9999 = 4.3515, 12.833, 25.745
#: Rows of a group on which starts are tried, random starts, and how many go on to all rows.
_SAMPLE, _STARTS, _FINALISTS = 1000, 200, 3


def word_statistics(texts: pa.Array) -> np.ndarray:
    """The columns of ``STATISTICS`` for every text."""
    words = split_words(texts)
    n = len(words.offsets) - 1

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(mask[words.data]))[words.offsets])

    windows, at = window_hashes(words, 3)
    keys = mix(windows, words.rows[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = at[order[np.append(False, same) | np.append(same, False)]] if len(at) else at
    covered = np.zeros(len(words.starts), bool)
    for k in range(3):
        covered[again + k] = True
    lines = np.zeros(n, np.int64)
    for i, text in enumerate(texts.cast(pa.binary()).fill_null(b"").to_pylist()):
        if b"\n" in text:
            held = [x for x in text.split(b"\n") if x and not x.isspace()]
            lines[i] = len(held) - len(set(held))
    return np.column_stack([words.counts, per_text(_WORD_CHAR), per_text(_SYMBOL), lines,
                            np.bincount(words.rows[covered], minlength=n)]).astype(np.int64)


def document_statistics(docs: DataFrame, id_col: str, text_col: str, group_cols: list[str]) -> DataFrame:
    """``doc_id``, ``groups`` (an array of the group columns' values) and the word statistics."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            counts = [pa.array(c) for c in word_statistics(batch.column("text")).T]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("groups"), *counts], ["doc_id", "groups", *STATISTICS])

    groups = F.array(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in group_cols))
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), groups.alias("groups")).mapInArrow(
        count, f"doc_id {id_type}, groups array<string>, " + ", ".join(f"{c} long" for c in STATISTICS))


def transformed() -> list[Column]:
    """Statistics on scales where the bulk of good texts is about normal."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [F.log1p("n_words"), F.log1p(F.col("word_chars") / words), F.sqrt(F.col("n_symbols") / words),
            F.sqrt(F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words)]


def _distance(dims: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    off = [F.get("x", F.lit(i)) - F.get("center", F.lit(i)) for i in range(dims)]
    terms = [off[i] * off[j] * F.get("precision", F.lit(i * dims + j)) for i in range(dims) for j in range(dims)]
    return sum(terms[1:], terms[0])


def _join_groups(rows: DataFrame, groups: DataFrame, how: str = "inner", keys: tuple[str, ...] = ("groups",)) -> DataFrame:
    """Join rows with the few rows of their group; a group of any size is spread over all partitions."""
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("x", "salt"), F.lit(spread)).cast("int")
    copies = groups.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return rows.withColumn("share", share).join(copies, [*keys, "share"], how).drop("share")


def tightest_halves(x: np.ndarray, floors: list[float], starts: int = _STARTS, best: int = _FINALISTS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Centers and precisions of the tightest halves of ``x`` found from random starts.

    Each start is the spread of a few random rows.  All take two concentration steps, and
    the ones with the smallest determinants go on until their rows stay the same.
    """
    n, dims = x.shape
    half = min(n, (n + dims + 1) // 2)
    floor = np.diag(np.square(floors))
    draw = np.random.default_rng(n)

    def shape(rows: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        mean = x[rows].mean(axis=0)
        off = x[rows] - mean
        spread = off.T @ off / len(rows) + floor
        return np.linalg.slogdet(spread)[1], mean, np.linalg.inv(spread)

    def nearest(center: np.ndarray, precision: np.ndarray) -> np.ndarray:
        off = x - center
        return np.sort(np.argpartition(((off @ precision) * off).sum(axis=1), half - 1)[:half])

    found = {}
    for _ in range(starts if half < n else 1):
        rows = draw.choice(n, min(n, dims + 1), replace=False)
        for _ in range(2):
            rows = nearest(*shape(rows)[1:])
        found[rows.tobytes()] = (shape(rows)[0], rows)
    ends = {}
    for _, rows in sorted(found.values(), key=lambda f: f[0])[: 3 * best]:
        for _ in range(50):
            last, rows = rows, nearest(*shape(rows)[1:])
            if np.array_equal(last, rows):
                break
        ends[rows.tobytes()] = shape(rows)
    return [(mean, precision) for _, mean, precision in sorted(ends.values(), key=lambda e: e[0])[:best]]


def robust_shapes(vectors: DataFrame, floors: list[float], steps: int = 3) -> DataFrame:
    """Center and precision of the bulk of each group of ``vectors`` (``groups, x, salt``).

    The best starts from a sample of the group take concentration steps over all its rows:
    each re-estimates mean and covariance from the half nearest to the last estimate.  The
    one with the smallest determinant wins, and all rows that fit it shape the result.
    ``scale`` brings squared distances to their chi-square scale.  ``salt`` tells apart
    rows with equal statistics.
    """
    dims = len(floors)

    def begin(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(groups, n, start, center, precision.ravel()) for groups, n, sample in zip(frame["groups"], frame["n"], frame["sample"])
                    for start, (center, precision) in enumerate(tightest_halves(np.array(sorted(map(tuple, sample))), floors))]
            yield pd.DataFrame(rows, columns=["groups", "n", "start", "center", "precision"])

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for groups, n, start, sums in zip(frame["groups"], frame["n"], frame["start"], frame["sums"]):
                sums = np.asarray(sums, float)
                mean, square = sums[1 : 1 + dims] / sums[0], sums[1 + dims :].reshape(dims, dims) / sums[0]
                spread = square - np.outer(mean, mean) + np.diag(np.square(floors))
                rows.append((groups, n, start, mean, np.linalg.inv(spread).ravel(), np.linalg.slogdet(spread)[1]))
            yield pd.DataFrame(rows, columns=["groups", "n", "start", "center", "precision", "size"])

    x = [F.get("x", F.lit(i)) for i in range(dims)]
    sums = F.array(F.count("*").cast("double"), *(F.sum(c) for c in x), *(F.sum(a * b) for a in x for b in x))
    shape = "groups array<string>, n long, start int, center array<double>, precision array<double>"

    def estimated(rows: DataFrame) -> DataFrame:
        return stored(rows.groupBy("groups", "n", "start").agg(sums.alias("sums")).mapInPandas(invert, f"{shape}, size double"), "shapes")

    sizes = vectors.groupBy("groups").agg(F.count("*").alias("n"))
    drawn = F.pmod(F.xxhash64("salt", "x", F.lit(1)), F.lit(1 << 30)) * F.col("n") < F.lit(_SAMPLE << 30)
    # Collected in part before the exchange, so that a large group sends few rows.
    samples = _join_groups(vectors, sizes).where((F.col("n") <= _SAMPLE) | drawn).groupBy("groups", "n").agg(F.collect_list("x").alias("sample"))
    shapes = stored(samples.mapInPandas(begin, shape), "shapes")
    # Small groups need a little more than half of their rows for a covariance.
    parts = [0.5 + i / 20 for i in range(11)]
    part = F.least(F.ceil(10 * (dims + 1) / F.col("n")), F.lit(10)).cast("int")
    for _ in range(steps):
        near = _join_groups(vectors, shapes).select("groups", "n", "start", "x", "salt", _distance(dims).alias("d2"))
        limits = near.groupBy("groups", "n", "start").agg(F.percentile_approx("d2", parts).alias("limits"))
        limits = limits.select("groups", "start", F.get("limits", part).alias("limit"))
        shapes = estimated(_join_groups(near, limits, keys=("groups", "start")).where("d2 <= limit"))
    shapes = shapes.groupBy("groups").agg(F.min_by(F.struct("n", "start", "center", "precision"), F.struct("size", "start")).alias("s")).select("groups", "s.*")

    def scales(rows: DataFrame) -> DataFrame:
        return rows.groupBy("groups").agg(F.greatest(F.percentile_approx(_distance(dims), 0.5) / _CHI2_HALF, F.lit(1.0)).alias("scale"))

    shapes = stored(shapes.join(scales(_join_groups(vectors, shapes)), "groups"), "shapes")
    fitting = stored(_join_groups(vectors, shapes).where(_distance(dims) <= _CHI2_975 * F.col("scale")).select("groups", "n", "start", "x", "salt"), "fitting")
    shapes = estimated(fitting).select("groups", "center", "precision")
    return stored(shapes.join(scales(_join_groups(fitting, shapes)), "groups"), "shapes")


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    group_cols: tuple[str, ...] = ("lang", "source"), limit: float = _CHI2_9999) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``distance`` and ``kept``.

    NULL and empty texts have no words and fail the fixed rules; NULL group values form a
    group like the empty string.  Repeated rows count each time.  ``distance`` is NULL for
    texts that failed.  Only texts that pass the fixed rules shape the estimates.
    """
    counts = stored(document_statistics(docs, id_col, text_col, list(group_cols))
                    .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
                    .withColumn("x", F.array(*transformed())).withColumn("salt", F.xxhash64("doc_id")), "statistics")
    shapes = robust_shapes(counts.where("NOT base_failed").select("groups", "x", "salt"), FLOORS)
    distance = F.when(~F.col("base_failed"), _distance(len(FLOORS)) / F.col("scale"))
    return _join_groups(counts, shapes, "left").withColumn("distance", distance).select(
        "doc_id", *STATISTICS, "base_failed", F.coalesce(F.col("distance") <= limit, F.lit(False)).alias("kept"), "distance")


def rule_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document under the fixed rules and its group's bulk."""
    return judge_documents(read_table(spark, data_dir, "documents"))
