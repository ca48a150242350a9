"""Ranking and calibration metrics over scored rows.

AUC is the share of (positive, negative) pairs where the positive scores
higher, ties counting half.  It is computed without forming pairs:

1. group rows by distinct score: positives and negatives per score
   (partial aggregation, one shuffle);
2. range-partition the distinct scores, write them down with their range
   (the ranges come from a sample, so each use would draw others) and take a
   prefix sum of negatives in score order: per partition totals (one row per partition) give each
   partition its offset, and a window inside each partition finishes the
   running count;
3. sum ``pos(s) * (negatives below s + neg(s) / 2)`` and divide by P * N.

No step gathers more than one range partition into a task.  The binned
variant first maps scores to a fixed number of buckets, which bounds the
distinct-score table regardless of the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catlogit.session import checkpoint_root, default_partitions


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_counts(scored: DataFrame, score, label="label") -> DataFrame:
    """Per distinct score: ``pos`` (label 1) and ``neg`` (label 0) counts."""
    y = _col(label)
    return (
        scored.select(_col(score).alias("score"), y.alias("_y"))
        .where(F.col("_y").isin(0.0, 1.0))
        .groupBy("score")
        .agg(
            F.count_if(F.col("_y") == 1.0).alias("pos"),
            F.count_if(F.col("_y") == 0.0).alias("neg"),
        )
    )


def auc_from_counts(counts: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row ``rows, auc`` from per-score ``pos, neg`` counts (exact)."""
    n = partitions or default_partitions(counts.sparkSession)
    checkpoint_root(counts.sparkSession)
    ranged = (counts.repartitionByRange(n, "score").withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    part_totals = ranged.groupBy("_part").agg(F.sum("neg").alias("_part_neg"))
    # One row per range partition: the table is as small as the partition count.
    offsets = part_totals.select(
        "_part",
        (F.sum("_part_neg").over(Window.orderBy("_part")) - F.col("_part_neg")).alias("_offset"),
    )
    running = Window.partitionBy("_part").orderBy("score").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    below = (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("_below", F.col("_offset") + F.sum("neg").over(running) - F.col("neg"))
    )
    contrib = F.col("pos").cast("double") * (F.col("_below") + F.col("neg") * F.lit(0.5))
    total = below.agg(
        F.sum(contrib).alias("_wins"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    return total.select(
        F.coalesce(F.col("_p") + F.col("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.try_divide(F.col("_wins"), F.col("_p").cast("double") * F.col("_n")).alias("auc"),
    )


def exact_auc(scored: DataFrame, score="probability", label="label") -> DataFrame:
    """Exact AUC over rows labelled 0 or 1: one row ``rows, auc``."""
    return auc_from_counts(score_counts(scored, score, label))


def binned_auc(scored: DataFrame, score="probability", label="label", bins: int = 1 << 20) -> DataFrame:
    """AUC with probabilities bucketed into ``bins`` equal bins (ties within a bin count half).

    The distinct-score table has at most ``bins`` rows whatever the data size.
    """
    p = _col(score)
    bucket = F.least(F.floor(p * F.lit(bins)), F.lit(bins - 1)).cast("bigint")
    return auc_from_counts(score_counts(scored.withColumn("_bucket", bucket), "_bucket", label))


def probability_bins(scored: DataFrame, bins: int, score="probability") -> Column:
    """Equal-width bin of a probability, 1.0 in the last bin."""
    return F.least(F.floor(_col(score) * F.lit(bins)), F.lit(bins - 1)).cast("int")


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Per non-empty probability bin: rows, mean probability, positive rate (label > 0)."""
    return (
        scored.withColumn("bucket", probability_bins(scored, bins))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("probability").alias("mean_probability"),
            F.avg(F.when(F.col("label") > 0, 1.0).otherwise(0.0)).alias("positive_rate"),
        )
    )


def histogram(scored: DataFrame, bins: int = 20, count_name: str = "requests") -> DataFrame:
    """Per non-empty equal-width bin of probability: bin, lower edge, count."""
    return (
        scored.withColumn("bin", probability_bins(scored, bins))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias(count_name))
        .select("bin", (F.col("bin") / F.lit(float(bins))).alias("low"), count_name)
    )


def approx_quantiles(scored: DataFrame, column: str, quantiles, accuracy: int = 10000) -> DataFrame:
    """``quantile, <column>`` rows from one ``percentile_approx`` (rank error 1/accuracy)."""
    qs = [float(q) for q in quantiles]
    values = scored.agg(
        F.percentile_approx(column, qs, accuracy).alias("_v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias(column))
    return values.select(F.inline(pairs))
