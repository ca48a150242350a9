"""Exact quantiles of many columns at once, whatever the number of distinct values."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catlogit.session import default_partitions, written


def quantile_edges(rows: DataFrame, columns: Sequence[str], buckets: int) -> DataFrame:
    """``field, place, edge``: the edges that cut each column into ``buckets`` parts of about equal size.

    Edge ``place`` (1 to ``buckets - 1``) is the smallest value that at least ``place / buckets`` of
    the column's values do not exceed.  NULL and NaN are no values; a column without any has no edges.

    Rows are counted by value, and the counts cut into ranges in order of the values.  Each range's
    total gives the next ones their start, so running counts stay within a range.
    """
    named = F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value")) for c in columns))
    values = rows.select(F.inline(named)).where("value IS NOT NULL AND NOT isnan(value)")
    counts = values.groupBy("field", "value").agg(F.count("*").alias("rows"))
    # The ranges come from a sample, so they are written down with their rows.
    ranged = written(counts.repartitionByRange(default_partitions(rows.sparkSession), "field", "value")
                     .withColumn("range", F.spark_partition_id()), "value-counts")
    totals = ranged.groupBy("field", "range").agg(F.sum("rows").alias("range_rows"))
    ranges = totals.select("field", "range", F.sum("range_rows").over(Window.partitionBy("field")).alias("all_rows"),
                           (F.sum("range_rows").over(Window.partitionBy("field").orderBy("range")) - F.col("range_rows")).alias("before"))
    # ``ranges`` has at most one row for each column and partition.
    running = F.sum("rows").over(Window.partitionBy("field", "range").orderBy("value"))
    upto = ranged.join(F.broadcast(ranges), ["field", "range"]).withColumn("upto", F.col("before") + running)
    reached = F.filter(F.sequence(F.lit(1), F.lit(buckets - 1)), lambda place: (
        place * F.col("all_rows") > (F.col("upto") - F.col("rows")) * buckets) & (place * F.col("all_rows") <= F.col("upto") * buckets))
    return upto.select("field", F.explode(reached).alias("place"), F.col("value").alias("edge"))
