"""Jobs that prepare the impression log for training: a lasting token dictionary and merged spellings."""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catlogit.functions import times
from catlogit.plans import common
from catlogit.session import new_run_dir, read_written
from catlogit.sources import impressions

DICTIONARY_SCHEMA = "feature string, token_id bigint, first_day date"
#: Fields whose values people type, and which therefore come in several spellings.
SPELLED_FIELDS = ("item", "item_group", "brand")


def add_day_to_dictionary(log: DataFrame, day: dt.date, path: str) -> None:
    """Number the tokens that ``day``'s rows bring in; entries that exist stay as they are.

    Doing a day again, or again after it broke off, only adds what is still missing.
    """
    known = read_written(log.sparkSession, path, DICTIONARY_SCHEMA)
    start = (known.agg(F.max("token_id")).first()[0] or 0) + 1
    rows = impressions.encoded(log.where(impressions.in_window("ingest_time", day, day + dt.timedelta(days=1))))
    # The dictionary grows with the log and is read once for each day, too much to broadcast.
    new = rows.select(F.explode("tokens").alias("feature")).distinct().join(known.hint("shuffle_hash"), "feature", "left_anti")
    new.select("feature", (F.monotonically_increasing_id() + start).alias("token_id"), F.lit(day).alias("first_day")).write.mode("append").parquet(path)


def token_dictionary_job(spark: SparkSession, data_dir: str, output_dir: Optional[str] = None) -> DataFrame:
    """The dictionary of all tokens after a run for each day on which rows arrived, in order.

    It is kept in ``dictionary`` below the output folder, which later runs continue.
    """
    path = f"{output_dir or new_run_dir(spark, 'token-dictionary')}/dictionary"
    log = common.impression_log(spark, data_dir)
    for (day,) in log.select(times.day_of("ingest_time").alias("day")).distinct().orderBy("day").collect():
        add_day_to_dictionary(log, day, path)
    return read_written(spark, path, DICTIONARY_SCHEMA)


def merged_spellings(log: DataFrame) -> DataFrame:
    """``field, value, rows, merged_into`` for every value of the spelled fields.

    Values are variants of each other if they differ only in letter case and in white space at
    the ends; each is merged into the one with the most rows, of equals the first in binary order.
    """
    values = log.select(F.inline(F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in SPELLED_FIELDS))))
    counts = values.where("value IS NOT NULL AND value != ''").groupBy("field", "value").agg(F.count("*").alias("rows"))
    plain = F.lower(F.regexp_replace("value", r"(?U)^\s+|\s+$", ""))
    variants = Window.partitionBy("field", plain).orderBy(F.desc("rows"), "value")
    return counts.withColumn("merged_into", F.first("value").over(variants))


def value_cleanup_job(spark: SparkSession, data_dir: str, output_dir: Optional[str] = None) -> DataFrame:
    """Merge spelling variants in the impression log; returns what each value was merged into.

    Writes the table of ``merged_spellings`` and the log with every value replaced.
    """
    out = output_dir or new_run_dir(spark, "value-cleanup")
    log = common.impression_log(spark, data_dir)
    merged_spellings(log).write.parquet(f"{out}/values")
    merged = spark.read.parquet(f"{out}/values")
    clean = log
    for field in SPELLED_FIELDS:
        # Most values stay, so only the others are looked up.
        changes = merged.where((F.col("field") == field) & (F.col("value") != F.col("merged_into"))).select(F.col("value").alias(field), "merged_into")
        clean = clean.join(changes, field, "left").withColumn(field, F.coalesce("merged_into", field)).drop("merged_into")
    clean.select(*log.columns).write.parquet(f"{out}/impression_log")
    return merged


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what the jobs above return.

VALUE_CLEANUP_JOB_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS field, {c} AS value, count(*) AS rows,
       first_value({c}) OVER (PARTITION BY lower(trim({c}, E' \\t\\n\\r\\u00a0')) ORDER BY count(*) DESC, {c}) AS merged_into
FROM impression_log WHERE {c} <> '' GROUP BY {c}""" for c in SPELLED_FIELDS)
