"""Jobs that derive model fields: past click rates, and buckets of continuous columns.

Jobs write below ``output_dir``, or below a fresh run folder without one.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catlogit.functions import logistic, times, tokens
from catlogit.operators import training
from catlogit.operators.quantiles import quantile_edges
from catlogit.plans import common
from catlogit.plans.jobs import publish_fit
from catlogit.session import new_run_dir
from catlogit.sources import impressions, read_table

#: Click rates become one of this many steps and one more for a rate of 1.
RATE_STEPS = 20
CONTINUOUS_COLUMNS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
BUCKETS = 10


def past_click_rates(log: DataFrame) -> DataFrame:
    """``item, day, past_rate``: an item's click rate, in steps, over what was known before the day.

    There is a row for each item and day of ``event_time`` in ``log`` with such a history.  A row of the log is
    known from the day after both its event and its arrival.  Rows without item, time or 0/1 label count nowhere.
    """
    event_day, ingest_day = times.day_of("event_time"), times.day_of("ingest_time")
    judged = logistic.is_binary_label("label") & ingest_day.isNotNull()
    asked = F.struct(event_day.alias("day"), F.lit(True).alias("asked"), F.lit(0).alias("click"), F.lit(0).alias("row"))
    known = F.struct(F.greatest(event_day, ingest_day).alias("day"), F.lit(False).alias("asked"),
                     (F.col("label") == 1).cast("int").alias("click"), F.lit(1).alias("row"))
    facts = log.where(tokens.is_present("item") & event_day.isNotNull()).select("item", F.inline(F.when(judged, F.array(asked, known)).otherwise(F.array(asked))))
    # However popular an item is, it has one row a day from here on.
    days = facts.groupBy("item", "day").agg(F.max("asked").alias("asked"), F.sum("click").alias("clicks"), F.sum("row").alias("rows"))
    before = Window.partitionBy("item").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = days.select("item", "day", "asked", F.sum("clicks").over(before).alias("clicks"), F.sum("rows").over(before).alias("rows"))
    return past.where("asked AND rows > 0").select("item", "day", F.expr(f"{RATE_STEPS} * clicks DIV rows").alias("past_rate"))


def past_click_rate_train_job(spark: SparkSession, data_dir: str, output_dir: Optional[str] = None) -> DataFrame:
    """FTRL model of the impressions before the holdout week, with the item's past click rate as a seventh field.

    Writes the examples with all seven fields, then the model, its export and its loss history.
    """
    out = output_dir or new_run_dir(spark, "past-click-rate")
    log = common.impression_log(spark, data_dir)
    examples = impressions.trainable(log.where(impressions.in_window("event_time", common.LOG_START, common.HOLDOUT_START)))
    examples = examples.withColumn("day", times.day_of("event_time")).join(past_click_rates(log), ["item", "day"], "left")
    examples.select(*log.columns, "past_rate").write.parquet(f"{out}/examples")
    encoded = spark.read.parquet(f"{out}/examples").select("label", tokens.named_tokens(*tokens.IMPRESSION_FIELDS, "past_rate"))
    return publish_fit(training.fit(encoded, common.FTRL_BASELINE), common.FTRL_BASELINE, out)


def bucket(column: str, edges: list[float]) -> Column:
    """How many of ``edges`` lie below the column's value; NULL for NULL and NaN."""
    value = F.col(column).cast("double")
    below = sum(((F.lit(edge) < value).cast("int") for edge in edges), F.lit(0))
    return F.when(value.isNotNull() & ~F.isnan(value), below)


def bucketed(rows: DataFrame, edges: DataFrame, columns: tuple[str, ...] = CONTINUOUS_COLUMNS) -> Column:
    """Packed buckets of ``columns`` by a table of ``quantile_edges``; missing values leave their place empty."""
    known = {c: [] for c in columns}
    for r in edges.where(F.col("field").isin(*columns)).collect():
        known[r.field].append(r.edge)
    return tokens.pack_fields(*(bucket(c, known[c]) for c in columns))


def bucket_continuous_job(spark: SparkSession, data_dir: str, output_dir: Optional[str] = None) -> DataFrame:
    """Line items as packed examples: four continuous columns in buckets of about equal size, labelled by return.

    The edges are written to ``edges``, by which later rows get the same buckets, and the result to ``examples``.
    """
    out = output_dir or new_run_dir(spark, "bucket-continuous")
    items = read_table(spark, data_dir, "lineitem")
    quantile_edges(items, CONTINUOUS_COLUMNS, BUCKETS).write.parquet(f"{out}/edges")
    features = bucketed(items, spark.read.parquet(f"{out}/edges"))
    items.select("l_orderkey", "l_linenumber", (F.col("l_returnflag") == "R").cast("double").alias("label"),
                 features.alias("features")).write.parquet(f"{out}/examples")
    return spark.read.parquet(f"{out}/examples")


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what the jobs above return.

PAST_CLICK_RATE_TRAIN_JOB_SQL = f"""
WITH asked AS (SELECT DISTINCT item, CAST(event_time AS DATE) AS day FROM impression_log WHERE item <> ''),
past AS (SELECT a.item, a.day, {RATE_STEPS} * count(*) FILTER (h.label = 1) // count(*) AS past_rate
         FROM asked a JOIN impression_log h ON h.item = a.item AND h.event_time < a.day AND h.ingest_time < a.day
         WHERE h.label IN (0, 1) GROUP BY ALL),
ex AS (SELECT row_number() OVER () AS rid, l.*,
              {common.TOKENS_SQL} || CASE WHEN past_rate IS NULL THEN [] ELSE ['7#' || past_rate] END AS tokens
       FROM (SELECT i.*, past_rate FROM impression_log i LEFT JOIN past p ON p.item = i.item AND p.day = CAST(i.event_time AS DATE)) l
       WHERE label IS NOT NULL AND NOT (CAST(label AS VARCHAR) ILIKE '%nan%')
         AND event_time >= TIMESTAMP '{common.LOG_START}' AND event_time < TIMESTAMP '{common.HOLDOUT_START}'),
occ AS (SELECT rid, event_id, label, unnest(tokens) AS feature FROM ex),
{common.EMPTY_MODEL_SQL}, {common.passes_sql(common.FTRL_BASELINE, 'empty_model', 5)}
SELECT feature, weight, b AS n, c AS z FROM model5"""


def _edges_sql(column: str) -> str:
    return f"""{column}_edges AS (
  SELECT list(edge) AS edges FROM (
    SELECT j, min(v) AS edge FROM (
      SELECT {column} AS v, sum(count(*)) OVER (ORDER BY {column}) AS upto, sum(count(*)) OVER () AS n
      FROM lineitem WHERE {column} IS NOT NULL AND NOT (CAST({column} AS VARCHAR) ILIKE '%nan%') GROUP BY {column}), range(1, {BUCKETS}) t(j)
    WHERE upto * {BUCKETS} >= j * n GROUP BY j))"""


def _bucket_sql(column: str) -> str:
    return f"""CASE WHEN {column} IS NULL OR CAST({column} AS VARCHAR) ILIKE '%nan%' THEN '' ELSE
       CAST(len(list_filter((SELECT edges FROM {column}_edges), lambda e: e < {column})) AS VARCHAR) END"""


BUCKET_CONTINUOUS_JOB_SQL = f"""
WITH {", ".join(map(_edges_sql, CONTINUOUS_COLUMNS))}
SELECT l_orderkey, l_linenumber, CAST(l_returnflag = 'R' AS DOUBLE) AS label,
       {" || ',' || ".join(map(_bucket_sql, CONTINUOUS_COLUMNS))} AS features
FROM lineitem"""
