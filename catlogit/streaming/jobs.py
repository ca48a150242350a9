"""Streaming jobs: quarantine, running counts, dedup, scoring, hourly loss, daily FTRL.

Every job takes an output folder (a fresh run folder by default) holding its
checkpoint and sinks, runs on all available input, and returns the sink
read back as a batch table.  Running a job again on the same folder resumes
from its checkpoint without losing or repeating input.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.functions import logistic, times, tokens
from catlogit.operators import scoring, training
from catlogit.operators.blocks import Blocks
from catlogit.plans import common
from catlogit.session import new_run_dir, read_written
from catlogit.sources import impressions, requests
from catlogit.streaming import batch_folder, first_seen, new_keys, run_available, table_stream

FIELDS = tokens.IMPRESSION_FIELDS


def _out(spark, name, output_dir):
    return output_dir.rstrip("/") if output_dir else new_run_dir(spark, name)


QUARANTINE_SCHEMA = "event_id bigint, ingest_time timestamp_ntz, label double, reason string"


def streaming_label_quarantine(spark: SparkSession, data_dir: str,
                               output_dir: Optional[str] = None) -> DataFrame:
    """Split the impression stream: unusable labels to a quarantine, 0/1 rows onward.

    Two file sinks (exactly-once through their commit logs): ``quarantine``
    with the reason, and ``trainable`` for rows labelled 0 or 1.
    """
    out = _out(spark, "stream-label-quarantine", output_dir)
    stream = table_stream(spark, data_dir, "impression_log")
    judged = stream.withColumn("reason", logistic.label_problem("label"))
    quarantine = judged.where(F.col("reason").isNotNull()).select(
        "event_id", "ingest_time", "label", "reason")
    trainable = judged.where(F.col("reason").isNull()).drop("reason")
    run_available(quarantine.writeStream.format("parquet")
                  .option("checkpointLocation", f"{out}/_checkpoints/quarantine"),
                  f"{out}/quarantine")
    run_available(trainable.writeStream.format("parquet")
                  .option("checkpointLocation", f"{out}/_checkpoints/trainable"),
                  f"{out}/trainable")
    return read_written(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)


def streaming_feature_counts(spark: SparkSession, data_dir: str,
                             output_dir: Optional[str] = None) -> DataFrame:
    """Running occurrence and positive counts per token over the impression stream.

    The totals live in the streaming aggregation's state store; each
    micro-batch writes the totals of the tokens it changed, and the table is
    the latest written total per token.
    """
    out = _out(spark, "stream-feature-counts", output_dir)
    stream = impressions.trainable(table_stream(spark, data_dir, "impression_log"))
    occ = impressions.encoded(stream, "label").select("label", F.explode("tokens").alias("feature"))
    counts = occ.groupBy("feature").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if(F.col("label") > 0).alias("positives"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(f"{out}/updates", batch_id))

    run_available(counts.writeStream.outputMode("update").foreachBatch(write)
                  .option("checkpointLocation", f"{out}/_checkpoints/counts"))
    updates = read_written(spark, f"{out}/updates",
                             "feature string, occurrences bigint, positives bigint, batch_id int")
    latest = updates.groupBy("feature").agg(
        F.max_by(F.struct("occurrences", "positives"), "batch_id").alias("_t"))
    return latest.select("feature", "_t.occurrences", "_t.positives")


DEDUP_SCHEMA = "event_id bigint, event_time timestamp_ntz, ingest_time timestamp_ntz, label double"


def streaming_dedup_impressions(spark: SparkSession, data_dir: str,
                                output_dir: Optional[str] = None) -> DataFrame:
    """Drop re-sent impressions: the first copy of each event id goes to a clean table.

    The first copy is the earliest ingest_time, then the smallest
    event_time, then the smallest label (NULL first, NaN last).  Seen ids
    stay in the state store, so copies arriving any time later are dropped.
    """
    out = _out(spark, "stream-dedup", output_dir)
    stream = table_stream(spark, data_dir, "impression_log")
    firsts = first_seen(stream, "event_id", F.struct("ingest_time", "event_time", "label"))

    def write(batch: DataFrame, batch_id: int) -> None:
        clean = new_keys(batch).select(
            "event_id", "_first.event_time", "_first.ingest_time", "_first.label")
        clean.write.mode("overwrite").parquet(batch_folder(f"{out}/clean", batch_id))

    run_available(firsts.writeStream.outputMode("update").foreachBatch(write)
                  .option("checkpointLocation", f"{out}/_checkpoints/dedup"))
    return read_written(spark, f"{out}/clean", DEDUP_SCHEMA + ", batch_id int").select(
        "event_id", "event_time", "ingest_time", "label")


SCORES_SCHEMA = "request_id bigint, requested_at timestamp_ntz, margin double, probability double"


def streaming_scoring(spark: SparkSession, data_dir: str,
                      output_dir: Optional[str] = None) -> DataFrame:
    """Score requests as they arrive with ctr_ftrl_daily, one score per request id.

    The first copy of a request (earliest requested_at, then smallest item
    with NULL first) is scored in the micro-batch where its id first
    appears; retries update only the state, never the emitted score.
    """
    out = _out(spark, "stream-scoring", output_dir)
    model = common.ftrl_line(spark, data_dir)
    broadcast = scoring.should_broadcast(model)
    stream = table_stream(spark, data_dir, "score_requests")
    firsts = first_seen(stream, "request_id",
                        F.struct("requested_at", *[F.col(c) for c in FIELDS]))

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = new_keys(batch).select("request_id", "_first.*")
        enc = requests.encoded_requests(fresh, "request_id", "requested_at")
        scored = scoring.score_rows(enc, model, ["request_id", "requested_at"],
                                    broadcast=broadcast)
        scored.write.mode("overwrite").parquet(batch_folder(f"{out}/scores", batch_id))

    run_available(firsts.writeStream.outputMode("update").foreachBatch(write)
                  .option("checkpointLocation", f"{out}/_checkpoints/scoring"))
    return read_written(spark, f"{out}/scores", SCORES_SCHEMA + ", batch_id int").select(
        "request_id", "requested_at", "margin", "probability")


def streaming_hourly_loss(spark: SparkSession, data_dir: str,
                          output_dir: Optional[str] = None) -> DataFrame:
    """Hourly mean log loss of ctr_ftrl_daily over the impression stream.

    Each micro-batch scores its rows and writes per-hour partial sums to
    ``partials``, then the new total of every hour it touched to ``hours``, so
    a late row has its hour emitted again.  An hour's newest batch counts.
    """
    out = _out(spark, "stream-hourly-loss", output_dir)
    model = common.ftrl_line(spark, data_dir)
    broadcast = scoring.should_broadcast(model)
    stream = impressions.trainable(table_stream(spark, data_dir, "impression_log"))

    def write(batch: DataFrame, batch_id: int) -> None:
        enc = impressions.encoded(batch, "label", "event_time")
        scored = scoring.score_rows(enc, model, ["label", "event_time"], broadcast=broadcast)
        partial = scored.groupBy(times.hour_of("event_time").alias("window_start")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("label") > 0).alias("positives"),
            F.sum(scoring.weighted_loss_expr()).alias("loss_sum"),
        )
        partial.write.mode("overwrite").parquet(batch_folder(f"{out}/partials", batch_id))
        partials = spark.read.parquet(f"{out}/partials").where(F.col("batch_id") <= batch_id)
        touched = partials.where(F.col("batch_id") == batch_id).select("window_start")
        totals = partials.join(touched, "window_start", "left_semi").groupBy("window_start").agg(
            F.sum("rows").alias("rows"), F.sum("positives").alias("positives"),
            (F.sum("loss_sum") / F.sum("rows")).alias("loss"))
        totals.write.mode("overwrite").parquet(batch_folder(f"{out}/hours", batch_id))

    run_available(stream.writeStream.foreachBatch(write)
                  .option("checkpointLocation", f"{out}/_checkpoints/hourly"))
    hours = read_written(
        spark, f"{out}/hours",
        "window_start timestamp_ntz, rows bigint, positives bigint, loss double, batch_id int")
    newest = F.max_by(F.struct("rows", "positives", "loss"), "batch_id")
    return hours.groupBy("window_start").agg(newest.alias("_h")).select("window_start", "_h.*")


_PROGRESS = "day date, examples bigint, entry bigint"


def _outdated_days(spark: SparkSession, out: str, days: list[dt.date]) -> list[dt.date]:
    """Days to train: from the first whose staged examples differ from those its model saw."""
    staged = read_written(spark, f"{out}/staging", "day date").groupBy("day").count().collect()
    present = {r["day"]: r["count"] for r in staged}
    progress = read_written(spark, f"{out}/progress", _PROGRESS).collect()
    seen = {r["day"]: r["examples"] for r in sorted(progress, key=lambda r: r["entry"])}
    reached = [d for d in days if present and d <= max(present)]
    first = next((i for i, d in enumerate(reached) if seen.get(d) != present.get(d, 0)), len(reached))
    return reached[first:]


def _note_progress(spark: SparkSession, out: str, examples: dict[dt.date, int]) -> None:
    last = read_written(spark, f"{out}/progress", _PROGRESS).agg(F.max("entry")).first()[0] or 0
    rows = [(day, n, last + 1) for day, n in examples.items()]
    spark.createDataFrame(rows, _PROGRESS).coalesce(1).write.mode("append").parquet(f"{out}/progress")


def _train_days(spark: SparkSession, out: str, days: list[dt.date], outdated: list[dt.date]) -> None:
    """Train the outdated days in order, each from the saved model of the day before."""
    rule = common.FTRL_BASELINE.with_settings(iterations=1)
    # Models of later days are outdated too; if training stops on the way, it starts again here.
    _note_progress(spark, out, {day: -1 for day in outdated})
    staged = read_written(spark, f"{out}/staging", "label double, tokens array<string>, day date")
    part = F.date_diff("day", F.lit(outdated[0]))
    blocks = Blocks(staged.where(part.between(0, len(outdated) - 1)), part=part, parts=len(outdated))
    try:
        for k, day in enumerate(outdated):
            at = days.index(day)
            model = (spark.read.parquet(f"{out}/models/day={days[at - 1].isoformat()}") if at
                     else training.empty_model(spark, rule))
            training.step_in_blocks(blocks.of_part(k), model, rule).write.mode("overwrite").parquet(f"{out}/models/day={day.isoformat()}")
            _note_progress(spark, out, {day: blocks.sizes[k]})
    finally:
        blocks.release()


def streaming_incremental_ftrl(spark: SparkSession, data_dir: str,
                               output_dir: Optional[str] = None,
                               first_day: str = common.LOG_START[:10],
                               last_day: str = "2026-05-31") -> DataFrame:
    """FTRL trained from the impression stream, one pass per event day in date order.

    Micro-batches stage their trainable, encoded rows by event day.  When the
    available input is staged, each day that the stream has reached is trained
    from the previous day's saved model.  A row that arrives for a trained day
    outdates that day's model and all later ones, which are then trained anew,
    so input in several parts gives the same model as all of it at once.
    """
    out = _out(spark, "stream-incremental-ftrl", output_dir)
    start, end = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    stream = impressions.trainable(table_stream(spark, data_dir, "impression_log"))

    def stage(batch: DataFrame, batch_id: int) -> None:
        enc = impressions.encoded(batch, "label", "event_time").select(
            "label", "tokens", times.day_of("event_time").alias("day"))
        enc.write.mode("overwrite").partitionBy("day").parquet(
            batch_folder(f"{out}/staging", batch_id))

    run_available(stream.writeStream.foreachBatch(stage)
                  .option("checkpointLocation", f"{out}/_checkpoints/staging"))
    outdated = _outdated_days(spark, out, days)
    if outdated:
        _train_days(spark, out, days, outdated)
    progress = read_written(spark, f"{out}/progress", _PROGRESS)
    last = progress.agg(F.max("day")).first()[0]
    if last is None:
        return training.empty_model(spark, common.FTRL_BASELINE)
    return spark.read.parquet(f"{out}/models/day={last.isoformat()}")


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what the streams' final tables hold.

STREAMING_LABEL_QUARANTINE_SQL = """
SELECT event_id, ingest_time, label,
       CASE WHEN label IS NULL THEN 'null' WHEN (CAST(label AS VARCHAR) ILIKE '%nan%') THEN 'nan'
            ELSE 'out_of_range' END AS reason
FROM impression_log
WHERE label IS NULL OR (CAST(label AS VARCHAR) ILIKE '%nan%') OR label NOT IN (0.0, 1.0)"""

STREAMING_DEDUP_IMPRESSIONS_SQL = """
SELECT event_id, event_time, ingest_time, label FROM impression_log
QUALIFY row_number() OVER (PARTITION BY event_id
                           ORDER BY ingest_time, event_time, label NULLS FIRST) = 1"""

STREAMING_FEATURE_COUNTS_SQL = f"""
WITH {common.EXAMPLES_SQL}
SELECT feature, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count_if(label > 0) AS BIGINT) AS positives
FROM occ GROUP BY feature"""

STREAMING_SCORING_SQL = f"""
WITH req AS (
  SELECT * FROM score_requests
  QUALIFY row_number() OVER (PARTITION BY request_id
          ORDER BY requested_at, item NULLS FIRST, item_group NULLS FIRST, brand NULLS FIRST,
                   flag_a NULLS FIRST, flag_b NULLS FIRST, flag_c NULLS FIRST) = 1),
rocc AS (SELECT request_id, unnest({common.TOKENS_SQL}) AS feature FROM req),
{common.CURRENT_SQL}, {common.current_line_sql(common.FTRL_LINE)},
s AS (SELECT r.request_id, sum(coalesce(m.weight, 0)) AS margin
      FROM rocc r LEFT JOIN m USING (feature) GROUP BY 1)
SELECT s.request_id, req.requested_at, s.margin, 1 / (1 + exp(-s.margin)) AS probability
FROM s JOIN req USING (request_id)"""

STREAMING_HOURLY_LOSS_SQL = f"""
WITH {common.EXAMPLES_SQL}, {common.CURRENT_SQL}, {common.current_line_sql(common.FTRL_LINE)},
sc AS (SELECT o.rid, any_value(o.label) AS label, sum(coalesce(m.weight, 0)) AS margin
       FROM occ o LEFT JOIN m USING (feature) GROUP BY o.rid),
sp AS (SELECT sc.*, 1 / (1 + exp(-margin)) AS p, e.event_time FROM sc JOIN ex e USING (rid))
SELECT date_trunc('hour', event_time) AS window_start, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(label > 0) AS BIGINT) AS positives,
       avg(CASE WHEN label > 0 THEN -ln(greatest(p, 1e-20))
           ELSE -ln(greatest(1 - p, 1e-20)) END) AS loss
FROM sp GROUP BY 1"""
