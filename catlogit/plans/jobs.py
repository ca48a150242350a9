"""Batch jobs that publish tables: training runs, warm starts, scoring and ingest.

Every job writes below a fresh run folder (``catlogit.session.new_run_dir``)
unless an ``output_dir`` is given, and returns its main result read back
from what it wrote, so the returned DataFrame is exactly the published table.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.functions import logistic, state_text, times, tokens
from catlogit.ml import CategoricalLogitModel, FtrlClassifier
from catlogit.operators import scoring, training
from catlogit.operators.blocks import Blocks
from catlogit.operators.passes import Setting
from catlogit.plans import common
from catlogit.sources import impressions, model_store, packed_lines, requests, run_configs
from catlogit.sources.published import PublishedTable
from catlogit.session import new_run_dir, read_written, written

DAY = dt.timedelta(days=1)
SCORES_SCHEMA = "request_id bigint, requested_at timestamp_ntz, item string, margin double, probability double"


def _out(spark, name: str, output_dir: Optional[str]) -> str:
    return output_dir.rstrip("/") if output_dir else new_run_dir(spark, name)


def publish_fit(fitted: training.FitResult, rule, out: str) -> DataFrame:
    """Write model, packed export and loss history of a fit; return the written model."""
    fitted.model.write.parquet(f"{out}/model")
    model = model_store.load_model(fitted.model.sparkSession, f"{out}/model")
    model_store.export_model(model, rule.name).write.parquet(f"{out}/export")
    fitted.history.write.parquet(f"{out}/loss_history")
    return model


def train_run(spark: SparkSession, data_dir: str, run_id: int,
              output_dir: Optional[str] = None) -> DataFrame:
    """Train one run_configs run on its event_time window with its rule and settings.

    Steps: read and validate the run; write rows whose label is NULL or NaN
    to a quarantine; fit; write the model, its packed export and (when the
    run tracks loss) the loss per pass.
    """
    run = run_configs.load_run(common.run_configs(spark, data_dir), run_id)
    out = _out(spark, f"train-{run_id}", output_dir)
    log = common.impression_log(spark, data_dir).where(
        impressions.in_window("event_time", run.train_from, run.train_until)
    )
    log.where(~logistic.is_usable_label("label")).write.parquet(f"{out}/quarantine")
    ex = impressions.encoded(impressions.trainable(log), "label")
    fitted = training.fit(ex, run.rule)
    return publish_fit(fitted, run.rule, out)


def ftrl_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the click model with FTRL per the FTRL baseline run and publish it."""
    return train_run(spark, data_dir, common.FTRL_RUN)


def adadelta_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the click model with Adadelta per the Adadelta baseline run and publish it."""
    return train_run(spark, data_dir, common.ADADELTA_RUN)


def train_packed(spark: SparkSession, data_dir: str, rule,
                 output_dir: Optional[str] = None) -> DataFrame:
    """Train on the packed labelled lines; quarantine unusable labels; publish the model."""
    out = _out(spark, f"train-packed-{rule.name}", output_dir)
    lines = common.labeled_lines(spark, data_dir)
    lines.where(~logistic.is_usable_label("label")).write.parquet(f"{out}/quarantine")
    fitted = training.fit(packed_lines.training_lines(lines), rule)
    return publish_fit(fitted, rule, out)


def ftrl_train_packed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """FTRL on the packed labelled lines, the trainer's native input form."""
    return train_packed(spark, data_dir, common.FTRL_BASELINE)


def adadelta_train_packed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adadelta on the packed labelled lines."""
    return train_packed(spark, data_dir, common.ADADELTA_BASELINE)


def configured_trainer_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss history of a saved and reloaded model that the configured estimator fits on the packed lines."""
    rule = common.FTRL_BASELINE
    trainer = FtrlClassifier(alpha=rule.alpha, beta=rule.beta, l1=rule.l1, l2=rule.l2, threshold=rule.threshold,
                             maxIter=rule.iterations, trackLoss=True, numPartitions=200)
    path = new_run_dir(spark, "configured-trainer")
    trainer.fit(packed_lines.training_lines(common.labeled_lines(spark, data_dir))).save(path)
    return CategoricalLogitModel.load(spark, path).history


def warm_start(spark: SparkSession, data_dir: str, line: str, rule,
               output_dir: Optional[str] = None) -> DataFrame:
    """One pass over the final log week continuing a line's current version.

    The model store below the output folder starts as a copy of the saved models.
    The pass continues the newest version in it and is appended as the next one.
    """
    out = _out(spark, f"warm-start-{line}", output_dir)
    given = common.saved_models(spark, data_dir)
    saved = read_written(spark, f"{out}/saved_models", given.schema.simpleString()[7:-1])
    if saved.isEmpty():
        given.write.mode("append").parquet(f"{out}/saved_models")
        saved = spark.read.parquet(f"{out}/saved_models")
    latest = model_store.latest_versions(saved.where(F.col("model_name") == line))[line]
    start = model_store.model_version(saved, line, rule.name, latest)
    origin = saved.where((F.col("model_name") == line) & (F.col("saved_at") == times.ntz(latest)))
    run_id = origin.agg(F.min("run_id")).first()[0]
    ex = common.examples(spark, data_dir, common.HOLDOUT_START, common.LOG_END)
    nxt = training.step(ex, start, rule)
    saved_at = max(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), latest + dt.timedelta(microseconds=1))
    model_store.append_version(nxt, f"{out}/saved_models", line, rule.name, run_id, saved_at)
    store = spark.read.parquet(f"{out}/saved_models")
    return model_store.model_version(store, line, rule.name, saved_at)


def ftrl_warm_start_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue ctr_ftrl_daily with one pass over the last week; save as a new version."""
    return warm_start(spark, data_dir, common.FTRL_LINE,
                      common.FTRL_BASELINE.with_settings(iterations=1))


def adadelta_warm_start_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue ctr_adadelta_weekly with one pass over the last week; save it."""
    return warm_start(spark, data_dir, common.ADADELTA_LINE,
                      common.ADADELTA_BASELINE.with_settings(iterations=1))


def batch_scoring_job(spark: SparkSession, data_dir: str,
                      output_dir: Optional[str] = None) -> DataFrame:
    """Score every request (latest copy per id) with ctr_ftrl_daily; write the scores."""
    out = _out(spark, "batch-scores", output_dir)
    reqs = requests.latest_requests(common.score_requests(spark, data_dir))
    scored = scoring.score_rows(requests.encoded_requests(reqs, "request_id"),
                                common.ftrl_line(spark, data_dir), ["request_id"])
    scored.select("request_id", "margin", "probability").write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def config_sweep_job(spark: SparkSession, data_dir: str,
                     output_dir: Optional[str] = None) -> DataFrame:
    """Validate every run and train each valid one; a model and loss history per run.

    Runs differ in window, rule and settings, but all of them train in the same passes over
    the log.  Returns one row per run: validity, problem, model size, last reported
    loss and the folder its outputs went to.
    """
    out = _out(spark, "config-sweep", output_dir)
    configs = common.run_configs(spark, data_dir)
    checks = sorted(run_configs.validate_run_configs(configs).collect(), key=lambda r: r["run_id"])
    runs = {c["run_id"]: run_configs.load_run(configs, c["run_id"]) for c in checks if c["valid"]}
    settings = [Setting(run.rule.with_settings(track_loss=True), impressions.in_window("event_time", run.train_from, run.train_until))
                for run in runs.values()]
    log = common.impression_log(spark, data_dir)
    fitted = training.fit_many(impressions.encoded(impressions.trainable(log), "label", "event_time"), settings) if runs else []
    found = {}
    for (run_id, run), setting, fit in zip(runs.items(), settings, fitted):
        run_dir = f"{out}/run_id={run_id}"
        log.where(setting.rows & ~logistic.is_usable_label("label")).write.parquet(f"{run_dir}/quarantine")
        model = publish_fit(fit, run.rule, run_dir)
        last = fit.history.orderBy(F.desc("iteration")).first()
        found[run_id] = (model.count(), last and last["loss"], run_dir)
    rows = [(c["run_id"], c["valid"], c["problem"], *found.get(c["run_id"], (None,) * 3)) for c in checks]
    return spark.createDataFrame(
        rows, "run_id bigint, valid boolean, problem string, model_rows bigint, "
              "last_pass_loss double, output string")


class StopRequested(Exception):
    """Raised to stop a resumable training job after a chosen pass."""


def completed_passes(spark: SparkSession, state_dir: str) -> int:
    """The last pass whose model and progress record are both written (0 if none)."""
    progress = read_written(spark, f"{state_dir}/progress", training.HISTORY_SCHEMA)
    last = progress.agg(F.max("iteration")).first()[0]
    return int(last or 0)


def resumable_fit(spark: SparkSession, encoded: DataFrame, rule, state_dir: str,
                  stop_after: Optional[int] = None) -> DataFrame:
    """Fit that persists each completed pass and resumes after the last one.

    Pass ``i``'s model goes to ``<state_dir>/passes/iteration=i`` and only
    then a progress row for ``i`` is appended, so a pass counts as done only
    once its model is fully written.  A restart continues from the last
    completed pass, never repeating or skipping one.  ``stop_after`` stops
    the job after that pass (to exercise restarts).
    """
    done = completed_passes(spark, state_dir)
    start = None
    if done:
        start = model_store.load_model(spark, f"{state_dir}/passes/iteration={done}")

    def persist(i, model, history_row):
        model.write.mode("overwrite").parquet(f"{state_dir}/passes/iteration={i}")
        history_row.write.mode("append").parquet(f"{state_dir}/progress")
        if stop_after is not None and i >= stop_after and i < rule.iterations:
            raise StopRequested(i)

    if done < rule.iterations:
        training.fit(encoded, rule, start, first_iteration=done + 1, on_pass=persist)
    final = f"{state_dir}/passes/iteration={rule.iterations}"
    return model_store.load_model(spark, final)


def resume_training_after_stop(spark: SparkSession, data_dir: str,
                               state_dir: Optional[str] = None,
                               stop_after: Optional[int] = None) -> DataFrame:
    """The FTRL baseline training job, restartable after any completed pass."""
    state = _out(spark, "resumable-ftrl", state_dir)
    run = run_configs.load_run(common.run_configs(spark, data_dir), common.FTRL_RUN)
    ex = common.examples(spark, data_dir, run.train_from, run.train_until)
    model = resumable_fit(spark, ex, run.rule, state, stop_after)
    model.write.mode("overwrite").parquet(f"{state}/model")
    return spark.read.parquet(f"{state}/model")


def _days(start: str, end: str):
    d = dt.date.fromisoformat(start[:10])
    last = dt.date.fromisoformat(end[:10])
    while d < last:
        yield d
        d += DAY


def daily_incremental_ftrl_job(spark: SparkSession, data_dir: str,
                               output_dir: Optional[str] = None) -> DataFrame:
    """One FTRL pass per event day in date order, each from the previous day's model.

    Each day's model is written as a dated version under ``models/day=...``;
    the next day starts from that written table.  The log is read and grouped by day once.
    """
    out = _out(spark, "daily-ftrl", output_dir)
    rule = common.FTRL_BASELINE.with_settings(iterations=1)
    model, days = training.empty_model(spark, rule), list(_days(common.LOG_START, common.LOG_END))
    ex = common.examples(spark, data_dir, common.LOG_START, common.LOG_END, "event_time")
    blocks = Blocks(ex, part=F.date_diff(times.day_of("event_time"), F.lit(days[0])), parts=len(days))
    try:
        for k, day in enumerate(days):
            path = f"{out}/models/day={day.isoformat()}"
            training.step_in_blocks(blocks.of_part(k), model, rule).write.parquet(path)
            model = spark.read.parquet(path)
    finally:
        blocks.release()
    return model


BAD_FIELD_REASON = "comma_in_field"


def ingest_impressions_job(spark: SparkSession, data_dir: str,
                           output_dir: Optional[str] = None) -> DataFrame:
    """Validate the raw log, quarantine bad rows, drop re-sends, write packed examples.

    Bad rows (label not 0/1, or a comma inside item, item_group or brand)
    go to the quarantine once per input row with a reason.  Of the other
    rows, each event id keeps the copy with the earliest ingest_time (ties:
    smaller features text, earlier event_time, smaller label).
    """
    out = _out(spark, "ingest-impressions", output_dir)
    log = common.impression_log(spark, data_dir)
    comma = F.lit(False)
    for c in tokens.IMPRESSION_FIELDS[:3]:
        comma = comma | F.coalesce(F.col(c).contains(","), F.lit(False))
    reason = F.coalesce(logistic.label_problem("label"), F.when(comma, F.lit(BAD_FIELD_REASON)))
    judged = log.withColumn("reason", reason)
    judged.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    good = judged.where(F.col("reason").isNull()).select(
        "event_id", "event_time", "ingest_time", "label",
        tokens.pack_fields(*tokens.IMPRESSION_FIELDS).alias("features"),
    )
    first = good.groupBy("event_id").agg(
        F.min(F.struct("ingest_time", "features", "event_time", "label")).alias("_r")
    )
    first.select("event_id", "_r.event_time", "_r.label", "_r.features").write.parquet(
        f"{out}/examples")
    return spark.read.parquet(f"{out}/examples")


def model_export_job(spark: SparkSession, data_dir: str,
                     output_dir: Optional[str] = None) -> DataFrame:
    """Current version of every model line as packed ``feature, state`` text."""
    out = _out(spark, "model-export", output_dir)
    rows = model_store.current_versions(common.saved_models(spark, data_dir))
    exported = rows.select(
        "model_name", "feature",
        state_text.format_state("weight", "b", "c").alias("state"),
    )
    exported.write.partitionBy("model_name").parquet(f"{out}/export")
    return spark.read.parquet(f"{out}/export").select("model_name", "feature", "state")


def merge_scores(current: Optional[DataFrame], batch: DataFrame) -> DataFrame:
    """Upsert by request_id: the latest requested_at wins, ties to the smallest item.

    Re-merging a batch already in the table changes nothing, because the
    winner of a key is a deterministic minimum over the union.
    """
    both = batch if current is None else current.unionByName(batch)
    key = F.struct(
        (-times.epoch_micros("requested_at")).alias("_neg"), F.col("item"),
        F.col("margin"), F.col("probability"), F.col("requested_at"),
    )
    win = both.groupBy("request_id").agg(F.min(key).alias("_r"))
    return win.select("request_id", "_r.requested_at", "_r.item", "_r.margin", "_r.probability")


def request_scores_upsert(spark: SparkSession, data_dir: str,
                          output_dir: Optional[str] = None) -> DataFrame:
    """Merge each day's scored requests into a scores table keyed by request id.

    The table has one part for each day of ``requested_at``.  A merge rewrites the batch's own
    day and the days that hold an earlier score of one of its ids, and shows them all at once.
    Running the job again on its folder goes on from there and changes no score.
    """
    out = _out(spark, "request-scores", output_dir)
    model = common.ftrl_line(spark, data_dir).cache()
    small = scoring.should_broadcast(model)
    reqs = common.score_requests(spark, data_dir)
    day_col = times.day_of("requested_at")
    table = PublishedTable(spark, f"{out}/scores", SCORES_SCHEMA)
    for (day,) in reqs.select(day_col.alias("d")).distinct().orderBy("d").collect():
        scored = written(scoring.score_rows(
            requests.encoded_requests(reqs.where(day_col.eqNullSafe(F.lit(day))), "request_id", "requested_at", "item"),
            model, ["request_id", "requested_at", "item"], broadcast=small,
        ), "scored-requests")
        changed = table.read().join(scored.select("request_id"), "request_id", "left_semi").select(day_col.alias("d")).distinct()
        days = {day, *(r.d for r in changed.collect())}
        merged = written(merge_scores(table.read(map(str, days)), scored), "merged-scores")
        table.replace({str(d): merged.where(day_col.eqNullSafe(F.lit(d))) for d in days})
    model.unpersist()
    return table.read().select("request_id", "requested_at", "margin", "probability")


def calibrated_scoring_job(spark: SparkSession, data_dir: str, output_dir: Optional[str] = None) -> DataFrame:
    """Click probability of every request, also corrected to the click rates of a held-back week.

    An FTRL model is fitted on the log before that week.  The correction is the never-falling
    function of its probability with the least squared error there, linear between
    neighbouring probabilities of the week.  It is written to ``correction`` for later requests, and
    the result to ``scores``.  Without rows to learn from, ``calibrated`` is NULL.
    """
    out = _out(spark, "calibrated-scoring", output_dir)
    model = training.fit(common.examples(spark, data_dir, common.LOG_START, common.VALIDATION_START), common.FTRL_BASELINE).model

    def probabilities(encoded: DataFrame, keep: str) -> DataFrame:
        return scoring.score_rows(encoded, model, [keep]).select(keep, F.round("probability", 9).alias("probability"))

    held_back = common.examples(spark, data_dir, common.VALIDATION_START, common.HOLDOUT_START).where(logistic.is_binary_label("label"))
    # One weighted row for each probability.
    rates = written(probabilities(held_back, "label").groupBy("probability").agg(
        F.avg("label").alias("rate"), F.count("*").cast("double").alias("rows")), "click-rates")
    latest = requests.latest_requests(common.score_requests(spark, data_dir))
    scores = probabilities(requests.encoded_requests(latest, "request_id"), "request_id")
    if rates.isEmpty():
        scores = scores.withColumn("calibrated", F.lit(None).cast("double"))
    else:
        learner = IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="rows", predictionCol="calibrated")
        learner.fit(rates).save(f"{out}/correction")
        scores = IsotonicRegressionModel.load(f"{out}/correction").transform(scores)
    scores.write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what the jobs above return.

_TRAIN = common.window_examples_sql(common.LOG_START, common.HOLDOUT_START)

FTRL_TRAIN_JOB_SQL = f"""
WITH {_TRAIN}, {common.EMPTY_MODEL_SQL}, {common.passes_sql(common.FTRL_BASELINE, 'empty_model', 5)}
SELECT feature, weight, b AS n, c AS z FROM model5"""

ADADELTA_TRAIN_JOB_SQL = f"""
WITH {_TRAIN}, {common.EMPTY_MODEL_SQL},
{common.passes_sql(common.ADADELTA_BASELINE, 'empty_model', 5)}
SELECT feature, weight, b AS avg_sq_grad, c AS avg_sq_delta FROM model5"""

CONFIGURED_TRAINER_SAVE_LOAD_SQL = f"""
WITH {common.PACKED_EXAMPLES_SQL}, {common.EMPTY_MODEL_SQL},
{common.passes_sql(common.FTRL_BASELINE, 'empty_model', 5)}
{" UNION ALL ".join(f"SELECT {i} AS iteration, loss FROM pass{i} WHERE feature = 'bias'" for i in range(1, 6))}"""

FTRL_TRAIN_PACKED_JOB_SQL = f"""
WITH {common.PACKED_EXAMPLES_SQL}, {common.EMPTY_MODEL_SQL},
{common.passes_sql(common.FTRL_BASELINE, 'empty_model', 5)}
SELECT feature, weight, b AS n, c AS z FROM model5"""

ADADELTA_TRAIN_PACKED_JOB_SQL = f"""
WITH {common.PACKED_EXAMPLES_SQL}, {common.EMPTY_MODEL_SQL},
{common.passes_sql(common.ADADELTA_BASELINE, 'empty_model', 5)}
SELECT feature, weight, b AS avg_sq_grad, c AS avg_sq_delta FROM model5"""

RESUME_TRAINING_AFTER_STOP_SQL = FTRL_TRAIN_JOB_SQL

_LAST_WEEK = common.window_examples_sql(common.HOLDOUT_START, common.LOG_END)

FTRL_WARM_START_JOB_SQL = f"""
WITH {_LAST_WEEK}, {common.CURRENT_SQL}, {common.current_line_sql(common.FTRL_LINE, 'start')},
{common.passes_sql(common.FTRL_BASELINE, 'start', 1)}
SELECT feature, weight, b AS n, c AS z FROM model1"""

ADADELTA_WARM_START_JOB_SQL = f"""
WITH {_LAST_WEEK}, {common.CURRENT_SQL}, {common.current_line_sql(common.ADADELTA_LINE, 'start')},
{common.passes_sql(common.ADADELTA_BASELINE, 'start', 1)}
SELECT feature, weight, b AS avg_sq_grad, c AS avg_sq_delta FROM model1"""

BATCH_SCORING_JOB_SQL = f"""
WITH {common.REQUESTS_SQL}, {common.CURRENT_SQL}, {common.current_line_sql(common.FTRL_LINE)},
s AS (SELECT r.request_id, sum(coalesce(m.weight, 0)) AS margin
      FROM rocc r LEFT JOIN m USING (feature) GROUP BY 1)
SELECT request_id, margin, 1 / (1 + exp(-margin)) AS probability FROM s"""

REQUEST_SCORES_UPSERT_SQL = f"""
WITH {common.REQUESTS_SQL}, {common.CURRENT_SQL}, {common.current_line_sql(common.FTRL_LINE)},
s AS (SELECT r.request_id, sum(coalesce(m.weight, 0)) AS margin
      FROM rocc r LEFT JOIN m USING (feature) GROUP BY 1)
SELECT s.request_id, req.requested_at, s.margin, 1 / (1 + exp(-s.margin)) AS probability
FROM s JOIN req USING (request_id)"""

INGEST_IMPRESSIONS_JOB_SQL = """
WITH good AS (
  SELECT event_id, event_time, ingest_time, label,
         concat_ws(',', coalesce(item, ''), coalesce(item_group, ''), coalesce(brand, ''),
                   coalesce(CAST(flag_a AS VARCHAR), ''), coalesce(CAST(flag_b AS VARCHAR), ''),
                   coalesce(CAST(flag_c AS VARCHAR), '')) AS features
  FROM impression_log
  WHERE label IN (0.0, 1.0) AND NOT coalesce(contains(item, ','), false)
    AND NOT coalesce(contains(item_group, ','), false)
    AND NOT coalesce(contains(brand, ','), false))
SELECT event_id, event_time, label, features FROM good
QUALIFY row_number() OVER (PARTITION BY event_id
                           ORDER BY ingest_time, features, event_time, label) = 1"""


