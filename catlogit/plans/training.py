"""Training analyses: single passes, fits, loss histories, sweeps and holdout checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catlogit.functions import logistic, times, tokens
from catlogit.operators import evaluation, scoring, training
from catlogit.operators.blocks import Blocks
from catlogit.operators.passes import Setting
from catlogit.plans import common
from catlogit.session import new_run_dir, written
from catlogit.sources import packed_lines, run_configs

POSITIVE_WEIGHTS = (1.0, 2.0, 4.0)
L1_STRENGTHS = (0.0, 0.01, 0.1, 0.3)
ADADELTA_THRESHOLDS = (1e-9, 0.05, 0.2, 0.5)
FOLDS = 5


def _all_examples(spark, data_dir, *keep) -> DataFrame:
    return common.examples(spark, data_dir, None, None, *keep)


def _updates(spark, data_dir, model, rule) -> DataFrame:
    ex = _all_examples(spark, data_dir, "event_id")
    occ = training.prepare_occurrences(ex, keep=("event_id",))
    b, c = rule.state_columns
    props = training.proposals(occ, model, rule, keep=("event_id",))
    return props.select("event_id", "feature", "weight", b, c)


def ftrl_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence, the FTRL state each trainable impression proposes from the saved model."""
    return _updates(spark, data_dir, common.ftrl_line(spark, data_dir), common.FTRL_BASELINE)


def adadelta_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence, the Adadelta state proposed from the saved Adadelta model."""
    return _updates(spark, data_dir, common.adadelta_line(spark, data_dir),
                    common.ADADELTA_BASELINE)


def average_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: occurrences and mean proposed FTRL state, before truncation."""
    ex = _all_examples(spark, data_dir)
    occ = training.prepare_occurrences(ex)
    props = training.proposals(occ, common.ftrl_line(spark, data_dir), common.FTRL_BASELINE)
    return training.average_proposals(props, common.FTRL_BASELINE)


def ftrl_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One FTRL pass over all trainable impressions from the saved FTRL model."""
    return training.step(_all_examples(spark, data_dir), common.ftrl_line(spark, data_dir),
                         common.FTRL_BASELINE)


def adadelta_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Adadelta pass over all trainable impressions from the saved Adadelta model."""
    return training.step(_all_examples(spark, data_dir), common.adadelta_line(spark, data_dir),
                         common.ADADELTA_BASELINE)


def ftrl_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """FTRL model fitted from scratch over the whole labelled impression log."""
    return training.fit(_all_examples(spark, data_dir), common.FTRL_BASELINE).model


def adadelta_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adadelta model fitted from scratch over the whole labelled impression log."""
    return training.fit(_all_examples(spark, data_dir), common.ADADELTA_BASELINE).model


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss per pass of an FTRL fit, measured before each update."""
    fitted = training.fit(_all_examples(spark, data_dir), common.FTRL_BASELINE, track_loss=True)
    return fitted.history


def adadelta_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularized mean loss per pass of an Adadelta fit, measured before each update."""
    fitted = training.fit(_all_examples(spark, data_dir), common.ADADELTA_BASELINE,
                          track_loss=True)
    return fitted.history


def ftrl_admission_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One FTRL pass from the saved model, unknown tokens admitted at the run's field rates.

    Settings, window and rates come from the admission run's rows in
    run_configs and admission_rates.
    """
    run = run_configs.load_run(common.run_configs(spark, data_dir), common.ADMISSION_RUN)
    rates = run_configs.admission_rates_of_run(common.admission_rates(spark, data_dir),
                                               common.ADMISSION_RUN)
    ex = _keyed(common.examples(spark, data_dir, run.train_from, run.train_until, *_EXAMPLE_KEY))
    admission = training.Admission(rates, seed=common.ADMISSION_RUN)
    return training.step(ex, common.ftrl_line(spark, data_dir), run.rule, admission=admission)


_EXAMPLE_KEY = ("event_id", "ingest_time")


def _keyed(examples: DataFrame) -> DataFrame:
    """Examples with a key of their own, which admission draws hang on; copies of a row are numbered."""
    copies = Window.partitionBy(*_EXAMPLE_KEY).orderBy("label", "tokens")
    return examples.withColumn("example_key", F.xxhash64(*_EXAMPLE_KEY, F.row_number().over(copies)))


def ftrl_admission_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model size after each of five FTRL passes that admit unknown tokens at the run's field rates.

    The model after the last pass is written to the job's output folder.
    """
    rates = run_configs.admission_rates_of_run(common.admission_rates(spark, data_dir), common.ADMISSION_RUN)
    sizes = []
    fitted = training.fit(
        _keyed(common.examples(spark, data_dir, None, None, *_EXAMPLE_KEY)), common.FTRL_BASELINE,
        admission=training.Admission(rates, seed=common.ADMISSION_RUN),
        on_pass=lambda i, model, history: sizes.append((i, model.count())))
    fitted.model.write.parquet(new_run_dir(spark, "ftrl-admission-fit") + "/model")
    return spark.createDataFrame(sizes, "iteration int, model_rows bigint")


def shuffle_join_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The FTRL fit over the whole log for a model too large to broadcast; equals ``ftrl_fit``."""
    return training.fit(_all_examples(spark, data_dir), common.FTRL_BASELINE, broadcast=False).model


def holdout_scores(model: DataFrame, holdout: DataFrame, keep=("label",)) -> DataFrame:
    return scoring.score_rows(holdout, model, list(keep))


def holdout_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """FTRL trained on the first three weeks; mean log loss on the final week."""
    fitted = training.fit(common.training_window(spark, data_dir), common.FTRL_BASELINE)
    ho = common.examples(spark, data_dir, common.HOLDOUT_START, common.LOG_END)
    loss = scoring.mean_log_loss(holdout_scores(fitted.model, ho))
    return loss.select(
        F.lit(fitted.rows).cast("bigint").alias("model_rows"),
        F.col("rows").alias("holdout_rows"),
        F.col("loss").alias("holdout_loss"),
    )


def positive_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss per pass of FTRL fits for positive-class weights 1, 2 and 4."""
    rules = [common.FTRL_BASELINE.with_settings(positive_weight=c, track_loss=True) for c in POSITIVE_WEIGHTS]
    fitted = training.fit_many(common.training_window(spark, data_dir), [Setting(rule) for rule in rules])
    return reduce(DataFrame.unionByName, (
        f.history.select(F.lit(c).alias("positive_weight"), "iteration", "loss") for c, f in zip(POSITIVE_WEIGHTS, fitted)))


def l1_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final model size and bias weight of FTRL fits for several L1 strengths."""
    fitted = training.fit_many(common.training_window(spark, data_dir), [Setting(common.FTRL_BASELINE.with_settings(l1=l1)) for l1 in L1_STRENGTHS])
    bias = F.max(F.when(F.col("feature") == tokens.BIAS, F.col("weight")))
    return reduce(DataFrame.unionByName, (
        f.model.agg(F.lit(l1).alias("l1"), F.count("*").alias("model_rows"), bias.alias("bias_weight")) for l1, f in zip(L1_STRENGTHS, fitted)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final model size of Adadelta fits for several truncation thresholds."""
    rules = [common.ADADELTA_BASELINE.with_settings(threshold=t) for t in ADADELTA_THRESHOLDS]
    fitted = training.fit_many(common.training_window(spark, data_dir), [Setting(rule) for rule in rules])
    return spark.createDataFrame([(t, f.rows) for t, f in zip(ADADELTA_THRESHOLDS, fitted)], "threshold double, model_rows bigint")


def cross_validated_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated FTRL log loss; folds by event id, so repeats share a fold.

    All folds are trained in the same passes and judged together, over the same blocks of examples.
    """
    ex = _all_examples(spark, data_dir, "event_id")
    fold = F.pmod(F.col("event_id"), F.lit(FOLDS))
    others, own = [fold != f for f in range(FOLDS)], [fold == f for f in range(FOLDS)]
    blocks = Blocks(ex, [*others, *own])
    try:
        fitted = training.fit_many(ex, [Setting(common.FTRL_BASELINE, rows) for rows in others], blocks=blocks)
        losses = scoring.losses_of_many(ex, [f.model for f in fitted], own, blocks=blocks)
    finally:
        blocks.release()
    return spark.createDataFrame([(f, *found) for f, found in enumerate(losses)], "fold int, rows bigint, loss double")


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click probability of each final-week impression from a model trained on three weeks."""
    fitted = training.fit(common.training_window(spark, data_dir), common.HOLDOUT_MODEL)
    ho = common.holdout(spark, data_dir, "event_id")
    return holdout_scores(fitted.model, ho, ("event_id", "label")).select(
        "event_id", "label", "probability"
    )


def packed_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion probability of final-week packed lines from a model trained on earlier lines."""
    lines = common.labeled_lines(spark, data_dir)
    train = packed_lines.training_lines(
        lines.where(F.col("exported_at") < times.ntz(common.HOLDOUT_START))
    )
    fitted = training.fit(train, common.HOLDOUT_MODEL)
    ho = packed_lines.encode_lines(
        lines.where(
            (F.col("exported_at") >= times.ntz(common.HOLDOUT_START))
            & logistic.is_binary_label("label")
        ),
        "line_id", "label",
    )
    return holdout_scores(fitted.model, ho, ("line_id", "label")).select(
        "line_id", "label", "probability"
    )


def _holdout_report(scored: DataFrame) -> DataFrame:
    """``holdout_loss`` and exact ``holdout_auc`` of scored holdout rows."""
    loss = scored.agg(F.avg(scoring.weighted_loss_expr()).alias("holdout_loss"))
    auc = evaluation.exact_auc(scored).select(F.col("auc").alias("holdout_auc"))
    return _side_by_side(loss, auc)


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join two one-row frames on a constant key."""
    return a.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), "_k").drop("_k")


def ftrl_vs_adadelta_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rules at their baseline settings: model size, final-week loss and AUC.

    Both models score the final week in one pass over blocks of examples, so no task holds a model.
    """
    rules = (common.FTRL_BASELINE, common.ADADELTA_BASELINE)
    both = training.fit_many(common.training_window(spark, data_dir), [Setting(rule) for rule in rules])
    blocks = Blocks(common.holdout(spark, data_dir))
    try:
        scored = written(blocks.scored(scoring.weights_of_many([f.model for f in both]), len(both)), "holdout-scores")
    finally:
        blocks.release()
    parts = []
    for s, (rule, fitted) in enumerate(zip(rules, both)):
        report = _holdout_report(scored.select("label", F.col(f"probability{s}").alias("probability")))
        parts.append(report.select(
            F.lit(rule.name).alias("rule"), F.lit(fitted.rows).cast("bigint").alias("model_rows"),
            "holdout_loss", "holdout_auc",
        ))
    return reduce(DataFrame.unionByName, parts)


def warm_start_vs_cold_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-week loss of a cold 5-pass fit and of one pass continuing the saved model."""
    ex = common.training_window(spark, data_dir)
    blocks = Blocks(ex)
    try:
        cold = training.fit(ex, common.FTRL_BASELINE, blocks=blocks)
        warm = training.fit(ex, common.FTRL_BASELINE, common.ftrl_line(spark, data_dir),
                            iterations=1, blocks=blocks)
    finally:
        blocks.release()
    # Both models travel as one table, whose size decides whether it is broadcast.
    losses = scoring.losses_of_many(common.holdout(spark, data_dir), [cold.model, warm.model])
    rows = [(name, fitted.rows, loss) for name, fitted, (_, loss) in zip(("cold", "warm"), (cold, warm), losses)]
    return spark.createDataFrame(rows, "start string, model_rows bigint, holdout_loss double")


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what the queries above return.  Training is
# unrolled: one materialized CTE per pass.

_FTRL, _ADA = common.FTRL_BASELINE, common.ADADELTA_BASELINE
_SAVED = f"{common.CURRENT_SQL}, {common.current_line_sql(common.FTRL_LINE, 'ftrl_start')}, " \
         f"{common.current_line_sql(common.ADADELTA_LINE, 'ada_start')}"

FTRL_UPDATES_SQL = f"""
WITH {common.EXAMPLES_SQL}, {_SAVED}
SELECT event_id, feature, weight, b AS n, c AS z
FROM ({common.proposals_sql(_FTRL, 'ftrl_start')})"""

ADADELTA_UPDATES_SQL = f"""
WITH {common.EXAMPLES_SQL}, {_SAVED}
SELECT event_id, feature, weight, b AS avg_sq_grad, c AS avg_sq_delta
FROM ({common.proposals_sql(_ADA, 'ada_start')})"""

AVERAGE_UPDATES_SQL = f"""
WITH {common.EXAMPLES_SQL}, {_SAVED}, {common.passes_sql(_FTRL, 'ftrl_start', 1)}
SELECT feature, CAST(occurrences AS BIGINT) AS occurrences, weight, b AS n, c AS z FROM pass1"""

FTRL_STEP_SQL = f"""
WITH {common.EXAMPLES_SQL}, {_SAVED}, {common.passes_sql(_FTRL, 'ftrl_start', 1)}
SELECT feature, weight, b AS n, c AS z FROM model1"""

ADADELTA_STEP_SQL = f"""
WITH {common.EXAMPLES_SQL}, {_SAVED}, {common.passes_sql(_ADA, 'ada_start', 1)}
SELECT feature, weight, b AS avg_sq_grad, c AS avg_sq_delta FROM model1"""

FTRL_FIT_SQL = f"""
WITH {common.EXAMPLES_SQL}, {common.EMPTY_MODEL_SQL}, {common.passes_sql(_FTRL, 'empty_model', 5)}
SELECT feature, weight, b AS n, c AS z FROM model5"""

ADADELTA_FIT_SQL = f"""
WITH {common.EXAMPLES_SQL}, {common.EMPTY_MODEL_SQL}, {common.passes_sql(_ADA, 'empty_model', 5)}
SELECT feature, weight, b AS avg_sq_grad, c AS avg_sq_delta FROM model5"""


def _history_sql(rule) -> str:
    rows = " UNION ALL ".join(
        f"SELECT {i} AS iteration, loss FROM pass{i} WHERE feature = 'bias'" for i in range(1, 6))
    return f"""
WITH {common.EXAMPLES_SQL}, {common.EMPTY_MODEL_SQL}, {common.passes_sql(rule, 'empty_model', 5)}
SELECT CAST(iteration AS INTEGER) AS iteration, loss FROM ({rows})"""


LOSS_HISTORY_SQL = _history_sql(_FTRL)
ADADELTA_LOSS_HISTORY_SQL = _history_sql(_ADA)

_TRAIN_WINDOW = common.window_examples_sql(common.LOG_START, common.HOLDOUT_START)

HOLDOUT_LOG_LOSS_SQL = f"""
WITH {_TRAIN_WINDOW}, {common.EMPTY_MODEL_SQL}, {common.passes_sql(_FTRL, 'empty_model', 5)},
ho AS (SELECT row_number() OVER () AS hid, label, {common.TOKENS_SQL} AS tokens
       FROM impression_log WHERE label IS NOT NULL AND NOT (CAST(label AS VARCHAR) ILIKE '%nan%')
       AND event_time >= TIMESTAMP '{common.HOLDOUT_START}' AND event_time < TIMESTAMP '{common.LOG_END}'),
hocc AS (SELECT hid, label, unnest(tokens) AS feature FROM ho),
hs AS (SELECT hid, any_value(label) AS label,
              1 / (1 + exp(-sum(coalesce(m.weight, 0)))) AS p
       FROM hocc LEFT JOIN model5 m USING (feature) GROUP BY hid)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM model5) AS model_rows,
       CAST(count(*) AS BIGINT) AS holdout_rows,
       avg(CASE WHEN label > 0 THEN -ln(greatest(p, 1e-20))
           ELSE -ln(greatest(1 - p, 1e-20)) END) AS holdout_loss
FROM hs"""
