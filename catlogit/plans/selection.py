"""Choosing models: validation of settings, fields, versions and days, and models per item group.

Jobs write below ``output_dir``, or below a fresh run folder without one.
"""

from __future__ import annotations

import math
from itertools import combinations
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.functions import logistic, state_text, times, tokens
from catlogit.operators import evaluation, scoring, training
from catlogit.operators.blocks import Blocks
from catlogit.operators.passes import Setting
from catlogit.plans import common
from catlogit.plans.jobs import publish_fit
from catlogit.session import new_run_dir, read_written
from catlogit.sources import impressions, model_store, run_configs

#: Validation losses this close to the best one, relative to it, count as equal.
LOSS_TIE = 1e-6
#: Pairs of fields whose models are fitted together.
CROSSES_AT_ONCE = 5


FITTING_SPAN = (common.LOG_START, common.VALIDATION_START)
VALIDATION_SPAN = (common.VALIDATION_START, common.HOLDOUT_START)


def _positional(spark, data_dir, start: str, end: str, *more) -> DataFrame:
    """Trainable impressions whose tokens keep their field's place (NULL if missing), then ``more``, then ``bias``."""
    log = impressions.trainable(common.impression_log(spark, data_dir).where(impressions.in_window("event_time", start, end)))
    places = [*tokens.place_tokens(*tokens.IMPRESSION_FIELDS), *more, F.lit(tokens.BIAS)]
    return log.select("label", F.array(*places).alias("tokens", metadata={"places": len(places)}))


def _validation_losses(examples: DataFrame, fitted: list, without=None) -> list[Optional[float]]:
    """Mean loss of each fitted model, some models at once; what needs several turns prepares the examples only once."""
    losses, blocks = [], Blocks(examples) if len(fitted) > training.SETTINGS_AT_ONCE else None
    for k in range(0, len(fitted), training.SETTINGS_AT_ONCE):
        part = slice(k, k + training.SETTINGS_AT_ONCE)
        losses += [loss for _, loss in scoring.losses_of_many(examples, [f.model for f in fitted[part]], without=without and without[part], blocks=blocks)]
    if blocks is not None:
        blocks.release()
    return losses


def _best(losses: dict):
    """The key with the lowest loss, of equals the smallest; None without a loss."""
    known = {key: loss for key, loss in losses.items() if loss is not None and not math.isnan(loss)}
    return min((key for key, loss in known.items() if loss <= min(known.values()) * (1 + LOSS_TIE)), default=None)


def model_selection_job(spark: SparkSession, data_dir: str, output_dir: Optional[str] = None) -> DataFrame:
    """Validation loss of every valid run's settings; the best run is refitted and published.

    Runs are fitted on the log before the validation week and compared on that week by
    their unweighted loss.  The chosen one, of equals that with the smallest id, is fitted
    again on both spans together.  The final week is never read.
    """
    out = output_dir or new_run_dir(spark, "model-selection")
    configs = common.run_configs(spark, data_dir)
    valid = run_configs.validate_run_configs(configs).where("valid").select("run_id")
    rules = {r["run_id"]: run_configs.rule_of_row(r) for r in configs.join(valid, "run_id", "left_semi").orderBy("run_id").collect()}
    examples, validation = (common.examples(spark, data_dir, *span) for span in (FITTING_SPAN, VALIDATION_SPAN))
    untracked = [Setting(rule.with_settings(track_loss=False)) for rule in rules.values()]
    fitted = training.fit_many(examples, untracked) if untracked else []
    losses = dict(zip(rules, _validation_losses(validation, fitted)))
    chosen = _best(losses)
    if chosen is not None:
        publish_fit(training.fit(common.training_window(spark, data_dir), rules[chosen]), rules[chosen], out)
    rows = [(run, rules[run].name, loss, run == chosen) for run, loss in losses.items()]
    return spark.createDataFrame(rows, "run_id bigint, rule string, validation_loss double, chosen boolean")


def field_ablation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and validation loss of the FTRL model with all fields and without each of them.

    All fits share their passes; each passes over the places of its field.
    """
    without = [(), *((k,) for k in range(len(tokens.IMPRESSION_FIELDS)))]
    examples, validation = (_positional(spark, data_dir, *span) for span in (FITTING_SPAN, VALIDATION_SPAN))
    fitted = training.fit_many(examples, [Setting(common.FTRL_BASELINE, without=places) for places in without])
    losses = _validation_losses(validation, fitted, without)
    rows = [(name, f.rows, loss) for name, f, loss in zip(("none", *tokens.IMPRESSION_FIELDS), fitted, losses)]
    return spark.createDataFrame(rows, "left_out string, model_rows bigint, validation_loss double")


def _cross_token(a: str, b: str):
    """One token for the values of two fields together; NULL if either is missing."""
    first, second = tokens.field_text(a), tokens.field_text(b)
    # The first value's length tells where the second one starts, whatever they hold.
    text = F.concat(F.lit(f"{a}+{b}#"), F.length(first).cast("string"), F.lit("#"), first, second)
    return F.when(tokens.is_present(a) & tokens.is_present(b), text)


def field_cross_job(spark: SparkSession, data_dir: str, output_dir: Optional[str] = None) -> DataFrame:
    """Size and validation loss of the FTRL model with one more token for each pair of fields, and without one.

    The pair that improves the model most is fitted again up to the holdout week and its
    model written.  Some pairs share their passes; each passes over the tokens of the others.
    """
    out = output_dir or new_run_dir(spark, "field-cross")
    pairs = {"+".join(pair): _cross_token(*pair) for pair in combinations(tokens.IMPRESSION_FIELDS, 2)}
    fields, found = len(tokens.IMPRESSION_FIELDS), {}
    for k in range(0, len(pairs), CROSSES_AT_ONCE):
        names = list(pairs)[k : k + CROSSES_AT_ONCE]
        crosses = range(fields, fields + len(names))
        without = {name: tuple(p for p in crosses if p != own) for own, name in zip(crosses, names)}
        if not found:
            without["none"] = tuple(crosses)
        examples, validation = (_positional(spark, data_dir, *span, *(pairs[name] for name in names)) for span in (FITTING_SPAN, VALIDATION_SPAN))
        fitted = training.fit_many(examples, [Setting(common.FTRL_BASELINE, without=places) for places in without.values()])
        losses = _validation_losses(validation, fitted, list(without.values()))
        found |= {name: (f.rows, loss) for name, f, loss in zip(without, fitted, losses)}
    chosen = _best({name: loss for name, (_, loss) in found.items()})
    if chosen is not None:
        examples = _positional(spark, data_dir, common.LOG_START, common.HOLDOUT_START, *([pairs[chosen]] if chosen in pairs else []))
        publish_fit(training.fit_many(examples, [Setting(common.FTRL_BASELINE)])[0], common.FTRL_BASELINE, out)
    return spark.createDataFrame([(name, *row, name == chosen) for name, row in found.items()],
                                 "pair string, model_rows bigint, validation_loss double, chosen boolean")


def group_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An FTRL model of its own for every item group, all fitted in the same passes.

    Tokens carry their example's group, so groups share no weights.  A group of any size is
    spread over all partitions like any other examples.  Rows without a group form one.
    """
    group = F.coalesce("item_group", F.lit(""))
    # The group's length in front tells where its text ends, whatever it holds.
    prefix = F.concat(F.length(group).cast("string"), F.lit(" "), group)
    # Tokens keep their field's place, NULL if missing: Spark compiles that, but not a function over lists.
    places = [F.concat(prefix, token) for token in (*tokens.place_tokens(*tokens.IMPRESSION_FIELDS), F.lit(tokens.BIAS))]
    grouped = impressions.trainable(common.impression_log(spark, data_dir)).select(
        "label", F.array(*places).alias("tokens", metadata={"places": len(places)}))
    model = training.fit_many(grouped, [Setting(common.FTRL_BASELINE)])[0].model
    digits = F.substring_index("feature", " ", 1)
    start, size = F.length(digits) + 2, digits.cast("int")
    return model.select(F.when(size > 0, F.substring("feature", start, size)).alias("item_group"),
                        F.substring("feature", start + size, F.length("feature")).alias("feature"), "weight", "n", "z")


def progressive_validation_job(spark: SparkSession, data_dir: str, output_dir: Optional[str] = None) -> DataFrame:
    """Rows, loss and AUC of each day's examples under the model of the days before.

    A day is scored first and trained on afterwards.  Its predictions and the model after
    it are written to ``predictions/day=...`` and ``models/day=...``.
    """
    out = output_dir or new_run_dir(spark, "progressive-validation")
    rule = common.FTRL_BASELINE.with_settings(iterations=1)
    log = impressions.trainable(common.impression_log(spark, data_dir))
    # Split by day once, instead of reading the whole log for each day.
    impressions.encoded(log, "label", times.day_of("event_time").alias("day")).write.partitionBy("day").parquet(f"{out}/examples")
    by_day = read_written(spark, f"{out}/examples", "label double, tokens array<string>, day date")
    days = [r[0] for r in by_day.select("day").distinct().orderBy("day").collect()]
    model, rows = training.empty_model(spark, rule), []
    for day in days:
        examples = by_day.where(F.col("day") == F.lit(day)).select("label", F.col("tokens").alias("tokens", metadata={"places": len(tokens.IMPRESSION_FIELDS) + 1}))
        blocks = None if training.small_for_step(model) else Blocks(examples)
        scored = scoring.score_rows(examples, model, ["label"], broadcast=True) if blocks is None else blocks.scored(model.select("feature", F.array("weight").alias("state")))
        path = f"{out}/predictions/day={day}"
        scored.where(F.col("label").isin(0.0, 1.0)).select("label", "probability").write.parquet(path)
        predictions = spark.read.parquet(path)
        loss = scoring.mean_log_loss(predictions).first()
        auc = evaluation.exact_auc(predictions.withColumn("probability", F.round("probability", 9))).first()["auc"]
        rows.append((day, loss["rows"], loss["loss"], auc))
        after = training.step(examples, model, rule) if blocks is None else training.fit(examples, rule, model, iterations=1, blocks=blocks).model
        after.write.parquet(f"{out}/models/day={day}")
        model = spark.read.parquet(f"{out}/models/day={day}")
        if blocks is not None:
            blocks.release()
    return spark.createDataFrame(rows, "day date, rows bigint, loss double, auc double")


def early_stopping_job(spark: SparkSession, data_dir: str, output_dir: Optional[str] = None, patience: int = 2, most_passes: int = 20) -> DataFrame:
    """Size and validation loss of the Adadelta model after each pass; the best pass's model is written.

    Training ends once ``patience`` passes in a row have not improved on the validation week.
    """
    out = output_dir or new_run_dir(spark, "early-stopping")
    validation = Blocks(common.examples(spark, data_dir, *VALIDATION_SPAN))
    passes, best = [], {}

    def judge(i: int, model: DataFrame, _history: DataFrame) -> bool:
        (_, loss), = validation.losses(model.select("feature", F.array("weight").alias("state")), [(None, ())])
        passes.append((i, model.count(), loss))
        if not best or loss is not None and loss < best["loss"] * (1 - LOSS_TIE):
            best.update(iteration=i, loss=loss, model=model)
        return i - best["iteration"] >= patience

    training.fit(common.examples(spark, data_dir, *FITTING_SPAN), common.ADADELTA_BASELINE, iterations=most_passes, on_pass=judge)
    validation.release()
    best["model"].write.parquet(f"{out}/model")
    return spark.createDataFrame([(*row, row[0] == best["iteration"]) for row in passes],
                                 "iteration int, model_rows bigint, validation_loss double, best boolean")


def release_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss of every released model version while it was live, and of the version it replaced over the same rows."""
    saved = common.saved_models(spark, data_dir)
    versions = [tuple(r) for r in saved.select("model_name", "saved_at").distinct().orderBy("model_name", "saved_at").collect()]
    parsed = model_store.parse_saved_models(saved)[0].where(~F.isnan("weight"))
    judged = []  # version, the version whose weights are used, and the rows in its live time
    for k, (name, at) in enumerate(versions):
        until = versions[k + 1][1] if versions[k + 1 : k + 2] and versions[k + 1][0] == name else None
        live = impressions.in_window("event_time", at, until)
        judged.append((k, k, live))
        if k and versions[k - 1][0] == name:
            judged.append((k, k - 1, live))
    models = [parsed.where((F.col("model_name") == name) & (F.col("saved_at") == times.ntz(at))) for name, at in versions]
    log = common.impression_log(spark, data_dir).where(logistic.is_binary_label("label"))
    examples, found = impressions.encoded(log, "label", "event_time"), {}
    for first in range(0, len(judged), training.SETTINGS_AT_ONCE):
        part = judged[first : first + training.SETTINGS_AT_ONCE]
        losses = scoring.losses_of_many(examples, [models[used] for _, used, _ in part], [live for _, _, live in part])
        found |= {(k, used): loss for (k, used, _), loss in zip(part, losses)}
    return spark.createDataFrame([(*version, *found[k, k], found.get((k, k - 1), (0, None))[1]) for k, version in enumerate(versions)],
                                 "model_name string, saved_at timestamp_ntz, rows bigint, live_loss double, replaced_loss double")


def champion_model_job(spark: SparkSession, data_dir: str, output_dir: Optional[str] = None) -> DataFrame:
    """Loss of every saved model version on the final week; the best one's export is written.

    Of equal versions the latest wins, then the smallest name.  All versions are scored in
    one pass: a token's row holds its weight in each of them.
    """
    out = output_dir or new_run_dir(spark, "champion-model")
    saved = common.saved_models(spark, data_dir)
    versions = [tuple(r) for r in saved.select("model_name", "saved_at").distinct().orderBy("model_name", "saved_at").collect()]
    schema = "model_name string, saved_at timestamp_ntz, loss double, champion boolean"
    if not versions:
        return spark.createDataFrame([], schema)
    parsed, _ = model_store.parse_saved_models(saved)
    usable = parsed.where(~F.isnan("weight"))
    names = [f"w{i}" for i in range(len(versions))]
    weights = usable.groupBy("feature").agg(*(
        F.sum(F.when((F.col("model_name") == name) & (F.col("saved_at") == times.ntz(at)), F.col("weight"))).alias(w)
        for w, (name, at) in zip(names, versions)))
    # The bound is checked on all versions' rows together.
    weights = F.broadcast(weights) if scoring.should_broadcast(usable) else weights.hint("merge")
    rows = common.holdout(spark, data_dir).select(F.monotonically_increasing_id().alias("row"), "label", "tokens")
    margins = (rows.select("row", "label", F.explode("tokens").alias("feature")).join(weights, "feature", "left")
               .groupBy("row", "label").agg(*(F.coalesce(F.sum(w), F.lit(0.0)).alias(w) for w in names)))
    losses = margins.agg(*(F.avg(logistic.row_log_loss(F.col("label"), logistic.sigmoid(w))).alias(w) for w in names)).first()
    ranked = sorted(zip(versions, losses), key=lambda v: v[0][0])
    ranked.sort(key=lambda v: v[0][1], reverse=True)
    best = min(ranked, key=lambda v: math.inf if v[1] is None else v[1])[0]
    model_store.version_rows(saved, dict([best])).select(
        "feature", state_text.format_state("weight", "b", "c").alias("state")).write.parquet(f"{out}/export")
    return spark.createDataFrame([(*version, loss, version == best) for version, loss in zip(versions, losses)], schema)


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what the jobs above return.

_VALIDATION_LOSS = "avg(CASE WHEN label > 0 THEN -ln(greatest(p, 1e-20)) ELSE -ln(greatest(1 - p, 1e-20)) END)"


def _ablation_sql(position: int, name: str) -> str:
    fitting = common.window_examples_sql(common.LOG_START, common.VALIDATION_START)
    validation = common.window_examples_sql(common.VALIDATION_START, common.HOLDOUT_START)
    validation = validation.replace("ex AS", "vex AS").replace("occ AS", "vocc AS").replace("FROM ex", "FROM vex")
    return f"""SELECT * FROM (
WITH {fitting}, {validation}, kept AS (SELECT * FROM occ WHERE feature NOT LIKE '{position}#%'),
{common.EMPTY_MODEL_SQL}, {common.passes_sql(common.FTRL_BASELINE, 'empty_model', 5, 'kept')},
scored AS (SELECT rid, any_value(label) AS label, 1 / (1 + exp(-sum(coalesce(weight, 0)))) AS p
           FROM vocc LEFT JOIN model5 USING (feature) WHERE feature NOT LIKE '{position}#%' GROUP BY rid)
SELECT '{name}' AS left_out, (SELECT count(*) FROM model5) AS model_rows, {_VALIDATION_LOSS} AS validation_loss FROM scored)"""


FIELD_ABLATION_JOB_SQL = " UNION ALL ".join(_ablation_sql(k, name) for k, name in enumerate(("none", *tokens.IMPRESSION_FIELDS)))

GROUP_MODELS_JOB_SQL = f"""
WITH {common.EXAMPLES_SQL},
grouped AS (SELECT rid, event_id, label, coalesce(item_group, '') || chr(1) || unnest(tokens) AS feature FROM ex),
{common.EMPTY_MODEL_SQL}, {common.passes_sql(common.FTRL_BASELINE, 'empty_model', 5, 'grouped')}
SELECT nullif(split_part(feature, chr(1), 1), '') AS item_group, split_part(feature, chr(1), 2) AS feature, weight, b AS n, c AS z
FROM model5"""

CHAMPION_MODEL_JOB_SQL = f"""
WITH {common.window_examples_sql(common.HOLDOUT_START, common.LOG_END)}, {common.PARSED_SQL},
versions AS (SELECT DISTINCT model_name, saved_at FROM saved_models),
usable AS (SELECT * FROM parsed WHERE NOT (CAST(weight AS VARCHAR) ILIKE '%nan%')),
scored AS (SELECT v.model_name, v.saved_at, rid, any_value(label) AS label, 1 / (1 + exp(-sum(coalesce(weight, 0)))) AS p
           FROM occ CROSS JOIN versions v LEFT JOIN usable u
             ON u.model_name = v.model_name AND u.saved_at = v.saved_at AND u.feature = occ.feature
           WHERE label IN (0.0, 1.0) GROUP BY ALL),
losses AS (SELECT model_name, saved_at, {_VALIDATION_LOSS} AS loss FROM scored GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY loss, saved_at DESC, model_name) = 1 AS champion FROM losses"""

RELEASE_REPLAY_JOB_SQL = f"""
WITH {common.window_examples_sql()}, {common.PARSED_SQL},
versions AS (SELECT *, lead(saved_at) OVER w AS until, lag(saved_at) OVER w AS before
             FROM (SELECT DISTINCT model_name, saved_at FROM saved_models) WINDOW w AS (PARTITION BY model_name ORDER BY saved_at)),
usable AS (SELECT * FROM parsed WHERE NOT (CAST(weight AS VARCHAR) ILIKE '%nan%')),
scored AS (SELECT v.model_name, v.saved_at, v.before, ex.rid, any_value(ex.label) AS label,
                  1 / (1 + exp(-sum(coalesce(a.weight, 0)))) AS p, 1 / (1 + exp(-sum(coalesce(b.weight, 0)))) AS q
           FROM ex JOIN occ USING (rid) JOIN versions v ON ex.event_time >= v.saved_at AND (v.until IS NULL OR ex.event_time < v.until)
           LEFT JOIN usable a ON a.model_name = v.model_name AND a.saved_at = v.saved_at AND a.feature = occ.feature
           LEFT JOIN usable b ON b.model_name = v.model_name AND b.saved_at = v.before AND b.feature = occ.feature
           WHERE ex.label IN (0.0, 1.0) GROUP BY ALL)
SELECT v.model_name, v.saved_at, count(rid) AS rows, {_VALIDATION_LOSS} AS live_loss,
       CASE WHEN any_value(v.before) IS NOT NULL THEN {_VALIDATION_LOSS.replace('p,', 'q,').replace('- p', '- q')} END AS replaced_loss
FROM versions v LEFT JOIN scored s ON s.model_name = v.model_name AND s.saved_at = v.saved_at GROUP BY ALL"""
