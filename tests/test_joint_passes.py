"""Fits that share passes, and lookups within the row, against separate fits and the plans they run as."""

import math

import pytest
from pyspark.sql import functions as F

from catlogit.functions.rules import Adadelta, Ftrl
from catlogit.operators import scoring, training
from catlogit.operators.blocks import Blocks
from catlogit.operators.passes import Setting
from catlogit.plans import common, jobs, selection
from catlogit.plans import training as plans
from catlogit.sources import run_configs
from catlogit.streaming import jobs as streams


def _model(frame):
    return {r[0]: r[1:] for r in frame.collect()}


def _same(a, b):
    a, b = _model(a), _model(b)
    assert a.keys() == b.keys() and a
    assert all(a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-12) for k in a)


@pytest.mark.parametrize("broadcast_rows", ["2000000", "10"])
def test_shared_passes_equal_separate_fits(spark, small_dir, broadcast_rows):
    ex = common.examples(spark, small_dir, None, None, "event_id").where("event_id % 3 = 0")
    settings = [Setting(Ftrl(l2=2.0, threshold=1e-9, iterations=2, track_loss=True)), Setting(Adadelta(l1=0.01, l2=0.01, threshold=0.1, iterations=3, track_loss=True)),
                Setting(Ftrl(l1=0.3, positive_weight=2.0, threshold=1e-9, iterations=3), F.col("event_id") % 2 == 0)]
    spark.conf.set(scoring.BROADCAST_ROWS_CONF, broadcast_rows)
    try:
        fitted = training.fit_many(ex, settings)
    finally:
        spark.conf.unset(scoring.BROADCAST_ROWS_CONF)
    for setting, found in zip(settings, fitted):
        alone = training.fit(ex if setting.rows is None else ex.where(setting.rows), setting.rule)
        _same(found.model, alone.model)
        assert [tuple(r) for r in found.history.orderBy("iteration").collect()] == [
            (r.iteration, pytest.approx(r.loss, rel=1e-9)) for r in alone.history.orderBy("iteration").collect()]


def test_fits_of_large_models_share_their_passes(spark, small_dir, monkeypatch):
    ex = common.examples(spark, small_dir, None, None)
    settings = [Setting(Ftrl(l2=l2, threshold=1e-9, iterations=2)) for l2 in (1.0, 2.0)]
    alone = [training.fit(ex, setting.rule, broadcast=True).model for setting in settings]
    monkeypatch.setattr(training, "fit", None)  # would be a fit for each setting
    spark.conf.set(scoring.BROADCAST_ROWS_CONF, "10")
    try:
        fitted = training.fit_many(ex, settings)
        losses = scoring.losses_of_many(ex, [f.model for f in fitted])
    finally:
        spark.conf.unset(scoring.BROADCAST_ROWS_CONF)
    for one, found, loss in zip(alone, fitted, losses):
        _same(found.model, one)
        assert loss == tuple(pytest.approx(v, rel=1e-9) for v in scoring.mean_log_loss(scoring.score_rows(ex, one, ["label"])).first())


def test_losses_of_many_models(spark, small_dir):
    ex = common.examples(spark, small_dir, None, None, "event_id")
    models = [common.ftrl_line(spark, small_dir), common.adadelta_line(spark, small_dir)]
    even = F.col("event_id") % 2 == 0
    found = scoring.losses_of_many(ex, models, [even, ~even])
    for model, rows, condition in zip(models, found, (even, ~even)):
        one = scoring.mean_log_loss(scoring.score_rows(ex.where(condition), model, ["label"], broadcast=False)).first()
        assert rows == (one["rows"], pytest.approx(one["loss"], rel=1e-9))


def _plan(frame):
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_scoring_does_not_move_the_log(spark, small_dir):
    plan = _plan(scoring.score_rows(common.examples(spark, small_dir), common.ftrl_line(spark, small_dir).checkpoint(), ["label"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan and "Generate" not in plan


def test_a_single_pass_only_moves_averages_per_token(spark, small_dir):
    plan = _plan(training.step(common.examples(spark, small_dir), common.ftrl_line(spark, small_dir).checkpoint(), common.FTRL_BASELINE))
    assert plan.count("Exchange hashpartitioning(feature") == 1
    assert plan.count("Exchange hashpartitioning") == 1 and "RoundRobin" not in plan and "Window" not in plan


def test_large_models_are_not_broadcast_for_each_day(spark, small_dir, monkeypatch):
    ex = common.examples(spark, small_dir, "2026-05-04", "2026-05-11")
    model = common.ftrl_line(spark, small_dir)
    small = training.step(ex, model, common.FTRL_BASELINE)
    monkeypatch.setattr(training, "STEP_BROADCAST_ROWS", 10)
    monkeypatch.setattr(training, "single_pass", None)
    _same(training.step(ex, model, common.FTRL_BASELINE), small)


def test_blocks_score_like_lookups_in_the_row(spark, small_dir):
    ex, model = common.examples(spark, small_dir, "2026-05-04", "2026-05-06"), common.ftrl_line(spark, small_dir)
    found = Blocks(ex).scored(model.select("feature", F.array("weight").alias("state")))
    one = scoring.score_rows(ex, model, ["label"]).select("label", "probability")
    for a, b in zip(sorted(map(tuple, found.collect())), sorted(map(tuple, one.collect())), strict=True):
        assert a == pytest.approx(b, rel=1e-9)


def test_every_valid_run_has_a_full_history(spark, small_dir, tmp_path):
    runs = "run_id IN (90210031, 90210034, 90210040, 90210043)"  # the third trains two passes, the last is invalid
    common.run_configs(spark, small_dir).where(runs).write.parquet(str(tmp_path / "run_configs.parquet"))
    (tmp_path / "impression_log.parquet").symlink_to(f"{small_dir}/impression_log.parquet")
    rows = jobs.config_sweep_job(spark, str(tmp_path), str(tmp_path / "sweep")).collect()
    assert [r.valid for r in rows] == [True, True, True, False]
    for r in rows[:3]:
        run = run_configs.load_run(common.run_configs(spark, small_dir), r.run_id)
        history = spark.read.parquet(f"{r.output}/loss_history").orderBy("iteration").collect()
        assert [h.iteration for h in history] == list(range(1, run.rule.iterations + 1))
        assert r.last_pass_loss == history[-1].loss is not None
        assert spark.read.parquet(f"{r.output}/export").count() == r.model_rows
    _same(spark.read.parquet(f"{rows[0].output}/model"), jobs.ftrl_train_job(spark, small_dir))


def test_folds_are_judged_by_models_of_the_others(spark, small_dir):
    found = {r.fold: r for r in plans.cross_validated_loss(spark, small_dir).collect()}
    ex = common.examples(spark, small_dir, None, None, "event_id").withColumn("fold", F.pmod("event_id", F.lit(5)))
    model = training.fit(ex.where("fold != 2"), common.FTRL_BASELINE).model
    one = scoring.mean_log_loss(scoring.score_rows(ex.where("fold = 2"), model, ["label"])).first()
    assert (found[2].rows, found[2].loss) == (one["rows"], pytest.approx(one["loss"], rel=1e-9)) and len(found) == 5


@pytest.fixture
def prepared(monkeypatch):
    """Grows by one whenever examples are grouped into blocks."""
    made, make = [], Blocks.__init__
    monkeypatch.setattr(Blocks, "__init__", lambda self, *args, **more: made.append(1) or make(self, *args, **more))
    return made


def _made_up_log(spark, folder, time="TIMESTAMP_NTZ '2026-05-04 10:00:00'"):
    """Impressions made up for these tests."""
    spark.range(60).selectExpr("id AS event_id", f"{time} AS event_time", "'i' || id % 7 AS item", "'g' || id % 2 AS item_group",
                               "'b' AS brand", "0 AS flag_a", "1 AS flag_b", "CAST(NULL AS INT) AS flag_c", "CAST(id % 3 = 0 AS DOUBLE) AS label",
                               ).write.parquet(str(folder / "impression_log.parquet"))


def test_folds_are_fitted_and_judged_over_the_same_blocks(spark, tmp_path, prepared):
    _made_up_log(spark, tmp_path)
    spark.conf.set(scoring.BROADCAST_ROWS_CONF, "10")  # models of a large log
    try:
        rows = plans.cross_validated_loss(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset(scoring.BROADCAST_ROWS_CONF)
    assert [r.rows for r in rows] == [12] * 5 and all(0 < r.loss < 1 for r in rows) and len(prepared) == 1


#: Times on the first, second and fourth day of the log; the third has none.
SOME_DAYS = "CAST(date_add(DATE '2026-05-04', element_at(array(0, 1, 3), CAST(id % 3 AS INT) + 1)) AS TIMESTAMP_NTZ)"


def _day_by_day(spark, folder, days):
    model = training.empty_model(spark, common.FTRL_BASELINE)
    for day in range(4, 4 + days):
        model = training.step(common.examples(spark, str(folder), f"2026-05-{day:02}", f"2026-05-{day + 1:02}"), model, common.FTRL_BASELINE).checkpoint()
    return model


def test_daily_training_groups_the_log_once_and_broadcasts_no_model(spark, tmp_path, prepared, monkeypatch):
    _made_up_log(spark, tmp_path, SOME_DAYS)
    monkeypatch.setattr(common, "LOG_END", "2026-05-08 00:00:00")
    alone = _day_by_day(spark, tmp_path, 4)
    monkeypatch.setattr(training, "single_pass", None)  # would broadcast each day's model
    prepared.clear()
    _same(jobs.daily_incremental_ftrl_job(spark, str(tmp_path), str(tmp_path / "out")), alone)
    assert len(prepared) == 1 and spark.read.parquet(str(tmp_path / "out/models/day=2026-05-06")).isEmpty()


def test_streamed_days_are_grouped_once_and_broadcast_no_model(spark, tmp_path, prepared, monkeypatch):
    _made_up_log(spark, tmp_path, SOME_DAYS)
    alone = _day_by_day(spark, tmp_path, 4)
    monkeypatch.setattr(training, "single_pass", None)
    prepared.clear()
    _same(streams.streaming_incremental_ftrl(spark, str(tmp_path), str(tmp_path / "out"), last_day="2026-05-07"), alone)
    assert len(prepared) == 1


def test_tokens_of_group_models_are_compiled(spark, tmp_path, monkeypatch):
    _made_up_log(spark, tmp_path)
    plans_seen, make = [], Blocks.__init__
    monkeypatch.setattr(Blocks, "__init__", lambda self, encoded, *args, **more: plans_seen.append(
        encoded._jdf.queryExecution().optimizedPlan().toString()) or make(self, encoded, *args, **more))
    assert {r.item_group for r in selection.group_models_job(spark, str(tmp_path)).collect()} == {"g0", "g1"}
    assert len(plans_seen) == 1 and "lambda" not in plans_seen[0]


def test_rules_are_judged_together(spark, small_dir, monkeypatch):
    monkeypatch.setattr(scoring, "score_rows", None)  # would send each model to every task
    assert {r.rule for r in plans.ftrl_vs_adadelta_holdout(spark, small_dir).collect()} == {"ftrl", "adadelta"}


def test_many_models_are_judged_over_the_same_blocks(spark, prepared):
    ex = spark.createDataFrame([(1.0, ["1#a", "bias"]), (0.0, ["1#b", "bias"])], "label double, tokens array<string>")
    models = [training.FitResult(spark.createDataFrame([("1#a", float(k)), ("bias", 0.5)], "feature string, weight double"), None) for k in range(9)]
    spark.conf.set(scoring.BROADCAST_ROWS_CONF, "10")
    try:
        losses = selection._validation_losses(ex, models)
    finally:
        spark.conf.unset(scoring.BROADCAST_ROWS_CONF)
    assert losses == pytest.approx([(math.log1p(math.exp(-k - 0.5)) + math.log1p(math.exp(0.5))) / 2 for k in range(9)])
    assert len(prepared) == 1


def test_warm_and_cold_models_are_judged_together(spark, small_dir, monkeypatch):
    monkeypatch.setattr(scoring, "score_rows", None)  # would send each model on its own
    assert [r.start for r in plans.warm_start_vs_cold_holdout(spark, small_dir).collect()] == ["cold", "warm"]


def test_sweeps_equal_separate_fits(spark, small_dir):
    window = common.training_window(spark, small_dir)
    fit = lambda rule, **changes: training.fit(window, rule.with_settings(**changes))
    strong = next(r for r in plans.l1_sweep(spark, small_dir).collect() if r.l1 == 0.1)
    alone = fit(common.FTRL_BASELINE, l1=0.1)
    assert (strong.model_rows, strong.bias_weight) == (alone.rows, pytest.approx(_model(alone.model)["bias"][0], rel=1e-9))
    sizes = {r.threshold: r.model_rows for r in plans.threshold_sweep(spark, small_dir).collect()}
    assert len(sizes) == 4 and sizes[0.05] == fit(common.ADADELTA_BASELINE, threshold=0.05).rows
    losses = {(r.positive_weight, r.iteration): r.loss for r in plans.positive_weight_sweep(spark, small_dir).collect()}
    history = fit(common.FTRL_BASELINE, positive_weight=2.0, track_loss=True).history.collect()
    assert len(losses) == 15 and all(losses[2.0, r.iteration] == pytest.approx(r.loss, rel=1e-9) for r in history)


def test_holdout_comparisons(spark, small_dir):
    fitted = training.fit(common.training_window(spark, small_dir), common.FTRL_BASELINE)
    loss = scoring.mean_log_loss(scoring.score_rows(common.holdout(spark, small_dir), fitted.model, ["label"])).first()["loss"]
    for row in (next(r for r in plans.ftrl_vs_adadelta_holdout(spark, small_dir).collect() if r.rule == "ftrl"),
                next(r for r in plans.warm_start_vs_cold_holdout(spark, small_dir).collect() if r.start == "cold")):
        assert (row.model_rows, row.holdout_loss) == (fitted.rows, pytest.approx(loss, rel=1e-9))


def test_blocks_of_long_token_lists(spark):
    """Places beyond those that are worked on one by one count as well, and can be left out."""
    rows = [(float(k % 3 == 0), [f"{p}#{k % (p + 2)}" for p in range(36 + k % 4)] + ["bias"]) for k in range(40)]
    ex = spark.createDataFrame(rows, "label double, tokens array<string>")
    rule = Ftrl(threshold=1e-9, iterations=2)
    whole, part = training.fit_many(ex, [Setting(rule), Setting(rule, without=(1, 34))])
    _same(whole.model, training.fit(ex, rule, broadcast=True).model)
    _same(part.model, training.fit(ex.withColumn("tokens", F.filter("tokens", lambda t, p: ~p.isin(1, 34))), rule, broadcast=True).model)


def test_only_tracked_losses_are_shuffled(spark):
    ex = spark.createDataFrame([(1.0, ["1#a", "bias"]), (0.0, ["1#b", "bias"])], "label double, tokens array<string>")
    blocks = Blocks(ex)
    plan = blocks.run([(Ftrl(), None, (), False), (Ftrl(), None, (), True)], None)._jdf.queryExecution().analyzed().toString()
    blocks.release()
    assert "l1#" in plan and "l0#" not in plan
