"""Exact ranking metrics, and jobs that run again or receive their input in parts."""

import os

import pytest
from pyspark.sql import functions as F

from sqlcheck import compare, duckdb_rows

from catlogit.operators import evaluation, scoring as lookups
from catlogit.operators import training as trainer
from catlogit.plans import common, jobs, models, training
from catlogit.streaming import jobs as streams


def test_auc_is_exact_over_many_ranges(spark):
    rows = spark.range(400_000).select(
        (F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / (1 << 40)).alias("probability"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)) == 0).cast("double").alias("label"))
    held = rows.toPandas()
    order = held["probability"].rank().to_numpy()
    positive = held["label"].to_numpy() == 1
    wins = order[positive].sum() - positive.sum() * (positive.sum() + 1) / 2
    expected = wins / (positive.sum() * (~positive).sum())
    for _ in range(2):
        assert evaluation.exact_auc(rows).first()["auc"] == pytest.approx(expected, abs=1e-9)
    assert evaluation.binned_auc(rows).first()["auc"] == pytest.approx(expected, rel=1e-3)


def _log_in_parts(spark, folder, parts):
    """Add each part as one more file of an impression log."""
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{folder}/impression_log.parquet")
        yield


def test_stream_in_parts_trains_the_same_model(spark, small_dir, tmp_path):
    days = ("2026-05-04", "2026-05-07")
    log = common.impression_log(spark, small_dir).where(F.col("event_time") < "2026-05-08")
    late = F.col("event_time") < "2026-05-06"
    late_rows = late & (F.pmod("event_id", F.lit(50)) == 0)
    parts = [log.where(late & ~late_rows), log.where(~late), log.where(late_rows)]
    sizes = []
    for _ in _log_in_parts(spark, tmp_path / "parts", parts):
        got = streams.streaming_incremental_ftrl(spark, str(tmp_path / "parts"), str(tmp_path / "out"), *days)
        sizes.append(got.count())
    assert min(sizes) > 0
    again = streams.streaming_incremental_ftrl(spark, str(tmp_path / "parts"), str(tmp_path / "out"), *days)
    log.write.parquet(str(tmp_path / "whole" / "impression_log.parquet"))
    whole = streams.streaming_incremental_ftrl(spark, str(tmp_path / "whole"), str(tmp_path / "whole-out"), *days)
    compare(again.collect(), whole.collect(), float_key=False)


def test_late_rows_have_their_hour_written_again(spark, small_dir, tmp_path):
    for name in ("saved_models",):
        os.symlink(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    log = common.impression_log(spark, small_dir).where(F.col("event_time") < "2026-05-06")
    odd = F.pmod("event_id", F.lit(2)) == 1
    for _ in _log_in_parts(spark, tmp_path, [log.where(odd), log.where(~odd)]):
        result = streams.streaming_hourly_loss(spark, str(tmp_path), str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out" / "hours"))
    assert written.groupBy("window_start").count().where("count > 1").count() > 0
    usable = log.where(F.col("label").isNotNull() & ~F.isnan("label")).count()
    assert result.agg(F.sum("rows")).first()[0] == usable


def test_running_the_upsert_again_changes_no_score(spark, small_dir, tmp_path):
    first = sorted(jobs.request_scores_upsert(spark, small_dir, str(tmp_path)).collect())
    assert sorted(jobs.request_scores_upsert(spark, small_dir, str(tmp_path)).collect()) == first


def test_second_warm_start_continues_the_first(spark, small_dir, tmp_path):
    rule = common.FTRL_BASELINE.with_settings(iterations=1)
    before = {r[0] for r in common.saved_models(spark, small_dir).where(F.col("model_name") == common.FTRL_LINE).select("saved_at").distinct().collect()}
    first = jobs.warm_start(spark, small_dir, common.FTRL_LINE, rule, str(tmp_path)).cache()
    first.count()
    second = jobs.warm_start(spark, small_dir, common.FTRL_LINE, rule, str(tmp_path))
    store = spark.read.parquet(str(tmp_path / "saved_models")).where(F.col("model_name") == common.FTRL_LINE)
    assert store.select("saved_at").distinct().count() == len(before) + 2
    week = common.examples(spark, small_dir, common.HOLDOUT_START, common.LOG_END)
    compare(second.collect(), trainer.step(week, first, rule).collect(), float_key=False)


def test_admission_does_not_depend_on_partitions(spark, small_dir):
    kept = []
    for partitions in ("5", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        kept.append({r["feature"] for r in training.ftrl_admission_step(spark, small_dir).collect()})
    assert kept[0] == kept[1]
    everything = {r["feature"] for r in training.ftrl_step(spark, small_dir).collect()}
    assert 0 < len(kept[0]) < len(everything)


def test_copies_of_a_row_draw_on_their_own(spark):
    rows = spark.createDataFrame([(1, "2026-05-04", 1.0, ["1#a", "bias"])] * 5, "event_id long, ingest_time string, label double, tokens array<string>")
    assert training._keyed(rows).select("example_key").distinct().count() == 5


def test_admission_fit_reports_each_pass(spark, small_dir):
    sizes = [r["model_rows"] for r in training.ftrl_admission_fit(spark, small_dir).orderBy("iteration").collect()]
    assert len(sizes) == 5
    assert 0 < sizes[0] < training.ftrl_fit(spark, small_dir).count()


def test_shuffle_join_fit_equals_the_broadcast_fit(spark, small_dir):
    compare(training.shuffle_join_fit(spark, small_dir).collect(), duckdb_rows(small_dir, training.FTRL_FIT_SQL), float_key=False)


def test_frequent_tokens_stay_out_of_the_shuffle_join(spark, small_dir):
    data = trainer.prepare_training(common.examples(spark, small_dir), 8)
    bias = data.vocabulary.where("feature = 'bias'").first()
    assert bias["is_frequent"]
    assert data.frequent.count() <= 8 * 7
    model = spark.createDataFrame([(bias["fid"], 0.5, 1.0, 1.0)], "fid bigint, weight double, n double, z double")
    joined = lookups.attach_state(data.occ, model, ("n", "z"), False, "fid", data.frequent)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "NOT is_frequent" in plan
    assert joined.where("is_bias").agg(F.min("weight")).first()[0] == 0.5
    assert joined.count() == data.occ.count()
    data.unpersist()


def test_single_version_counts_as_added(spark, small_dir, tmp_path):
    saved = common.saved_models(spark, small_dir)
    newest = saved.where(F.col("model_name") == common.FTRL_LINE).agg(F.max("saved_at")).first()[0]
    saved.where((F.col("model_name") == common.FTRL_LINE) & (F.col("saved_at") == newest)).write.parquet(str(tmp_path / "saved_models.parquet"))
    changes = models.model_diff(spark, str(tmp_path))
    assert {r["change"] for r in changes.select("change").distinct().collect()} == {"added"}
