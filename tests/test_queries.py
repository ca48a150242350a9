"""Queries without a single SQL statement: approximations against brute force, holdout
quality, round trips, restarts and the equivalence of batch and streaming jobs."""

import math
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from catlogit.functions import state_text
from catlogit.operators import evaluation
from catlogit.plans import common, inputs, jobs, models, scoring, training
from catlogit.sources import model_store
from catlogit.streaming import jobs as streams

from sqlcheck import duckdb_rows


def brute_auc(pairs):
    """AUC from (score, label) pairs by counting pairs directly."""
    pos = [s for s, y in pairs if y == 1.0]
    neg = [s for s, y in pairs if y == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_with_ties(spark):
    # Made-up scores with ties across and within classes.
    pairs = [(0.1, 0.0), (0.4, 1.0), (0.4, 0.0), (0.35, 1.0), (0.8, 1.0), (0.8, 1.0),
             (0.2, 0.0), (0.9, 0.0), (0.5, 1.0), (0.5, 0.0), (0.1, 1.0), (0.7, 0.0)]
    df = spark.createDataFrame(pairs, "probability double, label double")
    row = evaluation.exact_auc(df).first()
    assert row["rows"] == len(pairs)
    assert row["auc"] == pytest.approx(brute_auc(pairs), abs=1e-12)


def test_approx_auc_close_to_exact(spark, small_dir):
    scored = scoring.scored_impressions(spark, small_dir, keep=("label",)).where(
        F.col("label").isin(0.0, 1.0))
    pairs = [(r["margin"], r["label"]) for r in scored.collect()]
    row = scoring.approx_auc(spark, small_dir).first()
    assert row["rows"] == len(pairs)
    exact = brute_auc(pairs)
    assert abs(row["auc"] - exact) <= 0.01 * exact


def test_approx_distinct_within_five_percent(spark, small_dir):
    got = {r["field_pos"]: r["distinct_values"]
           for r in inputs.approx_distinct_tokens_per_field(spark, small_dir).collect()}
    cols = ["item", "item_group", "brand", "flag_a", "flag_b", "flag_c"]
    for pos, c in enumerate(cols, start=1):
        exact = duckdb_rows(small_dir, f"SELECT count(DISTINCT CAST({c} AS VARCHAR)) FROM "
                                       f"impression_log WHERE {c} IS NOT NULL "
                                       f"AND CAST({c} AS VARCHAR) <> ''")[0][0]
        assert abs(got[pos] - exact) <= 0.05 * exact


def test_heavy_tokens_cover_the_heavy_ones(spark, small_dir):
    got = {r["feature"]: r["occurrences"]
           for r in inputs.approx_heavy_tokens(spark, small_dir).collect()}
    occ = inputs.encode_features(spark, small_dir).select(F.explode("tokens").alias("f")) \
        .where(F.col("f") != "bias").groupBy("f").count().collect()
    total = sum(r["count"] for r in occ)
    for r in occ:
        if r["count"] >= 0.01 * total:
            assert abs(got[r["f"]] - r["count"]) <= 0.001 * total
        if r["count"] < 0.005 * total:
            assert r["f"] not in got


def test_margin_quantiles_rank_error(spark, small_dir):
    margins = sorted(r["margin"] for r in
                     scoring.scored_impressions(spark, small_dir, keep=("label",)).collect())
    n = len(margins)
    for r in scoring.approx_margin_quantiles(spark, small_dir).collect():
        positions = [i + 1 for i, m in enumerate(margins) if m == r["margin"]]
        assert positions and min(abs(p / n - r["quantile"]) for p in positions) <= 0.01


def _auc_of(df):
    return brute_auc([(r["probability"], r["label"]) for r in df.collect()])


def test_holdout_auc_quality(spark, small_dir):
    scored = training.holdout_auc(spark, small_dir)
    n = scored.count()
    assert n > 0
    assert _auc_of(scored) >= (0.66 if n >= 5000 else 0.58)


def test_packed_holdout_auc_quality(spark, small_dir):
    scored = training.packed_holdout_auc(spark, small_dir)
    n = scored.count()
    assert n > 0
    assert _auc_of(scored) >= (0.64 if n >= 10000 else 0.54)


def test_rule_comparison_consistent(spark, small_dir):
    rows = {r["rule"]: r for r in training.ftrl_vs_adadelta_holdout(spark, small_dir).collect()}
    loss = training.holdout_log_loss(spark, small_dir).first()
    assert rows["ftrl"]["model_rows"] == loss["model_rows"]
    assert 0.5 < rows["ftrl"]["holdout_auc"] <= 1.0
    assert rows["adadelta"]["model_rows"] > 0


def test_admission_rates_within_bounds(spark, small_dir):
    kept = inputs.admit_features(spark, small_dir).groupBy("feature").count()
    full = inputs.feature_occurrences(spark, small_dir).groupBy("feature").count()
    known = common.ftrl_line(spark, small_dir).select("feature", F.lit(True).alias("known"))
    j = full.join(kept.withColumnRenamed("count", "kept"), "feature", "left") \
        .join(known, "feature", "left").collect()
    rates = {1: 0.5, 2: 0.5, 3: 0.25}
    for pos, rate in rates.items():
        rows = [r for r in j if r["feature"].startswith(f"{pos}#") and not r["known"]]
        n = sum(r["count"] for r in rows)
        k = sum(r["kept"] or 0 for r in rows)
        assert abs(k - n * rate) <= 4 * math.sqrt(n * rate * (1 - rate)) + 1
    for r in j:
        if r["known"] or r["feature"] == "bias" or r["feature"][0] in "456":
            assert r["kept"] == r["count"]


def test_validate_run_configs(spark, small_dir):
    got = {r["run_id"]: r for r in inputs.validate_run_configs(spark, small_dir).collect()}
    names = {r[0]: r[1] for r in duckdb_rows(small_dir, "SELECT run_id, run_name FROM run_configs")}
    for run_id, name in names.items():
        assert got[run_id]["valid"] == (not name.startswith("bad_")), name
        assert (got[run_id]["problem"] is None) == got[run_id]["valid"]


def test_export_parses_back_exactly(spark, small_dir):
    model = {r["feature"]: (r["weight"], r["n"], r["z"])
             for r in common.ftrl_line(spark, small_dir).collect()}
    exported = models.export_model(spark, small_dir)
    parsed = exported.select("feature", *[state_text.state_value("state", i).alias(f"v{i}")
                                          for i in range(3)]).collect()
    assert len(parsed) == len(model)
    for r in parsed:
        assert (r["v0"], r["v1"], r["v2"]) == model[r["feature"]]


def test_model_export_job_round_trip(spark, small_dir):
    out = jobs.model_export_job(spark, small_dir)
    current = model_store.current_versions(common.saved_models(spark, small_dir))
    want = {(r["model_name"], r["feature"]): (r["weight"], r["b"], r["c"]) for r in current.collect()}
    got = {(r["model_name"], r["feature"]): tuple(float(x) for x in r["state"].split(","))
           for r in out.collect()}
    assert got == want


def test_resume_after_any_pass(spark, small_dir):
    straight = {r["feature"]: r for r in jobs.ftrl_train_job(spark, small_dir).collect()}
    for k in (1, 4):
        state = tempfile.mkdtemp(prefix="resume-")
        with pytest.raises(jobs.StopRequested):
            jobs.resume_training_after_stop(spark, small_dir, state, stop_after=k)
        assert jobs.completed_passes(spark, state) == k
        resumed = {r["feature"]: r for r in
                   jobs.resume_training_after_stop(spark, small_dir, state).collect()}
        assert jobs.completed_passes(spark, state) == 5
        assert resumed.keys() == straight.keys()
        for f in straight:
            assert resumed[f]["weight"] == pytest.approx(straight[f]["weight"], abs=1e-12)
        shutil.rmtree(state)


def test_streaming_daily_training_matches_batch(spark, small_dir):
    batch = {r["feature"]: r["weight"] for r in
             jobs.daily_incremental_ftrl_job(spark, small_dir).collect()}
    stream = {r["feature"]: r["weight"] for r in
              streams.streaming_incremental_ftrl(spark, small_dir).collect()}
    assert batch.keys() == stream.keys()
    for f in batch:
        assert stream[f] == pytest.approx(batch[f], abs=1e-12)


def test_streaming_restart_emits_nothing_twice(spark, small_dir):
    out = tempfile.mkdtemp(prefix="dedup-")
    first = streams.streaming_dedup_impressions(spark, small_dir, out).count()
    again = streams.streaming_dedup_impressions(spark, small_dir, out)
    assert again.count() == first == again.select("event_id").distinct().count()
    shutil.rmtree(out)


def test_cross_validation_covers_every_example(spark, small_dir):
    rows = training.cross_validated_loss(spark, small_dir).collect()
    total = duckdb_rows(small_dir, "SELECT count(*) FROM impression_log WHERE label IS NOT NULL "
                                   "AND CAST(label AS VARCHAR) NOT ILIKE '%nan%'")[0][0]
    assert sorted(r["fold"] for r in rows) == [0, 1, 2, 3, 4]
    assert sum(r["rows"] for r in rows) == total
    assert all(0 < r["loss"] < 1 for r in rows)


def test_sweeps_are_consistent(spark, small_dir):
    sizes = [r["model_rows"] for r in
             training.threshold_sweep(spark, small_dir).orderBy("threshold").collect()]
    assert sizes == sorted(sizes, reverse=True)
    pw = training.positive_weight_sweep(spark, small_dir).collect()
    assert len(pw) == 15
    first = [r["loss"] for r in pw if r["iteration"] == 1]
    assert all(abs(x - math.log(2)) < 1e-12 or x > math.log(2) for x in first)


def test_config_sweep_trains_valid_runs_only(spark, small_dir):
    rows = jobs.config_sweep_job(spark, small_dir).collect()
    assert len(rows) == 20
    for r in rows:
        assert (r["model_rows"] is not None) == r["valid"]


def test_request_scores_upsert_is_idempotent(spark, small_dir):
    model = common.ftrl_line(spark, small_dir)
    reqs = common.score_requests(spark, small_dir)
    from catlogit.operators import scoring as ops
    from catlogit.sources import requests
    scored = ops.score_rows(requests.encoded_requests(reqs, "request_id", "requested_at", "item"),
                            model, ["request_id", "requested_at", "item"])
    once = jobs.merge_scores(None, scored)
    twice = jobs.merge_scores(once, scored)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_streaming_scoring_restart_scores_each_request_once(spark, small_dir):
    out = tempfile.mkdtemp(prefix="scores-")
    first = streams.streaming_scoring(spark, small_dir, out)
    n = first.count()
    again = streams.streaming_scoring(spark, small_dir, out)
    assert again.count() == n == again.select("request_id").distinct().count()
    ids = duckdb_rows(small_dir, "SELECT count(DISTINCT request_id) FROM score_requests")[0][0]
    assert n == ids
    shutil.rmtree(out)


def test_streaming_feature_counts_restart_does_not_double_count(spark, small_dir):
    out = tempfile.mkdtemp(prefix="counts-")
    first = {r["feature"]: r["occurrences"] for r in
             streams.streaming_feature_counts(spark, small_dir, out).collect()}
    again = {r["feature"]: r["occurrences"] for r in
             streams.streaming_feature_counts(spark, small_dir, out).collect()}
    assert first == again
    shutil.rmtree(out)


def test_scoring_shuffle_join_matches_broadcast(spark, small_dir):
    broadcast = sorted(scoring.score_examples(spark, small_dir).collect())
    spark.conf.set("spark.catlogit.broadcastModelRows", "0")
    try:
        df = scoring.score_examples(spark, small_dir)
        shuffled = sorted(df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.catlogit.broadcastModelRows")
    assert "SortMergeJoin" in plan
    assert len(shuffled) == len(broadcast)
    for a, b in zip(shuffled, broadcast):
        assert a["event_id"] == b["event_id"]
        assert a["margin"] == pytest.approx(b["margin"], abs=1e-12)
