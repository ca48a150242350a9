"""Tables replaced all at once, derived fields, field crosses and calibrated scores."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sqlcheck import compare

from catlogit.functions import tokens
from catlogit.operators import scoring, training
from catlogit.plans import common, features, jobs, models, selection
from catlogit.sources import impressions, model_store
from catlogit.sources.published import PublishedTable


def test_readers_see_finished_writes_only(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "table"), "x int")
    number = lambda *xs: spark.createDataFrame([(x,) for x in xs], "x int")
    held = lambda df: sorted(r.x for r in df.collect())
    assert held(table.read()) == []
    table.write(number(7))
    assert held(table.read()) == []
    table.replace({"a": number(1, 2), "b": number(3)})
    before = table.read()
    table.replace({"a": number()})
    assert held(before) == [1, 2, 3] and held(table.read()) == [3]
    table.replace({"a/é": number(4)})
    assert held(table.read()) == [3, 4] and held(table.read(["a/é"])) == [4]


def test_publishing_again_shows_the_latest_version(spark, odd_dir, tmp_path):
    seen = models.safe_model_publish_job(spark, odd_dir, str(tmp_path))
    table = PublishedTable(spark, str(tmp_path / "models"), seen.schema)
    latest = model_store.current_versions(common.saved_models(spark, odd_dir)).select(*seen.columns)
    compare(table.read().collect(), latest.collect())
    assert seen.join(latest, ["model_name", "saved_at"], "left_semi").isEmpty()


def test_upsert_rewrites_changed_days_only(spark, small_dir, tmp_path):
    result = jobs.request_scores_upsert(spark, small_dir, str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "scores/published"))
    days = common.score_requests(spark, small_dir).select(F.to_date("requested_at")).distinct().count()
    assert written.agg(F.max("version")).first()[0] == days
    assert written.groupBy("version").count().agg(F.max("count")).first()[0] <= 2 < days
    assert result.groupBy("request_id").count().where("count > 1").isEmpty()


def test_later_rows_change_no_past_rate(spark, small_dir):
    log = common.impression_log(spark, small_dir)
    rates = lambda df: {(r.item, r.day): r.past_rate for r in features.past_click_rates(df).where("day <= '2026-05-12'").collect()}
    late = F.greatest("event_time", "ingest_time") >= "2026-05-12"
    changed = log.withColumn("label", F.when(late, 1 - F.col("label")).otherwise(F.col("label")))
    found = rates(log)
    assert found and set(found.values()) <= set(range(21)) and rates(changed) == found


def test_written_edges_bucket_rows_alike(spark, odd_dir, tmp_path):
    result = features.bucket_continuous_job(spark, odd_dir, str(tmp_path))
    edges = spark.read.parquet(str(tmp_path / "edges"))
    items = spark.read.parquet(f"{odd_dir}/lineitem.parquet")
    again = items.select(features.bucketed(items, edges).alias("features")).groupBy("features").count()
    assert sorted(again.collect()) == sorted(result.groupBy("features").count().collect())
    shares = result.groupBy(F.split("features", ",")[1].alias("b")).count().where("b != ''").toPandas()["count"]
    assert len(shares) == 10 and shares.max() < 1.05 * shares.min()
    nothing = spark.createDataFrame([(None, float("nan"))], "a double, b double")
    assert features.quantile_edges(nothing, ["a", "b"], 10).isEmpty()


def _never_falling(labels, weights):
    """Least squares by its closed form: the largest of the smallest means."""
    total, rows = (np.append(0, np.cumsum(x)) for x in (labels * weights, weights))
    n = len(labels)
    out = np.empty(n)
    for i in range(n):
        ends = np.arange(i + 1, n + 1)
        out[i] = max(((total[ends] - total[j]) / (rows[ends] - rows[j])).min() for j in range(i + 1))
    return out


def test_calibrated_scores_follow_click_rates(spark, small_dir, tmp_path):
    got = jobs.calibrated_scoring_job(spark, small_dir, str(tmp_path)).toPandas()
    model = training.fit(common.examples(spark, small_dir, *selection.FITTING_SPAN), common.FTRL_BASELINE).model
    week = common.examples(spark, small_dir, *selection.VALIDATION_SPAN).where("label IN (0, 1)")
    rows = scoring.score_rows(week, model, ["label"]).toPandas()
    rates = rows.assign(p=rows["probability"].round(9)).groupby("p")["label"].agg(["mean", "size"])
    expected = np.interp(got["probability"], rates.index, _never_falling(rates["mean"].to_numpy(), rates["size"].to_numpy()))
    assert len(got) == got["request_id"].nunique() and np.abs(got["calibrated"] - expected).max() < 1e-9
    assert (tmp_path / "correction").is_dir()


def test_crosses_equal_separate_fits(spark, small_dir, tmp_path):
    rows = {r.pair: r for r in selection.field_cross_job(spark, small_dir, str(tmp_path)).collect()}
    assert set(rows) == {"none", *("+".join(p) for p in combinations(tokens.IMPRESSION_FIELDS, 2))}
    best = min(rows.values(), key=lambda r: r.validation_loss)
    assert [r.pair for r in rows.values() if r.chosen] == [best.pair]

    def crossed(a, b, start, end):
        log = impressions.trainable(common.impression_log(spark, small_dir).where(impressions.in_window("event_time", start, end)))
        both = F.when(tokens.is_present(a) & tokens.is_present(b), F.to_json(F.struct(a, b)))
        return log.withColumn("both", both).select("label", tokens.named_tokens(*tokens.IMPRESSION_FIELDS, "both"))

    for pair in {"item+brand", best.pair} - {"none"}:
        fitted = training.fit(crossed(*pair.split("+"), *selection.FITTING_SPAN), common.FTRL_BASELINE)
        loss = scoring.mean_log_loss(scoring.score_rows(crossed(*pair.split("+"), *selection.VALIDATION_SPAN), fitted.model, ["label"])).first()["loss"]
        assert rows[pair].model_rows == fitted.rows and rows[pair].validation_loss == pytest.approx(loss, rel=1e-9)
    if best.pair != "none":
        refitted = training.fit(crossed(*best.pair.split("+"), common.LOG_START, common.HOLDOUT_START), common.FTRL_BASELINE)
        assert spark.read.parquet(str(tmp_path / "model")).count() == refitted.rows


def test_missing_fields_are_no_token_of_large_models(spark, small_dir):
    fitted = selection._positional(spark, small_dir, *selection.FITTING_SPAN)
    setting = selection.Setting(common.FTRL_BASELINE, without=(0,))
    together = training.fit_many(fitted, [setting])[0].model
    spark.conf.set(scoring.BROADCAST_ROWS_CONF, "10")
    try:
        alone = training.fit_many(fitted, [setting])[0].model
    finally:
        spark.conf.unset(scoring.BROADCAST_ROWS_CONF)
    compare(alone.collect(), together.collect(), float_key=False)
