"""The lasting token dictionary, the cleaned log and early stopping."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from catlogit.operators import scoring, training
from catlogit.plans import common, preparation, selection
from catlogit.sources import impressions


def test_dictionary_numbers_every_token_once(spark, small_dir, tmp_path):
    log = common.impression_log(spark, small_dir).where("ingest_time < '2026-05-08'")
    log.write.parquet(str(tmp_path / "impression_log.parquet"))
    found = {r.feature: r for r in preparation.token_dictionary_job(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    first = {}
    for r in impressions.encoded(log, "ingest_time").collect():
        for token in r.tokens:
            first[token] = min(first.get(token, r.ingest_time.date()), r.ingest_time.date())
    assert {t: r.first_day for t, r in found.items()} == first
    assert len({r.token_id for r in found.values()}) == len(found)
    again = preparation.token_dictionary_job(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {r.feature: r for r in again} == found and len(again) == len(found)


def test_cleaned_log_has_merged_values_only(spark, small_dir, tmp_path):
    merged = defaultdict(dict)
    for r in preparation.value_cleanup_job(spark, small_dir, str(tmp_path / "clean")).collect():
        merged[r.field][r.value] = r.merged_into
    assert any(a != b for values in merged.values() for a, b in values.items())
    assert all(values[b] == b for values in merged.values() for b in values.values())
    clean, log = spark.read.parquet(str(tmp_path / "clean/impression_log")), common.impression_log(spark, small_dir)
    counts = lambda df: {tuple(r)[:-1]: r[-1] for r in df.groupBy("event_id", "ingest_time", "label", "item", "item_group", "brand").count().collect()}
    expected = defaultdict(int)
    for (event, at, label, *values), n in counts(log.fillna(-9.0, ["label"]).replace(float("nan"), -8.0, ["label"])).items():
        expected[event, at, label, *(merged[f].get(v, v) for f, v in zip(preparation.SPELLED_FIELDS, values))] += n
    assert counts(clean.fillna(-9.0, ["label"]).replace(float("nan"), -8.0, ["label"])) == expected


def test_training_stops_after_the_best_pass(spark, small_dir, tmp_path):
    rows = sorted(selection.early_stopping_job(spark, small_dir, str(tmp_path / "stop"), most_passes=6).collect())
    best = next(r for r in rows if r.best)
    assert sum(r.best for r in rows) == 1 and best.validation_loss == pytest.approx(min(r.validation_loss for r in rows), rel=1e-6)
    assert len(rows) in (best.iteration + 2, 6) and [r.iteration for r in rows] == list(range(1, len(rows) + 1))
    fitted = training.fit(common.examples(spark, small_dir, *selection.FITTING_SPAN), common.ADADELTA_BASELINE, iterations=best.iteration)
    model = spark.read.parquet(str(tmp_path / "stop/model"))
    assert model.count() == fitted.rows == best.model_rows
    scored = scoring.score_rows(common.examples(spark, small_dir, *selection.VALIDATION_SPAN), fitted.model, ["label"], broadcast=False)
    assert best.validation_loss == pytest.approx(scoring.mean_log_loss(scored).first()["loss"], rel=1e-9)
    assert model.where(F.abs("weight") <= 0.2).isEmpty()
