"""Jobs that choose models, against plain Python and against each other."""

import math
from collections import defaultdict

import pytest

from catlogit.operators import training
from catlogit.plans import common, selection
from catlogit.sources import impressions, run_configs


def one_pass(examples, model):
    """The FTRL pass at the baseline settings, one example after another."""
    proposed = defaultdict(list)
    for label, tokens in examples:
        g = 1 / (1 + math.exp(-sum(model.get(t, (0, 0, 0))[0] for t in tokens))) - label
        for t in tokens:
            w, n, z = model.get(t, (0.0, 0.0, 0.0))
            after = n + g * g
            z += g - 10 * w * (math.sqrt(after) - math.sqrt(n))
            proposed[t].append((-z / (11 + 10 * math.sqrt(after)), after, z))
    means = {t: tuple(sum(c) / len(rows) for c in zip(*rows)) for t, rows in proposed.items()}
    return {t: state for t, state in means.items() if abs(state[0]) > 1e-9}


def test_days_are_judged_by_earlier_days(spark, small_dir):
    log = impressions.trainable(common.impression_log(spark, small_dir))
    days = defaultdict(list)
    for r in impressions.encoded(log, "event_time", "label").collect():
        days[r.event_time.date()].append((r.label, r.tokens))
    found = {r.day: r for r in selection.progressive_validation_job(spark, small_dir).collect()}
    assert found.keys() == days.keys()
    model = {}
    for day in sorted(days):
        scored = [(round(1 / (1 + math.exp(-sum(model.get(t, (0,))[0] for t in tokens))), 9), y) for y, tokens in days[day] if y in (0, 1)]
        losses = [-math.log(p if y else 1 - p) for p, y in scored]
        pairs = [(p > q) + (p == q) / 2 for p, y in scored if y for q, x in scored if not x]
        assert found[day].rows == len(scored)
        assert found[day].loss == pytest.approx(sum(losses) / len(losses), abs=1e-7)
        assert found[day].auc == (pytest.approx(sum(pairs) / len(pairs), abs=1e-3) if pairs else None)
        model = one_pass(days[day], model)


def test_best_settings_are_refitted_and_published(spark, small_dir, tmp_path):
    rows = selection.model_selection_job(spark, small_dir, str(tmp_path / "chosen")).collect()
    best = min(r.validation_loss for r in rows)
    assert [r.run_id for r in rows if r.chosen] == [min(r.run_id for r in rows if r.validation_loss <= best * (1 + 1e-6))]
    run = run_configs.load_run(common.run_configs(spark, small_dir), next(r.run_id for r in rows if r.chosen))
    refitted = {r.feature: r.weight for r in training.fit(common.training_window(spark, small_dir), run.rule).model.collect()}
    published = {r.feature: r.weight for r in spark.read.parquet(str(tmp_path / "chosen/model")).collect()}
    assert refitted and published == pytest.approx(refitted, abs=1e-12)
    baseline = next(r for r in rows if r.run_id == common.FTRL_RUN)
    whole = selection.field_ablation_job(spark, small_dir).where("left_out = 'none'").first()
    assert baseline.validation_loss == pytest.approx(whole.validation_loss, rel=1e-9)
