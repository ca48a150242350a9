"""Training on small demo rows and edge cases, against values derived by hand
from the update formulas, and against a small row-wise model of one pass."""

import math

import pytest

from catlogit.functions import tokens
from catlogit.functions.rules import Adadelta, Ftrl
from catlogit.operators import training

# Six demo rows (label, packed fields): item, group, brand and three flags.
DEMO = [(1.0, "gds1,group1,brand1,1,1,1"), (0.0, "gds2,group3,brand3,0,0,0"),
        (1.0, "gds3,group1,brand2,,1,1"), (0.0, ",group2,brand1,1,1,0"),
        (1.0, "gds4,group2,brand4,,,1"), (0.0, ",group1,brand3,1,0,")]

FTRL_DEMO = Ftrl(alpha=0.1, beta=1.0, l1=0.0, l2=1.0, positive_weight=1.0, threshold=0.0,
                 iterations=5)
ADADELTA_DEMO = Adadelta(rho=0.9, epsilon=1.0, l1=0.01, l2=0.01, positive_weight=1.0,
                         threshold=0.2, iterations=5)

# Expected FTRL state after five passes (feature: weight, n, z).
FTRL_EXPECTED = {
    "1#gds1": (0.124803006, 1.099499926, -2.681480460),
    "1#gds2": (-0.115352567, 0.899790583, 2.363081441),
    "2#group2": (-0.003368924, 0.869595650, 0.071072018),
    "3#brand1": (-0.002198146, 0.890105644, 0.046638206),
    "4#1": (-0.043200516, 1.133170840, 0.935871489),
    "6#1": (0.123049557, 1.059426228, -2.620089107),
    "bias": (-0.000036716, 0.813013643, 0.001161837),
}
FTRL_LOSSES = [0.693147181, 0.647672403, 0.611516781, 0.581214996, 0.555090809]
ADADELTA_EXPECTED = {
    "1#gds1": (1.156291974, 0.026218244, 0.025797079),
    "6#0": (-1.116353321, 0.031992503, 0.031480354),
    "3#brand3": (-0.897517872, 0.022743571, 0.022328453),
}
ADADELTA_LOSSES = [0.693147181, 0.279032697, 0.214512214, 0.182809052, 0.163587290]


def _examples(spark, rows):
    df = spark.createDataFrame(rows, "label double, features string")
    return df.select("label", tokens.packed_tokens("features").alias("tokens"))


def _state(model, b, c):
    return {r["feature"]: (r["weight"], r[b], r[c]) for r in model.collect()}


def test_ftrl_demo(spark):
    fitted = training.fit(_examples(spark, DEMO), FTRL_DEMO, track_loss=True)
    got = _state(fitted.model, "n", "z")
    assert len(got) == 18 and fitted.rows == 18
    for f, exp in FTRL_EXPECTED.items():
        assert got[f] == pytest.approx(exp, abs=1e-9)
    losses = [r["loss"] for r in fitted.history.orderBy("iteration").collect()]
    assert losses == pytest.approx(FTRL_LOSSES, abs=1e-9)


def test_adadelta_demo(spark):
    fitted = training.fit(_examples(spark, DEMO), ADADELTA_DEMO, track_loss=True)
    got = _state(fitted.model, "avg_sq_grad", "avg_sq_delta")
    assert len(got) == 12 and "bias" not in got
    for f, exp in ADADELTA_EXPECTED.items():
        assert got[f] == pytest.approx(exp, abs=1e-9)
    losses = [r["loss"] for r in fitted.history.orderBy("iteration").collect()]
    assert losses == pytest.approx(ADADELTA_LOSSES, abs=1e-9)


def test_first_pass_by_hand(spark):
    one = training.fit(_examples(spark, DEMO), FTRL_DEMO.with_settings(iterations=1)).model
    got = _state(one, "n", "z")
    assert got["1#gds1"] == pytest.approx((0.5 / 16, 0.25, -0.5), abs=1e-15)
    # bias, 2#group2 and 3#brand1 cancel exactly and are truncated at threshold 0.
    assert len(got) == 15 and "bias" not in got


def test_l1_large_empties_model(spark):
    fitted = training.fit(_examples(spark, DEMO), FTRL_DEMO.with_settings(l1=0.5),
                          track_loss=True)
    assert fitted.rows == 0
    losses = [r["loss"] for r in fitted.history.collect()]
    assert losses == pytest.approx([math.log(2)] * 5)


def test_threshold_is_strict(spark):
    rule = FTRL_DEMO.with_settings(iterations=1, threshold=0.03125)
    assert training.fit(_examples(spark, DEMO), rule).rows == 0


def test_positive_weight_scales_loss(spark):
    rule = FTRL_DEMO.with_settings(iterations=1, positive_weight=2.0)
    fitted = training.fit(_examples(spark, DEMO), rule, track_loss=True)
    assert fitted.history.first()["loss"] == pytest.approx(1.5 * math.log(2))


def test_adadelta_rho_one_keeps_state(spark):
    rule = ADADELTA_DEMO.with_settings(iterations=1, rho=1.0)
    got = _state(training.fit(_examples(spark, DEMO), rule).model, "avg_sq_grad", "avg_sq_delta")
    assert got["1#gds1"] == pytest.approx((0.5, 0.0, 0.0))


def test_negative_label(spark):
    # One made-up row with label -1: gradient p + 1 = 1.5.
    rule = FTRL_DEMO.with_settings(iterations=1)
    got = _state(training.fit(_examples(spark, [(-1.0, "a")]), rule).model, "n", "z")
    assert got["1#a"][1:] == pytest.approx((2.25, 1.5))


def test_empty_input(spark):
    fitted = training.fit(_examples(spark, []), FTRL_DEMO, track_loss=True)
    assert fitted.rows == 0
    assert all(r["loss"] is None for r in fitted.history.collect())


def test_fit_equals_repeated_steps(spark):
    ex = _examples(spark, DEMO)
    rule = ADADELTA_DEMO.with_settings(threshold=1e-9)
    fitted = _state(training.fit(ex, rule.with_settings(iterations=3)).model,
                    "avg_sq_grad", "avg_sq_delta")
    model = training.empty_model(spark, rule)
    for _ in range(3):
        model = training.step(ex, model, rule)
    stepped = _state(model, "avg_sq_grad", "avg_sq_delta")
    assert fitted.keys() == stepped.keys()
    for f in fitted:
        assert fitted[f] == pytest.approx(stepped[f], abs=1e-12)


def test_duplicating_rows_keeps_model(spark):
    rule = ADADELTA_DEMO.with_settings(threshold=1e-9)
    once = _state(training.fit(_examples(spark, DEMO), rule).model, "avg_sq_grad", "avg_sq_delta")
    twice = _state(training.fit(_examples(spark, DEMO + DEMO[::-1]), rule).model,
                   "avg_sq_grad", "avg_sq_delta")
    assert once.keys() == twice.keys()
    for f in once:
        assert once[f] == pytest.approx(twice[f], abs=1e-12)


def _row_wise_pass(rows, start, rule):
    """One FTRL pass computed row by row in plain Python (the averaged-proposal rule)."""
    sums = {}
    for label, feats in rows:
        toks = [f"{i + 1}#{v}" for i, v in enumerate(feats.split(",")) if v] + ["bias"]
        m = sum(start.get(t, (0.0, 0.0, 0.0))[0] for t in toks)
        p = 1 / (1 + math.exp(-m))
        g = rule.positive_weight * (p - label) if label > 0 else p - label
        for t in toks:
            w, n, z = start.get(t, (0.0, 0.0, 0.0))
            n1 = n + g * g
            z1 = z + g - w * (math.sqrt(n1) - math.sqrt(n)) / rule.alpha
            w1 = 0.0 if abs(z1) <= rule.l1 else -(z1 - math.copysign(rule.l1, z1)) / (
                rule.l2 + (rule.beta + math.sqrt(n1)) / rule.alpha)
            s = sums.setdefault(t, [0.0, 0.0, 0.0, 0])
            s[0] += w1
            s[1] += n1
            s[2] += z1
            s[3] += 1
    return {t: (s[0] / s[3], s[1] / s[3], s[2] / s[3]) for t, s in sums.items()
            if abs(s[0] / s[3]) > rule.threshold}


def test_matches_row_wise_model(spark):
    rule = FTRL_DEMO.with_settings(l1=0.05, positive_weight=2.0, threshold=1e-9)
    state = {}
    for _ in range(3):
        state = _row_wise_pass(DEMO, state, rule)
    got = _state(training.fit(_examples(spark, DEMO), rule.with_settings(iterations=3)).model,
                 "n", "z")
    assert got.keys() == state.keys()
    for f in got:
        assert got[f] == pytest.approx(state[f], abs=1e-12)


def test_invalid_settings_fail_early():
    for bad in (dict(alpha=0.0), dict(beta=-1.0), dict(l1=-0.1), dict(iterations=0),
                dict(positive_weight=0.0), dict(threshold=-1.0), dict(num_partitions=0)):
        with pytest.raises(ValueError):
            Ftrl(**bad)
    for bad in (dict(rho=1.2), dict(epsilon=0.0), dict(l2=-1.0)):
        with pytest.raises(ValueError):
            Adadelta(**bad)


def test_shuffle_join_path_matches_broadcast(spark):
    # A model above the broadcast bound is joined by a shuffle; results must not change.
    ex = _examples(spark, DEMO * 3)
    rule = ADADELTA_DEMO.with_settings(threshold=1e-9)
    broadcast = _state(training.fit(ex, rule).model, "avg_sq_grad", "avg_sq_delta")
    spark.conf.set("spark.catlogit.broadcastModelRows", "0")
    try:
        fitted = training.fit(ex, rule, track_loss=True)
        plan = fitted.model._jdf.queryExecution().executedPlan().toString()
        shuffled = _state(fitted.model, "avg_sq_grad", "avg_sq_delta")
    finally:
        spark.conf.unset("spark.catlogit.broadcastModelRows")
    assert "SortMergeJoin" in plan
    assert broadcast.keys() == shuffled.keys()
    for f in broadcast:
        assert shuffled[f] == pytest.approx(broadcast[f], abs=1e-12)
