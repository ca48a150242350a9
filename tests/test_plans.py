"""Physical plans of a training pass: JVM-only, one shuffle, no per-pass sort."""


from catlogit.functions import tokens
from catlogit.operators import training

from test_training_fixtures import ADADELTA_DEMO, DEMO, FTRL_DEMO


def _pass_plan(spark, rule):
    ex = spark.createDataFrame(DEMO * 5, "label double, features string").select(
        "label", tokens.packed_tokens("features").alias("tokens"))
    data = training.prepare_training(ex)
    model = training.fit(ex, rule.with_settings(iterations=1), occurrences=data).model
    start = training.to_ids(model, data, rule)
    props = training.proposals(data.occ, start, rule, with_loss=True, broadcast=True, key="fid")
    stats = training.average_proposals(props, rule, True, "fid")
    stats.collect()
    plan = stats._jdf.queryExecution().executedPlan().toString()
    data.unpersist()
    # The part of the plan above the cached relation is the per-pass work.
    return plan.split("InMemoryRelation")[0]


def test_pass_plan_is_jvm_only_with_one_shuffle(spark):
    for rule in (FTRL_DEMO, ADADELTA_DEMO):
        top = _pass_plan(spark, rule)
        assert "Python" not in top and "ArrowEval" not in top
        assert top.count("Exchange hashpartitioning") == 1
        assert "BroadcastHashJoin" in top and "InMemoryTableScan" in top
        assert "Sort [row_id" not in top


def test_scoring_plan_pushes_filters_and_prunes(spark, small_dir):
    from catlogit.plans import scoring as plans
    df = plans.calibration_by_bucket(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_time" in plan
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line and "event_time" in line]
    assert schemas and all("ingest_time" not in line for line in schemas)
    assert "Python" not in plan
