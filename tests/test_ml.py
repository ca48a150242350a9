"""The pyspark.ml wrappers fit and score like the table operators."""

import pytest
from pyspark.ml import Pipeline

from catlogit.functions import tokens
from catlogit.ml import AdadeltaClassifier, FtrlClassifier
from catlogit.operators import training

from test_training_fixtures import DEMO, FTRL_DEMO


def test_ftrl_estimator_matches_fit(spark):
    df = spark.createDataFrame(DEMO, "label double, features string").select(
        "label", "features", tokens.packed_tokens("features").alias("tokens"))
    model = Pipeline(stages=[FtrlClassifier(threshold=0.0)]).fit(df)
    direct = {r["feature"]: r["weight"] for r in
              training.fit(df.select("label", "tokens"), FTRL_DEMO).model.collect()}
    fitted = {r["feature"]: r["weight"] for r in model.stages[0].table.collect()}
    assert fitted == pytest.approx(direct)
    out = model.transform(df).collect()
    assert len(out) == 6 and all(0 < r["probability"] < 1 for r in out)
    assert {"label", "features", "margin", "probability", "prediction"} <= set(out[0].asDict())


def test_adadelta_estimator_validates(spark):
    with pytest.raises(ValueError):
        AdadeltaClassifier(rho=2.0).rule()
