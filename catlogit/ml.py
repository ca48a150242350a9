"""``pyspark.ml`` wrappers: the trainers as Estimators, a model table as a Model.

They let a fit and its scoring sit in a ``Pipeline``; the work is the same
DataFrame plans as ``catlogit.operators.training`` and ``scoring``.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.functions.rules import Adadelta, Ftrl, rule_from_settings
from catlogit.operators import scoring, training


class _CommonParams(Params):
    tokensCol = Param(Params._dummy(), "tokensCol", "array<string> token column",
                      typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column",
                     typeConverter=TypeConverters.toString)
    l1 = Param(Params._dummy(), "l1", "L1 strength (>= 0)", typeConverter=TypeConverters.toFloat)
    l2 = Param(Params._dummy(), "l2", "L2 strength (>= 0)", typeConverter=TypeConverters.toFloat)
    positiveWeight = Param(Params._dummy(), "positiveWeight", "weight of the positive class",
                           typeConverter=TypeConverters.toFloat)
    threshold = Param(Params._dummy(), "threshold", "truncation threshold on |weight|",
                      typeConverter=TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "number of passes",
                    typeConverter=TypeConverters.toInt)
    trackLoss = Param(Params._dummy(), "trackLoss", "report the loss of every pass",
                      typeConverter=TypeConverters.toBoolean)
    numPartitions = Param(Params._dummy(), "numPartitions", "partitions of the training input (0: the session's)",
                          typeConverter=TypeConverters.toInt)

    def _common_defaults(self):
        self._setDefault(tokensCol="tokens", labelCol="label", l1=0.0, l2=1.0,
                         positiveWeight=1.0, threshold=0.0, maxIter=5, trackLoss=False, numPartitions=0)

    def _common_settings(self) -> dict:
        return dict(l1=self.getOrDefault(self.l1), l2=self.getOrDefault(self.l2),
                    positive_weight=self.getOrDefault(self.positiveWeight),
                    threshold=self.getOrDefault(self.threshold),
                    iterations=self.getOrDefault(self.maxIter),
                    track_loss=self.getOrDefault(self.trackLoss),
                    num_partitions=self.getOrDefault(self.numPartitions) or None)

    def _fit(self, dataset: DataFrame) -> CategoricalLogitModel:
        rule = self.rule()
        fitted = training.fit(self._examples(dataset), rule)
        return CategoricalLogitModel(fitted.model, self.getOrDefault(self.tokensCol), rule, fitted.history)

    def _examples(self, dataset: DataFrame) -> DataFrame:
        return dataset.select(
            F.col(self.getOrDefault(self.labelCol)).cast("double").alias("label"),
            F.col(self.getOrDefault(self.tokensCol)).alias("tokens"),
        )


class CategoricalLogitModel(Model):
    """A fitted model table; ``transform`` adds margin, probability and prediction.

    ``rule`` holds the settings of the fit and ``history`` the loss of each pass, if reported.
    """

    def __init__(self, table: DataFrame = None, tokens_col: str = "tokens", rule=None, history: DataFrame = None):
        super().__init__()
        self.table = table
        self.tokens_col = tokens_col
        self.rule = rule
        self.history = history

    def save(self, path: str) -> None:
        """Write model, settings and loss history below ``path``."""
        self.table.write.parquet(f"{path}/model")
        self.history.write.parquet(f"{path}/loss_history")
        settings = json.dumps(asdict(self.rule))
        self.table.sparkSession.createDataFrame(
            [(self.rule.name, settings, self.tokens_col)], "rule string, settings string, tokens_col string"
        ).write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoricalLogitModel:
        """The model that ``save`` wrote to ``path``."""
        held = spark.read.parquet(f"{path}/settings").first()
        rule = rule_from_settings(held["rule"], **json.loads(held["settings"]))
        return cls(spark.read.parquet(f"{path}/model"), held["tokens_col"], rule, spark.read.parquet(f"{path}/loss_history"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keep = [c for c in dataset.columns]
        enc = dataset.withColumn("tokens", F.col(self.tokens_col)) if self.tokens_col != "tokens" \
            else dataset
        scored = scoring.score_rows(enc, self.table.select("feature", "weight"),
                                    [c for c in keep if c != "tokens"] +
                                    (["tokens"] if "tokens" in keep else []))
        return scored.withColumn("prediction",
                                 (F.col("probability") > F.lit(0.5)).cast("double"))


class FtrlClassifier(_CommonParams, Estimator):
    """FTRL-Proximal trainer as an Estimator."""

    alpha = Param(Params._dummy(), "alpha", "learning rate (> 0)",
                  typeConverter=TypeConverters.toFloat)
    beta = Param(Params._dummy(), "beta", "learning-rate smoothing (> 0)",
                 typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, tokensCol="tokens", labelCol="label", alpha=0.1, beta=1.0, l1=0.0,
                 l2=1.0, positiveWeight=1.0, threshold=0.0, maxIter=5, trackLoss=False, numPartitions=0):
        super().__init__()
        self._common_defaults()
        self._setDefault(alpha=0.1, beta=1.0)
        self._set(**self._input_kwargs)

    def rule(self) -> Ftrl:
        return Ftrl(alpha=self.getOrDefault(self.alpha), beta=self.getOrDefault(self.beta),
                    **self._common_settings())


class AdadeltaClassifier(_CommonParams, Estimator):
    """Adadelta trainer as an Estimator."""

    rho = Param(Params._dummy(), "rho", "decay rate in [0, 1]",
                typeConverter=TypeConverters.toFloat)
    epsilon = Param(Params._dummy(), "epsilon", "conditioning constant (> 0)",
                    typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, tokensCol="tokens", labelCol="label", rho=0.9, epsilon=1.0, l1=0.0,
                 l2=1.0, positiveWeight=1.0, threshold=0.0, maxIter=5, trackLoss=False, numPartitions=0):
        super().__init__()
        self._common_defaults()
        self._setDefault(rho=0.9, epsilon=1.0)
        self._set(**self._input_kwargs)

    def rule(self) -> Adadelta:
        return Adadelta(rho=self.getOrDefault(self.rho), epsilon=self.getOrDefault(self.epsilon),
                        **self._common_settings())
