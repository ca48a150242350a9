"""Training settings: one ``run_configs`` row per run, and admission rates.

NULL settings mean "not set" and take the rule's default.  Validation is a
DataFrame expression, so every row of the table is checked in one job, and
the same checks guard a single run before its training starts.
"""

from __future__ import annotations

from dataclasses import dataclass
import datetime as dt
from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catlogit.functions.rules import rule_from_settings

# Defaults of unset settings.
DEFAULTS = {
    "alpha": 0.1,
    "beta": 1.0,
    "rho": 0.9,
    "epsilon": 1.0,
    "l1": 0.0,
    "l2": 1.0,
    "positive_weight": 1.0,
    "threshold": 0.0,
    "iterations": 5,
    "track_loss": False,
}

MODEL_FIELD_COUNT = 6


def _setting(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(DEFAULTS[name]))


def _num_ok(c: Column, test: Column) -> Column:
    return F.coalesce(~F.isnan(c) & test, F.lit(False))


def normalized_rule(rule="rule") -> Column:
    r = F.col(rule) if isinstance(rule, str) else rule
    return F.lower(F.trim(r))


def validate_run_configs(configs: DataFrame) -> DataFrame:
    """Per run: ``valid`` and ``problem`` (the failed checks, NULL when valid)."""
    rule = normalized_rule()
    is_ftrl, is_ada = rule == F.lit("ftrl"), rule == F.lit("adadelta")
    alpha, beta = _setting("alpha"), _setting("beta")
    rho, eps = _setting("rho"), _setting("epsilon")
    checks = [
        (F.coalesce(is_ftrl | is_ada, F.lit(False)), "unknown rule"),
        (~is_ftrl | _num_ok(alpha, alpha > 0), "alpha must be > 0"),
        (~is_ftrl | _num_ok(beta, beta > 0), "beta must be > 0"),
        (~is_ada | _num_ok(rho, (rho >= 0) & (rho <= 1)), "rho must be in [0, 1]"),
        (~is_ada | _num_ok(eps, eps > 0), "epsilon must be > 0"),
        (_num_ok(_setting("l1"), _setting("l1") >= 0), "l1 must be >= 0"),
        (_num_ok(_setting("l2"), _setting("l2") >= 0), "l2 must be >= 0"),
        (
            _num_ok(_setting("positive_weight"), _setting("positive_weight") > 0),
            "positive_weight must be > 0",
        ),
        (_num_ok(_setting("threshold"), _setting("threshold") >= 0), "threshold must be >= 0"),
        (F.coalesce(_setting("iterations") > 0, F.lit(False)), "iterations must be > 0"),
        (
            F.col("num_partitions").isNull() | (F.col("num_partitions") > 0),
            "num_partitions must be > 0",
        ),
        (
            F.coalesce(F.col("train_from") < F.col("train_until"), F.lit(False)),
            "train_from must be before train_until",
        ),
    ]
    failures = F.array_compact(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(msg)) for ok, msg in checks])
    )
    return configs.select(
        "run_id",
        (F.size(failures) == 0).alias("valid"),
        F.when(F.size(failures) > 0, F.array_join(failures, "; ")).alias("problem"),
    )


@dataclass(frozen=True)
class RunConfig:
    """One validated run: its rule object and training window."""

    run_id: int
    run_name: str
    rule: object
    train_from: Optional[dt.datetime]
    train_until: Optional[dt.datetime]


_SETTINGS = (
    "alpha", "beta", "rho", "epsilon", "l1", "l2", "positive_weight",
    "threshold", "iterations", "num_partitions", "track_loss",
)


def rule_of_row(row) -> object:
    """Validated rule object of one run_configs row (raises ``ValueError`` if invalid)."""
    settings = {k: row[k] for k in _SETTINGS if k in row.asDict()}
    return rule_from_settings(row["rule"], **settings)


def load_run(configs: DataFrame, run_id: int) -> RunConfig:
    """Read and validate one run (a keyed lookup: one row reaches the driver)."""
    rows = configs.where(F.col("run_id") == F.lit(run_id)).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"run {run_id} is {'missing' if not rows else 'not unique'}")
    row = rows[0]
    if not (row["train_from"] is not None and row["train_until"] is not None
            and row["train_from"] < row["train_until"]):
        raise ValueError(f"run {run_id}: train_from must be before train_until")
    return RunConfig(
        run_id=row["run_id"],
        run_name=row["run_name"],
        rule=rule_of_row(row),
        train_from=row["train_from"],
        train_until=row["train_until"],
    )


def validate_admission_rates(rates: DataFrame, configs: DataFrame) -> DataFrame:
    """Each rate row plus ``valid``: known run, position 1..6 and rate in [0, 1].

    The run ids are deduplicated before a left join, so the join cannot
    multiply rate rows; the distinct id list is as small as the configs table.
    """
    runs = configs.select("run_id").distinct().withColumn("_known", F.lit(True))
    joined = rates.join(runs, "run_id", "left")
    valid = (
        F.coalesce(F.col("_known"), F.lit(False))
        & F.col("field_pos").between(1, MODEL_FIELD_COUNT)
        & F.coalesce(~F.isnan("rate") & (F.col("rate") >= 0) & (F.col("rate") <= 1), F.lit(False))
    )
    return joined.select("run_id", "field_pos", "rate", F.coalesce(valid, F.lit(False)).alias("valid"))


def admission_rates_of_run(rates: DataFrame, run_id: int) -> DataFrame:
    """Valid ``(field_pos, rate)`` rows of one run, one per position."""
    r = rates.where(
        (F.col("run_id") == F.lit(run_id))
        & F.col("field_pos").between(1, MODEL_FIELD_COUNT)
        & ~F.isnan("rate") & (F.col("rate") >= 0) & (F.col("rate") <= 1)
    )
    return r.groupBy("field_pos").agg(F.max("rate").alias("rate"))
