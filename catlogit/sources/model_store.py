"""The saved-model store: versions of model lines as packed text rows.

``saved_models(model_name, rule, run_id, saved_at, feature, state)`` holds one
row per feature of each saved version; ``state`` packs the three state
doubles as ``"weight,b,c"`` (FTRL ``weight,n,z``, Adadelta
``weight,avg_sq_grad,avg_sq_delta``).  Versions are identified by
``saved_at``.  Rows can be dirty: exact repeats, unreadable states and
features written twice with different states.

Reading a version ("the current model of a line") keeps, per feature, the
single distinct row with a readable state and a non-NaN weight; features
with conflicting rows are dropped and reported by ``parse_saved_models``.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.functions import state_text, times

KEY = ("model_name", "saved_at", "feature")
STATE_COLUMNS = {"ftrl": ("n", "z"), "adadelta": ("avg_sq_grad", "avg_sq_delta")}


def parse_saved_models(saved: DataFrame):
    """Split saved rows into typed states and a quarantine.

    Returns ``(parsed, quarantine)``.  ``parsed`` has one row per
    ``(model_name, saved_at, feature)`` whose rows, after dropping exact
    repeats, are one row with a readable state: ``rule, run_id, weight, b, c``.
    ``quarantine`` holds the distinct rows of every other key with a
    ``reason`` of 'conflict' or 'malformed'.

    One aggregation on the key decides it: the minimum and maximum of the
    row struct are equal exactly when the key has one distinct row.
    """
    row = F.struct("rule", "run_id", "state")
    grouped = saved.groupBy(*KEY).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    single = F.col("_lo").eqNullSafe(F.col("_hi"))
    readable = state_text.is_valid_state(F.col("_lo.state"))
    judged = grouped.withColumn(
        "_reason",
        F.when(~single, F.lit("conflict")).when(~readable, F.lit("malformed")),
    )
    parsed = judged.where(F.col("_reason").isNull()).select(
        *KEY,
        F.col("_lo.rule").alias("rule"),
        F.col("_lo.run_id").alias("run_id"),
        *[
            state_text.state_value(F.col("_lo.state"), i).alias(name)
            for i, name in enumerate(("weight", "b", "c"))
        ],
    )
    bad_keys = judged.where(F.col("_reason").isNotNull()).select(*KEY, "_reason")
    quarantine = (
        saved.dropDuplicates()
        .join(bad_keys, list(KEY), "inner")
        .withColumnRenamed("_reason", "reason")
    )
    return parsed, quarantine


def latest_versions(saved: DataFrame) -> dict:
    """``{model_name: latest saved_at}`` from the store's version listing.

    The listing has one entry per model line, so it is fetched to the driver
    like a catalog lookup; the model rows themselves stay distributed.
    """
    rows = saved.groupBy("model_name").agg(F.max("saved_at").alias("saved_at")).collect()
    return {r["model_name"]: r["saved_at"] for r in rows}


def version_times(saved: DataFrame, model_name: str, count: int) -> list:
    """The ``count`` latest ``saved_at`` values of one model line, newest first."""
    rows = (
        saved.where(F.col("model_name") == F.lit(model_name))
        .select("saved_at").distinct()
        .orderBy(F.col("saved_at").desc()).limit(count).collect()
    )
    return [r["saved_at"] for r in rows]


def version_rows(saved: DataFrame, versions: dict) -> DataFrame:
    """Parsed, usable rows of the given ``{model_name: saved_at}`` versions.

    Filtering on literal ``(model_name, saved_at)`` pairs happens before any
    shuffle and is pushed to the scan.  NaN weights are dropped.
    """
    if not versions:
        cond = F.lit(False)
    else:
        cond = None
        for name, at in versions.items():
            one = (F.col("model_name") == F.lit(name)) & (F.col("saved_at") == times.ntz(at))
            cond = one if cond is None else (cond | one)
    parsed, _ = parse_saved_models(saved.where(cond))
    return parsed.where(~F.isnan("weight"))


def current_versions(saved: DataFrame) -> DataFrame:
    """Usable rows of the latest version of every model line."""
    return version_rows(saved, latest_versions(saved))


def as_model(rows: DataFrame, rule: str) -> DataFrame:
    """Rename the generic ``b, c`` state columns to the rule's names."""
    b, c = STATE_COLUMNS[rule]
    return rows.select("feature", "weight", F.col("b").alias(b), F.col("c").alias(c))


def model_version(
    saved: DataFrame, model_name: str, rule: str, saved_at: Optional[dt.datetime] = None
) -> DataFrame:
    """One version of a line (default: the latest) as a ``rule`` model table."""
    if saved_at is None:
        saved_at = latest_versions(saved.where(F.col("model_name") == F.lit(model_name))).get(
            model_name
        )
    if saved_at is None:
        raise ValueError(f"no saved versions of model line {model_name!r}")
    return as_model(version_rows(saved, {model_name: saved_at}), rule)


def export_model(model: DataFrame, rule: str) -> DataFrame:
    """The trainer's output form: ``feature, state`` with state ``"weight,b,c"``."""
    b, c = STATE_COLUMNS[rule]
    return model.select("feature", state_text.format_state("weight", b, c).alias("state"))


def save_model(model: DataFrame, path: str, mode: str = "error") -> None:
    """Write a model table as parquet (one folder per model)."""
    model.write.mode(mode).parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def append_version(
    model: DataFrame,
    store_path: str,
    model_name: str,
    rule: str,
    run_id: Optional[int],
    saved_at: dt.datetime,
) -> None:
    """Append a model as a new version of a line, in the store's row format."""
    b, c = STATE_COLUMNS[rule]
    rows = model.select(
        F.lit(model_name).alias("model_name"),
        F.lit(rule).alias("rule"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        times.ntz(saved_at).alias("saved_at"),
        "feature",
        state_text.format_state("weight", b, c).alias("state"),
    )
    rows.write.mode("append").parquet(store_path)
