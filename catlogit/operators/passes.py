"""Single passes that keep each example in one row, and the state that passes hand on.

A token's state in the start model is looked up in the row, so the example's margin and
gradient are known before its tokens are split.  What is split are proposals, which
are averaged per token: one shuffle, keyed by token, of partial averages.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catlogit.functions import logistic
from catlogit.operators import row_lookup


@dataclass(frozen=True)
class Setting:
    """What one of several fits does differently.

    ``rows`` restricts the examples (a condition on their columns); tokens at the places
    ``without`` are not used.
    """

    rule: object
    rows: Optional[Column] = None
    without: tuple = ()


def as_state(model: DataFrame, rule) -> DataFrame:
    """A model as ``feature, state``, the form in which passes look it up."""
    return model.select("feature", F.array("weight", *rule.state_columns).alias("state"))


def single_pass(encoded: DataFrame, places: int, model: DataFrame, rule) -> DataFrame:
    """Per token ``w0, b0, c0``: the means proposed by one pass from a model that may be broadcast."""

    def held(state: str) -> list[Column]:
        return [F.coalesce(F.get(state, F.lit(k)), F.lit(0.0)) for k in range(3)]

    rows = row_lookup.with_values(encoded, places, as_state(model, rule), "state")
    margin = row_lookup.total([held(f"v{i}")[0] for i in range(places)])
    rows = rows.select("*", margin.alias("margin")).withColumn("g", rule.gradient(F.col("label"), logistic.sigmoid("margin")))
    parts = [F.struct(F.get("tokens", F.lit(i)).alias("feature"), F.col(f"v{i}").alias("state")) for i in range(places)]
    split = rows.select("g", F.inline(F.array(*parts))).where("feature IS NOT NULL")
    new = rule.propose(*held("state"), F.col("g"))
    return split.groupBy("feature").agg(*(F.avg(value).alias(f"{name}0") for name, value in zip("wbc", new)))


def next_state(means: DataFrame, rules: dict[int, object]) -> DataFrame:
    """The truncated means of the slots in ``rules``, from which the next pass starts."""
    slots, some = [], F.lit(False)
    for s, rule in rules.items():
        keep = F.coalesce(rule.keep(F.col(f"w{s}")), F.lit(False))
        some = some | keep
        slots += [F.when(keep, F.col(f"{name}{s}")).otherwise(F.lit(0.0)) for name in "wbc"]
    return means.where(some).select("feature", F.array(*slots).alias("state"))


def slot_model(means: DataFrame, slot: int, rule) -> DataFrame:
    """The truncated model of one setting: ``feature, weight`` and the rule's state columns."""
    names = ("weight", *rule.state_columns)
    return means.where(rule.keep(F.col(f"w{slot}"))).select(
        "feature", *(F.col(f"{c}{slot}").alias(name) for c, name in zip("wbc", names)))
