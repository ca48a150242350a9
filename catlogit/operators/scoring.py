"""Model lookup, per-example margins, probabilities and losses.

The model is a table, so looking up a token's state is a left equi-join on
``feature``.  The join broadcasts the model only when its row count is
within a configured bound (``spark.catlogit.broadcastModelRows``, default
two million rows); a larger model is joined by a shuffle, where adaptive
execution splits hot keys such as ``bias``.

Margins are sums over an example's tokens.  With a broadcast model the tokens
are looked up within the row, and the log is neither split nor shuffled.  With a
larger one they are split into occurrences; because all
occurrences of an example come from one input row, the partial aggregation
before the shuffle already collapses them, so the shuffle carries about one
small record per example.
"""

from __future__ import annotations

from functools import reduce
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.functions import logistic
from catlogit.operators import row_lookup
from catlogit.operators.blocks import Blocks

BROADCAST_ROWS_CONF = "spark.catlogit.broadcastModelRows"
DEFAULT_BROADCAST_ROWS = 2_000_000
#: Token texts of a broadcast table may take this much besides its rows' numbers.
BROADCAST_TEXT_BYTES = 256 << 20


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def should_broadcast(model: DataFrame, rows: Optional[int] = None, slots: int = 1, most: Optional[int] = None) -> bool:
    """Size check for broadcasting a model: its rows, and its token texts if it has any.

    ``slots`` is the number of models that share the rows, ``most`` a lower bound than the session's.
    """
    text = 0
    if "feature" in model.columns:
        rows, text = model.agg(F.count(F.lit(1)), F.sum(F.octet_length("feature"))).first()
    elif rows is None:
        rows = model.count()
    limit = broadcast_row_limit(model.sparkSession)
    return rows * slots <= min(limit, most or limit) and (text or 0) <= BROADCAST_TEXT_BYTES


def state_lookup(
    model: DataFrame, state_cols: Sequence[str] = (), broadcast: Optional[bool] = None,
    key: str = "feature",
) -> DataFrame:
    """``key, _w, _s0, _s1, _known`` ready to join, with the join strategy chosen."""
    cols = [F.col(key), F.col("weight").alias("_w")]
    cols += [F.col(c).alias(f"_s{i}") for i, c in enumerate(state_cols)]
    lookup = model.select(*cols, F.lit(True).alias("_known"))
    if broadcast is None:
        broadcast = should_broadcast(model)
    return F.broadcast(lookup) if broadcast else lookup.hint("merge")


def attach_state(
    occ: DataFrame,
    model: DataFrame,
    state_cols: Sequence[str] = (),
    broadcast: Optional[bool] = None,
    key: str = "feature",
    frequent: Optional[DataFrame] = None,
) -> DataFrame:
    """``occ`` plus the start state of each token: weight, state columns, known.

    Tokens the model lacks get zeros and ``known = false``; the match is on
    exact token text (or on the token id ``key`` of an encoded vocabulary).
    ``frequent`` lists the keys of occurrences marked ``is_frequent``.  If the
    model is too large to broadcast, those few are still looked up by a
    broadcast, and only the rest goes through the shuffle join.
    """
    if broadcast is None:
        broadcast = should_broadcast(model)
    lookup = state_lookup(model, state_cols, broadcast, key)
    if broadcast or frequent is None:
        j = occ.join(lookup, key, "left")
    else:
        often = state_lookup(model.join(F.broadcast(frequent), key, "left_semi"), state_cols, True, key)
        j = (occ.where("is_frequent").join(often, key, "left")
             .unionByName(occ.where("NOT is_frequent").join(lookup, key, "left")))
    out = [F.col(c) for c in occ.columns]
    out.append(F.coalesce(F.col("_w"), F.lit(0.0)).alias("weight"))
    out += [F.coalesce(F.col(f"_s{i}"), F.lit(0.0)).alias(c) for i, c in enumerate(state_cols)]
    out.append(F.coalesce(F.col("_known"), F.lit(False)).alias("known"))
    return j.select(*out)


def score_rows(
    encoded: DataFrame,
    model: DataFrame,
    keep: Sequence[str],
    penalties: bool = False,
    broadcast: Optional[bool] = None,
) -> DataFrame:
    """Per example: ``keep`` columns, ``margin``, ``probability``.

    ``encoded`` has a ``tokens`` column; repeated rows are scored separately.
    With ``penalties`` also ``abs_sum`` and ``sq_sum`` of the active weights.
    """
    if broadcast is None:
        broadcast = should_broadcast(model)
    places = row_lookup.place_count(encoded) if broadcast else None
    if places is not None:
        rows = encoded.select(*(F.col(c).alias(f"keep_{c}") for c in keep), "tokens")
        rows = row_lookup.with_values(rows, places, model.select("feature", "weight"), "weight")
        weights = [F.coalesce(f"v{i}", F.lit(0.0)) for i in range(places)]
        sums = {"margin": weights}
        if penalties:
            sums |= {"abs_sum": [F.abs(w) for w in weights], "sq_sum": [w * w for w in weights]}
        scored = rows.select(*(F.col(f"keep_{c}").alias(c) for c in keep), *(row_lookup.total(v).alias(name) for name, v in sums.items()))
        return scored.select(*keep, "margin", logistic.sigmoid("margin").alias("probability"), *list(sums)[1:])
    ex = encoded.select(F.monotonically_increasing_id().alias("_row"), *keep, "tokens")
    occ = ex.select("_row", *keep, F.explode("tokens").alias("feature"))
    lookup = state_lookup(model, (), broadcast)
    w = F.coalesce(F.col("_w"), F.lit(0.0))
    # The kept columns depend on the row id alone; as grouping keys (not
    # aggregate buffers) they keep the aggregation hash-based for any type.
    aggs = [F.sum(w).alias("margin")]
    if penalties:
        aggs += [F.sum(F.abs(w)).alias("abs_sum"), F.sum(w * w).alias("sq_sum")]
    scored = occ.join(lookup, "feature", "left").groupBy("_row", *keep).agg(*aggs)
    extra = ["abs_sum", "sq_sum"] if penalties else []
    return scored.select(
        *keep, "margin", logistic.sigmoid("margin").alias("probability"), *extra
    )


def with_row_loss(scored: DataFrame, positive_weight: float = 1.0) -> DataFrame:
    return scored.withColumn(
        "loss", logistic.row_log_loss("label", "probability", positive_weight)
    )


def with_row_gradient(scored: DataFrame, positive_weight: float = 1.0) -> DataFrame:
    return scored.withColumn(
        "gradient", logistic.row_gradient("label", "probability", positive_weight)
    )


def mean_log_loss(scored: DataFrame, positive_weight: float = 1.0) -> DataFrame:
    """One row: ``rows`` and ``loss`` = sum of row losses / rows (NULL with no rows)."""
    loss = logistic.row_log_loss("label", "probability", positive_weight)
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("loss"))


def regularized_loss(
    scored: DataFrame, l1: float, l2: float, positive_weight: float = 1.0
) -> DataFrame:
    """One row: ``rows`` and the mean of loss + l1 sum|w| + 0.5 l2 sum w^2.

    ``scored`` must come from ``score_rows(..., penalties=True)``.
    """
    loss = logistic.row_log_loss("label", "probability", positive_weight)
    value = loss + F.lit(float(l1)) * F.col("abs_sum") + F.lit(0.5 * float(l2)) * F.col("sq_sum")
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(value).alias("loss"))


def weighted_loss_expr(positive_weight: float = 1.0) -> Column:
    return logistic.row_log_loss("label", "probability", positive_weight)


def weights_of_many(models: Sequence[DataFrame]) -> DataFrame:
    """``feature, state``: a token's weight in every model, 0 where one lacks it."""
    named = [m.select("feature", "weight", F.lit(s).alias("slot")) for s, m in enumerate(models)]
    return reduce(DataFrame.unionByName, named).groupBy("feature").agg(
        F.array(*(F.coalesce(F.max(F.when(F.col("slot") == s, F.col("weight"))), F.lit(0.0)) for s in range(len(models)))).alias("state"))


def losses_of_many(encoded: DataFrame, models: Sequence[DataFrame], rows: Optional[Sequence[Column]] = None,
                   without: Optional[Sequence[Sequence[int]]] = None, blocks: Optional[Blocks] = None) -> list[tuple[int, Optional[float]]]:
    """Rows and mean log loss of every model, from one read of the examples.

    ``rows`` holds a condition for each model on the examples it is judged by, ``without`` the
    places of the token list that it ignores.  A token's weights in all models travel together.
    ``blocks`` of the same examples, made with these conditions, spare reading them again.
    """
    conditions = rows or [F.lit(True)] * len(models)
    ignored = without or [()] * len(models)
    table = weights_of_many(models)
    if blocks is not None:
        return blocks.losses(table, [(blocks.number(row), tuple(left_out)) for row, left_out in zip(rows or [None] * len(models), ignored)])
    places = row_lookup.place_count(encoded) if should_broadcast(table, slots=len(models)) else None
    if places is None:
        blocks = Blocks(encoded, conditions)
        try:
            return blocks.losses(table, [(s, tuple(left_out)) for s, left_out in enumerate(ignored)])
        finally:
            blocks.release()
    joined = row_lookup.with_values(encoded, places, table, "state")
    losses = []
    for s, (condition, left_out) in enumerate(zip(conditions, ignored)):
        margin = row_lookup.total([F.coalesce(F.get(f"v{i}", F.lit(s)), F.lit(0.0)) for i in range(places) if i not in left_out])
        losses.append(F.when(condition, logistic.row_log_loss(F.col("label"), logistic.sigmoid(margin))).alias(f"l{s}"))
    sums = joined.select(*losses).agg(*(f(f"l{s}") for s in range(len(models)) for f in (F.count, F.avg))).first()
    return [(sums[2 * s], sums[2 * s + 1]) for s in range(len(models))]
