"""Long form of encoded examples and admission of unknown features.

``feature_occurrences`` turns the token list of each example into one record
per active token: the shape every join with a model works on.  A token occurs
at most once per example and every example has exactly one ``bias``.

``admit_features`` thins features the model does not know yet: an unknown
token of a field with an admission rate ``r`` stays with probability ``r``,
decided per occurrence by a hash of (seed, iteration, example, token), so a
recomputed partition makes the same choices.  Known tokens, ``bias`` and
fields without a rate always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catlogit.functions import tokens

_UNIT_BITS = 53


def feature_occurrences(encoded: DataFrame, *keep: str, tokens_col: str = "tokens") -> DataFrame:
    """One row per (example, token): ``keep`` columns plus ``feature``."""
    return encoded.select(*keep, F.explode(tokens_col).alias("feature"))


def hash_uniform(*cols) -> Column:
    """A deterministic uniform number in [0, 1) from the hash of the columns."""
    h = F.xxhash64(*cols).bitwiseAND(F.lit((1 << _UNIT_BITS) - 1))
    return h.cast("double") / F.lit(float(1 << _UNIT_BITS))


def admission_filter(
    known: Column, position: Column, rate: Column, example_key: Column, feature: Column,
    seed: int, iteration: int,
) -> Column:
    """Keep condition of an occurrence (``rate`` NULL when its field has none)."""
    u = hash_uniform(F.lit(seed), F.lit(iteration), example_key, feature)
    return known | (feature == F.lit(tokens.BIAS)) | rate.isNull() | (u < rate)


def admit_features(
    occ: DataFrame,
    model_features: DataFrame,
    rates: DataFrame,
    example_key: str,
    seed: int = 0,
    iteration: int = 1,
) -> DataFrame:
    """Occurrences that pass admission (``occ`` columns unchanged).

    ``model_features`` has a ``feature`` column (the model's vocabulary);
    ``rates`` has ``field_pos, rate`` with at most one row per model field,
    so broadcasting it is bounded by the field count.  The vocabulary is
    matched with a left join, which the planner may broadcast or shuffle.
    """
    vocab = model_features.select("feature").distinct().withColumn("_known", F.lit(True))
    r = F.broadcast(rates.select(F.col("field_pos").alias("_pos"), F.col("rate").alias("_rate")))
    j = (
        occ.join(vocab, "feature", "left")
        .withColumn("_pos_of", tokens.token_position("feature"))
        .join(r, F.col("_pos_of") == F.col("_pos"), "left")
    )
    keep = admission_filter(
        F.coalesce(F.col("_known"), F.lit(False)), F.col("_pos_of"), F.col("_rate"),
        F.col(example_key), F.col("feature"), seed, iteration,
    )
    return j.where(keep).select(*occ.columns)
