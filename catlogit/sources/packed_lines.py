"""Packed labelled lines: examples exported in the trainer's native text form.

``labeled_lines(line_id, label, features, exported_at)``: ``features`` is a
comma-joined list of positional values (eight expected).  An empty position is
a missing value; the encoder keeps positions, so a line with too few or too
many positions still trains, only with shifted tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catlogit.functions import logistic, tokens

EXPECTED_FIELDS = 8


def encode_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus the token list of each line."""
    return lines.select(*keep, tokens.packed_tokens("features").alias("tokens"))


def training_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Lines whose label can train, encoded: label, tokens (plus ``keep``)."""
    return encode_lines(lines.where(logistic.is_usable_label("label")), "label", *keep)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Per line: position count and flags for what the trainer would misread."""
    pieces = tokens.split_packed("features")
    n_fields = tokens.packed_field_count("features")
    spaced = F.exists(pieces, lambda p: p.rlike(r"^\s|\s$"))
    return lines.select(
        "line_id",
        n_fields.alias("n_fields"),
        logistic.is_binary_label("label").alias("label_ok"),
        (n_fields == F.lit(EXPECTED_FIELDS)).alias("fields_ok"),
        F.coalesce(spaced, F.lit(False)).alias("has_space"),
        F.coalesce(F.col("features").contains("#"), F.lit(False)).alias("has_hash"),
    )
