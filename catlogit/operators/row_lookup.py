"""Model values for all tokens of an example, without splitting the example into rows.

An example has few tokens, so each place of its token list is joined with the same
broadcast table: the example stays one row, nothing is shuffled, and sums over its tokens
are plain expressions.  Places beyond the end of a list are NULL and match nothing.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer token lists are split into rows instead.
MOST_PLACES = 48


def place_count(encoded: DataFrame) -> Optional[int]:
    """Length of the longest token list, or None if it is unknown or too long.

    Encoders of named fields note it beside the column; otherwise a batch table is read once.
    """
    places = encoded.schema["tokens"].metadata.get("places")
    if places is None and not encoded.isStreaming:
        places = encoded.agg(F.max(F.size("tokens"))).first()[0] or 1
    return places if places is not None and places <= MOST_PLACES else None


def with_values(rows: DataFrame, places: int, table: DataFrame, value: str) -> DataFrame:
    """``rows`` plus ``v0``, ``v1`` ...: the ``value`` that ``table`` has for the token at each place.

    ``table`` has one row per ``feature`` and is broadcast once; the caller checks its size.
    """
    for i in range(places):
        # Columns of one table by other names: the plan reuses a single broadcast.
        lookup = F.broadcast(table.select(F.col("feature").alias(f"k{i}"), F.col(value).alias(f"v{i}")))
        rows = rows.join(lookup, F.get("tokens", F.lit(i)) == F.col(f"k{i}"), "left")
    return rows


def total(values: list[Column]) -> Column:
    """Sum from left to right, 0 without values."""
    out = F.lit(0.0)
    for value in values:
        out = out + value
    return out
