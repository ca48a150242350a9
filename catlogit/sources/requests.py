"""Scoring requests: rows to score, the six model fields and no label.

A request can be retried: the same ``request_id`` again, seconds later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catlogit.functions import times, tokens

FIELDS = tokens.IMPRESSION_FIELDS
COLUMNS = ("request_id", "requested_at") + FIELDS


def latest_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: the latest ``requested_at``, ties to the smallest item.

    A single aggregation (partial, then final after one shuffle on the id):
    the minimum of a struct led by the negated time picks the latest row,
    then the smallest item with NULL first, then the other fields.
    """
    key = F.struct(
        (-times.epoch_micros("requested_at")).alias("_neg_time"),
        *[F.col(c) for c in FIELDS],
        F.col("requested_at"),
    )
    picked = requests.groupBy("request_id").agg(F.min(key).alias("_r"))
    return picked.select("request_id", "_r.requested_at", *[f"_r.{c}" for c in FIELDS])


def encoded_requests(requests: DataFrame, *keep: str) -> DataFrame:
    return requests.select(*keep, tokens.named_tokens(*FIELDS))


def retry_report(requests: DataFrame) -> DataFrame:
    """Ids seen more than once: copies, time spread and whether the fields agree."""
    # Two hash aggregations: per (id, fields) the copies and time range, then
    # per id the number of distinct field combinations.
    variants = requests.groupBy("request_id", *FIELDS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("requested_at").alias("_first"),
        F.max("requested_at").alias("_last"),
    )
    return (
        variants.groupBy("request_id")
        .agg(
            F.sum("_n").alias("copies"),
            F.min("_first").alias("first_at"),
            F.max("_last").alias("last_at"),
            (F.count(F.lit(1)) == 1).alias("same_fields"),
        )
        .where(F.col("copies") > 1)
    )
