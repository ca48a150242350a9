"""The impression log as training input.

``impression_log`` holds one row per shown impression with six model fields
(item, item_group, brand and three 0/1 flags) and a click label.  Rows can
repeat (re-sent copies), labels can be NULL, NaN or out of range, and field
text is dirty; none of it is cleaned here beyond what each function states.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catlogit.functions import logistic, times, tokens

FIELDS = tokens.IMPRESSION_FIELDS


def in_window(ts_col: str, start: Optional[dt.datetime], end: Optional[dt.datetime]) -> Column:
    """``start <= ts < end``; an open bound is ignored."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts_col) >= times.ntz(start))
    if end is not None:
        cond = cond & (F.col(ts_col) < times.ntz(end))
    return cond


def labeled_examples(log: DataFrame) -> DataFrame:
    """Rows in the trainer's packed form: ``event_id, label, features``.

    Every row is kept (repeats included, labels as given).  ``features`` joins
    the six fields with commas, NULL written as ``''`` and flags as 0/1.
    """
    return log.select("event_id", "label", tokens.pack_fields(*FIELDS).alias("features"))


def encoded(log: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus ``tokens``, the row's sparse token list."""
    return log.select(*keep, tokens.named_tokens(*FIELDS))


def trainable(log: DataFrame) -> DataFrame:
    """Rows whose label can train (not NULL, not NaN); repeats each count."""
    return log.where(logistic.is_usable_label("label"))


def training_examples(
    log: DataFrame,
    start: Optional[dt.datetime] = None,
    end: Optional[dt.datetime] = None,
    *keep: str,
) -> DataFrame:
    """Encoded trainable rows with ``event_time`` in ``[start, end)``: label, tokens."""
    rows = trainable(log.where(in_window("event_time", start, end)))
    return encoded(rows, "label", *keep)


def label_quarantine(log: DataFrame) -> DataFrame:
    """Rows whose label is not 0 or 1, with reason 'null', 'nan' or 'out_of_range'."""
    return log.select(
        "event_id", "ingest_time", "label", logistic.label_problem("label").alias("reason")
    ).where(F.col("reason").isNotNull())
