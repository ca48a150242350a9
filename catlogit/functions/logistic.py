"""Logistic link, class-weighted log loss and gradient as column expressions.

For a row with label ``y``, margin ``m`` and positive-class weight ``c``::

    p    = 1 / (1 + exp(-m))
    loss = -c * ln(max(p, 1e-20))      if y > 0
           -ln(max(1 - p, 1e-20))      otherwise
    g    = c * (p - y)                 if y > 0
           p - y                       otherwise

The floor is part of the result (a negative row whose ``1 - p`` rounds to 0
scores 46.05), so the loss is deliberately not rewritten as a softplus.
Labels are not checked: ``-1`` takes the negative branch with gradient
``p + 1``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_FLOOR = 1e-20


class Columns:
    """What the formulas are written in, for Spark columns."""

    lit, exp, log, sqrt, abs, sign, greatest = map(staticmethod, (F.lit, F.exp, F.log, F.sqrt, F.abs, F.signum, F.greatest))

    @staticmethod
    def where(condition, value, other):
        return F.when(condition, value).otherwise(other)


class Arrays:
    """The same for NumPy arrays inside a task."""

    lit, exp, log, sqrt, abs, sign, greatest, where = map(staticmethod, (float, np.exp, np.log, np.sqrt, np.abs, np.sign, np.maximum, np.where))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sigmoid(margin, on=Columns):
    return on.lit(1.0) / (on.lit(1.0) + on.exp(-_col(margin)))


def row_log_loss(label, probability, positive_weight=1.0, on=Columns):
    y, p = _col(label), _col(probability)
    return on.where(
        y > 0, -on.lit(float(positive_weight)) * on.log(on.greatest(p, on.lit(LOG_FLOOR))),
        -on.log(on.greatest(on.lit(1.0) - p, on.lit(LOG_FLOOR))))


def row_gradient(label, probability, positive_weight=1.0, on=Columns):
    y, p = _col(label), _col(probability)
    return on.where(y > 0, on.lit(float(positive_weight)) * (p - y), p - y)


def is_usable_label(label) -> Column:
    """Labels that can train: anything but NULL and NaN."""
    y = _col(label)
    return y.isNotNull() & ~F.isnan(y)


def is_binary_label(label) -> Column:
    y = _col(label)
    return y.isNotNull() & y.isin(0.0, 1.0)


def label_problem(label) -> Column:
    """'null', 'nan' or 'out_of_range' for labels other than 0/1, else NULL."""
    y = _col(label)
    return (
        F.when(y.isNull(), F.lit("null"))
        .when(F.isnan(y), F.lit("nan"))
        .when(~y.isin(0.0, 1.0), F.lit("out_of_range"))
    )
