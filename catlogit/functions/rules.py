"""The two update rules, as validated settings plus per-occurrence expressions.

A model is a table ``(feature, weight, <first state>, <second state>)``.  In a
pass every example reads the same start model (absent features have state
0, 0, 0), computes its gradient ``g`` once, and proposes a new state for each
of its features.  The rule decides the proposal:

FTRL-Proximal (state ``n``, ``z``)::

    n' = n + g^2
    z' = z + g - w (sqrt(n') - sqrt(n)) / alpha
    w' = 0                                              if |z'| <= l1
         -(z' - sign(z') l1) / (l2 + (beta + sqrt(n')) / alpha)

Adadelta (state ``avg_sq_grad`` G, ``avg_sq_delta`` X)::

    h  = g + l1 sign(w) + l2 w          (sign(0) = 0)
    G' = rho G + (1 - rho) h^2
    D  = -(sqrt(X + eps) / sqrt(G' + eps)) h
    X' = rho X + (1 - rho) D^2
    w' = w + D

Proposals are then averaged per feature and truncated (see
``catlogit.operators.training``).  Settings are checked when the rule is
built, before any Spark job starts.

Formulas hold for Spark columns and, with ``on=logistic.Arrays``, for NumPy arrays.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, fields, replace
from typing import Optional

from pyspark.sql import Column
from pyspark.sql import functions as F

from catlogit.functions import logistic
from catlogit.functions.logistic import Columns


def _require(ok: bool, message: str) -> None:
    if not ok:
        raise ValueError(message)


def _finite(x: float) -> bool:
    return x is not None and not math.isnan(x)


@dataclass(frozen=True)
class _Common:
    l1: float = 0.0
    l2: float = 1.0
    positive_weight: float = 1.0
    threshold: float = 0.0
    iterations: int = 5
    track_loss: bool = False
    num_partitions: Optional[int] = None

    def _check_common(self) -> None:
        _require(_finite(self.l1) and self.l1 >= 0, f"l1 must be >= 0, got {self.l1}")
        _require(_finite(self.l2) and self.l2 >= 0, f"l2 must be >= 0, got {self.l2}")
        _require(
            _finite(self.positive_weight) and self.positive_weight > 0,
            f"positive_weight must be > 0, got {self.positive_weight}",
        )
        _require(
            _finite(self.threshold) and self.threshold >= 0,
            f"threshold must be >= 0, got {self.threshold}",
        )
        _require(
            isinstance(self.iterations, int) and self.iterations > 0,
            f"iterations must be a positive integer, got {self.iterations}",
        )
        _require(
            self.num_partitions is None or self.num_partitions > 0,
            f"num_partitions must be > 0 when set, got {self.num_partitions}",
        )

    def with_settings(self, **changes):
        """A copy with some settings replaced (``None`` values keep the current one)."""
        known = {f.name for f in fields(self)}
        kept = {k: v for k, v in changes.items() if k in known and v is not None}
        return replace(self, **kept)

    def keep(self, weight: Column) -> Column:
        """Truncation test: strictly above the threshold in absolute value; NaN fails."""
        return (F.abs(weight) > F.lit(float(self.threshold))) & ~F.isnan(weight)

    def gradient(self, label, probability, on=Columns):
        return logistic.row_gradient(label, probability, self.positive_weight, on)

    def row_loss(self, label, probability, on=Columns):
        return logistic.row_log_loss(label, probability, self.positive_weight, on)


@dataclass(frozen=True)
class Ftrl(_Common):
    """FTRL-Proximal settings and their defaults."""

    alpha: float = 0.1
    beta: float = 1.0

    name = "ftrl"
    state_columns = ("n", "z")
    regularized_loss = False

    def __post_init__(self) -> None:
        _require(_finite(self.alpha) and self.alpha > 0, f"alpha must be > 0, got {self.alpha}")
        _require(_finite(self.beta) and self.beta > 0, f"beta must be > 0, got {self.beta}")
        self._check_common()

    def propose(self, w, n, z, g, on=Columns):
        alpha, beta = on.lit(float(self.alpha)), on.lit(float(self.beta))
        l1, l2 = on.lit(float(self.l1)), on.lit(float(self.l2))
        n_new = n + g * g
        z_new = z + g - w * (on.sqrt(n_new) - on.sqrt(n)) / alpha
        w_new = on.where(on.abs(z_new) <= l1, on.lit(0.0),
                         -(z_new - on.sign(z_new) * l1) / (l2 + (beta + on.sqrt(n_new)) / alpha))
        return w_new, n_new, z_new


@dataclass(frozen=True)
class Adadelta(_Common):
    """Adadelta settings and their defaults."""

    rho: float = 0.9
    epsilon: float = 1.0

    name = "adadelta"
    state_columns = ("avg_sq_grad", "avg_sq_delta")
    regularized_loss = True

    def __post_init__(self) -> None:
        _require(_finite(self.rho) and 0 <= self.rho <= 1, f"rho must be in [0, 1], got {self.rho}")
        _require(
            _finite(self.epsilon) and self.epsilon > 0, f"epsilon must be > 0, got {self.epsilon}"
        )
        self._check_common()

    def propose(self, w, sq_grad, sq_delta, g, on=Columns):
        rho, eps = on.lit(float(self.rho)), on.lit(float(self.epsilon))
        l1, l2 = on.lit(float(self.l1)), on.lit(float(self.l2))
        one = on.lit(1.0)
        h = g + l1 * on.sign(w) + l2 * w
        grad_new = rho * sq_grad + (one - rho) * h * h
        delta = -(on.sqrt(sq_delta + eps) / on.sqrt(grad_new + eps)) * h
        delta_new = rho * sq_delta + (one - rho) * delta * delta
        return w + delta, grad_new, delta_new

    def penalty(self, abs_sum, sq_sum, on=Columns):
        """Per-row penalty ``l1 * sum|w| + 0.5 * l2 * sum w^2`` of the reported loss."""
        return on.lit(float(self.l1)) * abs_sum + on.lit(0.5) * on.lit(float(self.l2)) * sq_sum


RULES = {"ftrl": Ftrl, "adadelta": Adadelta}


def rule_from_settings(rule: str, **settings):
    """Build a validated rule from a rule name and settings; NULL settings take defaults."""
    key = (rule or "").strip().lower()
    if key not in RULES:
        raise ValueError(f"unknown update rule {rule!r}")
    cls = RULES[key]
    known = {f.name for f in fields(cls)}
    kept = {k: v for k, v in settings.items() if k in known and v is not None}
    if "iterations" in kept:
        kept["iterations"] = int(kept["iterations"])
    if "num_partitions" in kept:
        kept["num_partitions"] = int(kept["num_partitions"])
    if "track_loss" in kept:
        kept["track_loss"] = bool(kept["track_loss"])
    return cls(**kept)
