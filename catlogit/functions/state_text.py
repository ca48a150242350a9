"""Packed model state text: three doubles joined by commas.

Models are exported as ``(feature, state)`` with ``state = "w,b,c"``.  A state
is readable only when it is exactly three comma-separated numbers without
spaces; JVM number forms such as ``-2.2E-6``, ``NaN`` and ``Infinity`` are
accepted.  Doubles are printed with Spark's shortest round-trip form, so
parsing an exported state gives back the same bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One JVM-style double literal: decimal with optional exponent, NaN or Infinity.
NUMBER_PATTERN = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
STATE_PATTERN = rf"^{NUMBER_PATTERN},{NUMBER_PATTERN},{NUMBER_PATTERN}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_state(state) -> Column:
    s = _col(state)
    return s.isNotNull() & s.rlike(STATE_PATTERN)


def state_value(state, i: int) -> Column:
    """The i-th (0-based) number of a packed state as a double."""
    return F.split(_col(state), ",", -1).getItem(i).try_cast("double")


def format_state(*values) -> Column:
    """Pack doubles as comma-joined text that parses back to the same values."""
    return F.concat_ws(",", *[_col(v).cast("string") for v in values])
