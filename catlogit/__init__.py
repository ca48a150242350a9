"""catlogit: sparse logistic regression over categorical data, built on Spark DataFrames.

The library encodes categorical fields into position-tagged tokens, trains
binary logistic models with an FTRL-Proximal or an Adadelta update rule,
scores new rows, and reports losses and model diagnostics.  Every step is a
DataFrame join, aggregation or column expression, and a model is an ordinary
table ``(feature, weight, <state>, <state>)``, so training scales with the
cluster and results can be checked in plain SQL.

Subpackages
-----------
functions   column expressions: token encoding, sigmoid, losses, update rules
sources     readers for logs, packed lines, requests, configs and saved models
operators   table operators: occurrences, state lookup, scoring, training
plans       ready-made analyses and batch jobs over a folder of tables
streaming   Structured Streaming jobs over the same tables
"""

from catlogit.functions.rules import Adadelta, Ftrl

__all__ = ["Adadelta", "Ftrl"]
