"""Tables, windows, runs and model lines of the click-model project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.functions.rules import Adadelta, Ftrl
from catlogit.sources import impressions, model_store, read_table

# The impression log spans [LOG_START, LOG_END); the final week is held out.
LOG_START = "2026-05-04 00:00:00"
VALIDATION_START = "2026-05-18 00:00:00"  # the week before the holdout, for choosing settings
HOLDOUT_START = "2026-05-25 00:00:00"
LOG_END = "2026-06-01 00:00:00"

# Runs in run_configs and lines in saved_models that the analyses use.
FTRL_RUN = 90210031
ADADELTA_RUN = 90210032
ADMISSION_RUN = 90210048
FTRL_LINE = "ctr_ftrl_daily"
ADADELTA_LINE = "ctr_adadelta_weekly"

# Settings of the two baseline runs.
FTRL_BASELINE = Ftrl(alpha=0.1, beta=1.0, l1=0.0, l2=1.0, positive_weight=1.0,
                     threshold=1e-9, iterations=5)
ADADELTA_BASELINE = Adadelta(rho=0.9, epsilon=1.0, l1=0.01, l2=0.01, positive_weight=1.0,
                             threshold=0.2, iterations=5)

# Settings for models judged only by holdout ranking quality.  Of five candidates fitted on
# the data before 2026-05-18, these ranked the week up to HOLDOUT_START best, in both the
# impression log and the packed lines.
HOLDOUT_MODEL = Adadelta(rho=0.9, epsilon=1.0, l1=0.01, l2=0.01, positive_weight=1.0,
                         threshold=1e-9, iterations=5)


def impression_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impression_log")


def labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_lines")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models")


def run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_configs")


def admission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "admission_rates")


def examples(spark, data_dir, start=None, end=None, *keep) -> DataFrame:
    """Trainable impressions with event_time in [start, end), encoded."""
    return impressions.training_examples(impression_log(spark, data_dir), start, end, *keep)


def training_window(spark, data_dir, *keep) -> DataFrame:
    return examples(spark, data_dir, LOG_START, HOLDOUT_START, *keep)


def holdout(spark, data_dir, *keep) -> DataFrame:
    """Final-week examples with a 0/1 label, encoded."""
    ex = examples(spark, data_dir, HOLDOUT_START, LOG_END, *keep)
    return ex.where(F.col("label").isin(0.0, 1.0))


def ftrl_line(spark, data_dir) -> DataFrame:
    return model_store.model_version(saved_models(spark, data_dir), FTRL_LINE, "ftrl")


def adadelta_line(spark, data_dir) -> DataFrame:
    return model_store.model_version(saved_models(spark, data_dir), ADADELTA_LINE, "adadelta")


# ---------------------------------------------------------------------------
# SQL fragments (DuckDB dialect) used by the queries' SQL statements
# of what they return; tables are views named after the tables.  NaN is tested
# on the text form of a double, since DuckDB's isnan() can miss NaN values
# read from parquet.

# Token list of an impression-shaped row.
TOKENS_SQL = """list_filter([
    CASE WHEN item IS NOT NULL AND item <> '' THEN '1#' || item END,
    CASE WHEN item_group IS NOT NULL AND item_group <> '' THEN '2#' || item_group END,
    CASE WHEN brand IS NOT NULL AND brand <> '' THEN '3#' || brand END,
    CASE WHEN flag_a IS NOT NULL THEN '4#' || CAST(flag_a AS VARCHAR) END,
    CASE WHEN flag_b IS NOT NULL THEN '5#' || CAST(flag_b AS VARCHAR) END,
    CASE WHEN flag_c IS NOT NULL THEN '6#' || CAST(flag_c AS VARCHAR) END
  ], lambda x: x IS NOT NULL) || ['bias']"""

# Trainable impressions with a row id and their token list.
EXAMPLES_SQL = f"""ex AS (
  SELECT row_number() OVER () AS rid, *, {TOKENS_SQL} AS tokens
  FROM impression_log WHERE label IS NOT NULL AND NOT (CAST(label AS VARCHAR) ILIKE '%nan%')),
occ AS (SELECT rid, event_id, label, unnest(tokens) AS feature FROM ex)"""

STATE_REGEX = (r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
               r",[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
               r",[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$")

# Usable rows of every saved version: one distinct readable row per key.
PARSED_SQL = f"""dist AS (SELECT DISTINCT * FROM saved_models),
single AS (SELECT model_name, saved_at, feature FROM dist
           GROUP BY ALL HAVING count(*) = 1),
parsed AS (
  SELECT d.model_name, d.saved_at, d.feature, d.rule, d.run_id,
         TRY_CAST(split_part(d.state, ',', 1) AS DOUBLE) AS weight,
         TRY_CAST(split_part(d.state, ',', 2) AS DOUBLE) AS b,
         TRY_CAST(split_part(d.state, ',', 3) AS DOUBLE) AS c
  FROM dist d JOIN single USING (model_name, saved_at, feature)
  WHERE regexp_matches(d.state, '{STATE_REGEX}'))"""

# Usable rows of the current version of every line (NaN weights dropped).
CURRENT_SQL = f"""{PARSED_SQL},
latest AS (SELECT model_name, max(saved_at) AS saved_at FROM saved_models GROUP BY ALL),
cur AS (SELECT p.* FROM parsed p JOIN latest USING (model_name, saved_at)
        WHERE NOT (CAST(p.weight AS VARCHAR) ILIKE '%nan%'))"""


def current_line_sql(line: str, name: str = "m") -> str:
    """CTE ``name`` with the current version of one line: feature, weight, b, c."""
    return f"""{name} AS (SELECT feature, weight, b, c FROM cur WHERE model_name = '{line}')"""


# Requests, one per id: latest requested_at, ties to the smallest item (NULL first).
REQUESTS_SQL = f"""req AS (
  SELECT * FROM score_requests
  QUALIFY row_number() OVER (PARTITION BY request_id
          ORDER BY requested_at DESC, item ASC NULLS FIRST, item_group ASC NULLS FIRST,
                   brand ASC NULLS FIRST, flag_a ASC NULLS FIRST, flag_b ASC NULLS FIRST,
                   flag_c ASC NULLS FIRST) = 1),
rocc AS (SELECT request_id, unnest({TOKENS_SQL}) AS feature FROM req)"""


def _d(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def proposals_sql(rule, start: str, occ: str = "occ") -> str:
    """SELECT of per-occurrence proposals (event_id, rid, label, feature, weight, b, c, loss).

    ``start`` names a model CTE ``(feature, weight, b, c)``; ``loss`` is the
    example's reported loss on its ``bias`` occurrence and NULL elsewhere.
    """
    pw = _d(rule.positive_weight)
    if rule.name == "ftrl":
        a, be, l1, l2 = _d(rule.alpha), _d(rule.beta), _d(rule.l1), _d(rule.l2)
        update = f"""
        n + g * g AS b1,
        z + g - w * (sqrt(n + g * g) - sqrt(n)) / {a} AS c1"""
        weight = (f"CASE WHEN abs(c1) <= {l1} THEN CAST(0 AS DOUBLE) "
                  f"ELSE -(c1 - sign(c1) * {l1}) / ({l2} + ({be} + sqrt(b1)) / {a}) END")
        penalty = ""
    else:
        rho, eps, l1, l2 = _d(rule.rho), _d(rule.epsilon), _d(rule.l1), _d(rule.l2)
        h = f"(g + {l1} * sign(w) + {l2} * w)"
        g1 = f"({rho} * n + ({_d(1)} - {rho}) * {h} * {h})"
        step = f"(-(sqrt(z + {eps}) / sqrt({g1} + {eps})) * {h})"
        update = f"""
        {g1} AS b1,
        {rho} * z + ({_d(1)} - {rho}) * {step} * {step} AS c1,
        w + {step} AS w1"""
        weight = "w1"
        penalty = f" + {l1} * abs_sum + {_d(0.5)} * {l2} * sq_sum"
    loss = (f"CASE WHEN feature = 'bias' THEN (CASE WHEN label > 0 "
            f"THEN -{pw} * ln(greatest(p, 1e-20)) ELSE -ln(greatest(1 - p, 1e-20)) END)"
            f"{penalty} END")
    return f"""SELECT rid, event_id, label, feature, {weight} AS weight, b1 AS b, c1 AS c,
       {loss} AS loss
FROM (SELECT *, {update}
      FROM (SELECT *, CASE WHEN label > 0 THEN {pw} * (p - label) ELSE p - label END AS g
            FROM (SELECT *, 1 / (1 + exp(-sum(w) OVER (PARTITION BY rid))) AS p,
                         sum(abs(w)) OVER (PARTITION BY rid) AS abs_sum,
                         sum(w * w) OVER (PARTITION BY rid) AS sq_sum
                  FROM (SELECT o.rid, o.event_id, o.label, o.feature,
                               coalesce(s.weight, 0) AS w, coalesce(s.b, 0) AS n,
                               coalesce(s.c, 0) AS z
                        FROM {occ} o LEFT JOIN {start} s USING (feature)))))"""


def passes_sql(rule, start: str, passes: int, occ: str = "occ") -> str:
    """CTEs ``pass1..passN`` (averaged, untruncated) and ``model1..modelN`` (truncated)."""
    ctes = []
    prev = start
    thr = _d(rule.threshold)
    for i in range(1, passes + 1):
        ctes.append(f"""pass{i} AS MATERIALIZED (
  SELECT feature, count(*) AS occurrences, avg(weight) AS weight, avg(b) AS b, avg(c) AS c,
         sum(loss) / count(*) AS loss
  FROM ({proposals_sql(rule, prev, occ)}) GROUP BY feature),
model{i} AS (SELECT feature, weight, b, c FROM pass{i}
             WHERE abs(weight) > {thr} AND NOT (CAST(weight AS VARCHAR) ILIKE '%nan%'))""")
        prev = f"model{i}"
    return ",\n".join(ctes)


EMPTY_MODEL_SQL = ("empty_model AS (SELECT CAST(NULL AS VARCHAR) AS feature, "
                   "CAST(0 AS DOUBLE) AS weight, CAST(0 AS DOUBLE) AS b, "
                   "CAST(0 AS DOUBLE) AS c WHERE false)")


def window_examples_sql(start: str = None, end: str = None, table: str = "impression_log") -> str:
    """``ex``/``occ`` CTEs over trainable impressions with event_time in [start, end)."""
    cond = "label IS NOT NULL AND NOT (CAST(label AS VARCHAR) ILIKE '%nan%')"
    if start:
        cond += f" AND event_time >= TIMESTAMP '{start}'"
    if end:
        cond += f" AND event_time < TIMESTAMP '{end}'"
    return f"""ex AS (
  SELECT row_number() OVER () AS rid, *, {TOKENS_SQL} AS tokens FROM {table} WHERE {cond}),
occ AS (SELECT rid, event_id, label, unnest(tokens) AS feature FROM ex)"""


PACKED_EXAMPLES_SQL = """ex AS (
  SELECT row_number() OVER () AS rid, line_id AS event_id, label,
         list_filter(list_transform(string_split(coalesce(features, ''), ','),
                     lambda x, i: CASE WHEN x <> '' THEN CAST(i AS VARCHAR) || '#' || x END),
                     lambda x: x IS NOT NULL) || ['bias'] AS tokens
  FROM labeled_lines WHERE label IS NOT NULL AND NOT (CAST(label AS VARCHAR) ILIKE '%nan%')),
occ AS (SELECT rid, event_id, label, unnest(tokens) AS feature FROM ex)"""
