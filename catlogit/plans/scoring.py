"""Scoring, losses and monitoring with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catlogit.functions import logistic, times, tokens
from catlogit.operators import evaluation, scoring
from catlogit.operators import occurrences as occ_ops
from catlogit.plans import common
from catlogit.sources import model_store, requests

ADADELTA_PENALTY = (0.01, 0.01)  # l1, l2 of the Adadelta baseline run
MARGIN_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def scored_impressions(spark, data_dir, keep=("event_id", "label"), model=None,
                       penalties=False, start=None, end=None) -> DataFrame:
    """Trainable impressions scored with ``model`` (default: current ctr_ftrl_daily)."""
    extra = [c for c in keep if c != "label"]
    ex = common.examples(spark, data_dir, start, end, *extra)
    if model is None:
        model = common.ftrl_line(spark, data_dir)
    return scoring.score_rows(ex, model, list(keep), penalties=penalties)


def attach_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trainable occurrence with its state in the current FTRL model (zeros if unknown)."""
    ex = common.examples(spark, data_dir, None, None, "event_id")
    occ = occ_ops.feature_occurrences(ex, "event_id")
    return scoring.attach_state(occ, common.ftrl_line(spark, data_dir), ("n", "z")).select(
        "event_id", "feature", "weight", "n", "z", "known"
    )


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and click probability of every trainable impression."""
    return scored_impressions(spark, data_dir)


def example_log_loss(spark: SparkSession, data_dir: str, positive_weight: float = 2.0) -> DataFrame:
    """Class-weighted log loss per trainable impression (positive weight 2)."""
    scored = scored_impressions(spark, data_dir)
    return scoring.with_row_loss(scored, positive_weight).select("event_id", "label", "loss")


def example_gradient(spark: SparkSession, data_dir: str, positive_weight: float = 2.0) -> DataFrame:
    """Class-weighted residual per trainable impression (positive weight 2)."""
    scored = scored_impressions(spark, data_dir)
    return scoring.with_row_gradient(scored, positive_weight).select("event_id", "label", "gradient")


def mean_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unpenalized log loss of the current FTRL model over trainable impressions."""
    return scoring.mean_log_loss(scored_impressions(spark, data_dir, keep=("label",)))


def regularized_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss plus L1/L2 penalties of the current Adadelta model."""
    scored = scored_impressions(spark, data_dir, keep=("label",),
                                model=common.adadelta_line(spark, data_dir), penalties=True)
    l1, l2 = ADADELTA_PENALTY
    return scoring.regularized_loss(scored, l1, l2)


def loss_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean log loss of the current FTRL model, to watch decay."""
    scored = scored_impressions(spark, data_dir, keep=("label", "event_time"))
    return (
        scored.groupBy(times.day_of("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(scoring.weighted_loss_expr()).alias("loss"))
    )


def _present_or_null(c: str):
    return F.when(tokens.is_present(c), F.col(c))


def loss_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss and click count of the current FTRL model per item group."""
    scored = scored_impressions(spark, data_dir, keep=("label", "item_group"))
    return (
        scored.groupBy(_present_or_null("item_group").alias("item_group"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("label") > 0).alias("positives"),
            F.avg(scoring.weighted_loss_expr()).alias("loss"),
        )
    )


def calibration_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed click rate by probability decile on the last week."""
    scored = scored_impressions(spark, data_dir, keep=("label",), start=common.HOLDOUT_START)
    return evaluation.calibration(scored, 10)


def ctr_vs_prediction_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed clicks against mean predicted probability per exact brand text."""
    scored = scored_impressions(spark, data_dir, keep=("label", "brand"))
    return (
        scored.groupBy(_present_or_null("brand").alias("brand"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("label") > 0).alias("positives"),
            F.avg("probability").alias("mean_probability"),
        )
    )


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the current FTRL model's margins over trainable impressions."""
    scored = scored_impressions(spark, data_dir, keep=("label",))
    return evaluation.approx_quantiles(scored, "margin", MARGIN_QUANTILES)


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the current FTRL model over impressions labelled 0/1 (binned scores)."""
    scored = scored_impressions(spark, data_dir, keep=("label",)).where(
        logistic.is_binary_label("label")
    )
    return evaluation.binned_auc(scored)


def _requests(spark, data_dir) -> DataFrame:
    return requests.latest_requests(common.score_requests(spark, data_dir))


def score_requests_with(model: DataFrame, reqs: DataFrame, keep=("request_id",)) -> DataFrame:
    return scoring.score_rows(requests.encoded_requests(reqs, *keep), model, list(keep))


def score_with_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability over all requests under each line's current version."""
    saved = common.saved_models(spark, data_dir)
    reqs = _requests(spark, data_dir)
    parts = []
    for name, at in sorted(model_store.latest_versions(saved).items()):
        model = model_store.version_rows(saved, {name: at})
        scored = score_requests_with(model, reqs)
        parts.append(scored.agg(
            F.lit(name).alias("model_name"),
            F.count(F.lit(1)).alias("requests"),
            F.avg("probability").alias("mean_probability"),
        ))
    return _union(spark, parts, "model_name string, requests bigint, mean_probability double")


def _union(spark, parts, schema) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def request_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's probability and the field values that raise and lower it most.

    Of equal weights the smallest token is named; NULL if no token moves the score that way.
    """
    encoded = requests.encoded_requests(_requests(spark, data_dir), "request_id")
    tokens_of = encoded.select("request_id", F.explode("tokens").alias("feature"))
    weighed = tokens_of.join(scoring.state_lookup(common.ftrl_line(spark, data_dir)), "feature", "left")
    weight, named = F.col("_w"), F.col("feature") != tokens.BIAS
    scored = weighed.groupBy("request_id").agg(
        logistic.sigmoid(F.coalesce(F.sum(weight), F.lit(0.0))).alias("probability"),
        F.min(F.when(named & (weight > 0), F.struct(-weight, "feature"))).alias("up"),
        F.min(F.when(named & (weight < 0), F.struct(weight, "feature"))).alias("down"))
    return scored.select("request_id", "probability", F.col("up.feature").alias("raised_by"), F.col("down.feature").alias("lowered_by"))


def top_scored_requests(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k requests most likely to click under the current FTRL model."""
    scored = score_requests_with(common.ftrl_line(spark, data_dir), _requests(spark, data_dir))
    top = scored.orderBy(F.col("probability").desc(), F.col("request_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("probability").desc(), F.col("request_id")))
    return top.select(rank.cast("int").alias("rank"), "request_id", "probability")


def _request_occurrences(reqs: DataFrame) -> DataFrame:
    enc = requests.encoded_requests(reqs, "request_id")
    return occ_ops.feature_occurrences(enc, "request_id")


def unknown_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field position: request tokens, those unknown to the current FTRL model, cold requests."""
    occ = _request_occurrences(_requests(spark, data_dir))
    known = scoring.attach_state(occ, common.ftrl_line(spark, data_dir)).withColumn(
        "field_pos", tokens.token_position("feature")
    )
    fields = known.where(F.col("field_pos").isNotNull())
    per_request = known.groupBy("request_id").agg(
        F.count_if(F.col("known") & F.col("field_pos").isNotNull()).alias("_known")
    )
    cold = per_request.where(F.col("_known") == 0).count()
    return (
        fields.groupBy("field_pos")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_if(~F.col("known")).alias("unknown"),
        )
        .select(
            "field_pos", "occurrences", "unknown",
            (F.col("unknown") / F.col("occurrences")).alias("unknown_share"),
            F.lit(cold).cast("bigint").alias("cold_requests"),
        )
    )


def request_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model line: requests, requests with a known non-bias token, token coverage."""
    saved = common.saved_models(spark, data_dir)
    occ = _request_occurrences(_requests(spark, data_dir))
    parts = []
    for name, at in sorted(model_store.latest_versions(saved).items()):
        model = model_store.version_rows(saved, {name: at})
        known = scoring.attach_state(occ, model)
        non_bias = F.col("feature") != F.lit(tokens.BIAS)
        per_request = known.groupBy("request_id").agg(
            F.count_if(non_bias).alias("_tokens"),
            F.count_if(non_bias & F.col("known")).alias("_known"),
        )
        parts.append(per_request.agg(
            F.lit(name).alias("model_name"),
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("_known") > 0).alias("covered_requests"),
            F.try_divide(F.sum("_known").cast("double"), F.sum("_tokens")).alias("token_coverage"),
        ))
    return _union(spark, parts,
                  "model_name string, requests bigint, covered_requests bigint, token_coverage double")


def request_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request day and model line: requests and mean probability under its current version.

    Requests are one per id (the latest copy) and are counted on the UTC date
    of that copy's time.
    """
    saved = common.saved_models(spark, data_dir)
    reqs = _requests(spark, data_dir).withColumn("day", times.day_of("requested_at"))
    parts = []
    for name, at in sorted(model_store.latest_versions(saved).items()):
        model = model_store.version_rows(saved, {name: at})
        scored = score_requests_with(model, reqs, ("request_id", "day"))
        parts.append(scored.groupBy("day").agg(
            F.count(F.lit(1)).alias("requests"),
            F.avg("probability").alias("mean_probability"),
        ).select("day", F.lit(name).alias("model_name"), "requests", "mean_probability"))
    return _union(spark, parts,
                  "day date, model_name string, requests bigint, mean_probability double")


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per twentieth of predicted probability under the current FTRL model."""
    scored = score_requests_with(common.ftrl_line(spark, data_dir), _requests(spark, data_dir))
    return evaluation.histogram(scored, 20, "requests")


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what the queries above return.

def _scored_sql(line: str = common.FTRL_LINE, extra: str = "") -> str:
    """CTEs up to ``sp``: one row per trainable impression with margin ``margin``, ``p``."""
    cols = "".join(f", any_value(o.{c}) AS {c}" for c in extra.split(",") if c)
    return f"""{common.EXAMPLES_SQL}, {common.CURRENT_SQL}, {common.current_line_sql(line)},
occx AS (SELECT o.*, e.event_time, e.item_group, e.brand FROM occ o JOIN ex e USING (rid)),
sc AS (SELECT o.rid, any_value(o.event_id) AS event_id, any_value(o.label) AS label{cols},
              sum(coalesce(m.weight, 0)) AS margin,
              sum(abs(coalesce(m.weight, 0))) AS abs_sum,
              sum(coalesce(m.weight, 0) * coalesce(m.weight, 0)) AS sq_sum
       FROM occx o LEFT JOIN m USING (feature) GROUP BY o.rid),
sp AS (SELECT *, 1 / (1 + exp(-margin)) AS p FROM sc)"""


def _loss_sql(c: float = 1.0) -> str:
    return (f"CASE WHEN label > 0 THEN -{c!r} * ln(greatest(p, 1e-20)) "
            f"ELSE -ln(greatest(1 - p, 1e-20)) END")


ATTACH_STATE_SQL = f"""
WITH {common.EXAMPLES_SQL}, {common.CURRENT_SQL}, {common.current_line_sql(common.FTRL_LINE)}
SELECT o.event_id, o.feature, coalesce(m.weight, 0) AS weight, coalesce(m.b, 0) AS n,
       coalesce(m.c, 0) AS z, m.feature IS NOT NULL AS known
FROM occ o LEFT JOIN m USING (feature)"""

SCORE_EXAMPLES_SQL = f"""
WITH {_scored_sql()}
SELECT event_id, label, margin, p AS probability FROM sp"""

EXAMPLE_LOG_LOSS_SQL = f"""
WITH {_scored_sql()}
SELECT event_id, label, {_loss_sql(2.0)} AS loss FROM sp"""

EXAMPLE_GRADIENT_SQL = f"""
WITH {_scored_sql()}
SELECT event_id, label, CASE WHEN label > 0 THEN 2.0 * (p - label) ELSE p - label END AS gradient
FROM sp"""

MEAN_LOG_LOSS_SQL = f"""
WITH {_scored_sql()}
SELECT CAST(count(*) AS BIGINT) AS rows, avg({_loss_sql()}) AS loss FROM sp"""

REGULARIZED_LOSS_SQL = f"""
WITH {_scored_sql(common.ADADELTA_LINE)}
SELECT CAST(count(*) AS BIGINT) AS rows,
       avg({_loss_sql()} + 0.01 * abs_sum + 0.5 * 0.01 * sq_sum) AS loss FROM sp"""

LOSS_BY_DAY_SQL = f"""
WITH {_scored_sql(extra="event_time")}
SELECT CAST(event_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       avg({_loss_sql()}) AS loss FROM sp GROUP BY 1"""

LOSS_BY_GROUP_SQL = f"""
WITH {_scored_sql(extra="item_group")}
SELECT CASE WHEN item_group <> '' THEN item_group END AS item_group,
       CAST(count(*) AS BIGINT) AS rows, CAST(count_if(label > 0) AS BIGINT) AS positives,
       avg({_loss_sql()}) AS loss FROM sp GROUP BY 1"""

CALIBRATION_BY_BUCKET_SQL = f"""
WITH {_scored_sql(extra="event_time")}
SELECT CAST(least(floor(10 * p), 9) AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS rows,
       avg(p) AS mean_probability, avg(CASE WHEN label > 0 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM sp WHERE event_time >= TIMESTAMP '{common.HOLDOUT_START}' GROUP BY 1"""

CTR_VS_PREDICTION_BY_BRAND_SQL = f"""
WITH {_scored_sql(extra="brand")}
SELECT CASE WHEN brand <> '' THEN brand END AS brand, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(label > 0) AS BIGINT) AS positives, avg(p) AS mean_probability
FROM sp GROUP BY 1"""

_REQUEST_SCORES_SQL = f"""{common.REQUESTS_SQL}, {common.CURRENT_SQL},
rs AS (SELECT r.request_id, l.model_name, sum(coalesce(c.weight, 0)) AS margin
       FROM rocc r CROSS JOIN (SELECT DISTINCT model_name FROM cur) l
       LEFT JOIN cur c ON c.model_name = l.model_name AND c.feature = r.feature
       GROUP BY ALL),
rp AS (SELECT *, 1 / (1 + exp(-margin)) AS p FROM rs)"""

SCORE_WITH_ALL_MODELS_SQL = f"""
WITH {_REQUEST_SCORES_SQL}
SELECT model_name, CAST(count(*) AS BIGINT) AS requests, avg(p) AS mean_probability
FROM rp GROUP BY 1"""

REQUEST_SCORE_REASONS_SQL = f"""
WITH {common.REQUESTS_SQL}, {common.CURRENT_SQL}, {common.current_line_sql(common.FTRL_LINE)},
w AS (SELECT request_id, feature, coalesce(weight, 0) AS weight FROM rocc LEFT JOIN m USING (feature))
SELECT request_id, 1 / (1 + exp(-sum(weight))) AS probability,
       first(feature ORDER BY weight DESC, feature) FILTER (weight > 0 AND feature <> 'bias') AS raised_by,
       first(feature ORDER BY weight, feature) FILTER (weight < 0 AND feature <> 'bias') AS lowered_by
FROM w GROUP BY request_id"""

TOP_SCORED_REQUESTS_SQL = f"""
WITH {_REQUEST_SCORES_SQL}
SELECT CAST(row_number() OVER (ORDER BY p DESC, request_id) AS INTEGER) AS rank,
       request_id, p AS probability
FROM rp WHERE model_name = '{common.FTRL_LINE}'
ORDER BY p DESC, request_id LIMIT 100"""

PROBABILITY_HISTOGRAM_SQL = f"""
WITH {_REQUEST_SCORES_SQL},
b AS (SELECT CAST(least(floor(20 * p), 19) AS INTEGER) AS bin FROM rp
      WHERE model_name = '{common.FTRL_LINE}')
SELECT bin, bin / 20.0 AS low, CAST(count(*) AS BIGINT) AS requests FROM b GROUP BY bin"""

UNKNOWN_TOKEN_RATE_SQL = f"""
WITH {common.REQUESTS_SQL}, {common.CURRENT_SQL}, {common.current_line_sql(common.FTRL_LINE)},
k AS (SELECT r.request_id, r.feature, m.feature IS NOT NULL AS known,
             CASE WHEN r.feature <> 'bias' THEN CAST(split_part(r.feature, '#', 1) AS INTEGER)
             END AS field_pos
      FROM rocc r LEFT JOIN m USING (feature)),
cold AS (SELECT count(*) AS n FROM (
           SELECT request_id FROM k GROUP BY 1
           HAVING count_if(known AND field_pos IS NOT NULL) = 0))
SELECT field_pos, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count_if(NOT known) AS BIGINT) AS unknown,
       count_if(NOT known) / count(*) AS unknown_share,
       CAST((SELECT n FROM cold) AS BIGINT) AS cold_requests
FROM k WHERE field_pos IS NOT NULL GROUP BY 1"""

REQUEST_MODEL_COVERAGE_SQL = f"""
WITH {common.REQUESTS_SQL}, {common.CURRENT_SQL},
k AS (SELECT r.request_id, l.model_name, r.feature <> 'bias' AS non_bias,
             c.feature IS NOT NULL AS known
      FROM rocc r CROSS JOIN (SELECT DISTINCT model_name FROM cur) l
      LEFT JOIN cur c ON c.model_name = l.model_name AND c.feature = r.feature),
per AS (SELECT model_name, request_id, count_if(non_bias) AS toks,
               count_if(non_bias AND known) AS kn FROM k GROUP BY ALL)
SELECT model_name, CAST(count(*) AS BIGINT) AS requests,
       CAST(count_if(kn > 0) AS BIGINT) AS covered_requests,
       CASE WHEN sum(toks) > 0 THEN sum(kn) / sum(toks) END AS token_coverage
FROM per GROUP BY 1"""

REQUEST_SCORE_DRIFT_SQL = f"""
WITH {_REQUEST_SCORES_SQL}
SELECT CAST(req.requested_at AS DATE) AS day, rp.model_name, CAST(count(*) AS BIGINT) AS requests,
       avg(rp.p) AS mean_probability
FROM rp JOIN req USING (request_id) GROUP BY 1, 2"""
