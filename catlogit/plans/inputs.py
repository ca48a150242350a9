"""Input preparation, validation and profiling of the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.functions import logistic, times, tokens
from catlogit.operators import occurrences as occ_ops
from catlogit.plans import common
from catlogit.sources import impressions, packed_lines, requests, run_configs

FIELDS = tokens.IMPRESSION_FIELDS
TEXT_FIELDS = FIELDS[:3]


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions in the trainer's packed form: event_id, label, features."""
    return impressions.labeled_examples(common.impression_log(spark, data_dir))


def packed_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per packed line: position count, usable label, eight positions, stray spaces or '#'."""
    return packed_lines.validate_lines(common.labeled_lines(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every impression row as its token list."""
    return impressions.encoded(common.impression_log(spark, data_dir), "event_id")


def encode_packed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every packed line as its token list, positions of empty fields kept."""
    return packed_lines.encode_lines(common.labeled_lines(spark, data_dir), "line_id")


def _occurrences(spark, data_dir) -> DataFrame:
    log = impressions.trainable(common.impression_log(spark, data_dir))
    return occ_ops.feature_occurrences(impressions.encoded(log, "event_id", "label"),
                                       "event_id", "label")


def feature_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per trainable impression and active token: event_id, label, feature."""
    return _occurrences(spark, data_dir)


def admit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences after admission: unknown tokens of fields with a rate are thinned.

    Vocabulary: the current ctr_ftrl_daily model.  Rates: the valid rates of
    the admission run (one per field).
    """
    log = impressions.trainable(common.impression_log(spark, data_dir))
    ex = impressions.encoded(log, "event_id").withColumn(
        "_example", F.monotonically_increasing_id()
    )
    occ = occ_ops.feature_occurrences(ex, "_example", "event_id")
    rates = run_configs.admission_rates_of_run(
        common.admission_rates(spark, data_dir), common.ADMISSION_RUN
    )
    kept = occ_ops.admit_features(occ, common.ftrl_line(spark, data_dir), rates, "_example",
                                  seed=common.ADMISSION_RUN)
    return kept.select("event_id", "feature")


def label_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression rows whose label cannot train, with the reason."""
    return impressions.label_quarantine(common.impression_log(spark, data_dir))


def token_counts(occ: DataFrame) -> DataFrame:
    """Per token: examples containing it and those with a positive label."""
    return occ.groupBy("feature").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if(F.col("label") > 0).alias("positives"),
    )


def feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and positive occurrences of every token of the trainable impressions."""
    return token_counts(_occurrences(spark, data_dir))


def rare_feature_report(spark: SparkSession, data_dir: str, rare_below: int = 5) -> DataFrame:
    """Per field position: tokens, rare tokens (fewer than 5 examples) and their occurrences."""
    counts = token_counts(_occurrences(spark, data_dir)).where(F.col("feature") != tokens.BIAS)
    rare = F.col("occurrences") < rare_below
    return (
        counts.withColumn("field_pos", tokens.token_position("feature"))
        .groupBy("field_pos")
        .agg(
            F.count(F.lit(1)).alias("tokens"),
            F.count_if(rare).alias("rare_tokens"),
            F.coalesce(F.sum(F.when(rare, F.col("occurrences"))), F.lit(0)).cast("bigint")
            .alias("rare_occurrences"),
        )
    )


def _field_values(log: DataFrame, fields, *keep) -> DataFrame:
    """One row per (row, field): ``keep``, field_pos, value (text)."""
    pairs = F.array(
        *[
            F.struct(F.lit(k).alias("field_pos"), tokens.field_text(c).alias("value"))
            for k, c in enumerate(fields, start=1)
        ]
    )
    return log.select(*keep, F.inline(pairs))


def packing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field values holding ',' (shifts positions) or '#' (blurs token text)."""
    vals = _field_values(common.impression_log(spark, data_dir), TEXT_FIELDS, "event_id")
    problem = (
        F.when(F.col("value").contains(","), F.lit("comma"))
        .when(F.col("value").contains("#"), F.lit("hash"))
    )
    return vals.select("event_id", "field_pos", "value", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def dedupe_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids present more than once: copies, ingest spread, whether all copies are equal."""
    log = common.impression_log(spark, data_dir)
    # Two hash aggregations: distinct rows (NULLs and NaN group as equal), then
    # per event id the number of distinct rows and of copies.
    variants = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy("event_id")
        .agg(
            F.sum("_n").alias("copies"),
            F.min("ingest_time").alias("first_ingest"),
            F.max("ingest_time").alias("last_ingest"),
            (F.count(F.lit(1)) == 1).alias("identical"),
        )
        .where(F.col("copies") > 1)
    )


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: rows, rows over an hour late, rows ingested early, max lag in seconds."""
    log = common.impression_log(spark, data_dir)
    lag = times.epoch_micros("ingest_time") - times.epoch_micros("event_time")
    return (
        log.select(times.day_of("event_time").alias("day"), lag.alias("_lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_lag") > 3_600_000_000).alias("late_rows"),
            F.count_if(F.col("_lag") < 0).alias("early_rows"),
            (F.max("_lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
        )
    )


def field_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many packed lines have each number of positions."""
    lines = common.labeled_lines(spark, data_dir)
    return (
        lines.select(tokens.packed_field_count("features").alias("n_fields"))
        .groupBy("n_fields")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def item_daily_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed daily click rate per item (exact text; NULL and '' as one NULL item)."""
    log = common.impression_log(spark, data_dir).where(logistic.is_binary_label("label"))
    item = F.when(tokens.is_present("item"), F.col("item"))
    return (
        log.select(times.day_of("event_time").alias("day"), item.alias("item"), "label")
        .groupBy("day", "item")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.count_if(F.col("label") == 1.0).alias("clicks"),
        )
        .withColumn("ctr", F.col("clicks") / F.col("impressions"))
    )


def approx_distinct_tokens_per_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per model field (HyperLogLog++, 1% relative error)."""
    vals = _field_values(common.impression_log(spark, data_dir), FIELDS)
    present = vals.where(F.col("value").isNotNull() & (F.col("value") != ""))
    return present.groupBy("field_pos").agg(
        F.approx_count_distinct("value", rsd=0.01).cast("bigint").alias("distinct_values")
    )


def approx_heavy_tokens(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Tokens carrying at least ``share`` of all token occurrences, with their counts.

    Counting every token is one partially aggregated shuffle; the total is a
    single scalar, so the cut is a plain filter on a literal.
    """
    log = common.impression_log(spark, data_dir)
    occ = occ_ops.feature_occurrences(impressions.encoded(log)).where(
        F.col("feature") != tokens.BIAS
    )
    counts = occ.groupBy("feature").agg(F.count(F.lit(1)).alias("occurrences"))
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    return counts.where(F.col("occurrences") >= F.lit(share * total))


def request_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retried requests: copies, first and last time, whether the fields agree."""
    return requests.retry_report(common.score_requests(spark, data_dir))


def validate_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's settings against the rules' allowed ranges."""
    return run_configs.validate_run_configs(common.run_configs(spark, data_dir))


def validate_admission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission rate rows with validity: known run, position 1..6, rate in [0, 1]."""
    return run_configs.validate_admission_rates(
        common.admission_rates(spark, data_dir), common.run_configs(spark, data_dir)
    )



# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what the queries above return.

LABELED_EXAMPLES_SQL = """
SELECT event_id, label,
       concat_ws(',', coalesce(item, ''), coalesce(item_group, ''), coalesce(brand, ''),
                 coalesce(CAST(flag_a AS VARCHAR), ''), coalesce(CAST(flag_b AS VARCHAR), ''),
                 coalesce(CAST(flag_c AS VARCHAR), '')) AS features
FROM impression_log"""

PACKED_LINE_VALIDATION_SQL = r"""
SELECT line_id,
       CAST(CASE WHEN features IS NULL OR features = '' THEN 0
            ELSE len(string_split(features, ',')) END AS INTEGER) AS n_fields,
       coalesce(label IN (0.0, 1.0), false) AS label_ok,
       coalesce(CASE WHEN features IS NULL OR features = '' THEN 0
                ELSE len(string_split(features, ',')) END = 8, false) AS fields_ok,
       coalesce(len(list_filter(string_split(coalesce(features, ''), ','),
                lambda x: regexp_matches(x, '^\s|\s$'))) > 0, false) AS has_space,
       coalesce(contains(features, '#'), false) AS has_hash
FROM labeled_lines"""

FEATURE_OCCURRENCES_SQL = f"""
WITH {common.EXAMPLES_SQL}
SELECT event_id, label, feature FROM occ"""

LABEL_QUARANTINE_SQL = """
SELECT event_id, ingest_time, label,
       CASE WHEN label IS NULL THEN 'null' WHEN (CAST(label AS VARCHAR) ILIKE '%nan%') THEN 'nan'
            ELSE 'out_of_range' END AS reason
FROM impression_log
WHERE label IS NULL OR (CAST(label AS VARCHAR) ILIKE '%nan%') OR label NOT IN (0.0, 1.0)"""

FEATURE_COUNTS_SQL = f"""
WITH {common.EXAMPLES_SQL}
SELECT feature, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count_if(label > 0) AS BIGINT) AS positives
FROM occ GROUP BY feature"""

RARE_FEATURE_REPORT_SQL = f"""
WITH {common.EXAMPLES_SQL},
counts AS (SELECT feature, count(*) AS n FROM occ WHERE feature <> 'bias' GROUP BY feature)
SELECT CAST(split_part(feature, '#', 1) AS INTEGER) AS field_pos,
       CAST(count(*) AS BIGINT) AS tokens,
       CAST(count_if(n < 5) AS BIGINT) AS rare_tokens,
       CAST(coalesce(sum(CASE WHEN n < 5 THEN n END), 0) AS BIGINT) AS rare_occurrences
FROM counts GROUP BY 1"""

PACKING_CONFLICTS_SQL = """
WITH v AS (
  SELECT event_id, 1 AS field_pos, item AS value FROM impression_log
  UNION ALL SELECT event_id, 2, item_group FROM impression_log
  UNION ALL SELECT event_id, 3, brand FROM impression_log)
SELECT event_id, field_pos, value,
       CASE WHEN contains(value, ',') THEN 'comma' ELSE 'hash' END AS problem
FROM v WHERE contains(value, ',') OR contains(value, '#')"""

DEDUPE_IMPRESSIONS_SQL = """
WITH d AS (SELECT event_id, count(*) AS variants FROM (SELECT DISTINCT * FROM impression_log)
           GROUP BY event_id)
SELECT event_id, CAST(count(*) AS BIGINT) AS copies, min(ingest_time) AS first_ingest,
       max(ingest_time) AS last_ingest, any_value(d.variants) = 1 AS identical
FROM impression_log JOIN d USING (event_id)
GROUP BY event_id HAVING count(*) > 1"""

LATE_ARRIVAL_SUMMARY_SQL = """
WITH l AS (SELECT CAST(event_time AS DATE) AS day,
                  epoch_us(ingest_time) - epoch_us(event_time) AS lag FROM impression_log)
SELECT day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(lag > 3600000000) AS BIGINT) AS late_rows,
       CAST(count_if(lag < 0) AS BIGINT) AS early_rows,
       CAST(trunc(max(lag) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY day"""

FIELD_COUNT_PROFILE_SQL = """
SELECT CAST(CASE WHEN features IS NULL OR features = '' THEN 0
            ELSE len(string_split(features, ',')) END AS INTEGER) AS n_fields,
       CAST(count(*) AS BIGINT) AS lines
FROM labeled_lines GROUP BY 1"""

ITEM_DAILY_CTR_SQL = """
SELECT CAST(event_time AS DATE) AS day, CASE WHEN item <> '' THEN item END AS item,
       CAST(count(*) AS BIGINT) AS impressions, CAST(count_if(label = 1.0) AS BIGINT) AS clicks,
       count_if(label = 1.0) / count(*) AS ctr
FROM impression_log WHERE label IN (0.0, 1.0) GROUP BY 1, 2"""

REQUEST_RETRY_REPORT_SQL = """
WITH d AS (SELECT request_id, count(*) AS variants FROM (
             SELECT DISTINCT request_id, item, item_group, brand, flag_a, flag_b, flag_c
             FROM score_requests) GROUP BY request_id)
SELECT request_id, CAST(count(*) AS BIGINT) AS copies, min(requested_at) AS first_at,
       max(requested_at) AS last_at, any_value(d.variants) = 1 AS same_fields
FROM score_requests JOIN d USING (request_id)
GROUP BY request_id HAVING count(*) > 1"""

VALIDATE_ADMISSION_RATES_SQL = """
SELECT r.run_id, r.field_pos, r.rate,
       coalesce(r.run_id IN (SELECT run_id FROM run_configs)
                AND r.field_pos BETWEEN 1 AND 6
                AND NOT (CAST(r.rate AS VARCHAR) ILIKE '%nan%') AND r.rate >= 0 AND r.rate <= 1, false) AS valid
FROM admission_rates r"""
