"""Analyses of saved models: registry view, export, round trip, diffs and summaries."""

from __future__ import annotations

from collections import defaultdict
from typing import Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catlogit.functions import times, tokens
from catlogit.operators import training
from catlogit.plans import common
from catlogit.session import new_run_dir, written
from catlogit.sources import model_store
from catlogit.sources.published import PublishedTable


def truncate_model(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """The current ctr_ftrl_daily model without weights of |w| <= 0.01."""
    return training.truncate_model(common.ftrl_line(spark, data_dir), threshold)


def export_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ctr_ftrl_daily model as ``feature, "weight,n,z"`` text."""
    return model_store.export_model(common.ftrl_line(spark, data_dir), "ftrl")


def load_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved version as typed state; unreadable or conflicting rows quarantined.

    The quarantine is written as parquet to a fresh run folder.
    """
    parsed, quarantine = model_store.parse_saved_models(common.saved_models(spark, data_dir))
    quarantine.write.parquet(new_run_dir(spark, "saved-model-quarantine") + "/quarantine")
    return parsed.select("model_name", "saved_at", "feature", "rule", "run_id",
                         "weight", "b", "c")


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current ctr_ftrl_daily model to a folder and read it back."""
    path = new_run_dir(spark, "model-save-load") + "/model"
    model_store.save_model(common.ftrl_line(spark, data_dir), path)
    return model_store.load_model(spark, path)


def latest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model line: current version, its rule and run, usable features, version count."""
    saved = common.saved_models(spark, data_dir)
    latest = model_store.latest_versions(saved)
    listing = saved.groupBy("model_name").agg(
        F.max("saved_at").alias("saved_at"),
        F.count_distinct("saved_at").alias("versions"),
    )
    current = model_store.version_rows(saved, latest)
    sizes = current.groupBy("model_name").agg(F.count(F.lit(1)).alias("features"))
    origin = (
        saved.join(listing.select("model_name", "saved_at"), ["model_name", "saved_at"], "left_semi")
        .groupBy("model_name")
        .agg(F.min("rule").alias("rule"), F.min("run_id").alias("run_id"))
    )
    return (
        listing.join(origin, "model_name", "left")
        .join(sizes, "model_name", "left")
        .select(
            "model_name", "saved_at", "rule", "run_id",
            F.coalesce(F.col("features"), F.lit(0)).cast("bigint").alias("features"),
            "versions",
        )
    )


def model_diff(spark: SparkSession, data_dir: str, line: str = common.FTRL_LINE) -> DataFrame:
    """Features added, removed or reweighted between a line's two latest versions.

    With a single version every feature counts as added.
    """
    saved = common.saved_models(spark, data_dir)
    newest = model_store.version_times(saved, line, 2)
    new = model_store.version_rows(saved, {line: at for at in newest[:1]}).select(
        "feature", F.col("weight").alias("new_weight"))
    old = model_store.version_rows(saved, {line: at for at in newest[1:]}).select(
        "feature", F.col("weight").alias("old_weight"))
    j = old.join(new, "feature", "full_outer")
    change = (
        F.when(F.col("old_weight").isNull(), F.lit("added"))
        .when(F.col("new_weight").isNull(), F.lit("removed"))
        .when(F.col("old_weight") != F.col("new_weight"), F.lit("changed"))
    )
    return j.select("feature", change.alias("change"), "old_weight", "new_weight").where(
        F.col("change").isNotNull()
    )


def top_weighted_features(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k largest positive and k most negative weights of the current FTRL model.

    Each side is a take-ordered (per-partition top k, then a merge of k rows
    per partition), so no task sees more than k rows per partition.
    """
    model = common.ftrl_line(spark, data_dir)
    pos = (model.where(F.col("weight") > 0).orderBy(F.col("weight").desc(), F.col("feature"))
           .limit(k).withColumn("direction", F.lit("positive")))
    neg = (model.where(F.col("weight") < 0).orderBy(F.col("weight"), F.col("feature"))
           .limit(k).withColumn("direction", F.lit("negative")))
    both = pos.unionByName(neg)
    order = F.when(F.col("direction") == "positive", -F.col("weight")).otherwise(F.col("weight"))
    rank = F.row_number().over(Window.partitionBy("direction").orderBy(order, F.col("feature")))
    return both.select("direction", rank.cast("int").alias("rank"), "feature", "weight")


def per_field_weight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model line and field of its current version: size and weight spread."""
    rows = model_store.current_versions(common.saved_models(spark, data_dir))
    return (
        rows.withColumn("field", tokens.token_field("feature"))
        .groupBy("model_name", "field")
        .agg(
            F.count(F.lit(1)).alias("features"),
            F.count_if(F.col("weight") == 0.0).alias("zero_weights"),
            F.avg(F.abs("weight")).alias("mean_abs_weight"),
            F.max(F.abs("weight")).alias("max_abs_weight"),
        )
    )


def model_zero_weight_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model line's current version: features and the share with weight exactly 0."""
    rows = model_store.current_versions(common.saved_models(spark, data_dir))
    return (
        rows.groupBy("model_name")
        .agg(
            F.count(F.lit(1)).alias("features"),
            F.count_if(F.col("weight") == 0.0).alias("zero_weight"),
            F.max(F.abs("weight")).alias("max_abs_weight"),
        )
        .select("model_name", "features", "zero_weight",
                (F.col("zero_weight") / F.col("features")).alias("zero_share"), "max_abs_weight")
    )


def feature_weight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model line and feature, its weight in every saved version and the change.

    Usable rows of every version (readable single state, weight not NaN);
    ``previous_weight`` is the feature's weight in the line's preceding
    version that has it.  The window groups one feature's versions, so no
    task holds more rows than a feature has versions.
    """
    parsed, _ = model_store.parse_saved_models(common.saved_models(spark, data_dir))
    rows = parsed.where(~F.isnan("weight"))
    by_feature = Window.partitionBy("model_name", "feature").orderBy("saved_at")
    return rows.select(
        "model_name", "feature", "saved_at", "weight",
        F.lag("weight").over(by_feature).alias("previous_weight"),
    ).withColumn("change", F.col("weight") - F.col("previous_weight"))


def safe_model_publish_job(spark: SparkSession, data_dir: str, output_dir: Optional[str] = None) -> DataFrame:
    """What readers see while the publication of every line's latest version is broken off.

    All versions are published in order to the table ``models`` below the output folder.
    The latest ones break off after part of their rows, so readers still see the versions
    before them, whole; a line's first version is not seen at all.  They are then published again, to the end.
    """
    saved = common.saved_models(spark, data_dir)
    usable = model_store.parse_saved_models(saved)[0].where(~F.isnan("weight")).select("model_name", "feature", "saved_at", "weight", "b", "c")
    usable = written(usable, "usable-models")
    versions = defaultdict(list)
    for r in saved.select("model_name", "saved_at").dropna().distinct().orderBy("saved_at").collect():
        versions[r.model_name].append(usable.where((F.col("model_name") == r.model_name) & (F.col("saved_at") == times.ntz(r.saved_at))))
    table = PublishedTable(spark, f"{output_dir or new_run_dir(spark, 'safe-model-publish')}/models", usable.schema)
    for name, (*earlier, latest) in versions.items():
        for version in earlier:
            table.replace({name: version})
        table.write(latest.where(F.pmod(F.xxhash64("feature"), F.lit(2)) == 0))
    seen = table.read()
    table.replace({name: latest for name, (*_, latest) in versions.items()})
    return seen


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what the queries above return.

TRUNCATE_MODEL_SQL = f"""
WITH {common.CURRENT_SQL}, {common.current_line_sql(common.FTRL_LINE)}
SELECT feature, weight, b AS n, c AS z FROM m WHERE abs(weight) > 0.01"""

LOAD_SAVED_MODEL_SQL = f"""
WITH {common.PARSED_SQL}
SELECT model_name, saved_at, feature, rule, run_id, weight, b, c FROM parsed"""

MODEL_SAVE_LOAD_SQL = f"""
WITH {common.CURRENT_SQL}, {common.current_line_sql(common.FTRL_LINE)}
SELECT feature, weight, b AS n, c AS z FROM m"""

LATEST_MODEL_VERSIONS_SQL = f"""
WITH {common.CURRENT_SQL},
listing AS (SELECT model_name, max(saved_at) AS saved_at,
                   CAST(count(DISTINCT saved_at) AS BIGINT) AS versions
            FROM saved_models GROUP BY ALL),
origin AS (SELECT s.model_name, min(s.rule) AS rule, min(s.run_id) AS run_id
           FROM saved_models s JOIN listing l USING (model_name, saved_at) GROUP BY ALL),
sizes AS (SELECT model_name, count(*) AS features FROM cur GROUP BY ALL)
SELECT l.model_name, l.saved_at, o.rule, o.run_id,
       CAST(coalesce(z.features, 0) AS BIGINT) AS features, l.versions
FROM listing l LEFT JOIN origin o USING (model_name) LEFT JOIN sizes z USING (model_name)"""

MODEL_DIFF_SQL = f"""
WITH {common.PARSED_SQL},
v AS (SELECT DISTINCT saved_at FROM saved_models WHERE model_name = '{common.FTRL_LINE}'
      ORDER BY saved_at DESC LIMIT 2),
newer AS (SELECT max(saved_at) AS t FROM v), older AS (SELECT min(saved_at) AS t FROM v),
o AS (SELECT feature, weight FROM parsed WHERE model_name = '{common.FTRL_LINE}'
      AND saved_at = (SELECT t FROM older) AND NOT (CAST(weight AS VARCHAR) ILIKE '%nan%')),
n AS (SELECT feature, weight FROM parsed WHERE model_name = '{common.FTRL_LINE}'
      AND saved_at = (SELECT t FROM newer) AND NOT (CAST(weight AS VARCHAR) ILIKE '%nan%')),
j AS (SELECT coalesce(o.feature, n.feature) AS feature, o.weight AS old_weight,
             n.weight AS new_weight FROM o FULL OUTER JOIN n ON o.feature = n.feature)
SELECT feature,
       CASE WHEN old_weight IS NULL THEN 'added' WHEN new_weight IS NULL THEN 'removed'
            ELSE 'changed' END AS change, old_weight, new_weight
FROM j WHERE old_weight IS NULL OR new_weight IS NULL OR old_weight <> new_weight"""

TOP_WEIGHTED_FEATURES_SQL = f"""
WITH {common.CURRENT_SQL}, {common.current_line_sql(common.FTRL_LINE)},
r AS (
  SELECT 'positive' AS direction,
         row_number() OVER (ORDER BY weight DESC, feature) AS rank, feature, weight
  FROM m WHERE weight > 0
  UNION ALL
  SELECT 'negative', row_number() OVER (ORDER BY weight, feature), feature, weight
  FROM m WHERE weight < 0)
SELECT direction, CAST(rank AS INTEGER) AS rank, feature, weight FROM r WHERE rank <= 20"""

PER_FIELD_WEIGHT_SUMMARY_SQL = f"""
WITH {common.CURRENT_SQL}
SELECT model_name, split_part(feature, '#', 1) AS field, CAST(count(*) AS BIGINT) AS features,
       CAST(count_if(weight = 0) AS BIGINT) AS zero_weights,
       avg(abs(weight)) AS mean_abs_weight, max(abs(weight)) AS max_abs_weight
FROM cur GROUP BY 1, 2"""

MODEL_ZERO_WEIGHT_SHARE_SQL = f"""
WITH {common.CURRENT_SQL}
SELECT model_name, CAST(count(*) AS BIGINT) AS features,
       CAST(count_if(weight = 0) AS BIGINT) AS zero_weight,
       count_if(weight = 0) / count(*) AS zero_share, max(abs(weight)) AS max_abs_weight
FROM cur GROUP BY 1"""

FEATURE_WEIGHT_HISTORY_SQL = f"""
WITH {common.PARSED_SQL},
ok AS (SELECT * FROM parsed WHERE NOT (CAST(weight AS VARCHAR) ILIKE '%nan%'))
SELECT model_name, feature, saved_at, weight,
       lag(weight) OVER (PARTITION BY model_name, feature ORDER BY saved_at) AS previous_weight,
       weight - lag(weight) OVER (PARTITION BY model_name, feature ORDER BY saved_at) AS change
FROM ok"""

SAFE_MODEL_PUBLISH_JOB_SQL = f"""
WITH {common.PARSED_SQL},
versions AS (SELECT model_name, saved_at, row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC) AS age
             FROM (SELECT DISTINCT model_name, saved_at FROM saved_models))
SELECT model_name, feature, saved_at, weight, b, c FROM parsed JOIN versions USING (model_name, saved_at)
WHERE age = 2 AND NOT (CAST(weight AS VARCHAR) ILIKE '%nan%')"""
