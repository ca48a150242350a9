"""Each query with an SQL statement of its result returns what DuckDB computes from it."""

import pytest

from catlogit.plans import features, inputs, jobs, models, preparation, scoring, selection, training
from catlogit.streaming import jobs as streams

from sqlcheck import compare, duckdb_rows

CASES = {
    "labeled_examples": (inputs.labeled_examples, inputs.LABELED_EXAMPLES_SQL),
    "packed_line_validation": (inputs.packed_line_validation, inputs.PACKED_LINE_VALIDATION_SQL),
    "feature_occurrences": (inputs.feature_occurrences, inputs.FEATURE_OCCURRENCES_SQL),
    "label_quarantine": (inputs.label_quarantine, inputs.LABEL_QUARANTINE_SQL),
    "feature_counts": (inputs.feature_counts, inputs.FEATURE_COUNTS_SQL),
    "rare_feature_report": (inputs.rare_feature_report, inputs.RARE_FEATURE_REPORT_SQL),
    "packing_conflicts": (inputs.packing_conflicts, inputs.PACKING_CONFLICTS_SQL),
    "dedupe_impressions": (inputs.dedupe_impressions, inputs.DEDUPE_IMPRESSIONS_SQL),
    "late_arrival_summary": (inputs.late_arrival_summary, inputs.LATE_ARRIVAL_SUMMARY_SQL),
    "field_count_profile": (inputs.field_count_profile, inputs.FIELD_COUNT_PROFILE_SQL),
    "item_daily_ctr": (inputs.item_daily_ctr, inputs.ITEM_DAILY_CTR_SQL),
    "request_retry_report": (inputs.request_retry_report, inputs.REQUEST_RETRY_REPORT_SQL),
    "validate_admission_rates": (inputs.validate_admission_rates,
                                 inputs.VALIDATE_ADMISSION_RATES_SQL),
    "truncate_model": (models.truncate_model, models.TRUNCATE_MODEL_SQL),
    "load_saved_model": (models.load_saved_model, models.LOAD_SAVED_MODEL_SQL),
    "model_save_load": (models.model_save_load, models.MODEL_SAVE_LOAD_SQL),
    "latest_model_versions": (models.latest_model_versions, models.LATEST_MODEL_VERSIONS_SQL),
    "model_diff": (models.model_diff, models.MODEL_DIFF_SQL),
    "top_weighted_features": (models.top_weighted_features, models.TOP_WEIGHTED_FEATURES_SQL),
    "per_field_weight_summary": (models.per_field_weight_summary,
                                 models.PER_FIELD_WEIGHT_SUMMARY_SQL),
    "model_zero_weight_share": (models.model_zero_weight_share,
                                models.MODEL_ZERO_WEIGHT_SHARE_SQL),
    "feature_weight_history": (models.feature_weight_history, models.FEATURE_WEIGHT_HISTORY_SQL),
    "attach_state": (scoring.attach_state, scoring.ATTACH_STATE_SQL),
    "score_examples": (scoring.score_examples, scoring.SCORE_EXAMPLES_SQL),
    "example_log_loss": (scoring.example_log_loss, scoring.EXAMPLE_LOG_LOSS_SQL),
    "example_gradient": (scoring.example_gradient, scoring.EXAMPLE_GRADIENT_SQL),
    "mean_log_loss": (scoring.mean_log_loss, scoring.MEAN_LOG_LOSS_SQL),
    "regularized_loss": (scoring.regularized_loss, scoring.REGULARIZED_LOSS_SQL),
    "loss_by_day": (scoring.loss_by_day, scoring.LOSS_BY_DAY_SQL),
    "loss_by_group": (scoring.loss_by_group, scoring.LOSS_BY_GROUP_SQL),
    "calibration_by_bucket": (scoring.calibration_by_bucket, scoring.CALIBRATION_BY_BUCKET_SQL),
    "ctr_vs_prediction_by_brand": (scoring.ctr_vs_prediction_by_brand,
                                   scoring.CTR_VS_PREDICTION_BY_BRAND_SQL),
    "score_with_all_models": (scoring.score_with_all_models, scoring.SCORE_WITH_ALL_MODELS_SQL),
    "top_scored_requests": (scoring.top_scored_requests, scoring.TOP_SCORED_REQUESTS_SQL),
    "unknown_token_rate": (scoring.unknown_token_rate, scoring.UNKNOWN_TOKEN_RATE_SQL),
    "request_model_coverage": (scoring.request_model_coverage,
                               scoring.REQUEST_MODEL_COVERAGE_SQL),
    "probability_histogram": (scoring.probability_histogram, scoring.PROBABILITY_HISTOGRAM_SQL),
    "request_score_drift": (scoring.request_score_drift, scoring.REQUEST_SCORE_DRIFT_SQL),
    "ftrl_updates": (training.ftrl_updates, training.FTRL_UPDATES_SQL),
    "adadelta_updates": (training.adadelta_updates, training.ADADELTA_UPDATES_SQL),
    "average_updates": (training.average_updates, training.AVERAGE_UPDATES_SQL),
    "ftrl_step": (training.ftrl_step, training.FTRL_STEP_SQL),
    "adadelta_step": (training.adadelta_step, training.ADADELTA_STEP_SQL),
    "ftrl_fit": (training.ftrl_fit, training.FTRL_FIT_SQL),
    "adadelta_fit": (training.adadelta_fit, training.ADADELTA_FIT_SQL),
    "loss_history": (training.loss_history, training.LOSS_HISTORY_SQL),
    "adadelta_loss_history": (training.adadelta_loss_history, training.ADADELTA_LOSS_HISTORY_SQL),
    "holdout_log_loss": (training.holdout_log_loss, training.HOLDOUT_LOG_LOSS_SQL),
    "ftrl_train_job": (jobs.ftrl_train_job, jobs.FTRL_TRAIN_JOB_SQL),
    "adadelta_train_job": (jobs.adadelta_train_job, jobs.ADADELTA_TRAIN_JOB_SQL),
    "ftrl_train_packed_job": (jobs.ftrl_train_packed_job, jobs.FTRL_TRAIN_PACKED_JOB_SQL),
    "adadelta_train_packed_job": (jobs.adadelta_train_packed_job,
                                  jobs.ADADELTA_TRAIN_PACKED_JOB_SQL),
    "ftrl_warm_start_job": (jobs.ftrl_warm_start_job, jobs.FTRL_WARM_START_JOB_SQL),
    "adadelta_warm_start_job": (jobs.adadelta_warm_start_job, jobs.ADADELTA_WARM_START_JOB_SQL),
    "batch_scoring_job": (jobs.batch_scoring_job, jobs.BATCH_SCORING_JOB_SQL),
    "request_scores_upsert": (jobs.request_scores_upsert, jobs.REQUEST_SCORES_UPSERT_SQL),
    "ingest_impressions_job": (jobs.ingest_impressions_job, jobs.INGEST_IMPRESSIONS_JOB_SQL),
    "configured_trainer_save_load": (jobs.configured_trainer_save_load, jobs.CONFIGURED_TRAINER_SAVE_LOAD_SQL),
    "request_score_reasons": (scoring.request_score_reasons, scoring.REQUEST_SCORE_REASONS_SQL),
    "field_ablation_job": (selection.field_ablation_job, selection.FIELD_ABLATION_JOB_SQL),
    "group_models_job": (selection.group_models_job, selection.GROUP_MODELS_JOB_SQL),
    "champion_model_job": (selection.champion_model_job, selection.CHAMPION_MODEL_JOB_SQL),
    "release_replay_job": (selection.release_replay_job, selection.RELEASE_REPLAY_JOB_SQL),
    "safe_model_publish_job": (models.safe_model_publish_job, models.SAFE_MODEL_PUBLISH_JOB_SQL),
    "past_click_rate_train_job": (features.past_click_rate_train_job, features.PAST_CLICK_RATE_TRAIN_JOB_SQL),
    "bucket_continuous_job": (features.bucket_continuous_job, features.BUCKET_CONTINUOUS_JOB_SQL),
    "value_cleanup_job": (preparation.value_cleanup_job, preparation.VALUE_CLEANUP_JOB_SQL),
    "streaming_label_quarantine": (streams.streaming_label_quarantine,
                                   streams.STREAMING_LABEL_QUARANTINE_SQL),
    "streaming_dedup_impressions": (streams.streaming_dedup_impressions,
                                    streams.STREAMING_DEDUP_IMPRESSIONS_SQL),
    "streaming_feature_counts": (streams.streaming_feature_counts,
                                 streams.STREAMING_FEATURE_COUNTS_SQL),
    "streaming_scoring": (streams.streaming_scoring, streams.STREAMING_SCORING_SQL),
    "streaming_hourly_loss": (streams.streaming_hourly_loss, streams.STREAMING_HOURLY_LOSS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, small_dir, name):
    query, sql = CASES[name]
    compare(query(spark, small_dir).collect(), duckdb_rows(small_dir, sql), rel=1e-7)


ODD_CASES = ["feature_counts", "dedupe_impressions", "load_saved_model", "score_examples",
             "ftrl_fit", "adadelta_loss_history", "packed_line_validation",
             "streaming_dedup_impressions", "ingest_impressions_job", "unknown_token_rate",
             "group_models_job", "champion_model_job", "request_score_reasons", "release_replay_job", "value_cleanup_job",
             "safe_model_publish_job", "past_click_rate_train_job", "bucket_continuous_job", "request_scores_upsert"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_sql_statement_on_dirty_tables(spark, odd_dir, name):
    query, sql = CASES[name]
    compare(query(spark, odd_dir).collect(), duckdb_rows(odd_dir, sql), rel=1e-7)
