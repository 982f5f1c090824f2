"""Compare each job that has a SQL equivalent with DuckDB, on the sample and edge-case tables."""

import pytest

from homeworth.plans import (
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    sampling,
    sampling_sql,
)
from homeworth.streaming import ingest, monitors, results_sql
from tests.helpers import assert_same_rows, run_sql

REFERENCE_QUERIES = {
    cleaning.preview_listings: cleaning_sql.LISTINGS_PREVIEW,
    cleaning.drop_incomplete: cleaning_sql.COMPLETE_LISTINGS,
    cleaning.column_quantiles: cleaning_sql.COLUMN_QUANTILES,
    cleaning.fill_missing_values: cleaning_sql.IMPUTED_VALUES,
    cleaning.cap_outliers: cleaning_sql.CAPPED_VALUES,
    cleaning.forward_fill_dates: cleaning_sql.FILLED_DATES,
    cleaning.cleaning_report: cleaning_sql.CLEANING_CHANGES,
    cleaning.derive_features: cleaning_sql.DERIVED_FEATURES,
    cleaning.price_tiers: cleaning_sql.PRICE_TIERS,
    cleaning.tier_summary: cleaning_sql.TIER_SUMMARY,
    features.prepare_features: features_sql.PREPARED_LISTINGS,
    features.prepare_listing_files: features_sql.PREPARED_FILES,
    features.one_hot_vocabulary: features_sql.LEVEL_SLOTS,
    features.one_hot_encode: features_sql.ROW_SLOTS,
    features.label_encode_suburb: features_sql.SUBURB_CODES,
    features.assemble_features: features_sql.NONZERO_FEATURES,
    features.scaler_statistics: features_sql.FEATURE_MOMENTS,
    features.standard_scale: features_sql.SCALED_MEASURES,
    features.mutual_information: features_sql.MUTUAL_INFORMATION_SCORES,
    features.select_k_best: features_sql.BEST_FEATURES,
    sampling.split_sizes: sampling_sql.SPLIT_SIZES,
    evaluation.compare_models: evaluation_sql.MODEL_RANKS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_CELLS,
    evaluation.classification_report: evaluation_sql.CLASS_SCORES,
    evaluation.compare_confusions: evaluation_sql.POOLED_CONFUSION_MATRICES,
    evaluation.compare_model_pairs: evaluation_sql.MODEL_PAIRS,
    evaluation.accuracy_by_suburb: evaluation_sql.SUBURB_ACCURACIES,
    evaluation.regression_report: evaluation_sql.RUN_PRICE_ERRORS,
    evaluation.best_trial: evaluation_sql.BEST_TRIALS,
    evaluation.search_progress: evaluation_sql.SEARCH_PROGRESS,
    evaluation.unfinished_searches: evaluation_sql.PENDING_TRIALS,
    evaluation.validation_vs_test: evaluation_sql.VALIDATION_AND_TEST_SCORES,
    ingest.stream_load_listing_files: results_sql.FILE_INGEST_STATS,
    ingest.stream_forward_fill_dates: results_sql.REPAIRED_DATES,
    monitors.stream_daily_confusion: results_sql.DAILY_CONFUSION_MATRICES,
    monitors.stream_regression_errors: results_sql.DAILY_PRICE_ERRORS,
    monitors.stream_scaler_statistics: results_sql.COLUMN_MOMENTS,
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, data_dir), run_sql(REFERENCE_QUERIES[job], data_dir))
