"""Evaluation reports on the predictions and hyperparameter searches logged by earlier runs.

The logs may contain duplicate rows; every report counts each row once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from homeworth.functions.values import code_to_name
from homeworth.operators import error_metrics, trials
from homeworth.operators.class_metrics import ClassPredictions
from homeworth.sales import TIER_NAMES, TIERS
from homeworth.sources.tables import read_table

TUNED_MODELS = ("forest", "boosting")

_RUN_MODEL_KEYS = ("run_id", "model_name")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models of each run by their test accuracy."""
    return _read_tier_predictions(spark, data_dir, *_RUN_MODEL_KEYS).compare_models(
        "model_name"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tier confusion matrix for each run and model, including zero-count cells."""
    return _read_tier_predictions(spark, data_dir, *_RUN_MODEL_KEYS).confusion_matrix()


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-tier and average precision, recall and F1, with support, per run and model."""
    return _read_tier_predictions(
        spark, data_dir, *_RUN_MODEL_KEYS
    ).classification_report()


def compare_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Low/Medium/High confusion matrix, aggregated over all runs."""
    confusion_df = _read_tier_predictions(
        spark, data_dir, "model_name"
    ).confusion_summary(TIERS)
    return confusion_df.select(
        "model_name",
        code_to_name("actual_tier", TIER_NAMES).alias("actual_name"),
        code_to_name("predicted_tier", TIER_NAMES).alias("predicted_name"),
        "n_rows",
        expr("coalesce(try_divide(n_rows, support), 0) AS row_share"),
        "accuracy",
    )


def compare_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's models pairwise, counting the sales behind their accuracy differences."""
    return _read_tier_predictions(spark, data_dir, "run_id").compare_model_pairs(
        "model_name", "sale_id"
    )


def accuracy_by_suburb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy and under- and over-prediction counts per model and suburb."""
    return _read_tier_predictions(spark, data_dir, "model_name", "suburb").accuracy()


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAPE, MSE and R2 for the training and test rows of each run."""
    predictions_df = read_table(spark, data_dir, "price_predictions")
    group_cols = ["run_id", "data_split"]
    return error_metrics.regression_report(
        predictions_df, "actual_price", "predicted_price", group_cols
    )


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring completed trial of each search, with its hyperparameters."""
    best_trials_df = trials.best_trial(
        _read_scored_trials(spark, data_dir, "params"), _RUN_MODEL_KEYS
    )
    return best_trials_df.selectExpr(
        *_RUN_MODEL_KEYS, "trial_no", "score", "n_complete", "params.*"
    )


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trial's score and the running best, to show whether the search has converged."""
    return trials.search_progress(_read_scored_trials(spark, data_dir), _RUN_MODEL_KEYS)


def unfinished_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incomplete trials of each run's forest and boosting searches."""
    runs_df = read_table(spark, data_dir, "search_trials").select("run_id").distinct()
    searches_df = runs_df.withColumn("model_name", explode(lit(list(TUNED_MODELS))))
    return trials.unfinished_trials(_read_scored_trials(spark, data_dir), searches_df)


def validation_vs_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's best validation score with its test accuracy, to detect overfitting."""
    grouped_trials = _read_scored_trials(spark, data_dir).groupBy(*_RUN_MODEL_KEYS)
    validation_scores_df = grouped_trials.agg(expr("max(score) AS validation_score"))
    grouped_predictions = _read_tier_predictions(spark, data_dir).rows.groupBy(
        *_RUN_MODEL_KEYS
    )
    test_scores_df = grouped_predictions.agg(
        expr("count(actual_tier = predicted_tier) AS n_test"),
        expr("avg(int(actual_tier = predicted_tier)) AS test_accuracy"),
    )
    joined_df = validation_scores_df.join(
        test_scores_df, list(_RUN_MODEL_KEYS), "full"
    ).fillna(0, ["n_test"])
    is_lower = trials.comparable("test_accuracy") < trials.comparable(
        "validation_score"
    )
    return joined_df.withColumn("test_is_lower", is_lower)


def _read_tier_predictions(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> ClassPredictions:
    required_cols = dict.fromkeys(
        [*_RUN_MODEL_KEYS, "sale_id", "actual_tier", "predicted_tier", *group_cols]
    )
    predictions_df = (
        read_table(spark, data_dir, "tier_predictions")
        .selectExpr(*required_cols)
        .distinct()
    )
    return ClassPredictions(predictions_df, "actual_tier", "predicted_tier", group_cols)


def _read_scored_trials(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    trial_log_df = read_table(spark, data_dir, "search_trials")
    trials_df = trial_log_df.selectExpr(
        *_RUN_MODEL_KEYS, "trial_no", "fold_scores", *extra_cols
    )
    return trials.score_trials(trials_df.distinct())
