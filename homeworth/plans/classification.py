"""Jobs that train price-tier classifiers with fixed hyperparameters and evaluate on a holdout."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from homeworth.models.boosting import BoostedTrees
from homeworth.models.examples import Learner
from homeworth.models.forest import RandomForest
from homeworth.models.least_squares import linear_regression
from homeworth.models.svm import KernelSvm
from homeworth.models.training import (
    Classifier,
    FeatureScore,
    TrainingSet,
    cross_validate,
    build_cv_folds,
)
from homeworth.operators.class_metrics import ClassPredictions
from homeworth.operators.columns import drop_incomplete_rows
from homeworth.operators.information import SELECT_K
from homeworth.operators.jittered_information import jittered_information
from homeworth.operators.matrix import FeatureMatrix
from homeworth.operators.neighbour_information import neighbour_information
from homeworth.operators.scaling import Scaler
from homeworth.operators.trials import best_trial, score_trials
from homeworth.plans.features import (
    find_extra_numeric_columns,
    with_tier_label,
    write_features,
    write_features_from_csv,
)
from homeworth.plans.loading import files_in_table
from homeworth.preparation import SLOT_COLUMNS, Preprocessor
from homeworth.runtime import run_concurrently, create_local_dataframe
from homeworth.sales import TIERS
from homeworth.sources.csv_files import CsvFiles
from homeworth.sources.folders import Folder, get_output_folder
from homeworth.sources.tables import get_job_folder, read_table

IS_TRAIN = "data_split = 'train'"
IS_TEST = "data_split = 'test'"

_FOREST_PARAM_NAMES = (
    "n_estimators max_depth min_samples_split min_samples_leaf criterion".split()
)


def write_split_features(
    data_dir: str, out: Folder, keep: tuple[str, ...] = ()
) -> FeatureMatrix:
    """Write features for historical sales, with the tier as ``label`` and a stratified split."""
    sales_df = read_table(out.spark, data_dir, "listings")
    return with_tier_label(write_features(sales_df, out, split=True, keep=keep))


def training_set(
    features: FeatureMatrix, out: Folder, score_fn: FeatureScore | None = None
) -> TrainingSet:
    return TrainingSet.build(
        features.where(IS_TRAIN), out / "training_set", score=score_fn
    )


def predict_tiers(classifier: Classifier, features: FeatureMatrix) -> DataFrame:
    predictions_df = classifier.predict(features, "predicted_tier")
    return predictions_df.selectExpr("row_id", "data_split", "tier", "predicted_tier")


def write_test_results(
    predictions_df: DataFrame, out: Folder, by_model: bool = False
) -> DataFrame:
    """Write predictions, plus test-set accuracy, classification report and confusion matrix."""
    stored_df = out.store("predictions", predictions_df)
    group_cols = ["model_name"] if by_model else []
    test_predictions = ClassPredictions(
        stored_df.where(IS_TEST), "tier", "predicted_tier", group_cols
    )
    reports = {
        "accuracy": (
            partial(test_predictions.compare_models, "model_name")
            if by_model
            else test_predictions.accuracy
        ),
        "class_report": test_predictions.classification_report,
        "confusion_matrix": partial(test_predictions.confusion_summary, TIERS),
    }
    run_concurrently(
        out.spark, *[partial(out.store, *report) for report in reports.items()]
    )
    return stored_df


def train_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a random forest on the training rows, and predict every sale's tier."""
    out = get_job_folder(spark, output_dir, "train_forest", data_dir, "listings")
    return _train_and_evaluate(RandomForest(), write_split_features(data_dir, out), out)


def train_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save gradient-boosted trees on the training rows, and predict every sale's tier."""
    out = get_job_folder(spark, output_dir, "train_boosting", data_dir, "listings")
    return _train_and_evaluate(BoostedTrees(), write_split_features(data_dir, out), out)


def train_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an RBF-kernel SVM on the training rows, and predict every sale's tier."""
    out = get_job_folder(spark, output_dir, "train_svm", data_dir, "listings")
    return _train_and_evaluate(KernelSvm(), write_split_features(data_dir, out), out)


def train_forest_by_neighbour_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select features by tie-aware k-NN mutual information, and predict every sale's tier."""
    out = get_job_folder(
        spark, output_dir, "train_forest_by_neighbour_score", data_dir, "listings"
    )
    features = write_split_features(data_dir, out)
    return _train_and_evaluate(RandomForest(), features, out, neighbour_information)


def train_with_neighbour_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest on features selected by k-NN mutual information, and return the scores.

    Scores are computed on the scaled, balanced training rows, with jitter to break ties. The result
    has one row per feature, including whether it was selected and the forest's test accuracy.
    """
    out = get_job_folder(
        spark, output_dir, "train_with_neighbour_scores", data_dir, "listings"
    )
    features = write_split_features(data_dir, out)
    _train_and_evaluate(RandomForest(), features, out, jittered_information)
    train_set = training_set(features, out)
    scores = [
        (
            position,
            features.names[position],
            score,
            rank < SELECT_K,
            sum(train_set.class_sizes),
        )
        for rank, (position, score) in enumerate(
            zip(train_set.ranking, train_set.scores)
        )
    ]
    schema = "feature_pos int, feature_name string, score double, is_kept boolean, n_balanced long"
    return _with_test_accuracy(create_local_dataframe(spark, scores, schema), out)


def train_on_all_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest on all numeric CSV columns in ``listing_lines``, and list features."""
    out = get_job_folder(
        spark, output_dir, "train_on_all_columns", data_dir, "listing_lines"
    )
    return train_and_list_features(
        files_in_table(spark, data_dir, "listing_lines"), out
    )


def train_on_all_columns_of_folder(
    spark: SparkSession, csv_dir: str, output_dir: str
) -> DataFrame:
    """Train a random forest on all numeric CSV columns in ``csv_dir``, and list features."""
    out = get_output_folder(
        spark, output_dir, "train_on_all_columns_of_folder", csv_dir
    )
    return train_and_list_features(CsvFiles.in_folder(csv_dir, out), out)


def train_and_list_features(files: CsvFiles, out: Folder) -> DataFrame:
    """Train with all extra numeric columns, including unnamed ones, and return a row per feature.

    Extra columns are reported by header, have missing values filled with 0 and are not capped.
    ``n_nonzero`` and ``mean_value`` are computed on the unscaled values of all accepted lines.
    """
    files = files.with_blanks_named()
    extra_columns = find_extra_numeric_columns(files, out, unnamed=True)
    features = with_tier_label(
        write_features_from_csv(files, out, split=True, extra=extra_columns)
    )
    scaler, _ = run_concurrently(
        out.spark,
        lambda: Scaler.fit(features),
        lambda: _train_and_evaluate(RandomForest(), features, out),
    )
    headers = {column.name: column.header for column in extra_columns}
    selected_names = {
        features.names[position]
        for position in training_set(features, out).ranking[:SELECT_K]
    }
    report_df = create_local_dataframe(
        out.spark,
        [
            (
                name in headers,
                headers.get(name, name),
                n_nonzero,
                mean,
                name in selected_names,
            )
            for name, n_nonzero, mean in zip(
                features.names, scaler.n_nonzero, scaler.means
            )
        ],
        "is_further boolean, feature_name string, n_nonzero bigint, mean_value double, "
        "is_kept boolean",
    )
    return _with_test_accuracy(report_df, out)


def train_on_all_file_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and predict tiers on ``listing_lines``, including extra named numeric columns."""
    out = get_job_folder(
        spark, output_dir, "train_on_all_file_columns", data_dir, "listing_lines"
    )
    return _train_on_named_columns(
        files_in_table(spark, data_dir, "listing_lines"), out
    )


def train_on_listing_folder(
    spark: SparkSession, csv_dir: str, output_dir: str
) -> DataFrame:
    """Train and predict tiers on the files in ``csv_dir``, including extra named numeric columns."""
    out = get_output_folder(spark, output_dir, "train_on_listing_folder", csv_dir)
    return _train_on_named_columns(CsvFiles.in_folder(csv_dir, out), out)


def fold_training_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each fold's scaled, balanced and scored training set, and return row counts by tier."""
    out = get_job_folder(spark, output_dir, "fold_training_sets", data_dir, "listings")
    fold_dfs = []
    for fold_no, fold in enumerate(_build_cv_folds(data_dir, out)):
        key_exprs = (f"{fold_no} AS fold_no", "label AS tier")
        role_expr = "if(is_synthetic, 'synthetic', 'real') AS role"
        fold_dfs.append(fold.balanced.selectExpr(*key_exprs, role_expr))
        fold_dfs.append(fold.validation.selectExpr(*key_exprs, "'validation' AS role"))
    return (
        reduce(DataFrame.union, fold_dfs)
        .groupBy("fold_no", "tier")
        .agg(
            expr("count_if(role != 'synthetic') AS n_tier"),
            expr("count_if(role = 'validation') AS n_validation"),
            expr("count_if(role = 'real') AS n_real"),
            expr("count_if(role = 'synthetic') AS n_synthetic"),
        )
    )


def cross_validate_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation of the random forest, refitting every stage per fold."""
    out = get_job_folder(
        spark, output_dir, "cross_validate_forest", data_dir, "listings"
    )
    return _cross_validate(RandomForest(), _build_cv_folds(data_dir, out))


def cross_validate_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate all three classifiers on the same folds.

    Shows whether their accuracy differences exceed the variation between folds.
    """
    out = get_job_folder(
        spark, output_dir, "cross_validate_models", data_dir, "listings"
    )
    folds = _build_cv_folds(data_dir, out)
    learners = {
        "forest": RandomForest(),
        "boosting": BoostedTrees(),
        "svm": KernelSvm(),
    }

    def cross_validate_model(name: str) -> DataFrame:
        return _cross_validate(learners[name], folds).select(
            lit(name).alias("model_name"), "*"
        )

    results = run_concurrently(
        spark, *[partial(cross_validate_model, name) for name in learners]
    )
    return reduce(DataFrame.union, results)


def write_best_logged_forest(data_dir: str, out: Folder) -> DataFrame:
    """Write the best completed random forest trial across all searches, if any, to ``winner``."""
    param_names = ["select_k", *_FOREST_PARAM_NAMES]
    trial_log_df = read_table(out.spark, data_dir, "search_trials").where(
        "model_name = 'forest'"
    )
    trials_df = drop_incomplete_rows(
        score_trials(trial_log_df).select("*", "params.*"), param_names
    )
    best_df = best_trial(trials_df, ties=["run_id", "trial_no"])
    return out.store(
        "winner", best_df.select("run_id", "trial_no", *param_names, "score")
    )


def build_forest_from_trial(trial: Row) -> RandomForest:
    """Build a random forest with the hyperparameters of a logged trial."""
    return RandomForest(**{name: trial[name] for name in _FOREST_PARAM_NAMES})


def refit_best_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the best logged random forest on the training set, and evaluate it on the test set."""
    out = get_job_folder(
        spark, output_dir, "refit_best_forest", data_dir, "listings", "search_trials"
    )
    best_df = write_best_logged_forest(data_dir, out)
    counts = {"n_train": 0, "n_test": 0, "n_correct": 0}
    if trial := best_df.first():
        features = write_split_features(data_dir, out)
        forest = build_forest_from_trial(trial)
        classifier = training_set(features, out).fit(
            forest, out / "model", trial.select_k
        )
        counts = (
            out.store("predictions", predict_tiers(classifier, features))
            .selectExpr(
                f"count_if({IS_TRAIN}) AS n_train",
                f"count_if({IS_TEST}) AS n_test",
                f"count_if({IS_TEST} AND predicted_tier = tier) AS n_correct",
            )
            .first()
            .asDict()
        )
    return best_df.withColumnRenamed("score", "logged_score").selectExpr(
        "*",
        *[f"{count}L AS {name}" for name, count in counts.items()],
        "try_divide(n_correct, n_test) AS accuracy",
    )


def boosting_round_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report training loss and test accuracy by boosting round, to help choose the tree count."""
    out = get_job_folder(
        spark, output_dir, "boosting_round_curve", data_dir, "listings"
    )
    features = write_split_features(data_dir, out)
    train_set = TrainingSet.build(
        features.where(IS_TRAIN), out / "training_set", features.where(IS_TEST)
    )
    curve = BoostedTrees().round_curve(train_set.examples.keeping(SELECT_K))
    n_test = train_set.n_validation
    return create_local_dataframe(
        spark,
        [
            (round_no, loss, n_test, n_correct, n_correct / n_test)
            for round_no, loss, n_correct in curve
        ],
        "round_no int, train_loss double, n_test bigint, n_correct bigint, test_accuracy double",
    )


def classifier_vs_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare tier classification with bucketing a regression's prices, on the same holdout."""
    out = get_job_folder(
        spark, output_dir, "classifier_vs_regression", data_dir, "listings"
    )
    features = write_split_features(data_dir, out, keep=("price",))

    def predict_with_forest() -> DataFrame:
        classifier = training_set(features, out).fit(RandomForest(), out / "forest")
        predicted_df = classifier.predict(features.where(IS_TEST), "predicted_tier")
        return predicted_df.selectExpr(
            "'forest' AS approach", "row_id", "tier", "predicted_tier"
        )

    def predict_with_regression() -> DataFrame:
        preprocessor = Preprocessor.load(out / "preparation")
        n_indicators = features.width - len(preprocessor.numbers)
        train_df = features.rows.where(IS_TRAIN)
        model = linear_regression(
            train_df, preprocessor.numbers, "price", SLOT_COLUMNS, n_indicators
        )
        model.save(out / "regression")
        prices_df = features.rows.where(IS_TEST).withColumn("price", model.prediction())
        predicted_df = preprocessor.rules.quantile_tiers(
            prices_df, "price", "predicted_tier"
        )
        return predicted_df.selectExpr(
            "'regression' AS approach", "row_id", "tier", "predicted_tier"
        )

    forest_df, regression_df = run_concurrently(
        spark, predict_with_forest, predict_with_regression
    )
    predictions_df = out.store("predictions", forest_df.union(regression_df))
    tier_accuracy_df = ClassPredictions(
        predictions_df, "tier", "predicted_tier", ["approach", "tier"]
    ).accuracy()
    approach_window = Window.partitionBy("approach")
    overall_accuracy = F.sum("n_correct").over(approach_window) / F.sum("n_rows").over(
        approach_window
    )
    return tier_accuracy_df.withColumn("accuracy", overall_accuracy).selectExpr(
        "approach", "tier", "n_rows AS n_test", "n_correct", "accuracy"
    )


def _train_on_named_columns(files: CsvFiles, out: Folder) -> DataFrame:
    features = write_features_from_csv(
        files, out, split=True, extra=find_extra_numeric_columns(files, out)
    )
    return _train_and_evaluate(RandomForest(), with_tier_label(features), out)


def _train_and_evaluate(
    learner: Learner,
    features: FeatureMatrix,
    out: Folder,
    score_fn: FeatureScore | None = None,
) -> DataFrame:
    classifier = training_set(features, out, score_fn).fit(learner, out / "model")
    return write_test_results(predict_tiers(classifier, features), out)


def _with_test_accuracy(report_df: DataFrame, out: Folder) -> DataFrame:
    test_metrics = out.read("accuracy").first()
    n_test = lit(test_metrics.n_rows).cast("bigint")
    return report_df.withColumns(
        {"n_test": n_test, "accuracy": lit(test_metrics.accuracy)}
    )


def _build_cv_folds(data_dir: str, out: Folder) -> list[TrainingSet]:
    return build_cv_folds(
        write_split_features(data_dir, out).where(IS_TRAIN), out / "folds"
    )


def _cross_validate(learner: Learner, folds: list[TrainingSet]) -> DataFrame:
    correct_counts = cross_validate(learner, folds)
    fold_sizes = [fold.n_validation for fold in folds]
    accuracies = [
        n_correct / size for n_correct, size in zip(correct_counts, fold_sizes)
    ]
    return create_local_dataframe(
        folds[0].folder.spark,
        [
            (fold_no, sum(fold_sizes), *result, sum(accuracies) / len(accuracies))
            for fold_no, result in enumerate(
                zip(fold_sizes, correct_counts, accuracies)
            )
        ],
        "fold_no int, n_train bigint, n_validation bigint, n_correct bigint, accuracy double, "
        "mean_accuracy double",
    )
