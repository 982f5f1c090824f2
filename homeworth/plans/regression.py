"""Linear regression jobs for predicting the sale price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from homeworth.models import least_squares
from homeworth.models.least_squares import (
    TERMS_SCHEMA,
    LinearModel,
    predict_within_groups,
)
from homeworth.operators.columns import drop_incomplete_rows
from homeworth.operators.encoding import Vocabulary, slot_column
from homeworth.operators.error_metrics import regression_report
from homeworth.operators.splitting import random_split
from homeworth.plans.loading import (
    PRICE_COLUMNS,
    files_in_table,
    require_headers,
    store_complete_prices,
)
from homeworth.runtime import run_concurrently, create_local_dataframe
from homeworth.sales import CATEGORICAL_COLUMNS, PRICE_FEATURES, NUMERIC_PRICE_FEATURES
from homeworth.sources.csv_files import LINE_KEY, CsvFiles
from homeworth.sources.folders import Folder, get_output_folder
from homeworth.sources.tables import get_job_folder, read_table

SUBURB_FEATURES = ("rooms", "bathroom", "car", "landsize", "building_area")
MIN_SUBURB_ROWS = 30
MIN_COMPLETE_ROWS = 2


def load_or_fit_price_model(sales_df: DataFrame, folder: Folder) -> LinearModel:
    """Load the price model, first fitting and saving it on the raw numeric features if missing."""
    if not LinearModel.is_saved(folder):
        least_squares.linear_regression(sales_df, NUMERIC_PRICE_FEATURES, "price").save(
            folder
        )
    return LinearModel.load(folder)


def train_regression_from_csv(files: CsvFiles, output_folder: Folder) -> DataFrame:
    """Train a price model on 80% of the complete rows; write the model, predictions and metrics."""
    require_headers(files, "price_lines")
    complete_df, accepted_df = store_complete_prices(files, output_folder)
    if output_folder.read_json("row_counts.json")["complete"] < MIN_COMPLETE_ROWS:
        non_null_counts = accepted_df.agg(
            *[F.count(column.name) for column in PRICE_COLUMNS]
        ).first()
        all_null_headers = [
            column.header
            for column, count in zip(PRICE_COLUMNS, non_null_counts)
            if not count
        ]
        cause = (
            f"; these columns hold no number: {', '.join(all_null_headers)}"
            if all_null_headers
            else ""
        )
        raise ValueError(f"Too few rows are complete to fit and test a model{cause}")
    sales_df = random_split(complete_df, LINE_KEY)
    train_df = sales_df.where("data_split = 'train'")
    model = least_squares.linear_regression(train_df, PRICE_FEATURES, "price")
    model.save(output_folder / "model")
    prediction_col = model.prediction().alias("predicted_price")
    predictions_df = output_folder.store(
        "predictions", sales_df.select(*LINE_KEY, "data_split", "price", prediction_col)
    )
    report_df = regression_report(
        predictions_df, "price", "predicted_price", ["data_split"]
    )
    return output_folder.store("error_report", report_df)


def regress_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a linear model on the CSV lines in ``price_lines``; return train and test metrics."""
    output_folder = get_job_folder(
        spark, output_dir, "regress_price", data_dir, "price_lines"
    )
    return train_regression_from_csv(
        files_in_table(spark, data_dir, "price_lines"), output_folder
    )


def regress_price_folder(
    spark: SparkSession, csv_dir: str, output_dir: str
) -> DataFrame:
    """Train a linear model on a folder of price CSV files; return train and test metrics."""
    output_folder = get_output_folder(
        spark, output_dir, "regress_price_folder", csv_dir
    )
    return train_regression_from_csv(
        CsvFiles.in_folder(csv_dir, output_folder), output_folder
    )


def linear_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a price model on the nine numeric features, and return its coefficients."""
    output_folder = get_job_folder(
        spark, output_dir, "linear_regression", data_dir, "listings"
    )
    model = load_or_fit_price_model(
        read_table(spark, data_dir, "listings"), output_folder
    )
    return create_local_dataframe(spark, model.terms(), TERMS_SCHEMA)


def linear_regression_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress price on numeric and one-hot encoded features, and return the fitted prices."""
    output_folder = get_job_folder(
        spark, output_dir, "linear_regression_one_hot", data_dir, "listings"
    )
    sales_df = drop_incomplete_rows(
        read_table(spark, data_dir, "listings"), [*PRICE_FEATURES, "price"]
    )
    vocabulary = Vocabulary.fit(sales_df, CATEGORICAL_COLUMNS)
    encoded_df = vocabulary.one_hot(sales_df, CATEGORICAL_COLUMNS)
    slot_columns = list(map(slot_column, CATEGORICAL_COLUMNS))
    n_indicators = vocabulary.n_indicators(CATEGORICAL_COLUMNS)
    model, _ = run_concurrently(
        spark,
        lambda: least_squares.linear_regression(
            encoded_df, NUMERIC_PRICE_FEATURES, "price", slot_columns, n_indicators
        ),
        lambda: vocabulary.save(output_folder),
    )
    model.save(output_folder)
    return encoded_df.select(
        "row_id", "price", model.prediction().alias("fitted_price")
    )


def holdout_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model on a random 80% of the complete rows, and predict on both splits."""
    complete_df = drop_incomplete_rows(
        read_table(spark, data_dir, "listings"), [*NUMERIC_PRICE_FEATURES, "price"]
    )
    sales_df = random_split(complete_df, ["row_id"])
    train_df = sales_df.where("data_split = 'train'")
    model = least_squares.linear_regression(train_df, NUMERIC_PRICE_FEATURES, "price")
    prediction_col = model.prediction().alias("predicted_price")
    return sales_df.select("row_id", "data_split", "price", prediction_col)


def regression_by_suburb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price model per suburb and return its metrics, null below ``MIN_SUBURB_ROWS`` rows."""
    sales_df = read_table(spark, data_dir, "listings")
    predictions_df = predict_within_groups(
        sales_df, "suburb", SUBURB_FEATURES, "price", "fitted"
    )
    report_df = regression_report(predictions_df, "price", "fitted", ["suburb"])
    has_enough_rows = col("n_rows") >= MIN_SUBURB_ROWS
    metric_columns = ("mape", "price_accuracy", "mse", "r2")
    return report_df.withColumns(
        {name: when(has_enough_rows, col(name)) for name in metric_columns}
    )
