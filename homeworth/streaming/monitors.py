"""Streaming statistics over logged sales and predictions.

No watermarks are used, so event-date aggregation and deduplication handle arbitrarily late data.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from homeworth.functions import sql
from homeworth.functions.dates import to_utc_date
from homeworth.operators.columns import drop_incomplete_rows
from homeworth.operators.error_metrics import regression_report
from homeworth.sales import NUMERIC_COLUMNS
from homeworth.sources.batch_tables import BatchTable, KeyedTable
from homeworth.sources.folders import Folder, get_output_folder
from homeworth.sources.tables import stream_table
from homeworth.streaming.runner import start


def daily_confusion_table(output: Folder) -> KeyedTable:
    key_schema = (
        "scored_day date, model_name string, actual_tier int, predicted_tier int"
    )
    keys = ["scored_day", "model_name", "actual_tier", "predicted_tier"]
    return KeyedTable(output / "daily_confusion", f"{key_schema}, n_rows bigint", keys)


def start_daily_confusion(
    predictions: DataFrame, output: Folder, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts confusion matrix counts per model and day."""
    table = daily_confusion_table(output)
    counts = (
        drop_incomplete_rows(predictions, ["actual_tier", "predicted_tier"])
        .withColumn("scored_day", to_utc_date("scored_at"))
        .select("run_id", "sale_id", *table.keys)
        .dropDuplicates(["run_id", "model_name", "sale_id"])
        .groupBy(*table.keys)
        .agg(expr("count(*) AS n_rows"))
    )
    return start(counts, output, table.upsert, every, "update")


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's daily confusion matrix and accuracy from logged predictions."""
    output = get_output_folder(spark, output_dir, "stream_daily_confusion")
    start_daily_confusion(
        stream_table(spark, data_dir, "tier_predictions"), output
    ).awaitTermination()
    daily_window = Window.partitionBy("scored_day", "model_name")
    n_correct = F.sum(expr("if(actual_tier = predicted_tier, n_rows, 0)")).over(
        daily_window
    )
    counts = daily_confusion_table(output).read()
    return counts.withColumn(
        "day_accuracy", n_correct / F.sum("n_rows").over(daily_window)
    )


def daily_errors_table(output: Folder) -> KeyedTable:
    schema = (
        "scored_day date, data_split string, n_rows bigint, mape double, price_accuracy double, "
        "mse double, r2 double"
    )
    return KeyedTable(output / "daily_errors", schema, ["scored_day", "data_split"])


def start_regression_errors(
    predictions: DataFrame, output: Folder, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts price error metrics per day and data split."""
    table = daily_errors_table(output)
    with_date = predictions.withColumn("scored_day", to_utc_date("scored_at"))
    report = regression_report(with_date, "actual_price", "predicted_price", table.keys)
    return start(report, output, table.upsert, every, "update")


def stream_regression_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute error metrics per day and data split from logged price predictions."""
    output = get_output_folder(spark, output_dir, "stream_regression_errors")
    predictions = stream_table(spark, data_dir, "price_predictions")
    start_regression_errors(predictions, output).awaitTermination()
    return daily_errors_table(output).read()


def scaler_statistics_table(output: Folder) -> BatchTable:
    count_fields = "column_name string, n_values bigint, n_missing bigint"
    return BatchTable(
        output / "statistics", f"{count_fields}, mean_value double, std_value double"
    )


def start_scaler_statistics(
    sales: DataFrame, output: Folder, every: str | None = None
) -> StreamingQuery:
    """Start a query that writes each numeric column's mean and standard deviation every batch."""

    def build_stats_expr(column: str) -> str:
        value = sql.finite(column)
        return (
            f"struct({sql.text(column)} AS column_name, count({value}) AS n_values, "
            f"count(*) - count({value}) AS n_missing, avg({value}) AS mean_value, "
            f"stddev_pop({value}) AS std_value)"
        )

    stats = sales.agg(
        expr(f"array({', '.join(map(build_stats_expr, NUMERIC_COLUMNS))}) AS summaries")
    )
    write_batch = scaler_statistics_table(output).append
    return start(
        stats.selectExpr("inline(summaries)"), output, write_batch, every, "complete"
    )


def stream_scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the scaler's means and standard deviations from new sales and return the latest."""
    output = get_output_folder(spark, output_dir, "stream_scaler_statistics")
    start_scaler_statistics(
        stream_table(spark, data_dir, "listings"), output
    ).awaitTermination()
    return scaler_statistics_table(output).read_last()
