"""Input table schemas and readers. Each table is a file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from homeworth.sources.folders import Folder, get_output_folder

BYTES_PER_BATCH = 64 * 2**30

_SALE_SCHEMA = (
    "suburb string, address string, rooms bigint, property_type string, price double, "
    "sale_method string, seller string, sale_date string, distance double, postcode double, "
    "bedroom2 double, bathroom double, car double, landsize double, building_area double, "
    "year_built double, council_area string, region_name string, property_count double"
)
_CSV_LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"

SCHEMAS = {
    "listings": f"row_id bigint, {_SALE_SCHEMA}",
    "listing_lines": _CSV_LINE_SCHEMA,
    "price_lines": _CSV_LINE_SCHEMA,
    "listing_feed": f"message_id bigint, listing_id bigint, sent_at timestamp, {_SALE_SCHEMA}",
    "tier_predictions": (
        "run_id bigint, model_name string, sale_id bigint, suburb string, actual_tier int, "
        "predicted_tier int, scored_at timestamp"
    ),
    "price_predictions": (
        "prediction_id bigint, run_id bigint, data_split string, suburb string, "
        "actual_price double, predicted_price double, scored_at timestamp"
    ),
    "search_trials": (
        "run_id bigint, model_name string, trial_no bigint, params struct<select_k: int, "
        "n_estimators: int, max_depth: int, min_samples_split: int, min_samples_leaf: int, "
        "criterion: string, learning_rate: double, num_leaves: int, min_child_samples: int, "
        "subsample: double, colsample_bytree: double>, fold_scores array<double>, "
        "logged_at timestamp"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_table_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table with its inferred schema, for jobs that need to detect missing columns."""
    return spark.read.parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in size-limited micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source requires a directory or a glob; using a glob also supports a single file.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def get_job_folder(
    spark: SparkSession,
    output_dir: str | None,
    job_name: str,
    data_dir: str,
    *tables: str,
) -> Folder:
    """Return the output folder for a job that reads the given tables."""
    return get_output_folder(
        spark, output_dir, job_name, *[table_path(data_dir, name) for name in tables]
    )
