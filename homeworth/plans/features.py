"""Feature engineering jobs: categorical encoding, preprocessing, scaling and feature selection."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from homeworth.operators import information, matrix
from homeworth.operators.cleaning import NumericCleaner, fill_missing_categories
from homeworth.operators.encoding import Vocabulary
from homeworth.operators.information import ValueCounts
from homeworth.operators.matrix import FeatureMatrix
from homeworth.operators.neighbour_information import neighbour_information
from homeworth.operators.ordered import add_row_number
from homeworth.operators.scaling import Scaler
from homeworth.operators.splitting import build_split_column
from homeworth.plans.loading import files_in_table, require_headers, store_listings
from homeworth.preparation import SLOT_COLUMNS, Preprocessor, with_tiers
from homeworth.runtime import cached, run_concurrently, ensure_min_partitions
from homeworth.sales import (
    CAPPED_COLUMNS,
    CSV_HEADERS,
    MEASURE_COLUMNS,
    MEDIAN_IMPUTED_COLUMNS,
    ONE_HOT_COLUMNS,
)
from homeworth.sources.csv_files import LINE_KEY, UNNAMED, CsvColumn, CsvFiles
from homeworth.sources.folders import Folder, get_output_folder
from homeworth.sources.tables import (
    get_job_folder,
    read_table_inferred_schema,
    read_table,
)

EXTRA_COLUMNS_FILE = "further_columns.json"


def write_features(
    sales_df: DataFrame,
    output_folder: Folder,
    order_by: Sequence[str] = ("row_id",),
    split: bool = False,
    keep: Sequence[str] = (),
    extra: Sequence[str] = (),
) -> FeatureMatrix:
    """Write the ``features`` table and the fitted preprocessor, or load them if both exist.

    With ``split``, add a stratified ``data_split`` column, and a ``row_id`` if it is missing.
    ``extra`` lists additional numeric columns to use as features.
    """
    preprocessor_folder = output_folder / "preparation"
    if output_folder.has("features") and Preprocessor.is_saved(preprocessor_folder):
        return Preprocessor.load(preprocessor_folder).matrix(
            output_folder.read("features")
        )

    preprocessor, prepared_df = Preprocessor.fit_transform(
        sales_df, order_by, keep, extra
    )

    def write_table() -> DataFrame:
        df = prepared_df
        if split:
            tiers_df = with_tiers(sales_df, preprocessor.rules)
            df = df.withColumn(
                "data_split", build_split_column(tiers_df, order_by, "tier")
            )
            df = (
                df if "row_id" in df.columns else add_row_number(df, order_by, "row_id")
            )
        return output_folder.store("features", preprocessor.matrix(df).rows)

    stored_df, _ = run_concurrently(
        output_folder.spark, write_table, lambda: preprocessor.save(preprocessor_folder)
    )
    return preprocessor.matrix(stored_df)


def write_features_from_csv(
    files: CsvFiles,
    output_folder: Folder,
    split: bool = False,
    extra: Sequence[CsvColumn] = (),
) -> FeatureMatrix:
    """Validate the CSV headers, load the files and pass the rows to :func:`write_features`."""
    require_headers(files, "listing_lines")
    (output_folder / "preparation").store_json(
        EXTRA_COLUMNS_FILE, [column._asdict() for column in extra]
    )
    extra_names = [column.name for column in extra]
    return write_features(
        store_listings(files, output_folder, extra),
        output_folder,
        LINE_KEY,
        split,
        extra=extra_names,
    )


def find_extra_numeric_columns(
    files: CsvFiles, output_folder: Folder, unnamed: bool = False
) -> list[CsvColumn]:
    """Return the numeric columns outside the standard schema, named ``extra_<index>_<header>``.

    Unnamed columns (exported row indexes) are included only if ``unnamed`` is set. The headers of
    extra string columns are written to ``text_columns.json``.
    """
    extra_columns = files.inferred_columns(skip=CSV_HEADERS.values())
    output_folder.store_json(
        "text_columns.json",
        [header for _, header, dtype in extra_columns if dtype == "string"],
    )
    numeric_headers = [
        header for _, header, dtype in extra_columns if dtype != "string"
    ]
    headers = [
        header
        for header in numeric_headers
        if unnamed or not re.search(UNNAMED, header)
    ]
    return [
        CsvColumn(
            f"extra_{index}_{re.sub('[^a-z0-9]+', '_', header.lower())}",
            header,
            "double",
        )
        for index, header in enumerate(headers, start=1)
    ]


def with_tier_label(features: FeatureMatrix) -> FeatureMatrix:
    return features.with_rows(features.rows.selectExpr("*", "tier AS label"))


def build_scaled_measures(sales_df: DataFrame) -> FeatureMatrix:
    """Return the imputed, capped and standardised measures of each sale, with its ``tier``."""
    cleaned_df = with_tiers(
        ensure_min_partitions(sales_df),
        NumericCleaner.fit(sales_df, MEDIAN_IMPUTED_COLUMNS, CAPPED_COLUMNS, ["price"]),
    )
    measures = matrix.assemble_features(cleaned_df, MEASURE_COLUMNS)
    return Scaler.fit(measures).standard_scale(measures)


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table from raw sales, and save the fitted preprocessor for scoring."""
    output_folder = get_job_folder(
        spark, output_dir, "prepare_features", data_dir, "listings"
    )
    return write_features(
        read_table_inferred_schema(spark, data_dir, "listings"), output_folder
    ).rows.drop("features")


def prepare_listing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the feature table from the raw CSV lines in ``listing_lines``."""
    output_folder = get_job_folder(
        spark, output_dir, "prepare_listing_files", data_dir, "listing_lines"
    )
    files = files_in_table(spark, data_dir, "listing_lines")
    return write_features_from_csv(files, output_folder).rows.drop("features")


def prepare_listing_folder(
    spark: SparkSession, csv_dir: str, output_dir: str
) -> DataFrame:
    """Build and write the feature table from a folder of raw sales CSV files."""
    output_folder = get_output_folder(
        spark, output_dir, "prepare_listing_folder", csv_dir
    )
    return write_features_from_csv(
        CsvFiles.in_folder(csv_dir, output_folder), output_folder
    ).rows.drop("features")


def one_hot_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the category vocabulary that defines the order of the one-hot indicators."""
    output_folder = get_job_folder(
        spark, output_dir, "one_hot_vocabulary", data_dir, "listings"
    )
    sales_df = fill_missing_categories(
        read_table(spark, data_dir, "listings"), ONE_HOT_COLUMNS
    )
    Vocabulary.fit(sales_df, ONE_HOT_COLUMNS).save(output_folder)
    slots_df = Vocabulary.load(output_folder).slots(ONE_HOT_COLUMNS)
    return slots_df.selectExpr(
        "column_name", "level_value", "level_no", "slot", "n_rows"
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode five categorical columns and write the indicators as sparse features."""
    output_folder = get_job_folder(
        spark, output_dir, "one_hot_encode", data_dir, "listings"
    )
    sales_df = fill_missing_categories(
        read_table(spark, data_dir, "listings"), ONE_HOT_COLUMNS
    )
    vocabulary = Vocabulary.fit(sales_df, ONE_HOT_COLUMNS)
    n_indicators_expr = f"{vocabulary.n_indicators(ONE_HOT_COLUMNS)} AS n_indicators"
    encoded_df = vocabulary.one_hot(sales_df, ONE_HOT_COLUMNS).selectExpr(
        "row_id", *SLOT_COLUMNS, n_indicators_expr
    )
    indicators_df = encoded_df.withColumn(
        "features", matrix.build_feature_map((), SLOT_COLUMNS)
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: output_folder.store("indicators", indicators_df),
        lambda: vocabulary.save(output_folder),
    )
    return stored_df.drop("features")


def label_encode_suburb(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode suburbs in sorted name order, and save the vocabulary."""
    output_folder = get_job_folder(
        spark, output_dir, "label_encode_suburb", data_dir, "listings"
    )
    sales_df = read_table(spark, data_dir, "listings")
    vocabulary = Vocabulary.fit(sales_df, ["suburb"])
    vocabulary.save(output_folder)
    return vocabulary.label_encode(sales_df, "suburb").selectExpr(
        "row_id", "suburb", "suburb_code"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero feature matrix entries; numeric features are indexed before indicators."""
    features = _build_listing_features(spark, data_dir)
    return features.named(features.entries("row_id").where("feature_value != 0"))


def scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a scaler on all features, including indicators, and return its statistics."""
    scaler = Scaler.fit(_build_listing_features(spark, data_dir))
    scaler.save(
        get_job_folder(spark, output_dir, "scaler_statistics", data_dir, "listings")
    )
    return scaler.statistics(spark)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the cleaned measures to zero mean and unit variance."""
    return build_scaled_measures(read_table(spark, data_dir, "listings")).as_columns(
        "row_id"
    )


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mutual information with the price tier, using at most 32 bins."""
    features, value_counts = _count_values_by_tier(spark, data_dir)
    return features.named(information.mutual_information(value_counts))


def mutual_information_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mutual information with approximate bin edges to avoid shuffling distinct values."""
    features = _build_listing_features(spark, data_dir)
    with cached(features.rows.select("label", "features")) as cached_df:
        value_counts = ValueCounts.sketched(features.with_rows(cached_df))
    return features.named(information.mutual_information(value_counts).drop("n_bins"))


def mutual_information_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mutual information without binning, from same-tier k-NN distances (k = 3)."""
    features, value_counts = _count_values_by_tier(spark, data_dir)
    return features.named(neighbour_information(value_counts))


def select_k_best(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the top 20 features by mutual information with the tier; write the reduced table."""
    output_folder = get_job_folder(
        spark, output_dir, "select_k_best", data_dir, "listings"
    )
    features = _build_listing_features(spark, data_dir)
    with cached(
        features.rows.select("row_id", "tier", "label", "features")
    ) as cached_df:
        features = features.with_rows(cached_df)
        scores_df = information.mutual_information(ValueCounts.of(features))
        selected_df = output_folder.store(
            "kept_features", features.named(information.select_k_best(scores_df))
        )
        positions = sorted(
            position for (position,) in selected_df.select("feature_pos").collect()
        )
        output_folder.store(
            "features", features.keep_features(positions).rows.drop("label")
        )
    return selected_df


def _build_listing_features(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    sales_df = read_table(spark, data_dir, "listings")
    preprocessor, prepared_df = Preprocessor.fit_transform(sales_df, ["row_id"])
    return with_tier_label(preprocessor.matrix(prepared_df))


def _count_values_by_tier(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureMatrix, ValueCounts]:
    """Return the features and their value counts in one pass; tier sizes need only the price."""
    sales_df = read_table(spark, data_dir, "listings")
    preprocessor, prepared_df = Preprocessor.fit_transform(sales_df, ["row_id"])
    features = with_tier_label(preprocessor.matrix(prepared_df))
    class_sizes = matrix.count_classes(with_tiers(sales_df, preprocessor.rules), "tier")
    return features, ValueCounts.of(features, class_sizes)
