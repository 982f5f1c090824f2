"""Train/test split, k-fold, nearest-neighbour and oversampling jobs on the ``listings`` table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, lit

from homeworth.functions.values import code_to_name
from homeworth.operators import splitting
from homeworth.operators.matrix import FeatureMatrix
from homeworth.operators.neighbours import (
    APPROXIMATE_SLACK,
    N_NEIGHBOURS,
    NeighbourIndex,
)
from homeworth.operators.oversampling import smote
from homeworth.plans.features import build_scaled_measures
from homeworth.preparation import fit_price_rules, with_tiers
from homeworth.runtime import run_concurrently, create_local_dataframe
from homeworth.sales import MEASURE_COLUMNS
from homeworth.sources.folders import Folder
from homeworth.sources.tables import get_job_folder, read_table

# House, unit and townhouse.
PROPERTY_TYPES = ("h", "u", "t")

_KEY_COLUMNS = ("row_id",)
_LINEAGE_COLUMNS = ("sample_no", "base_id", "neighbour_id", "fraction")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign exactly 20% of the sales to the test set."""
    sales_df = read_table(spark, data_dir, "listings").select("row_id")
    n_rows, split_df = run_concurrently(
        spark, sales_df.count, partial(splitting.random_split, sales_df, _KEY_COLUMNS)
    )
    return split_df.selectExpr("*", f"{splitting.holdout_size(n_rows)}L AS n_test")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sales 80/20 into train and test sets, stratified by tier."""
    return splitting.stratified_split(
        _compute_tiers(spark, data_dir), _KEY_COLUMNS, "tier"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the sales to five shuffled folds, stratified by tier."""
    return splitting.stratified_folds(
        _compute_tiers(spark, data_dir), _KEY_COLUMNS, "tier"
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's train and test row counts, and how many rows oversampling must add."""
    tier_sizes = (
        _compute_tiers(spark, data_dir)
        .where("tier IS NOT NULL")
        .groupBy("tier")
        .count()
        .collect()
    )
    quotas = splitting.holdout_quotas(dict(sorted(tier_sizes)))
    report_rows = []
    for split_index, data_split in enumerate(("test", "train")):
        counts = {tier: quota[split_index] for tier, quota in quotas.items()}
        for tier, n_rows in counts.items():
            n_to_add = max(counts.values()) - n_rows if data_split == "train" else 0
            report_rows.append(
                (data_split, tier, n_rows, sum(counts.values()), n_to_add)
            )
    schema = (
        "data_split string, tier int, n_rows bigint, n_split bigint, n_to_add bigint"
    )
    return create_local_dataframe(spark, report_rows, schema)


def same_tier_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest same-tier neighbours of each sale in the minority tiers."""
    points = _build_labelled_points(spark, data_dir)
    class_sizes = points.class_sizes()
    minority_sizes = {
        tier: size
        for tier, size in class_sizes.items()
        if size < max(class_sizes.values())
    }
    return (
        NeighbourIndex.build(points, minority_sizes)
        .nearest()
        .withColumnRenamed("label", "tier")
    )


def same_tier_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest same-tier neighbours per sale, pruning low-gain searches."""
    points = _build_labelled_points(spark, data_dir)
    index = NeighbourIndex.build(points, points.class_sizes())
    return index.nearest(slack=APPROXIMATE_SLACK).withColumnRenamed("label", "tier")


def oversample_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the tiers with SMOTE, write the balanced table and return its synthetic rows."""
    output_folder = get_job_folder(
        spark, output_dir, "oversample_tiers", data_dir, "listings"
    )
    balanced = smote(_build_labelled_points(spark, data_dir))
    balanced_df = balanced.rows.withColumnRenamed("label", "tier")
    return _write_balanced(balanced.with_rows(balanced_df), output_folder, "tier")


def oversample_types_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance property types with SMOTE on approximate neighbours; return the synthetic rows."""
    output_folder = get_job_folder(
        spark, output_dir, "oversample_types_approx", data_dir, "listings"
    )
    measures = build_scaled_measures(read_table(spark, data_dir, "listings"))
    type_position = array_position(lit(list(PROPERTY_TYPES)), col("property_type"))
    label_col = (type_position - 1).cast("int").alias("label")
    points = measures.with_rows(
        measures.rows.select("row_id", "property_type", label_col, "features")
    )
    class_sizes = points.where("label >= 0").class_sizes()
    class_sizes = {
        label: size for label, size in class_sizes.items() if size > N_NEIGHBOURS
    }
    balanced = smote(points, class_sizes, slack=APPROXIMATE_SLACK)
    property_type_col = coalesce("property_type", code_to_name("label", PROPERTY_TYPES))
    balanced_df = balanced.rows.withColumn("property_type", property_type_col)
    return _write_balanced(
        balanced.with_rows(balanced_df), output_folder, "property_type"
    )


def _compute_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    sales_df = read_table(spark, data_dir, "listings")
    return with_tiers(sales_df, fit_price_rules(sales_df)).select("row_id", "tier")


def _build_labelled_points(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    measures = build_scaled_measures(read_table(spark, data_dir, "listings")).where(
        "tier IS NOT NULL"
    )
    return measures.with_rows(
        measures.rows.selectExpr("row_id", "tier AS label", "features")
    )


def _write_balanced(
    balanced: FeatureMatrix, output_folder: Folder, label_col: str
) -> DataFrame:
    stored_df = output_folder.store(
        "balanced",
        balanced.as_columns("row_id", label_col, "is_synthetic", *_LINEAGE_COLUMNS),
    )
    return stored_df.where("is_synthetic").selectExpr(
        label_col, *_LINEAGE_COLUMNS, *MEASURE_COLUMNS
    )
