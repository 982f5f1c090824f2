"""Jobs that profile and clean the ``listings`` table of historical sales, one step at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from homeworth.functions import sql
from homeworth.functions.dates import parse_date
from homeworth.functions.values import is_missing, code_to_name
from homeworth.operators import columns, quantiles
from homeworth.operators.cleaning import NumericCleaner, fill_missing_categories
from homeworth.operators.encoding import estimate_level_counts
from homeworth.operators.ordered import forward_fill
from homeworth.operators.splitting import random_split
from homeworth.preparation import (
    add_derived_features,
    fit_price_rules,
    parse_dates,
    with_tiers,
)
from homeworth.runtime import run_concurrently
from homeworth.sales import (
    CAPPED_COLUMNS,
    CATEGORICAL_COLUMNS,
    MEDIAN_IMPUTED_COLUMNS,
    NUMERIC_COLUMNS,
    ONE_HOT_COLUMNS,
    PRICE_FEATURES,
    TIER_NAMES,
)
from homeworth.sources.tables import read_table

_REPORTED_QUANTILES = {"q33": 0.33, "q50": 0.5, "q67": 0.67, "q99": 0.99}


def preview_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sales in file order, with the table's row and column counts."""
    return columns.preview(read_table(spark, data_dir, "listings"), ["row_id"])


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the price model's columns and drop rows with a missing value in any of them."""
    required_cols = [*PRICE_FEATURES, "price"]
    sales_df = columns.select_columns(
        read_table(spark, data_dir, "listings"), ["row_id", *required_cols]
    )
    return columns.drop_incomplete_rows(sales_df, required_cols)


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, tier quantiles and cap quantile of each numeric column."""
    sales_df = read_table(spark, data_dir, "listings")
    return quantiles.column_quantiles(sales_df, NUMERIC_COLUMNS, _REPORTED_QUANTILES)


def column_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`column_quantiles` in a single pass, with a rank error of at most 0.1%."""
    sales_df = read_table(spark, data_dir, "listings")
    return quantiles.column_quantiles(
        sales_df, NUMERIC_COLUMNS, _REPORTED_QUANTILES, exact=False
    )


def level_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column, to help choose its encoding."""
    return estimate_level_counts(
        read_table(spark, data_dir, "listings"), [*CATEGORICAL_COLUMNS, "address"]
    )


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numbers with medians and categories with ``Unknown``, counting imputations per row."""
    sales_df = read_table(spark, data_dir, "listings")
    cleaner = NumericCleaner.fit(sales_df, fill=MEDIAN_IMPUTED_COLUMNS)
    imputed_exprs = [_is_imputed_expr(name, cleaner) for name in MEDIAN_IMPUTED_COLUMNS]
    counted_df = sales_df.selectExpr(
        "*",
        _count_true_expr(
            imputed_exprs + [f"{n} IS NULL" for n in ONE_HOT_COLUMNS], "n_filled"
        ),
    )
    imputed_df = fill_missing_categories(
        cleaner.impute_median(counted_df), ONE_HOT_COLUMNS
    )
    return imputed_df.selectExpr(
        "row_id", *MEDIAN_IMPUTED_COLUMNS, *ONE_HOT_COLUMNS, "suburb", "n_filled"
    )


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap prices and areas at their 99th percentile, after imputing missing values."""
    sales_df = read_table(spark, data_dir, "listings")
    cleaner = NumericCleaner.fit(sales_df, fill=CAPPED_COLUMNS, cap=CAPPED_COLUMNS)
    n_capped = _count_true_expr(
        [_is_capped_expr(name, cleaner) for name in CAPPED_COLUMNS], "n_capped"
    )
    return cleaner.clean(sales_df.selectExpr("row_id", *CAPPED_COLUMNS, n_capped))


def forward_fill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing or invalid sale dates in file order, recording the source row ID."""
    sales_df = read_table(spark, data_dir, "listings")
    parsed_df = sales_df.select("row_id", parse_date("sale_date").alias("parsed_date"))
    source_expr = "struct(parsed_date AS filled_date, row_id AS source_row_id)"
    with_source_df = parsed_df.selectExpr(
        "*", f"if(parsed_date IS NULL, NULL, {source_expr}) AS source"
    )
    return forward_fill(with_source_df, "source", ["row_id"]).select(
        "row_id", "parsed_date", "source.*"
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's missing, imputed and capped counts, with its fill value and cap."""
    sales_df = parse_dates(read_table(spark, data_dir, "listings"))
    cleaner, first_dated_row_id = run_concurrently(
        spark,
        lambda: NumericCleaner.fit(
            sales_df, fill=MEDIAN_IMPUTED_COLUMNS, cap=CAPPED_COLUMNS
        ),
        lambda: sales_df.where("sale_date IS NOT NULL").agg(F.min("row_id")).first()[0],
    )

    def build_stats_expr(name: str, missing_expr: str, imputed_expr: str) -> str:
        return (
            f"struct({sql.text(name)} AS column_name, count_if({missing_expr}) AS n_missing, "
            f"count_if({imputed_expr}) AS n_filled, "
            f"{sql.double(cleaner.medians.get(name))} AS fill_value, "
            f"{sql.double(cleaner.caps.get(name))} AS cap_value, "
            f"{f'count_if({_is_capped_expr(name, cleaner)})' if name in CAPPED_COLUMNS else '0L'} AS n_capped)"
        )

    has_prior_date = (
        "false" if first_dated_row_id is None else f"row_id > {first_dated_row_id}"
    )
    stats_exprs = [
        *(
            build_stats_expr(
                n, f"{sql.finite(n)} IS NULL", _is_imputed_expr(n, cleaner)
            )
            for n in MEDIAN_IMPUTED_COLUMNS
        ),
        *(
            build_stats_expr(name, f"{name} IS NULL", f"{name} IS NULL")
            for name in ONE_HOT_COLUMNS
        ),
        build_stats_expr(
            "sale_date", "sale_date IS NULL", f"sale_date IS NULL AND {has_prior_date}"
        ),
    ]
    return sales_df.selectExpr(f"array({', '.join(stats_exprs)}) AS report").selectExpr(
        "inline(report)"
    )


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, area ratio, age at sale and rooms per bedroom from cleaned sales."""
    sales_df = read_table(spark, data_dir, "listings")
    area_cols = ["landsize", "building_area"]
    cleaner, date_filled_df = run_concurrently(
        spark,
        lambda: NumericCleaner.fit(
            sales_df, fill=["rooms", "bedroom2", *area_cols], cap=area_cols
        ),
        lambda: forward_fill(parse_dates(sales_df), "sale_date", ["row_id"]),
    )
    derived_df = add_derived_features(cleaner.clean(date_filled_df))
    return derived_df.drop(*set(sales_df.columns) - {"row_id"})


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every sale Low, Medium or High by the quantiles of the imputed, capped price."""
    sales_df = read_table(spark, data_dir, "listings")
    tiers_df = _assign_price_tiers(sales_df, fit_price_rules(sales_df))
    return tiers_df.withColumn("tier_name", code_to_name("tier", TIER_NAMES))


def price_tiers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign price tiers using a median, cap and tier thresholds approximated in a single pass."""
    sales_df = read_table(spark, data_dir, "listings")
    cleaner = fit_price_rules(sales_df, exact=False)
    estimates = (
        cleaner.medians["price"],
        cleaner.caps["price"],
        *cleaner.cuts["price"],
    )
    names = ("fill_value", "cap_value", "low_cut", "high_cut")
    literal_exprs = [
        f"{sql.double(value)} AS {name}" for name, value in zip(names, estimates)
    ]
    tiers_df = _assign_price_tiers(sales_df, cleaner)
    return tiers_df.selectExpr(
        "row_id", "was_missing", "clean_price", "tier", *literal_exprs
    )


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts and price range of each price tier."""
    grouped_by_tier = price_tiers(spark, data_dir).groupBy("tier", "tier_name")
    return grouped_by_tier.agg(
        expr("count(*) AS n_rows"),
        expr("count_if(was_missing) AS n_imputed"),
        expr("count(*) / sum(count(*)) OVER () AS row_share"),
        expr("min(clean_price) AS min_price"),
        expr("max(clean_price) AS max_price"),
    ).where("tier IS NOT NULL")


def clean_on_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tier all sales, fitting only on the training rows to avoid data leakage."""
    sales_df = random_split(read_table(spark, data_dir, "listings"), ["row_id"])
    cleaner = NumericCleaner.fit(
        sales_df.where("data_split = 'train'"),
        CAPPED_COLUMNS,
        CAPPED_COLUMNS,
        ["price"],
    )
    n_missing = _count_true_expr(
        [f"{sql.finite(name)} IS NULL" for name in CAPPED_COLUMNS], "n_missing"
    )
    return with_tiers(
        sales_df.selectExpr("row_id", "data_split", *CAPPED_COLUMNS, n_missing), cleaner
    )


def _assign_price_tiers(sales_df: DataFrame, cleaner: NumericCleaner) -> DataFrame:
    flagged_df = sales_df.select(
        "row_id", "price", is_missing("price").alias("was_missing")
    )
    return with_tiers(flagged_df, cleaner).withColumnRenamed("price", "clean_price")


def _is_imputed_expr(name: str, cleaner: NumericCleaner) -> str:
    return "false" if cleaner.medians[name] is None else f"{sql.finite(name)} IS NULL"


def _is_capped_expr(name: str, cleaner: NumericCleaner) -> str:
    imputed_value = f"coalesce({sql.finite(name)}, {sql.double(cleaner.medians[name])})"
    return f"{imputed_value} > {sql.double(cleaner.caps[name])}"


def _count_true_expr(conditions: list[str], alias: str) -> str:
    return (
        " + ".join(f"if({condition}, 1, 0)" for condition in conditions)
        + f" AS {alias}"
    )
