import math
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from homeworth.functions.dates import parse_date
from homeworth.operators.cleaning import NumericCleaner, fill_missing_with_zero
from homeworth.operators.columns import drop_columns_matching, select_columns
from homeworth.plans import cleaning, cleaning_sql, features, features_sql
from homeworth.preparation import Preprocessor, fit_price_rules, with_tiers
from homeworth.sales import CAPPED_COLUMNS
from homeworth.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    to_sorted_pandas,
    read_arrow,
    run_sql,
    write_tables,
)


def make_prices_df(spark, values):
    return spark.createDataFrame(pa.table({"price": pa.array(values, pa.float64())}))


@pytest.mark.parametrize("gap", [None, math.nan, math.inf])
def test_imputation_capping_and_binning_are_fitted_sequentially(spark, gap):
    sales_df = make_prices_df(spark, [1, 2, 3, 10, gap])
    cleaner = fit_price_rules(sales_df)
    assert cleaner == NumericCleaner(
        {"price": 2.5}, {"price": 9.72}, {"price": [2.16, 2.84]}
    )
    assert [row.tier for row in with_tiers(sales_df, cleaner).collect()] == [
        0,
        0,
        2,
        2,
        1,
    ]


@pytest.mark.parametrize(
    ("values", "tiers"),
    [
        ([1, 2, 2, 2, 3, 3, 3, 9], [0, 0, 0, 0, 1, 1, 1, 2]),
        ([1, 5, 5, 5, 9], [0, 0, 0, 0, 2]),
    ],
)
def test_price_on_bin_edge_is_assigned_to_lower_tier(spark, values, tiers):
    sales_df = make_prices_df(spark, values)
    assert [
        row.tier for row in with_tiers(sales_df, fit_price_rules(sales_df)).collect()
    ] == tiers


def test_capping_preserves_missing_values_and_zero_fill_replaces_them(spark):
    sales_df = make_prices_df(spark, [-4, 0, 100, None, math.inf])
    capped_df = NumericCleaner.fit(sales_df, cap=["price"], cap_level=0.75).clean(
        sales_df
    )
    assert [row.price for row in capped_df.collect()] == [-4, 0, 50, None, None]
    assert [
        row.price for row in fill_missing_with_zero(sales_df, ["price"]).collect()
    ] == [-4, 0, 100, 0, 0]


def test_parse_date_returns_null_for_invalid_or_malformed_dates(spark):
    valid = {"3/12/2016": date(2016, 12, 3), "29/02/2024": date(2024, 2, 29)}
    invalid = [
        "31/02/2017",
        "soon",
        "3/12/16",
        "3/12/2016 ",
        "3/12/2016\n",
        "2016-12-03",
        None,
    ]
    df = spark.createDataFrame(pa.table({"text": [*valid, *invalid]}))
    assert dict(
        df.select("text", parse_date("text")).collect()
    ) == valid | dict.fromkeys(invalid)


def test_drop_and_select_columns(spark):
    df = spark.createDataFrame(
        pa.table({"Unnamed: 0": [0], "a.b": [1], "unnamed": [2]})
    )
    assert drop_columns_matching(df, "^Unnamed").columns == ["a.b", "unnamed"]
    with pytest.raises(ValueError, match="absent from the table: price"):
        select_columns(df, ["a.b", "price"])


def test_cleaning_is_fitted_on_training_rows_only(spark, awkward_dir):
    cleaned = to_sorted_pandas(
        cleaning.clean_on_train_only(spark, awkward_dir), "row_id"
    )
    raw = to_sorted_pandas(read_arrow(awkward_dir, "listings"), "row_id")[
        list(CAPPED_COLUMNS)
    ]
    raw = raw.where(np.isfinite(raw))
    is_train = cleaned.data_split == "train"
    filled = raw.fillna(raw[is_train].median())
    capped = filled.clip(upper=filled[is_train].quantile(0.99), axis=1)
    bin_edges = capped.price[is_train].quantile([0.33, 0.67])
    assert (~is_train).sum() == math.ceil(len(raw) / 5)
    np.testing.assert_allclose(cleaned[list(CAPPED_COLUMNS)], capped)
    assert list(cleaned.tier) == list(np.searchsorted(bin_edges, capped.price))
    assert list(cleaned.n_missing) == list(raw.isna().sum(axis=1))


def test_approx_price_tiers_are_within_rank_error(spark, larger_sample_dir):
    tiers = to_sorted_pandas(
        cleaning.price_tiers_approx(spark, larger_sample_dir), "row_id"
    )
    raw = to_sorted_pandas(read_arrow(larger_sample_dir, "listings"), "row_id").price
    first_row = tiers.iloc[0]
    filled = raw.fillna(first_row.fill_value)
    estimates = [
        (first_row.fill_value, raw.dropna(), 0.5),
        (first_row.cap_value, filled, 0.99),
        (first_row.low_cut, tiers.clean_price, 0.33),
        (first_row.high_cut, tiers.clean_price, 0.67),
    ]
    for estimate, values, probability in estimates:
        assert (
            values.quantile(probability - 0.001)
            <= estimate
            <= values.quantile(probability + 0.001)
        )
    assert list(tiers.clean_price) == list(filled.clip(upper=first_row.cap_value))
    bin_edges = [first_row.low_cut, first_row.high_cut]
    assert list(tiers.tier) == list(np.searchsorted(bin_edges, tiers.clean_price))


@pytest.mark.parametrize("tables", ["larger_sample_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sales = read_arrow(data_dir, "listings").to_pandas()
    estimates = cleaning.level_counts_approx(spark, data_dir).collect()
    assert len(estimates) == 7
    for col_name, n_non_null, n_null, n_distinct in estimates:
        assert (n_non_null, n_null) == (
            sales[col_name].count(),
            sales[col_name].isna().sum(),
        )
        assert n_distinct == pytest.approx(sales[col_name].nunique(), rel=0.02)


@pytest.mark.parametrize("n_rows", [0, 1, 40])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (cleaning.cleaning_report, cleaning_sql.CLEANING_CHANGES),
        (cleaning.tier_summary, cleaning_sql.TIER_SUMMARY),
        (features.prepare_features, features_sql.PREPARED_LISTINGS),
    ],
    ids=["report", "tiers", "features"],
)
def test_jobs_match_sql_with_all_null_columns(
    spark, awkward_dir, tmp_path, job, statement, n_rows
):
    sales = read_arrow(awkward_dir, "listings").slice(0, n_rows)
    for col_name in ("price", "rooms", "landsize", "suburb", "seller", "sale_date"):
        nulls = pa.nulls(n_rows, sales[col_name].type)
        sales = sales.set_column(sales.column_names.index(col_name), col_name, nulls)
    data_dir = write_tables(tmp_path, listings=sales)
    assert_same_rows(job(spark, data_dir), run_sql(statement, data_dir))


def test_preprocessor_skips_missing_optional_columns(spark, awkward_dir):
    sales_df = read_table(spark, awkward_dir, "listings")
    subset_df = sales_df.drop("suburb", "sale_date", "bedroom2", "address")
    preprocessor, prepared_df = Preprocessor.fit_transform(subset_df, ["row_id"])
    assert not {"suburb_code", "sale_year", "age", "rooms_per_bedroom"} & set(
        prepared_df.columns
    )
    assert {"year_built", "area_ratio", "seller_slot", "tier"} <= set(
        prepared_df.columns
    )
    transformed_df = preprocessor.transform_new(sales_df, ["row_id"])
    assert_same_rows(transformed_df.drop("tier"), prepared_df.drop("tier"))


def test_extra_numeric_columns_pass_through_as_features(spark, awkward_dir):
    sales_df = read_table(spark, awkward_dir, "listings").selectExpr(
        "*", "year_built AS renovated"
    )
    preprocessor, prepared_df = Preprocessor.fit_transform(
        sales_df, ["row_id"], extra=["renovated"]
    )
    assert preprocessor.matrix(prepared_df).names[16:18] == (
        "rooms_per_bedroom",
        "renovated",
    )
    assert prepared_df.where("NOT renovated <=> year_built").isEmpty()


def test_prepare_features_reports_missing_required_columns(
    spark, awkward_dir, tmp_path
):
    sales = read_arrow(awkward_dir, "listings").drop_columns(["price", "seller"])
    with pytest.raises(ValueError, match="absent from the sales: price, seller"):
        features.prepare_features(spark, write_tables(tmp_path, listings=sales))
