import math
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from homeworth.operators import quantiles
from homeworth.operators.quantiles import (
    Bucket,
    Distribution,
    column_quantiles,
    quantile,
)
from homeworth.plans.cleaning import column_quantiles_approx
from tests.helpers import read_arrow

QUANTILE_LEVELS = {"least": 0.0, "q33": 0.33, "q50": 0.5, "q99": 0.99, "most": 1.0}


def collect_quantiles(spark, **columns) -> dict[str, list]:
    df = spark.createDataFrame(pa.table(columns))
    rows = column_quantiles(df, list(columns), QUANTILE_LEVELS).collect()
    return {col_name: values for col_name, _, *values in rows}


@pytest.mark.parametrize("buckets_per_pass", [16, 200_000])
def test_quantiles_are_exact_regardless_of_pass_count(
    spark, monkeypatch, buckets_per_pass
):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_PASS", buckets_per_pass)
    rng = np.random.default_rng(0)
    columns = {
        "narrow": 1e9 + rng.random(3_000),
        "tiny": rng.normal(size=3_000) * 1e-200,
        "heavy.tail": rng.standard_cauchy(3_000),
        "hot": np.where(rng.random(3_000) < 0.4, 5.0, rng.normal(5, 1e-3, 3_000)),
    }
    for col_name, actual in collect_quantiles(spark, **columns).items():
        np.testing.assert_allclose(
            actual,
            np.quantile(columns[col_name], list(QUANTILE_LEVELS.values())),
            1e-12,
        )


def test_quantiles_handle_extreme_and_missing_values(spark):
    max_float = sys.float_info.max
    actual = collect_quantiles(
        spark,
        plain=[1.0, 2.0, 3.0, 10.0],
        extreme=[-max_float, max_float, math.inf, math.nan],
        empty=[None, math.nan, -math.inf, None],
    )
    assert actual["plain"][2] == 2.5
    assert actual["extreme"][::2] == [-max_float, 0.0, max_float]
    assert actual["empty"] == [None] * len(QUANTILE_LEVELS)


def test_raises_when_input_changes_between_passes(spark):
    nondeterministic_df = spark.range(100).selectExpr(
        "id + unix_micros(current_timestamp()) AS x"
    )
    with pytest.raises(ValueError, match="changed between two passes"):
        column_quantiles(nondeterministic_df, ["x"], QUANTILE_LEVELS)


def test_integer_rank_is_robust_to_floating_point_error():
    assert 100 * 0.57 < 57
    assert quantile(float, 101, 0.57) == 57


@given(st.lists(st.integers(-5, 5)), st.integers(0, 6), st.integers(-6, 6))
def test_filled_value_at_matches_sorted_imputed_values(values, n_missing, fill_value):
    buckets = tuple(
        Bucket(value, value, values.count(value)) for value in sorted(set(values))
    )
    distribution = Distribution(buckets, n_missing)
    filled = [
        distribution.filled_value_at(rank, fill_value)
        for rank in range(distribution.n_rows)
    ]
    assert filled == sorted(values + [fill_value] * n_missing)


def test_approx_quantiles_are_within_rank_error(spark, larger_sample_dir):
    sales = read_arrow(larger_sample_dir, "listings").to_pandas()
    for col_name, n_values, *estimates in column_quantiles_approx(
        spark, larger_sample_dir
    ).collect():
        values = sales[col_name][np.isfinite(sales[col_name])]
        rank_error = 0.001 + 2 / len(values)
        assert n_values == len(values)
        for probability, estimate in zip((0.33, 0.5, 0.67, 0.99), estimates):
            assert (
                values.quantile(probability - rank_error)
                <= estimate
                <= values.quantile(probability + rank_error)
            )
