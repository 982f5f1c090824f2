import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from homeworth.operators import splitting
from homeworth.plans import sampling, sampling_sql
from tests.helpers import assert_same_rows, to_sorted_pandas, run_sql

class_sizes = (
    st.lists(st.integers(1, 500), min_size=1, max_size=6).map(enumerate).map(dict)
)


def test_holdout_quotas_use_largest_remainder_method():
    assert splitting.holdout_quotas({0: 11, 1: 7, 2: 4}) == {
        0: [2, 9],
        1: [2, 5],
        2: [1, 3],
    }
    assert splitting.holdout_quotas({0: 1, 1: 1, 2: 1}) == {
        0: [1, 0],
        1: [0, 1],
        2: [0, 1],
    }


@given(class_sizes)
def test_holdout_size_is_20_percent_rounded_up(sizes):
    quotas = splitting.holdout_quotas(sizes)
    assert sum(n_test for n_test, _ in quotas.values()) == -(-sum(sizes.values()) // 5)
    assert all(
        min(quotas[label]) >= 0 and sum(quotas[label]) == sizes[label]
        for label in sizes
    )


@given(class_sizes, st.integers(2, 7))
def test_fold_quotas_are_balanced_per_class_and_overall(sizes, n_folds):
    quotas = np.array(list(splitting.fold_quotas(sizes, n_folds).values()))
    assert list(quotas.sum(axis=1)) == list(sizes.values())
    assert np.ptp(quotas, axis=1).max() <= 1 and np.ptp(quotas.sum(axis=0)) <= 1


def test_split_sizes_are_exact_with_tied_random_values(spark):
    df = spark.range(100)
    tied_values = (col("id") % 4).cast("double")
    split_index = splitting.deal(
        df, ["id"], lit(0), tied_values, lambda _: {0: [30, 0, 33, 37]}
    )
    assert dict(df.groupBy(split_index).count().collect()) == {0: 30, 2: 33, 3: 37}


def test_splits_depend_on_the_seed_but_not_on_partitioning(spark):
    df = spark.range(503).selectExpr("id", "nullif(string(id % 3), '2') AS label")
    split_df = splitting.stratified_split(df, ["id"], "label")
    assert_same_rows(
        splitting.stratified_split(df.repartition(5), ["id"], "label"), split_df
    )
    assert (
        splitting.stratified_split(df, ["id"], "label", seed=1)
        .exceptAll(split_df)
        .count()
        > 100
    )
    assert split_df.where("data_split = 'test' AND label IS NULL").count() == 33


def test_random_split_has_exact_size_and_is_uniform_across_row_ids(spark, sample_dir):
    split = to_sorted_pandas(sampling.random_split(spark, sample_dir), "row_id")
    is_test = (split.data_split == "test").to_numpy()
    assert set(split.n_test) == {is_test.sum()} == {math.ceil(len(split) / 5)}
    for decile in np.array_split(is_test, 10):
        assert decile.sum() == pytest.approx(
            len(decile) / 5, abs=2 * math.sqrt(len(decile))
        )


def test_stratified_split_has_expected_sizes(spark, awkward_dir):
    sizes_df = (
        sampling.stratified_split(spark, awkward_dir)
        .groupBy("data_split", "tier")
        .count()
    )
    expected = run_sql(sampling_sql.SPLIT_SIZES, awkward_dir).select([0, 1, 2])
    assert_same_rows(sizes_df.withColumnRenamed("count", "n_rows"), expected)


def test_stratified_folds_are_balanced_and_shuffled(spark, sample_dir):
    folds = to_sorted_pandas(sampling.stratified_folds(spark, sample_dir), "row_id")
    sizes = pd.crosstab(folds.tier, folds.fold_no, margins=True).iloc[:, :-1]
    assert sizes.shape == (4, 5) and np.ptp(sizes.to_numpy(), axis=1).max() <= 1
    assert 0.14 < (folds.fold_no.diff() == 0).mean() < 0.26
