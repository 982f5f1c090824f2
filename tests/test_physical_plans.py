"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from homeworth.operators.matrix import DenseView
from homeworth.plans import cleaning, evaluation, features, sampling
from homeworth.preparation import Preprocessor
from homeworth.sources.tables import read_table

JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture
def explained(capsys):
    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        features.assemble_features,
        evaluation.confusion_matrix,
        evaluation.compare_model_pairs,
        evaluation.unfinished_searches,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample_dir, explained, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow", explained(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        cleaning.fill_missing_values,
        cleaning.clean_on_train_only,
        sampling.stratified_folds,
    ],
)
def test_fitted_cleaners_and_splits_apply_without_a_shuffle(
    spark, sample_dir, explained, job
):
    assert "Exchange" not in explained(job(spark, sample_dir))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, explained):
    plan = explained(cleaning.price_tiers(spark, sample_dir))
    assert "ReadSchema: struct<row_id:bigint,price:double>" in plan
    plan = explained(cleaning.drop_incomplete(spark, sample_dir), "formatted")
    assert (
        re.search(r"PushedFilters: .*IsNotNull\(price\)", plan)
        and "address" not in plan
    )


def test_forward_fill_window_is_partitioned_by_block(spark, awkward_dir, explained):
    plan = explained(cleaning.forward_fill_dates(spark, awkward_dir))
    assert re.search(r"windowspecdefinition\(_block_of_row_id#\w+, row_id#", plan)


@pytest.mark.parametrize("width", [1, 20, 40])
def test_selected_feature_lookup_uses_whole_stage_codegen(
    spark, explained, set_conf, width
):
    set_conf("spark.sql.adaptive.enabled", "false")
    df = spark.range(1).selectExpr("map(int(id), 7D) AS features").repartition(2)
    dense_df = df.select(DenseView([-0.5] * width, range(width)[::-1]).as_array())
    assert dense_df.first()[0] == [-0.5] * (width - 1) + [7]
    generated_code = explained(dense_df, "codegen")
    assert "lambdafunction" not in generated_code
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
    ]
    assert 0 < max(method_sizes) <= JIT_METHOD_SIZE_LIMIT


def test_preprocessor_codegen_is_within_jit_method_size_limit(
    spark, awkward_dir, explained, set_conf
):
    sales_df = read_table(spark, awkward_dir, "listings")
    preprocessor, prepared_df = Preprocessor.fit_transform(sales_df, ["row_id"])
    set_conf("spark.sql.adaptive.enabled", "false")
    for df in (prepared_df, preprocessor.transform_new(sales_df, ["row_id"])):
        generated_code = explained(preprocessor.matrix(df).rows, "codegen")
        method_sizes = [
            int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
        ]
        assert 0 < max(method_sizes) <= JIT_METHOD_SIZE_LIMIT
