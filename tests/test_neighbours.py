import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from homeworth.operators import kd_tree, lookup, neighbours
from homeworth.operators.matrix import DenseView, FeatureMatrix
from homeworth.operators.neighbours import NeighbourIndex
from homeworth.operators.oversampling import smote
from homeworth.operators.scaling import Scaler
from homeworth.plans import features_sql, sampling
from homeworth.plans.cleaning_sql import PRICE_TIERS
from homeworth.sales import MEASURE_COLUMNS
from tests.helpers import (
    assert_same_rows,
    to_sorted_pandas,
    make_feature_matrix,
    read_arrow,
    run_sql,
)


def brute_force_knn_distances(points: pd.DataFrame, labels: pd.Series) -> pd.DataFrame:
    """Return each row's distances to its five nearest same-class neighbours, padded with inf."""
    distances_by_id = {}
    for _, class_points in points.groupby(labels):
        values = class_points.to_numpy()
        for row_id, point in zip(class_points.index, values):
            distances = np.append(
                np.sqrt(((values - point) ** 2).sum(axis=1)), [np.inf] * 6
            )
            distances_by_id[row_id] = np.sort(np.partition(distances, 5)[:6])[1:]
    return pd.DataFrame.from_dict(distances_by_id, orient="index").sort_index()


def distances_between(points: pd.DataFrame, first_ids, second_ids) -> np.ndarray:
    return np.linalg.norm(
        points.loc[first_ids].to_numpy() - points.loc[second_ids], axis=1
    )


def assert_valid_neighbours(
    actual: pd.DataFrame, points: pd.DataFrame, labels: pd.Series
) -> None:
    assert (actual.row_id != actual.neighbour_id).all()
    assert not actual.duplicated(["row_id", "neighbour_id"]).any()
    assert list(labels[actual.row_id]) == list(labels[actual.neighbour_id])
    true_distances = distances_between(points, actual.row_id, actual.neighbour_id)
    np.testing.assert_allclose(actual.neighbour_distance, true_distances, atol=1e-9)


def load_points_and_labels(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    points = to_sorted_pandas(
        run_sql(features_sql.SCALED_MEASURES, data_dir), "row_id"
    ).set_index("row_id")
    return (
        points,
        to_sorted_pandas(run_sql(PRICE_TIERS, data_dir), "row_id")
        .set_index("row_id")
        .tier,
    )


@pytest.fixture
def small_regions(monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_REGION_ROWS", 100)
    monkeypatch.setattr(neighbours, "MAX_TASK_VALUES", 3_000)


def test_cross_region_search_is_exact_with_skewed_data(spark, small_regions):
    rng = np.random.default_rng(0)
    values = np.column_stack(
        [rng.normal(size=(2_400, 9)).round(1), rng.random((2_400, 8)) < 0.01]
    )
    values[::3], values[1] = values[0], 1e6
    labels = pd.Series(np.append(rng.random(2_396) < 0.1, [2, 2, 2, 3]))
    matrix = make_feature_matrix(spark, values, labels)
    index = NeighbourIndex.build(matrix, matrix.class_sizes())
    assert (
        index.points.groupBy("region", "shard").count().where("count >= 400").isEmpty()
    )

    actual = to_sorted_pandas(index.nearest(), "row_id", "neighbour_rank")
    points = pd.DataFrame(values)
    assert_valid_neighbours(actual, points, labels)
    expected = brute_force_knn_distances(points, labels).to_numpy().ravel()
    np.testing.assert_allclose(
        actual.neighbour_distance, expected[np.isfinite(expected)]
    )


def test_salting_bounds_query_shard_pairs_for_skewed_region(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_TASK_ROWS", 100)
    original_in_lanes = NeighbourIndex._in_lanes
    pair_counts = []

    def record_pair_counts(index, visits, hosts, keys, **kwargs):
        visits, hosts = original_in_lanes(index, visits, hosts, keys, **kwargs)
        if keys == ["host"]:
            sizes = visits.groupBy("host", "lane").count().collect()
            pair_counts.extend(size * index.n_shards[host] for host, _, size in sizes)
        return visits, hosts

    monkeypatch.setattr(NeighbourIndex, "_in_lanes", record_pair_counts)
    # Each of the first 60 points is closer to the 2,000 duplicates than to any other point.
    values = np.vstack([np.eye(60), np.zeros((2_000, 60))])
    labels = pd.Series([0] * 2_060)
    index = NeighbourIndex.build(make_feature_matrix(spark, values, labels), {0: 2_060})
    actual = to_sorted_pandas(index.nearest(), "row_id", "neighbour_rank")
    assert_valid_neighbours(actual, pd.DataFrame(values), labels)
    assert list(actual.neighbour_distance) == [1] * 300 + [0] * 10_000
    assert max(pair_counts) < 400


def test_shard_size_is_bounded_for_large_low_dimensional_input(spark):
    df = spark.range(1_200_000).selectExpr(
        "id row_id", "0 label", "map(0, double(id)) features"
    )
    index = NeighbourIndex.build(FeatureMatrix(df, ("x",), (0.0,)), {0: 1_200_000})
    assert (
        index.points.groupBy("region", "shard")
        .count()
        .where("count > 160000")
        .isEmpty()
    )


def test_high_dimensional_points_and_queries_fit_in_128_mb_per_task():
    view = DenseView([0.0] * 266, range(266))
    assert 2 * neighbours._rows_per_task(view) * 266 * 8 <= 128 * 2**20


def test_leaf_drops_constant_dimensions_but_distances_use_all_dimensions():
    rng = np.random.default_rng(0)
    values = np.ones((300, 200))
    values[:, [3, 70]] = rng.normal(size=(300, 2))
    assert kd_tree._LeafNode.of(values, np.arange(300), 5).shifted.shape == (300, 2)

    queries = kd_tree.Points(np.arange(300, 320), rng.normal(size=(20, 200)))
    candidates = kd_tree.Points(np.arange(300), values)
    ids, squared_distances = kd_tree.find_nearest_points(
        queries, candidates, np.full(20, np.inf), 5, 1.0
    )
    expected = ((queries.values[:, None] - values) ** 2).sum(axis=2)
    np.testing.assert_array_equal(ids, expected.argsort()[:, :5])
    np.testing.assert_allclose(squared_distances, np.sort(expected)[:, :5])


def test_minority_tier_neighbours_match_brute_force(spark, awkward_dir):
    points, tiers = load_points_and_labels(awkward_dir)
    actual = to_sorted_pandas(
        sampling.same_tier_neighbours(spark, awkward_dir), "row_id", "neighbour_rank"
    )
    assert_valid_neighbours(actual, points, tiers)
    is_minority = tiers.map(tiers.value_counts()) < tiers.value_counts().max()
    expected = brute_force_knn_distances(points, tiers)[is_minority].to_numpy().ravel()
    np.testing.assert_allclose(actual.neighbour_distance, expected)


def test_approximate_neighbours_have_high_recall(spark, larger_sample_dir):
    points, tiers = load_points_and_labels(larger_sample_dir)
    actual = to_sorted_pandas(
        sampling.same_tier_neighbours_approx(spark, larger_sample_dir), "row_id"
    )
    assert_valid_neighbours(actual, points, tiers)
    kth_distance = brute_force_knn_distances(points, tiers)[4][actual.row_id].to_numpy()
    assert len(actual) == 5 * len(points)
    assert (actual.neighbour_distance <= kth_distance + 1e-9).groupby(
        actual.tier
    ).mean().min() > 0.95


@pytest.mark.parametrize("label", ["tier", "property_type"])
def test_smote_interpolates_between_nearest_neighbours(spark, awkward_dir, out, label):
    points, classes = load_points_and_labels(awkward_dir)
    job = sampling.oversample_tiers
    if label == "property_type":
        types = to_sorted_pandas(
            read_arrow(awkward_dir, "listings"), "row_id"
        ).set_index("row_id")[label]
        job = sampling.oversample_types_approx
        classes = types.where(types.isin(list("hut")))
    synthetic = to_sorted_pandas(job(spark, awkward_dir, out.path), label, "sample_no")

    sizes = classes.value_counts().sort_index()
    assert list(synthetic.sample_no) == [
        i + 1 for size in sizes for i in range(sizes.max() - size)
    ]
    assert (
        list(classes[synthetic.base_id])
        == list(classes[synthetic.neighbour_id])
        == list(synthetic[label])
    )
    kth_distance = brute_force_knn_distances(points, classes)[4][
        synthetic.base_id
    ].to_numpy()
    is_in_top_k = (
        distances_between(points, synthetic.base_id, synthetic.neighbour_id)
        <= kth_distance + 1e-9
    )
    assert is_in_top_k.mean() >= (1 if label == "tier" else 0.95)
    base, neighbour = (
        points.loc[ids].to_numpy()
        for ids in (synthetic.base_id, synthetic.neighbour_id)
    )
    interpolated = base + synthetic.fraction.to_numpy()[:, None] * (neighbour - base)
    np.testing.assert_allclose(
        synthetic[list(MEASURE_COLUMNS)], interpolated, atol=1e-9
    )

    balanced = to_sorted_pandas(out.read("balanced"), "row_id").set_index("row_id")
    assert balanced.index.is_unique and balanced.is_synthetic.sum() == len(synthetic)
    np.testing.assert_allclose(
        balanced[~balanced.is_synthetic][list(MEASURE_COLUMNS)], points, atol=1e-9
    )


def test_oversampling_is_uniform_and_independent_of_partitioning(spark, small_regions):
    rng = np.random.default_rng(1)
    values = rng.integers(0, 6, (2_300, 4)) / 10
    labels = np.arange(2_300) < 300

    def generate_synthetic_rows(order: np.ndarray, n_partitions: int):
        matrix = make_feature_matrix(
            spark, values[order], labels[order], order, n_partitions
        )
        synthetic_matrix = smote(Scaler.fit(matrix).standard_scale(matrix)).where(
            "is_synthetic"
        )
        return synthetic_matrix.as_columns(
            "row_id", "base_id", "neighbour_id", "fraction"
        ).toArrow()

    synthetic = generate_synthetic_rows(np.arange(2_300), 1)
    assert_same_rows(
        generate_synthetic_rows(rng.permutation(2_300), 5), synthetic, tolerance=0
    )
    base_counts = np.bincount(synthetic["base_id"], minlength=300)
    assert base_counts.var() == pytest.approx(base_counts.mean(), rel=0.3)
    assert np.histogram(synthetic["fraction"], bins=4, range=(0, 1))[0].min() > 360


def test_smote_rejects_five_row_minority_class_and_skips_balanced_input(spark):
    values = np.arange(14.0)[:, None]
    with pytest.raises(ValueError, match="Class 1 has 5 rows"):
        smote(make_feature_matrix(spark, values, [0] * 9 + [1] * 5))
    assert smote(make_feature_matrix(spark, values[:4], [0, 0, 1, 1])).rows.count() == 4


def test_oversized_regions_from_small_sample_are_split_again(
    spark, small_regions, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_TASK_VALUES", 200)
    monkeypatch.setattr(neighbours, "MAX_SAMPLE_ROWS", 50)
    original_spread_visits = NeighbourIndex._spread_visits
    query_counts = []

    def record_query_counts(index, planned):
        visits, hosts = original_spread_visits(index, planned)
        query_counts.append(visits.count())
        return visits, hosts

    monkeypatch.setattr(NeighbourIndex, "_spread_visits", record_query_counts)
    values = np.random.default_rng(0).random((4_000, 2))
    labels = pd.Series([0] * 4_000)
    index = NeighbourIndex.build(make_feature_matrix(spark, values, labels), {0: 4_000})
    actual = to_sorted_pandas(index.nearest(), "row_id", "neighbour_rank")
    assert (
        len(index.n_shards) < 5
        and sum(index.n_shards) > 40
        and query_counts[0] < len(values)
    )
    assert (
        index.points.groupBy("region", "shard").count().where("count > 200").isEmpty()
    )
    expected = (
        brute_force_knn_distances(pd.DataFrame(values), labels).to_numpy().ravel()
    )
    np.testing.assert_allclose(actual.neighbour_distance, expected)


@pytest.mark.parametrize("broadcast_bytes", [0, lookup.BROADCAST_BYTES])
def test_smote_avoids_partition_skew_for_tiny_minority_class(
    spark, monkeypatch, set_conf, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.leafNodeDefaultParallelism", "16")
    set_conf("spark.sql.shuffle.partitions", "32")
    matrix = make_feature_matrix(
        spark, np.arange(12_012.0)[:, None], np.arange(12_012) < 6
    )
    synthetic_df = smote(matrix).rows.where("is_synthetic")
    partition_sizes = [
        count
        for _, count in synthetic_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 12_000 and max(partition_sizes) < 12_000 / 8
