"""Mutual information between binned features and the label, and top-k feature selection."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    desc,
    expr,
    lit,
    row_number,
)

from homeworth.functions import sql
from homeworth.operators.matrix import FeatureMatrix
from homeworth.operators.quantiles import (
    Distribution,
    Distributions,
    compute_exact_distributions,
    compute_approx_distributions,
)
from homeworth.runtime import checkpoint, run_concurrently, create_local_dataframe

N_BINS = 32
SELECT_K = 20
SCORE_DECIMALS = 9

_SKETCH_POINTS = 16 * N_BINS


@dataclass(frozen=True)
class ValueCounts:
    """Row counts per ``feature_pos, feature_value, label``.

    Any univariate feature score can be derived from these counts, which are far smaller than the
    matrix when feature values repeat.
    """

    counts: DataFrame
    class_sizes: dict[int, int]
    width: int

    @classmethod
    def of(
        cls, matrix: FeatureMatrix, class_sizes: dict[int, int] | None = None
    ) -> ValueCounts:
        sizes = matrix.class_sizes() if class_sizes is None else class_sizes
        return cls._of_entries(matrix.entries("label"), matrix.background, sizes)

    @classmethod
    def sketched(cls, matrix: FeatureMatrix) -> ValueCounts:
        """Like :meth:`of`, but first bin high-cardinality features at approximate quantiles.

        This bounds the size of the counts, even for features whose values are all distinct.
        """
        entries_df = matrix.entries("label")
        values_df = entries_df.selectExpr(
            "feature_pos AS key", "feature_value AS value"
        )
        class_sizes, dists, distinct_counts = run_concurrently(
            entries_df.sparkSession,
            matrix.class_sizes,
            lambda: compute_approx_distributions(values_df, _SKETCH_POINTS),
            values_df.groupBy("key").agg(approx_count_distinct("value")).collect,
        )
        n_rows = sum(class_sizes.values())
        defaults = list(matrix.background)
        edges: list[list[float]] = [[] for _ in defaults]
        for position, n_distinct in distinct_counts:
            if n_distinct > 2 * N_BINS:
                explicit_dist, default = dists[position], defaults[position]
                full_dist = Distribution(
                    explicit_dist.buckets, n_missing=n_rows - explicit_dist.n_values
                )
                ranks = _edge_ranks(n_rows, N_BINS)
                edges[position] = [
                    full_dist.filled_value_at(rank, default) for rank in ranks
                ]
                defaults[position] = sum(edge < default for edge in edges[position])
        is_binned = f"{sql.bigint_array_literal(map(len, edges))}[feature_pos] > 0"
        binned_value = expr(f"if({is_binned}, double(bin), feature_value)")
        binned_df = _assign_bins(entries_df, edges).withColumn(
            "feature_value", binned_value
        )
        return cls._of_entries(binned_df, defaults, class_sizes)

    @classmethod
    def _of_entries(
        cls,
        entries_df: DataFrame,
        defaults: Sequence[float],
        class_sizes: dict[int, int],
    ) -> ValueCounts:
        """Count all rows under each feature's default value, then apply explicit entries as deltas."""
        group_cols = ("feature_pos", "label", "feature_value")
        explicit_df = entries_df.groupBy(*group_cols).agg(expr("count(*) AS n_listed"))
        default_expr = f"{sql.double_array_literal(defaults)}[feature_pos]"
        delta_expr = f"stack(2, feature_value, n_listed, {default_expr}, -n_listed) AS (feature_value, n_rows)"
        deltas_df = explicit_df.selectExpr("feature_pos", "label", delta_expr)
        initial_counts = [
            (position, label, float(default), size)
            for position, default in enumerate(defaults)
            for label, size in class_sizes.items()
        ]
        schema = "feature_pos int, label int, feature_value double, n_rows bigint"
        counts = deltas_df.union(
            create_local_dataframe(entries_df.sparkSession, initial_counts, schema)
        ).groupBy(*group_cols)
        counts = counts.agg(expr("sum(n_rows) AS n_rows")).where("n_rows > 0")
        return cls(checkpoint(counts), class_sizes, len(defaults))

    def distributions(self, *bin_counts: int) -> list[Distribution]:
        """Return each feature's distribution, exact at the edges for ``N_BINS`` and ``bin_counts``."""

        def get_required_buckets(dist: Distribution) -> set:
            if len(dist.buckets) <= N_BINS:
                return set(dist.buckets)
            rank_lists = (
                _edge_ranks(dist.n_values, n_bins) for n_bins in (N_BINS, *bin_counts)
            )
            return dist.buckets_at(rank for ranks in rank_lists for rank in ranks)

        def get_buckets_by_feature(dists: Distributions) -> dict:
            return {
                position: get_required_buckets(dist) for position, dist in dists.items()
            }

        columns = ("feature_pos AS key", "feature_value AS value", "n_rows AS weight")
        dists = compute_exact_distributions(
            self.counts.selectExpr(*columns), get_buckets_by_feature
        )
        return [dists[position] for position in range(self.width)]


def compute_quantile_edges(dist: Distribution, n_bins: int) -> list[float]:
    """Return the distinct upper edges of equal-frequency bins, excluding the last bin's edge.

    A value falls in bin ``floor(n_bins * r / n)``, where r is the number of smaller values.
    """
    return sorted({dist.value_at(rank) for rank in _edge_ranks(dist.n_values, n_bins)})


def _edge_ranks(n_rows: int, n_bins: int) -> list[int]:
    return [(bin_idx * n_rows - 1) // n_bins for bin_idx in range(1, n_bins)]


def _assign_bins(df: DataFrame, edges: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``bin``, the count of the feature's edges below the value, by unrolled binary search."""
    padded_edges = [
        [*feature_edges, *[math.inf] * (N_BINS - len(feature_edges))]
        for feature_edges in edges
    ]
    schema = "feature_pos int, edges array<double>"
    edges_df = create_local_dataframe(df.sparkSession, enumerate(padded_edges), schema)
    df = df.join(broadcast(edges_df), "feature_pos").withColumn("bin", lit(0))
    step = N_BINS // 2
    while step:
        next_bin = f"bin + if(edges[bin + {step - 1}] < feature_value, {step}, 0)"
        df = df.withColumn("bin", expr(next_bin))
        step = step // 2
    return df.drop("edges")


def mutual_information(
    value_counts: ValueCounts, distributions: Sequence[Distribution] | None = None
) -> DataFrame:
    """Compute mutual information in nats per ``feature_pos``, over ``n_bins`` non-empty bins.

    Features with at most ``N_BINS`` distinct values get one bin per value; others get quantile bins.
    """
    edges = [
        (
            [bucket.low for bucket in dist.buckets]
            if len(dist.buckets) <= N_BINS
            else compute_quantile_edges(dist, N_BINS)
        )
        for dist in distributions or value_counts.distributions()
    ]
    n_rows = sum(value_counts.class_sizes.values())

    def build_class_term(label: int, class_size: int) -> str:
        joint_count = f"sum(if(label = {label}, n_rows, NULL))"
        lift = f"{joint_count} / sum(n_rows) / {sql.double(class_size / n_rows)}"
        return f"coalesce({joint_count} / {n_rows} * ln({lift}), 0)"

    terms = " + ".join(
        ["0D", *(build_class_term(*item) for item in value_counts.class_sizes.items())]
    )
    grouped = _assign_bins(value_counts.counts, edges).groupBy("feature_pos", "bin")
    return (
        grouped.agg(expr(f"{terms} AS term"))
        .groupBy("feature_pos")
        .agg(expr("int(count(*)) AS n_bins"), expr("greatest(sum(term), 0D) AS score"))
    )


def select_k_best(scores_df: DataFrame, k: int = SELECT_K) -> DataFrame:
    """Return the top ``k`` rows of ``feature_pos, score``; ties go to the higher ``feature_pos``.

    ``score_rank`` is the one-based rank by score. ``new_pos`` is the zero-based index among the
    selected features, in their original order.
    """
    sort_order = (F.round("score", SCORE_DECIMALS).desc(), desc("feature_pos"))
    return (
        scores_df.orderBy(*sort_order)
        .limit(k)
        .select(
            "feature_pos",
            "score",
            row_number().over(Window.orderBy(*sort_order)).alias("score_rank"),
            (row_number().over(Window.orderBy("feature_pos")) - 1).alias("new_pos"),
        )
    )
