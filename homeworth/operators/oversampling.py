"""Class balancing by interpolating between nearest neighbours (SMOTE; Chawla et al., 2002)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from homeworth.functions import sql
from homeworth.functions.draws import SEED, seeded_randint, uniform
from homeworth.operators.lookup import lookup_join, salted_lookup_join
from homeworth.operators.matrix import FeatureMatrix
from homeworth.operators.neighbours import N_NEIGHBOURS, NeighbourIndex
from homeworth.operators.ordered import add_row_number
from homeworth.runtime import checkpoint, run_concurrently

_LINEAGE_COLUMN_TYPES = {
    "sample_no": "bigint",
    "base_id": "bigint",
    "neighbour_id": "bigint",
    "fraction": "double",
}


def smote(
    matrix: FeatureMatrix,
    class_sizes: dict[int, int] | None = None,
    *,
    k: int = N_NEIGHBOURS,
    slack: float = 0.0,
    seed: int = SEED,
) -> FeatureMatrix:
    """Oversample every class, or those in ``class_sizes``, to the size of the majority class.

    Returns all original rows plus the synthetic rows, flagged by ``is_synthetic``. Each synthetic
    row has an unused ``row_id`` and a ``sample_no`` that numbers it within its class. It is
    interpolated ``fraction`` of the way from row ``base_id`` to ``neighbour_id``, one of the base
    row's ``k`` nearest neighbours in the class. Base rows are sampled first, so the neighbour
    search runs only for them. ``slack`` is passed to :meth:`NeighbourIndex.nearest`.
    """
    sizes = matrix.class_sizes() if class_sizes is None else class_sizes
    majority_size = max(sizes.values(), default=0)
    minority_sizes = {
        label: size for label, size in sizes.items() if size < majority_size
    }
    for label, size in minority_sizes.items():
        if size <= k:
            raise ValueError(
                f"Class {label} has {size} rows; oversampling needs more than {k}"
            )

    null_lineage_exprs = [
        f"{dtype}(NULL) AS {name}" for name, dtype in _LINEAGE_COLUMN_TYPES.items()
    ]
    original_df = matrix.rows.selectExpr(
        "*", "false AS is_synthetic", *null_lineage_exprs
    )
    if not minority_sizes:
        return matrix.with_rows(original_df)

    index, samples_df = run_concurrently(
        matrix.rows.sparkSession,
        lambda: NeighbourIndex.build(matrix, minority_sizes),
        lambda: checkpoint(
            _draw_samples(matrix.rows, minority_sizes, majority_size, k, seed)
        ),
    )
    base_df = _join_neighbours(index, samples_df, k, slack)
    pairs_df = lookup_join(
        samples_df, base_df, ["base_id"], spread_by="row_id"
    ).selectExpr(
        "*",
        "element_at(neighbours, neighbour_rank).neighbour_id AS neighbour_id",
        "element_at(neighbours, neighbour_rank).features AS neighbour",
    )

    default_expr = f"{sql.double_array_literal(matrix.background)}[place]"
    start = f"coalesce(start, {default_expr})"
    stop = f"coalesce(stop, {default_expr})"
    interpolate_expr = (
        f"(place, start, stop) -> {start} + fraction * ({stop} - {start})"
    )
    synthetic_df = pairs_df.selectExpr(
        "row_id",
        "label",
        f"map_zip_with(base, neighbour, {interpolate_expr}) AS features",
        "true AS is_synthetic",
        *_LINEAGE_COLUMN_TYPES,
    )
    return matrix.with_rows(
        original_df.unionByName(synthetic_df, allowMissingColumns=True)
    )


def _join_neighbours(
    index: NeighbourIndex, samples_df: DataFrame, k: int, slack: float
) -> DataFrame:
    """Return each distinct base row with its features and its neighbours' features by rank.

    Samples from a rare class are skewed towards a few base rows, so every join before the final
    one uses deduplicated base rows instead of the samples.
    """
    knn_df = checkpoint(
        index.nearest(samples_df.selectExpr("base_id AS row_id").distinct(), k, slack)
    )
    features_df = index.points.selectExpr("row_id AS neighbour_id", "features")
    self_pairs_df = knn_df.where("neighbour_rank = 1").selectExpr(
        "row_id", "0", "row_id"
    )
    pairs_df = knn_df.select("row_id", "neighbour_rank", "neighbour_id").union(
        self_pairs_df
    )
    rank_map_expr = (
        "map_from_entries(collect_list((neighbour_rank, (neighbour_id, features))))"
    )
    joined_df = salted_lookup_join(
        pairs_df, features_df, ["neighbour_id"]
    ).withColumnRenamed("row_id", "base_id")
    grouped_df = joined_df.groupBy("base_id").agg(
        expr(f"{rank_map_expr} AS neighbours")
    )
    return checkpoint(grouped_df.selectExpr("*", "neighbours[0].features AS base"))


def _draw_samples(
    df: DataFrame, class_sizes: dict[int, int], target_size: int, k: int, seed: int
) -> DataFrame:
    """Generate each synthetic row's id and its random base row, neighbour rank and fraction."""
    spark = df.sparkSession
    minority_df = df.where(col("label").isin(*class_sizes)).selectExpr(
        "label", "row_id AS base_id"
    )
    numbered_df, next_id = run_concurrently(
        spark,
        lambda: add_row_number(minority_df, ["base_id"], "place", by=["label"]),
        lambda: _find_synthetic_start_id(
            df, sum(target_size - size for size in class_sizes.values())
        ),
    )
    class_dfs = []
    for label, size in class_sizes.items():
        class_dfs.append(
            spark.range(target_size - size).selectExpr(
                f"id + {next_id}L AS row_id",
                f"{label} AS label",
                "id + 1 AS sample_no",
                f"{size}L AS class_size",
            )
        )
        next_id += target_size - size
    key_cols = ("label", "sample_no")
    random_cols = {
        "place": seeded_randint(col("class_size"), "base", *key_cols, seed=seed),
        "neighbour_rank": (
            seeded_randint(lit(k), "neighbour", *key_cols, seed=seed) + 1
        ).cast("int"),
        "fraction": uniform("fraction", *key_cols, seed=seed),
    }
    samples_df = reduce(DataFrame.union, class_dfs).withColumns(random_cols)
    joined_df = salted_lookup_join(
        samples_df, numbered_df, ["label", "place"], spread_by="row_id"
    )
    return joined_df.drop("place", "class_size")


def _find_synthetic_start_id(df: DataFrame, n_synthetic: int) -> int:
    min_id, max_id = df.agg(F.min("row_id"), F.max("row_id")).first()
    if max_id + n_synthetic < 2**63:
        return max_id + 1
    if min_id - n_synthetic > -(2**63):
        return min_id - n_synthetic
    raise ValueError(
        "row_id spans all 64-bit integers, leaving none for synthetic rows"
    )
