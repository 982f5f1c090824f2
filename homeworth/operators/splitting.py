"""Deterministic train/test splits and cross-validation folds with exact sizes.

Each row gets a pseudo-random value derived from its key. Splits are contiguous ranges of each
stratum's sorted values, so only the few boundary values need to be computed. Rows are then assigned
by comparing against those constants, without sorting or shuffling the dataset. Keys must be unique,
and strata are assumed to be low-cardinality class labels.
"""

import math
from collections.abc import Callable, Hashable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from homeworth.functions.draws import SEED, uniform
from homeworth.operators.quantiles import Distributions, compute_exact_distributions

TEST_FRACTION = 0.2
N_FOLDS = 5

Sizes = dict[Hashable, int]
Quotas = dict[Hashable, list[int]]


def random_split(
    rows: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``data_split``: ``test`` for exactly ``ceil(test_share * n)`` rows, else ``train``."""
    return rows.withColumn(
        "data_split", build_split_column(rows, keys, None, test_share, seed)
    )


def stratified_split(
    rows: DataFrame,
    keys: Sequence[str],
    label_col: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``data_split`` as in :func:`random_split`, stratified by ``label_col``."""
    return rows.withColumn(
        "data_split", build_split_column(rows, keys, label_col, test_share, seed)
    )


def build_split_column(
    rows: DataFrame,
    keys: Sequence[str],
    label_col: str | None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> Column:
    """Build the split expression for ``rows``, valid on any table with the same keys and labels."""
    stratum = lit(0) if label_col is None else col(label_col)
    random_value = uniform("holdout", *keys, seed=seed)
    split_index = deal(
        rows,
        keys,
        stratum,
        random_value,
        lambda sizes: holdout_quotas(sizes, test_share),
    )
    return when(split_index == 0, "test").otherwise("train")


def stratified_folds(
    rows: DataFrame,
    keys: Sequence[str],
    label_col: str,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold_no``. Fold sizes differ by at most one row, within each label and in total."""
    random_value = uniform("folds", *keys, seed=seed)
    fold = deal(
        rows,
        keys,
        col(label_col),
        random_value,
        lambda sizes: fold_quotas(sizes, n_folds),
    )
    return rows.withColumn("fold_no", fold)


def hash_split(
    rows: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``data_split`` by hashing the key.

    The test fraction is approximate, but each key's assignment is stable as the data changes.
    """
    is_test = uniform("holdout", *keys, seed=seed) < test_share
    return rows.withColumn("data_split", when(is_test, "test").otherwise("train"))


def holdout_size(n_rows: int, test_share: float = TEST_FRACTION) -> int:
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must be between 0 and 1, not {test_share}")
    return math.ceil(n_rows * Fraction(str(test_share)))


def holdout_quotas(sizes: Sizes, test_share: float = TEST_FRACTION) -> Quotas:
    """Return ``[test, train]`` row counts per stratum, using the largest remainder method.

    Ties go to the earlier stratum.
    """
    n_rows = sum(sizes.values())
    n_test = holdout_size(n_rows, test_share)
    exact_quotas = {
        stratum: Fraction(n_test * size, n_rows) for stratum, size in sizes.items()
    }
    n_remaining = n_test - sum(map(math.floor, exact_quotas.values()))
    rounded_up = sorted(exact_quotas, key=lambda stratum: -(exact_quotas[stratum] % 1))[
        :n_remaining
    ]
    test_counts = {
        stratum: math.floor(exact_quotas[stratum]) + (stratum in rounded_up)
        for stratum in exact_quotas
    }
    return {
        stratum: [test_counts[stratum], size - test_counts[stratum]]
        for stratum, size in sizes.items()
    }


def fold_quotas(sizes: Sizes, n_folds: int) -> Quotas:
    """Return row counts per stratum and fold, allocated round-robin across consecutive strata."""
    if n_folds < 2:
        raise ValueError(f"At least two folds are needed, not {n_folds}")
    quotas, n_assigned = {}, 0
    for stratum, size in sizes.items():
        base_size, remainder = divmod(size, n_folds)
        quotas[stratum] = [
            base_size + ((fold - n_assigned) % n_folds < remainder)
            for fold in range(n_folds)
        ]
        n_assigned += size
    return quotas


def deal(
    rows: DataFrame,
    keys: Sequence[str],
    stratum: Column,
    random_value: Column,
    quota_fn: Callable[[Sizes], Quotas],
) -> Column:
    """Build an expression for each row's zero-based split index.

    Within each stratum, splits are filled in ``random_value`` order to the sizes from ``quota_fn``.
    """
    values_df = rows.select(
        stratum.alias("key"),
        random_value.alias("value"),
        lit(1).alias("weight"),
        struct(*keys).alias("identity"),
    )

    def get_boundary_ranks(distributions: Distributions) -> Quotas:
        strata = sorted(distributions, key=lambda key: (key is None, key))
        quotas = quota_fn({key: distributions[key].n_values for key in strata})
        return {
            key: [rank for rank in accumulate(sizes) if rank < sum(sizes)]
            for key, sizes in quotas.items()
        }

    def get_boundary_buckets(distributions: Distributions) -> dict:
        return {
            key: distributions[key].buckets_at(ranks)
            for key, ranks in get_boundary_ranks(distributions).items()
        }

    exact_distributions = compute_exact_distributions(values_df, get_boundary_buckets)

    def is_at_or_after_rank(key: Hashable, rank: int) -> Column:
        boundary = exact_distributions[key].value_at(rank)
        n_tied = exact_distributions[key].ties_before(rank)
        if n_tied == 0:
            return random_value >= boundary
        # The 53-bit random values collide at the boundary, so break the tie by row key.
        tied_df = values_df.where(
            col("key").eqNullSafe(key) & (col("value") == boundary)
        )
        boundary_key = tied_df.orderBy("identity").take(n_tied + 1)[-1].identity
        boundary_key = struct(*map(lit, boundary_key)).cast(
            values_df.schema["identity"].dataType
        )
        return (random_value > boundary) | (
            (random_value == boundary) & (struct(*keys) >= boundary_key)
        )

    split_index = lit(0)
    for key, ranks in get_boundary_ranks(exact_distributions).items():
        n_boundaries_reached = sum(
            (is_at_or_after_rank(key, rank).cast("int") for rank in ranks), lit(0)
        )
        split_index = when(stratum.eqNullSafe(key), n_boundaries_reached).otherwise(
            split_index
        )
    return split_index
