"""Exact quantiles without sorting or collecting a column, and single-pass approximate quantiles.

The exact method builds a histogram, then subdivides only the buckets that contain a requested rank
until each is resolved to a single distinct value. Each pass is a scan with map-side aggregation,
and the number of buckets it returns does not grow with the row count. One pass is usually enough
for data with repeated values, such as prices; trillions of continuous values take about four.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from homeworth.functions import sql
from homeworth.runtime import create_local_dataframe

BUCKETS_PER_LOG_UNIT = 64
# A power of two times the above, so that each narrow bucket lies within one wide bucket.
NARROW_BUCKETS_PER_LOG_UNIT = 256 * BUCKETS_PER_LOG_UNIT
BUCKETS_PER_PASS = 200_000
MAX_BUCKETS = 5_000_000
SKETCH_ACCURACY = 10_000
SKETCH_POINTS = 2_000

_MIN_SUBDIVISIONS = 16


class Bucket(NamedTuple):
    """A histogram bucket of ``n_values`` in ``[low, high]``, at most ``max_distinct`` distinct."""

    low: float
    high: float
    n_values: int
    max_distinct: int = 1


@dataclass(frozen=True)
class Distribution:
    """A histogram of a column's values, with buckets in ascending order. Ranks are zero-based."""

    buckets: tuple[Bucket, ...] = ()
    n_missing: int = 0

    @cached_property
    def _starts(self) -> list[int]:
        return [0, *accumulate(bucket.n_values for bucket in self.buckets)]

    @property
    def n_values(self) -> int:
        return self._starts[-1]

    @property
    def n_rows(self) -> int:
        return self.n_values + self.n_missing

    def buckets_at(self, ranks: Iterable[int]) -> set[Bucket]:
        return {
            self.buckets[self._place(rank)]
            for rank in ranks
            if 0 <= rank < self.n_values
        }

    def value_at(self, rank: int) -> float:
        """Return the value at ``rank``, whose bucket must be resolved; +/-inf if out of range."""
        if not 0 <= rank < self.n_values:
            return -math.inf if rank < 0 else math.inf
        bucket = self.buckets[self._place(rank)]
        if bucket.low != bucket.high:
            raise LookupError(
                f"Rank {rank} was not asked for when the values were counted"
            )
        return bucket.low

    def filled_value_at(self, rank: int, fill_value: float) -> float:
        """Return the value at ``rank`` after imputing missing values with ``fill_value``.

        Values below the fill value keep their rank and those above it shift up by ``n_missing``,
        so this reads ``rank`` and ``rank - n_missing`` and needs no second scan of the data.
        """
        return min(
            max(fill_value, self.value_at(rank - self.n_missing)), self.value_at(rank)
        )

    def ties_before(self, rank: int) -> int:
        """Return the number of lower ranks that have the same value."""
        return rank - self._starts[self._place(rank)]

    def _place(self, rank: int) -> int:
        return bisect_right(self._starts, rank) - 1


Distributions = defaultdict[Hashable, Distribution]


def quantile_ranks(n_values: int, levels: Iterable[float]) -> list[int]:
    """Return the ranks that :func:`quantile` needs for the given levels."""
    positions = [_quantile_position(n_values, level) for level in levels]
    return [
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    ]


def quantile(
    value_at: Callable[[int], float], n_values: int, level: float
) -> float | None:
    """Interpolate linearly at sorted position ``(n - 1) * level``; return None if empty."""
    if n_values == 0:
        return None
    position = _quantile_position(n_values, level)
    lower = Fraction(value_at(math.floor(position)))
    upper = Fraction(value_at(math.ceil(position)))
    return float(lower + (position % 1) * (upper - lower))


def _quantile_position(n_values: int, level: float) -> Fraction:
    if not 0 <= level <= 1:
        raise ValueError(f"A quantile level must be between 0 and 1, not {level}")
    return (n_values - 1) * Fraction(str(level))


def compute_exact_distributions(
    values: DataFrame,
    wanted: Callable[[Distributions], dict[Hashable, set[Bucket]]],
    expect_repeats: bool = False,
) -> Distributions:
    """Refine histograms of ``key, value, weight`` rows until all ``wanted`` buckets are resolved.

    Keys identify columns or classes, so their cardinality is low. Values must be finite, or null
    if missing. With ``expect_repeats``, narrow buckets are tried first and kept unless there are
    too many.
    """
    distributions = _compute_initial_histograms(values, expect_repeats)
    while unresolved := {
        (key, bucket)
        for key, buckets in wanted(distributions).items()
        for bucket in buckets
        if bucket.low != bucket.high
    }:
        subdivided = _subdivide_buckets(values, unresolved)
        for key in {key for key, _ in unresolved}:
            unchanged = [
                bucket
                for bucket in distributions[key].buckets
                if (key, bucket) not in unresolved
            ]
            refined = replace(
                distributions[key],
                buckets=tuple(sorted([*unchanged, *subdivided[key].buckets])),
            )
            if refined.n_values != distributions[key].n_values:
                raise ValueError(
                    "The rows changed between two passes; checkpoint them first"
                )
            distributions[key] = refined
    return distributions


def _compute_initial_histograms(
    values: DataFrame, expect_repeats: bool
) -> Distributions:
    narrow_configs = (
        [(NARROW_BUCKETS_PER_LOG_UNIT, BUCKETS_PER_PASS)] if expect_repeats else []
    )
    for per_log_unit, max_buckets in [
        *narrow_configs,
        (BUCKETS_PER_LOG_UNIT, MAX_BUCKETS),
    ]:
        counts_df = _count_buckets(values, _log_bucket_expr("value", per_log_unit))
        if len(buckets := counts_df.limit(max_buckets + 1).toArrow()) <= max_buckets:
            return _collect_distributions(buckets)
    raise ValueError("There are too many columns or classes to find quantiles for each")


def _subdivide_buckets(
    values: DataFrame, buckets: set[tuple[Hashable, Bucket]]
) -> Distributions:
    """Split each bucket into equal-width parts, or by distinct value if its cardinality is low."""
    n_parts = max(_MIN_SUBDIVISIONS, BUCKETS_PER_PASS // len(buckets))
    fits_in_one_pass = (
        sum(bucket.max_distinct for _, bucket in buckets) <= BUCKETS_PER_PASS
    )
    ranges_df = create_local_dataframe(
        values.sparkSession,
        [
            (
                key,
                low,
                high,
                None if fits_in_one_pass or max_distinct <= n_parts else n_parts,
            )
            for key, (low, high, _, max_distinct) in buckets
        ],
        f"range_key {dict(values.dtypes)['key']}, low double, high double, n_parts int",
    )
    in_range = expr(
        f"key <=> range_key AND {_log_bucket_expr('value')} = {_log_bucket_expr('low')} "
        "AND value >= low AND value <= high"
    )
    sub_bucket_expr = "coalesce(floor((value - low) / (high - low) * n_parts), value)"
    matched_df = values.join(broadcast(ranges_df), in_range)
    return _collect_distributions(
        _count_buckets(matched_df, "low", sub_bucket_expr).toArrow()
    )


def _log_bucket_expr(value: str, per_log_unit: int = BUCKETS_PER_LOG_UNIT) -> str:
    """Return SQL for an order-preserving log-scale bucket id that needs no known value range."""
    return f"floor(signum({value}) * ln(1 + abs({value})) * {per_log_unit})"


def _count_buckets(values: DataFrame, *bucket_exprs: str) -> DataFrame:
    summary = expr("struct(min(value), max(value), sum(weight), count(*)) AS summary")
    return (
        values.groupBy("key", *map(expr, bucket_exprs))
        .agg(summary)
        .selectExpr("key", "summary.*")
    )


def _collect_distributions(bucket_counts: pa.Table) -> Distributions:
    buckets, n_missing = defaultdict(list), {}
    for key, low, high, n_values, n_rows in zip(*bucket_counts.to_pydict().values()):
        if low is None:
            n_missing[key] = n_values
        else:
            buckets[key].append(Bucket(low, high, n_values, n_rows))
    distributions = defaultdict(Distribution)
    for key in buckets.keys() | n_missing.keys():
        distributions[key] = Distribution(
            tuple(sorted(buckets[key])), n_missing.get(key, 0)
        )
    return distributions


def compute_approx_distributions(
    values: DataFrame, n_points: int = SKETCH_POINTS
) -> Distributions:
    """Approximate each key's distribution from ``key, value`` rows in a single pass.

    The relative rank error is at most ``1 / SKETCH_ACCURACY + 1 / (2 * n_points)``.
    """
    levels = sql.double_array_literal((i + 0.5) / n_points for i in range(n_points))
    sketches_df = values.groupBy("key").agg(
        count("*"),
        count("value"),
        expr(f"percentile_approx(value, {levels}, {SKETCH_ACCURACY}) AS points"),
    )
    distributions = defaultdict(Distribution)
    for key, n_rows, n_values, percentiles in sketches_df.collect():
        start_ranks = [round(i * n_values / n_points) for i in range(n_points + 1)]
        spans = zip(percentiles or (), start_ranks, start_ranks[1:])
        buckets = tuple(
            Bucket(value, value, end - start) for value, start, end in spans
        )
        distributions[key] = Distribution(buckets, n_rows - n_values)
    return distributions


def compute_column_distributions(
    rows: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[str, Distribution], Iterable[int]],
    exact: bool = True,
) -> dict[str, Distribution]:
    """Compute each column's distribution of finite values, resolved at the requested ranks."""
    cast_exprs = ", ".join(f"double({sql.quoted(name)})" for name in columns)
    values = rows.selectExpr(
        f"posexplode(array({cast_exprs})) AS (key, value)"
    ).selectExpr("key", f"{sql.finite('value')} AS value", "1L AS weight")

    def select_buckets(distributions: Distributions) -> dict[Hashable, set[Bucket]]:
        return {
            key: dist.buckets_at(get_ranks(columns[key], dist))
            for key, dist in distributions.items()
        }

    if exact:
        distributions = compute_exact_distributions(
            values, select_buckets, expect_repeats=True
        )
    else:
        distributions = compute_approx_distributions(values)
    return {name: distributions[key] for key, name in enumerate(columns)}


def column_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    levels: dict[str, float],
    exact: bool = True,
) -> DataFrame:
    """Return one row per column with its finite value count and a quantile per named level."""
    distributions = compute_column_distributions(
        rows,
        columns,
        lambda _, values: quantile_ranks(values.n_values, levels.values()),
        exact,
    )
    records = [
        (
            name,
            dist.n_values,
            *(quantile(dist.value_at, dist.n_values, q) for q in levels.values()),
        )
        for name, dist in distributions.items()
    ]
    fields = ", ".join(f"{sql.quoted(name)} double" for name in levels)
    return create_local_dataframe(
        rows.sparkSession, records, f"column_name string, n_values bigint, {fields}"
    )
