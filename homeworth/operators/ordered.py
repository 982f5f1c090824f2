"""Window operations over a global row order that avoid moving all rows to a single partition."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    shiftright,
    struct,
    when,
)

from homeworth.functions import sql
from homeworth.runtime import checkpoint

BLOCK_BITS = 15
MAX_BLOCKS_PER_WINDOW = 100_000

_KEY_BITS = 64


class CumulativeAggregate(NamedTuple):
    """An aggregate function and a function that merges two of its partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


CUMULATIVE_MAX = CumulativeAggregate(F.max, greatest)
CUMULATIVE_SUM = CumulativeAggregate(
    F.sum, lambda left, right: coalesce(left + right, left, right)
)

Transform = Callable[[DataFrame], DataFrame]


def aggregate_preceding_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    value: Column,
    agg: CumulativeAggregate,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` over the preceding rows of the same group.

    The result is null for the first row of each group. ``order_cols`` must be integer columns that
    together are unique within a group. Dropping the low bits of the last one partitions the rows
    into blocks of bounded size, regardless of gaps in the keys. A window runs within each block,
    and the contribution of preceding blocks comes from a table of block totals. If that table is
    too large for one window, it is recursively partitioned in the same way.
    """
    add_cumulative = _build_cumulative_transform(
        df, list(by), list(order_cols), value, agg
    )
    return add_cumulative(df).withColumnRenamed("_earlier", output_col)


def _build_cumulative_transform(
    df: DataFrame,
    by: list[str],
    order_cols: list[str],
    value: Column,
    agg: CumulativeAggregate,
    key_bits: int = _KEY_BITS,
) -> Transform:
    """Build a transform that adds ``_earlier``, the aggregate over the preceding rows.

    ``key_bits`` is the number of significant bits in the last order column.
    """
    *leading_cols, last_col = order_cols
    block_exprs = (
        {f"_block_of_{last_col}": shiftright(last_col, BLOCK_BITS)}
        if key_bits > BLOCK_BITS
        else {}
    )
    block_keys = [*leading_cols, *block_exprs]

    def aggregate_preceding(
        column: Column, partition_cols: list[str], sort_cols: list[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return agg.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    totals = (
        df.withColumns(block_exprs)
        .groupBy(*by, *block_keys)
        .agg(agg.aggregate(value).alias("_total"))
    )
    block_counts = (
        totals.groupBy(*by).count().selectExpr("sum(count)", "coalesce(max(count), 0)")
    )
    n_blocks, max_blocks_per_group = block_counts.first()
    if max_blocks_per_group <= MAX_BLOCKS_PER_WINDOW:
        totals = totals.withColumn(
            "_earlier", aggregate_preceding(col("_total"), by, block_keys)
        )
    else:
        totals = checkpoint(totals)
        block_key_bits = key_bits - BLOCK_BITS if block_exprs else _KEY_BITS
        totals = _build_cumulative_transform(
            totals, by, block_keys, col("_total"), agg, block_key_bits
        )(totals)
    prefix_totals = totals.select(*by, *block_keys, col("_earlier").alias("_carried"))

    def add_cumulative(input_df: DataFrame) -> DataFrame:
        input_df = input_df.withColumns(block_exprs)
        result = aggregate_preceding(value, by + block_keys, [last_col])
        if max_blocks_per_group > 1:
            can_broadcast = n_blocks <= MAX_BLOCKS_PER_WINDOW
            input_df = input_df.join(
                broadcast(prefix_totals) if can_broadcast else prefix_totals,
                by + block_keys,
                "left",
            )
            result = agg.merge(col("_carried"), result)
        return input_df.withColumn("_earlier", result)

    return lambda input_df: add_cumulative(input_df).selectExpr(
        *map(sql.quoted, input_df.columns), "_earlier"
    )


def forward_fill(df: DataFrame, column: str, order_cols: Sequence[str]) -> DataFrame:
    """Replace each null in ``column`` with the previous non-null value; leading nulls remain.

    See :func:`aggregate_preceding_rows` for the requirements on ``order_cols``.
    """
    return build_forward_fill_transform(df, column, order_cols)(df)


def build_forward_fill_transform(
    df: DataFrame, column: str, order_cols: Sequence[str]
) -> Transform:
    """Build a forward-fill transform for ``df`` that can be applied after other columns change."""
    value = col(sql.quoted(column))
    keyed_value = when(value.isNotNull(), struct(*order_cols, value.alias("_filler")))
    add_cumulative = _build_cumulative_transform(
        df, [], list(order_cols), keyed_value, CUMULATIVE_MAX
    )
    filled = coalesce(value, "_earlier._filler")
    return (
        lambda input_df: add_cumulative(input_df)
        .withColumn(column, filled)
        .drop("_earlier")
    )


def add_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number within each group.

    See :func:`aggregate_preceding_rows` for the requirements on ``order_cols``.
    """
    return aggregate_preceding_rows(
        df, order_cols, lit(1), CUMULATIVE_SUM, output_col, by
    ).fillna(0, [output_col])


def add_global_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number over any sortable columns, at the cost of a checkpoint."""
    sorted_df = checkpoint(
        df.orderBy(*order_cols).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )
    offsets, n_preceding = [], 0
    for partition_id, n_rows, min_id in partition_stats:
        offsets += [n_preceding - min_id] * (partition_id + 1 - len(offsets))
        n_preceding += n_rows
    row_number = expr(f"_serial + {sql.bigint_array_literal(offsets)}[_range]")
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_serial")
