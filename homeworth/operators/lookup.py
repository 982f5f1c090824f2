"""Broadcast and salted joins to a lookup table that is usually small, on possibly skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, desc, expr, xxhash64

from homeworth.functions import sql
from homeworth.runtime import checkpoint

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 1_000_000
MAX_SALTED_KEYS = 1_000_000

_ROW_OVERHEAD_BYTES = 64


def estimated_bytes_agg() -> Column:
    """Return an aggregate expression that conservatively estimates the rows' in-memory size."""
    row_bytes = f"octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES}"
    return expr(f"coalesce(sum({row_bytes}), 0)")


def estimate_table_bytes(df: DataFrame) -> int:
    return df.agg(estimated_bytes_agg()).first()[0]


def fits_broadcast(n_bytes: int) -> bool:
    return n_bytes <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    lookup_bytes: int | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Left-join ``lookup_df``, which must have one row per join key.

    The lookup table is broadcast if it is small; its size is estimated unless ``lookup_bytes`` is
    given. Otherwise both sides are shuffled, with hot keys salted across several tasks.
    """
    if lookup_bytes is None:
        lookup_bytes = estimate_table_bytes(lookup_df)
    if fits_broadcast(lookup_bytes):
        return rows.join(broadcast(lookup_df), list(join_keys), "left")
    return salted_lookup_join(rows, lookup_df, join_keys, spread_by)


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str | None = None,
) -> DataFrame:
    """Left-join a lookup table of any size with a salted shuffle join. Scans ``rows`` twice.

    Hot keys are salted by a hash of the ``spread_by`` column if given, otherwise by partition ID.
    """
    key_hash = xxhash64(*[col(key).cast("string") for key in join_keys])
    hot_keys_df = checkpoint(
        rows.groupBy(key_hash.alias("_key"))
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
        .where("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(
            broadcast(hot_keys_df), "_key", "left"
        )
        return joined_df.selectExpr("*", f"{salt_expr} AS _salt").drop("_key", "_salts")

    salt_source = (
        f"xxhash64({sql.quoted(spread_by)})" if spread_by else "spark_partition_id()"
    )
    salted_df = add_salt(rows, f"pmod({salt_source}, coalesce(_salts, 1))")
    replicated_lookup_df = add_salt(
        lookup_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], "left").drop(
        "_salt"
    )
