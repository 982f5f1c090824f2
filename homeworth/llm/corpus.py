"""Spark helpers shared by the operators: document columns, joins and session defaults."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from homeworth.runtime import checkpoint, session_setting, ship_package

ARROW_BATCH_BYTES = 8 * 2**20
PARTITIONS_PER_TASK = 32

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the text column, with null as empty and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key() -> Column:
    """Return a join key that only duplicate rows share, even when ids are null or non-unique."""
    return struct(doc_id(), xxhash64(text()).alias("text_hash")).alias("row_key")


def join_by_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` on ``row_key``, nesting the document columns in the ``doc`` struct."""
    keyed_docs = docs.select(struct("*").alias("doc"), row_key())
    return keyed_docs.join(results, "row_key", "left")


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass the columns through a generator so that Spark cannot inline them into later filters.

    Once inlined, any array or string used in a lambda would be recomputed for every element.
    """
    return df.select(inline_outer(array(struct("*"))))


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        # Spark reads the setting when a DataFrame is created, so a new projection is needed.
        return checkpoint(df.select("*"))


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless the user has set it."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def compute_num_partitions(
    total_size: float, partition_size: int, min_partitions: int = 1
) -> int:
    """Return the partition count needed for each to hold at most about ``partition_size``."""
    return max(min_partitions, math.ceil(total_size / partition_size))


def hash_partition_id(n_partitions: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to an id in ``[0, n_partitions)`` that is stable across task retries."""
    return pmod(xxhash64(*keys), lit(n_partitions)).cast("int")


def group_by_partition(
    df: DataFrame, partition_col: str, n_partitions: int
) -> GroupedData:
    """Group by a 0-based partition id, assigning similar-sized partitions to tasks round-robin."""
    n_shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = compute_num_partitions(
        n_partitions, PARTITIONS_PER_TASK, min(n_partitions, n_shuffle_partitions)
    )
    return df.repartitionById(n_tasks, partition_col).groupBy(partition_col)
