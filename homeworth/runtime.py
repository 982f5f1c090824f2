"""Spark runtime helpers for caching, checkpointing, configuration and concurrent actions."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeworth.sources.folders import Folder, get_shared_directory

_ship_package_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the data survives executor loss."""
    get_shared_directory(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a Spark config for the duration of a ``with`` block, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def ensure_min_partitions(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism if it would use at most half the cores."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism)
        if 2 * scan_df.rdd.getNumPartitions() <= parallelism
        else scan_df
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], limit: int = 8
) -> list:
    """Run independent Spark actions in a thread pool and return their results in order."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_package_lock:
        # A package that is not a directory was imported from an archive passed to spark-submit.
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_path in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source_path.relative_to(package_dir.parent)),
                    source_path.read_bytes(),
                )
        scratch_folder = Folder.scratch(spark)
        zip_name = f"{package_dir.name}-workers.zip"
        scratch_folder.store_bytes(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(scratch_folder.path_of(zip_name))
        _shipped_app_ids.add(app_id)
