"""Streaming tests with input split across shuffled micro-batches, including failure and restart."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from homeworth.plans.feed_sql import CURRENT_LISTINGS
from homeworth.sources.tables import read_table, stream_table, table_path
from homeworth.streaming import ingest, monitors, results_sql, runner
from tests.helpers import (
    assert_same_rows,
    to_sorted_pandas,
    read_arrow,
    run_sql,
    write_csv_files,
    write_tables,
)


@pytest.fixture
def in_batches(spark, awkward_dir, tmp_path, out, monkeypatch):
    """Run a job in three batches, injecting a failure after the second is written, then resuming."""

    def start_with_failure(stream, folder, batch_handler, *options):
        def process_batch_and_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise InterruptedError("made-up stop")

        return runner.start(stream, folder, process_batch_and_fail, *options)

    def run(job, table: str, rows: pa.Table | None = None):
        static = (
            {}
            if table == "listings"
            else {"listings": read_arrow(awkward_dir, "listings")}
        )
        data_dir = write_tables(tmp_path / "tables", **static)
        landing_dir = Path(table_path(data_dir, table))
        landing_dir.mkdir()
        rows = read_arrow(awkward_dir, table) if rows is None else rows
        first, second, third = map(rows.take, np.array_split(np.arange(len(rows)), 3))
        pq.write_table(first, landing_dir / "1.parquet")
        job(spark, data_dir, out.path)
        pq.write_table(second, landing_dir / "2.parquet")
        with monkeypatch.context() as patch:
            patch.setattr(f"{job.__module__}.start", start_with_failure)
            with pytest.raises(StreamingQueryException, match="made-up stop"):
                job(spark, data_dir, out.path)
        pq.write_table(third, landing_dir / "3.parquet")
        return job(spark, data_dir, out.path)

    return run


def test_running_stream_updates_output_after_each_new_file(
    spark, awkward_dir, tmp_path, out
):
    sales = read_arrow(awkward_dir, "listings")
    landing_dir = Path(table_path(tmp_path, "listings"))
    landing_dir.mkdir()
    stream = stream_table(spark, str(tmp_path), "listings")
    query = monitors.start_scaler_statistics(stream, out, every="100 milliseconds")
    try:
        for n_files in (1, 2):
            pq.write_table(sales, landing_dir / "_unfinished")
            (landing_dir / "_unfinished").rename(landing_dir / f"{n_files}.parquet")
            # The first call may return after a source poll that started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
            latest_stats = monitors.scaler_statistics_table(out).read_last().first()
            assert latest_stats.n_values + latest_stats.n_missing == n_files * len(
                sales
            )
    finally:
        query.stop()


def read_past_and_current_sales(data_dir: str) -> pd.DataFrame:
    current_listings = to_sorted_pandas(
        run_sql(CURRENT_LISTINGS, data_dir), "listing_id"
    )
    return pd.concat([current_listings, read_arrow(data_dir, "listings").to_pandas()])


def test_new_files_are_ingested_exactly_once(spark, sample_dir, tmp_path, out):
    lines = read_arrow(sample_dir, "listing_lines")
    for file_filter in (
        pc.field("file_id") > 2,
        pc.field("file_id") <= 2,
        pc.scalar(False),
    ):
        csv_dir = write_csv_files(tmp_path / "landing", lines.filter(file_filter))
        stats_df = ingest.stream_load_listing_folder(spark, csv_dir, out.path)
    file_id_expr = "bigint(regexp_extract(file_path, '([0-9]+).csv')) AS file_id"
    stats_with_paths_df = stats_df.join(
        spark.read.parquet((out / "files").path), "file_id"
    )
    actual = stats_with_paths_df.selectExpr(file_id_expr, *stats_df.columns[1:])
    expected = run_sql(results_sql.FILE_INGEST_STATS, sample_dir)
    assert_same_rows(actual, expected)
    assert (
        ingest.loaded_sales_table(out).read().count()
        == pc.sum(expected["n_loaded"]).as_py()
    )
    assert (
        ingest.quarantine_table(out).read().count()
        == pc.sum(expected["n_rejected"]).as_py()
    )


def test_files_split_across_micro_batches_are_fully_ingested(
    spark, awkward_dir, tmp_path, out
):
    lines = read_arrow(awkward_dir, "listing_lines")
    landing_dir = Path(table_path(tmp_path, "listing_lines"))
    landing_dir.mkdir()
    for part in range(3):
        pq.write_table(
            lines.take(np.arange(part, len(lines), 3)), landing_dir / f"{part}.parquet"
        )
    ingest.start_line_ingestion(
        str(tmp_path), out, bytes_per_batch=1
    ).awaitTermination()
    assert ingest.ingest_stats_table(out).batches() == [0, 1, 2]
    assert_same_rows(
        ingest.aggregate_ingest_stats(out),
        run_sql(results_sql.FILE_INGEST_STATS, awkward_dir),
    )


def test_state_store_uses_rocksdb(spark, awkward_dir, out):
    monitors.stream_daily_confusion(spark, awkward_dir, out.path)
    assert (
        "RocksDBStateStoreProvider"
        in Path(out.path, "checkpoint", "offsets", "0").read_text()
    )
