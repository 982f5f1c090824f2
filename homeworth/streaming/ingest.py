"""Streaming ingestion of sale files, and date repair for sales that arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftleft, shiftright
from pyspark.sql.streaming import StreamingQuery

from homeworth.functions.dates import parse_date
from homeworth.operators.ordered import (
    BLOCK_BITS,
    CUMULATIVE_MAX,
    aggregate_preceding_rows,
    forward_fill,
)
from homeworth.plans.loading import LISTING_COLUMNS
from homeworth.runtime import cached, checkpoint, run_concurrently
from homeworth.sources.batch_tables import BatchTable, KeyedTable, buckets_in
from homeworth.sources.csv_files import CsvFiles, number_lines, raw_lines
from homeworth.sources.folders import Folder, get_output_folder
from homeworth.sources.tables import BYTES_PER_BATCH, read_table, stream_table
from homeworth.streaming.runner import start

FILE_IDS_PER_BATCH = 10**9

_BLOCK_SUMMARY_SCHEMA = (
    "block bigint, last struct<row_id: bigint, day: date>, due boolean"
)


def loaded_sales_table(output: Folder) -> BatchTable:
    columns = ", ".join(f"{column.name} {column.kind}" for column in LISTING_COLUMNS)
    return BatchTable(output / "sales", f"file_id bigint, line_no bigint, {columns}")


def quarantine_table(output: Folder) -> BatchTable:
    schema = "file_id bigint, line_no bigint, reason string, line_text string"
    return BatchTable(output / "quarantine", schema)


def ingest_stats_table(output: Folder) -> BatchTable:
    count_fields = "n_loaded bigint, n_rejected bigint, n_priced bigint"
    return BatchTable(
        output / "deliveries", f"file_id bigint, {count_fields}, price_total double"
    )


def aggregate_ingest_stats(output: Folder) -> DataFrame:
    """Sum each file's ingestion statistics across all batches."""
    stats = ingest_stats_table(output).read()
    return stats.groupBy("file_id").agg(
        *[F.sum(name).alias(name) for name in stats.columns[1:]]
    )


def start_line_ingestion(
    data_dir: str,
    output: Folder,
    trigger_interval: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Start ingesting the table of numbered CSV lines in size-limited micro-batches.

    A file may span batches. The table is scanned for headers only when a batch is missing one.
    """

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        headerless_files = (
            lines.groupBy("file_id")
            .agg(F.min("line_no").alias("first"))
            .where("first > 0")
        )
        if not headerless_files.isEmpty():
            headers = read_table(output.spark, data_dir, "listing_lines").where(
                "line_no = 0"
            )
            lines = lines.union(
                checkpoint(headers.join(headerless_files, "file_id", "semi"))
            )
        _ingest_files(CsvFiles(lines), output, batch_id)

    stream = stream_table(output.spark, data_dir, "listing_lines", bytes_per_batch)
    return start(stream, output, ingest_batch, trigger_interval)


def start_folder_ingestion(
    csv_dir: str, output: Folder, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start ingesting new CSV files from a folder. The ``files`` table maps file IDs to paths."""
    paths_table = BatchTable(output / "files", "file_id bigint, file_path string")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_folder = output / "landed" / str(batch_id)
        files = CsvFiles(
            number_lines(batch_df, staging_folder, batch_id * FILE_IDS_PER_BATCH + 1)
        )
        paths_table.append(files.paths(), batch_id)
        _ingest_files(files, output, batch_id)

    return start(
        raw_lines(output.spark.readStream.text(csv_dir)),
        output,
        ingest_batch,
        trigger_interval,
    )


def stream_load_listing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest sale files from a stream of CSV lines and return per-file statistics."""
    output = get_output_folder(spark, output_dir, "stream_load_listing_files")
    start_line_ingestion(data_dir, output).awaitTermination()
    return aggregate_ingest_stats(output)


def stream_load_listing_folder(
    spark: SparkSession, csv_dir: str, output_dir: str
) -> DataFrame:
    """Ingest files added to a folder since the last run and return statistics for all files."""
    output = get_output_folder(spark, output_dir, "stream_load_listing_folder")
    start_folder_ingestion(csv_dir, output).awaitTermination()
    return aggregate_ingest_stats(output)


def _ingest_files(files: CsvFiles, output: Folder, batch_id: int) -> None:
    parsed = files.parse(LISTING_COLUMNS)
    with cached(parsed.rows):
        sales, _, file_shapes = run_concurrently(
            output.spark,
            lambda: loaded_sales_table(output).append(parsed.accepted(), batch_id),
            lambda: quarantine_table(output).append(parsed.rejected(), batch_id),
            lambda: checkpoint(parsed.shapes()),
        )
    price_stats = sales.groupBy("file_id").agg(
        expr("count(price) AS n_priced"), expr("sum(price) AS price_total")
    )
    stats = file_shapes.join(price_stats, "file_id", "left").withColumnRenamed(
        "n_rows", "n_loaded"
    )
    stats = stats.fillna(0, ["n_priced", "price_total"])
    ingest_stats_table(output).append(stats, batch_id)


def repaired_dates_table(output: Folder) -> KeyedTable:
    """Return the table of forward-filled dates, keyed by ``row_id``.

    A late row can only move the fill source closer, so the highest ``source_row_id`` is current.
    """
    schema = "row_id bigint, filled_date date, source_row_id bigint"
    return KeyedTable(
        output / "repaired_dates", schema, ["row_id"], ["source_row_id"], "row_id"
    )


def start_date_repair(
    sales: DataFrame, output: Folder, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start forward-filling missing or invalid dates, upserting corrections for late data.

    Alongside the rows, the job stores the last valid date in each block of row IDs. Each batch
    reads this summary and rereads earlier rows only for the blocks it can affect.
    """
    history_table = BatchTable(
        output / "arrivals", "row_id bigint, day date", bucket_by="row_id"
    )
    summary_table = BatchTable(output / "blocks", _BLOCK_SUMMARY_SCHEMA)

    def repair_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = history_table.append(batch_df, batch_id)
        summary = summary_table.append(
            _summarise_blocks(summary_table.read_last(batch_id), new_rows), batch_id
        )
        buckets = buckets_in(summary.where("due"), shiftleft("block", BLOCK_BITS))
        filled_dates = _forward_fill_stale_blocks(
            history_table.read(batch_id + 1, buckets), summary
        )
        repaired_dates_table(output).upsert(filled_dates, batch_id)

    return start(
        sales.select("row_id", parse_date("sale_date").alias("day")),
        output,
        repair_batch,
        trigger_interval,
    )


def stream_forward_fill_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forward-fill sale dates in an out-of-order stream and return the rows that needed filling."""
    output = get_output_folder(spark, output_dir, "stream_forward_fill_dates")
    start_date_repair(
        stream_table(spark, data_dir, "listings"), output
    ).awaitTermination()
    return repaired_dates_table(output).read()


def _summarise_blocks(previous_summary: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return each block's ``last`` row with a valid date, and flag stale blocks as ``due``.

    A block is stale if it has new rows or the last valid date before it comes from a new row.
    """
    last_expr = "if(day IS NULL, NULL, struct(row_id, day)) AS last"
    updates = new_rows.selectExpr(
        f"shiftright(row_id, {BLOCK_BITS}) AS block", last_expr, "true AS is_new"
    )
    blocks = updates.union(
        previous_summary.selectExpr("block", "last", "false")
    ).groupBy("block")
    blocks = blocks.agg(
        expr("max(struct(last, is_new)) AS end"), F.max("is_new").alias("due")
    )
    with_preceding = aggregate_preceding_rows(
        checkpoint(blocks), ["block"], col("end"), CUMULATIVE_MAX, "carried"
    )
    follows_new_date = "carried.last IS NOT NULL AND carried.is_new"
    return with_preceding.selectExpr(
        "block", "end.last", f"due OR ({follows_new_date}) AS due"
    )


def _forward_fill_stale_blocks(df: DataFrame, summary: DataFrame) -> DataFrame:
    stale_blocks = summary.where("due").select("block")
    df = df.withColumn("block", shiftright("row_id", BLOCK_BITS)).join(
        stale_blocks, "block", "semi"
    )
    df = df.drop("block").union(
        summary.where("NOT due AND last IS NOT NULL").select("last.*")
    )
    with_source = df.selectExpr("*", "if(day IS NULL, NULL, struct(*)) AS source")
    filled = forward_fill(with_source, "source", ["row_id"]).where("day IS NULL")
    return filled.selectExpr(
        "row_id", "source.day filled_date", "source.row_id source_row_id"
    )
