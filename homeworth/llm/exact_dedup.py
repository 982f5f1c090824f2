"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition is a leaf that sorts its digests into a run. In each round, ``fan_in``
adjacent nodes of a binomial tree merge their runs and keep one entry per text, holding its running
group size and its smallest identifier. To stop runs from growing towards the root, each round also
range-partitions the digests ``fan_in`` times more finely, so the tree has as many roots as leaves.
A task emits a single entry per duplicate group regardless of its size, and texts are never
shuffled.

To guard against hash collisions, entries with the same SHA-256 digest are merged only if their
text length and an independent checksum also match.
"""

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    translate,
    unhex,
    when,
    xxhash64,
)

from homeworth.llm import arrays, corpus
from homeworth.operators.lookup import salted_lookup_join

FAN_IN = 8
RUN_ROWS = 250_000

_FINGERPRINT_FIELDS = ["digest", "n_bytes", "checksum"]
_NUMERIC_FIELDS = ["n_bytes", "checksum", "identifier", "serial", "group_size"]
_ENTRY_DTYPE = np.dtype(
    [("digest", "V32"), *[(name, ">u8") for name in _NUMERIC_FIELDS]]
)
_SIGN_BIT = np.uint64(1 << 63)
_RUN_DDL = "node bigint, digest_range bigint, run binary"
_RUN_SCHEMA = pa.schema(
    {"node": pa.int64(), "digest_range": pa.int64(), "run": pa.binary()}
)
# monotonically_increasing_id() stores the partition id above this many low-order bits.
_ROW_BITS = 33

type Keep = Literal["smallest", "largest"]


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def find_exact_duplicates(
    docs: DataFrame,
    keep: Keep = "smallest",
    ignore_case: bool = True,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Group identical texts and flag the row with the smallest or largest id in each group as kept.

    ``ignore_case`` lower-cases A-Z only. Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and the ``text_sha256`` of the normalised text. Null and empty texts
    compare equal. Repeated rows all count towards ``group_size``. Exactly one row per group is
    kept, and it has a null id only if every id in the group is null.
    """
    return _verdicts(docs, keep, ignore_case, fan_in).drop("row_key")


def drop_exact_duplicates(
    docs: DataFrame,
    keep: Keep = "smallest",
    ignore_case: bool = True,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` flags as kept, with all their columns."""
    kept_keys = (
        _verdicts(docs, keep, ignore_case, fan_in)
        .where("kept")
        .select("row_key", "kept")
    )
    return (
        corpus.join_by_row_key(docs, kept_keys)
        .where("kept")
        .dropDuplicates(["row_key"])
        .select("doc.*")
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _verdicts(docs: DataFrame, keep: Keep, ignore_case: bool, fan_in: int) -> DataFrame:
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    # Bitwise NOT reverses the sort order of ids and is its own inverse.
    apply_id_order = bitwise_not if keep == "largest" else lambda ids: ids
    max_bigint = lit(2**63 - 1)
    normalised_text = ascii_lower(corpus.text()) if ignore_case else corpus.text()
    fingerprints = corpus.materialise(
        docs.select(corpus.row_key(), normalised_text.alias("text")).select(
            "row_key",
            _digest(col("text")).alias("digest"),
            octet_length("text").cast("bigint").alias("n_bytes"),
            xxhash64("text").alias("checksum"),
            monotonically_increasing_id().alias("place"),
        )
    )
    has_id = col("row_key.doc_id").isNotNull()
    # The serial breaks ties between equal identifiers. It is negative for rows with a non-null id.
    entries = fingerprints.withColumns(
        {
            "identifier": coalesce(apply_id_order(col("row_key.doc_id")), max_bigint),
            "serial": when(has_id, col("place") - max_bigint).otherwise(col("place")),
        }
    )
    canonical_entries = _tree_merge_entries(entries.drop("row_key"), fan_in).select(
        *_FINGERPRINT_FIELDS,
        when(col("serial") < 0, apply_id_order(col("identifier"))).alias("keep_id"),
        col("serial").alias("keep_serial"),
        "group_size",
    )
    return salted_lookup_join(
        entries, canonical_entries, _FINGERPRINT_FIELDS, "place"
    ).select(
        "row_key",
        "row_key.doc_id",
        "keep_id",
        "group_size",
        (col("serial") == col("keep_serial")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _tree_merge_entries(entries: DataFrame, fan_in: int) -> DataFrame:
    """Return one entry per distinct text, with its smallest identifier and its row count."""
    corpus.prepare_workers(entries.sparkSession)
    partition_id = shiftright("place", _ROW_BITS)
    n_rows, max_partition_id = entries.agg(count("*"), F.max(partition_id)).first()
    n_partitions = (max_partition_id or 0) + 1
    n_rounds = 1
    while fan_in**n_rounds < corpus.compute_num_partitions(
        n_rows, RUN_ROWS, n_partitions
    ):
        n_rounds += 1
    block_id = expr(f"place % {2**_ROW_BITS} DIV {RUN_ROWS}")
    leaf_id = (partition_id + n_partitions * block_id) % fan_in**n_rounds

    def build_leaf_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unsorted = _batch_to_entries(batch)
            leaf_ids = batch["leaf"].to_numpy()
            for node in np.unique(leaf_ids).tolist():
                yield _partition_run_by_digest(
                    _merge_sorted_runs(unsorted[leaf_ids == node]),
                    node // fan_in,
                    fan_in,
                )

    def merge_level(runs: DataFrame, n_ranges: int) -> DataFrame:
        def merge_node(node: pa.Table) -> pa.Table:
            parent_id = node["node"][0].as_py() // fan_in
            return pa.table(
                _partition_run_by_digest(
                    _merge_sorted_runs(_concat_runs(node)), parent_id, n_ranges
                )
            )

        return runs.groupBy("node", "digest_range").applyInArrow(merge_node, _RUN_DDL)

    def merge_root(node: pa.Table) -> pa.Table:
        return _entries_to_table(_merge_sorted_runs(_concat_runs(node)))

    leaf_entries = entries.withColumns(
        {"leaf": leaf_id, "group_size": lit(1).cast("bigint")}
    )
    runs = leaf_entries.mapInArrow(build_leaf_runs, _RUN_DDL)
    for level in range(2, n_rounds + 1):
        runs = merge_level(runs, fan_in**level)
    schema = ", ".join(
        ["digest binary", *[f"{name} bigint" for name in _NUMERIC_FIELDS]]
    )
    return runs.groupBy("node", "digest_range").applyInArrow(merge_root, schema)


def _merge_sorted_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one sorted run with a single entry per text.

    Entries are compared as raw bytes. NumPy's stable sort detects the sorted runs and merges them.
    """
    entries = entries[
        np.argsort(entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable")
    ]
    group_starts = np.flatnonzero(
        arrays.run_start_mask(*[entries[name] for name in _FINGERPRINT_FIELDS])
    )
    merged = entries[group_starts]
    merged["group_size"] = (
        np.add.reduceat(entries["group_size"] ^ _SIGN_BIT, group_starts) ^ _SIGN_BIT
    )
    return merged


def _partition_run_by_digest(
    run: np.ndarray, parent_id: int, n_ranges: int
) -> pa.RecordBatch:
    """Range-partition a sorted run into ``n_ranges`` equal-width digest ranges."""
    digest_prefixes = run.view(">u4").reshape(len(run), -1)[:, 0].astype(np.int64)
    digest_ranges = digest_prefixes * n_ranges >> 32
    range_starts = np.flatnonzero(arrays.run_start_mask(digest_ranges))
    segments = [
        run[start:end].tobytes() for start, end in pairwise([*range_starts, len(run)])
    ]
    return pa.record_batch(
        [[parent_id] * len(segments), digest_ranges[range_starts], segments],
        _RUN_SCHEMA,
    )


def _concat_runs(node: pa.Table) -> np.ndarray:
    return arrays.to_byte_buffer(node["run"])[0].view(_ENTRY_DTYPE)


def _batch_to_entries(batch: pa.RecordBatch) -> np.ndarray:
    """Encode a batch as entries. Integers are big-endian and sign-flipped so they sort bytewise."""
    entries = np.empty(len(batch), _ENTRY_DTYPE)
    entries["digest"] = arrays.to_byte_buffer(batch["digest"])[0].view("V32")
    for name in _NUMERIC_FIELDS:
        entries[name] = batch[name].to_numpy().view(np.uint64) ^ _SIGN_BIT
    return entries


def _entries_to_table(entries: np.ndarray) -> pa.Table:
    numeric_columns = {
        name: (entries[name] ^ _SIGN_BIT).view(np.int64) for name in _NUMERIC_FIELDS
    }
    return pa.table(
        {"digest": pa.array(entries["digest"].tolist(), pa.binary()), **numeric_columns}
    )
