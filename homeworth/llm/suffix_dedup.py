"""Exact substring deduplication using a partitioned suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Equal windows are adjacent in a suffix
array, so partitions can be sorted independently as long as equal windows share a partition:

1. A window's *anchor* is its minimizer: the smallest hash among its shorter substrings of a fixed
   length. It depends only on the window's bytes. Consecutive windows usually share an anchor and
   are shuffled together as one *segment* of text.
2. Anchors are counted across the corpus. A segment with a unique anchor has no repeated windows.
3. The remaining segments are partitioned by anchor. Each partition sorts its suffixes with the
   DC3 algorithm and compares adjacent ones byte by byte. Hashes only determine partitioning, so
   collisions cannot cause false matches.
4. A skewed anchor that is too frequent for one partition is split: its distinct segments are
   processed recursively with longer anchors, up to the window length.

Null and empty texts have no bytes. Rows with a null or duplicate id are treated as ordinary
documents, so duplicate rows match each other. Matches never cross document boundaries.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, unhex

from homeworth.llm import arrays, corpus
from homeworth.llm.shards import Facts, ShardedCorpus, add_up
from homeworth.llm.spans import (
    attach_spans,
    remove_spans,
    merge_spans,
    bytes_outside_spans,
)
from homeworth.llm.suffix_array import find_repeated_starts
from homeworth.operators.lookup import salted_lookup_join

MIN_BYTES = 400
# Short enough to catch any passage of more than 50 words of prose.
PASSAGE_BYTES = 250
PARTITION_BYTES = 2**20
ANCHOR_BYTES = 3 * 2**19

_SORT_BATCH_SIZE = 2**16
_HASH_BATCH_SIZE = 2**15
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def find_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Find the spans covered by substrings of ``min_bytes`` that occur more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal repeated ``spans``
    (``start`` and exclusive ``end``), and the ``remaining`` bytes.
    """
    return _build_span_report(
        attach_spans(docs, _materialise_repeated_spans(docs, min_bytes))
    )


def find_repeated_spans_and_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, passage_bytes: int = PASSAGE_BYTES
) -> DataFrame:
    """Like :func:`find_repeated_spans`, adding ``passages``: the repeated spans for ``passage_bytes``.

    Passages also include repeats that are too short to be removed. Every occurrence of a longer
    repeat lies within a passage, so the ``min_bytes`` search scans only the passages.
    """
    if passage_bytes > min_bytes:
        raise ValueError("passage_bytes must not exceed min_bytes")
    passages = _materialise_repeated_spans(docs, passage_bytes)
    text_sql = "substring(bytes, int(span.start) + 1, int(span.end - span.start))"
    long_spans_sql = f"filter(spans, span -> span.end - span.start >= {min_bytes})"
    segments_sql = f"transform({long_spans_sql}, span -> named_struct('start', span.start, 'text', {text_sql}))"
    segments = attach_spans(docs, passages).selectExpr(
        "row_key", f"inline({segments_sql})"
    )
    spans = _find_spans_in_segments(
        corpus.materialise(segments), min_bytes, _anchor_lengths(min_bytes)
    )
    return _build_span_report(
        attach_spans(docs, corpus.materialise(spans), passages=passages), "passages"
    )


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove all occurrences of repeated substrings, widening spans to character boundaries."""
    return remove_spans(docs, _materialise_repeated_spans(docs, min_bytes))


def _build_span_report(docs_with_spans: DataFrame, *extra_columns: str) -> DataFrame:
    return docs_with_spans.select(
        col("doc.doc_id").cast("bigint").alias("doc_id"),
        length("bytes").cast("bigint").alias("n_bytes"),
        "spans",
        bytes_outside_spans().alias("remaining"),
        *extra_columns,
    )


def _materialise_repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(corpus.row_key(), corpus.text().cast("binary").alias("text"))
    return corpus.materialise(_find_spans(texts, min_bytes, _anchor_lengths(min_bytes)))


def _anchor_lengths(window: int) -> list[int]:
    return sorted({-(-window // 3), window - window // 20, window})


def _find_spans(texts: DataFrame, window: int, anchor_lengths: list[int]) -> DataFrame:
    """Return ``row_key, start, end`` rows that together cover the repeated windows in ``texts``."""
    anchor_length, *remaining_lengths = anchor_lengths
    segments = corpus.materialise(
        _find_candidate_segments(texts, window, anchor_length)
    )
    is_skewed = col("occurrences") * (2 * window - anchor_length) > ANCHOR_BYTES
    bytes_by_skew = dict(
        segments.groupBy(is_skewed).agg(F.sum(length("text"))).collect()
    )
    spans = _find_spans_by_partition(
        segments.where(~is_skewed), bytes_by_skew.get(False, 0), window
    )
    if True not in bytes_by_skew:
        return spans
    return spans.union(
        _find_spans_in_segments(segments.where(is_skewed), window, remaining_lengths)
    )


def _find_spans_in_segments(
    segments: DataFrame, window: int, anchor_lengths: list[int]
) -> DataFrame:
    """Find repeated spans in ``row_key, start, text`` segments, searching each distinct text once."""
    segments = segments.withColumn("digest", unhex(sha2("text", 256)))
    distinct_df = corpus.materialise(
        segments.groupBy(col("digest").alias("row_key"), "text").count()
    )
    relative_spans = distinct_df.where("count > 1").selectExpr(
        "row_key", "0L AS start", "bigint(length(text)) AS end"
    )
    if anchor_lengths:
        relative_spans = relative_spans.union(
            _find_spans(distinct_df.drop("count"), window, anchor_lengths)
        )
    offsets_df = segments.select("row_key", "digest", col("start").alias("shift"))
    joined_df = salted_lookup_join(
        offsets_df,
        merge_spans(relative_spans).toDF("digest", "spans"),
        ["digest"],
        "row_key",
    )
    exploded_df = joined_df.selectExpr("row_key", "shift", "inline(spans)")
    return exploded_df.selectExpr(
        "row_key", "start + shift AS start", "end + shift AS end"
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once in ``texts``."""
    split_segments = partial(
        _split_into_segments, window=window, anchor_length=anchor_length
    )

    def count_anchors(shard: pa.Table) -> tuple[np.ndarray, Facts]:
        _, _, anchors, occurrences = split_segments(
            *arrays.to_byte_buffer(shard["text"])
        )
        unique_anchors, inverse = np.unique(anchors, return_inverse=True)
        return unique_anchors, np.bincount(inverse, occurrences).astype(np.int64)[None]

    def extract_candidates(shard: pa.Table, counts: Facts) -> dict:
        data, offsets = arrays.to_byte_buffer(shard["text"])
        starts, lengths, anchors, _ = split_segments(data, offsets)
        occurrences = counts[0, np.unique(anchors, return_inverse=True)[1]]
        is_candidate = occurrences > 1
        starts, ends = starts[is_candidate], (starts + lengths)[is_candidate]
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        return {
            "row_key": shard["row_key"].take(row_indices),
            "start": starts - offsets[row_indices],
            "anchor": anchors[is_candidate].view(np.int64),
            "occurrences": occurrences[is_candidate],
            "text": [data[start:end].tobytes() for start, end in zip(starts, ends)],
        }

    anchor_density = 2 / (window - anchor_length + 2)
    shards = ShardedCorpus.deal(texts, "row_key")
    shards_with_counts = shards.ask(
        count_anchors, add_up, n_facts=1, keys_per_byte=anchor_density
    )
    columns_ddl = "start bigint, anchor bigint, occurrences bigint, text binary"
    return shards_with_counts.apply(
        extract_candidates, f"{_row_key_ddl(texts)}, {columns_ddl}"
    )


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, length, anchor and number of anchor occurrences within it.

    Every window belongs to exactly one segment. The number of windows per segment is capped at the
    number of anchor-length substrings (k-mers) per window, which bounds its size even in periodic text.
    """
    kmers_per_window = window - anchor_length + 1
    powers = np.cumprod(
        np.full(_HASH_BATCH_SIZE + window, _ROLLING_HASH_BASE, np.uint64)
    )
    inverse_powers = np.cumprod(
        np.full(len(powers), pow(_ROLLING_HASH_BASE, -1, 2**64), np.uint64)
    )
    window_start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[offsets] = is_boundary[window_start_limits] = True

    segments = [np.empty((4, 0), np.int64)]
    for chunk_start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        chunk = data[chunk_start : chunk_start + _HASH_BATCH_SIZE + window - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        hashes *= inverse_powers[: len(hashes)]
        minimizers = arrays.sliding_min(hashes, kmers_per_window)

        run_starts = np.flatnonzero(
            arrays.run_start_mask(minimizers)
            | is_boundary[chunk_start:][: len(minimizers)]
        )
        n_segments = -(-np.diff(run_starts, append=len(minimizers)) // kmers_per_window)
        starts = np.repeat(
            run_starts, n_segments
        ) + kmers_per_window * arrays.concat_ranges(
            np.zeros_like(run_starts), n_segments
        )
        n_windows = np.diff(starts, append=len(minimizers))
        anchors = minimizers[starts]
        occurrences = _count_in_ranges(
            hashes, anchors, starts, starts + n_windows + kmers_per_window - 1
        )
        segments.append(
            np.stack(
                [chunk_start + starts, n_windows, anchors.view(np.int64), occurrences]
            )
        )

    segments = np.hstack(segments)
    is_within_text = (
        segments[0]
        < window_start_limits[np.searchsorted(offsets, segments[0], side="right") - 1]
    )
    starts, n_windows, anchors, occurrences = segments[:, is_within_text]
    return (
        starts,
        n_windows + window - 1,
        arrays.splitmix64_mix(anchors.astype(np.uint64)),
        occurrences,
    )


def _count_in_ranges(
    hashes: np.ndarray, wanted: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the occurrences of each ``wanted`` value in its corresponding range of ``hashes``."""
    queries = zip(wanted, starts.tolist(), ends.tolist())
    return np.array(
        [np.count_nonzero(hashes[start:end] == value) for value, start, end in queries]
    )


def _find_spans_by_partition(
    segments: DataFrame, n_bytes: int, window: int
) -> DataFrame:
    def find_partition_spans(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("anchor")
        texts = partition["text"].combine_chunks().dictionary_encode()
        text_ids = texts.indices.to_numpy()
        anchors = np.empty(len(texts.dictionary), np.int64)
        anchors[text_ids] = partition["anchor"].to_numpy()
        has_duplicate = np.bincount(text_ids) > 1
        span_text_ids, starts, ends = _find_repeats_in_segments(
            texts.dictionary, anchors, has_duplicate, window
        )

        n_spans = np.bincount(span_text_ids, minlength=len(anchors))
        span_indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(n_spans)[text_ids], n_spans[text_ids]
        )
        row_indices = np.repeat(np.arange(len(partition)), n_spans[text_ids])
        shifts = partition["start"].to_numpy()[row_indices]
        columns = [
            partition["row_key"].take(row_indices),
            starts[span_indices] + shifts,
            ends[span_indices] + shifts,
        ]
        return pa.table(columns, names=["row_key", "start", "end"])

    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    n_partitions = corpus.compute_num_partitions(
        n_bytes, PARTITION_BYTES, 3 * parallelism
    )
    partitioned_df = segments.drop("occurrences").withColumn(
        "part", corpus.hash_partition_id(n_partitions, "anchor")
    )
    partitions = corpus.group_by_partition(partitioned_df, "part", n_partitions)
    return partitions.applyInArrow(
        find_partition_spans, f"{_row_key_ddl(segments)}, start bigint, end bigint"
    )


def _find_repeats_in_segments(
    texts: pa.Array, anchors: np.ndarray, has_duplicate: np.ndarray, window: int
) -> np.ndarray:
    """Return the text index, start and end of each repeated span, given distinct segments sorted by anchor."""
    data, offsets = arrays.to_byte_buffer(texts)
    lengths = np.diff(offsets)
    n_windows = lengths - window + 1
    is_repeated = np.zeros(len(data), dtype=bool)
    is_repeated[
        arrays.concat_ranges(offsets[:-1][has_duplicate], n_windows[has_duplicate])
    ] = True

    # Skip the suffix sort for anchors whose segments all have duplicates: their windows are already marked.
    pending_ids = np.flatnonzero(np.isin(anchors, anchors[~has_duplicate]))
    group_offsets = np.append(
        np.flatnonzero(arrays.run_start_mask(anchors[pending_ids])), len(pending_ids)
    )
    byte_offsets = arrays.lengths_to_offsets(lengths[pending_ids])
    for start_group, end_group in arrays.chunk_ranges_by_size(
        np.diff(byte_offsets[group_offsets]), _SORT_BATCH_SIZE
    ):
        batch_start = group_offsets[start_group]
        batch_end = group_offsets[end_group]
        batch_ids = pending_ids[batch_start:batch_end]
        positions = arrays.concat_ranges(offsets[batch_ids], lengths[batch_ids])
        starts = arrays.concat_ranges(
            byte_offsets[batch_start:batch_end] - byte_offsets[batch_start],
            n_windows[batch_ids],
        )
        is_repeated[
            positions[find_repeated_starts(data[positions], starts, window)]
        ] = True

    starts = np.flatnonzero(is_repeated)
    text_ids = np.searchsorted(offsets, starts, side="right") - 1
    run_indices = np.flatnonzero(
        arrays.run_start_mask(text_ids, starts - np.arange(len(starts)))
    )
    run_starts = starts[run_indices] - offsets[text_ids[run_indices]]
    run_ends = run_starts + np.diff(run_indices, append=len(starts)) + window - 1
    return np.stack([text_ids[run_indices], run_starts, run_ends])


def _row_key_ddl(rows: DataFrame) -> str:
    return f"row_key {rows.schema['row_key'].dataType.simpleString()}"
