"""Detect passages that are near duplicates of an earlier document's text, using compact windows.

1. For each of several hash functions, split each document's word shingles into compact windows.
   A window represents all minimum-length passages whose min-hash is the window's centre. That
   min-hash is the window's signature.
2. Pair each window with the earliest window in the corpus that has the same signature. A passage
   shared by thousands of documents therefore produces thousands of pairs rather than millions.
3. Use an interval join to find passages covered by such windows under enough hash functions, all
   aligned to the same position in the same earlier document.
4. Fetch both texts and report only matches whose exact Jaccard similarity meets the threshold.
5. The earliest document with a signature may share only a short phrase, so ``passage_retry``
   compares any text that is still unmatched against all other documents with that signature.

There are no false positives, and every exact duplicate is covered. Detection of edited passages is
probabilistic: at a similarity of 0.8, at least two of eight min-hashes collide in all but 1 in
10,000 cases.

Words and shingles are defined in ``words``; "earlier" means a smaller id. Null and short texts have
no passages. Rows with a null id are ignored, and rows with the same id never match each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from homeworth.llm import arrays, corpus
from homeworth.llm.compact_windows import build_compact_windows, find_window_centres
from homeworth.llm.passage_matching import (
    MATCH_COLUMNS,
    PAIR_KEYS,
    SPARE_KEY_BITS,
    VERIFIED_SCHEMA,
    PassageSearchConfig,
    Shingles,
    find_nearest_matches,
    find_overlaps,
    find_similar_ranges,
)
from homeworth.llm.passage_retry import find_remaining_passages
from homeworth.llm.shards import Facts, ShardedCorpus
from homeworth.llm.spans import remove_spans
from homeworth.operators.lookup import salted_lookup_join

# Tolerance on the difference in byte shift to the source between windows of the same passage.
_MAX_DRIFT_BYTES = 256
# Rows with a null source_id are text segments whose signatures collide with another document's.
_CANDIDATES_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, passage binary, "
    "source_id bigint, source_start bigint, source_end bigint, shift bigint"
)


def near_duplicate_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per near-duplicate passage and source. A document's passages may overlap.

    The output columns are ``doc_id``, ``start`` and ``end`` (UTF-8 byte offsets, end exclusive),
    ``n_words``, ``source_doc_id``, ``source_start``, ``source_end`` and ``similarity``.
    """
    passages = _find_passages(docs, config).drop("text_hash")
    return passages.withColumnRenamed("source_id", "source_doc_id")


def remove_near_duplicate_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove near-duplicate passages, keeping each in the earliest document that contains it."""
    spans = _find_passages(docs, config).selectExpr(
        "(doc_id, text_hash) AS row_key", "start", "end"
    )
    return remove_spans(docs, corpus.materialise(spans))


def _find_passages(docs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    texts = docs.select(corpus.row_key(), corpus.text()).select("row_key.*", "text")
    texts = texts.where("doc_id IS NOT NULL")

    def emit_signatures(shard: pa.Table) -> tuple[np.ndarray, Facts]:
        return _find_signature_occurrences(shard, config)

    def generate_candidates(shard: pa.Table, sources: Facts) -> dict:
        windows = _ShardWindows(shard, config)
        tables = [
            pa.table(windows.candidates(sources)),
            pa.table(windows.shared_stretches(sources)),
        ]
        combined = pa.concat_tables(tables, promote_options="default")
        return dict(zip(combined.column_names, combined.columns))

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _verify_candidates(batch, config)
            for batch in arrays.in_slices(batches, "source")
        )

    signatures_per_byte = config.n_hashes * 2 / (config.min_shingles + 1) / 6
    paired = ShardedCorpus.deal(texts, "doc_id", "text_hash").ask(
        emit_signatures,
        _reduce_earliest_occurrence,
        n_facts=3,
        keys_per_byte=signatures_per_byte,
        spare_bits=SPARE_KEY_BITS,
    )
    unverified = corpus.materialise(
        paired.apply(generate_candidates, _CANDIDATES_SCHEMA)
    )
    candidates = unverified.where("source_id IS NOT NULL")
    source_texts = texts.selectExpr("doc_id AS source_id", "binary(text) AS whole")
    excerpt_expr = (
        "substring(whole, int(source_start) + 1, int(source_end - source_start))"
    )
    joined = salted_lookup_join(candidates, source_texts, ["source_id"], "doc_id")
    joined = joined.withColumn("source", expr(excerpt_expr)).drop("whole")
    verified = corpus.materialise(
        joined.mapInArrow(verify_batches, VERIFIED_SCHEMA).distinct()
    )
    shared_segments = unverified.where("source_id IS NULL").selectExpr(
        "doc_id", "text_hash", "start", "string(passage) AS text"
    )
    return verified.unionByName(
        find_remaining_passages(shared_segments, verified, config)
    ).selectExpr(
        *("doc_id", "text_hash", "start", "end", "n_words"),
        *(
            "source_id",
            "source_start",
            "source_end",
            "n_common / n_distinct AS similarity",
        ),
    )


def _reduce_earliest_occurrence(facts: Facts, firsts: np.ndarray) -> Facts:
    """Return each signature's minimum (doc id, byte offset) and whether other documents have it."""
    doc_ids = np.minimum.reduceat(facts[0], firsts)
    is_first_doc = facts[0] == np.repeat(
        doc_ids, np.diff(firsts, append=facts.shape[1])
    )
    byte_offsets = np.where(is_first_doc, facts[1], np.iinfo(np.int64).max)
    is_shared = np.maximum.reduceat(facts[2] | ~is_first_doc, firsts)
    return np.stack([doc_ids, np.minimum.reduceat(byte_offsets, firsts), is_shared])


def _iter_minhash_permutations(
    shingles: Shingles, config: PassageSearchConfig
) -> Iterator[np.ndarray]:
    """Yield the permuted shingle hashes for each min-hash function."""
    multipliers = (
        arrays.splitmix64_mix(np.arange(1, config.n_hashes + 1, dtype=np.uint64)) | 1
    )
    return (shingles.hashes * multiplier for multiplier in multipliers)


def _find_signature_occurrences(
    shard: pa.Table, config: PassageSearchConfig
) -> tuple[np.ndarray, Facts]:
    """Return a shard's distinct window signatures and the earliest occurrence of each.

    Only the window centres are needed, so the full windows are not built.
    """
    shingles = Shingles.of(shard["text"], config.shingle_words)
    per_hash = []
    for permuted in _iter_minhash_permutations(shingles, config):
        centre = find_window_centres(
            permuted >> 32, shingles.offsets, config.min_shingles
        )
        per_hash.append(
            [arrays.splitmix64_mix(permuted[centre]).view(np.int64), centre]
        )
    signatures, centre = np.hstack(per_hash)
    doc_ids = np.repeat(shard["doc_id"].to_numpy(), np.diff(shingles.offsets))[centre]
    order = signatures.view(np.uint64).argsort()
    group_starts = np.flatnonzero(
        arrays.run_start_mask(signatures := signatures[order])
    )
    occurrences = np.stack(
        [doc_ids[order], shingles.starts[centre][order], np.zeros_like(order)]
    )
    return signatures[group_starts].view(np.uint64), _reduce_earliest_occurrence(
        occurrences, group_starts
    )


class _ShardWindows:
    """The compact windows of a shard.

    Each window covers the minimum-length passages that start at indices ``first`` to ``last``.
    """

    def __init__(self, shard: pa.Table, config: PassageSearchConfig) -> None:
        self.shard, self.search = shard, config
        self.shingles = Shingles.of(shard["text"], config.shingle_words)
        min_length, per_hash = config.min_shingles, []
        for permuted in _iter_minhash_permutations(self.shingles, config):
            left, centre, right = build_compact_windows(
                permuted >> 32, self.shingles.offsets, min_length
            )
            first = np.maximum(left, centre - min_length + 1)
            last = np.minimum(centre, right - min_length + 1)
            per_hash.append(
                [
                    arrays.splitmix64_mix(permuted[centre]).view(np.int64),
                    first,
                    centre,
                    last,
                ]
            )
        signatures, self.first, centre, self.last = np.hstack(per_hash)
        self.signatures, self.places = np.unique(
            signatures.view(np.uint64), return_inverse=True
        )
        self.rows = arrays.offsets_to_row_indices(self.shingles.offsets)[centre]
        self.doc_ids = shard["doc_id"].to_numpy()[self.rows]
        self.bytes = self.shingles.starts[centre]

    def candidates(self, sources: Facts) -> dict:
        source_ids, source_offsets = sources[:2, self.places]
        shifts = source_offsets - self.bytes
        windows = np.stack([self.rows, source_ids, shifts, self.first, self.last])
        windows = windows[:, source_ids < self.doc_ids]
        rows, source_ids, shifts, first, last = windows[:, np.lexsort(windows[2::-1])]
        is_group_start = arrays.run_start_mask(rows, source_ids) | (
            np.diff(shifts, prepend=0) > _MAX_DRIFT_BYTES
        )
        alignment_ids = np.cumsum(is_group_start) - 1
        group_starts = np.flatnonzero(is_group_start)

        groups, begin, end = find_overlaps(
            alignment_ids, first, last + 1, self.search.min_collisions
        )
        # Pad candidates by one passage length on each side; verification finds the exact bounds.
        min_length = self.search.min_shingles
        offsets = self.shingles.offsets
        rows = rows[group_starts]
        begin = np.maximum(begin - min_length, offsets[rows[groups]])
        end = np.minimum(end + 2 * min_length - 1, offsets[rows[groups] + 1])
        groups, begin, end = find_overlaps(groups, begin, end, 1)

        passages = self._excerpts(rows[groups], begin, end)
        start = passages["start"]
        end = self.shingles.ends[end - 1]
        median_indices = group_starts + np.diff(group_starts, append=len(shifts)) // 2
        return passages | {
            "source_id": source_ids[group_starts[groups]],
            "source_start": np.maximum(
                start + shifts[group_starts[groups]] - _MAX_DRIFT_BYTES, 0
            ),
            "source_end": end
            + np.maximum.reduceat(shifts, group_starts)[groups]
            + _MAX_DRIFT_BYTES,
            "shift": shifts[median_indices[groups]],
        }

    def shared_stretches(self, sources: Facts) -> dict:
        """Return merged minimum-length passages sharing enough signatures with other documents."""
        windows = np.stack([self.rows, self.first, self.last + 1])[
            :, sources[2, self.places] > 0
        ]
        rows, begin, end = find_overlaps(*windows, self.search.min_collisions)
        return self._excerpts(
            *find_overlaps(rows, begin, end + self.search.min_shingles - 1, 1)
        )

    def _excerpts(self, rows: np.ndarray, begin: np.ndarray, end: np.ndarray) -> dict:
        return {
            "doc_id": self.shard["doc_id"].take(rows),
            "text_hash": self.shard["text_hash"].take(rows),
            "start": self.shingles.starts[begin],
            "passage": self.shingles.excerpts(self.shard["text"], rows, begin, end),
        }


def _verify_candidates(
    batch: pa.RecordBatch, config: PassageSearchConfig
) -> pa.RecordBatch:
    passage, source = (
        Shingles.of(
            batch[name].cast(pa.binary()).view(pa.string()), config.shingle_words
        )
        for name in ("passage", "source")
    )
    starts = batch["start"].to_numpy()
    source_starts = batch["source_start"].to_numpy()
    source_lengths = batch["source_end"].to_numpy() - source_starts
    shifts = starts + batch["shift"].to_numpy() - source_starts
    rows, match_values = [], []
    for row in range(len(batch)):
        passage_idx = passage.of_text(row)
        source_idx = source.of_text(row)
        # The fetched range may begin or end in the middle of a word.
        has_complete_start = (source.starts[source_idx] > 0) | (source_starts[row] == 0)
        source_idx = source_idx[
            has_complete_start & (source.ends[source_idx] < source_lengths[row])
        ]
        hashes = passage.hashes[passage_idx], source.hashes[source_idx]
        matches = find_nearest_matches(
            *hashes,
            passage.starts[passage_idx] + shifts[row],
            source.starts[source_idx],
        )
        for passage_range, source_range, *counts in find_similar_ranges(
            *hashes, matches, config
        ):
            passage_range = passage_idx[passage_range]
            source_range = source_idx[source_range]
            span = starts[row] + passage.span(passage_range)
            source_span = source_starts[row] + source.span(source_range)
            rows.append(row)
            match_values.append(
                [
                    *span,
                    *source_span,
                    len(passage_range) + config.shingle_words - 1,
                    *counts,
                ]
            )
    verified = batch.select(PAIR_KEYS).take(pa.array(rows, pa.int64()))
    for name, column in zip(
        MATCH_COLUMNS,
        np.array(match_values, np.int64).reshape(-1, len(MATCH_COLUMNS)).T,
    ):
        verified = verified.append_column(name, pa.array(column))
    return verified
