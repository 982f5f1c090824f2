"""Fallback source search for passages whose signatures first occur in non-matching documents.

The input is the text segments whose windows collide with those of another document. A shingle in
them is unresolved (``wanted``) if it occurs in an earlier document and no known passage covers it.
The text around unresolved shingles forms a request, which is routed to the segments containing one
of its probes: the shingles that could be the rarest one shared with a source. A frequent line that
is too short to be a passage is therefore never used as a probe.

The first pass checks the earliest document containing each probe, which resolves most requests. The
second checks all other candidates, until every unresolved shingle has a source or no candidates
remain. For that pass, similar segments are co-located on a shard (``host``) to limit request
fan-out, and an exact bound prunes most of a shard's segments at once. Each task processes one shard
and one block of requests, regardless of how many documents share a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    bitmap_construct_agg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    struct,
)
from xxhash import xxh3_128_digest

from homeworth.llm import arrays, corpus
from homeworth.llm.passage_matching import (
    MATCH_COLUMNS,
    PAIR_KEYS,
    SPARE_KEY_BITS,
    VERIFIED_SCHEMA,
    Matches,
    PassageSearchConfig,
    RangeComparator,
    Shingles,
    find_equal_ranges,
    find_overlaps,
    periods_of,
    find_similar_ranges,
)
from homeworth.llm.shards import SHARD_BYTES, Facts, ShardedCorpus
from homeworth.llm.words import hash_shingles, hash_words

REQUEST_BLOCK_BYTES = 2**20
FAMILY_BYTES = 2**20
FILTER_BITS = 2**26

_BITMAP_BITS = 2**15
_CELLS_PER_BATCH = 2**15
_SMALL_ROW_COUNT = 8
_SHINGLES_PER_BYTE = 1 / 6
_ROUNDING_TOLERANCE = 1e-3
_REQUEST_KEYS = ["doc_id", "text_hash", "request_start"]
_SEGMENT_KEYS = ["doc_id", "text_hash", "start"]
_REQUESTS_SCHEMA = (
    "doc_id bigint, text_hash bigint, request_start bigint, text string, "
    "wanted array<bigint>, probes array<bigint>, first_holders array<bigint>, "
    "further_probes array<bigint>"
)
_PROBED_SEGMENTS_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, text string, probes array<bigint>"
)
_RESOLVED_SCHEMA = f"{VERIFIED_SCHEMA}, request_start bigint, settled bigint"


def find_remaining_passages(
    segments: DataFrame, known_passages: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Find passages in ``segments`` (``doc_id, text_hash, start, text``) that ``known_passages`` misses."""

    def compute_shingle_stats(shard: pa.Table) -> tuple[np.ndarray, Facts]:
        return _SegmentIndex(shard, config).holders()

    def build_requests(shard: pa.Table, shingle_stats: Facts) -> dict:
        return _SegmentIndex(shard, config).requests(shingle_stats)

    # Send known passages to their documents' shards as empty-text rows to avoid a join.
    known_spans = known_passages.selectExpr(
        "doc_id", "text_hash", "start", "'' AS text", "end"
    )
    rows = segments.unionByName(known_spans, allowMissingColumns=True)
    shards = ShardedCorpus.deal(rows, "doc_id", "text_hash")
    shards_with_stats = shards.ask(
        compute_shingle_stats,
        _reduce_min_and_count,
        2,
        _SHINGLES_PER_BYTE,
        SPARE_KEY_BITS,
    )
    requests = shards_with_stats.apply(build_requests, _REQUESTS_SCHEMA).where(
        "size(probes) > 0"
    )
    requests = requests.withColumn("first_holders", array_distinct("first_holders"))
    requests = corpus.materialise(requests)
    if requests.isEmpty():
        return known_passages.limit(0)

    matches = _resolve_earliest_sources(
        requests, *_route_to_earliest_sources(requests, segments), config
    )

    resolved = matches.groupBy(_REQUEST_KEYS).agg(
        collect_list("settled").alias("settled")
    )
    unresolved = coalesce(array_except("wanted", "settled"), "wanted")
    requests = requests.withColumn("probes", col("further_probes")).where(
        "size(probes) > 0"
    )
    requests = requests.join(resolved, _REQUEST_KEYS, "left").withColumn(
        "wanted", unresolved
    )
    requests = corpus.materialise(requests.where("size(wanted) > 0").drop("settled"))
    if not requests.isEmpty():
        matches = matches.union(
            _resolve_earliest_sources(
                requests, *_route_to_all_sources(requests, segments, config), config
            )
        )
    return matches.select(*PAIR_KEYS, *MATCH_COLUMNS).distinct()


def _route_to_earliest_sources(
    requests: DataFrame, segments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return routes to each probe's earliest document and its segments, both keyed by ``host``."""
    routes = requests.selectExpr(*_REQUEST_KEYS, "explode(first_holders) AS holder_id")
    source_ids = (
        routes.selectExpr("holder_id AS doc_id").distinct().hint("shuffle_hash")
    )
    candidates = corpus.materialise(segments.join(source_ids, "doc_id", "semi"))
    n_shards = _compute_num_shards(candidates)
    routes = routes.withColumn("host", corpus.hash_partition_id(n_shards, "holder_id"))
    return routes, candidates.withColumn(
        "host", corpus.hash_partition_id(n_shards, "doc_id")
    )


def _route_to_all_sources(
    requests: DataFrame, segments: DataFrame, config: PassageSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return routes to every shard (``host``) containing a probe, and the segments of those shards.

    Segments with the same most frequent probe form a ``family``, which is packed into as few shards
    as possible.
    """
    request_probes = requests.selectExpr(
        *_REQUEST_KEYS, "explode(array_distinct(probes)) AS probe"
    )
    filtered_segments = corpus.materialise(
        _filter_by_probes(segments, _broadcast_probe_filter(request_probes), config)
    )
    segment_probes = filtered_segments.selectExpr(
        *_SEGMENT_KEYS, "explode(array_distinct(probes)) AS probe"
    )
    probe_counts = segment_probes.groupBy("probe").count()
    probe_counts = probe_counts.join(
        request_probes.select("probe").distinct().hint("shuffle_hash"), "probe"
    )
    family_key = expr("max(shiftleft(count, 24) | pmod(probe, 16777216)) AS family")
    families = (
        segment_probes.join(probe_counts.hint("shuffle_hash"), "probe")
        .groupBy(_SEGMENT_KEYS)
        .agg(family_key)
    )
    candidates = corpus.materialise(
        filtered_segments.join(families.hint("merge"), _SEGMENT_KEYS)
    )

    n_parts = ceil(F.sum(octet_length("text")) / FAMILY_BYTES).alias("n_parts")
    shard_id = corpus.hash_partition_id(
        _compute_num_shards(candidates), "family", "part"
    )
    candidates = candidates.join(
        candidates.groupBy("family").agg(n_parts).hint("merge"), "family"
    )
    candidates = candidates.withColumn(
        "part", corpus.hash_partition_id(col("n_parts"), *_SEGMENT_KEYS)
    )
    candidates = corpus.materialise(candidates.withColumn("host", shard_id))
    shard_probes = candidates.selectExpr("host", "explode(probes) AS probe").distinct()
    routes = (
        request_probes.join(shard_probes.hint("merge"), "probe")
        .drop("probe")
        .distinct()
    )
    return routes.withColumn("holder_id", lit(None).cast("bigint")), candidates


def _compute_num_shards(segments: DataFrame) -> int:
    n_bytes = segments.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    return corpus.compute_num_partitions(n_bytes, SHARD_BYTES, 3 * parallelism)


def _broadcast_probe_filter(asked: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitmap filter with the bit for every ``probe`` set."""
    bits = asked.selectExpr(f"pmod(probe, {FILTER_BITS}) AS bit")
    bits = bits.selectExpr(
        f"bit DIV {_BITMAP_BITS} AS part", f"bit % {_BITMAP_BITS} AS bit"
    )
    buckets = bits.repartition("part").groupBy("part").agg(bitmap_construct_agg("bit"))
    bitmap = np.zeros(
        (corpus.compute_num_partitions(FILTER_BITS, _BITMAP_BITS), _BITMAP_BITS // 8),
        np.uint8,
    )
    for bucket_id, bucket_bytes in buckets.collect():
        bitmap[bucket_id] = np.frombuffer(bucket_bytes, np.uint8)
    return asked.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _filter_by_probes(
    segments: DataFrame, bitmap: Broadcast, config: PassageSearchConfig
) -> DataFrame:
    """Keep segments with shingles that pass the bitmap filter, adding those shingles as ``probes``."""
    n_bits = FILTER_BITS

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.in_slices(batches):
            hashes, offsets = hash_shingles(
                *hash_words(batch["text"]), config.shingle_words
            )
            bits = hashes.view(np.int64) % n_bits
            passes_filter = bitmap.value[bits >> 3] >> (bits & 7) & 1 > 0
            offsets = arrays.lengths_to_offsets(passes_filter)[offsets]
            probes = arrays.to_list_array(hashes[passes_filter].view(np.int64), offsets)
            yield batch.append_column("probes", probes).filter(np.diff(offsets) > 0)

    return segments.select(*_SEGMENT_KEYS, "text").mapInArrow(
        filter_batches, _PROBED_SEGMENTS_SCHEMA
    )


def _resolve_earliest_sources(
    requests: DataFrame,
    routes: DataFrame,
    candidates: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Find the earliest source of each unresolved shingle.

    A route with a null ``holder_id`` targets all documents that have not been checked yet.
    """

    def match_requests(shard: pa.Table, request_block: pa.Table) -> pa.Table:
        columns = [*PAIR_KEYS, *MATCH_COLUMNS, "request_start", "settled"]
        if not request_block["holder_id"].null_count:
            shard = shard.filter(
                pc.is_in(shard["doc_id"], request_block["holder_id"].combine_chunks())
            )
        results = (
            _SegmentIndex(shard, config).answers(request_block)
            if len(shard) and len(request_block)
            else []
        )
        return pa.table(
            list(np.vstack([np.empty((0, len(columns)), np.int64), *results]).T),
            columns,
        )

    routed_requests = routes.join(
        requests.drop("further_probes").hint("merge"), _REQUEST_KEYS
    )
    routed_requests = corpus.materialise(routed_requests)
    n_blocks = ceil(F.sum(octet_length("text")) / REQUEST_BLOCK_BYTES).cast("int")
    block_counts = corpus.materialise(
        routed_requests.groupBy("host").agg(n_blocks.alias("n_blocks"))
    )
    blocks = block_counts.selectExpr(
        "host AS shard", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    n_tasks = max(blocks.count(), 1)

    candidates = candidates.selectExpr(
        *_SEGMENT_KEYS, "text", "bigint(NULL) AS end", "host AS shard"
    )
    candidates = candidates.join(broadcast(blocks), "shard").repartition(
        n_tasks, "shard", "block"
    )
    routed_requests = routed_requests.join(broadcast(block_counts), "host")
    routed_requests = routed_requests.withColumn(
        "block", corpus.hash_partition_id(col("n_blocks"), *_REQUEST_KEYS)
    )
    routed_requests = routed_requests.repartition(n_tasks, "host", "block")
    cogrouped = candidates.groupBy("shard", "block").cogroup(
        routed_requests.groupBy("host", "block")
    )
    sort_columns = dict.fromkeys(["source_id", "source_start", *MATCH_COLUMNS])
    earliest = F.min(struct(*sort_columns)).alias("earliest")
    matches = (
        cogrouped.applyInArrow(match_requests, _RESOLVED_SCHEMA)
        .groupBy(*_REQUEST_KEYS, "settled")
        .agg(earliest)
    )
    return corpus.materialise(matches.select(*_REQUEST_KEYS, "settled", "earliest.*"))


def _reduce_min_and_count(facts: Facts, firsts: np.ndarray) -> Facts:
    return np.stack(
        [np.minimum.reduceat(facts[0], firsts), np.add.reduceat(facts[1], firsts)]
    )


def _candidate_passage_mask(
    is_shared: np.ndarray,
    is_unresolved: np.ndarray,
    periods: np.ndarray,
    text_indices: np.ndarray,
    config: PassageSearchConfig,
) -> np.ndarray:
    """Mask the ranges around unresolved shingles that a source with every shared shingle could match."""
    # Similarity counts distinct shingles, so a repeat only contributes to ranges that start between
    # its previous occurrence and itself.
    scores = np.where(periods > 0, 0, is_shared - config.threshold)
    repeats = np.flatnonzero(is_shared & (periods > 0))
    n_contributing = _compute_coverage_depth(
        np.maximum(repeats - periods[repeats] + 1, 0), repeats + 1, len(text_indices)
    )
    # The penalty at each text boundary outweighs any score, so no range spans two texts.
    end_scores = scores.cumsum() - text_indices * len(text_indices)
    start_scores = end_scores - scores - n_contributing * (1 - config.threshold)
    running_min = np.minimum.accumulate(np.where(is_shared, start_scores, np.inf))
    ends = np.flatnonzero(is_shared) + 1
    starts = np.searchsorted(-running_min, -end_scores[ends - 1] - _ROUNDING_TOLERANCE)
    cumulative_unresolved = arrays.lengths_to_offsets(is_unresolved & is_shared)
    is_candidate = (ends - starts >= config.min_shingles) & (
        cumulative_unresolved[ends] > cumulative_unresolved[starts]
    )
    return (
        _compute_coverage_depth(
            starts[is_candidate], ends[is_candidate], len(text_indices)
        )
        > 0
    )


def _compute_coverage_depth(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the ranges that cover each position."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=size + 1) for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1]


class _SegmentIndex:
    """Inverted index over a shard's segments, mapping each distinct shingle in ``keys`` to its rows."""

    def __init__(self, shard: pa.Table, config: PassageSearchConfig) -> None:
        self.search = config
        self.spans = shard.filter(shard["end"].is_valid())
        sort_keys = [(name, "ascending") for name in ("doc_id", "text_hash", "start")]
        self.rows = shard.filter(shard["end"].is_null()).sort_by(sort_keys)
        self.doc_ids, self.starts = (
            self.rows["doc_id"].to_numpy(),
            self.rows["start"].to_numpy(),
        )
        self.shingles = Shingles.of(self.rows["text"], config.shingle_words)
        self.owners = arrays.offsets_to_row_indices(self.shingles.offsets)
        self.order = arrays.stable_argsort(self.shingles.hashes)
        hashes = self.shingles.hashes[self.order]
        row_indices = self.owners[self.order]
        self.opens_key = arrays.run_start_mask(hashes)
        self.opens_row = arrays.run_start_mask(hashes, row_indices)
        self.keys, self.postings = hashes[self.opens_key], row_indices[self.opens_row]
        self.offsets = np.flatnonzero(np.append(self.opens_key[self.opens_row], True))

    def holders(self) -> tuple[np.ndarray, Facts]:
        """Return the distinct shingles, each with its earliest document ID and segment count."""
        earliest_doc_ids = self.doc_ids[self.postings[self.offsets[:-1]]]
        return self.keys, np.stack([earliest_doc_ids, np.diff(self.offsets)])

    def requests(self, shingle_stats: Facts) -> dict:
        shingles = self.shingles
        row_indices = self.owners
        ranks = np.empty_like(self.order)
        ranks[self.order] = np.arange(len(ranks))
        earliest_doc_ids, counts = shingle_stats[
            :, (np.cumsum(self.opens_key) - 1)[ranks]
        ]
        is_shared = earliest_doc_ids < self.doc_ids[row_indices]
        periods = np.where(self.opens_row, 0, np.diff(self.order, prepend=0))[ranks]
        is_unresolved = is_shared & ~self._is_covered()
        is_unresolved &= _candidate_passage_mask(
            is_shared, is_unresolved, periods, row_indices, self.search
        )

        unresolved = np.flatnonzero(is_unresolved)
        context_size = 2 * self.search.min_shingles
        starts = np.maximum(
            unresolved - context_size, shingles.offsets[row_indices[unresolved]]
        )
        ends = np.minimum(
            unresolved + context_size + 1, shingles.offsets[row_indices[unresolved] + 1]
        )
        rows, starts, ends = find_overlaps(row_indices[unresolved], starts, ends, 1)
        positions = arrays.concat_ranges(starts, ends - starts)
        offsets = arrays.lengths_to_offsets(ends - starts)
        is_unresolved = is_unresolved[positions]
        periods = periods[positions]

        # If the rarest shared shingle is in a given frequency bucket, all others are in it or above.
        freq_buckets = np.where(
            is_shared[positions], np.log2(counts[positions]).astype(int), -1
        )
        is_probe = np.zeros(len(positions), bool)
        request_indices = arrays.offsets_to_row_indices(offsets)
        for bucket in np.unique(freq_buckets[freq_buckets >= 0]):
            is_probe |= (freq_buckets == bucket) & _candidate_passage_mask(
                freq_buckets >= bucket,
                is_unresolved,
                periods,
                request_indices,
                self.search,
            )

        def collect_per_request(values: np.ndarray, mask: np.ndarray) -> pa.Array:
            return arrays.to_list_array(
                values[mask], arrays.lengths_to_offsets(mask)[offsets]
            )

        hashes = shingles.hashes[positions].view(np.int64)
        return {
            "doc_id": self.doc_ids[rows],
            "text_hash": self.rows["text_hash"].take(rows),
            "request_start": self.starts[rows] + shingles.starts[starts],
            "text": shingles.excerpts(self.rows["text"], rows, starts, ends),
            "wanted": collect_per_request(
                positions - starts[request_indices], is_unresolved
            ),
            "probes": collect_per_request(hashes, is_probe),
            "first_holders": collect_per_request(earliest_doc_ids[positions], is_probe),
            # A probe found in only two segments has no source other than its earliest document.
            "further_probes": collect_per_request(
                hashes, is_probe & (counts[positions] > 2)
            ),
        }

    def _is_covered(self) -> np.ndarray:
        """Return a mask of the shingles that lie within a known passage."""
        combined = pa.concat_tables([self.rows, self.spans])
        doc_keys = np.column_stack(
            [combined[name].to_numpy() for name in ("doc_id", "text_hash")]
        )
        doc_offsets = np.unique(doc_keys, axis=0, return_inverse=True)[1].ravel() << 32
        segment_bases, span_bases = np.split(doc_offsets, [len(self.rows)])
        starts = span_bases + self.spans["start"].to_numpy()
        ends = span_bases + self.spans["end"].to_numpy()
        order = np.argsort(starts)
        shingle_bases = (segment_bases + self.starts)[self.owners]
        max_ends = np.maximum.accumulate(np.append(-1, ends[order]))
        n_started = starts[order].searchsorted(
            shingle_bases + self.shingles.starts, side="right"
        )
        return max_ends[n_started] >= shingle_bases + self.shingles.ends

    def answers(self, requests: pa.Table) -> Iterator[np.ndarray]:
        """Yield a row for each unresolved shingle in a passage that has a source in this shard."""
        query_shingles = Shingles.of(requests["text"], self.search.shingle_words)
        source_shingles = self.shingles
        keys = zip(
            *(requests[name].to_pylist() for name in (*_REQUEST_KEYS, "holder_id"))
        )
        list_columns = [
            requests[name].to_numpy() for name in ("wanted", "probes", "first_holders")
        ]
        for request_index, (doc_id, text_hash, start, source_id) in enumerate(keys):
            unresolved, probes, earliest_doc_ids = (
                column[request_index] for column in list_columns
            )
            query_positions = query_shingles.of_text(request_index)
            query = query_shingles.hashes[query_positions]
            if source_id is None:
                is_eligible = (
                    _compute_coverage_depth(
                        *find_equal_ranges(self.doc_ids, earliest_doc_ids),
                        len(self.doc_ids),
                    )
                    == 0
                )
            else:
                is_eligible = self.doc_ids == source_id
            rows = self._possible_sources(
                query, probes, is_eligible & (self.doc_ids < doc_id)
            )
            for row, positions, (query_range, source_range, *counts) in self._sources(
                query, unresolved, rows
            ):
                query_span = start + query_shingles.span(query_positions[query_range])
                source_span = self.starts[row] + source_shingles.span(
                    source_shingles.of_text(row)[source_range]
                )
                n_words = (
                    query_range.stop - query_range.start + self.search.shingle_words - 1
                )
                match_values = *query_span, *source_span, n_words, *counts
                passage = doc_id, text_hash, self.doc_ids[row], *match_values, start
                yield np.column_stack(
                    [np.tile(passage, (len(positions), 1)), positions]
                )

    def _find(self, sorted_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes present in ``keys``, and their indices within ``keys``."""
        key_indices = self.keys.searchsorted(sorted_hashes)
        found = np.flatnonzero(
            self.keys.take(key_indices, mode="clip") == sorted_hashes
        )
        return found, key_indices[found]

    def _n_held(self, shingles: np.ndarray) -> np.ndarray:
        """Count the distinct ``shingles`` that each row contains."""
        _, key_indices = self._find(arrays.distinct(shingles))
        starts = self.offsets[key_indices]
        n_rows = self.offsets[key_indices + 1] - starts
        return np.bincount(
            self.postings[arrays.concat_ranges(starts, n_rows)],
            minlength=len(self.doc_ids),
        )

    def _possible_sources(
        self, query: np.ndarray, probes: np.ndarray, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return eligible rows containing a probe, pruned by shingle overlap if there are many."""
        is_candidate = is_eligible & (self._n_held(probes.view(np.uint64)) > 0)
        if is_candidate.sum() > _SMALL_ROW_COUNT:
            min_distinct = _min_distinct_in_window(query, self.search.min_shingles)
            is_candidate &= (
                self._n_held(query)
                >= self.search.threshold * min_distinct - _ROUNDING_TOLERANCE
            )
        return np.flatnonzero(is_candidate)

    def _sources(
        self, query: np.ndarray, wanted: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple]:
        """Yield matches from ``rows`` in order, skipping rows that cannot resolve a remaining shingle."""
        if not len(rows):
            return
        batch_size = max(_CELLS_PER_BATCH // len(query), 1)
        periods = periods_of(query)
        for batch_start in range(0, len(rows), batch_size):
            batch_rows = rows[batch_start : batch_start + batch_size]
            postings = self._postings_of(query, batch_rows)
            candidates = self._promising(periods, wanted, postings)
            while len(candidates):
                row = batch_rows[candidates[0]]
                candidates = candidates[1:]
                source = self.shingles.hashes[self.shingles.of_text(row)]
                if ranges_by_position := _parts_around(
                    query, periods, wanted, source, self.search
                ):
                    for similar_range, positions in groupby(
                        ranges_by_position, ranges_by_position.get
                    ):
                        yield row, list(positions), similar_range
                    if len(ranges_by_position) == len(wanted):
                        return
                    wanted = wanted[
                        [
                            position not in ranges_by_position
                            for position in wanted.tolist()
                        ]
                    ]
                    candidates = candidates[
                        self._promising(periods, wanted, postings[candidates])
                    ]

    @cached_property
    def _n_new(self) -> np.ndarray:
        """Exclusive prefix count of the shingles that are first occurrences within their row."""
        is_first_occurrence = np.empty_like(self.opens_row)
        is_first_occurrence[self.order] = self.opens_row
        return arrays.lengths_to_offsets(is_first_occurrence)

    @cached_property
    def _outer_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of each posting's first and last occurrence."""
        return self.order[self.opens_row], self.order[np.roll(self.opens_row, -1)]

    @cached_property
    def _posting_keys(self) -> np.ndarray:
        return arrays.offsets_to_row_indices(self.offsets) << 32 | self.postings

    def _postings_of(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return posting indices by row and ``query`` position, or -1 where a row lacks the shingle."""
        positions = query.argsort()
        found, key_indices = self._find(query[positions])
        positions = positions[found]
        starts = self.offsets[key_indices]
        ends = self.offsets[key_indices + 1]
        if (ends - starts).sum() > (len(rows) + _SMALL_ROW_COUNT) * len(positions):
            starts, ends = self._posting_keys.searchsorted(
                key_indices << 32 | [rows[:1], rows[-1:] + 1]
            )
        counts = ends - starts
        postings = arrays.concat_ranges(starts, counts)
        matrix_rows = np.full(len(self.doc_ids), len(rows))
        matrix_rows[rows] = np.arange(len(rows))
        matrix = np.full((len(rows) + 1, len(query)), -1)
        matrix[matrix_rows[self.postings[postings]], np.repeat(positions, counts)] = (
            postings
        )
        return matrix[:-1]

    def _promising(
        self, periods: np.ndarray, wanted: np.ndarray, postings: np.ndarray
    ) -> np.ndarray:
        """Return the row indices of ``postings`` that may match a range around an unresolved shingle.

        Ranges are similar if ``(1 + threshold) * n_shared >= threshold * (n_query + n_source)``.
        Using prefix sums that never underestimate the left side or overestimate the right, the best
        start for every end is a running minimum.
        """
        candidates = np.flatnonzero((postings[:, wanted] >= 0).any(axis=1))
        if not len(candidates):
            return candidates
        threshold = self.search.threshold
        positions = np.arange(len(periods))
        postings, is_unresolved = (
            postings[candidates],
            np.bincount(wanted, minlength=len(positions)) > 0,
        )
        is_shared, (first, last) = postings >= 0, (
            bounds.take(postings) for bounds in self._outer_places
        )
        prefix_sums = np.where(is_shared, 1, -threshold * (periods == 0)).cumsum(axis=1)
        start_scores = np.where(
            is_shared, prefix_sums - 1 - threshold * self._n_new.take(last), np.inf
        )
        last_unresolved = np.maximum.accumulate(
            np.where(is_shared & is_unresolved, positions, -1), axis=1
        )
        last_start = np.minimum(
            last_unresolved, positions + 1 - self.search.min_shingles
        )
        row_offsets = np.arange(0, postings.size, len(positions))[:, None]
        running_min = np.minimum.accumulate(start_scores, axis=1).take(
            np.maximum(last_start, 0) + row_offsets
        )
        meets_threshold = (
            prefix_sums - threshold * self._n_new.take(first + 1) + _ROUNDING_TOLERANCE
            >= running_min
        )
        is_candidate = (is_shared & (last_start >= 0) & meets_threshold).any(axis=1)
        unambiguous_rows = np.flatnonzero(
            is_candidate & ~(is_shared & (first != last)).any(axis=1)
        )
        if len(unambiguous_rows) > 1:
            matches = np.where(is_shared[unambiguous_rows], first[unambiguous_rows], -1)
            is_candidate[unambiguous_rows] = self._survive_cuts(
                matches, prefix_sums[unambiguous_rows], is_unresolved
            )
        candidates = candidates[is_candidate]
        is_shared = is_shared[is_candidate]
        if len(candidates) < 2 or not periods.any():
            return candidates
        # The prefix sums count every repeat as shared, so the bound above is loose for repetitive text.
        text_indices = np.repeat(np.arange(len(candidates)), len(positions))
        tiled = np.tile(is_unresolved, len(candidates)), np.tile(
            periods, len(candidates)
        )
        passage_mask = _candidate_passage_mask(
            is_shared.ravel(), *tiled, text_indices, self.search
        )
        return candidates[passage_mask.reshape(is_shared.shape).any(axis=1)]

    def _survive_cuts(
        self, matches: np.ndarray, prefix_sums: np.ndarray, is_unresolved: np.ndarray
    ) -> np.ndarray:
        """Simulate the splits of ``find_similar_ranges`` across rows and mask the rows that may match.

        ``matches`` is indexed by row and query position, and contains the only occurrence of that
        shingle in the row, or -1.
        """
        min_length = self.search.min_shingles
        threshold = self.search.threshold
        rows, positions = np.nonzero(matches >= 0)
        shifts = matches[rows, positions] - positions
        run_starts = np.flatnonzero(
            arrays.run_start_mask(rows, shifts, positions - np.arange(len(positions)))
        )
        run_lengths = np.diff(run_starts, append=len(positions))
        n_unresolved = np.add.reduceat(is_unresolved[positions], run_starts)
        rows = rows[run_starts]
        starts = positions[run_starts]
        shifts = shifts[run_starts]
        runs = np.stack([rows, starts, starts + run_lengths, shifts, n_unresolved])
        group_starts = np.flatnonzero(arrays.run_start_mask(rows))
        # Keep rows whose shifts vary this much, since their matches depend on the chosen alignment.
        is_candidate = (
            np.maximum.reduceat(shifts, group_starts)
            - np.minimum.reduceat(shifts, group_starts)
            > min_length
        )
        while len(group_starts):
            rows, starts, ends, shifts, n_unresolved = runs
            group_sizes = np.diff(group_starts, append=len(rows))
            group_rows = rows[group_starts]
            low = starts[group_starts]
            high = ends[group_starts + group_sizes - 1]
            n_source = self._n_new[np.maximum.reduceat(ends + shifts, group_starts)]
            n_source -= self._n_new[np.minimum.reduceat(starts + shifts, group_starts)]
            scores = (
                prefix_sums[group_rows, high - 1]
                - prefix_sums[group_rows, low]
                + 1
                + _ROUNDING_TOLERANCE
            )
            query_gaps = starts - np.roll(ends, 1) + 1
            gaps = np.maximum(
                query_gaps, np.abs(query_gaps + shifts - np.roll(shifts, 1))
            )
            gaps[group_starts] = 0
            max_gaps = np.maximum.reduceat(gaps, group_starts)
            is_active = (high - low >= min_length) & (
                np.add.reduceat(n_unresolved, group_starts) > 0
            )
            is_candidate[
                group_rows[
                    is_active & ((scores >= threshold * n_source) | (max_gaps < 2))
                ]
            ] = True
            max_gap_indices = np.flatnonzero(gaps == np.repeat(max_gaps, group_sizes))
            is_group_start = np.zeros(len(rows), bool)
            is_group_start[group_starts] = is_group_start[
                max_gap_indices[max_gap_indices.searchsorted(group_starts)]
            ] = True
            keep_mask = np.repeat(is_active & ~is_candidate[group_rows], group_sizes)
            runs = runs[:, keep_mask]
            group_starts = np.flatnonzero(is_group_start[keep_mask])
        return is_candidate


def _min_distinct_in_window(shingles: np.ndarray, length: int) -> int:
    """Return the minimum distinct count over all sliding windows of ``length`` shingles."""
    periods = periods_of(shingles)
    ends = np.arange(len(shingles)) + 1
    # A shingle counts towards the windows that contain it and start after its previous occurrence.
    starts = np.maximum(
        ends - np.where(periods > 0, np.minimum(periods, length), length), 0
    )
    return _compute_coverage_depth(starts, ends, len(ends))[
        : max(len(ends) - length + 1, 1)
    ].min()


def _parts_around(
    query: np.ndarray,
    periods: np.ndarray,
    wanted: np.ndarray,
    source: np.ndarray,
    config: PassageSearchConfig,
) -> dict[int, tuple]:
    """Map unresolved positions to an enclosing similar range, aligned at any occurrence in ``source``."""
    order = arrays.stable_argsort(source)
    sorted_source = source[order]
    lows, highs = find_equal_ranges(sorted_source, query)
    is_shared = lows < highs
    is_unresolved = is_shared & (np.bincount(wanted, minlength=len(query)) > 0)
    text_indices = np.zeros(len(query), np.int64)
    is_unresolved &= _candidate_passage_mask(
        is_shared, is_unresolved, periods, text_indices, config
    )
    if not is_unresolved.any():
        return {}
    keys = (sorted_source.searchsorted(sorted_source) << 32) + order
    shared_positions = np.flatnonzero(is_shared)
    # A shingle's matches are monotonic, so those of its first and last occurrence bound the rest.
    is_first_or_last = (
        (periods == 0) | (periods_of(query[::-1])[::-1] == 0)
        if periods.any()
        else is_shared
    )
    boundary_positions = np.flatnonzero(is_first_or_last & is_shared)
    ranges_by_digest = {}
    comparator = RangeComparator(query, source, config.threshold)

    def find_nearest_matches(shift: int, positions: np.ndarray) -> Matches:
        """Find the nearest source occurrences, up to ``min_shingles`` beyond the shifted ``query``."""
        search_bounds = [
            [max(shift - config.min_shingles, 0)],
            [shift + len(query) + config.min_shingles],
        ]
        first, end = keys.searchsorted((lows[positions] << 32) + search_bounds)
        positions, first, last = (
            values[first < end] for values in (positions, first, end - 1)
        )
        expected = positions + shift
        next_indices = np.minimum(
            keys.searchsorted((lows[positions] << 32) + np.maximum(expected, 0)), last
        )
        left = order[np.maximum(next_indices - 1, first)]
        right = order[next_indices]
        return positions, np.where(expected - left <= right - expected, left, right)

    @cache
    def find_ranges_at_shift(shift: int) -> list[tuple]:
        if 2 * len(boundary_positions) < len(shared_positions):
            query_positions, source_positions = find_nearest_matches(
                shift, boundary_positions
            )
            if query_positions[-1] + 1 - query_positions[0] < config.min_shingles:
                return []
            if similar_range := comparator.similar(
                query_positions[0],
                query_positions[-1] + 1,
                source_positions.min(),
                source_positions.max() + 1,
            ):
                return [similar_range]
        # Cache by digest, since many shifts produce the same matches in repetitive text.
        matches = find_nearest_matches(shift, shared_positions)
        if (digest := xxh3_128_digest(np.concatenate(matches))) not in ranges_by_digest:
            ranges_by_digest[digest] = [
                *find_similar_ranges(
                    query, source, matches, config, is_unresolved, comparator
                )
            ]
        return ranges_by_digest[digest]

    ranges_by_position = {}
    occurrences = order.tolist()
    wanted = np.flatnonzero(is_unresolved)

    def find_enclosing_range(position: int, low: int, high: int) -> tuple | None:
        for occurrence in occurrences[low:high]:
            for similar_range in find_ranges_at_shift(occurrence - position):
                if similar_range[0].start <= position < similar_range[0].stop:
                    return similar_range
        return None

    for position, low, high in np.column_stack(
        [wanted, lows[wanted], highs[wanted]]
    ).tolist():
        if enclosing_range := find_enclosing_range(position, low, high):
            ranges_by_position[position] = enclosing_range
    return ranges_by_position
