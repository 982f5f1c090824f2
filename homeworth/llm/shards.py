"""Corpus-wide aggregation by hashed key, with the results returned to each document shard.

A corpus has about as many shingles or n-grams as words, so shuffling one Spark row per key takes
several times the corpus size. Instead, documents are hash-partitioned into shards of a few
megabytes. Each shard pre-aggregates by key and sends one compressed request row to each key range.
The range reduces the requests from all shards and returns one compressed response row to each. Even
a hot key is sent only once per shard, and no task holds more than one shard or one range.

With very many ranges, each request would contain only a key or two. Requests are then routed
through relay nodes, each of which merges the requests of a subset of shards for a wider key range
and forwards them. This keeps rows large and the total work proportional to the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeworth.llm import corpus
from homeworth.llm.arrays import lengths_to_offsets, run_start_mask

SHARD_BYTES = 3 * 2**20
KEYS_PER_RANGE = 750_000
MAX_FAN_OUT = 8192

_ROW_OVERHEAD_BYTES = 64
_MESSAGE_DDL = "asker int, asked int, packed array<binary>"
_MESSAGE_SCHEMA = pa.schema(
    {"asker": "int32", "asked": "int32", "packed": pa.list_(pa.binary())}
)

# A 2D int64 array with one row per metric and one column per key.
type Facts = np.ndarray
# Reducer that takes metrics sorted by key and each key's start index, and returns one column per key.
type Combine = Callable[[Facts, np.ndarray], Facts]


def add_up(facts: Facts, firsts: np.ndarray) -> Facts:
    """Sum the metrics for each key."""
    return np.add.reduceat(facts, firsts, axis=1)


@dataclass(frozen=True)
class ShardedCorpus:
    """Rows with ``text`` and ``shard`` columns, plus the responses from earlier aggregation rounds."""

    rows: DataFrame
    n_shards: int
    n_bytes: int
    answers: DataFrame | None = None
    answer_heights: tuple[int, ...] = ()

    @classmethod
    def deal(cls, rows: DataFrame, *keys: str | Column) -> ShardedCorpus:
        """Assign rows to shards by a hash of ``keys``."""
        corpus.prepare_workers(rows.sparkSession)
        n_bytes = (
            rows.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
        )
        n_shards = corpus.compute_num_partitions(
            n_bytes, SHARD_BYTES, _min_partitions(rows)
        )
        return cls(
            rows.withColumn("shard", corpus.hash_partition_id(n_shards, *keys)),
            n_shards,
            n_bytes,
        )

    def ask(
        self,
        map_fn: Callable[..., tuple[np.ndarray, Facts]],
        combine_fn: Combine,
        n_facts: int,
        keys_per_byte: float,
        spare_bits: int = 64,
    ) -> ShardedCorpus:
        """Add one round of corpus-wide aggregation.

        ``map_fn(shard, *prior_results)`` returns sorted uint64 hash keys and ``n_facts`` rows of
        metrics for them. Metrics are reduced across all shards with ``combine_fn``, which must be
        associative. ``keys_per_byte`` is an estimate used to size the key ranges. Keys are truncated
        for the shuffle, so about one in ``2 ** spare_bits`` collides with another.
        """
        n_keys = max(self.n_bytes * keys_per_byte, 1)
        stage = _RoutingStage.first(
            corpus.compute_num_partitions(
                n_keys, KEYS_PER_RANGE, _min_partitions(self.rows)
            )
        )
        truncated_bits = np.uint64(
            min(max(64 - spare_bits - math.ceil(math.log2(n_keys)), 0), 32)
        )

        def build_requests(shard: pa.Table, *prior_results: Facts) -> dict:
            keys, facts = map_fn(shard, *prior_results)
            return stage.questions(
                shard["shard"][0].as_py(),
                keys >> truncated_bits << truncated_bits,
                facts,
            )

        responses = stage.answers(self.apply(build_requests, _MESSAGE_DDL), combine_fn)
        responses = responses.withColumn("question", lit(len(self.answer_heights)))
        if self.answers is not None:
            responses = self.answers.union(responses)
        return replace(
            self, answers=responses, answer_heights=(*self.answer_heights, n_facts)
        )

    def apply(self, shard_fn: Callable[..., dict], schema: str) -> DataFrame:
        """Run ``shard_fn(shard, *results)``, which returns a dict of columns, on every shard.

        Each round's result has one column per key that the shard emitted, in the same order.
        """
        metric_counts = self.answer_heights
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_shard(shard: pa.Table) -> pa.Table:
            return pa.table(shard_fn(shard), schema=arrow_schema)

        def process_shard_with_responses(
            shard: pa.Table, responses: pa.Table
        ) -> pa.Table:
            responses = responses.sort_by("asked")
            results = []
            for round_index, n_metrics in enumerate(metric_counts):
                packed = responses.filter(pc.field("question") == round_index)["packed"]
                results.append(
                    _decompress_payloads(packed)[0]
                    if packed
                    else np.empty((n_metrics, 0), np.int64)
                )
            return pa.table(shard_fn(shard, *results), schema=arrow_schema)

        shards = corpus.group_by_partition(self.rows, "shard", self.n_shards)
        if self.answers is None:
            return shards.applyInArrow(process_shard, schema)
        responses = corpus.group_by_partition(self.answers, "asker", self.n_shards)
        return shards.cogroup(responses).applyInArrow(
            process_shard_with_responses, schema
        )


class _RoutingStage(NamedTuple):
    """One routing hop: each of ``n_ranges`` key ranges splits its senders across ``n_relays`` nodes."""

    fan_out: int
    n_ranges: int
    n_relays: int

    @classmethod
    def first(cls, n_nodes: int) -> _RoutingStage:
        n_hops = math.ceil(math.log(n_nodes, MAX_FAN_OUT))
        fan_out = math.ceil(n_nodes ** (1 / n_hops))
        return cls(fan_out, fan_out, fan_out ** (n_hops - 1))

    def questions(self, asker: int, keys: np.ndarray, facts: Facts) -> dict:
        range_ids = ((keys >> 32) * self.n_ranges >> 32).astype(np.int64)
        range_starts = np.flatnonzero(run_start_mask(range_ids))
        return {
            "asker": np.full(len(range_starts), asker),
            "asked": range_ids[range_starts] * self.n_relays + asker % self.n_relays,
            "packed": _compress_payloads(
                np.vstack([keys.view(np.int64), facts]), [*range_starts, len(keys)]
            ),
        }

    def answers(self, requests_df: DataFrame, combine_fn: Combine) -> DataFrame:
        n_nodes = self.n_ranges * self.n_relays
        next_stage = _RoutingStage(
            self.fan_out, self.n_ranges * self.fan_out, self.n_relays // self.fan_out
        )

        def build_responses(requests: pa.Table) -> pa.Table:
            merged = _MergedRequests.of(requests, combine_fn)
            return merged.replies(merged.facts)

        def forward_requests(requests: pa.Table) -> pa.Table:
            merged = _MergedRequests.of(requests, combine_fn)
            node_id = requests["asked"][0].as_py()
            return pa.table(
                next_stage.questions(node_id, merged.keys, merged.facts),
                _MESSAGE_SCHEMA,
            )

        def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            facts, _ = _decompress_payloads(responses.sort_by("asked")["packed"])
            return _MergedRequests.of(requests, combine_fn).replies(facts)

        requests_by_node = corpus.group_by_partition(requests_df, "asked", n_nodes)
        if self.n_relays == 1:
            return requests_by_node.applyInArrow(build_responses, _MESSAGE_DDL)
        responses_df = next_stage.answers(
            requests_by_node.applyInArrow(forward_requests, _MESSAGE_DDL), combine_fn
        )
        cogrouped = requests_by_node.cogroup(
            corpus.group_by_partition(responses_df, "asker", n_nodes)
        )
        return cogrouped.applyInArrow(relay_responses, _MESSAGE_DDL)


class _MergedRequests(NamedTuple):
    """The requests received by one node, aggregated by key."""

    received: pa.Table
    offsets: np.ndarray
    key_numbers: np.ndarray
    keys: np.ndarray
    facts: Facts

    @classmethod
    def of(cls, requests: pa.Table, combine_fn: Combine) -> _MergedRequests:
        payload, offsets = _decompress_payloads(requests["packed"])
        keys = payload[0].view(np.uint64)
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys := keys[order])
        key_indices = np.empty_like(order)
        key_indices[order] = np.cumsum(is_run_start) - 1
        facts = combine_fn(
            payload[1:].take(order, axis=1), np.flatnonzero(is_run_start)
        )
        return cls(requests, offsets, key_indices, keys[is_run_start], facts)

    def replies(self, facts: Facts) -> pa.Table:
        packed = _compress_payloads(facts.take(self.key_numbers, axis=1), self.offsets)
        return pa.table(
            [self.received["asker"], self.received["asked"], packed], _MESSAGE_SCHEMA
        )


def _min_partitions(rows: DataFrame) -> int:
    return 3 * rows.sparkSession.sparkContext.defaultParallelism


def _compress_payloads(
    facts: Facts, offsets: list[int] | np.ndarray
) -> list[list[bytes]]:
    """Compress each row of each column range, byte-shuffled to group bytes of equal significance."""
    compress = zstandard.ZstdCompressor(level=1).compress
    value_bytes = (
        np.ascontiguousarray(facts, np.int64).view(np.uint8).reshape(*facts.shape, 8)
    )
    return [
        [compress(row[start:end].T.tobytes()) for row in value_bytes]
        for start, end in pairwise(offsets)
    ]


def _decompress_payloads(packed: pa.ChunkedArray) -> tuple[Facts, np.ndarray]:
    """Decompress the output of ``_compress_payloads`` into the values and their offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = packed.to_pylist()
    offsets = lengths_to_offsets(
        [zstandard.frame_content_size(frames[0]) // 8 for frames in payloads]
    )
    value_bytes = np.empty((len(payloads[0]), offsets[-1], 8), np.uint8)
    for frames, (start, end) in zip(payloads, pairwise(offsets)):
        for row, frame in zip(value_bytes, frames):
            row[start:end] = np.frombuffer(decompress(frame), np.uint8).reshape(8, -1).T
    return value_bytes.view(np.int64)[:, :, 0], offsets
