"""Pack tokenised documents into training sequences using best-fit vector bin packing.

Each sequence has three capacity limits: token count, document count, and attention cost (the sum
of its squared piece lengths). Pieces are placed in descending order of length. Each is assigned to
the sequence that satisfies all limits and has the smallest weighted residual norm after placement
(Panigrahy et al., 2011). Pieces are hash-partitioned into bounded pools that are packed in
parallel. Each pool has the same length distribution as the corpus, so packing efficiency is close
to that of a single global pool.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, floor, octet_length, sort_array, struct

from homeworth.llm import arrays, corpus
from homeworth.llm.byte_bpe import broadcast_byte_bpe

MAX_TOKENS = 2048
POOL_PIECES = 8000

_BYTES_PER_TOKEN = 3


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the weight of each in the best-fit residual norm.

    ``attention`` is a fraction of the attention cost of a single full-length piece. A piece that
    exceeds this limit on its own is placed in a separate sequence. With the defaults, only the
    token limit can reject a piece.
    """

    tokens: int = MAX_TOKENS
    documents: int | None = None
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self) -> None:
        if min(self.limits()) < 1 or min(self.weights) < 0:
            raise ValueError(
                "Capacities must be positive, and weights must not be negative"
            )

    def limits(self) -> tuple[int, int, int]:
        max_documents = self.tokens if self.documents is None else self.documents
        return self.tokens, max_documents, int(self.attention * self.tokens**2)


def pack_documents(
    docs: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    tokenizer_path: str | None = None,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise, split and pack documents, returning one row per piece.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than a
    sequence are split; every piece is full length except possibly the first. The output columns are
    ``doc_id``, ``piece``, ``start`` (within the document), ``length``, ``ids_crc32``, ``token_ids``
    (if ``with_ids``), ``sequence_id`` and ``offset`` (within the sequence, with no gaps).

    Null or empty text produces a single piece containing only ``end_id``. Rows with null or
    duplicate ids are packed too. The result is independent of input row order and partitioning.
    """
    texts = docs.select(corpus.doc_id(), corpus.text())
    pieces_per_row = 1 + octet_length("text") / (_BYTES_PER_TOKEN * capacity.tokens)
    estimated_pieces = texts.agg(F.sum(floor(pieces_per_row))).first()[0] or 0
    pieces = split_into_pieces(texts, capacity.tokens, tokenizer_path, end_id, with_ids)
    return pack_pieces(pieces, capacity, estimated_pieces)


def split_into_pieces(
    docs: DataFrame,
    max_tokens: int = MAX_TOKENS,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise and split documents as in ``pack_documents``, without assigning sequences."""
    tokenizer = broadcast_byte_bpe(docs.sparkSession, tokenizer_path)

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.get()
        for batch in arrays.in_slices(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids, n_ids = (
                np.insert(ids, offsets[1:], end_id).astype("<i4"),
                np.diff(offsets) + 1,
            )
            n_pieces = -(-n_ids // max_tokens)
            rows = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
            ends = n_ids[rows] - (n_pieces[rows] - 1 - piece_indices) * max_tokens
            starts = np.maximum(ends - max_tokens, 0)
            bounds = arrays.lengths_to_offsets(ends - starts)
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids_crc32": [
                    zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)
                ],
            }
            if with_ids:
                columns["token_ids"] = arrays.to_list_array(ids, bounds)
            yield pa.record_batch(columns)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    texts = docs.select(corpus.doc_id(), corpus.text())
    return texts.mapInArrow(
        tokenise_and_split, schema + ", token_ids array<int>" * with_ids
    )


def pack_pieces(
    pieces: DataFrame, capacity: SequenceCapacity, n_pieces: int
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to the output of ``split_into_pieces``.

    ``n_pieces`` is an estimated row count, used to choose the number of pools.
    """
    n_pools = corpus.compute_num_partitions(n_pieces, POOL_PIECES)
    key_columns = ["doc_id", "piece", "ids_crc32"]

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool_id = pool["pool"][0].as_py()
        sort_keys = [
            ("length", "descending"),
            *[(name, "ascending") for name in key_columns],
        ]
        order = pc.sort_indices(pool, sort_keys).to_numpy()
        placements = np.empty((2, len(pool)), np.int64)
        placements[:, order] = pack_best_fit(pool["length"].to_numpy()[order], capacity)
        pool = pool.append_column("sequence_id", [placements[0] * n_pools + pool_id])
        return pool.append_column("offset", [placements[1]]).drop_columns("pool")

    schema = pieces.selectExpr(
        "*", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
    ).schema
    pooled = pieces.withColumn("pool", corpus.hash_partition_id(n_pools, *key_columns))
    return corpus.group_by_partition(pooled, "pool", n_pools).applyInArrow(
        pack_pool, schema
    )


def pack_best_fit(lengths: np.ndarray, capacity: SequenceCapacity) -> np.ndarray:
    """Pack pieces in the given order and return a (2, n) array of sequence indices and offsets."""
    limits = np.array(capacity.limits(), float)
    scales = np.array(capacity.weights) / limits**2
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    placements = np.empty((2, len(lengths)), np.int64)
    n_open = 0
    for piece_idx, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length**2], float)
        candidates = np.flatnonzero(residuals[0, :n_open] >= length)
        remaining = residuals[:, candidates] - demand[:, None]
        norms = np.where((remaining >= 0).all(axis=0), scales @ remaining**2, np.inf)
        if np.isfinite(norms).any():
            sequence_idx = candidates[norms.argmin()]
        else:
            sequence_idx, n_open = n_open, n_open + 1
        placements[:, piece_idx] = sequence_idx, limits[0] - residuals[0, sequence_idx]
        residuals[:, sequence_idx] -= demand
    return placements


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``token_ids``, ``doc_ids`` and ``offsets`` per sequence."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.token_ids) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
