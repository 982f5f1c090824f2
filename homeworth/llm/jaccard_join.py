"""Exact Jaccard similarity self-join on documents' word shingle sets, using signature trees.

Signature trees compare sets within blocks of bounded size. The following steps ensure that every
similar pair ends up in a common block:

1. Prefix filtering: count shingle frequencies across the corpus. Two similar sets must share a
   shingle in their *prefix*, roughly the rarest fifth of their shingles. Most documents have only
   unique shingles in their prefix and are pruned here.
2. Deduplicate identical sets, keeping one representative of each.
3. Map each prefix shingle to a *leader*, the first document that contains it, and assign each
   document to the bucket of each of its leaders. Split the buckets into blocks and self-join each
   block's tree by dual-tree traversal.
4. For buckets with multiple blocks, also join pairs of blocks. When only groups are needed,
   documents that step 3 connected into the bucket's largest component are not compared with each
   other again, so the cost of a large near-duplicate cluster is linear rather than quadratic.

Tokenization and shingling are defined in ``words``. A text shorter than one shingle counts as a
single shingle. Rows with a null id, a null text or no words match nothing. Rows that share an id
are treated as one document, which gets the matches of all their texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from homeworth.llm import arrays, corpus
from homeworth.llm.components import connected_components
from homeworth.llm.shards import Facts, ShardedCorpus, add_up
from homeworth.llm.signature_tree import SignatureTree
from homeworth.llm.words import SHINGLE_WORDS, hash_shingles, hash_words
from homeworth.operators.lookup import salted_lookup_join

SIMILARITY_THRESHOLD = 0.8
BLOCK_SHINGLES = 600_000

# Fixed per-set cost, added to its shingle count when sizing blocks.
_SET_OVERHEAD = 100
# Counts are only used to sort shingles and prune unique ones, so occasional overcounts are harmless.
_SPARE_KEY_BITS = 12
_SHINGLE_SETS_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, shared binary, "
    "prefix array<bigint>, n_leading int"
)


def find_similar_groups(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, including its own.
    It is null when ``doc_id`` is null.
    """
    join = _JaccardJoin.prepare(docs, threshold, shingle_words)
    set_sizes = join.sets.select("doc_id", "n_shingles")
    grouped_df = salted_lookup_join(set_sizes, join.components(), ["doc_id"])
    return grouped_df.withColumn("component_id", coalesce("component_id", "doc_id"))


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return similar pairs as ``doc_id``, ``other_id`` (the larger id) and ``is_copy``.

    Documents with identical shingle sets are paired with their representative, the one with the
    smallest id, and flagged ``is_copy``. The remaining rows are all similar pairs of
    representatives, so their number grows quadratically with group size.
    """
    join = _JaccardJoin.prepare(docs, threshold, shingle_words)
    edges = join.tree_links(
        _assign_block_pairs(join.members, lit(False)), all_pairs=True
    ).distinct()
    return edges.withColumn("is_copy", lit(False)).union(
        join.copies.selectExpr("*", "true")
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep rows with the smallest id in their group or a null id, preserving all columns."""
    components = _JaccardJoin.prepare(docs, threshold, shingle_words).components()
    duplicates = corpus.materialise(components.where("doc_id != component_id"))
    nested_df = docs.select(struct("*").alias("doc"), corpus.doc_id())
    return (
        salted_lookup_join(nested_df, duplicates, ["doc_id"])
        .where("component_id IS NULL")
        .select("doc.*")
    )


@dataclass(frozen=True)
class _JaccardJoin:
    """Intermediate state of the join.

    ``sets`` holds all shingle sets, ``copies`` the edges between identical sets, and ``members``
    the documents in each leader's bucket.
    """

    threshold: Fraction
    sets: DataFrame
    copies: DataFrame
    members: DataFrame

    @classmethod
    def prepare(
        cls, docs: DataFrame, min_similarity: float, shingle_words: int
    ) -> _JaccardJoin:
        if not 0 < min_similarity <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle must have a word"
            )
        threshold = Fraction(min_similarity).limit_denominator()
        sets = corpus.materialise(_build_set_metadata(docs, threshold, shingle_words))
        candidates = sets.where("digest IS NOT NULL AND doc_id IS NOT NULL")
        representatives = candidates.groupBy("digest").agg(
            F.min("doc_id").alias("first_id")
        )
        weight = (length("shared") / 8 + _SET_OVERHEAD).alias("weight")
        prefix_df = candidates.select("doc_id", "digest", "prefix", "n_leading", weight)
        prefix_df = corpus.materialise(
            salted_lookup_join(prefix_df, representatives, ["digest"], "doc_id")
        )
        duplicate_edges = prefix_df.where("doc_id != first_id").selectExpr(
            "first_id", "doc_id AS copy_id"
        )
        members = _assign_candidate_buckets(prefix_df.where("doc_id = first_id"))
        return cls(threshold, sets, duplicate_edges, corpus.materialise(members))

    def components(self) -> DataFrame:
        block_counts = self.members.groupBy("leader").agg(
            _count_blocks().alias("n_blocks")
        )
        members = corpus.materialise(
            salted_lookup_join(self.members, block_counts, ["leader"], "doc_id")
        )
        # Replicate the leader to every block in its bucket, as it is the most likely to connect them.
        hashed_block = array(
            corpus.hash_partition_id(col("n_blocks"), "doc_id", "leader")
        )
        leader_blocks = when(
            expr("doc_id = leader"), expr("sequence(0L, n_blocks - 1)")
        )
        assignments = members.withColumn(
            "tile", explode(leader_blocks.otherwise(hashed_block))
        )
        initial_components = connected_components(
            self.copies.union(self.tree_links(assignments))
        )

        multi_block_members = members.where("n_blocks > 1")
        if multi_block_members.isEmpty():
            return initial_components
        initial_components = corpus.materialise(initial_components)
        labelled_df = salted_lookup_join(
            multi_block_members, initial_components, ["doc_id"]
        ).selectExpr(
            "leader", "doc_id", "weight", "coalesce(component_id, doc_id) AS label"
        )
        labelled_df = corpus.materialise(labelled_df)
        component_weights = labelled_df.groupBy("leader", "label").agg(
            F.sum("weight").alias("weight")
        )
        largest_components = component_weights.groupBy("leader").agg(
            expr("max((weight, label)).label AS core")
        )
        with_core_df = corpus.materialise(
            salted_lookup_join(labelled_df, largest_components, ["leader"], "doc_id")
        )
        if with_core_df.where("label != core").isEmpty():
            return initial_components
        cross_block_edges = self.tree_links(
            _assign_block_pairs(with_core_df, expr("label = core"))
        )
        return connected_components(initial_components.union(cross_block_edges))

    def tree_links(self, assignments: DataFrame, all_pairs: bool = False) -> DataFrame:
        """Self-join the shingle sets within each ``leader, tile`` group and return the edges."""
        sets = self.sets.where("digest IS NOT NULL").select(
            "doc_id", "n_shingles", "shared"
        )
        doc_tiles = assignments.groupBy("doc_id", "label").agg(
            expr("collect_list((leader, tile)) AS at")
        )
        # Deduplicate first, or duplicate rows would overfill a block that was sized for one copy.
        tiles = (
            sets.distinct()
            .join(doc_tiles, "doc_id")
            .selectExpr("*", "inline(at)")
            .drop("at")
        )
        threshold = self.threshold

        def join_tile(tile: pa.Table) -> pa.Table:
            return _join_tile(tile, threshold, all_pairs)

        return tiles.groupBy("leader", "tile").applyInArrow(
            join_tile, "doc_id long, other_id long"
        )


def _build_set_metadata(
    docs: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Compute each document's shingle set size, plus join metadata if it passes the prefix filter.

    ``shared`` packs the shingles that also occur in other documents, rarest first, and ``prefix``
    lists those in the document's prefix. In any similar pair, the smaller set has a common shingle
    among its first ``n_leading``.
    """
    build_sets = partial(_build_shingle_sets, shingle_words=shingle_words)
    numerator, denominator = threshold.as_integer_ratio()

    def count_shingles(shard: pa.Table) -> tuple[np.ndarray, Facts]:
        shingles, shingle_indices, _ = build_sets(shard["text"])
        return shingles, np.bincount(shingle_indices)[None]

    def compute_metadata(shard: pa.Table, counts: Facts) -> dict:
        shingles, shingle_indices, offsets = build_sets(shard["text"])
        set_sizes = np.diff(offsets)
        n_shared = np.diff(
            arrays.lengths_to_offsets(counts[0, shingle_indices] > 1)[offsets]
        )
        n_prefix = n_shared + (-set_sizes * numerator // denominator) + 1
        n_leading = (
            n_shared + (-set_sizes * 2 * numerator // (numerator + denominator)) + 1
        )
        digests, shared, prefixes = ([None] * len(set_sizes) for _ in range(3))
        for row in np.flatnonzero((set_sizes > 0) & (n_prefix > 0)):
            doc_shingles = shingle_indices[offsets[row] : offsets[row + 1]]
            rarest_first = doc_shingles[
                np.argsort(counts[0, doc_shingles], kind="stable")[-n_shared[row] :]
            ]
            digests[row] = xxh3_128_digest(shingles[doc_shingles])
            shared[row] = shingles[rarest_first].tobytes()
            prefixes[row] = shingles[rarest_first[: n_prefix[row]]].view(np.int64)
        return {
            "doc_id": shard["doc_id"],
            "n_shingles": set_sizes,
            "digest": digests,
            "shared": shared,
            "prefix": prefixes,
            "n_leading": n_leading,
        }

    shards = ShardedCorpus.deal(
        docs.select(corpus.doc_id(), corpus.text()), "doc_id", "text"
    )
    shards_with_counts = shards.ask(
        count_shingles,
        add_up,
        n_facts=1,
        keys_per_byte=1 / 6,
        spare_bits=_SPARE_KEY_BITS,
    )
    return shards_with_counts.apply(compute_metadata, _SHINGLE_SETS_SCHEMA)


def _build_shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct shingles, each text's sorted indices into them, and row offsets."""
    hashes, offsets = hash_shingles(*hash_words(texts), shingle_words)
    shingles, shingle_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(arrays.offsets_to_row_indices(offsets) << 32 | shingle_indices)
    pairs = pairs[arrays.run_start_mask(pairs)]
    return (
        shingles,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(offsets)) << 32),
    )


def _assign_candidate_buckets(sets: DataFrame) -> DataFrame:
    """Return ``leader, doc_id, weight, label`` rows such that every similar pair shares a leader."""
    postings = sets.selectExpr(
        "doc_id", "weight", "n_leading", "posexplode(prefix) (at, shingle)"
    )
    leaders = postings.groupBy("shingle").agg(
        expr("min(doc_id) FILTER (WHERE at < n_leading) AS leader"),
        expr("count(*) AS holders"),
    )
    leaders = leaders.where("holders > 1 AND leader IS NOT NULL").drop("holders")
    with_leader_df = salted_lookup_join(
        postings.drop("at", "n_leading"), leaders, ["shingle"], "doc_id"
    )
    members = with_leader_df.where("leader IS NOT NULL").groupBy("leader", "doc_id")
    return members.agg(F.max("weight").alias("weight")).withColumn(
        "label", col("doc_id")
    )


def _count_blocks(condition: str = "true") -> Column:
    return expr(f"ceil(sum(if({condition}, weight, 0)) / {BLOCK_SHINGLES})")


def _assign_block_pairs(members: DataFrame, is_connected: Column) -> DataFrame:
    """Assign each pair of bucket members to a common ``tile``, unless both are already connected."""
    members = members.withColumn("connected", is_connected)
    block_counts = members.groupBy("leader").agg(
        _count_blocks("NOT connected").alias("n_open"),
        _count_blocks("connected").alias("n_core"),
    )
    block_sql = "if(connected, n_open + pmod(xxhash64(doc_id), n_core), pmod(xxhash64(doc_id), n_open))"
    partners_sql = "sequence(0L, n_open + if(connected, 0, n_core) - 1)"
    return (
        salted_lookup_join(members, block_counts, ["leader"], "doc_id")
        .where("n_open > 0")
        .selectExpr("*", f"{block_sql} AS block", f"explode({partners_sql}) AS partner")
        .where("partner != block OR n_open + n_core = 1")
        .selectExpr(
            "*",
            "shiftleft(least(block, partner), 32) + greatest(block, partner) AS tile",
        )
    )


def _join_tile(tile: pa.Table, threshold: Fraction, all_pairs: bool) -> pa.Table:
    data, offsets = arrays.to_byte_buffer(tile["shared"])
    # Sets with the same minimum hash tend to be similar, so sorting by it keeps tree nodes compact.
    min_hashes = np.minimum.reduceat(data.view(np.uint64), offsets[:-1] // 8)
    _, group_ids, group_sizes = np.unique(
        tile["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    group_sort_key = np.where(group_sizes[group_ids] > 1, group_ids, -1)
    sort_order = np.lexsort([tile["n_shingles"].to_numpy(), min_hashes, group_sort_key])
    tile = tile.take(sort_order)

    data, offsets = arrays.to_byte_buffer(tile["shared"])
    tree = SignatureTree(
        data.view(np.uint64), offsets // 8, tile["n_shingles"].to_numpy()
    )
    labels = np.unique(group_ids[sort_order], return_index=True)[1][
        group_ids[sort_order]
    ]
    edges = tree.links(threshold, None if all_pairs else labels)
    id_pairs = np.sort(tile["doc_id"].to_numpy()[edges], axis=0)
    return pa.table(
        list(id_pairs[:, id_pairs[0] != id_pairs[1]]), names=["doc_id", "other_id"]
    )
