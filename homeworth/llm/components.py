"""Connected components of an edge list, computed by iteratively contracting graph partitions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from homeworth.llm import corpus
from homeworth.operators.lookup import salted_lookup_join

LINKS_PER_PART = 250_000


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components joined by each edge, labelling each by its smallest vertex index."""
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex as ``doc_id``, with the smallest id in its component as ``component_id``.

    ``edges`` must have two columns of non-null ids. Each round splits the edges into partitions of
    bounded size and contracts each partition's components to their smallest ids. Components that
    share a vertex are joined by an edge in the next round's smaller graph.
    """
    corpus.prepare_workers(edges.sparkSession)
    edges = corpus.materialise(edges.toDF("left", "right"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    return _resolve_components(
        edges,
        corpus.compute_num_partitions(edges.count(), LINKS_PER_PART, parallelism),
        0,
    )


def _resolve_components(
    edges: DataFrame, n_partitions: int, round_index: int
) -> DataFrame:
    grouped_edges = edges.withColumn(
        "part", _edge_partition_id(n_partitions, round_index)
    ).groupBy("part")
    local_roots = corpus.materialise(
        grouped_edges.applyInArrow(_contract_partition, "doc_id bigint, root bigint")
    )
    if n_partitions == 1:
        return local_roots.toDF("doc_id", "component_id")

    min_roots = local_roots.groupBy("doc_id").agg(F.min("root").alias("first_root"))
    root_conflicts = salted_lookup_join(local_roots, min_roots, ["doc_id"]).where(
        "root != first_root"
    )
    contracted_edges = corpus.materialise(
        root_conflicts.selectExpr("root left", "first_root right").distinct()
    )
    n_partitions = corpus.compute_num_partitions(
        contracted_edges.count(), LINKS_PER_PART
    )
    components = _resolve_components(
        contracted_edges, n_partitions, round_index + 1
    ).toDF("first_root", "component_id")
    return salted_lookup_join(
        min_roots, components, ["first_root"], "doc_id"
    ).selectExpr("doc_id", "coalesce(component_id, first_root) AS component_id")


def _edge_partition_id(n_partitions: int, round_index: int) -> Column:
    """Assign each edge to a partition, alternating the strategy between rounds.

    Even rounds hash both endpoints, which spreads out and contracts the edges of high-degree
    vertices. Odd rounds hash one endpoint, which co-locates adjacent edges and shortens paths.
    """
    left = col("left")
    right = col("right")
    salt = lit(round_index)
    if round_index % 2 == 0:
        return corpus.hash_partition_id(n_partitions, left, right, salt)
    partition_key = when(F.hash(left, salt) < F.hash(right, salt), left).otherwise(
        right
    )
    return corpus.hash_partition_id(n_partitions, partition_key, salt)


def _contract_partition(part: pa.Table) -> pa.Table:
    endpoints = np.stack([part["left"].to_numpy(), part["right"].to_numpy()])
    ids, vertex_indices = np.unique(endpoints, return_inverse=True)
    labels = merge_component_labels(
        np.arange(len(ids)), *vertex_indices.reshape(endpoints.shape)
    )
    return pa.table({"doc_id": ids, "root": ids[labels]})
