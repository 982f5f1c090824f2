"""Distributed k-nearest-neighbour search within each class, by Euclidean distance.

Each class is partitioned into regions by a k-d tree split at the medians of a sample. A query row
first searches its own region, which gives an upper bound on the distance to its k-th neighbour. It
then searches only the other regions whose bounding box is within that bound. The result is exact,
and no row pairs are shuffled.

The number of rows per task is bounded. Because the sample size is capped, a region can exceed that
limit. The executors then split it, using a sample of that region, into shards with their own
bounding boxes; only identical points are assigned to shards at random. Skew from a shard that gets
too many queries is handled by salting: the shard is replicated for each salt value (``lane``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, row_number, sqrt

from homeworth.functions import sql
from homeworth.functions.draws import seeded_randint, uniform, seeded_uniform_array
from homeworth.operators.kd_tree import KdTree, Points, find_nearest_points
from homeworth.operators.matrix import (
    DenseView,
    FeatureMatrix,
    matrix_to_list_array,
    list_array_to_matrix,
)
from homeworth.runtime import checkpoint, run_concurrently, ship_package

N_NEIGHBOURS = 5
APPROXIMATE_SLACK = 0.5

MIN_REGIONS = 5
MIN_REGION_ROWS = 8_000
MAX_TASK_ROWS = 100_000
MAX_TASK_VALUES = 8_000_000
MAX_SAMPLE_VALUES = 64_000_000
MAX_SAMPLE_ROWS = 2_000_000
SAMPLES_PER_REGION = 32

_POINT_COLUMNS = ("row_id", "label", "features")
_BOUNDING_BOX_SCHEMA = "region int, shard bigint, low array<double>, high array<double>"
_NEIGHBOURS_SCHEMA = "neighbour_id array<bigint>, squared_distance array<double>"


@dataclass(frozen=True)
class NeighbourIndex:
    """A spatial index that assigns each row of a feature matrix to a ``region`` and ``shard``.

    ``trees`` holds one k-d tree per label, whose leaves are the regions. ``n_shards`` holds the
    shard count of each region. The number of regions is bounded by the sample size.
    """

    points: DataFrame
    n_points: int
    view: DenseView
    trees: dict[int, KdTree]
    n_shards: list[int]

    @classmethod
    def build(
        cls, matrix: FeatureMatrix, class_sizes: dict[int, int]
    ) -> NeighbourIndex:
        """Index the rows of the classes in ``class_sizes``, a mapping of label to row count."""
        spark = matrix.rows.sparkSession
        ship_package(spark)
        rows = matrix.rows.where(col("label").isin(*class_sizes)).selectExpr(
            *_POINT_COLUMNS
        )
        view = DenseView(matrix.background, range(matrix.width))
        n_points = sum(class_sizes.values())
        rows_per_region = min(
            max(MIN_REGION_ROWS, n_points // MIN_REGIONS), _rows_per_task(view)
        )
        trees, n_shards = _plan_regions(rows, view, class_sizes, rows_per_region)
        broadcast_trees = spark.sparkContext.broadcast(trees)

        @arrow_udf("int")
        def assign_region(labels: pa.Array, features: pa.Array) -> pa.Array:
            regions = np.empty(len(labels), dtype=np.int32)
            for label, indices in _iter_class_batches(labels, view):
                regions[indices] = broadcast_trees.value[label].homes(
                    view(features.take(indices))
                )
            return pa.array(regions)

        assigned_df = rows.withColumn("region", assign_region("label", "features"))
        shard = seeded_randint(
            expr(f"{sql.bigint_array_literal(n_shards)}[region]"), "shards", "row_id"
        )
        points = checkpoint(assigned_df.withColumn("shard", shard))
        if max(n_shards, default=1) > 1:
            points = checkpoint(
                _repartition_large_regions(points, view, n_shards, rows_per_region)
            )
            max_shard_ids = dict(points.groupBy("region").max("shard").collect())
            n_shards = [
                max_shard_ids.get(region, 0) + 1 for region in range(len(n_shards))
            ]
        return cls(points, n_points, view, trees, n_shards)

    def nearest(
        self,
        row_ids: DataFrame | None = None,
        k: int = N_NEIGHBOURS,
        slack: float = 0.0,
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours of every row, or only of those in ``row_ids``.

        Returns ``row_id, neighbour_rank, label, neighbour_id, neighbour_distance``. A row is never
        its own neighbour. A positive ``slack`` makes the search approximate by pruning areas that
        could only marginally improve a result. Reported distances are still the true distances,
        and are at most ``1 + slack`` times those of the exact neighbours.
        """
        queries = (
            self.points
            if row_ids is None
            else self.points.join(row_ids, "row_id", "semi")
        )
        pruning_factor = 1 / (1 + slack) ** 2
        unbounded_queries = queries.withColumn("reach", lit(math.inf))
        results = self._search(
            unbounded_queries, self.points, ["region", "shard"], k, pruning_factor
        )
        if sum(self.n_shards) > len(self.trees):
            local_results, trees = run_concurrently(
                results.sparkSession,
                lambda: checkpoint(results),
                self._trees_with_boxes,
            )
            probes, targets = self._spread_visits(
                self._plan_visits(local_results, trees, pruning_factor)
            )
            remote_results = self._search(
                probes, targets, ["region", "shard", "lane"], k, pruning_factor
            )
            results = local_results.union(remote_results)
        candidates = results.selectExpr(
            "row_id",
            "label",
            "inline_outer(arrays_zip(neighbour_id, squared_distance))",
        ).where(sql.is_finite("squared_distance"))
        distance_window = Window.partitionBy("row_id").orderBy(
            "squared_distance", "neighbour_id"
        )
        return candidates.select(
            "row_id",
            row_number().over(distance_window).alias("neighbour_rank"),
            "label",
            "neighbour_id",
            sqrt("squared_distance").alias("neighbour_distance"),
        ).where(f"neighbour_rank <= {k}")

    def _search(
        self,
        queries: DataFrame,
        points: DataFrame,
        keys: list[str],
        k: int,
        pruning_factor: float,
    ) -> DataFrame:
        """Add each query's ``k`` nearest candidates among the points with the same ``keys``."""
        view, point_cols = self.view, self.points.columns

        def search_group(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
            query_table, point_table = query_table.sort_by(
                "row_id"
            ), point_table.sort_by("row_id")
            point_sets = [
                Points(t["row_id"].to_numpy(), view(t["features"]))
                for t in (query_table, point_table)
            ]
            ids, distances = find_nearest_points(
                *point_sets, query_table["reach"].to_numpy(), k, pruning_factor
            )
            result = query_table.select(point_cols).append_column(
                "neighbour_id", matrix_to_list_array(ids)
            )
            return result.append_column(
                "squared_distance", matrix_to_list_array(distances)
            )

        parallelism = self.points.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            1,
            min(sum(self.n_shards), parallelism),
            self.n_points // _rows_per_task(view),
        )

        def group_by_task(df: DataFrame) -> GroupedData:
            # Both sides share a lineage; re-alias the columns to avoid self-join ambiguity.
            aliased_cols = [f"{name} AS {name}" for name in df.columns]
            task_offset = (
                f"{sql.bigint_array_literal(np.cumsum([0, *self.n_shards]))}[region]"
            )
            df = df.selectExpr(
                *aliased_cols, f"int({' + '.join([task_offset, *keys[1:]])}) AS task"
            )
            return df.repartitionById(n_tasks, "task").groupBy("task", *keys)

        schema = f"{self.points.schema.toDDL()}, {_NEIGHBOURS_SCHEMA}"
        return (
            group_by_task(queries)
            .cogroup(group_by_task(points))
            .applyInArrow(search_group, schema)
        )

    def _trees_with_boxes(self) -> Broadcast:
        """Broadcast the trees with bounding boxes guaranteed to contain all rows of each region."""
        bounds = (
            self.points.selectExpr("region", "explode(features)")
            .groupBy("region", "key")
            .agg(F.min("value"), F.max("value"), count("*"))
        )
        region_sizes = self.points.groupBy("region").count()
        spark = self.points.sparkSession
        bounds, region_sizes = run_concurrently(
            spark, bounds.toArrow, region_sizes.toArrow
        )
        region, position, mins, maxs, n_entries = (
            column.to_numpy() for column in bounds
        )
        n_rows = np.bincount(region_sizes["region"], region_sizes["count"])

        low = np.tile(self.view.background, (len(self.n_shards), 1))
        high = low.copy()
        implicit_values = np.where(
            n_entries < n_rows[region], low[region, position], mins
        )
        low[region, position] = np.minimum(mins, implicit_values)
        high[region, position] = np.maximum(maxs, implicit_values)
        for tree in self.trees.values():
            tree.enclose(low, high)
        return spark.sparkContext.broadcast(self.trees)

    def _plan_visits(
        self, local_results: DataFrame, trees: Broadcast, pruning_factor: float
    ) -> DataFrame:
        """Emit a probe (a copy of the query) per region (``host``) that may hold a nearer row."""
        view = self.view
        is_sharded = np.array(self.n_shards) > 1

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for label, indices in _iter_class_batches(batch["label"], view):
                    queries = batch.take(indices)
                    own_regions = queries["region"].to_numpy()
                    sq_radii = queries["reach"].to_numpy()
                    for target, matches in trees.value[label].within(
                        view(queries["features"]), sq_radii
                    ):
                        probes = queries.take(
                            matches[
                                (own_regions[matches] != target) | is_sharded[target]
                            ]
                        )
                        target_regions = np.full(len(probes), target, dtype=np.int32)
                        yield probes.append_column("host", pa.array(target_regions))

        sq_radius_expr = (
            f"array_max(squared_distance) * {sql.double(pruning_factor)} AS reach"
        )
        bounded_queries = local_results.selectExpr(*self.points.columns, sq_radius_expr)
        return checkpoint(
            bounded_queries.mapInArrow(
                generate_probes, f"{bounded_queries.schema.toDDL()}, host int"
            )
        )

    def _spread_visits(self, probes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the probes and their target points, both keyed by region, shard and salt."""
        is_sharded = expr(f"{sql.bigint_array_literal(self.n_shards)}[host] > 1")
        routed = probes.where(~is_sharded).withColumn(
            "host_shard", lit(0).cast("bigint")
        )
        if max(self.n_shards) > 1:
            routed = checkpoint(
                routed.union(self._choose_shards(probes.where(is_sharded)))
            )
        routed = routed.selectExpr(
            *_POINT_COLUMNS, "host AS region", "host_shard AS shard", "reach"
        )
        return self._in_lanes(routed, self.points, ["region", "shard"])

    def _choose_shards(self, probes: DataFrame) -> DataFrame:
        """Replicate each probe for every target shard (``host_shard``) within its search radius.

        The query's own shard is excluded because it has already been searched.
        """
        view, columns = self.view, probes.columns

        def compute_bounding_box(shard: pa.Table) -> pa.Table:
            values = view(shard["features"])
            box = shard.select(["region", "shard"]).slice(0, 1)
            box = box.append_column(
                "low", matrix_to_list_array(values.min(axis=0, keepdims=True))
            )
            return box.append_column(
                "high", matrix_to_list_array(values.max(axis=0, keepdims=True))
            )

        def match_shards(probe_table: pa.Table, boxes: pa.Table) -> pa.Table:
            values = view(probe_table["features"])
            sq_radii = probe_table["reach"].to_numpy()
            bounds = (
                list_array_to_matrix(boxes[name].combine_chunks())
                for name in ("low", "high")
            )
            sq_distances = (
                ((values - values.clip(*box)) ** 2).sum(axis=1) for box in zip(*bounds)
            )
            matches = [
                np.flatnonzero(sq_distance < sq_radii) for sq_distance in sq_distances
            ]
            shards = np.repeat(boxes["shard"].to_numpy(), list(map(len, matches)))
            matched = probe_table.select(columns).take(np.concatenate(matches))
            return matched.append_column("host_shard", pa.array(shards))

        sharded_points = self.points.where(
            f"{sql.bigint_array_literal(self.n_shards)}[region] > 1"
        )
        boxes = sharded_points.groupBy("region", "shard").applyInArrow(
            compute_bounding_box, _BOUNDING_BOX_SCHEMA
        )
        boxes = boxes.withColumnRenamed("region", "host")
        salted_probes, boxes = self._in_lanes(
            probes, boxes, ["host"], copies=self.n_shards
        )
        cogrouped = salted_probes.groupBy("host", "lane").cogroup(
            boxes.groupBy("host", "lane")
        )
        routed = cogrouped.applyInArrow(
            match_shards, f"{probes.schema.toDDL()}, host_shard bigint"
        )
        return routed.where("host != region OR host_shard != shard")

    def _in_lanes(
        self,
        probes: DataFrame,
        targets: DataFrame,
        keys: list[str],
        copies: list[int] | int = 1,
    ) -> tuple[DataFrame, DataFrame]:
        """Salt the probes to bound each ``keys`` group, and replicate the targets for every salt.

        The salt is stored in ``lane``. Groups are sized to allow for ``copies``, the number of
        output rows a task may produce per probe, given by region.
        """
        region_col = keys[0]
        max_rows = _rows_per_task(self.view)
        max_counts = dict(
            probes.groupBy(*keys).count().groupBy(region_col).max("count").collect()
        )
        n_rows = np.multiply(
            [max_counts.get(region, 0) for region in range(len(self.n_shards))], copies
        )
        n_salts_expr = (
            f"{sql.bigint_array_literal(np.ceil(n_rows / max_rows))}[{region_col}]"
        )
        probes = probes.withColumn(
            "lane", seeded_randint(expr(n_salts_expr), "lanes", "row_id")
        )
        targets = targets.where(f"{n_salts_expr} > 0")
        return probes, targets.selectExpr(
            "*", f"explode(sequence(0L, {n_salts_expr} - 1)) AS lane"
        )


def _rows_per_task(view: DenseView) -> int:
    return max(1, min(MAX_TASK_ROWS, MAX_TASK_VALUES // len(view.positions)))


def _plan_regions(
    rows: DataFrame, view: DenseView, class_sizes: dict[int, int], rows_per_region: int
) -> tuple[dict[int, KdTree], list[int]]:
    """Choose region boundaries from a bounded sample; they affect speed, never the distances."""
    n_rows = max(1, sum(class_sizes.values()))
    n_features = len(view.positions)
    max_sample_size = min(MAX_SAMPLE_ROWS, MAX_SAMPLE_VALUES / n_features)
    sample_rate = min(
        SAMPLES_PER_REGION / rows_per_region, max_sample_size / n_rows, 1.0
    )
    labels = np.empty(0)
    points = np.empty((0, n_features))
    if large_classes := [
        label for label, size in class_sizes.items() if size > rows_per_region
    ]:
        sample = rows.where(
            col("label").isin(large_classes)
            & (uniform("regions", "row_id") < sample_rate)
        )
        sample = sample.toArrow().sort_by("row_id")
        labels = sample["label"].to_numpy()
        points = view(sample["features"])
    trees, n_shards = {}, []
    for label in class_sizes:
        class_points = points[labels == label]
        trees[label], leaves = KdTree.build(
            class_points, SAMPLES_PER_REGION, first_leaf_no=len(n_shards)
        )
        n_shards += [
            max(1, round(len(leaf) / sample_rate / rows_per_region)) for leaf in leaves
        ]
    return trees, n_shards


def _repartition_large_regions(
    points: DataFrame, view: DenseView, n_shards: list[int], rows_per_region: int
) -> DataFrame:
    """Replace each large region's random shards with the leaves of a k-d tree over its sample."""

    def assign_shards(point_table: pa.Table, sample: pa.Table) -> pa.Table:
        tree, leaves = KdTree.build(
            view(sample.sort_by("id")["values"]), SAMPLES_PER_REGION
        )
        shard_counts = np.array(
            [max(1, round(len(leaf) / SAMPLES_PER_REGION)) for leaf in leaves]
        )
        leaf_ids = tree.homes(view(point_table["features"]))
        offsets = (
            seeded_uniform_array(point_table["row_id"].to_numpy())
            * shard_counts[leaf_ids]
        ).astype(int)
        shards = (shard_counts.cumsum() - shard_counts)[leaf_ids] + offsets
        return point_table.drop_columns("shard").append_column(
            "shard", pa.array(shards)
        )

    n_shards_expr = f"{sql.bigint_array_literal(n_shards)}[region]"
    sharded_points = points.where(f"{n_shards_expr} > 1")
    samples = sharded_points.where(
        uniform("shard borders", "row_id") < SAMPLES_PER_REGION / rows_per_region
    )
    replicate_expr = f"explode(sequence(0L, {n_shards_expr} - 1)) AS part"
    samples = samples.selectExpr(
        "row_id id", "features AS values", "region home", replicate_expr
    )
    cogrouped = sharded_points.groupBy("region", "shard").cogroup(
        samples.groupBy("home", "part")
    )
    return points.where(f"{n_shards_expr} = 1").union(
        cogrouped.applyInArrow(assign_shards, points.schema)
    )


def _iter_class_batches(
    labels: pa.Array, view: DenseView
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each label with its row indices, in batches small enough to densify."""
    labels = labels.to_numpy()
    for label in np.unique(labels):
        indices = np.flatnonzero(labels == label)
        for start in range(0, len(indices), view.rows_at_once):
            yield label, indices[start : start + view.rows_at_once]
