"""Sparse feature matrix shared by scaling, oversampling, feature selection and the classifiers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from homeworth.functions import sql
from homeworth.runtime import create_local_dataframe

MAX_DENSE_BATCH_VALUES = 4_000_000
MAX_CLASSES = 100
# More lookups than this would make a generated method too long for the JIT compiler.
MAX_COMPILED_LOOKUPS = 40


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame with a sparse ``features`` column that maps feature position to value.

    A feature absent from a row's map defaults to its ``background`` value: initially 0, and the
    scaled value of 0 after centring. Hundreds of one-hot indicators therefore need only a few
    entries per row, even when standardised. Some operators also require a unique ``row_id`` and
    a ``label`` holding a zero-based class index.
    """

    rows: DataFrame
    names: tuple[str, ...]
    background: tuple[float, ...]

    @property
    def width(self) -> int:
        return len(self.names)

    def with_rows(self, df: DataFrame) -> FeatureMatrix:
        return replace(self, rows=df)

    def where(self, condition: str) -> FeatureMatrix:
        return self.with_rows(self.rows.where(condition))

    def entries(self, *keep_cols: str) -> DataFrame:
        """Explode to one row per map entry: ``keep_cols``, ``feature_pos``, ``feature_value``."""
        # With a plain explode, Spark would evaluate each map twice more to filter out empty ones.
        explode_expr = "explode_outer(features) AS (feature_pos, feature_value)"
        return self.rows.selectExpr(*keep_cols, explode_expr).where(
            "feature_pos IS NOT NULL"
        )

    def as_columns(self, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` followed by one column per feature."""
        feature_exprs = [
            f"coalesce(features[{position}], {sql.double(default)})"
            for position, default in enumerate(self.background)
        ]
        return self.rows.selectExpr(*keep_cols, *feature_exprs).toDF(
            *keep_cols, *self.names
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Add a ``feature_name`` column to ``df``, directly after ``feature_pos``."""
        schema = "feature_pos int, feature_name string"
        names_df = broadcast(
            create_local_dataframe(df.sparkSession, enumerate(self.names), schema)
        )
        columns = df.columns
        columns.insert(columns.index("feature_pos") + 1, "feature_name")
        return df.join(names_df, "feature_pos").selectExpr(*columns)

    def keep_features(self, positions: Sequence[int]) -> FeatureMatrix:
        """Select the features at ``positions`` and reindex them from 0 in the order given."""
        new_positions = np.full(self.width, -1)
        new_positions[list(positions)] = range(len(positions))
        new_pos_expr = f"int({sql.bigint_array_literal(new_positions)}[place])"
        filtered_expr = f"map_filter(features, (place, value) -> {new_pos_expr} >= 0)"
        reindexed = expr(
            f"transform_keys({filtered_expr}, (place, value) -> {new_pos_expr})"
        )
        return FeatureMatrix(
            self.rows.withColumn("features", reindexed),
            tuple(self.names[position] for position in positions),
            tuple(self.background[position] for position in positions),
        )

    def class_sizes(self) -> dict[int, int]:
        return count_classes(self.rows, "label")


def count_classes(df: DataFrame, label_col: str) -> dict[int, int]:
    """Return the row count for each label, in ascending label order."""
    class_sizes = dict(df.groupBy(label_col).count().take(MAX_CLASSES + 1))
    if not all(label in range(MAX_CLASSES) for label in class_sizes):
        raise ValueError(f"Every row needs a {label_col} from 0 to {MAX_CLASSES - 1}")
    return dict(sorted(class_sizes.items()))


def build_feature_map(
    numeric_cols: Sequence[str], one_hot_cols: Sequence[str] = ()
) -> Column:
    """Build a sparse feature map of the numeric values followed by the one-hot indicators.

    ``numeric_cols`` must be finite. ``one_hot_cols`` hold the indices of the active indicators.
    """
    indicators = ", ".join(
        f"{len(numeric_cols)} + {sql.quoted(name)}" for name in one_hot_cols
    )
    indicators = f"array_compact(CAST(array({indicators}) AS array<int>))"
    values = ", ".join(f"double({sql.quoted(name)})" for name in numeric_cols)
    return expr(
        f"map_from_arrays(array({', '.join(map(str, range(len(numeric_cols))))}) || {indicators}, "
        f"array({values}) || array_repeat(1D, size({indicators})))"
    )


def assemble_features(
    df: DataFrame,
    numeric_cols: Sequence[str],
    one_hot_cols: Sequence[str] = (),
    indicator_names: Sequence[str] = (),
) -> FeatureMatrix:
    """Assemble ``features`` from only the given columns, so keys and targets cannot leak."""
    feature_names = (*numeric_cols, *indicator_names)
    assembled_df = df.withColumn(
        "features", build_feature_map(numeric_cols, one_hot_cols)
    )
    return FeatureMatrix(assembled_df, feature_names, (0.0,) * len(feature_names))


@dataclass(frozen=True)
class DenseView:
    """Converts a batch of ``features`` to a dense NumPy matrix of the features at ``positions``."""

    background: Sequence[float]
    positions: Sequence[int]

    def __call__(self, features: pa.Array | pa.ChunkedArray) -> np.ndarray:
        if isinstance(features, pa.ChunkedArray):
            features = features.combine_chunks()
        offsets = features.offsets.to_numpy()
        entry_slice = slice(offsets[0], offsets[-1])
        positions = np.asarray(self.positions, dtype=int)
        position_to_col = np.full(len(self.background), -1)
        position_to_col[positions] = np.arange(len(positions))
        col_idx = position_to_col[features.keys.to_numpy()[entry_slice]]
        row_idx = np.repeat(np.arange(len(features)), np.diff(offsets))
        mask = col_idx >= 0
        dense = np.tile(np.asarray(self.background)[positions], (len(features), 1))
        dense[row_idx[mask], col_idx[mask]] = features.items.to_numpy()[entry_slice][
            mask
        ]
        return dense

    def as_array(self) -> Column:
        """Return the dense values as an array column, computed from ``features`` in the JVM."""
        if 0 < len(self.positions) <= MAX_COMPILED_LOOKUPS:
            lookups = (
                f"coalesce(features[{position}], {sql.double(self.background[position])})"
                for position in self.positions
            )
            return expr(f"array({', '.join(lookups)})")
        value_expr = f"coalesce(listed[int(place)], {sql.double_array_literal(self.background)}[int(place)])"
        array_expr = f"transform({sql.bigint_array_literal(self.positions)}, place -> {value_expr})"
        # Bind the map to a lambda variable so it is evaluated once per row, not once per position.
        return expr(f"transform(array(features), listed -> {array_expr})[0]")

    @property
    def rows_at_once(self) -> int:
        """The maximum rows per batch that keeps the dense matrix small for any feature count."""
        return max(1, MAX_DENSE_BATCH_VALUES // len(self.positions))

    def in_slices(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), self.rows_at_once):
                yield batch.slice(start, self.rows_at_once)


def matrix_to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def list_array_to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow list array to a NumPy matrix; inverse of :func:`matrix_to_list_array`."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
