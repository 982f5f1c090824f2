"""Vocabularies of categorical levels, with label encoding and one-hot encoding.

Levels are compared exactly and sorted by code point. Indicators are identified by index (slot)
rather than by column name, so levels that differ only in case or punctuation cannot collide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from homeworth.functions import sql
from homeworth.operators.lookup import fits_broadcast, lookup_join, estimated_bytes_agg
from homeworth.operators.ordered import add_global_row_number
from homeworth.runtime import create_local_dataframe
from homeworth.sources.folders import Folder

MAX_FEW_LEVELS = 20_000
MAX_SHORT_LEVEL_BYTES = 1_024
MAX_INDICATOR_NAME_BYTES = 256 * 2**20

_LEVELS_SCHEMA = "column_name string, level_value string, level_no int, n_rows bigint"
_LEVEL_SKETCH_BITS = 15


def slot_column(column: str) -> str:
    return f"{column}_slot"


def unpivot_categories(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name, level_value`` rows, with the ``keep`` columns."""
    return rows.unpivot(
        list(keep), list(map(sql.quoted, columns)), "column_name", "level_value"
    )


def count_rows_by_level(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each non-null level of each column."""
    unpivoted_df = unpivot_categories(rows, columns).where("level_value IS NOT NULL")
    return unpivoted_df.groupBy("column_name", "level_value").agg(
        expr("count(*) AS n_rows")
    )


def estimate_level_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, null count and HyperLogLog cardinality estimate."""

    def build_summary_expr(name: str) -> str:
        value = sql.quoted(name)
        # Hash the values first: the sketch ignores the empty string, which is a valid level here.
        hashed = f"if({value} IS NULL, NULL, xxhash64({value}))"
        return (
            f"struct({sql.text(name)} AS column_name, count({value}) AS n_present, "
            f"count(*) - count({value}) AS n_null, "
            f"hll_sketch_estimate(hll_sketch_agg({hashed}, {_LEVEL_SKETCH_BITS})) AS n_levels)"
        )

    summary_df = rows.selectExpr(
        f"array({', '.join(map(build_summary_expr, columns))}) AS summaries"
    )
    return summary_df.selectExpr("inline(summaries)")


@dataclass(frozen=True)
class Vocabulary:
    """The levels of categorical columns, stored as a DataFrame to support any cardinality."""

    levels: DataFrame
    n_levels: dict[str, int]
    n_bytes: dict[str, int]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Count and index the levels: on the driver if few and short, else by a distributed sort."""
        counts = count_rows_by_level(rows, columns)
        short_level = f"if(octet_length(level_value) <= {MAX_SHORT_LEVEL_BYTES}, level_value, NULL)"
        collected = counts.selectExpr("column_name", short_level, "n_rows").take(
            MAX_FEW_LEVELS + 1
        )
        if len(collected) > MAX_FEW_LEVELS or any(
            level is None for _, level, _ in collected
        ):
            return cls._of_many(counts, columns)
        levels, n_levels = [], dict.fromkeys(columns, 0)
        for name, level, n_rows in sorted(collected):
            levels.append((name, level, n_levels[name], n_rows))
            n_levels[name] += 1
        # Upper bound on each column's size: the maximum level length, doubled to cover overhead.
        n_bytes = {
            name: 2 * MAX_SHORT_LEVEL_BYTES * count for name, count in n_levels.items()
        }
        return cls(
            create_local_dataframe(rows.sparkSession, levels, _LEVELS_SCHEMA),
            n_levels,
            n_bytes,
        )

    @classmethod
    def _of_many(cls, counts: DataFrame, columns: Sequence[str]) -> Vocabulary:
        ranked_df = add_global_row_number(
            counts, ["column_name", "level_value"], "position"
        )
        stats_df = ranked_df.groupBy("column_name").agg(
            F.count("*"), estimated_bytes_agg(), F.min("position")
        )
        n_levels, n_bytes, offsets = (dict.fromkeys(columns, 0) for _ in range(3))
        for name, *stats in stats_df.collect():
            n_levels[name], n_bytes[name], offsets[name] = stats
        level_no = (
            (col("position") - _case_by_column_name(offsets))
            .cast("int")
            .alias("level_no")
        )
        levels_df = ranked_df.select("column_name", "level_value", level_no, "n_rows")
        return cls(levels_df, n_levels, n_bytes)

    def save(self, folder: Folder) -> None:
        folder.store("levels", self.levels)
        folder.store_json(
            "sizes.json", {"n_levels": self.n_levels, "n_bytes": self.n_bytes}
        )

    @classmethod
    def load(cls, folder: Folder) -> Vocabulary:
        return cls(
            folder.read("levels", _LEVELS_SCHEMA), **folder.read_json("sizes.json")
        )

    def label_encode(self, rows: DataFrame, column: str) -> DataFrame:
        """Add ``<column>_code``: the level's zero-based index, or -1 if it is null or unseen."""
        return self._encode(rows, column, "coalesce(level_no, -1)", f"{column}_code")

    def one_hot(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_slot``: the index of the active one-hot indicator for the row's level.

        Slots are numbered consecutively across ``columns``. Each column's first level is dropped,
        so its slot is null, as is the slot of an unseen level.
        """
        for name, first_slot in self._first_slots(columns).items():
            slot_expr = f"if(level_no > 0, {first_slot} + level_no - 1, NULL)"
            rows = self._encode(rows, name, slot_expr, slot_column(name))
        return rows

    def n_indicators(self, columns: Sequence[str]) -> int:
        return sum(max(self.n_levels[name] - 1, 0) for name in columns)

    def slots(self, columns: Sequence[str]) -> DataFrame:
        """Return the levels of ``columns`` with the ``slot`` assigned by :meth:`one_hot`."""
        slot = _case_by_column_name(self._first_slots(columns)) + expr(
            "nullif(level_no, 0) - 1"
        )
        return self.levels.where(col("column_name").isin(*columns)).withColumn(
            "slot", slot
        )

    def indicator_names(self, columns: Sequence[str]) -> list[str]:
        """Return the ``<column>_<level>`` name of every indicator, in slot order."""
        if sum(self.n_bytes[name] for name in columns) > MAX_INDICATOR_NAME_BYTES:
            largest_column = max(columns, key=self.n_bytes.get)
            raise ValueError(
                f"{self.n_indicators(columns)} indicators are too many for a model; "
                f"label-encode or drop {largest_column}"
            )
        names_df = self.slots(columns).selectExpr(
            "slot", "concat(column_name, '_', level_value)"
        )
        return [
            name for _, name in sorted(names_df.where("slot IS NOT NULL").collect())
        ]

    def _first_slots(self, columns: Sequence[str]) -> dict[str, int]:
        return {name: self.n_indicators(columns[:i]) for i, name in enumerate(columns)}

    def _encode(
        self, rows: DataFrame, column: str, code_expr: str, output_col: str
    ) -> DataFrame:
        """Look up each row's ``level_no`` and add ``output_col``, computed by ``code_expr``."""
        levels_df = self.levels
        n_bytes = sum(self.n_bytes.values())
        # Leave a small vocabulary unfiltered so that all columns reuse the same broadcast.
        if not fits_broadcast(n_bytes):
            levels_df = levels_df.where(col("column_name") == column)
            n_bytes = self.n_bytes[column]
        lookup_df = levels_df.selectExpr(
            "concat(column_name, chr(0), level_value) AS _level", "level_no"
        )
        join_key = f"concat({sql.text(column)}, chr(0), {sql.quoted(column)}) AS _level"
        joined_df = lookup_join(
            rows.selectExpr("*", join_key), lookup_df, ["_level"], n_bytes
        )
        return joined_df.selectExpr(
            "* EXCEPT (_level, level_no)", f"{code_expr} AS {sql.quoted(output_col)}"
        )


def _case_by_column_name(values: dict[str, int]) -> Column:
    cases = " ".join(
        f"WHEN {sql.text(name)} THEN {value}" for name, value in values.items()
    )
    return expr(f"CASE column_name {cases} END")
