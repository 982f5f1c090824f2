"""Feature standardisation to zero mean and unit population standard deviation."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, var_pop

from homeworth.functions import sql
from homeworth.operators.matrix import FeatureMatrix
from homeworth.runtime import run_concurrently, create_local_dataframe
from homeworth.sources.folders import Folder

_PRECISION_BITS = 38


@dataclass(frozen=True)
class Scaler:
    """Standard scaler with each feature's mean, population standard deviation and nonzero count."""

    names: list[str]
    means: list[float]
    deviations: list[float]
    n_nonzero: list[int]

    @classmethod
    def fit(cls, matrix: FeatureMatrix, n_rows: int | None = None) -> Scaler:
        """Fit on an unscaled matrix's nonzero entries, accounting for zeros analytically."""
        stats_df = (
            matrix.entries()
            .where("feature_value != 0")
            .groupBy("feature_pos")
            .agg(
                count("*"),
                avg("feature_value"),
                var_pop("feature_value"),
                F.min("feature_value"),
            )
        )
        moments, n_rows = run_concurrently(
            stats_df.sparkSession,
            stats_df.collect,
            lambda: n_rows or matrix.rows.count(),
        )
        means, deviations, n_nonzero = ([zero] * matrix.width for zero in (0.0, 0.0, 0))
        for position, n_entries, mean, variance, min_value in moments:
            density = n_entries / n_rows
            stddev = math.sqrt(
                density * variance + density * (1 - density) * mean * mean
            )
            if not math.isfinite(stddev):
                raise ValueError(
                    f"The values of {matrix.names[position]} are too large to scale"
                )
            # Use the minimum for a constant feature, since its average can have rounding error.
            means[position] = (
                _round_statistic(density * mean, stddev) if stddev else min_value
            )
            deviations[position] = _round_statistic(stddev, stddev)
            n_nonzero[position] = n_entries
        return cls(list(matrix.names), means, deviations, n_nonzero)

    @property
    def divisors(self) -> list[float]:
        """The standard deviations, with 1 for constant features so that they scale to 0."""
        return [stddev or 1.0 for stddev in self.deviations]

    @property
    def background(self) -> tuple[float, ...]:
        """The scaled value of 0 for each feature."""
        return tuple(
            (0.0 - mean) / divisor for mean, divisor in zip(self.means, self.divisors)
        )

    def standard_scale(self, matrix: FeatureMatrix) -> FeatureMatrix:
        if list(matrix.names) != self.names or any(matrix.background):
            raise ValueError(
                "The scaler needs the unscaled features that it was fitted on"
            )
        scaled_expr = f"(value - {sql.double_array_literal(self.means)}[place]) / {sql.double_array_literal(self.divisors)}[place]"
        features = expr(f"transform_values(features, (place, value) -> {scaled_expr})")
        scaled_df = matrix.rows.withColumn("features", features)
        return FeatureMatrix(scaled_df, matrix.names, self.background)

    def statistics(self, spark: SparkSession) -> DataFrame:
        columns = (
            self.names,
            self.means,
            self.deviations,
            self.divisors,
            self.n_nonzero,
        )
        return create_local_dataframe(
            spark,
            zip(range(len(self.names)), *columns),
            "feature_pos int, feature_name string, mean_value double, std_value double, "
            "divisor double, n_nonzero bigint",
        )

    def save(self, folder: Folder) -> None:
        folder.store_json("scaler.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Scaler:
        return cls(**folder.read_json("scaler.json"))


def _round_statistic(statistic: float, stddev: float) -> float:
    """Round off low-order bits, which vary with partitioning and would reorder tied neighbours."""
    _, exponent = math.frexp(min(abs(statistic), stddev))
    shift = _PRECISION_BITS - exponent
    return math.ldexp(round(math.ldexp(statistic, shift)), -shift)
