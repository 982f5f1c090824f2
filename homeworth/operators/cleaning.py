"""Missing-value imputation, outlier capping and quantile binning into tiers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from homeworth.functions import sql
from homeworth.functions.values import assign_tier
from homeworth.operators.columns import get_existing_columns
from homeworth.operators.quantiles import (
    Distribution,
    compute_column_distributions,
    quantile,
    quantile_ranks,
)
from homeworth.sources.folders import Folder

# The outlier cap quantile, the tier boundary quantiles, and the placeholder for null categories.
CAP_QUANTILE = 0.99
TIER_QUANTILES = (0.33, 0.67)
UNKNOWN = "Unknown"

_MEDIAN_QUANTILE = 0.5


@dataclass(frozen=True)
class NumericCleaner:
    """Fitted medians, caps and tier boundaries per column; None if a column has no finite value.

    Each step treats NaN and infinities as null, and skips columns missing from the DataFrame.
    """

    medians: dict[str, float | None]
    caps: dict[str, float | None]
    cuts: dict[str, list[float | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        fill: Sequence[str] = (),
        cap: Sequence[str] = (),
        tier: Sequence[str] = (),
        *,
        cap_level: float = CAP_QUANTILE,
        tier_levels: Sequence[float] = TIER_QUANTILES,
        exact: bool = True,
    ) -> NumericCleaner:
        """Fit medians, then caps on imputed values, then tier boundaries on imputed, capped values.

        Imputation and capping shift ranks predictably, so all three are derived from the
        distribution of the raw values instead of from three sequential passes.
        """

        def get_required_ranks(name: str, dist: Distribution) -> list[int]:
            levels = [
                *([cap_level] if name in cap else []),
                *(tier_levels if name in tier else []),
            ]
            if name not in fill:
                return quantile_ranks(dist.n_values, levels)
            imputed_ranks = quantile_ranks(dist.n_rows, levels)
            shifted_ranks = [rank - dist.n_missing for rank in imputed_ranks]
            return (
                quantile_ranks(dist.n_values, [_MEDIAN_QUANTILE])
                + imputed_ranks
                + shifted_ranks
            )

        columns = list(dict.fromkeys([*fill, *cap, *tier]))
        dists = compute_column_distributions(df, columns, get_required_ranks, exact)
        medians = {
            name: _quantile_after_cleaning(dists[name], _MEDIAN_QUANTILE)
            for name in fill
        }
        caps = {
            name: _quantile_after_cleaning(dists[name], cap_level, medians.get(name))
            for name in cap
        }
        tier_boundaries = {
            name: [
                _quantile_after_cleaning(
                    dists[name], level, medians.get(name), caps.get(name)
                )
                for level in tier_levels
            ]
            for name in tier
        }
        return cls(medians, caps, tier_boundaries)

    def impute_median(self, df: DataFrame) -> DataFrame:
        return _replace_numeric_values(
            df, self.medians, "double({value})", "{constant}"
        )

    def cap_upper(self, df: DataFrame) -> DataFrame:
        """Clip values to the upper cap. No rows are dropped and no lower bound is applied."""
        return _replace_numeric_values(
            df, self.caps, "least({value}, {constant})", "NULL"
        )

    def clean(self, df: DataFrame) -> DataFrame:
        return self.cap_upper(self.impute_median(df))

    def quantile_tiers(
        self, df: DataFrame, column: str, output_col: str = "tier"
    ) -> DataFrame:
        """Add the zero-based tier of ``column``, or null where the value is missing."""
        return df.withColumn(output_col, assign_tier(column, self.cuts[column]))

    def save(self, folder: Folder) -> None:
        folder.store_json("number_rules.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> NumericCleaner:
        return cls(**folder.read_json("number_rules.json"))

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        return folder.has("number_rules.json")


def _quantile_after_cleaning(
    dist: Distribution,
    level: float,
    fill_value: float | None = None,
    cap: float | None = None,
) -> float | None:
    def value_at(rank: int) -> float:
        value = (
            dist.value_at(rank)
            if fill_value is None
            else dist.filled_value_at(rank, fill_value)
        )
        return value if cap is None else min(value, cap)

    return quantile(
        value_at, dist.n_values if fill_value is None else dist.n_rows, level
    )


def fill_missing_categories(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with ``Unknown``, which is treated like any other category."""
    return df.fillna(UNKNOWN, get_existing_columns(df, columns))


def fill_missing_with_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null, NaN and infinite values with 0."""
    return _replace_numeric_values(df, dict.fromkeys(columns), "{value}", "0")


def _replace_numeric_values(
    df: DataFrame, constants: dict, if_finite: str, otherwise: str
) -> DataFrame:
    """Rewrite each column in ``constants`` using SQL templates of ``{value}`` and ``{constant}``."""

    def build_replacement(name: str) -> Column:
        params = {"value": sql.quoted(name), "constant": sql.double(constants[name])}
        branches = ", ".join(
            template.format(**params) for template in (if_finite, otherwise)
        )
        return expr(f"if({sql.is_finite(params['value'])}, {branches})")

    return df.withColumns(
        {name: build_replacement(name) for name in get_existing_columns(df, constants)}
    )
