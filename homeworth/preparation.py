"""Sales preprocessing: imputation, date repair, capping, derived features, encoding and labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnull, lit

from homeworth.functions.dates import extract_date_parts, parse_date
from homeworth.functions.values import ratio, years_since
from homeworth.operators.cleaning import (
    NumericCleaner,
    fill_missing_categories,
    fill_missing_with_zero,
)
from homeworth.operators.columns import get_existing_columns, require_columns
from homeworth.operators.encoding import Vocabulary, slot_column
from homeworth.operators.matrix import FeatureMatrix, assemble_features
from homeworth.operators.ordered import build_forward_fill_transform
from homeworth.runtime import run_concurrently
from homeworth.sales import (
    CAPPED_COLUMNS,
    CATEGORICAL_COLUMNS,
    MEDIAN_IMPUTED_COLUMNS,
    ONE_HOT_COLUMNS,
    SALE_COLUMNS,
)
from homeworth.sources.folders import Folder

REQUIRED_COLUMNS = (*CAPPED_COLUMNS, *ONE_HOT_COLUMNS)
SLOT_COLUMNS = tuple(map(slot_column, ONE_HOT_COLUMNS))
DERIVED_FEATURE_NAMES = (
    "sale_year",
    "sale_month",
    "sale_day",
    "area_ratio",
    "age",
    "rooms_per_bedroom",
)

# Maps each numeric feature, in model input order, to the source columns it requires.
_NUMERIC_FEATURE_SOURCES = {
    "suburb_code": {"suburb"},
    "rooms": {"rooms"},
    "distance": {"distance"},
    "postcode": {"postcode"},
    "bedroom2": {"bedroom2"},
    "bathroom": {"bathroom"},
    "car": {"car"},
    "landsize": {"landsize"},
    "building_area": {"building_area"},
    "year_built": {"year_built"},
    "property_count": {"property_count"},
    "sale_year": {"sale_date"},
    "sale_month": {"sale_date"},
    "sale_day": {"sale_date"},
    "area_ratio": {"building_area", "landsize"},
    "age": {"sale_date", "year_built"},
    "rooms_per_bedroom": {"rooms", "bedroom2"},
}


def fit_price_rules(sales_df: DataFrame, exact: bool = True) -> NumericCleaner:
    """Fit the median, outlier cap and tier thresholds for the price column only."""
    return NumericCleaner.fit(
        sales_df, fill=["price"], cap=["price"], tier=["price"], exact=exact
    )


def with_tiers(sales_df: DataFrame, cleaner: NumericCleaner) -> DataFrame:
    """Impute and cap columns with ``cleaner``, and add the ``tier`` of the cleaned price."""
    return cleaner.quantile_tiers(cleaner.clean(sales_df), "price")


def parse_dates(sales_df: DataFrame) -> DataFrame:
    """Parse ``sale_date`` if it is present and not already a date; invalid values become null."""
    if dict(sales_df.dtypes).get("sale_date") in (None, "date"):
        return sales_df
    return sales_df.withColumn("sale_date", parse_date("sale_date"))


def add_derived_features(sales_df: DataFrame) -> DataFrame:
    """Add date parts, ratios and age to cleaned, date-parsed sales, where their inputs exist."""
    available_columns = set(sales_df.columns)
    if "sale_date" in available_columns:
        sales_df = sales_df.withColumns(extract_date_parts("sale_date", "sale"))
    derived_exprs = {
        "area_ratio": ratio("building_area", "landsize"),
        "age": years_since("year_built", "sale_year"),
        "rooms_per_bedroom": ratio("rooms", "bedroom2", otherwise=col("rooms")),
    }
    computable_exprs = {
        name: derived_exprs[name]
        for name in derived_exprs
        if _NUMERIC_FEATURE_SOURCES[name] <= available_columns
    }
    return sales_df.withColumns(computable_exprs)


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing state fitted on historical sales, used to transform historical and new data."""

    rules: NumericCleaner
    vocabulary: Vocabulary
    columns: list[str]
    last_date: str | None

    @classmethod
    def fit(
        cls, sales_df: DataFrame, order_by: Sequence[str], extra: Sequence[str] = ()
    ) -> Preprocessor:
        """Fit on historical sales; the integer ``order_by`` columns define their file order.

        Missing optional columns are skipped. Additional numeric columns listed in ``extra`` are
        passed through as features, with missing values filled with 0.
        """
        require_columns(sales_df.columns, [*REQUIRED_COLUMNS, *extra], "the sales")
        imputed_columns = get_existing_columns(sales_df, MEDIAN_IMPUTED_COLUMNS)
        categorical_columns = get_existing_columns(sales_df, CATEGORICAL_COLUMNS)
        cleaner, vocabulary, last_date = run_concurrently(
            sales_df.sparkSession,
            lambda: NumericCleaner.fit(
                sales_df, imputed_columns, CAPPED_COLUMNS, ["price"]
            ),
            lambda: Vocabulary.fit(
                fill_missing_categories(sales_df, ONE_HOT_COLUMNS), categorical_columns
            ),
            lambda: (
                _last_valid_date(sales_df, order_by)
                if "sale_date" in sales_df.columns
                else None
            ),
        )
        return cls(
            cleaner,
            vocabulary,
            [*get_existing_columns(sales_df, SALE_COLUMNS), *extra],
            last_date,
        )

    @classmethod
    def fit_transform(
        cls,
        sales_df: DataFrame,
        order_by: Sequence[str],
        passthrough_columns: Sequence[str] = (),
        extra: Sequence[str] = (),
    ) -> tuple[Preprocessor, DataFrame]:
        """Fit on historical sales and transform them, forward-filling invalid dates.

        The output has ``order_by``, the cleaned ``passthrough_columns``, the features and ``tier``.
        """
        parsed_df = parse_dates(sales_df)
        has_sale_date = "sale_date" in sales_df.columns
        preprocessor, forward_fill_dates = run_concurrently(
            sales_df.sparkSession,
            lambda: cls.fit(sales_df, order_by, extra),
            lambda: (
                build_forward_fill_transform(parsed_df, "sale_date", order_by)
                if has_sale_date
                else None
            ),
        )
        # Encode categories first so that the forward fill does not shuffle string columns.
        encoded_df = preprocessor._encode(parsed_df)
        filled_df = forward_fill_dates(encoded_df) if has_sale_date else encoded_df
        return preprocessor, preprocessor._finish(
            with_tiers(filled_df, preprocessor.rules), [*order_by, *passthrough_columns]
        )

    def transform_dated(
        self, sales_df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Transform historical sales whose dates are already filled; this needs no shuffle."""
        return self._finish(
            with_tiers(self._encode(parse_dates(sales_df)), self.rules),
            passthrough_columns,
        )

    def transform_new(
        self, sales_df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Transform new sales using the fitted state, treating each row independently.

        Invalid dates default to the last valid date seen during fitting. The tier is null if the
        price is null or the price column is missing.
        """
        if "price" not in sales_df.columns:
            sales_df = sales_df.withColumn("price", lit(None).cast("double"))
        require_columns(
            sales_df.columns, set(self.columns) - {"address"}, "the new sales"
        )
        unseen_columns = set(SALE_COLUMNS) - {*self.columns, *passthrough_columns}
        sales_df = self._encode(parse_dates(sales_df.drop(*unseen_columns)))
        if self.last_date:
            last_date = lit(self.last_date).cast("date")
            sales_df = sales_df.withColumn(
                "sale_date", coalesce("sale_date", last_date)
            )
        medians = {
            name: median
            for name, median in self.rules.medians.items()
            if name != "price"
        }
        return self._finish(
            with_tiers(sales_df, replace(self.rules, medians=medians)),
            passthrough_columns,
        )

    @property
    def numbers(self) -> list[str]:
        standard_features = [
            name
            for name, source_columns in _NUMERIC_FEATURE_SOURCES.items()
            if source_columns <= set(self.columns)
        ]
        return standard_features + [
            name for name in self.columns if name not in SALE_COLUMNS
        ]

    @cached_property
    def indicators(self) -> list[str]:
        return self.vocabulary.indicator_names(ONE_HOT_COLUMNS)

    @property
    def positions_by_column(self) -> dict[str, range]:
        """The feature index range of each numeric feature and each one-hot encoded column."""
        widths = dict.fromkeys(self.numbers, 1)
        widths |= {
            name: self.vocabulary.n_indicators([name]) for name in ONE_HOT_COLUMNS
        }
        end_offsets = accumulate(widths.values())
        return {
            name: range(end - width, end)
            for (name, width), end in zip(widths.items(), end_offsets)
        }

    def matrix(self, prepared_df: DataFrame) -> FeatureMatrix:
        """Wrap preprocessed rows in a feature matrix, assembling ``features`` if it is missing."""
        matrix = assemble_features(
            prepared_df, self.numbers, SLOT_COLUMNS, self.indicators
        )
        return (
            matrix.with_rows(prepared_df)
            if "features" in prepared_df.columns
            else matrix
        )

    def save(self, folder: Folder) -> None:
        self.rules.save(folder)
        self.vocabulary.save(folder)
        metadata = {"columns": self.columns, "last_date": self.last_date}
        folder.store_json("preparation.json", metadata)

    @classmethod
    def load(cls, folder: Folder) -> Preprocessor:
        metadata = folder.read_json("preparation.json")
        return cls(NumericCleaner.load(folder), Vocabulary.load(folder), **metadata)

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        return folder.has("preparation.json")

    def _encode(self, sales_df: DataFrame) -> DataFrame:
        encoded_df = self.vocabulary.one_hot(
            fill_missing_categories(sales_df, ONE_HOT_COLUMNS), ONE_HOT_COLUMNS
        )
        has_suburb = "suburb" in self.columns
        return (
            self.vocabulary.label_encode(encoded_df, "suburb")
            if has_suburb
            else encoded_df
        )

    def _finish(
        self, cleaned_df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        features_df = add_derived_features(cleaned_df).selectExpr(
            *passthrough_columns, *self.numbers, *SLOT_COLUMNS, "tier"
        )
        zero_fill_columns = [
            name for name in self.numbers if self.rules.medians.get(name) is None
        ]
        return fill_missing_with_zero(features_df, zero_fill_columns)


def _last_valid_date(sales_df: DataFrame, order_by: Sequence[str]) -> str | None:
    sorted_df = parse_dates(sales_df).orderBy(isnull("sale_date"), *map(desc, order_by))
    last_row = sorted_df.selectExpr("string(sale_date)").first()
    return last_row and last_row[0]
