"""Independent DuckDB SQL reference queries used to test the cleaning jobs."""

from collections.abc import Iterable

from homeworth.sales import (
    CAPPED_COLUMNS,
    MEDIAN_IMPUTED_COLUMNS,
    NUMERIC_COLUMNS,
    ONE_HOT_COLUMNS,
    PRICE_FEATURES,
)


def render_per_column(
    columns: Iterable[str], template: str, separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``@`` with its name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


def build_cleaning_ctes(
    source_table: str = "listings", order_by: str = "row_id"
) -> str:
    """Build the CTEs for each cleaning step, ending with ``derived``."""
    return f"""
    finite AS (
        SELECT * REPLACE ({FINITE_NUMBERS}), {PARSED_DATE} AS parsed_date FROM {source_table}
    ),
    medians AS (SELECT {render_per_column(MEDIAN_IMPUTED_COLUMNS, "quantile_cont(@, 0.5) AS @")} FROM finite),
    filled AS (
        SELECT * REPLACE ({render_per_column(MEDIAN_IMPUTED_COLUMNS, IMPUTED_NUMBER_TEMPLATE)}, {IMPUTED_CATEGORIES}),
            price IS NULL AS was_missing,
            last_value(parsed_date IGNORE NULLS) OVER (ORDER BY {order_by}) AS filled_date
        FROM finite
    ),
    caps AS (SELECT {render_per_column(CAPPED_COLUMNS, _quantile_expr("@", 0.99) + " AS @")} FROM filled),
    capped AS (
        SELECT * REPLACE ({CAPPED_NUMBERS}),
            {render_per_column(CAPPED_COLUMNS, "if(@ > (SELECT @ FROM caps), 1, 0)", " + ")} AS n_capped
        FROM filled
    ),
    cuts AS (
        SELECT {_quantile_expr("price", 0.33)} AS low_cut, {_quantile_expr("price", 0.67)} AS high_cut
        FROM capped
    ),
    derived AS (SELECT *, {TIER} AS tier, {DERIVED_COLUMNS} FROM capped)"""


def _quantile_expr(column: str, probability: float) -> str:
    """Build a quantile expression that avoids rounding error when interpolating equal values."""
    continuous = f"quantile_cont({column}, {probability})"
    discrete = f"quantile_disc({column}, {probability})"
    return f"if(abs({continuous} - {discrete}) <= 1e-14 * abs({discrete}), {discrete}, {continuous})"


FINITE_NUMBERS = render_per_column(
    NUMERIC_COLUMNS, "if(isfinite(@::DOUBLE), @::DOUBLE, NULL) AS @"
)
FINITE_NUMBERS_UNCAST = render_per_column(
    NUMERIC_COLUMNS, "if(isfinite(@::DOUBLE), @, NULL) AS @"
)
IMPUTED_NUMBER_TEMPLATE = "coalesce(@, (SELECT @ FROM medians)) AS @"
IMPUTED_CATEGORIES = render_per_column(ONE_HOT_COLUMNS, "coalesce(@, 'Unknown') AS @")
CAPPED_NUMBERS = render_per_column(
    CAPPED_COLUMNS, "if(@ > (SELECT @ FROM caps), (SELECT @ FROM caps), @) AS @"
)
PARSED_DATE = """
    if(regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           AND sale_date NOT LIKE '%0000',
       try_strptime(sale_date, '%d/%m/%Y')::DATE, NULL)"""
TIER = """
    CASE WHEN price <= (SELECT low_cut FROM cuts) THEN 0
         WHEN price <= (SELECT high_cut FROM cuts) THEN 1
         WHEN price > (SELECT high_cut FROM cuts) THEN 2 END"""
TIER_NAME = "['Low', 'Medium', 'High'][tier + 1]"
DERIVED_COLUMNS = """
    year(filled_date)::INT AS sale_year,
    month(filled_date)::INT AS sale_month,
    day(filled_date)::INT AS sale_day,
    coalesce(if(landsize > 0, building_area / landsize, 0), 0) AS area_ratio,
    if(year(filled_date) > year_built, year(filled_date) - year_built, 0) AS age,
    coalesce(if(bedroom2 > 0, rooms / bedroom2, rooms), 0) AS rooms_per_bedroom"""

CLEANING_CTES = build_cleaning_ctes()

LISTINGS_PREVIEW = f"""
SELECT * REPLACE ({FINITE_NUMBERS_UNCAST}), count(*) OVER () AS n_rows, 19 AS n_columns
FROM listings ORDER BY row_id LIMIT 5"""

COMPLETE_LISTINGS = f"""
WITH narrow AS (
    SELECT row_id, {", ".join(PRICE_FEATURES)}, price
    FROM (SELECT * REPLACE ({FINITE_NUMBERS_UNCAST}) FROM listings)
)
SELECT * FROM narrow WHERE COLUMNS(*) IS NOT NULL"""

_COLUMN_QUANTILES_TEMPLATE = """
SELECT '@' AS column_name, count(@) AS n_values, quantile_cont(@, 0.33) AS q33,
    quantile_cont(@, 0.5) AS q50, quantile_cont(@, 0.67) AS q67, quantile_cont(@, 0.99) AS q99
FROM finite"""

COLUMN_QUANTILES = f"WITH {CLEANING_CTES} {render_per_column(NUMERIC_COLUMNS, _COLUMN_QUANTILES_TEMPLATE, ' UNION ALL ')}"

_IMPUTED_COLUMNS = (*MEDIAN_IMPUTED_COLUMNS, *ONE_HOT_COLUMNS)

IMPUTED_VALUES = f"""
WITH {CLEANING_CTES}
SELECT row_id, {render_per_column(_IMPUTED_COLUMNS, "filled.@")}, filled.suburb,
    {render_per_column(_IMPUTED_COLUMNS, "(filled.@ IS DISTINCT FROM finite.@)::INT", " + ")} AS n_filled
FROM filled JOIN finite USING (row_id)"""

CAPPED_VALUES = f"WITH {CLEANING_CTES} SELECT row_id, {', '.join(CAPPED_COLUMNS)}, n_capped FROM capped"

FILLED_DATES = f"""
WITH {CLEANING_CTES}
SELECT row_id, parsed_date, filled_date,
    max(row_id) FILTER (parsed_date IS NOT NULL) OVER (ORDER BY row_id) AS source_row_id
FROM filled"""

_NUMERIC_CHANGES_TEMPLATE = f"""
SELECT '@' AS column_name, count(*) - count(finite.@) AS n_missing,
    count(filled.@) - count(finite.@) AS n_filled, (SELECT @ FROM medians) AS fill_value,
    if('@' IN {CAPPED_COLUMNS}, max(capped.@), NULL) AS cap_value,
    count(*) FILTER (capped.@ < filled.@) AS n_capped
FROM finite JOIN filled USING (row_id) JOIN capped USING (row_id)"""
_CATEGORICAL_CHANGES_TEMPLATE = (
    "SELECT '@', count(*), count(*), NULL, NULL, 0 FROM finite WHERE @ IS NULL"
)

CLEANING_CHANGES = f"""
WITH {CLEANING_CTES}
{render_per_column(MEDIAN_IMPUTED_COLUMNS, _NUMERIC_CHANGES_TEMPLATE, " UNION ALL ")}
UNION ALL {render_per_column(ONE_HOT_COLUMNS, _CATEGORICAL_CHANGES_TEMPLATE, " UNION ALL ")}
UNION ALL
SELECT 'sale_date', count(*), count(filled_date), NULL, NULL, 0
FROM filled WHERE parsed_date IS NULL"""

DERIVED_FEATURES = f"""
WITH {CLEANING_CTES}
SELECT row_id, sale_year, sale_month, sale_day, area_ratio, age, rooms_per_bedroom FROM derived"""

PRICE_TIERS = f"""
WITH {CLEANING_CTES}
SELECT row_id, price AS clean_price, was_missing, tier, {TIER_NAME} AS tier_name FROM derived"""

TIER_SUMMARY = f"""
SELECT tier, tier_name, count(*) AS n_rows, count(*) FILTER (was_missing) AS n_imputed,
    count(*) / (SELECT count(*) FROM listings) AS row_share,
    min(clean_price) AS min_price, max(clean_price) AS max_price
FROM ({PRICE_TIERS}) WHERE tier IS NOT NULL GROUP BY tier, tier_name"""
