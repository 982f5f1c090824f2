"""Independent DuckDB reference queries used to test the feature jobs."""

from homeworth.plans.cleaning_sql import (
    CLEANING_CTES,
    build_cleaning_ctes,
    render_per_column,
)
from homeworth.plans.loading_sql import LOADED_LISTINGS
from homeworth.sales import MEASURE_COLUMNS, ONE_HOT_COLUMNS

_ZERO_FILLED_COLUMNS = """
    rooms distance postcode bedroom2 bathroom car landsize building_area year_built property_count
    sale_year sale_month sale_day area_ratio age rooms_per_bedroom""".split()
_NUMERIC_FEATURES = ["suburb_code", *_ZERO_FILLED_COLUMNS]

_COLUMN_LEVELS_TEMPLATE = "SELECT '@' AS column_name, @ AS level_value FROM filled"

VOCABULARY_CTES = f"""
levels AS (
    SELECT column_name, level_value, count(*) AS n_rows,
        (row_number() OVER (PARTITION BY column_name ORDER BY level_value) - 1)::INT AS level_no
    FROM ({render_per_column(ONE_HOT_COLUMNS, _COLUMN_LEVELS_TEMPLATE, " UNION ALL ")}) GROUP BY column_name, level_value
),
slots AS (
    SELECT column_name, level_value,
        (row_number() OVER (ORDER BY list_position({list(ONE_HOT_COLUMNS)}, column_name), level_no)
            - 1)::INT AS slot
    FROM levels WHERE level_no > 0
),
suburbs AS (
    SELECT suburb AS known_suburb, (row_number() OVER (ORDER BY suburb) - 1)::INT AS code
    FROM filled WHERE suburb IS NOT NULL GROUP BY suburb
)"""

_SUBURB_CODE = "coalesce((SELECT code FROM suburbs WHERE known_suburb = suburb), -1) AS suburb_code"
_SLOT_EXPRS = render_per_column(
    ONE_HOT_COLUMNS,
    "(SELECT slot FROM slots WHERE column_name = '@' AND level_value = @) AS @_slot",
)
FEATURE_COLUMNS = f"{_SUBURB_CODE}, {render_per_column(_ZERO_FILLED_COLUMNS, 'coalesce(@, 0) AS @')}, {_SLOT_EXPRS}, tier"

LEVEL_SLOTS = f"""
WITH {CLEANING_CTES}, {VOCABULARY_CTES}
SELECT column_name, level_value, level_no, slot, n_rows
FROM levels LEFT JOIN slots USING (column_name, level_value)"""

ROW_SLOTS = f"""
WITH {CLEANING_CTES}, {VOCABULARY_CTES}
SELECT row_id, {_SLOT_EXPRS}, (SELECT count(*)::INT FROM slots) AS n_indicators FROM filled"""

SUBURB_CODES = f"WITH {CLEANING_CTES}, {VOCABULARY_CTES} SELECT row_id, suburb, {_SUBURB_CODE} FROM filled"

PREPARED_LISTINGS = f"WITH {CLEANING_CTES}, {VOCABULARY_CTES} SELECT row_id, {FEATURE_COLUMNS} FROM derived"

PREPARED_FILES = f"""
WITH loaded AS ({LOADED_LISTINGS}), {build_cleaning_ctes("loaded", "file_id, line_no")}, {VOCABULARY_CTES}
SELECT file_id, line_no, {FEATURE_COLUMNS} FROM derived"""

# The dense feature matrix in long format: one row per entry, including zeros.
_FEATURE_MATRIX_CTES = f"""
{CLEANING_CTES}, {VOCABULARY_CTES},
indicators AS (
    SELECT coalesce(list(column_name || '_' || level_value ORDER BY slot), []) AS labels FROM slots
),
prepared AS (
    SELECT row_id, {FEATURE_COLUMNS}, (SELECT labels FROM indicators) AS labels FROM derived
),
matrix AS (
    SELECT row_id, tier,
        unnest(range({len(_NUMERIC_FEATURES)} + len(labels)))::INT AS feature_pos,
        unnest({_NUMERIC_FEATURES} || labels) AS feature_name,
        unnest([{render_per_column(_NUMERIC_FEATURES, "@::DOUBLE")}] || [
            list_contains([{render_per_column(ONE_HOT_COLUMNS, "@_slot")}], slot)::DOUBLE
            FOR slot IN range(len(labels))
        ]) AS feature_value
    FROM prepared
)"""

NONZERO_FEATURES = f"""
WITH {_FEATURE_MATRIX_CTES}
SELECT row_id, feature_pos, feature_name, feature_value FROM matrix WHERE feature_value != 0"""

FEATURE_MOMENTS = f"""
WITH {_FEATURE_MATRIX_CTES}
SELECT feature_pos, feature_name, avg(feature_value) AS mean_value,
    stddev_pop(feature_value) AS std_value, if(std_value = 0, 1, std_value) AS divisor,
    count(*) FILTER (feature_value != 0) AS n_nonzero
FROM matrix GROUP BY feature_pos, feature_name"""

_SCALED_COLUMN_TEMPLATE = (
    "coalesce((@ - avg(@) OVER ()) / nullif(stddev_pop(@) OVER (), 0), 0) AS @"
)

SCALED_MEASURES = f"WITH {CLEANING_CTES} SELECT row_id, {render_per_column(MEASURE_COLUMNS, _SCALED_COLUMN_TEMPLATE)} FROM capped"

MUTUAL_INFORMATION_SCORES = f"""
WITH {_FEATURE_MATRIX_CTES},
ranked AS (
    SELECT *, dense_rank() OVER by_value AS value_no, rank() OVER by_value - 1 AS n_smaller,
        (SELECT count(*) FROM listings) AS n
    FROM matrix WINDOW by_value AS (PARTITION BY feature_pos ORDER BY feature_value)
),
binned AS (
    SELECT *,
        if(max(value_no) OVER (PARTITION BY feature_pos) <= 32, value_no, 32 * n_smaller // n)
            AS bin
    FROM ranked
),
cells AS (
    SELECT feature_pos, feature_name, bin, count(*) / n AS p,
        sum(count(*)) OVER (PARTITION BY feature_pos, bin) / n AS p_bin,
        sum(count(*)) OVER (PARTITION BY feature_pos, tier) / n AS p_tier
    FROM binned GROUP BY feature_pos, feature_name, bin, tier, n
)
SELECT feature_pos, feature_name, count(DISTINCT bin)::INT AS n_bins,
    sum(p * ln(p / p_bin / p_tier)) AS score
FROM cells GROUP BY feature_pos, feature_name"""

BEST_FEATURES = f"""
WITH kept AS (
    SELECT feature_pos, feature_name, score,
        row_number() OVER (ORDER BY round(score, 9) DESC, feature_pos DESC)::INT AS score_rank
    FROM ({MUTUAL_INFORMATION_SCORES}) QUALIFY score_rank <= 20
)
SELECT *, (row_number() OVER (ORDER BY feature_pos) - 1)::INT AS new_pos FROM kept"""
