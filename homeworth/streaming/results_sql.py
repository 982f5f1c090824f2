"""DuckDB reference queries for testing streaming results once all input has been processed."""

from homeworth.plans.cleaning_sql import (
    CAPPED_NUMBERS,
    CLEANING_CTES,
    FILLED_DATES,
    TIER,
    TIER_NAME,
    render_per_column,
)
from homeworth.plans.evaluation_sql import OUTCOMES_CTE, PRICE_ERRORS_BY_GROUP
from homeworth.plans.feed_sql import CURRENT_LISTINGS
from homeworth.plans.loading_sql import FILE_SHAPES, LOADED_LISTINGS
from homeworth.sales import NUMERIC_COLUMNS

_SCORED_DAY = "make_timestamp(epoch_us(scored_at))::DATE AS scored_day"

FILE_INGEST_STATS = f"""
SELECT file_id, n_rows AS n_loaded, n_rejected, count(price) AS n_priced,
    coalesce(sum(price), 0) AS price_total
FROM ({FILE_SHAPES}) LEFT JOIN ({LOADED_LISTINGS}) USING (file_id)
WHERE source_table = 'listing_lines' GROUP BY ALL"""

REPAIRED_DATES = f"""
SELECT row_id, filled_date, source_row_id FROM ({FILLED_DATES}) WHERE parsed_date IS NULL"""

LISTINGS_BY_REGION_AND_TIER = f"""
WITH {CLEANING_CTES},
capped_listings AS (SELECT * REPLACE ({CAPPED_NUMBERS}) FROM ({CURRENT_LISTINGS}))
SELECT coalesce(region_name, 'Unknown') AS region_name,
    coalesce({TIER_NAME}, 'Unpriced') AS tier_name, count(*) AS n_listings
FROM (SELECT region_name, {TIER} AS tier FROM capped_listings) GROUP BY 1, 2"""

_COLUMN_MOMENTS_TEMPLATE = """
SELECT '@' AS column_name, count(@) AS n_values, count(*) - count(@) AS n_missing,
    avg(@) AS mean_value, stddev_pop(@) AS std_value
FROM finite"""

COLUMN_MOMENTS = f"WITH {CLEANING_CTES} {render_per_column(NUMERIC_COLUMNS, _COLUMN_MOMENTS_TEMPLATE, ' UNION ALL ')}"

DAILY_CONFUSION_MATRICES = f"""
WITH {OUTCOMES_CTE},
dated AS (
    SELECT {_SCORED_DAY}, *,
        avg(hit::INT) OVER (PARTITION BY scored_day, model_name) AS day_accuracy
    FROM outcomes
)
SELECT scored_day, model_name, actual_tier, predicted_tier, count(*) AS n_rows, day_accuracy
FROM dated GROUP BY ALL"""

DAILY_PRICE_ERRORS = f"SELECT {_SCORED_DAY}, data_split, {PRICE_ERRORS_BY_GROUP}"
