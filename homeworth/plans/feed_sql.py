"""Independent DuckDB reference queries used to test the feed jobs."""

from homeworth.plans.cleaning_sql import (
    CAPPED_NUMBERS,
    CLEANING_CTES,
    DERIVED_COLUMNS,
    IMPUTED_CATEGORIES,
    IMPUTED_NUMBER_TEMPLATE,
    FINITE_NUMBERS_UNCAST,
    FINITE_NUMBERS,
    PARSED_DATE,
    PRICE_TIERS,
    TIER,
    build_cleaning_ctes,
    render_per_column,
)
from homeworth.plans.features_sql import FEATURE_COLUMNS, VOCABULARY_CTES
from homeworth.sales import CATEGORICAL_COLUMNS, MEASURE_COLUMNS

CURRENT_LISTINGS = f"""
SELECT listing_id, * EXCLUDE (listing_id) REPLACE ({FINITE_NUMBERS_UNCAST}) FROM listing_feed
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY sent_at DESC, message_id DESC) = 1"""

PREPARED_MESSAGES = f"""
WITH {CLEANING_CTES}, {VOCABULARY_CTES},
messages AS (SELECT DISTINCT * REPLACE ({FINITE_NUMBERS}) FROM listing_feed),
filled_messages AS (
    SELECT * REPLACE ({render_per_column(MEASURE_COLUMNS, IMPUTED_NUMBER_TEMPLATE)}, {IMPUTED_CATEGORIES}),
        coalesce({PARSED_DATE}, (SELECT arg_max(parsed_date, row_id) FROM finite)) AS filled_date
    FROM messages
),
capped_messages AS (SELECT * REPLACE ({CAPPED_NUMBERS}) FROM filled_messages)
SELECT message_id, listing_id, {FEATURE_COLUMNS}
FROM (SELECT *, {TIER} AS tier, {DERIVED_COLUMNS} FROM capped_messages)"""

_UNSEEN_LEVELS_TEMPLATE = """
SELECT '@' AS column_name, @ AS level_value, count(DISTINCT message_id) AS n_messages,
    count(DISTINCT listing_id) AS n_listings,
    make_timestamp(min(epoch_us(sent_at)))::DATE AS first_day
FROM messages ANTI JOIN sales USING (@) WHERE @ IS NOT NULL GROUP BY @"""

UNSEEN_LEVELS = f"""
WITH sales AS (SELECT * REPLACE ({IMPUTED_CATEGORIES}) FROM listings),
messages AS (SELECT * REPLACE ({IMPUTED_CATEGORIES}) FROM listing_feed)
{render_per_column(CATEGORICAL_COLUMNS, _UNSEEN_LEVELS_TEMPLATE, " UNION ALL ")}"""

TIER_TRANSITIONS = f"""
WITH past AS (SELECT row_id, tier AS old_tier FROM ({PRICE_TIERS})),
all_sales AS (
    SELECT * FROM listings
    UNION ALL BY NAME SELECT * FROM ({CURRENT_LISTINGS}) WHERE price IS NOT NULL
),
{build_cleaning_ctes("all_sales")},
moves AS (SELECT row_id, old_tier, tier AS new_tier FROM past JOIN derived USING (row_id)),
grid AS (SELECT (cell // 3)::INT AS old_tier, (cell % 3)::INT AS new_tier FROM range(9) cells(cell))
SELECT old_tier, new_tier, count(row_id) AS n_rows,
    (SELECT low_cut FROM cuts) AS new_low_cut, (SELECT high_cut FROM cuts) AS new_high_cut
FROM grid LEFT JOIN moves USING (old_tier, new_tier) GROUP BY old_tier, new_tier"""
