"""Independent DuckDB reference query used to test the stratified split sizes."""

from homeworth.plans.cleaning_sql import CLEANING_CTES

SPLIT_SIZES = f"""
WITH {CLEANING_CTES},
tiers AS (
    SELECT tier, count(*) AS m, sum(count(*)) OVER () AS n, (n + 4) // 5 AS n_held_out
    FROM derived WHERE tier IS NOT NULL GROUP BY tier
),
quotas AS (
    SELECT tier, m, n_held_out * m // n + (
        row_number() OVER (ORDER BY n_held_out * m % n DESC, tier)
            <= n_held_out - sum(n_held_out * m // n) OVER ()
    )::INT AS n_test
    FROM tiers
),
parts AS (
    SELECT 'test' AS data_split, tier, n_test::BIGINT AS n_rows FROM quotas
    UNION ALL SELECT 'train', tier, (m - n_test)::BIGINT FROM quotas
)
SELECT *, (sum(n_rows) OVER own)::BIGINT AS n_split,
    if(data_split = 'train', max(n_rows) OVER own - n_rows, 0) AS n_to_add
FROM parts WINDOW own AS (PARTITION BY data_split)"""
