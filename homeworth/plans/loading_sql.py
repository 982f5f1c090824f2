"""Independent DuckDB reference queries used to test the loading jobs."""

from homeworth.sales import CSV_HEADERS, PRICE_FEATURES, SALE_COLUMNS, TEXT_COLUMNS

# Parse each line of both source tables into fields, and attach its file header and parse status.
RECORDS_CTES = r"""
all_lines AS (
    SELECT 'listing_lines' AS source_table, * FROM listing_lines
    UNION ALL SELECT 'price_lines', * FROM price_lines
),
split_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM all_lines
),
headers AS (
    SELECT source_table, file_id, fields AS header FROM split_lines
    WHERE line_no = 0 AND line_text != '' AND fields IS NOT NULL
),
records AS (
    SELECT *,
        CASE WHEN line_no <= 0 THEN 'header'
             WHEN line_text = '' THEN 'empty'
             WHEN header IS NULL THEN 'no_header'
             WHEN fields IS NULL THEN 'bad_quoting'
             WHEN len(fields) > len(header) THEN 'too_many_fields'
             ELSE 'accepted' END AS status
    FROM split_lines LEFT JOIN headers USING (source_table, file_id)
)"""


def _parse_text_expr(field: str) -> str:
    null_tokens = "('', 'NA', 'N/A', '#N/A', 'NaN', 'nan', 'NULL', 'null')"
    return f"CASE WHEN {field} NOT IN {null_tokens} THEN {field} END"


def _parse_number_expr(field: str) -> str:
    decimal_pattern = r"' *[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)? *'"
    cast_expr = f"TRY_CAST({field} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({field}, {decimal_pattern}) AND isfinite({cast_expr}) THEN {cast_expr} END"


def _build_typed_rows_query(
    table: str, columns: tuple[str, ...], text_columns: tuple[str, ...]
) -> str:
    def build_column_expr(name: str) -> str:
        field = f"fields[list_position(header, '{CSV_HEADERS[name]}')]"
        return f"{_parse_text_expr(field) if name in text_columns else _parse_number_expr(field)} AS {name}"

    return f"""
        WITH {RECORDS_CTES}
        SELECT file_id, line_no, {", ".join(map(build_column_expr, columns))}
        FROM records WHERE source_table = '{table}' AND status = 'accepted'"""


LOADED_LISTINGS = _build_typed_rows_query("listing_lines", SALE_COLUMNS, TEXT_COLUMNS)

COMPLETE_PRICE_ROWS = f"""
SELECT * FROM ({_build_typed_rows_query("price_lines", (*PRICE_FEATURES, "price"), ())})
WHERE COLUMNS(*) IS NOT NULL"""

INFERRED_TYPES = f"""
WITH {RECORDS_CTES},
cells AS (
    SELECT source_table, column_name, status = 'accepted' AS is_data,
        CASE WHEN is_data THEN {_parse_text_expr("fields[list_position(header, column_name)]")} END AS field
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM records)
    WHERE column_name != '' AND NOT starts_with(column_name, 'Unnamed')
)
SELECT source_table, column_name,
    CASE WHEN count(field) = 0 THEN 'double'
         WHEN count(field) = count(TRY_CAST(field AS BIGINT))
             FILTER (regexp_full_match(field, ' *[-+]?[0-9]+ *')) THEN 'bigint'
         WHEN count(field) = count({_parse_number_expr("field")}) THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(field) AS n_present,
    count(*) FILTER (is_data AND field IS NULL) AS n_missing
FROM cells GROUP BY source_table, column_name"""

REJECTED_LINES = f"""
WITH {RECORDS_CTES}
SELECT source_table, file_id, line_no, status AS reason, line_text
FROM records WHERE status NOT IN ('header', 'empty', 'accepted')"""

FILE_SHAPES = f"""
WITH {RECORDS_CTES}
SELECT source_table, file_id,
    count(*) FILTER (status = 'accepted') AS n_rows,
    count(*) FILTER (status = 'empty') AS n_empty,
    count(*) FILTER (status NOT IN ('header', 'empty', 'accepted')) AS n_rejected,
    coalesce(max(len(header)), 0)::INT AS n_columns,
    coalesce(max(len([h FOR h IN header IF h != '' AND h NOT LIKE 'Unnamed%'])), 0)::INT AS n_named
FROM records GROUP BY source_table, file_id"""

MISSING_HEADERS = f"""
WITH {RECORDS_CTES},
files AS (SELECT DISTINCT source_table, file_id, coalesce(header, []) AS header FROM records),
needs AS (
    SELECT *, NOT list_contains(header, known) AS is_absent,
        CASE WHEN source_table = 'price_lines' THEN known NOT IN ('Address', 'Date', 'Bedroom2')
             WHEN known = 'Rooms' THEN list_contains(header, 'Bedroom2')
             WHEN known = 'Date' THEN list_contains(header, 'YearBuilt')
             ELSE known IN ('Price', 'Landsize', 'BuildingArea', 'Method', 'Type', 'SellerG',
                            'Regionname', 'CouncilArea') END AS is_required
    FROM (SELECT *, unnest({list(CSV_HEADERS.values())}) AS known FROM files)
)
SELECT source_table, file_id,
    coalesce(string_agg(known, ',' ORDER BY known) FILTER (is_absent AND is_required), '')
        AS absent_required,
    coalesce(string_agg(known, ',' ORDER BY known) FILTER (is_absent AND NOT is_required), '')
        AS absent_optional,
    NOT bool_or(is_absent AND is_required) AS has_required
FROM needs GROUP BY source_table, file_id"""
