"""DuckDB equivalents of the plans in :mod:`ovenlog.plans.uploads`."""

from ovenlog.plans.common_sql import VALIDATED_LINES, LOADED_ROWS, ROUTED_LINES

ROUTING_FLAGS = """
SELECT file_id, file_path,
       is_file AND file_path GLOB '*[Pp]roduction*.csv' AS is_production,
       is_file AND file_path GLOB '*[Dd]elivery*.csv' AS is_delivery,
       is_file AND file_path GLOB '*.[cC][sS][vV]' AS triggers_run
FROM (SELECT *, NOT is_directory AND NOT contains(file_path, '/') AS is_file FROM drop_files)"""

RAW_PRODUCTION_FIELDS = f"""
WITH {VALIDATED_LINES}
SELECT file_id, line_no, f[1] AS date_raw, f[2] AS sku, f[3] AS category, f[4] AS produced_raw,
       f[5] AS defective_raw, CASE WHEN NOT fits THEN line_text END AS corrupt_line
FROM checked WHERE target = 'production'"""

RAW_DELIVERY_FIELDS = f"""
WITH {VALIDATED_LINES}
SELECT file_id, line_no, f[1] AS date_raw, f[2] AS sku, f[3] AS store_id, f[4] AS delivered_raw,
       CASE WHEN NOT fits THEN line_text END AS corrupt_line
FROM checked WHERE target = 'delivery'"""

PARSED_DATES = f"""
WITH {VALIDATED_LINES}
SELECT file_id, line_no, f[1] AS date_raw, parsed_date FROM checked WHERE fits"""

DATES_WITH_TIMES = rf"""
WITH {VALIDATED_LINES}
SELECT file_id, line_no, f[1] AS date_raw, date_text, parsed_date
FROM checked WHERE regexp_matches(trim(f[1], ' '), '[ T]\d\d?:\d\d')"""

NEW_PRODUCTION_ROWS = f"""
WITH {LOADED_ROWS}
SELECT production_date, sku, category, qty_produced, qty_defective, file_id, line_no FROM new_production"""

CONSECUTIVE_IDS = f"""
WITH {LOADED_ROWS}
SELECT target, file_id, line_no,
       coalesce(last_id, 0) + row_number() OVER (PARTITION BY target ORDER BY arrived_at, file_id, line_no) AS id
FROM (
    SELECT *, 'production' AS target, (SELECT max(id) FROM production_metrics) AS last_id FROM new_production
    UNION ALL BY NAME
    SELECT *, 'delivery' AS target, (SELECT max(id) FROM store_deliveries) AS last_id FROM valid_deliveries)"""

IGNORED_CORRECTIONS = f"""
WITH {LOADED_ROWS}
SELECT v.file_id, v.line_no, production_date, sku, v.category, v.qty_produced, v.qty_defective,
       k.category AS kept_category, k.qty_produced AS kept_produced, k.qty_defective AS kept_defective,
       k.file_id AS kept_file_id
FROM valid_production v JOIN loaded k USING (production_date, sku)
WHERE v.category <> k.category OR v.qty_produced <> k.qty_produced OR v.qty_defective <> k.qty_defective"""

DUPLICATE_UPLOADS = f"""
WITH {ROUTED_LINES},
contents AS (
    SELECT DISTINCT file_id, file_path, arrived_at, list(line_text ORDER BY line_no) AS content
    FROM data_lines GROUP BY file_id, file_path, arrived_at, target
)
SELECT file_id, file_path,
       first(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id) AS first_file_id,
       len(content) AS n_lines
FROM contents QUALIFY file_id <> first_file_id"""

UPLOAD_LATENESS = f"""
WITH {VALIDATED_LINES}
SELECT target, arrived_at::DATE AS arrival_date, count(DISTINCT file_id) AS n_files, count(*) AS n_rows,
       count(*) FILTER (delay > 0) AS late_rows, count(*) FILTER (delay < 0) AS future_rows,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM (SELECT *, arrived_at::DATE - parsed_date AS delay FROM checked WHERE reject_reason IS NULL)
GROUP BY ALL"""

DAY_FIRST_FILES = rf"""
WITH {VALIDATED_LINES}
SELECT file_id, count(*) FILTER (a > 12) AS day_first_rows, count(*) FILTER (b > 12) AS month_first_rows,
       count(*) FILTER (a <= 12 AND b <= 12 AND a <> b) AS suspect_rows
FROM (
    SELECT file_id, try_cast(split_part(date_text, '/', 1) AS INT) AS a,
           try_cast(split_part(date_text, '/', 2) AS INT) AS b
    FROM checked WHERE reject_reason IS NULL AND date_text SIMILAR TO '\d\d?/\d\d?/\d\d\d\d')
GROUP BY file_id HAVING day_first_rows > 0"""
