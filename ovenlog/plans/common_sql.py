"""Common table expressions (CTEs) shared by the DuckDB reference queries, for use in a ``WITH`` clause."""

# ``routed``: files with their targets. ``data_lines``: their non-blank lines, excluding the header.
ROUTED_LINES = """
routed AS (
    SELECT file_id, file_path, arrived_at, target, width,
           file_path[:-5] || strftime(arrived_at, '_%Y%m%d_%H%M%S.csv') AS archive_name
    FROM drop_files
    JOIN (VALUES ('production', '*[Pp]roduction*.csv', 5), ('delivery', '*[Dd]elivery*.csv', 4))
        AS targets(target, name_glob, width) ON file_path GLOB name_glob
    WHERE NOT is_directory AND NOT contains(file_path, '/')
),
data_lines AS (
    SELECT * FROM routed JOIN drop_lines USING (file_id) WHERE line_no > 1 AND trim(line_text, ' ') <> ''
)"""

# ``checked``: data lines with their fields ``f``, parsed date, quantities ``q`` and reject reason.
VALIDATED_LINES = ROUTED_LINES + r""",
split AS (
    SELECT *, len(fields) = width AS fits, [
        CASE WHEN len(fields) = width AND x NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN x END
        FOR x IN fields] AS f
    FROM (
        SELECT *, [
            CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM data_lines)
),
date_parts AS (
    SELECT *, regexp_replace(trim(f[1], ' '), '[ T]\d\d?:\d\d.*', '', 's') AS date_text FROM split
),
typed AS (
    SELECT *,
        coalesce(
            CASE WHEN date_text SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(date_text, '%Y-%m-%d') END,
            CASE WHEN date_text SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(date_text, '%m/%d/%Y') END,
            CASE WHEN date_text SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(date_text, '%d/%m/%Y') END,
            CASE WHEN date_text SIMILAR TO '\d\d?/\d\d?/\d\d'
                 THEN try_strptime(date_text[:-3] || '20' || date_text[-2:], '%m/%d/%Y') END,
            CASE WHEN date_text SIMILAR TO '\d{4}/\d\d?/\d\d?' THEN try_strptime(date_text, '%Y/%m/%d') END,
            CASE WHEN date_text SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(date_text, '%m-%d-%Y') END,
            CASE WHEN date_text SIMILAR TO '\d\d?-[A-Za-z]{3}-\d{4}' THEN try_strptime(date_text, '%d-%b-%Y') END,
            CASE WHEN date_text SIMILAR TO '\d\d?-[A-Za-z]{3}-\d\d'
                 THEN try_strptime(date_text[:-3] || '20' || date_text[-2:], '%d-%b-%Y') END,
            CASE WHEN date_text SIMILAR TO '[A-Za-z]{3} \d\d?, \d{4}' THEN try_strptime(date_text, '%b %d, %Y') END,
            CASE WHEN date_text SIMILAR TO '[A-Za-z]+ \d\d?, \d{4}' THEN try_strptime(date_text, '%B %d, %Y') END,
            CASE WHEN date_text SIMILAR TO '\d{8}' THEN try_strptime(date_text, '%Y%m%d') END
        )::DATE AS any_year,
        CASE WHEN year(any_year) > 0 THEN any_year END AS parsed_date,
        [CASE WHEN x SIMILAR TO ' *[+-]?\d+(\.0+)? *' THEN try_cast(split_part(trim(x, ' '), '.', 1) AS BIGINT) END
         FOR x IN f[4:]] AS q
    FROM date_parts
),
checked AS MATERIALIZED (
    SELECT *, CASE WHEN NOT fits THEN 'bad_width'
                   WHEN list_count(f) < width THEN 'missing_field'
                   WHEN parsed_date IS NULL THEN 'bad_date'
                   WHEN list_count(q) < len(q) THEN 'bad_quantity' END AS reject_reason
    FROM typed
)"""

# ``valid_*``: each log's valid rows. ``new_production``: rows to insert. ``loaded``: the table after the load.
LOADED_ROWS = (
    VALIDATED_LINES
    + """,
valid_production AS (
    SELECT arrived_at, file_id, line_no, parsed_date AS production_date, f[2] AS sku, f[3] AS category,
           q[1] AS qty_produced, q[2] AS qty_defective
    FROM checked WHERE target = 'production' AND reject_reason IS NULL
),
valid_deliveries AS (
    SELECT arrived_at, file_id, line_no, parsed_date AS delivery_date, f[2] AS sku, f[3] AS store_id,
           q[1] AS qty_delivered
    FROM checked WHERE target = 'delivery' AND reject_reason IS NULL
),
new_production AS (
    SELECT * FROM valid_production ANTI JOIN production_metrics USING (production_date, sku)
    QUALIFY row_number() OVER (PARTITION BY production_date, sku ORDER BY arrived_at, file_id, line_no) = 1
),
loaded AS (SELECT * FROM production_metrics UNION ALL BY NAME SELECT * FROM new_production)"""
)

RATE = "(qty_defective / nullif(qty_produced, 0)) * 100"
YIELD = "CASE WHEN qty_produced > 0 THEN ((qty_produced - qty_defective) / qty_produced) * 100 ELSE 0 END"
SUMS = "sum(qty_produced)::BIGINT AS qty_produced, sum(qty_defective)::BIGINT AS qty_defective"

# ``rated``: the stored production rows with their defect rate.
RATED = f"rated AS (SELECT *, {RATE} AS rate FROM production_metrics)"


def breach_status_sql(production: str) -> str:
    """Build a subquery computing each SKU's control limits and breach flag from a production table or subquery."""
    return f"""(
    SELECT *, coalesce(latest_defect > ucl, false) AS is_breached
    FROM (
        SELECT sku, count(*) AS n_points, n_points >= 10 AS is_eligible,
               CASE WHEN is_eligible THEN if(min(rate) = max(rate), min(rate), avg(rate)) END AS mean_defect,
               CASE WHEN is_eligible AND count(rate) > 1
                    THEN if(min(rate) = max(rate), 0, stddev_samp(rate)) END AS sigma,
               mean_defect + 3 * sigma AS ucl,
               max(production_date) AS latest_date, arg_max_null(rate, production_date) AS latest_defect
        FROM (SELECT *, {RATE} AS rate FROM {production}) GROUP BY sku))"""


# ``status``: breach status per stored SKU. ``points``: rows with both a defect rate and a control limit.
CHARTED_POINTS = f"""{RATED},
status AS {breach_status_sql("production_metrics")},
points AS (
    SELECT rated.*, mean_defect, sigma, ucl, row_number() OVER (PARTITION BY sku ORDER BY production_date) AS t
    FROM rated JOIN status USING (sku) WHERE rate IS NOT NULL AND ucl IS NOT NULL
)"""
