"""DuckDB reference queries for the plans in :mod:`ovenlog.plans.dashboard`, using their default parameters."""

from ovenlog.plans.common_sql import RATE, SUMS, YIELD

_ROWS = "SELECT production_date, sku, category, qty_produced, qty_defective FROM production_metrics"
_POINT_NO = "row_number() OVER (PARTITION BY sku ORDER BY production_date) AS point_no"
_GOOD_LABEL = "CASE WHEN qty_good < 1000 THEN qty_good::VARCHAR ELSE printf('%.1fk', qty_good / 1000) END"
_VOLUME_RANK = "row_number() OVER (ORDER BY qty_produced, sku) AS volume_rank"
_DEFECTIVE_RANK = "row_number() OVER (ORDER BY qty_defective, sku) AS defective_rank"
_RATE_RANK = "row_number() OVER (ORDER BY defect_rate NULLS LAST, sku) AS rate_rank"


def _sku_totals_sql(source_query: str) -> str:
    return f"(SELECT *, {RATE} AS defect_rate FROM (SELECT sku, {SUMS} FROM ({source_query}) GROUP BY sku))"


def _yield_headline_sql(source_query: str) -> str:
    return f"""
SELECT *, qty_produced - qty_defective AS qty_good, {YIELD} AS yield_pct,
       {_GOOD_LABEL} AS good_label, printf('%.1f%%', yield_pct) AS yield_label
FROM (SELECT production_date, {SUMS} FROM ({source_query}) GROUP BY production_date)"""


def _reject_table_sql(source_query: str) -> str:
    return f"""
SELECT *, printf('%.1f%%', defect_rate) AS rate_label,
       row_number() OVER (ORDER BY defect_rate DESC NULLS LAST, sku) AS worst_rank
FROM {_sku_totals_sql(source_query)}"""


ANNOTATED_LOG = f"""
SELECT production_date, sku, replace(sku, 'SKU_', '') AS sku_name, category, qty_produced, qty_defective,
       qty_produced - qty_defective AS qty_good, {RATE} AS defect_rate, {_POINT_NO}
FROM production_metrics"""

GOOD_UNITS = "SELECT production_date, sku, qty_produced - qty_defective AS qty_good FROM production_metrics"

ROW_RATES = (
    f"SELECT production_date, sku, {RATE} AS defect_rate FROM production_metrics"
)

CHRONOLOGICAL_ORDER = """
SELECT production_date, sku, id, row_number() OVER (ORDER BY production_date, sku) AS row_no
FROM production_metrics"""

BUSIEST_SKU_HISTORY = f"""
SELECT sku, production_date, {RATE} AS defect_pct, {_POINT_NO}
FROM production_metrics
WHERE sku = (SELECT sku FROM production_metrics GROUP BY sku ORDER BY sum(qty_produced) DESC, sku LIMIT 1)"""

DISTINCT_SKUS = "SELECT sku, row_number() OVER (ORDER BY sku) AS sku_rank FROM production_metrics GROUP BY sku"

SKU_NAMES = (
    "SELECT DISTINCT sku, replace(sku, 'SKU_', '') AS sku_name FROM production_metrics"
)

DATE_BOUNDS = """
SELECT min(production_date) AS min_date, max(production_date) AS max_date,
       greatest(max_date - 7, min_date) AS default_start,
       strftime(max_date, '%Y-%m-%d') AS iso_label, strftime(max_date, '%B %d, %Y') AS day_label,
       strftime(default_start, '%b %d to ') || strftime(max_date, '%b %d, %Y') AS period_label
FROM production_metrics HAVING count(*) > 0"""

DATE_LABELS = """
SELECT DISTINCT production_date, strftime(production_date, '%Y-%m-%d') AS iso_label,
       strftime(production_date, '%B %d, %Y') AS day_label,
       strftime(production_date - 7, '%b %d to ') || strftime(production_date, '%b %d, %Y') AS period_label
FROM production_metrics"""

NUMBER_LABELS = f"""
SELECT production_date, sku, printf('%,d', qty_produced) AS produced_label, {_GOOD_LABEL} AS good_label,
       printf('%.1f%%', {RATE}) AS rate_label
FROM (SELECT *, qty_produced - qty_defective AS qty_good FROM production_metrics)"""

ROWS_OF_SKUS = f"{_ROWS} WHERE sku IN (SELECT sku FROM products WHERE category IN ('Bread', 'Pastry'))"
ROWS_ON_DAY = f"{ROWS_OF_SKUS} AND production_date = '2025-10-15'"
ROWS_IN_PERIOD = (
    f"{ROWS_OF_SKUS} AND production_date BETWEEN '2025-09-15' AND '2025-10-20'"
)
ROWS_UP_TO_DAY = f"{ROWS_OF_SKUS} AND production_date <= '2025-10-15'"
ROWS_ON_LATEST_DAY = f"{_ROWS} WHERE production_date = (SELECT max(production_date) FROM production_metrics)"

LATEST_DAY_YIELD = _yield_headline_sql(ROWS_ON_LATEST_DAY)
SELECTED_DAY_YIELD = _yield_headline_sql(ROWS_ON_DAY)
WORST_SKUS = _reject_table_sql(ROWS_ON_LATEST_DAY)
REJECT_TABLE = _reject_table_sql(ROWS_ON_DAY)

DAILY_SKU_SUMMARY = (
    f"SELECT *, {_VOLUME_RANK}, {_RATE_RANK} FROM {_sku_totals_sql(ROWS_ON_DAY)}"
)
PERIOD_SKU_SUMMARY = (
    f"SELECT *, {_VOLUME_RANK}, {_RATE_RANK} FROM {_sku_totals_sql(ROWS_IN_PERIOD)}"
)
CUMULATIVE_SKU_SUMMARY = f"SELECT *, {_VOLUME_RANK}, {_DEFECTIVE_RANK}, {_RATE_RANK} FROM {_sku_totals_sql(ROWS_UP_TO_DAY)}"

DASHBOARD_VIEWS = f"""
WITH bounds AS ({DATE_BOUNDS}),
views AS (
    SELECT 'day' AS view_name, max_date AS first_date, max_date AS last_date FROM bounds
    UNION ALL SELECT 'period', default_start, max_date FROM bounds
    UNION ALL SELECT 'cumulative', min_date, max_date FROM bounds
),
totals AS (
    SELECT view_name, sku, first_date, last_date, {SUMS}
    FROM production_metrics JOIN views ON production_date BETWEEN first_date AND last_date GROUP BY ALL
)
SELECT *, qty_produced - qty_defective AS qty_good, {RATE} AS defect_rate,
       row_number() OVER (PARTITION BY view_name ORDER BY qty_produced, sku) AS volume_rank,
       row_number() OVER (PARTITION BY view_name ORDER BY defect_rate NULLS LAST, sku) AS rate_rank,
       CASE WHEN view_name = 'cumulative'
            THEN row_number() OVER (PARTITION BY view_name ORDER BY qty_defective, sku) END AS defective_rank,
       CASE WHEN view_name = 'day' THEN (SELECT yield_pct FROM ({LATEST_DAY_YIELD})) END AS yield_pct
FROM totals"""

VOLUME_RANKING = (
    f"SELECT view_name, sku, qty_produced, volume_rank FROM ({DASHBOARD_VIEWS})"
)
DEFECT_RATE_RANKING = (
    f"SELECT view_name, sku, defect_rate, rate_rank FROM ({DASHBOARD_VIEWS})"
)
DEFECTIVE_UNITS_RANKING = (
    f"SELECT sku, qty_defective, {_DEFECTIVE_RANK} FROM {_sku_totals_sql(_ROWS)}"
)
