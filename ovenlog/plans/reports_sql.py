"""DuckDB equivalents of the plans in :mod:`ovenlog.plans.reports`, using their default parameters."""

from ovenlog.plans.common_sql import RATE, RATED, SUMS, YIELD


def _working_days_sql(weeks: int) -> str:
    return f"""(
    SELECT DATE '2025-06-02' + n::INT AS work_date FROM range({7 * weeks}) AS days(n) WHERE isodow(work_date) < 7)"""


DAILY_REPORT = f"""
WITH {RATED},
day AS (SELECT * FROM rated WHERE production_date = (SELECT max(production_date) FROM rated)),
totals AS (
    SELECT production_date, qty_produced - qty_defective AS total_good, {YIELD} AS yield_pct
    FROM (SELECT production_date, {SUMS} FROM day GROUP BY production_date)
)
SELECT production_date AS report_date, sku, '📊 Daily Commissary Report - ' || production_date AS subject,
       total_good, yield_pct, printf('%,d', total_good) AS good_label,
       printf('%.1f%%', yield_pct) AS yield_label, replace(sku, 'SKU_', '') AS sku_name, qty_produced,
       rate AS defect_rate, printf('%,d', qty_produced) AS produced_label, printf('%.1f%%', rate) AS rate_label,
       row_number() OVER (ORDER BY rate DESC NULLS LAST, sku) AS worst_rank,
       row_number() OVER (ORDER BY rate NULLS LAST, sku) AS rate_rank,
       row_number() OVER (ORDER BY qty_produced, sku) AS volume_rank
FROM day JOIN totals USING (production_date)"""

REPORT_HISTORY = f"""
WITH {RATED}
SELECT production_date AS report_date, n_skus, qty_produced AS total_produced, qty_defective AS total_defective,
       qty_produced - qty_defective AS total_good, {YIELD} AS yield_pct, worst_first[:10] AS worst_skus
FROM (
    SELECT production_date, count(*) AS n_skus, {SUMS},
           list(sku ORDER BY rate + 0 DESC NULLS LAST, sku) AS worst_first
    FROM rated GROUP BY production_date)"""

WEEKLY_SKU_TREND = f"""
WITH weeks AS (
    SELECT *, {RATE} AS defect_rate,
           row_number() OVER (PARTITION BY week_start ORDER BY defect_rate DESC NULLS LAST, sku) AS worst_rank
    FROM (
        SELECT sku, date_trunc('week', production_date)::DATE AS week_start, count(*) AS n_days, {SUMS}
        FROM production_metrics GROUP BY ALL)
)
SELECT w.*, p.defect_rate AS previous_rate, p.worst_rank AS previous_rank
FROM weeks w LEFT JOIN weeks p ON p.sku = w.sku AND p.week_start = w.week_start - 7"""

CATEGORY_ROLLUP = f"""
SELECT CASE WHEN category IS NULL THEN if(month_start IS NULL, 'total', 'month')
            ELSE if(month_start IS NULL, 'category', 'category_month') END AS grain,
       *, {RATE} AS defect_rate, {YIELD} AS yield_pct
FROM (
    SELECT category, date_trunc('month', production_date)::DATE AS month_start,
           count(DISTINCT sku) AS n_skus, {SUMS}
    FROM production_metrics GROUP BY CUBE (category, month_start) HAVING count(*) > 0)"""

RUNNING_TOTALS = """
SELECT sku, production_date, sum(qty_produced) OVER to_date::BIGINT AS running_produced,
       sum(qty_defective) OVER to_date::BIGINT AS running_defective,
       (running_defective / nullif(running_produced, 0)) * 100 AS running_rate
FROM production_metrics WINDOW to_date AS (PARTITION BY sku ORDER BY production_date)"""

DEFECT_PARETO = """
SELECT sku, units::BIGINT AS qty_defective, row_number() OVER ranked AS defect_rank,
       100 * units / sum(units) OVER () AS share_pct,
       100 * sum(units) OVER ranked / sum(units) OVER () AS cumulative_pct,
       5 * (sum(units) OVER ranked - units) < 4 * sum(units) OVER () AS is_vital
FROM (SELECT sku, sum(qty_defective) AS units FROM production_metrics GROUP BY sku HAVING units > 0)
WINDOW ranked AS (ORDER BY units DESC, sku)"""

PLAN_ATTAINMENT = f"""
SELECT sku, month_start, n_days, qty_produced, qty_defective, avg_vol * n_days AS planned_qty,
       (qty_produced / nullif(planned_qty, 0)) * 100 AS attainment_pct,
       CASE WHEN avg_vol IS NOT NULL THEN off_plan END AS days_off_plan,
       qty_produced * defect_rate AS expected_defective
FROM (
    SELECT sku, avg_vol, defect_rate, date_trunc('month', production_date)::DATE AS month_start,
           count(*) AS n_days, {SUMS},
           count(*) FILTER (20 * qty_produced < 17 * avg_vol OR 20 * qty_produced > 23 * avg_vol) AS off_plan
    FROM production_metrics JOIN products USING (sku) GROUP BY ALL)"""

CALENDAR_COVERAGE = f"""
SELECT work_date, row_number() OVER (ORDER BY work_date) AS day_no,
       (SELECT count(*) FROM production_metrics WHERE production_date = work_date) AS production_rows,
       (SELECT count(*) FROM store_deliveries WHERE delivery_date = work_date) AS delivery_rows
FROM {_working_days_sql(29)}"""

PRODUCTION_GRID = f"""
SELECT work_date, g.sku, g.category, id IS NOT NULL AS is_logged, qty_produced, qty_defective
FROM (SELECT *, unnest((SELECT list(work_date) FROM {_working_days_sql(26)})) AS work_date FROM products) g
LEFT JOIN production_metrics p ON p.sku = g.sku AND production_date = work_date"""

PRODUCTION_GAPS = """
WITH steps AS (
    SELECT sku, production_date, lead(production_date) OVER (PARTITION BY sku ORDER BY production_date) AS next
    FROM production_metrics
),
skipped AS (SELECT *, production_date + unnest(range(1, next - production_date))::INT AS day FROM steps)
SELECT sku, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM skipped WHERE isodow(day) < 7 GROUP BY sku, production_date"""

CATALOG_MISMATCHES = """
SELECT issue, item, count(day) AS n_rows, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT 'unlisted_sku_produced', sku, production_date FROM production_metrics ANTI JOIN products USING (sku)
    UNION ALL
    SELECT 'unlisted_sku_delivered', sku, delivery_date FROM store_deliveries ANTI JOIN products USING (sku)
    UNION ALL
    SELECT 'unlisted_store', store_id, delivery_date FROM store_deliveries ANTI JOIN stores USING (store_id)
    UNION ALL
    SELECT 'wrong_category', sku, production_date
    FROM production_metrics m JOIN products p USING (sku) WHERE m.category <> p.category
    UNION ALL SELECT 'never_produced', sku, NULL FROM products ANTI JOIN production_metrics USING (sku)
    UNION ALL SELECT 'never_served', store_id, NULL FROM stores ANTI JOIN store_deliveries USING (store_id)
) AS offences(issue, item, day)
GROUP BY ALL"""

IMPLAUSIBLE_QUANTITIES = """
SELECT * FROM (
    SELECT 'production_metrics' AS table_name, id, production_date AS row_date, sku,
           CASE WHEN least(qty_produced, qty_defective) < 0 THEN 'negative'
                WHEN qty_defective > qty_produced THEN 'defective_above_produced'
                WHEN qty_produced = 0 THEN 'zero' END AS issue
    FROM production_metrics
    UNION ALL
    SELECT 'store_deliveries', id, delivery_date, sku,
           CASE WHEN qty_delivered < 0 THEN 'negative' WHEN qty_delivered = 0 THEN 'zero' END
    FROM store_deliveries)
WHERE issue IS NOT NULL"""
