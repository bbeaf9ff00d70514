"""DuckDB SQL equivalents of the plans in :mod:`ovenlog.plans.loads`."""

from ovenlog.plans.common_sql import (
    VALIDATED_LINES,
    LOADED_ROWS,
    RATE,
    SUMS,
    YIELD,
    breach_status_sql,
)
from ovenlog.plans.uploads_sql import DAY_FIRST_FILES, DUPLICATE_UPLOADS

# In arrival order, each file reserves one ID per line from its first data line to its last.
_ID_OFFSETS = """
id_offsets AS (
    SELECT file_id, target,
           sum(max(line_no) - min(line_no) + 1) OVER (PARTITION BY target ORDER BY arrived_at, file_id)::BIGINT
           - max(line_no) AS id_offset
    FROM data_lines GROUP BY file_id, target, arrived_at
)"""

STORED_ROW_COUNTS = """
SELECT 'production_metrics' AS table_name, count(*) AS n_rows FROM production_metrics
UNION ALL SELECT 'store_deliveries', count(*) FROM store_deliveries"""

MONTHLY_CONTROL_TOTALS = """
SELECT table_name, date_trunc('month', day)::DATE AS month_start, count(*) AS n_rows,
       count(DISTINCT sku) AS n_skus, min(id) AS min_id, max(id) AS max_id, sum(qty)::BIGINT AS units
FROM (
    SELECT 'production_metrics', production_date, sku, id, qty_produced FROM production_metrics
    UNION ALL SELECT 'store_deliveries', delivery_date, sku, id, qty_delivered FROM store_deliveries
) AS stored(table_name, day, sku, id, qty)
GROUP BY ALL"""

EXPORTED_ROWS = """
SELECT 'production_log' AS log_name, production_date AS log_date, sku, category, NULL AS store_id,
       qty_produced, qty_defective, NULL AS qty_delivered
FROM production_metrics
UNION ALL
SELECT 'delivery_log', delivery_date, sku, NULL, store_id, NULL, NULL, qty_delivered FROM store_deliveries"""

QUARANTINED_LINES = f"""
WITH {VALIDATED_LINES}
SELECT file_id, line_no, target, reject_reason, line_text FROM checked WHERE reject_reason IS NOT NULL"""

LEDGER = f"""
WITH {LOADED_ROWS},
inserted AS (
    SELECT file_id, line_no, 'production' AS target, true AS went_in FROM new_production
    UNION ALL SELECT file_id, line_no, 'delivery', true FROM valid_deliveries
)
SELECT file_id, target, count(line_no) AS rows_read, count(went_in) AS rows_inserted,
       count(line_no) FILTER (went_in IS NULL AND reject_reason IS NULL) AS rows_duplicate,
       count(reject_reason) AS rows_rejected, routed.archive_name
FROM routed LEFT JOIN checked USING (file_id, target) LEFT JOIN inserted USING (file_id, target, line_no)
GROUP BY ALL"""

LOADED_PRODUCTION = f"""
WITH {LOADED_ROWS}, {_ID_OFFSETS}
SELECT production_date, sku,
       coalesce(id, (SELECT coalesce(max(id), 0) FROM production_metrics) + id_offset + line_no) AS id,
       category, qty_produced, qty_defective, file_id, line_no
FROM loaded LEFT JOIN (SELECT * FROM id_offsets WHERE target = 'production') USING (file_id)"""

APPENDED_DELIVERIES = f"""
WITH {LOADED_ROWS}, {_ID_OFFSETS}
SELECT file_id, line_no, (SELECT coalesce(max(id), 0) FROM store_deliveries) + id_offset + line_no AS id,
       delivery_date, sku, store_id, qty_delivered
FROM valid_deliveries JOIN id_offsets USING (file_id) WHERE target = 'delivery'"""

CORRECTED_PRODUCTION = f"""
WITH {LOADED_ROWS},
latest AS (
    SELECT * FROM valid_production QUALIFY 1 = row_number() OVER (
        PARTITION BY production_date, sku ORDER BY arrived_at DESC, file_id DESC, line_no DESC)
)
SELECT production_date, sku, coalesce(n.category, s.category) AS category,
       coalesce(n.qty_produced, s.qty_produced) AS qty_produced,
       coalesce(n.qty_defective, s.qty_defective) AS qty_defective,
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN n.category <> s.category OR n.qty_produced <> s.qty_produced
                 OR n.qty_defective <> s.qty_defective THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       s.id AS stored_id
FROM production_metrics s FULL JOIN latest n USING (production_date, sku)"""

SKU_STANDINGS = f"""
WITH {LOADED_ROWS},
last_day AS (
    SELECT *, row_number() OVER (ORDER BY {RATE} DESC NULLS LAST, sku) AS report_rank
    FROM loaded WHERE production_date = (SELECT max(production_date) FROM loaded)
)
SELECT sku, n_points, (SELECT count(*) FROM new_production n WHERE n.sku = s.sku) AS rows_added,
       latest_date, latest_defect, ucl, is_breached, (SELECT max(production_date) FROM loaded) AS report_date,
       (SELECT {YIELD} FROM (SELECT {SUMS} FROM last_day)) AS yield_pct, report_rank
FROM {breach_status_sql("loaded")} s LEFT JOIN last_day USING (sku)"""

ROWS_AFTER_RESTART = f"""
WITH {LOADED_ROWS},
first_run AS (SELECT * FROM loaded WHERE arrived_at IS NULL OR arrived_at < '2025-12-15'),
alerts AS (
    SELECT sku, latest_date FROM {breach_status_sql("first_run")} WHERE is_breached
    UNION SELECT sku, latest_date FROM {breach_status_sql("loaded")} WHERE is_breached
),
reports AS (
    SELECT run, production_date, sum(qty_produced - qty_defective) AS good
    FROM (SELECT 1 AS run, * FROM first_run UNION ALL SELECT 2, * FROM loaded)
    GROUP BY run, production_date QUALIFY production_date = max(production_date) OVER (PARTITION BY run)
)
SELECT table_name, row_date, count(*) AS n_rows, sum(qty)::BIGINT AS units
FROM (
    SELECT 'production', production_date, qty_produced FROM loaded
    UNION ALL SELECT 'deliveries', delivery_date, qty_delivered FROM store_deliveries
    UNION ALL SELECT 'deliveries', delivery_date, qty_delivered FROM valid_deliveries
    UNION ALL SELECT 'alerts', latest_date, NULL FROM alerts
    UNION ALL SELECT 'reports', production_date, arg_max(good, run) FROM reports GROUP BY production_date
) AS written(table_name, row_date, qty)
GROUP BY ALL"""

WITHDRAWN_ROWS = f"""
WITH withdrawn AS (
    SELECT first_file_id AS file_id FROM ({DUPLICATE_UPLOADS}) UNION SELECT file_id FROM ({DAY_FIRST_FILES})
),
{LOADED_ROWS},
removed AS (SELECT * FROM new_production SEMI JOIN withdrawn USING (file_id))
SELECT 'production' AS target, file_id, line_no, 'removed' AS action, production_date AS log_date, sku,
       qty_produced AS qty
FROM removed
UNION ALL
SELECT 'delivery', file_id, line_no, 'removed', delivery_date, sku, qty_delivered
FROM valid_deliveries SEMI JOIN withdrawn USING (file_id)
UNION ALL
SELECT 'production', file_id, line_no, 'restored', production_date, sku, qty_produced
FROM valid_production ANTI JOIN withdrawn USING (file_id) SEMI JOIN removed USING (production_date, sku)
QUALIFY row_number() OVER (PARTITION BY production_date, sku ORDER BY arrived_at, file_id, line_no) = 1"""

# Totals that compaction must preserve. File counts cannot be expressed in SQL.
MONTHLY_LOADED_UNITS = f"""
WITH {LOADED_ROWS}
SELECT table_name, date_trunc('month', day)::DATE AS month_start, count(*) AS n_rows, sum(qty)::BIGINT AS units
FROM (
    SELECT 'production_metrics', production_date, qty_produced FROM loaded
    UNION ALL SELECT 'store_deliveries', delivery_date, qty_delivered FROM store_deliveries
    UNION ALL SELECT 'store_deliveries', delivery_date, qty_delivered FROM valid_deliveries
) AS stored(table_name, day, qty)
GROUP BY ALL"""
