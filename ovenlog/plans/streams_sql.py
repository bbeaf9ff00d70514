"""DuckDB queries that reproduce the final tables of the plans in :mod:`ovenlog.plans.streams`."""

from ovenlog.plans.common_sql import LOADED_ROWS, RATE, ROUTED_LINES, SUMS, YIELD
from ovenlog.plans.deliveries_sql import RECONCILIATION
from ovenlog.plans.quality_sql import BREACH_STATUS
from ovenlog.plans.uploads_sql import ROUTING_FLAGS

LANDED_FILES = f"""
SELECT file_id, file_path, count(*) AS n_lines,
       count(*) FILTER (line_no > 1 AND trim(line_text, ' ') <> '') AS n_data_lines
FROM ({ROUTING_FLAGS}) JOIN drop_lines USING (file_id) WHERE triggers_run GROUP BY ALL"""

DELIVERIES_PER_DAY_AND_STORE = f"""
WITH {LOADED_ROWS}
SELECT delivery_date, store_id, count(*) AS n_rows, count(file_id) AS rows_added,
       sum(qty_delivered)::BIGINT AS qty_delivered
FROM (SELECT * FROM store_deliveries UNION ALL BY NAME SELECT * FROM valid_deliveries) GROUP BY ALL"""

ENTRIES_AFTER_ARCHIVING = f"""
WITH {ROUTED_LINES}
SELECT DISTINCT file_id, if(target IS NULL, 'drop', 'archive') AS folder,
       coalesce(archive_name, e.file_path) AS final_name,
       (SELECT count(*) FROM drop_lines l WHERE l.file_id = e.file_id) AS n_lines
FROM drop_files e LEFT JOIN routed USING (file_id)"""

CURRENT_LIMITS = f"SELECT * EXCLUDE (is_eligible, sigma) FROM ({BREACH_STATUS})"

DAILY_YIELD = f"""
SELECT *, qty_produced - qty_defective AS qty_good, {YIELD} AS yield_pct
FROM (SELECT production_date, count(*) AS n_skus, {SUMS} FROM production_metrics GROUP BY production_date)"""

CURRENT_PERIOD = f"""
SELECT *, {RATE} AS defect_rate
FROM (
    SELECT sku, period_end, count(*) AS n_days, {SUMS}
    FROM (SELECT *, max(production_date) OVER () AS period_end FROM production_metrics)
    WHERE period_end - production_date <= 7 GROUP BY ALL)"""

OVERDELIVERIES = f"""
SELECT log_date, sku, has_production, qty_good, qty_delivered, -balance AS excess_qty
FROM ({RECONCILIATION}) WHERE status = 'over'"""

RUN_LOG = f"""
WITH {LOADED_ROWS},
files AS (
    SELECT DISTINCT file_id, 1 + (arrived_at >= '2025-12-08')::INT + (arrived_at >= '2025-12-15')::INT AS wave
    FROM routed
)
SELECT if(wave = 1, 1, 3)::BIGINT AS run_no, file_id, 'loaded' AS status,
       (SELECT count(*) FROM new_production WHERE file_id = files.file_id) AS production_added,
       (SELECT count(*) FROM valid_deliveries WHERE file_id = files.file_id) AS deliveries_added
FROM files
UNION ALL SELECT 2, file_id, 'failed', 0, 0 FROM files WHERE wave = 2"""
