"""DuckDB SQL equivalents of the plans in :mod:`ovenlog.plans.deliveries`."""

from ovenlog.plans.common_sql import CHARTED_POINTS, RATE

STORE_ALLOCATIONS = """
SELECT production_date AS delivery_date, sku, store_id, (good - place) // n_stores + 1 AS qty_delivered
FROM (SELECT *, qty_produced - qty_defective AS good FROM production_metrics)
JOIN (
    SELECT store_id, row_number() OVER (ORDER BY store_no, store_id) AS place, count(*) OVER () AS n_stores
    FROM stores) ON place <= good"""

RECONCILIATION = """
SELECT log_date, sku, good IS NOT NULL AS has_production, coalesce(n, 0) AS n_deliveries,
       coalesce(good, 0) AS qty_good, coalesce(sent, 0)::BIGINT AS qty_delivered,
       qty_good - qty_delivered AS balance, ['over', 'balanced', 'under'][sign(balance) + 2] AS status
FROM (SELECT production_date AS log_date, sku, qty_produced - qty_defective AS good FROM production_metrics)
FULL JOIN (
    SELECT delivery_date AS log_date, sku, count(*) AS n, sum(qty_delivered) AS sent
    FROM store_deliveries GROUP BY ALL) USING (log_date, sku)"""

DUPLICATE_DELIVERIES = """
SELECT delivery_date, sku, store_id, qty_delivered, count(*) AS n_copies, min(id) AS first_id,
       max(id) AS last_id, sum(qty_delivered)::BIGINT - qty_delivered AS excess_qty
FROM store_deliveries GROUP BY delivery_date, sku, store_id, qty_delivered HAVING n_copies > 1"""

STOCK_BALANCE = f"""
WITH stock AS (
    SELECT *, sum(balance) OVER (PARTITION BY sku ORDER BY log_date)::BIGINT AS closing_stock
    FROM ({RECONCILIATION})
),
runs AS (SELECT *, count(*) FILTER (closing_stock >= 0) OVER (PARTITION BY sku ORDER BY log_date) AS run FROM stock)
SELECT sku, log_date, qty_good, qty_delivered, closing_stock,
       CASE WHEN closing_stock < 0
            THEN min(log_date) FILTER (closing_stock < 0) OVER (PARTITION BY sku, run) END AS short_since
FROM runs"""

FIFO_MATCHES = """
WITH made AS (
    SELECT sku, production_date, qty_produced - qty_defective AS units,
           sum(units) OVER (PARTITION BY sku ORDER BY production_date) AS upto
    FROM production_metrics WHERE qty_produced > qty_defective
),
sent AS (
    SELECT *, sum(units) OVER (PARTITION BY sku ORDER BY delivery_date) AS upto
    FROM (
        SELECT sku, delivery_date, sum(qty_delivered) AS units
        FROM store_deliveries WHERE qty_delivered > 0 GROUP BY ALL)
)
SELECT sku, production_date, delivery_date,
       (least(m.upto, s.upto) - greatest(m.upto - m.units, s.upto - s.units))::BIGINT AS qty_matched,
       delivery_date - production_date AS age_days
FROM made m JOIN sent s USING (sku) WHERE qty_matched > 0"""

LOT_TRACE = f"""
SELECT d.id AS delivery_id, delivery_date, d.sku, store_id, l.id AS lot_id, production_date AS lot_date,
       delivery_date - production_date AS age_days, {RATE} AS lot_defect_rate
FROM store_deliveries d
ASOF LEFT JOIN (SELECT * FROM production_metrics WHERE qty_produced > qty_defective) l
    ON d.sku = l.sku AND delivery_date >= production_date"""

RECALL_LIST = f"""
WITH {CHARTED_POINTS}
SELECT t.sku, lot_date, t.store_id, rate AS defect_rate, count(*) AS n_deliveries,
       sum(qty_delivered)::BIGINT AS qty_delivered, max(t.delivery_date) AS last_delivery
FROM ({LOT_TRACE}) t JOIN points p ON p.id = lot_id JOIN store_deliveries d ON d.id = delivery_id
WHERE rate > ucl AND qty_delivered > 0 GROUP BY ALL"""

STORE_SCORECARD = """
WITH top AS (
    SELECT store_id, sku AS top_sku FROM store_deliveries GROUP BY store_id, sku
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY sum(qty_delivered) DESC, sku) = 1
)
SELECT store_id, store_no IS NOT NULL AS is_listed, count(id) AS n_deliveries,
       count(DISTINCT delivery_date) AS n_days, count(DISTINCT sku) AS n_skus,
       coalesce(sum(qty_delivered), 0)::BIGINT AS qty_delivered,
       100 * coalesce(sum(qty_delivered), 0) / (SELECT nullif(sum(qty_delivered), 0) FROM store_deliveries)
           AS share_pct,
       top_sku
FROM stores FULL JOIN store_deliveries USING (store_id) LEFT JOIN top USING (store_id)
GROUP BY store_id, store_no, top_sku"""
