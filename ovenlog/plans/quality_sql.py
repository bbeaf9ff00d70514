"""DuckDB SQL equivalents of the plans in :mod:`ovenlog.plans.quality`."""

from ovenlog.plans.common_sql import (
    CHARTED_POINTS,
    LOADED_ROWS,
    RATE,
    RATED,
    breach_status_sql,
)

# Upper control limit for a list of non-null ``rates``.
_LIST_UCL = """CASE WHEN len(rates) < 2 THEN NULL WHEN list_min(rates) = list_max(rates) THEN rates[1]
                ELSE list_avg(rates) + 3 * list_stddev_samp(rates) END"""

BREACH_STATUS = f"SELECT * FROM {breach_status_sql('production_metrics')}"
ELIGIBILITY = f"SELECT sku, n_points, is_eligible FROM ({BREACH_STATUS})"
CONTROL_LIMITS = (
    f"SELECT sku, mean_defect, sigma, ucl FROM ({BREACH_STATUS}) WHERE is_eligible"
)
LATEST_PER_SKU = f"SELECT sku, latest_date, latest_defect FROM ({BREACH_STATUS})"

ALERTS = f"""
SELECT sku, latest_date AS alert_date, latest_defect AS defect_rate, ucl,
       'URGENT: SPC Control Limit Breached - ' || sku AS subject,
       'SPC_' || sku || '_' || latest_date || '.png' AS chart_name
FROM ({BREACH_STATUS}) WHERE is_breached"""

LIMIT_SHIFTS = f"""
WITH {LOADED_ROWS}
SELECT sku, count(*) AS rows_added, count(*) FILTER (production_date < b.latest_date) AS late_rows,
       b.ucl AS ucl_before, a.ucl AS ucl_after,
       coalesce(b.is_breached, false) AS breached_before, a.is_breached AS breached_after
FROM new_production
JOIN {breach_status_sql("loaded")} a USING (sku)
LEFT JOIN {breach_status_sql("production_metrics")} b USING (sku)
GROUP BY ALL"""

REPLAYED_ALERTS = f"""
WITH {LOADED_ROWS},
checks AS (
    SELECT c.sku, c.arrived_at, c.file_id, count(*) AS n_points, max(production_date) AS alert_date,
           arg_max_null({RATE}, production_date) AS defect_rate, list({RATE}) FILTER (qty_produced <> 0) AS rates
    FROM (SELECT DISTINCT sku, arrived_at, file_id FROM loaded) c
    JOIN loaded r ON r.sku = c.sku AND (
        r.file_id IS NULL OR r.arrived_at < c.arrived_at OR (r.arrived_at = c.arrived_at AND r.file_id <= c.file_id))
    GROUP BY ALL
)
SELECT sku, alert_date, file_id, n_points, defect_rate, {_LIST_UCL} AS ucl
FROM checks WHERE n_points >= 10 AND defect_rate > ucl
QUALIFY row_number() OVER (PARTITION BY sku, alert_date ORDER BY n_points) = 1"""

BACKTESTED_ALERTS = f"""
WITH {RATED}
SELECT sku, production_date, n_points, rate AS defect_rate, {_LIST_UCL} AS ucl
FROM (
    SELECT *, count(*) OVER known AS n_points, list(rate) FILTER (rate IS NOT NULL) OVER known AS rates
    FROM rated WINDOW known AS (PARTITION BY sku ORDER BY production_date))
WHERE n_points >= 10 AND rate > ucl"""

CHART_SERIES = f"""
WITH {CHARTED_POINTS}
SELECT sku, production_date, row_number() OVER (PARTITION BY sku ORDER BY production_date) AS point_no,
       rate AS defect_pct, mean_defect, ucl,
       printf('Mean (%.2f%%)', mean_defect) AS mean_label, printf('UCL (3-Sigma: %.2f%%)', ucl) AS ucl_label
FROM rated JOIN status USING (sku) WHERE is_eligible"""

ROLLING_LIMITS = f"""
WITH {RATED}
SELECT sku, production_date, rate AS defect_rate, coalesce(len(rates), 0) AS n_baseline,
       CASE WHEN n_baseline >= 10 THEN {_LIST_UCL} END AS ucl, coalesce(rate > ucl, false) AS is_breached
FROM (
    SELECT *, list(rate) FILTER (rate IS NOT NULL) OVER (
        PARTITION BY sku ORDER BY production_date
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS rates
    FROM rated)"""

P_CHART = f"""
WITH {RATED},
lots AS (
    SELECT *, sum(qty_defective) OVER own / sum(qty_produced) OVER own AS p, sqrt(p * (1 - p) / qty_produced) AS s
    FROM rated WHERE qty_produced > 0 AND qty_defective BETWEEN 0 AND qty_produced
    WINDOW own AS (PARTITION BY sku) QUALIFY count(*) OVER own >= 10
)
SELECT sku, production_date, rate AS defect_rate, 100 * p AS center,
       greatest(100 * (p - 3 * s), 0) AS lcl, least(100 * (p + 3 * s), 100) AS ucl,
       CASE WHEN rate > ucl THEN 'high' WHEN rate < lcl THEN 'low' ELSE 'within' END AS verdict
FROM lots"""

RUN_RULE_FLAGS = f"""
WITH {CHARTED_POINTS}
SELECT sku, production_date, rate AS defect_rate, z > 3 AS beyond_limit,
       z > 2 AND count(*) FILTER (z > 2) OVER (in_order ROWS 2 PRECEDING) >= 2 AS two_of_three,
       z > 1 AND count(*) FILTER (z > 1) OVER (in_order ROWS 4 PRECEDING) >= 4 AS four_of_five,
       bool_and(z > 0) OVER (in_order ROWS 7 PRECEDING) AS eight_above
FROM (SELECT *, (rate - mean_defect) / sigma AS z FROM points WHERE sigma > 0)
WINDOW in_order AS (PARTITION BY sku ORDER BY t)
QUALIFY beyond_limit OR two_of_three OR four_of_five OR eight_above"""

EWMA_CHART = f"""
WITH {CHARTED_POINTS}
SELECT sku, production_date, rate AS defect_rate,
       list_reduce(so_far, lambda smoothed, x: 0.2 * x + 0.8 * smoothed, mean_defect) AS ewma,
       mean_defect + sigma * sqrt(1 - pow(0.64, t)) AS ewma_ucl, sigma > 0 AND ewma > ewma_ucl AS is_signal
FROM (SELECT *, list(rate) OVER (PARTITION BY sku ORDER BY t) AS so_far FROM points)"""

CUSUM_CHART = f"""
WITH {CHARTED_POINTS}
SELECT sku, production_date, rate AS defect_rate,
       list_reduce(so_far, lambda total, x: greatest(0, total + x - mean_defect - sigma / 2), 0::DOUBLE) AS cusum,
       cusum > 5 * sigma AS is_signal
FROM (SELECT *, list(rate) OVER (PARTITION BY sku ORDER BY t) AS so_far FROM points)"""

ROBUST_LIMITS = f"""
WITH {RATED}
SELECT sku, list_median(rates) AS median_rate, list_median([abs(x - list_median(rates)) FOR x IN rates]) AS mad,
       median_rate + 3 * 1.4826 * mad AS robust_ucl, latest_defect,
       coalesce(latest_defect > robust_ucl, false) AS is_breached
FROM (
    SELECT sku, list(rate) AS rates, arg_max_null(rate, production_date) AS latest_defect
    FROM rated GROUP BY sku HAVING count(*) >= 10 AND count(rate) > 0)"""

TRIMMED_LIMITS = f"""
WITH RECURSIVE {CHARTED_POINTS},
trimming AS (
    SELECT sku, 0::BIGINT AS n_rounds, count(*) AS n_rates, list(rate) AS rates FROM points GROUP BY sku
    UNION ALL
    SELECT sku, n_rounds + 1, n_rates, [x FOR x IN rates IF x <= ucl]
    FROM (SELECT *, {_LIST_UCL} AS ucl FROM trimming) WHERE list_max(rates) > ucl
)
SELECT sku, n_rounds, len(rates) AS n_kept, n_rates - n_kept AS n_removed, list_avg(rates) AS mean_defect,
       list_stddev_samp(rates) AS sigma, {_LIST_UCL} AS ucl
FROM trimming WHERE list_max(rates) <= ucl"""

BREACH_EPISODES = f"""
WITH {CHARTED_POINTS}
SELECT sku, min(production_date) AS start_date, max(production_date) AS end_date, count(*) AS n_points,
       max(rate) AS peak_rate, sum(qty_defective)::BIGINT AS qty_defective, recovered_on
FROM (
    SELECT *, (SELECT min(production_date) FROM points n WHERE n.sku = p.sku AND n.t > p.t AND n.rate <= n.ucl)
              AS recovered_on
    FROM points p WHERE rate > ucl)
GROUP BY sku, recovered_on"""

COMMON_CAUSE_DAYS = f"""
WITH {CHARTED_POINTS}
SELECT *, (n_above / n_skus) * 100 AS above_pct,
       row_number() OVER (PARTITION BY category ORDER BY above_pct DESC, production_date) AS day_rank
FROM (
    SELECT category, production_date, count(*) AS n_skus, count(*) FILTER (rate > ucl) AS n_above
    FROM points GROUP BY ALL)"""
