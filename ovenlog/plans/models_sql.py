"""DuckDB SQL equivalents of the plans in :mod:`ovenlog.plans.models` that have a closed-form solution."""

from ovenlog.plans.common_sql import RATED

DEFECT_TREND = f"""
WITH {RATED}
SELECT sku, count(*) AS n_rates, if(min(rate) = max(rate), 0, regr_slope(rate, day)) AS slope_per_day,
       regr_intercept(rate, day) AS fitted_latest,
       CASE WHEN min(rate) < max(rate) THEN regr_r2(rate, day) END AS r_squared
FROM (
    SELECT *, production_date - max(production_date) OVER (PARTITION BY sku) AS day
    FROM rated WHERE rate IS NOT NULL)
GROUP BY sku HAVING n_rates >= 10"""

SHORT_HISTORY_RATES = f"""
WITH {RATED},
skus AS (
    SELECT sku, arg_max(category, production_date) AS category, count(*) AS n_rows, count(rate) AS n_rates,
           if(min(rate) = max(rate), min(rate), avg(rate)) AS own_rate, var_samp(rate) AS own_variance
    FROM rated GROUP BY sku
),
peers AS (
    SELECT category, avg(own_rate) AS prior_rate, var_samp(own_rate) AS b, avg(own_variance) AS w
    FROM skus WHERE n_rates >= 10 GROUP BY category HAVING count(*) >= 2
)
SELECT sku, category, n_rates, own_rate, prior_rate,
       if(n_rates * b + w = 0, 0, n_rates * b / (n_rates * b + w)) AS own_weight,
       if(n_rates = 0, prior_rate, own_weight * own_rate + (1 - own_weight) * prior_rate) AS estimated_rate
FROM skus LEFT JOIN peers USING (category) WHERE n_rows < 10"""
