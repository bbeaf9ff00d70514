"""Logistic regression of defect probability on category and weekday.

Each unit is one trial, and the log odds of a defect are a category effect plus a weekday effect. Production
is aggregated to counts per category and weekday, and the model is fitted by unpenalised maximum likelihood.
Given the seven weekday effects, each category's effect depends only on its own counts, so the executors solve
for those and each Newton step on the driver is a 7x7 system, regardless of the number of categories.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    pandas_udf,
    sequence,
    when,
)

from ovenlog.operators.control_charts import filter_binomial_lots
from ovenlog.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

WEEKDAYS = 7
MAX_NEWTON_STEPS = 200

# A step that changes every log odds difference by at most this much always increases the logistic likelihood.
_SAFE_STEP_SIZE = 1.5
# The fit has converged when another step would improve the log likelihood by less than this.
_CONVERGENCE_TOLERANCE = 1e-11


def fit_defect_odds(production: DataFrame, products: DataFrame) -> DataFrame:
    """Return observed units and the fitted defect percentage per catalog category and weekday (1 is Monday)."""
    weekday = F.weekday("production_date")
    weekday_aggs = [
        array(
            *(
                F.sum(when(weekday == day, col(name)).otherwise(0))
                for day in range(WEEKDAYS)
            )
        ).alias(name)
        for name in ("qty_produced", "qty_defective")
    ]
    sku_categories = products.select("sku", "category").where(
        col("category").isNotNull()
    )
    counts = materialize(
        filter_binomial_lots(production)
        .drop("category")
        .join(sku_categories, "sku")
        .groupBy("category")
        .agg(*weekday_aggs)
    )
    weekday_effects = _fit_weekday_effects(counts)

    @pandas_udf("array<double>")
    def fit_rates(produced: pd.Series, defective: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                100
                * _fit_probabilities(
                    np.stack(produced), np.stack(defective), weekday_effects
                )
            )
        )

    return (
        counts.withColumn("fitted_rate", fit_rates("qty_produced", "qty_defective"))
        .withColumn("weekday_no", sequence(lit(1).cast("bigint"), lit(WEEKDAYS)))
        .select(
            "category",
            inline(
                arrays_zip("weekday_no", "qty_produced", "qty_defective", "fitted_rate")
            ),
        )
        .where(col("qty_produced") > 0)
    )


def _fit_weekday_effects(counts: DataFrame) -> np.ndarray:
    effects = np.zeros(WEEKDAYS)
    for _ in range(MAX_NEWTON_STEPS):
        gradient, neg_hessian = _compute_derivatives(counts, effects)
        # Use least squares because the system is singular: the effects are only identified up to a constant.
        step = np.linalg.lstsq(neg_hessian, gradient, rcond=1e-13)[0]
        effects = effects + step / max(np.ptp(step) / _SAFE_STEP_SIZE, 1)
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            return effects
    raise RuntimeError(
        f"The weekday effects did not settle in {MAX_NEWTON_STEPS} steps."
    )


def _compute_derivatives(
    counts: DataFrame, weekday_effects: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of the log likelihood, with category effects profiled out."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gradient = np.zeros(WEEKDAYS)
        cross_terms = np.zeros((WEEKDAYS, WEEKDAYS))
        for batch in batches:
            produced = np.stack(batch.qty_produced)
            defective = np.stack(batch.qty_defective)
            probs = _fit_probabilities(produced, defective, weekday_effects)
            weights = produced * probs * (1 - probs)
            gradient += (defective - produced * probs).sum(axis=0)
            cross_terms += weights.T @ (
                weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-300)
            )
        np.fill_diagonal(cross_terms, 0)
        neg_hessian = np.diag(cross_terms.sum(axis=1)) - cross_terms
        yield pd.DataFrame({"sums": [np.vstack([gradient, neg_hessian]).ravel()]})

    partial_sums = counts.mapInPandas(
        compute_partial_sums, "sums array<double>"
    ).collect()
    sums = np.reshape(
        [row.sums for row in partial_sums], (-1, WEEKDAYS + 1, WEEKDAYS)
    ).sum(axis=0)
    return sums[0], sums[1:]


def _fit_probabilities(
    produced: np.ndarray, defective: np.ndarray, weekday_effects: np.ndarray
) -> np.ndarray:
    """Return probabilities per category and weekday, bisecting each category effect to match observed defects."""
    observed = defective.sum(axis=1, keepdims=True)
    category_effects = np.zeros(observed.shape)
    step = 64 + np.abs(weekday_effects).max()
    while step > 1e-15:
        step /= 2
        probs = np.exp(-np.logaddexp(0, -(category_effects + weekday_effects)))
        category_effects += np.where(
            (produced * probs).sum(axis=1, keepdims=True) > observed, -step, step
        )
    return probs
