"""Predict, before a lot is produced, the probability that it will exceed its SKU's control limit.

Limits are frozen at a cutoff date, and lots from that date on are scored by logistic regression. Training
on the rows used to compute the limits would bias the model, since a sustained increase raises its own
limit. The model is therefore trained on backtest folds: each fold freezes the limits at an earlier date
and uses the lots that follow, all before the cutoff, as training examples.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from ovenlog.functions.calendar import date_literal
from ovenlog.operators.control_limits import (
    THREE_SIGMA,
    LimitRule,
    is_above,
    moments_over,
    with_defect_rate,
    with_limits,
)
from ovenlog.session import materialize

# Window sizes, in preceding lots, for the moving averages of a SKU's z-score.
LOOKBACKS = (1, 3, 12)
# Clipping bounds for z-scores. A rate outside them is more likely a data entry error than a signal.
SCORE_RANGE = (-3.0, 6.0)


def score_breach_risk(
    production: DataFrame,
    cutoff: date,
    n_folds: int = 3,
    fold_days: int = 30,
    rule: LimitRule = THREE_SIGMA,
) -> DataFrame:
    """Return every lot on or after ``cutoff`` with its frozen ``ucl``, ``is_above`` flag and predicted ``risk``."""
    examples = materialize(
        _build_features(production, cutoff, n_folds, fold_days, rule)
    )
    training = examples.filter(col("rehearsal") > 0)
    scored = examples.filter(col("rehearsal") == 0)
    n_rows, n_above = training.agg(count("*"), count_if("is_above")).first()
    if 0 < n_above < n_rows:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(
            training.withColumn("label", col("is_above").cast("double"))
        )
        scored = model.transform(scored).withColumn(
            "risk", vector_to_array(col("probability"))[1]
        )
    else:
        # A classifier needs both classes in the training set, so fall back to the Laplace-smoothed base rate.
        scored = scored.withColumn("risk", lit((n_above + 1) / (n_rows + 2)))
    return scored.select("sku", "production_date", "ucl", "is_above", "risk")


def _build_features(
    production: DataFrame, cutoff: date, n_folds: int, fold_days: int, rule: LimitRule
) -> DataFrame:
    """Build features for the lots from each fold's cutoff on, using only earlier lots. Fold 0 is the real cutoff."""
    day = col("production_date")
    rate = col("defect_rate")
    fold_cutoff = date_sub(date_literal(cutoff), col("rehearsal") * fold_days)
    ordered_window = Window.partitionBy("sku", "rehearsal").orderBy("production_date")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    z_score = coalesce(try_divide(rate - col("mean_defect"), "sigma"), lit(0.0))
    features = [
        *(
            avg("score").over(ordered_window.rowsBetween(-lookback, -1))
            for lookback in LOOKBACKS
        ),
        avg(F.abs("score")).over(ordered_window.rowsBetween(-max(LOOKBACKS), -1)),
        lag("is_above").over(ordered_window),
        col("sigma") == 0,
        1 / sqrt("n_rates"),
        *(F.weekday(day) == weekday for weekday in range(7)),
    ]
    return (
        with_defect_rate(production)
        .filter(rate.isNotNull())
        .repartition("sku")
        .withColumn("rehearsal", explode(sequence(lit(0), lit(n_folds))))
        .filter((col("rehearsal") == 0) | (day < date_add(fold_cutoff, fold_days)))
        .withColumns(moments_over(full_window, when(day < fold_cutoff, rate)))
        .filter(col("n_rates") >= rule.min_points)
        .transform(with_limits, rule)
        .withColumn("is_above", is_above("defect_rate"))
        .withColumn(
            "score", least(greatest(z_score, lit(SCORE_RANGE[0])), lit(SCORE_RANGE[1]))
        )
        .withColumn(
            "features", array(*(feature.cast("double") for feature in features))
        )
        .filter(day >= fold_cutoff)
        .select(
            "rehearsal",
            "sku",
            day,
            "ucl",
            "is_above",
            array_to_vector(col("features")).alias("features"),
        )
    )
