"""Working-day calendar generation, log coverage and gap detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    date_add,
    explode,
    get,
    lag,
    sequence,
    struct,
)

from ovenlog.functions.calendar import (
    date_literal,
    is_working_day,
    next_working_day,
    previous_working_day,
    working_day_index,
)


def generate_working_days(spark: SparkSession, start: date, weeks: int) -> DataFrame:
    """Generate the working days in the ``weeks`` weeks from ``start``, numbered from 1."""
    day_no = working_day_index("work_date") - working_day_index(
        previous_working_day(date_literal(start))
    )
    return (
        spark.range(7 * weeks, numPartitions=1)
        .select(_days_after(start, col("id").cast("int")).alias("work_date"))
        .filter(is_working_day("work_date"))
        .withColumn("day_no", day_no)
    )


def compute_calendar_coverage(
    calendar: DataFrame, production: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Add production and delivery row counts to each ``work_date``."""

    def count_rows_per_day(df: DataFrame, date_col: str, count_col: str) -> DataFrame:
        return df.groupBy(col(date_col).alias("work_date")).agg(
            count("*").alias(count_col)
        )

    return (
        calendar.join(
            count_rows_per_day(production, "production_date", "production_rows"),
            "work_date",
            "left",
        )
        .join(
            count_rows_per_day(deliveries, "delivery_date", "delivery_rows"),
            "work_date",
            "left",
        )
        .fillna(0, ["production_rows", "delivery_rows"])
    )


def build_production_grid(
    production: DataFrame, products: DataFrame, start: date, weeks: int
) -> DataFrame:
    """Build one row per working day and listed product, with any logged quantities.

    Each product is joined to its history (at most one row per date) before the dates are exploded, so the
    grid is never shuffled.
    """
    histories = (
        production.filter(
            col("production_date").between(
                date_literal(start), _days_after(start, 7 * weeks - 1)
            )
        )
        .repartition("sku")
        .groupBy("sku")
        .agg(
            collect_list(
                struct("production_date", "qty_produced", "qty_defective")
            ).alias("rows")
        )
        .withColumn("dates", col("rows.production_date"))
    )
    return (
        products.join(histories.hint("merge"), "sku", "left")
        .withColumn(
            "work_date",
            explode(sequence(date_literal(start), _days_after(start, 7 * weeks))),
        )
        .filter(
            is_working_day("work_date")
            & (col("work_date") < _days_after(start, 7 * weeks))
        )
        .withColumn(
            "row",
            get("rows", array_position("dates", col("work_date")).cast("int") - 1),
        )
        .withColumn("is_logged", col("row").isNotNull())
        .select(
            "work_date",
            "sku",
            "category",
            "is_logged",
            "row.qty_produced",
            "row.qty_defective",
        )
    )


def find_production_gaps(production: DataFrame) -> DataFrame:
    """Find runs of missing working days between a SKU's rows, which may indicate lost uploads or stoppages."""
    previous_date = lag("production_date").over(
        Window.partitionBy("sku").orderBy("production_date")
    )
    return (
        production.withColumn("previous_date", previous_date)
        .select(
            "sku",
            next_working_day("previous_date").alias("gap_start"),
            previous_working_day("production_date").alias("gap_end"),
        )
        .filter(col("gap_start") <= col("gap_end"))
        .withColumn(
            "missing_days",
            working_day_index("gap_end") - working_day_index("gap_start") + 1,
        )
    )


def _days_after(start: date, days: Column | int) -> Column:
    return date_add(date_literal(start), days)
