"""Test helpers for building small inputs, running DuckDB queries, and comparing results."""

import io
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from ovenlog import schemas
from ovenlog.operators.validation import validate_lines, route_files

TABLE_SCHEMAS = {
    "production_metrics": schemas.PRODUCTION_SCHEMA,
    "store_deliveries": schemas.DELIVERY_SCHEMA,
    "drop_files": schemas.ENTRY_SCHEMA,
    "drop_lines": schemas.LINE_SCHEMA,
    "products": schemas.PRODUCT_SCHEMA,
    "stores": schemas.STORE_SCHEMA,
    "quarantined_lines": schemas.QUARANTINED_SCHEMA,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
MONDAY = date(2025, 10, 6)
ARRIVAL = datetime(2025, 12, 10, 18, 30)
PRODUCTION_HEADER = "date,sku,category,qty_produced,qty_defective"
DELIVERY_HEADER = "date,sku,store_id,qty_delivered"


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [
        (name, ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], pa.schema(fields)
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    data_type: str,
    values: Iterable,
) -> list:
    """Evaluate a column expression on values of the given type and return the results in input order."""
    df = create_df(spark, f"place bigint, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("place", expression(df["value"])).collect())
    ]


def add_row_ids(rows: Iterable[Sequence]) -> list[tuple]:
    """Prepend a sequential id, starting at 1, to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def create_production_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, schemas.PRODUCTION_SCHEMA, add_row_ids(rows))


def create_delivery_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, schemas.DELIVERY_SCHEMA, add_row_ids(rows))


def make_production_history(
    sku: str, rates: Iterable[float | None], start: int = 0, category: str = "Bread"
) -> list[tuple]:
    """Build production rows of 1,000 units on consecutive days. A rate of None means no production that day."""
    return [
        (
            day(offset),
            sku,
            category,
            *((0, 0) if rate is None else (1000, round(rate * 10))),
        )
        for offset, rate in enumerate(rates, start)
    ]


def make_capture_tables(
    files: Iterable[tuple[int, str, datetime, Sequence[str | None] | None]],
) -> dict[str, list[tuple]]:
    """Build drop_files and drop_lines rows from (id, path, arrival, lines). ``lines=None`` marks a directory."""
    files = list(files)
    return {
        "drop_files": [
            (file_id, path, lines is None, arrived_at)
            for file_id, path, arrived_at, lines in files
        ],
        "drop_lines": [
            (file_id, line_no, text)
            for file_id, _, _, lines in files
            for line_no, text in enumerate(lines or [], 1)
        ],
    }


def validate_file_lines(
    spark: SparkSession, file_name: str, lines: Iterable[str | None]
) -> DataFrame:
    """Prepend a header to the given lines and validate them as a single input file."""
    tables = make_capture_tables([(1, file_name, ARRIVAL, ["header", *lines])])
    files_df = route_files(create_df(spark, schemas.ENTRY_SCHEMA, tables["drop_files"]))
    return validate_lines(
        files_df, create_df(spark, schemas.LINE_SCHEMA, tables["drop_lines"])
    )


def write_dataset(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the tables as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_csv_lines(rows: Iterable[Sequence]) -> list[str]:
    """Format rows as CSV lines. Values must not require quoting."""
    return [",".join(map(str, row)) for row in rows]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def before_each_action(
    spark: SparkSession,
    monkeypatch: pytest.MonkeyPatch,
    hook: Callable[[DataFrame], None],
) -> None:
    """Call ``hook`` with every DataFrame before it is checkpointed, written or collected to Arrow."""

    def with_hook(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            hook(df)
            return action(df, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(df_class, "checkpoint", with_hook(df_class.checkpoint))
    monkeypatch.setattr(df_class, "toArrow", with_hook(df_class.toArrow))
    monkeypatch.setattr(df_class, "write", property(with_hook(df_class.write.fget)))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def find_unscalable_operators(df: DataFrame) -> list[str]:
    """Find Cartesian or nested-loop joins, row-wise Python UDFs, and single-partition shuffles of unaggregated rows."""
    forbidden = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    return [
        node
        for parent, node in pairwise(get_physical_plan(df).splitlines())
        if any(name in node for name in forbidden)
        or ("Exchange SinglePartition" in node and "Aggregate" not in parent)
    ]


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all or selected columns as tuples, sorting on floats last so rounding error does not affect the order."""
    if isinstance(data, DataFrame):
        data = (data.select(*columns) if columns else data).toArrow()
    rows = zip(*(data[name].to_pylist() for name in columns or data.column_names))

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_close(
    actual: Sequence[tuple], expected: Sequence[tuple], tolerance: float = 1e-9
) -> None:
    def is_close(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and isinstance(expected_value, float):
            return math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
            )
        return actual_value == expected_value

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(is_close, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} is not {expected_field}"
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if not pa.types.is_nested(field.type)
    ]
    if (
        not actual.cast(expected.schema)
        .sort_by(sort_keys)
        .equals(expected.sort_by(sort_keys))
    ):
        assert_close(collect_sorted_tuples(actual), collect_sorted_tuples(expected))
