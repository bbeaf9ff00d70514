"""Input table schemas and the CSV layout of the production and delivery logs."""

from dataclasses import dataclass

PRODUCTION_SCHEMA = "id bigint, production_date date, sku string, category string, qty_produced bigint, qty_defective bigint"
DELIVERY_SCHEMA = (
    "id bigint, delivery_date date, sku string, store_id string, qty_delivered bigint"
)
ENTRY_SCHEMA = (
    "file_id bigint, file_path string, is_directory boolean, arrived_at timestamp_ntz"
)
LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
QUARANTINED_SCHEMA = "file_id bigint, line_no bigint, target string, arrived_at timestamp_ntz, line_text string"
PRODUCT_SCHEMA = "sku string, category string, avg_vol bigint, defect_rate double"
STORE_SCHEMA = "store_id string, store_no bigint"

# Unique key of the production log. A SKU has at most one row per day regardless of the log's size,
# so it is safe to partition a window by SKU.
PRODUCTION_KEY = ["production_date", "sku"]

# Sort key that defines the arrival order of uploaded lines.
ARRIVAL_ORDER = ["arrived_at", "file_id", "line_no"]

# Lineage columns that identify a loaded row's source line.
SOURCE_LINE = ["file_id", "line_no"]

# A file's first line is always treated as the header, regardless of its content.
HEADER_LINE = 1


@dataclass(frozen=True)
class LogSpec:
    """Specification of a log type. Its CSV fields are the date, text and quantity columns, in that order.

    ``file_name_pattern`` is a regular expression that matches a substring of the log's file names.
    """

    target: str
    table: str
    schema: str
    file_name_pattern: str
    date_column: str
    text_columns: tuple[str, ...]
    quantity_columns: tuple[str, ...]
    raw_quantity_columns: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The typed columns parsed from a CSV line."""
        return [self.date_column, *self.text_columns, *self.quantity_columns]

    @property
    def raw_columns(self) -> list[str]:
        """The raw string columns of a CSV line, before type conversion."""
        return ["date_raw", *self.text_columns, *self.raw_quantity_columns]

    @property
    def month_column(self) -> str:
        """The log's warehouse partition column, which holds the date truncated to the month."""
        return f"{self.target}_month"

    @property
    def units_column(self) -> str:
        """The quantity column that measures the log's volume."""
        return self.quantity_columns[0]


PRODUCTION = LogSpec(
    target="production",
    table="production_metrics",
    schema=PRODUCTION_SCHEMA,
    file_name_pattern="[Pp]roduction",
    date_column="production_date",
    text_columns=("sku", "category"),
    quantity_columns=("qty_produced", "qty_defective"),
    raw_quantity_columns=("produced_raw", "defective_raw"),
)
DELIVERY = LogSpec(
    target="delivery",
    table="store_deliveries",
    schema=DELIVERY_SCHEMA,
    file_name_pattern="[Dd]elivery",
    date_column="delivery_date",
    text_columns=("sku", "store_id"),
    quantity_columns=("qty_delivered",),
    raw_quantity_columns=("delivered_raw",),
)
LOGS = (PRODUCTION, DELIVERY)
