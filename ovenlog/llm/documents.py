"""Shared helpers for documents, which are rows with ``doc_id`` and ``text`` columns.

Null text is treated as empty. Null ids are valid and sort last. Operators that shuffle key documents
by both id and text, so different texts with the same id stay separate. Other columns are ignored or
passed through unchanged, regardless of their names.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from ovenlog.operators.joins import broadcast_if_small
from ovenlog.session import materialize

# Space, tab, line feed, vertical tab, form feed and carriage return, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_on_whitespace(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)


def document_key() -> Column:
    """Build a non-null composite key from ``doc_id`` and the text hash that sorts by ``doc_id``."""
    return struct(
        col("doc_id").isNull().alias("has_no_id"),
        "doc_id",
        xxhash64(null_to_empty()).alias("text_hash"),
    )


def row_struct() -> Column:
    """Nest all columns in a ``row`` struct to avoid name collisions. Flatten it with ``select("row.*")``."""
    return struct("*").alias("row")


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` by :func:`document_key` against the ``key`` column of ``keys``."""
    excluded_keys = broadcast_if_small(materialize(keys.select("key")))
    return (
        docs.select(row_struct(), document_key().alias("key"))
        .join(excluded_keys, "key", "left_anti")
        .select("row.*")
    )
