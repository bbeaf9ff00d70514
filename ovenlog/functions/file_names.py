"""Column expressions for routing and archiving drop folder entries by file name.

These expressions read ``file_path``, ``is_directory`` and ``arrived_at``.
"""

import re
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    substring_index,
    translate,
)

from ovenlog.schemas import LOGS, LogSpec

CSV_SUFFIX = ".csv"


def feeds(log: LogSpec) -> Column:
    """Return true for files routed to ``log`` by name. Matching is case-sensitive."""
    path = col("file_path")
    return (
        _is_top_level_file()
        & path.endswith(CSV_SUFFIX)
        & path.rlike(log.file_name_pattern)
    )


def is_routed() -> Column:
    """Return true for files routed to at least one log table."""
    return reduce(or_, map(feeds, LOGS))


def triggers_run() -> Column:
    """Return true for any top-level CSV file, routed or not. The extension is matched case-insensitively."""
    return _is_top_level_file() & col("file_path").rlike(
        rf"(?i){re.escape(CSV_SUFFIX)}\z"
    )


def is_arrival_before(cutoff: datetime) -> Column:
    """Return true for entries that arrived before ``cutoff``, a timezone-naive datetime."""
    return col("arrived_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")


def archive_name() -> Column:
    """The name of a routed file in the archive: ``production.csv`` becomes ``production_20251201_143000.csv``."""
    stem = left("file_path", length("file_path") - len(CSV_SUFFIX))
    # Use string functions because date_format would shift times that fall in a DST gap of the session time zone.
    timestamp = translate(
        substring_index(col("arrived_at").cast("string"), ".", 1), " -:", "_"
    )
    return concat(stem, lit("_"), timestamp, lit(CSV_SUFFIX))


def _is_top_level_file() -> Column:
    return ~col("is_directory") & ~col("file_path").contains("/")
