"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
PAGE_SCHEMA = "page_id bigint, url string, html string"
ITEM_SCHEMA = "item_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key digest rank winner score words lines label fingerprint hash count size no group host path rule "
    "payload spans candidates pre_tokens n_tokens piece a.b"
).split()

_SYLLABLES = "ba be do fi gu ka lo mi na pe ra si tu vo wa ze ön ré".split()
_FUNCTION_WORDS = "the of and to a in is that".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences that mix random pseudo-words with common English function words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    words = [generate_word() for _ in range(n_words)]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with up to three partitions and extra columns that have conflicting names."""
    return with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows).coalesce(3))


def create_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows).coalesce(3))


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Count rows for order-independent comparison, optionally selecting ``columns`` from a DataFrame first."""
    if isinstance(rows, DataFrame):
        table = (rows.select(*columns) if columns else rows).toArrow()
        rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(map(tuple, rows))


# Null, empty, blank and very long texts, a duplicate row, a duplicate id, null ids and a tie.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "Two WORDS"),
    (6, generate_prose(6, 40)),
    (6, generate_prose(6, 40)),
    (7, generate_prose(7, 30)),
    (7, generate_prose(8, 30)),
    (None, generate_prose(9, 30)),
    (None, None),
    (-10, generate_prose(9, 30)),
    (11, generate_prose(11, 30_000)),
    (12, "İstanbul ΟΔΟΣ É\u00a0x 漢字 \U0001f950 a\u0301\x00b"),
    (13, "x" * 20_000),
]
