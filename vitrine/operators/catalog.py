"""Catalog preparation: search text, current rows and completeness.

All steps are narrow (no shuffle) except :func:`latest_rows`, which is one
aggregation on the key. Repeated deliveries collapse before they cross the
network. Whole rows are sorted for it, so callers drop columns first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import any_missing, missing_columns, search_text
from vitrine.sources.tables import CATALOG_COLUMNS, PRODUCT_COLUMNS

SEARCH_TEXT_COLUMN = "combined_column"


def with_search_text(df: DataFrame, out: str = SEARCH_TEXT_COLUMN) -> DataFrame:
    """Append the search text column to every row, complete or not."""
    return df.withColumn(out, search_text())


def latest_rows(df: DataFrame, key: str = "product_id", order: str = "last_updated_dt_utc") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows tied on key and order are identical copies, so any of them will do.
    ``max_by`` aggregates partially on the map side before the shuffle."""
    cols = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def drop_incomplete(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any required column. Empty strings stay."""
    return df.where(~any_missing(df.schema, required or PRODUCT_COLUMNS))


def prepare_catalog(raw: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Raw products to the complete 15-column rows that feed the index.

    One plan, no shuffle: filter, then project the 14 product columns and
    the search text."""
    complete = drop_incomplete(raw, required)
    return complete.select(*PRODUCT_COLUMNS, search_text().alias(SEARCH_TEXT_COLUMN))


def incomplete_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that preparation drops, with the missing columns."""
    keyed = raw.select("product_id", "last_updated_dt_utc", missing_columns(raw.schema, PRODUCT_COLUMNS).alias("missing_columns"))
    return keyed.where(F.size("missing_columns") > 0).dropDuplicates(["product_id", "last_updated_dt_utc"])


def index_source(raw: DataFrame) -> DataFrame:
    """Each product's current row, kept only when complete, with search text."""
    return prepare_catalog(latest_rows(raw.select(*CATALOG_COLUMNS)))
