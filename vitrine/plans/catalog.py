"""Catalog jobs: search text, complete rows, current rows, incomplete rows."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import catalog as cat
from vitrine.session import shared_dir, work_dir
from vitrine.sources.sinks import write_table
from vitrine.sources.tables import CATALOG_COLUMNS, PRODUCT_COLUMNS, read_table
from vitrine.sources.versioned import VersionedTable, location_key

# DuckDB statements stating each job's result over the raw tables.
_PRODUCT_LIST = ", ".join(PRODUCT_COLUMNS)
COMPLETE_PREDICATE_SQL = " AND ".join(
    [f"{c} IS NOT NULL" for c in PRODUCT_COLUMNS] + ["NOT isnan(rating)"]
)
SEARCH_TEXT_SQL = (
    "regexp_replace(concat_ws(' ', title, product_description, product_details, sizes), "
    "'[\\[\\]{},]', '', 'g')"
)

CATALOG_SEARCH_TEXT_SQL = f"SELECT *, {SEARCH_TEXT_SQL} AS combined_column FROM catalog_raw"

COMPLETE_CATALOG_ROWS_SQL = (
    f"SELECT {_PRODUCT_LIST}, {SEARCH_TEXT_SQL} AS combined_column FROM catalog_raw WHERE {COMPLETE_PREDICATE_SQL}"
)

LATEST_CATALOG_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY product_id ORDER BY last_updated_dt_utc DESC) AS rn FROM catalog_raw) WHERE rn = 1"
)

_MISSING_FLAGS = ", ".join(
    f"CASE WHEN {c} IS NULL{' OR isnan(' + c + ')' if c == 'rating' else ''} THEN '{c}' END" for c in PRODUCT_COLUMNS
)
INCOMPLETE_PRODUCT_ROWS_SQL = (
    "SELECT DISTINCT product_id, last_updated_dt_utc, missing_columns FROM ("
    f"SELECT product_id, last_updated_dt_utc, list_filter([{_MISSING_FLAGS}], lambda x: x IS NOT NULL) AS missing_columns "
    "FROM catalog_raw) WHERE len(missing_columns) > 0"
)


def raw_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_raw").select(*CATALOG_COLUMNS)


def catalog_search_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw product row plus its search text, written as the first
    catalog table (overwriting any earlier one)."""
    df = cat.with_search_text(raw_catalog(spark, tables_dir))
    return write_table(df, work_dir(spark, "catalog_search_text"), mode="overwrite", name="catalog_with_search_text")


def prepare_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw products to complete 15-column rows with search text.

    Writes the three catalog tables in turn: raw rows plus search text
    (overwrite), the 15 product columns (rows and schema replaced) and the
    complete rows that feed the index. The last is a kept table: each run adds a
    version under the merged schema, and earlier versions stay readable, so that
    changes between any two can be listed."""
    root = work_dir(spark, "prepare_catalog")
    with_text = write_table(
        cat.with_search_text(raw_catalog(spark, tables_dir)), f"{root}/with_search_text", name="catalog_with_search_text"
    )
    products = write_table(
        with_text.select(*PRODUCT_COLUMNS, cat.SEARCH_TEXT_COLUMN), f"{root}/products", mode="replace_schema",
        name="catalog_products",
    )
    source = VersionedTable(spark, shared_dir(spark, f"index_source-{location_key(tables_dir)}"))
    version = source.commit(cat.drop_incomplete(products), {}, version=time.time_ns() // 1000, merge_schema=True)
    return source.read(version).select(*PRODUCT_COLUMNS, cat.SEARCH_TEXT_COLUMN)


def latest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per product: its latest scrape."""
    return cat.latest_rows(raw_catalog(spark, tables_dir)).select(*CATALOG_COLUMNS)


def incomplete_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw rows that preparation drops, with their missing columns."""
    return cat.incomplete_rows(raw_catalog(spark, tables_dir))
