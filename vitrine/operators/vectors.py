"""An index over precomputed product vectors from an external model.

Rows are validated against the declared model and dimension; invalid rows
go to a quarantine with the first reason that applies. Per product the valid
row with the latest ``embedded_at`` is indexed (one partial aggregation).
A sync takes newer rows in and never lets an invalid row replace or remove a
valid vector. Freshness against the catalog is a full outer join on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import any_missing
from vitrine.operators.catalog import latest_rows
from vitrine.sources.tables import CATALOG_SCHEMA, PRODUCT_COLUMNS
from vitrine.sources.versioned import Version, VersionedTable

DEFAULT_MODEL = "fashion-embed-v2"
DEFAULT_DIMENSION = 1024
VECTOR_COLUMNS = ["product_id", "embedded_at", "embeddings"]


def invalid_reason(model: str = DEFAULT_MODEL, dim: int = DEFAULT_DIMENSION, vec: str = "embeddings") -> Column:
    """The first failed check, or NULL for a valid row."""
    v = F.col(vec)
    non_finite = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    all_zero = F.forall(v, lambda x: x == 0)
    return (
        F.when(F.col("model").isNull() | (F.col("model") != F.lit(model)), "wrong model")
        .when(v.isNull(), "null vector")
        .when(F.size(v) != dim, "wrong length")
        .when(non_finite, "non-finite")
        .when(all_zero, "zero vector")
    )


def split_valid(rows: DataFrame, model: str = DEFAULT_MODEL, dim: int = DEFAULT_DIMENSION) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with ``reason``); one pass of expressions."""
    tagged = rows.withColumn("reason", invalid_reason(model, dim))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def quarantine(rows: DataFrame, model: str = DEFAULT_MODEL, dim: int = DEFAULT_DIMENSION) -> DataFrame:
    """Distinct invalid rows: ``product_id, embedded_at, model, reason``."""
    _, bad = split_valid(rows, model, dim)
    return bad.select("product_id", "embedded_at", "model", "reason").dropDuplicates(["product_id", "embedded_at"])


def latest_valid(rows: DataFrame, model: str = DEFAULT_MODEL, dim: int = DEFAULT_DIMENSION) -> DataFrame:
    """Per product, the valid row with the greatest ``embedded_at``."""
    good, _ = split_valid(rows, model, dim)
    return latest_rows(good.select(*VECTOR_COLUMNS), key="product_id", order="embedded_at")


def latest_valid_times(rows: DataFrame, model: str = DEFAULT_MODEL, dim: int = DEFAULT_DIMENSION) -> DataFrame:
    """``product_id, embedded_at`` of :func:`latest_valid`. The vectors are checked
    where they are read and never shuffled."""
    good, _ = split_valid(rows, model, dim)
    return good.groupBy("product_id").agg(F.max("embedded_at").alias("embedded_at"))


def _meta(model: str, dim: int, action: str, **extra) -> dict:
    return {"key": "product_id", "model": model, "dimension": dim, "action": action, **extra}


def build(rows: DataFrame, root: str, model: str = DEFAULT_MODEL, dim: int = DEFAULT_DIMENSION,
          extra_meta: dict | None = None, version: int | None = None) -> Version:
    """Index the latest valid vector per product; write the quarantine."""
    table = VersionedTable(rows.sparkSession, root)
    quarantine(rows, model, dim).write.mode("overwrite").parquet(f"{root}/_quarantine/build")
    return table.commit(latest_valid(rows, model, dim), _meta(model, dim, "build", **(extra_meta or {})), version=version)


def sync(new_rows: DataFrame, root: str, model: str = DEFAULT_MODEL, dim: int = DEFAULT_DIMENSION) -> tuple[Version, DataFrame]:
    """Take newer vector rows into the index, writing those rows only.

    Returns the new version and the products whose vector changed. Products
    with no newer valid row keep their stored vector (the feed signals no
    deletions)."""
    spark = new_rows.sparkSession
    table = VersionedTable(spark, root)
    current = table.current()
    stored = table.read(current).select(*VECTOR_COLUMNS)
    incoming = latest_valid(new_rows, model, dim)
    newer = (
        incoming.alias("n")
        .join(stored.select("product_id", F.col("embedded_at").alias("_old_at")), "product_id", "left")
        .where(F.col("_old_at").isNull() | (F.col("embedded_at") > F.col("_old_at")))
        .select(*VECTOR_COLUMNS)
        .checkpoint()
    )
    quarantine(new_rows, model, dim).write.mode("overwrite").parquet(f"{root}/_quarantine/v{current.version + 1}")
    version = table.commit_changes(newer, newer, _meta(model, dim, "sync"))
    return version, newer


def current_products(raw_catalog: DataFrame) -> DataFrame:
    """``product_id, last_updated_dt_utc`` of each product's current row,
    kept when complete."""
    complete = (~any_missing(CATALOG_SCHEMA, PRODUCT_COLUMNS)).alias("_complete")
    # Only the flag is shuffled, not the texts it is about.
    return latest_rows(raw_catalog.select("product_id", "last_updated_dt_utc", complete)).where("_complete").drop("_complete")


def freshness(source: DataFrame, index: DataFrame) -> DataFrame:
    """Every product of the source or the index with its status:
    current, stale, missing or orphaned."""
    s = source.select("product_id", "last_updated_dt_utc", F.lit(True).alias("_in_source"))
    i = index.select("product_id", "embedded_at", F.lit(True).alias("_in_index"))
    j = s.join(i, "product_id", "full_outer")
    status = (
        F.when(F.col("_in_index").isNull(), "missing")
        .when(F.col("_in_source").isNull(), "orphaned")
        .when(F.col("embedded_at") >= F.col("last_updated_dt_utc"), "current")
        .otherwise("stale")
    )
    return j.select("product_id", status.alias("status"), "last_updated_dt_utc", "embedded_at")


def status_counts(fresh: DataFrame) -> DataFrame:
    """One row of counts and a readiness flag."""
    def n(cond: Column) -> Column:
        return F.count_if(cond).cast("bigint")

    st = F.col("status")
    agg = fresh.agg(
        n(st != "orphaned").alias("source_rows"),
        n(st != "missing").alias("indexed_rows"),
        n(st == "current").alias("current_rows"),
        n(st == "stale").alias("stale_rows"),
        n(st == "missing").alias("missing_rows"),
        n(st == "orphaned").alias("orphaned_rows"),
    )
    return agg.withColumn(
        "ready", (F.col("stale_rows") == 0) & (F.col("missing_rows") == 0) & (F.col("orphaned_rows") == 0)
    )
