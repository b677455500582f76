"""Catalog health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.text import any_missing
from vitrine.operators import vectors as vec
from vitrine.operators.catalog import latest_rows
from vitrine.plans.catalog import COMPLETE_PREDICATE_SQL, LATEST_CATALOG_SQL, raw_catalog
from vitrine.plans.vectors import VECTOR_INDEX_SQL, vector_rows
from vitrine.sources.tables import CATALOG_SCHEMA, PRODUCT_COLUMNS


def seller_index_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: current products, complete (searchable) products, products
    with a valid model vector, and those whose vector is at least as new as
    the product row. Sellers whose listings never become searchable stand
    out. Counting aggregates combine map-side, so a seller holding a large
    share of the catalog costs no more than others."""
    complete = (~any_missing(CATALOG_SCHEMA, PRODUCT_COLUMNS)).alias("_complete")
    current = latest_rows(raw_catalog(spark, tables_dir).select("product_id", "seller_name", "last_updated_dt_utc", complete))
    vectors = vec.latest_valid_times(vector_rows(spark, tables_dir))
    joined = current.join(vectors, "product_id", "left")
    has_vector = F.col("embedded_at").isNotNull()
    return joined.groupBy("seller_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.count_if(F.col("_complete")).cast("bigint").alias("complete_products"),
        F.count_if(has_vector).cast("bigint").alias("with_vector"),
        F.count_if(has_vector & (F.col("embedded_at") >= F.col("last_updated_dt_utc"))).cast("bigint").alias("current_vectors"),
    )


SELLER_INDEX_COVERAGE_SQL = f"""
SELECT c.seller_name, count(*) AS products,
  count(*) FILTER (WHERE {COMPLETE_PREDICATE_SQL.replace('product_id', 'c.product_id')}) AS complete_products,
  count(*) FILTER (WHERE v.embedded_at IS NOT NULL) AS with_vector,
  count(*) FILTER (WHERE v.embedded_at >= c.last_updated_dt_utc) AS current_vectors
FROM ({LATEST_CATALOG_SQL}) c LEFT JOIN ({VECTOR_INDEX_SQL}) v ON v.product_id = c.product_id
GROUP BY c.seller_name"""


# Prices are text such as "1,299" or "Rs. 1,299", possibly padded with white
# space: strip the padding and the currency prefix, drop thousands commas.
PRICE_TYPE = "decimal(12,2)"


def parse_price(text: F.Column) -> F.Column:
    """Price text to a decimal; NULL when it does not parse."""
    bare = F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), r"^Rs\.\s*", "")
    return F.regexp_replace(bare, ",", "").try_cast(PRICE_TYPE)


def previous_in_order(df: DataFrame, key: str, order: str, value: str, parts: int) -> DataFrame:
    """``df`` plus ``previous_<value>``: the value of the row before each row
    within its key, in ``order``.

    Skew-safe: rows are range-partitioned on ``(key, order)``, so one key
    with a huge share of the rows spans several balanced partitions instead
    of landing in one task. The lag is taken inside each range partition;
    the first row of a partition takes the last row of the nearest earlier
    non-empty partition (one row per partition, a bounded table)."""
    # Stored once: range bounds come from a sample, so recomputing the
    # partitioning could place rows differently in the two uses below.
    ranged = df.repartitionByRange(parts, key, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    in_part = Window.partitionBy("_part").orderBy(key, order)
    prev_key = F.lag(key).over(in_part)
    out = ranged.withColumn("_prev_key", prev_key).withColumn("_prev", F.lag(value).over(in_part))
    last = ranged.groupBy("_part").agg(
        F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), F.struct(key, order)).alias("_last")
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(F.col("_part"), F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    # One row per partition: a size-bounded broadcast side.
    joined = out.join(F.broadcast(carried), "_part", "left")
    first_in_part = F.col("_prev_key").isNull()
    from_before = F.when(F.col("_before.k") == F.col(key), F.col("_before.v"))
    previous = F.when(first_in_part, from_before).when(F.col("_prev_key") == F.col(key), F.col("_prev"))
    return joined.withColumn(f"previous_{value}", previous).drop("_part", "_prev_key", "_prev", "_before")


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct scrape of a product: its price text, the parsed
    price, the previous scrape's parsed price and the change."""
    scrapes = raw_catalog(spark, tables_dir).select("product_id", "last_updated_dt_utc", "final_price").dropDuplicates(
        ["product_id", "last_updated_dt_utc"]
    )
    priced = scrapes.withColumn("price", parse_price(F.col("final_price")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with_prev = previous_in_order(priced, "product_id", "last_updated_dt_utc", "price", parts)
    return with_prev.select(
        "product_id", "last_updated_dt_utc", "final_price", "price",
        "previous_price", (F.col("price") - F.col("previous_price")).cast(PRICE_TYPE).alias("price_change"),
    )


PRICE_HISTORY_SQL = """
SELECT product_id, last_updated_dt_utc, final_price, price,
  lag(price) OVER w AS previous_price, (price - lag(price) OVER w)::DECIMAL(12,2) AS price_change
FROM (SELECT DISTINCT ON (product_id, last_updated_dt_utc) product_id, last_updated_dt_utc, final_price,
        TRY_CAST(replace(regexp_replace(regexp_replace(final_price, '^\\s+|\\s+$', '', 'g'), '^Rs\\.\\s*', ''), ',', '')
                 AS DECIMAL(12,2)) AS price
      FROM catalog_raw)
WINDOW w AS (PARTITION BY product_id ORDER BY last_updated_dt_utc)"""
