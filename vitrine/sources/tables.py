"""Declared schemas of the marketplace tables and readers that apply them.

Every reader passes its schema to the Parquet scan, so Spark never infers
types, prunes columns it does not need and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 14 product columns in table order, key first. A product row is complete
# when none of them is NULL or NaN.
PRODUCT_COLUMNS = [
    "product_id",
    "title",
    "product_description",
    "rating",
    "ratings_count",
    "final_price",
    "currency",
    "images",
    "product_details",
    "product_specifications",
    "amount_of_stars",
    "what_customers_said",
    "seller_name",
    "sizes",
]
# The 13 value columns (everything but the key).
PRODUCT_VALUE_COLUMNS = PRODUCT_COLUMNS[1:]
# Scraped rows also carry the time of the scrape.
CATALOG_COLUMNS = PRODUCT_COLUMNS + ["last_updated_dt_utc"]

_PRODUCT_TYPES = {
    "product_id": T.LongType(),
    "rating": T.DoubleType(),
    "ratings_count": T.LongType(),
    "last_updated_dt_utc": T.TimestampType(),
}


def _field(name: str) -> T.StructField:
    return T.StructField(name, _PRODUCT_TYPES.get(name, T.StringType()), True)


CATALOG_SCHEMA = T.StructType([_field(c) for c in CATALOG_COLUMNS])
PRODUCT_SCHEMA = T.StructType([_field(c) for c in PRODUCT_COLUMNS])

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("change_type", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
    + [_field(c) for c in CATALOG_COLUMNS[1:]]
)

PROFILE_FIELDS = ["age", "gender", "location", "chat", "reviews"]
SHOPPER_COLUMNS = ["customer_id"] + PROFILE_FIELDS
SHOPPERS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SHOPPER_COLUMNS])

SHOPPER_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

SEARCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("question", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

SEARCH_FEEDBACK_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("event", T.StringType(), True),
        T.StructField("event_at", T.TimestampType(), True),
    ]
)

VECTOR_TYPE = T.ArrayType(T.FloatType(), True)

PRODUCT_VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("embedded_at", T.TimestampType(), True),
        T.StructField("embeddings", VECTOR_TYPE, True),
    ]
)

QUESTION_VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("question", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("embeddings", VECTOR_TYPE, True),
    ]
)

MESSAGES_TYPE = T.ArrayType(
    T.StructType([T.StructField("role", T.StringType(), True), T.StructField("content", T.StringType(), True)]),
    True,
)

IMAGES_TYPE = T.ArrayType(T.StructType([T.StructField("url", T.StringType(), True)]), True)

SCHEMAS = {
    "catalog_raw": CATALOG_SCHEMA,
    "product_changes": CHANGES_SCHEMA,
    "shoppers": SHOPPERS_SCHEMA,
    "shopper_records": SHOPPER_RECORDS_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "search_feedback": SEARCH_FEEDBACK_SCHEMA,
    "product_vectors": PRODUCT_VECTORS_SCHEMA,
    "question_vectors": QUESTION_VECTORS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_path(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read any path with a declared schema."""
    return spark.read.schema(schema).format(fmt).load(path)
