"""Jobs over the precomputed product vectors and cached question vectors."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import normalize_question
from vitrine.operators import vectors as vec
from vitrine.operators.numbering import number_rows
from vitrine.operators.search import nearest, nearest_to_few
from vitrine.operators.text_search import distinct_requests
from vitrine.plans.catalog import COMPLETE_PREDICATE_SQL, LATEST_CATALOG_SQL, raw_catalog
from vitrine.session import shared_dir, work_dir
from vitrine.sources.tables import read_table
from vitrine.sources.versioned import Version, VersionedTable, location_key, source_hash

TOP_K = 5
# Model vectors are floats: scores are rounded to 12 decimals before ordering
# so that identical vectors tie exactly whatever the summation order.
SCORE_DECIMALS = 12
# The vector index is first built from rows embedded before this instant, then
# synced with the rest of the table.
SYNC_CUTOFF = dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc)


def vector_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_vectors")


def current_vector_index(spark: SparkSession, tables_dir: str) -> tuple[VersionedTable, Version]:
    """The stored vector index of these tables, built anew only when the files
    of the vector table have changed."""
    rows = vector_rows(spark, tables_dir)
    source = source_hash(rows)
    table = VersionedTable(spark, shared_dir(spark, f"vector_index-{location_key(tables_dir)}"))
    version = table.current()
    if version is None or version.meta.get("source_hash") != source:
        version = vec.build(rows, table.root, extra_meta={"source_hash": source}, version=time.time_ns() // 1000)
    return table, version


def vector_index_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, version = current_vector_index(spark, tables_dir)
    return table.read(version)


def build_vector_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid vector of the declared model per product."""
    root = work_dir(spark, "vector_index")
    version = vec.build(vector_rows(spark, tables_dir), root)
    return VersionedTable(spark, root).read(version)


def invalid_product_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vector rows the index rejects, with the first failed check."""
    return vec.quarantine(vector_rows(spark, tables_dir))


def normalized_question_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "question_vectors").select("question", "embeddings")


def search_by_vector(spark: SparkSession, tables_dir: str, question: str | None = None) -> DataFrame:
    """Five indexed products nearest to one cached question vector (by
    default the first question in binary order)."""
    qv = normalized_question_vectors(spark, tables_dir)
    query = qv.where(F.col("question") == question) if question is not None else qv.orderBy("question").limit(1)
    index = vector_index_rows(spark, tables_dir)
    hits = nearest_to_few(query, index, TOP_K, decimals=SCORE_DECIMALS)
    return hits.select("rank", "product_id", "score")


def search_batch_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest indexed products for every request whose normalised
    question has a cached vector."""
    requests = distinct_requests(read_table(spark, tables_dir, "search_requests").select("request_id", "question"))
    req = requests.select("request_id", normalize_question(F.col("question")).alias("question")).where(
        F.col("question").isNotNull()
    )
    qv = normalized_question_vectors(spark, tables_dir)
    asked = qv.join(req.select("question").distinct(), "question", "left_semi").checkpoint()
    index = vector_index_rows(spark, tables_dir)
    hits = nearest(asked, index, TOP_K, query_key="question", decimals=SCORE_DECIMALS)
    return req.join(hits, "question").select("request_id", "rank", "product_id", "score")


def similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every indexed product, its five most similar other products."""
    index = vector_index_rows(spark, tables_dir)
    hits = nearest(
        index.withColumnRenamed("product_id", "query_id"), index, TOP_K, query_key="query_id",
        exclude_self=True, decimals=SCORE_DECIMALS,
    )
    return hits.select(F.col("query_id").alias("product_id"), "rank", F.col("product_id").alias("similar_id"), "score")


def missing_question_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searched questions with no cached vector, with their request counts."""
    requests = distinct_requests(read_table(spark, tables_dir, "search_requests").select("request_id", "question"))
    asked = requests.select(normalize_question(F.col("question")).alias("question")).where(F.col("question").isNotNull())
    cached = read_table(spark, tables_dir, "question_vectors").select("question")
    missing = asked.join(cached, "question", "left_anti")
    return missing.groupBy("question").agg(F.count(F.lit(1)).cast("bigint").alias("requests"))


def question_vector_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searched questions with no cached vector as a work list for the embedding
    model: most requests first, then the longest waiting."""
    requests = distinct_requests(read_table(spark, tables_dir, "search_requests").select("request_id", "question", "requested_at"))
    asked = requests.select(normalize_question(F.col("question")).alias("question"), "requested_at").where(F.col("question").isNotNull())
    waiting = asked.groupBy("question").agg(F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("oldest_requested_at"))
    missing = waiting.join(read_table(spark, tables_dir, "question_vectors").select("question"), "question", "left_anti")
    ranked = number_rows(missing, F.desc("requests"), F.asc("oldest_requested_at"), F.asc("question"))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "question", "requests", "oldest_requested_at")


def _freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = vec.current_products(raw_catalog(spark, tables_dir))
    index = vec.latest_valid_times(vector_rows(spark, tables_dir))
    return vec.freshness(source, index)


def index_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readiness of the vector index against the complete catalog."""
    return vec.status_counts(_freshness(spark, tables_dir))


def vectors_to_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose vector is missing, stale or orphaned."""
    return _freshness(spark, tables_dir).where(F.col("status") != "current")


def sync_vector_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the index from the early vector rows, then sync in all rows."""
    rows = vector_rows(spark, tables_dir)
    root = work_dir(spark, "vector_index_sync")
    vec.build(rows.where(F.col("embedded_at") < F.lit(SYNC_CUTOFF)), root)
    version, _ = vec.sync(rows, root)
    return VersionedTable(spark, root).read(version)


# ---------------------------------------------------------------------------
# DuckDB statements stating the deterministic results above.

_REASON_SQL = (
    "CASE WHEN model IS DISTINCT FROM 'fashion-embed-v2' THEN 'wrong model' "
    "WHEN embeddings IS NULL THEN 'null vector' "
    "WHEN len(embeddings) <> 1024 THEN 'wrong length' "
    "WHEN list_bool_or(list_transform(embeddings, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'non-finite' "
    "WHEN list_bool_and(list_transform(embeddings, lambda x: x = 0)) THEN 'zero vector' END"
)

INVALID_PRODUCT_VECTORS_SQL = (
    f"SELECT DISTINCT product_id, embedded_at, model, {_REASON_SQL} AS reason FROM product_vectors "
    f"WHERE {_REASON_SQL} IS NOT NULL"
)


def _vector_index_sql(where: str = "TRUE") -> str:
    return (
        "SELECT product_id, embedded_at, embeddings FROM (SELECT *, row_number() OVER "
        "(PARTITION BY product_id ORDER BY embedded_at DESC) AS rn FROM product_vectors "
        f"WHERE {_REASON_SQL} IS NULL AND {where}) WHERE rn = 1"
    )


VECTOR_INDEX_SQL = _vector_index_sql()

_FRESHNESS_SQL = f"""
SELECT coalesce(s.product_id, i.product_id) AS product_id,
  CASE WHEN i.product_id IS NULL THEN 'missing' WHEN s.product_id IS NULL THEN 'orphaned'
       WHEN i.embedded_at >= s.last_updated_dt_utc THEN 'current' ELSE 'stale' END AS status,
  s.last_updated_dt_utc, i.embedded_at
FROM (SELECT product_id, last_updated_dt_utc FROM ({LATEST_CATALOG_SQL}) WHERE {COMPLETE_PREDICATE_SQL}) s
FULL OUTER JOIN ({VECTOR_INDEX_SQL}) i ON s.product_id = i.product_id"""

VECTORS_TO_REFRESH_SQL = f"SELECT * FROM ({_FRESHNESS_SQL}) WHERE status <> 'current'"

INDEX_STATUS_SQL = f"""
SELECT count(*) FILTER (WHERE status <> 'orphaned') AS source_rows,
  count(*) FILTER (WHERE status <> 'missing') AS indexed_rows,
  count(*) FILTER (WHERE status = 'current') AS current_rows,
  count(*) FILTER (WHERE status = 'stale') AS stale_rows,
  count(*) FILTER (WHERE status = 'missing') AS missing_rows,
  count(*) FILTER (WHERE status = 'orphaned') AS orphaned_rows,
  count(*) FILTER (WHERE status NOT IN ('current')) = 0 AS ready
FROM ({_FRESHNESS_SQL})"""

_NORMALIZED_QUESTION_SQL = (
    "nullif(trim(regexp_replace(lower(question), '[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+', ' ', 'g')), '')"
)

MISSING_QUESTION_VECTORS_SQL = f"""
SELECT question, count(*) AS requests FROM (
  SELECT DISTINCT request_id, {_NORMALIZED_QUESTION_SQL} AS question FROM search_requests)
WHERE question IS NOT NULL AND question NOT IN (SELECT question FROM question_vectors)
GROUP BY question"""

QUESTION_VECTOR_BACKLOG_SQL = f"""
SELECT (row_number() OVER (ORDER BY requests DESC, oldest_requested_at, question))::INT AS rank, * FROM (
  SELECT question, count(*) AS requests, min(requested_at) AS oldest_requested_at FROM (
    SELECT DISTINCT request_id, requested_at, {_NORMALIZED_QUESTION_SQL} AS question FROM search_requests)
  WHERE question IS NOT NULL AND question NOT IN (SELECT question FROM question_vectors)
  GROUP BY question)"""
