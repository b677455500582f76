"""Text index and text search jobs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.embedding import HashingEmbedder
from vitrine.operators import catalog as cat
from vitrine.operators import text_index, text_search
from vitrine.plans.catalog import COMPLETE_PREDICATE_SQL, LATEST_CATALOG_SQL, SEARCH_TEXT_SQL, raw_catalog
from vitrine.session import shared_dir, work_dir
from vitrine.sources.sinks import CHANGE_TRACKING, create_table_as
from vitrine.sources.tables import IMAGES_TYPE, PRODUCT_COLUMNS, read_table
from vitrine.sources.versioned import VersionedTable, location_key, source_hash

SAMPLE_QUESTION = "business dress"
FORM_CUSTOMER = "1"
FORM_QUESTION = "a white dress"
TOP_K = 5


def text_index_rows(spark: SparkSession, tables_dir: str, label: str = "text_index") -> DataFrame:
    """Build the text index from each product's current, complete row and
    return the stored index rows."""
    source = cat.index_source(raw_catalog(spark, tables_dir))
    return text_index.build(source, work_dir(spark, label)).rows


def current_text_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored text index for this catalog, built once and reused.

    The index lives in a stable shared folder keyed by the catalog location;
    its manifest records a hash of the catalog files it was built from, and a
    table that was rewritten, even under the same file names, is indexed anew."""
    raw = raw_catalog(spark, tables_dir)
    source = source_hash(raw)
    table = VersionedTable(spark, shared_dir(spark, f"text_index-{location_key(tables_dir)}"))
    current = table.current()
    if current is not None and current.meta.get("source_hash") == source:
        return table.read(current)
    # A fresh version number per build: two jobs building at once write
    # separate folders instead of overwriting each other's files.
    built = text_index.build(
        cat.index_source(raw), table.root, extra_meta={"source_hash": source}, version=time.time_ns() // 1000
    )
    return built.rows


def embed_product_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's current description and its vector, stored as an
    id-and-description table and an id-and-vector table."""
    root = work_dir(spark, "product_descriptions")
    current = cat.latest_rows(raw_catalog(spark, tables_dir)).select("product_id", "product_description")
    rows = current.withColumn("embeddings", HashingEmbedder().embed(F.col("product_description"))).checkpoint()
    create_table_as(rows.select("product_id", "product_description"), "product_descriptions", f"{root}/descriptions")
    create_table_as(
        rows.select("product_id", "embeddings"), "product_description_vectors", f"{root}/vectors", properties=CHANGE_TRACKING
    )
    return rows


def build_text_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_index_rows(spark, tables_dir)


def embed_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct normalised search question, embedded once."""
    return text_search.embed_questions(read_table(spark, tables_dir, "search_requests").select("question"))


def search_by_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products nearest to the sample question."""
    index = current_text_index(spark, tables_dir)
    return text_search.search_by_text(index, SAMPLE_QUESTION, TOP_K, columns=PRODUCT_COLUMNS + [cat.SEARCH_TEXT_COLUMN])


def search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest products for every search request."""
    index = current_text_index(spark, tables_dir)
    return text_search.search_batch(index, read_table(spark, tables_dir, "search_requests"), TOP_K)


def result_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered image URLs of every request's hits."""
    index = current_text_index(spark, tables_dir)
    return text_search.result_images(index, read_table(spark, tables_dir, "search_requests"), TOP_K)


def answer_form(index: DataFrame, customer_id: str, question: str, k: int = TOP_K) -> DataFrame:
    """One response row for one form submission: the image URLs of the top
    hits; empty when the question has no token."""
    spark = index.sparkSession
    hits = text_search.search_texts(spark, index, [question], k).select(
        F.lit(0).alias("_form"), "rank", "product_id"
    )
    images = text_search.hit_images(hits, index, group_key="_form")
    form = spark.createDataFrame([(0, customer_id, question)], "_form int, customer_id string, question string")
    joined = form.join(F.broadcast(images), "_form", "left")
    return joined.select(
        "customer_id", "question", F.coalesce("images", F.array().cast(IMAGES_TYPE)).alias("images")
    )


def answer_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_form(current_text_index(spark, tables_dir), FORM_CUSTOMER, FORM_QUESTION)


# ---------------------------------------------------------------------------
# DuckDB statements stating the results above over the raw tables. The hashed
# embedder is written out as sparse (position, value) rows.

def _sparse_vectors_sql(rows: str, key: str, text: str, dim: int = 1024) -> str:
    """SQL for ``key, pos, v`` of the hashed embedding of ``text``."""
    return (
        f"SELECT {key}, (('0x' || substr(md5(t), 1, 8))::UBIGINT % {dim})::BIGINT AS pos, "
        "sum(CASE WHEN substr(md5(t), 9, 1) < '8' THEN 1 ELSE -1 END) AS v FROM ("
        f"SELECT {key}, unnest(regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{N}}]+')) AS t FROM ({rows})"
        ") GROUP BY ALL"
    )


TEXT_INDEX_SOURCE_SQL = (
    f"SELECT {', '.join(PRODUCT_COLUMNS)}, {SEARCH_TEXT_SQL} AS combined_column "
    f"FROM ({LATEST_CATALOG_SQL}) WHERE {COMPLETE_PREDICATE_SQL}"
)

_PRODUCT_SPARSE = _sparse_vectors_sql(TEXT_INDEX_SOURCE_SQL, "product_id", "combined_column")


def _dense_from_sparse_sql(sparse: str, key: str, dim: int = 1024) -> str:
    return (
        f"SELECT {key}, list_transform(range({dim}), lambda i: coalesce(map_extract_value(m, i), 0)::FLOAT) AS embeddings "
        f"FROM (SELECT {key}, map(list(pos), list(v)) AS m FROM ({sparse}) GROUP BY {key})"
    )


def embedded_sql(source_sql: str, key: str, text: str) -> str:
    """The source rows plus ``embeddings`` of their ``text`` column."""
    sparse = _sparse_vectors_sql(source_sql, key, text)
    return (
        f"SELECT s.*, CASE WHEN s.{text} IS NULL THEN NULL "
        f"ELSE coalesce(d.embeddings, list_transform(range(1024), lambda i: 0::FLOAT)) END AS embeddings "
        f"FROM ({source_sql}) s LEFT JOIN ({_dense_from_sparse_sql(sparse, key)}) d USING ({key})"
    )


def text_index_sql(source_sql: str) -> str:
    """The text index over the index source rows given as SQL."""
    return embedded_sql(source_sql, "product_id", "combined_column")


TEXT_INDEX_SQL = text_index_sql(TEXT_INDEX_SOURCE_SQL)


def _top_k_sql(queries: str, qkey: str, k: int = 5) -> str:
    """Top k index products per query of ``queries`` (``qkey, text``)."""
    qsparse = _sparse_vectors_sql(queries, qkey, "text")
    return f"""
WITH pvec AS ({_PRODUCT_SPARSE}),
pss AS (SELECT product_id, sum(v * v) AS ss FROM pvec GROUP BY product_id HAVING sum(v * v) > 0),
qvec AS ({qsparse}),
qss AS (SELECT {qkey}, sum(v * v) AS ss FROM qvec GROUP BY {qkey} HAVING sum(v * v) > 0),
dots AS (SELECT q.{qkey}, p.product_id, sum(q.v * p.v) AS dot FROM qvec q JOIN pvec p USING (pos) GROUP BY ALL),
scored AS (
  SELECT qs.{qkey}, ps.product_id, coalesce(d.dot, 0)::DOUBLE / sqrt((qs.ss * ps.ss)::DOUBLE) AS score
  FROM qss qs CROSS JOIN pss ps LEFT JOIN dots d ON d.{qkey} = qs.{qkey} AND d.product_id = ps.product_id)
SELECT {qkey}, rank, product_id, score FROM (
  SELECT *, (row_number() OVER (PARTITION BY {qkey} ORDER BY score DESC, product_id))::INT AS rank FROM scored)
WHERE rank <= {k}"""


SEARCH_BY_TEXT_SQL = (
    f"SELECT h.rank, s.*, h.score FROM ({_top_k_sql(f'SELECT 1 AS qid, {SAMPLE_QUESTION!r} AS text', 'qid')}) h "
    f"JOIN ({TEXT_INDEX_SOURCE_SQL}) s USING (product_id)"
)

_REQUEST_QUESTIONS = "SELECT DISTINCT question AS text FROM search_requests WHERE question IS NOT NULL"

SEARCH_BATCH_SQL = (
    "SELECT r.request_id, h.rank, h.product_id, h.score FROM "
    "(SELECT DISTINCT request_id, question FROM search_requests) r "
    f"JOIN ({_top_k_sql(_REQUEST_QUESTIONS, 'text')}) h ON h.text = r.question"
)

_FIRST_URL = (
    "CASE WHEN json_valid(images) AND json_type(images) = 'ARRAY' AND json_type(images, '$[0]') = 'VARCHAR' "
    "AND length(images ->> '$[0]') > 0 THEN images ->> '$[0]' END"
)

RESULT_IMAGES_SQL = f"""
SELECT request_id, coalesce(list(struct_pack(url := url) ORDER BY rank) FILTER (WHERE url IS NOT NULL), []) AS images
FROM (SELECT b.request_id, b.rank, {_FIRST_URL} AS url
      FROM ({SEARCH_BATCH_SQL}) b JOIN ({TEXT_INDEX_SOURCE_SQL}) c USING (product_id))
GROUP BY request_id"""

EMBED_QUESTIONS_SQL = (
    "WITH q AS (SELECT DISTINCT nullif(trim(regexp_replace(lower(question), '[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+', ' ', 'g')), '') AS question "
    "FROM search_requests) SELECT q.question, coalesce(d.embeddings, list_transform(range(1024), lambda i: 0::FLOAT)) AS embeddings "
    f"FROM q LEFT JOIN ({_dense_from_sparse_sql(_sparse_vectors_sql('SELECT * FROM q', 'question', 'question'), 'question')}) d "
    "USING (question) WHERE q.question IS NOT NULL"
)

PRODUCT_DESCRIPTION_VECTORS_SQL = embedded_sql(
    f"SELECT product_id, product_description FROM ({LATEST_CATALOG_SQL})", "product_id", "product_description"
)

ANSWER_REQUEST_SQL = f"""
SELECT {FORM_CUSTOMER!r} AS customer_id, {FORM_QUESTION!r} AS question,
  coalesce((SELECT list(struct_pack(url := url) ORDER BY rank) FILTER (WHERE url IS NOT NULL)
            FROM (SELECT h.rank, {_FIRST_URL} AS url
                  FROM ({_top_k_sql(f"SELECT 1 AS qid, {FORM_QUESTION!r} AS text", 'qid')}) h
                  JOIN ({TEXT_INDEX_SOURCE_SQL}) c USING (product_id))), []) AS images"""
