"""Text search over the product text index: one query, or every request of a
table at once (a k-nearest-neighbour join of requests and products).

Requests are reduced to distinct token bags before anything is embedded or
scored: texts with the same tokens embed to the same vector, so the scoring
work grows with distinct questions, not with requests. Hits are then joined
back to the requests; the hot-phrase skew of that join is handled by adaptive
execution (runtime broadcast when the hit table is small, skew splitting
otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.embedding import HashingEmbedder
from vitrine.functions.text import first_image_url, normalize_question, token_key
from vitrine.operators.search import nearest, nearest_to_few
from vitrine.sources.tables import IMAGES_TYPE

QUERY_KEY = "_qkey"


def embed_questions(texts: DataFrame, text_col: str = "question", embedder=None) -> DataFrame:
    """Distinct normalised questions with their vectors."""
    embedder = embedder or HashingEmbedder()
    q = texts.select(normalize_question(F.col(text_col)).alias("question")).where(F.col("question").isNotNull()).distinct()
    return q.withColumn("embeddings", embedder.embed(F.col("question")))


def _token_vectors(keys: DataFrame, embedder) -> DataFrame:
    """Embed each distinct token key once and store the result."""
    return keys.distinct().withColumn("embeddings", embedder.embed(F.col(QUERY_KEY))).checkpoint()


def search_texts(spark: SparkSession, index: DataFrame, texts: list[str], k: int = 5, embedder=None) -> DataFrame:
    """Top k products for each of a few literal texts:
    ``text, rank, product_id, score``."""
    embedder = embedder or HashingEmbedder()
    lit = spark.createDataFrame([(t,) for t in texts], "text string").withColumn(QUERY_KEY, token_key(F.col("text")))
    vectors = _token_vectors(lit.select(QUERY_KEY).where(F.col(QUERY_KEY).isNotNull()), embedder)
    hits = nearest_to_few(vectors, index, k, query_key=QUERY_KEY)
    return lit.join(hits, QUERY_KEY).select("text", "rank", "product_id", "score")


def search_by_text(index: DataFrame, text: str, k: int = 5, columns: list[str] | None = None, embedder=None) -> DataFrame:
    """Top k index rows for one text: ``rank``, the chosen index columns
    (all but the vector by default), ``score``."""
    spark = index.sparkSession
    columns = columns or [c for c in index.columns if c != "embeddings"]
    hits = search_texts(spark, index, [text], k, embedder).select("rank", "product_id", "score")
    # At most k rows: a provably small broadcast side.
    rows = index.select(*columns).join(F.broadcast(hits), "product_id")
    return rows.select("rank", *columns, "score")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (redelivered copies are identical)."""
    return requests.dropDuplicates(["request_id"])


def request_keys(requests: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``request_id, _qkey`` (plus ``extra`` columns) for distinct requests
    with a token-bearing question."""
    req = distinct_requests(requests.select("request_id", "question", *extra))
    keyed = req.select("request_id", *extra, token_key(F.col("question")).alias(QUERY_KEY))
    return keyed.where(F.col(QUERY_KEY).isNotNull())


def key_hits(keys: DataFrame, index: DataFrame, k: int = 5, embedder=None) -> DataFrame:
    """Top k products per distinct token key: ``_qkey, rank, product_id, score``."""
    embedder = embedder or HashingEmbedder()
    vectors = _token_vectors(keys.select(QUERY_KEY), embedder)
    return nearest(vectors, index, k, query_key=QUERY_KEY)


def search_batch(index: DataFrame, requests: DataFrame, k: int = 5, embedder=None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Top k products for every distinct request with a token-bearing
    question: ``request_id, rank, product_id, score`` (plus ``extra``
    request columns, carried through without another join)."""
    req = request_keys(requests, extra)
    hits = key_hits(req, index, k, embedder)
    return req.join(hits, QUERY_KEY).select("request_id", *extra, "rank", "product_id", "score")


def hit_images(hits: DataFrame, index: DataFrame, group_key: str = QUERY_KEY) -> DataFrame:
    """Per group, the first image URL of each hit in rank order; hits with no
    URL are skipped, so the array can be empty."""
    urls = hits.join(index.select("product_id", first_image_url(F.col("images")).alias("_url")), "product_id")
    entry = F.when(F.col("_url").isNotNull(), F.struct(F.col("rank"), F.col("_url").alias("url")))
    grouped = urls.groupBy(group_key).agg(F.sort_array(F.collect_list(entry)).alias("_e"))
    return grouped.select(group_key, F.transform("_e", lambda e: F.struct(e["url"].alias("url"))).cast(IMAGES_TYPE).alias("images"))


def result_images(index: DataFrame, requests: DataFrame, k: int = 5, embedder=None) -> DataFrame:
    """Ordered image URLs of the top k hits of every request with hits.

    URLs are looked up once per distinct question, then joined back."""
    req = request_keys(requests)
    images = hit_images(key_hits(req, index, k, embedder), index)
    return req.join(images, QUERY_KEY).select("request_id", "images")
