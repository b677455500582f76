"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs of their coordinates under rotations
learned from a sample. Codes are split into substrings, each with an index of
its own. If two codes differ in at most r of all bits, some substring differs
in at most r / substrings of its bits, so probing the near values of every
substring finds every code within the radius. Codes found are reranked by the
cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm import tables

SAMPLE_ROWS = 5000  # vectors that the rotations and the radius are learned from
ROTATIONS = 2  # each gives as many bits as the vectors have components
SUBSTRING_BITS = 8
TARGET = 0.97  # share of the sample's true neighbours that the radius must take in
INDEX_ROWS = 8192  # vectors in an index block
QUERY_ROWS = 2048  # queries in a query block


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(vectors: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """A rotation that brings the vectors close to the corners of a cube, so
    that their signs keep most of what they hold (iterative quantisation)."""
    size = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(steps):
        u, _, v = np.linalg.svd(np.sign(vectors @ rotation).T @ vectors)
        rotation = (u @ v).T
    return rotation


@dataclass(frozen=True)
class BinaryCoder:
    rotations: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector; each byte is a substring of the code."""
        return np.packbits(_units(vectors) @ self.rotations > 0, axis=1)


def fit(vectors: np.ndarray, k: int) -> BinaryCoder:
    """Learn rotations, then the smallest radius that takes in TARGET of the
    sample's true k nearest neighbours."""
    units = _units(vectors)
    coder = BinaryCoder(np.concatenate([learn_rotation(units, seed) for seed in range(ROTATIONS)], axis=1), 0)
    codes = coder.codes(vectors)
    some = np.arange(0, len(units), max(1, len(units) // 500))
    cosine = units[some] @ units.T
    cosine[np.arange(len(some)), some] = -2
    near = np.argsort(-cosine, axis=1)[:, : max(1, min(k, len(units) - 1))]
    differing = np.bitwise_count(codes[some][:, None, :] ^ codes[near]).sum(axis=2, dtype=np.int64)
    return BinaryCoder(coder.rotations, int(np.quantile(differing, TARGET)) + 1)


def probed(codes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """For each query the rows that share a near substring with it, as bits.
    Every code within ``radius`` is among them, by the pigeonhole principle."""
    substrings = codes.shape[1]
    values = np.arange(256, dtype=np.uint8)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius // substrings
    found = np.zeros((len(queries), -(-len(codes) // 8)), np.uint8)
    for s in range(substrings):
        rows = np.packbits(codes[None, :, s] == values[:, None], axis=1)  # the rows with each value
        lists = np.stack([np.bitwise_or.reduce(rows[n], axis=0) for n in near])
        found |= lists[queries[:, s]]
    return found


def search_block(coder: BinaryCoder, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of one block for each query: query id, row id, cosine.
    A query that finds fewer than k rows within the radius scores the block."""
    codes, query_codes = coder.codes(vectors), coder.codes(queries)
    norms, query_norms = (np.sqrt(np.einsum("ij,ij->i", v, v)) for v in (vectors, queries))
    hits = np.unpackbits(probed(codes, query_codes, coder.radius), axis=1, count=len(ids)).astype(bool)
    words, query_words = (np.ascontiguousarray(np.pad(c, ((0, 0), (0, -c.shape[1] % 8)))).view(np.uint64) for c in (codes, query_codes))
    out = []
    for q in range(len(query_ids)):
        rows = np.flatnonzero(hits[q])
        rows = rows[np.bitwise_count(words[rows] ^ query_words[q]).sum(axis=1, dtype=np.int64) <= coder.radius]
        rows = rows[ids[rows] != query_ids[q]]
        if len(rows) < k:
            rows = np.flatnonzero(ids != query_ids[q])
        score = np.einsum("ij,j->i", vectors[rows], queries[q]) / (norms[rows] * query_norms[q])
        best = np.lexsort((ids[rows], -score))[:k]
        out.append((np.full(len(best), query_ids[q]), ids[rows[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a vector that has a direction: not null, no null or non-finite
    component, not all zero."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & value.isNotNull() & finite & F.exists(value, lambda x: x != 0)).select("vec_id", value.cast("array<double>").alias("embedding"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest rows of ``vectors`` for each row of ``queries``, itself
    excluded: ``query_id, rank, vec_id, score``. Ties go to the smaller vec_id.

    Both tables hold ``vec_id`` and ``embedding``, all of one dimension. Every
    block of queries meets every block of vectors, and k rows a query leave it.
    """
    spark = vectors.sparkSession
    rows, asked = usable(vectors), usable(queries)
    schema = "query_id long, vec_id long, score double"
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    coder = fit(_matrix(sample["embedding"]), k)
    index_blocks = -(-rows.count() // INDEX_ROWS)
    query_blocks = max(1, -(-asked.count() // QUERY_ROWS))
    def block(n: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.select(block(index_blocks).alias("i"), every(query_blocks).alias("q"), "vec_id", "embedding")
    right = asked.select(every(index_blocks).alias("i"), block(query_blocks).alias("q"), "vec_id", "embedding")

    def search(index: pa.Table, own: pa.Table) -> pa.Table:
        if not len(index) or not len(own):
            found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        else:
            found = search_block(coder, index["vec_id"].to_numpy(), _matrix(index["embedding"]), own["vec_id"].to_numpy(), _matrix(own["embedding"]), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = left.groupBy("i", "q").cogroup(right.groupBy("i", "q")).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = tables.read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
