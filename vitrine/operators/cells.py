"""A coarse cell index over vectors (an inverted-file index, Jégou et al.,
"Product Quantization for Nearest Neighbor Search", TPAMI 2011) and the
approximate search that probes it.

Cells come from spherical k-means: Spark ML's distributed k-means with
cosine distance gives the start, then Lloyd steps run to an exact fixed
point, where every vector's own cell has the highest cosine to it among the
unit-length mean directions of all cells. Each task assigns its vectors and
sums them by cell, so a step shuffles one sum per cell and task and no
vectors; only the k centroids (a bounded table) are ever brought together.

A query probes its nearest cells, and more only while they hold fewer than ten
items for each hit wanted, and scores those items exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.search import nearest_in_groups, nearest_of_few

CANDIDATES_PER_HIT = 10  # items that the probed cells must hold for each hit wanted


@dataclass
class CellIndex:
    assignments: DataFrame  # key, cell
    centroids: DataFrame  # cell, embeddings (unit length)


def _normalize(df: DataFrame, vec: str) -> DataFrame:
    """Scale ``vec`` to unit length with Spark ML's L2 normalizer (JVM);
    zero vectors drop."""
    as_vector = df.withColumn("_v", array_to_vector(vec)).drop(vec)
    scaled = Normalizer(p=2.0, inputCol="_v", outputCol="_u").transform(as_vector)
    out = scaled.withColumn(vec, vector_to_array("_u")).drop("_v", "_u")
    return out.where(F.exists(vec, lambda x: x != 0))


def unit_vectors(df: DataFrame, key: str = "product_id", vec: str = "embeddings") -> DataFrame:
    """Vectors scaled to unit length; zero vectors drop."""
    return _normalize(df.select(key, vec), vec)


def _cell_sums(units: DataFrame, centroids: np.ndarray, before: np.ndarray | None, vec: str) -> list[Row]:
    """For each cell with members: the sum of its unit vectors, and how many of
    them had another cell under the centroids ``before``. Vectors are summed
    where they are; only one sum per cell and task is shuffled."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes, moved = np.zeros_like(centroids), np.zeros(len(centroids), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            rows = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            own = (rows @ centroids.T).argmax(axis=1)
            sizes += np.bincount(own, minlength=len(centroids))
            for cell in np.unique(own):
                sums[cell] += rows[own == cell].sum(axis=0)
            if before is not None:
                moved += np.bincount(own[own != (rows @ before.T).argmax(axis=1)], minlength=len(centroids))
        held = np.flatnonzero(sizes)
        ends = pa.array(np.arange(0, (len(held) + 1) * sums.shape[1], sums.shape[1], dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(moved[held]), pa.ListArray.from_arrays(ends, pa.array(sums[held].ravel()))], names=["cell", "moved", "total"]
        )

    parts = units.select(vec).mapInArrow(totals, "cell int, moved long, total array<double>")
    summed = parts.groupBy("cell").agg(F.sum("moved").alias("moved"), Summarizer.sum(array_to_vector("total")).alias("total"))
    return summed.collect()


def _unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _centroid_rows(spark: SparkSession, centroids: np.ndarray, vec: str) -> DataFrame:
    return spark.createDataFrame(list(enumerate(centroids.tolist())), f"cell int, {vec} array<double>")


def _assign(units: DataFrame, centroids: DataFrame, key: str, vec: str) -> DataFrame:
    hits = nearest_of_few(units, centroids, key, "cell", vec)
    return hits.select(key, F.col("cell").cast("int").alias("cell"), "score")


def spherical_kmeans(
    vectors: DataFrame, k: int = 64, key: str = "product_id", vec: str = "embeddings", seed: int = 7, max_rounds: int = 100
) -> CellIndex:
    """Cells of a fixed point of spherical k-means over ``vectors``. Raises an
    error if ``max_rounds`` do not reach one."""
    spark = vectors.sparkSession
    units = unit_vectors(vectors, key, vec).checkpoint()
    n = units.count()
    k_eff = max(1, min(k, n))
    model = KMeans(k=k_eff, distanceMeasure="cosine", seed=seed, maxIter=30, featuresCol="_v").fit(
        units.select(array_to_vector(vec).alias("_v"))
    )
    before, centroids, missing = None, _unit_rows(np.array(model.clusterCenters())), []
    for _ in range(max_rounds + 1):
        found = _cell_sums(units, centroids, before, vec)
        if before is not None and not missing and not any(r["moved"] for r in found):
            break
        sums = {r["cell"]: r["total"].toArray() for r in found if np.any(r["total"].toArray())}
        missing = sorted(set(range(k_eff)) - set(sums))
        if missing:
            # Reseed each empty cell with one of the vectors farthest from its
            # own centroid (a bounded handful of rows).
            assigned = _assign(units, _centroid_rows(spark, centroids, vec), key, vec)
            far = assigned.orderBy(F.asc("score"), F.asc(key)).limit(len(missing)).select(key).collect()
            seeds = units.where(F.col(key).isin([r[key] for r in far])).orderBy(key).collect()
            sums |= {c: np.array(s[vec]) for c, s in zip(missing, seeds)}
        before, centroids = centroids, _unit_rows(np.array([sums.get(c, centroids[c]) for c in range(len(centroids))]))
    else:
        raise RuntimeError(f"k-means reached no fixed point in {max_rounds} rounds")
    final = _centroid_rows(spark, centroids, vec)
    return CellIndex(_assign(units, final, key, vec).select(key, "cell").checkpoint(), final)


def probe_cells(queries: DataFrame, centroids: DataFrame, cell_sizes: DataFrame, n_cells: int, min_probes: int,
                min_candidates: int, key: str = "question", vec: str = "embeddings") -> DataFrame:
    """``key, vec, cell`` for the nearest cells of each query: at least
    ``min_probes`` cells, and more until ``min_candidates`` items are
    covered, ``n_cells`` at most. The centroids, which are few, are sent to the queries, and nothing
    is shuffled."""
    rows = centroids.join(cell_sizes, "cell").select("cell", vec, "size").orderBy("cell").collect()
    cells, sizes = np.array([r["cell"] for r in rows], np.int32), np.array([r["size"] for r in rows], np.int64)
    means = _unit_rows(np.array([r[vec] for r in rows], np.float64).reshape(len(rows), -1))

    def nearest_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not len(cells):
                continue
            ranked = np.argsort(-(batch.column(1).flatten().to_numpy().reshape(len(batch), -1) @ means.T), axis=1, kind="stable")
            before = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
            row, rank = np.nonzero(((np.arange(len(cells)) < min_probes) | (before < min_candidates))[:, :n_cells])
            asked = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*asked.columns, pa.array(cells[ranked[row, rank]])], names=[key, vec, "cell"])

    asked = queries.select(key, vec).where(F.col(vec).isNotNull())
    return asked.mapInArrow(nearest_cells, T.StructType([*asked.schema.fields, T.StructField("cell", T.IntegerType())]))


def approximate_nearest(
    queries: DataFrame,
    items: DataFrame,
    index: CellIndex,
    k: int = 5,
    n_probes: int = 4,
    query_key: str = "question",
    item_key: str = "product_id",
    vec: str = "embeddings",
    exclude_self: bool = False,
    decimals: int | None = None,
) -> DataFrame:
    """Top k by exact cosine among the items of each query's probed cells.
    ``items`` may already carry ``cell`` (an index stored partitioned by
    cell); otherwise the assignments are joined on."""
    sizes = index.assignments.groupBy("cell").agg(F.count(F.lit(1)).alias("size"))
    probing = probe_cells(queries, index.centroids, sizes, index.centroids.count(), n_probes, CANDIDATES_PER_HIT * k, query_key, vec)
    if "cell" in items.columns:
        cells = items.select(item_key, vec, "cell")
    else:
        cells = items.select(item_key, vec).join(index.assignments.withColumnRenamed(index.assignments.columns[0], item_key), item_key)
    return nearest_in_groups(
        probing, cells, k, query_key=query_key, item_key=item_key, group="cell",
        query_vector=vec, item_vector=vec, exclude_self=exclude_self, decimals=decimals,
    )


def recall_at_k(approx: DataFrame, exact: DataFrame, key: str, k: int = 5) -> float:
    """Mean over queries of the share of returned items whose exact score is
    at least the exact k-th best score."""
    kth = exact.groupBy(key).agg(F.min("score").alias("_kth"), F.count(F.lit(1)).alias("_n"))
    hits = approx.join(kth, key).groupBy(key).agg(
        (F.count_if(F.col("score") >= F.col("_kth") - F.lit(1e-12)) / F.first("_n")).alias("_r")
    )
    per_query = kth.select(key).join(hits, key, "left").select(F.coalesce("_r", F.lit(0.0)).alias("_r"))
    row = per_query.agg(F.avg("_r")).collect()[0][0]
    return float(row) if row is not None else 1.0
