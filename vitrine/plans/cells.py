"""Approximate search jobs over the cell index of the product vectors.

The cells are made once for each version of the vector index. Searches read the
stored cells and probe a few of them. ``approximate_search_recall`` compares that
with exact search once for each version of the cells; searches only report it.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import cells
from vitrine.operators.search import nearest
from vitrine.plans.vectors import SCORE_DECIMALS, TOP_K, current_vector_index, normalized_question_vectors
from vitrine.session import shared_dir
from vitrine.sources.sinks import read_if_stored
from vitrine.sources.versioned import VersionedTable, location_key

N_CELLS = 64
PROBES = 4
MEASURED_EVERY = 20  # one product in so many is compared with all others
RECALL_SCHEMA = "searched_by string, probes int, cells int, recall_at_5 double"

log = logging.getLogger(__name__)


def _probe(queries: DataFrame, members: DataFrame, centroids: DataFrame, key: str) -> DataFrame:
    index = cells.CellIndex(members.select("product_id", "cell"), centroids)
    return cells.approximate_nearest(
        queries, members, index, TOP_K, PROBES, query_key=key, exclude_self=key == "query_id", decimals=SCORE_DECIMALS
    )


def _measured_recall(queries: DataFrame, members: DataFrame, centroids: DataFrame, key: str) -> float:
    """Recall over all queries, against the exact search."""
    asked = queries.select(key, "embeddings").checkpoint()
    exact = nearest(asked, members, TOP_K, query_key=key, exclude_self=key == "query_id", decimals=SCORE_DECIMALS)
    return cells.recall_at_k(_probe(asked, members, centroids, key), exact, key, TOP_K)


def current_cells(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, str]:
    """The stored cells of the current vector index: ``product_id, embeddings,
    cell`` rows, the centroids, and where the recall of these cells is kept. They
    are made anew when the vector index has a new version or their number has
    changed."""
    vectors, version = current_vector_index(spark, tables_dir)
    table = VersionedTable(spark, shared_dir(spark, f"vector_cells-{location_key(tables_dir)}"))
    current = table.current()
    made_for = {"vector_version": version.version, "cells": N_CELLS}
    if current is None or current.meta.get("made_for") != made_for:
        index = vectors.read(version)
        built = cells.spherical_kmeans(index, N_CELLS)
        number = time.time_ns() // 1000
        centroid_path = f"{table.root}/_centroids/v={number}"
        built.centroids.write.parquet(centroid_path)
        members = index.select("product_id", "embeddings").join(built.assignments, "product_id")
        current = table.commit(members, {"made_for": made_for, "centroids": centroid_path}, version=number)
    recall_path = f"{table.root}/_recall/v={current.version}-{PROBES}-{cells.CANDIDATES_PER_HIT}"
    return table.read(current), spark.read.parquet(current.meta["centroids"]), recall_path


def _report_recall(spark: SparkSession, recall_path: str) -> None:
    """Log the recall of the cells that a search is about to probe."""
    stored = read_if_stored(spark, recall_path, schema=RECALL_SCHEMA)
    recall = "not measured yet" if stored is None else {r.searched_by: r.recall_at_5 for r in stored.collect()}
    log.info("approximate search probes %d of %d cells; recall at %d: %s", PROBES, N_CELLS, TOP_K, recall)


def cluster_product_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each indexed product's cell of a spherical k-means fixed point."""
    members, _, _ = current_cells(spark, tables_dir)
    return members.select("product_id", "cell")


def approximate_search_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall at 5 of the stored cells against exact search over all products: of
    all questions, and of the products whose id is divisible by MEASURED_EVERY."""
    members, centroids, recall_path = current_cells(spark, tables_dir)
    stored = read_if_stored(spark, recall_path, schema=RECALL_SCHEMA)
    if stored is None:
        products = members.where(F.col("product_id") % MEASURED_EVERY == 0).withColumnRenamed("product_id", "query_id")
        recall = {
            "question": _measured_recall(normalized_question_vectors(spark, tables_dir), members, centroids, "question"),
            "product": _measured_recall(products, members, centroids, "query_id"),
        }
        rows = [(kind, PROBES, N_CELLS, share) for kind, share in recall.items()]
        spark.createDataFrame(rows, RECALL_SCHEMA).write.mode("overwrite").parquet(recall_path)
        stored = spark.read.parquet(recall_path)
    return stored


def search_approximate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top five for every cached question vector."""
    members, centroids, recall_path = current_cells(spark, tables_dir)
    _report_recall(spark, recall_path)
    found = _probe(normalized_question_vectors(spark, tables_dir), members, centroids, "question")
    return found.select("question", "rank", "product_id", "score")


def similar_products_approximate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate five nearest other products for every indexed product."""
    members, centroids, recall_path = current_cells(spark, tables_dir)
    _report_recall(spark, recall_path)
    found = _probe(members.select(F.col("product_id").alias("query_id"), "embeddings"), members, centroids, "query_id")
    return found.select(F.col("query_id").alias("product_id"), "rank", F.col("product_id").alias("similar_id"), "score")
