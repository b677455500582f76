"""Exact k-nearest-neighbour search by cosine, as a blocked Spark job.

Queries and items are hashed into blocks. Each (query block, item block)
cell is one group of a co-grouped shuffle: the query block is replicated to
every item block and the item block to every query block, which is the
classic block layout of a distributed matrix product. A task scores its cell
with one NumPy matrix product (double precision) and keeps only its own top k
per query, so what crosses the second shuffle is k rows per query and block,
never all pairs. A final ``row_number`` window (which Spark limits partially
before its shuffle) merges the blocks.

Ordering is score descending, then item key ascending; scores may be zero or
negative. Items and queries with NULL or all-zero vectors never match. The
work per task is bounded by the block sizes, whatever the table sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of a score matrix processed at once inside a task.
_CHUNK_ROWS = 256
# Queries with at most this share of non-zero values are scored by those alone.
_FEW_VALUES = 1 / 32
# Items that stand for each other in a first look, and how far single precision is off at most.
_GROUP_ITEMS = 64
_SINGLE_ERROR = 1e-5
# Cells of a search for each core, so that cores finish at about the same time.
CELLS_PER_CORE = 4


def _arrow_type(data_type: T.DataType) -> pa.DataType:
    """Arrow type of a query key column."""
    if isinstance(data_type, T.StringType):
        return pa.string()
    if isinstance(data_type, T.LongType):
        return pa.int64()
    if isinstance(data_type, T.IntegerType):
        return pa.int32()
    raise TypeError(f"unsupported query key type {data_type.simpleString()}")


def top_k_rows(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column indices of the top k of each row of ``scores``, by
    score descending then column ascending (columns are in key order)."""
    rows, cols = scores.shape
    if cols <= k:
        r, c = np.nonzero(np.isfinite(scores) | np.isneginf(scores))
        return r, c
    threshold = np.partition(scores, cols - k, axis=1)[:, cols - k]
    r, c = np.nonzero(scores >= threshold[:, None])
    equal = scores[r, c] == threshold[r]
    # Ties at the threshold fill the room that better scores leave, in key order.
    room = k - np.bincount(r[~equal], minlength=rows)
    ties = np.bincount(r[equal], minlength=rows)
    nth = np.cumsum(equal) - (np.cumsum(ties) - ties)[r]
    take = ~equal | (nth <= room[r])
    return r[take], c[take]


def block_of(key: str, blocks: int):
    """Block number of a key, as an int."""
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def every_block(blocks: int):
    """One row per block number (replication of a side to every block)."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<int>"))


def block_counts(n_queries: int, n_items: int, query_block_rows: int, item_block_rows: int, parallelism: int) -> tuple[int, int]:
    """Blocks per side: bounded block sizes, and at least ``parallelism``
    cells when the data allows, gained by splitting the larger side (the
    other side is replicated once per block of this one)."""
    q_blocks = max(1, math.ceil(n_queries / query_block_rows))
    i_blocks = max(1, math.ceil(n_items / item_block_rows))
    if q_blocks * i_blocks < parallelism:
        if n_queries >= n_items:
            q_blocks = max(q_blocks, min(n_queries, math.ceil(parallelism / i_blocks)))
        else:
            i_blocks = max(i_blocks, min(n_items, math.ceil(parallelism / q_blocks)))
    return q_blocks, i_blocks


def _flat_rows(arr: pa.ListArray, column: str) -> np.ndarray:
    """A list array as a dense matrix of the list's own type, read straight from
    the flat value buffer."""
    n = len(arr)
    if n == 0:
        return np.zeros((0, 0))
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    if flat.size % n:
        raise ValueError(f"vectors of {column} differ in length")
    return flat.reshape(n, flat.size // n)


def short_form(vectors: Column, values: T.DataType) -> Column:
    """Vectors as ``width, places, kept``: the non-zero values and where they stand
    if they are few, as in vectors of texts, else all values and no places.
    Copies for other tasks are made of this form."""

    @F.arrow_udf(T.StructType([T.StructField("width", T.IntegerType()), T.StructField("places", T.ArrayType(T.IntegerType())), T.StructField("kept", values)]))
    def shorten(arr: pa.Array) -> pa.Array:
        rows = _flat_rows(arr, "a batch")
        counts = np.count_nonzero(rows, axis=1)
        few = counts * 2 < rows.shape[1]
        places = np.nonzero(rows[few])[1]
        kept = rows[(rows != 0) | ~few[:, None]]
        edges = [np.concatenate(([0], np.cumsum(sizes))).astype(np.int32) for sizes in (np.where(few, counts, 0), np.where(few, counts, rows.shape[1]))]
        lists = [pa.ListArray.from_arrays(pa.array(e), pa.array(x)) for e, x in zip(edges, (places.astype(np.int32), kept))]
        return pa.StructArray.from_arrays([pa.array(np.full(len(rows), rows.shape[1], np.int32)), *lists], names=["width", "places", "kept"])

    return shorten(vectors)


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    """A column of vectors, as lists or in short form, as a dense matrix."""
    arr = table.column(column).combine_chunks()
    if not pa.types.is_struct(arr.type) or len(arr) == 0:
        return _flat_rows(arr, column) if len(arr) else np.zeros((0, 0))
    widths, places, kept = arr.flatten()
    widths = widths.to_numpy()
    if widths.min() != widths.max():
        raise ValueError(f"vectors of {column} differ in length")
    sizes, values = np.diff(kept.offsets.to_numpy()), kept.flatten().to_numpy(zero_copy_only=False)
    whole = sizes == widths
    if whole.all():
        return values.reshape(len(arr), widths[0])
    rows = np.zeros((len(arr), widths[0]), values.dtype)
    rows[np.repeat(np.flatnonzero(~whole), sizes[~whole]), places.flatten().to_numpy()] = values[np.repeat(~whole, sizes)]
    rows[whole] = values[np.repeat(whole, sizes)].reshape(-1, widths[0])
    return rows


def _squares(rows: np.ndarray) -> tuple[np.ndarray, bool]:
    """The squared length of each row in double precision, and whether all
    values are whole numbers."""
    squares, whole = np.zeros(len(rows)), True
    for start in range(0, len(rows), _CHUNK_ROWS):
        part = rows[start : start + _CHUNK_ROWS].astype(np.float64)
        squares[start : start + _CHUNK_ROWS] = np.einsum("ij,ij->i", part, part)
        whole = whole and bool((part == np.rint(part)).all())
    return squares, whole


def _best_by_few_values(
    queries: Iterator[np.ndarray], query_ss: np.ndarray, items: np.ndarray, item_ss: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query its top ``k`` items and their scores. Made for
    whole-numbered queries with few non-zero values, such as short texts: only
    those values are multiplied. A first look in single precision leaves the
    items that can be among the best; these are scored in double precision."""
    by_place = np.ascontiguousarray(items.T)
    shrink = (1 / np.sqrt(item_ss)).astype(np.float32)
    groups, every = len(items) // _GROUP_ITEMS, np.arange(len(items))
    for query, squares in zip(queries, query_ss):
        at = np.flatnonzero(query)
        products = by_place[at[0]] * query[at[0]]
        for place in at[1:]:
            products += by_place[place] * query[place]
        likely = every
        if groups > k:
            near = products * shrink
            # k groups have an item this good, so the k best are no worse.
            tops = near[: groups * _GROUP_ITEMS].reshape(_GROUP_ITEMS, groups).max(axis=0)
            floor = np.partition(tops, groups - k)[groups - k]
            likely = np.flatnonzero(near >= floor - abs(floor) * _SINGLE_ERROR)
        scores = products[likely] / np.sqrt(squares * item_ss[likely])
        best = np.argsort(-scores, kind="stable")[:k]
        yield likely[best], scores[best]


def _cell_scorer(k: int, exclude_self: bool, decimals: int | None, key_type: pa.DataType):
    out_schema = pa.schema([("qk", key_type), ("ik", pa.int64()), ("score", pa.float64())])

    def score_cell(queries: pa.Table, items: pa.Table) -> pa.Table:
        empty = out_schema.empty_table()
        if queries.num_rows == 0 or items.num_rows == 0:
            return empty
        items = items.sort_by("ik")
        item_keys = items.column("ik").to_numpy()
        mat = _matrix(items, "iv")
        item_ss, whole_items = _squares(mat)
        keep = item_ss > 0
        if not keep.all():
            mat, item_ss, item_keys = mat[keep], item_ss[keep], item_keys[keep]
        if len(item_keys) == 0:
            return empty
        qmat = _matrix(queries, "qv")
        if qmat.shape[1] != mat.shape[1]:
            raise ValueError(f"query vectors have {qmat.shape[1]} values, items {mat.shape[1]}")
        query_ss, whole_queries = _squares(qmat)
        live = np.nonzero(query_ss > 0)[0]
        qkeys = queries.column("qk").combine_chunks().take(pa.array(live, type=pa.int64()))
        if len(live) == 0:
            return empty
        query_ss = query_ss[live]
        # Products of whole numbers are exact in single precision, too, while no
        # sum can pass 2**24; the lengths bound every sum.
        exact = whole_items and whole_queries and query_ss.max() * item_ss.max() < 2.0**48
        kind = np.float32 if exact else np.float64
        mat = mat.astype(kind, copy=False)
        plain = exact and decimals is None and not exclude_self and "excluded" not in queries.column_names
        parts = []
        # Long questions would take longer by their single values, so each query has its own way.
        short = plain & (np.count_nonzero(qmat, axis=1)[live] <= qmat.shape[1] * _FEW_VALUES)
        few, many = np.flatnonzero(short), np.flatnonzero(~short)
        if len(few):
            places, scores = zip(*_best_by_few_values((qmat[row] for row in live[few]), query_ss[few], mat, item_ss, k))
            rows = pa.array(np.repeat(few, [len(p) for p in places]))
            parts.append(pa.table([qkeys.take(rows), item_keys[np.concatenate(places)], np.concatenate(scores)], schema=out_schema))
        for start in range(0, len(many), _CHUNK_ROWS):
            some = many[start : start + _CHUNK_ROWS]
            scores = (qmat[live[some]].astype(kind, copy=False) @ mat.T) / np.sqrt(query_ss[some, None] * item_ss[None, :])
            if decimals is not None:
                scores = np.round(scores, decimals)
            if "excluded" in queries.column_names:
                lists = queries["excluded"].combine_chunks().take(pa.array(live[some], type=pa.int64()))
                rows, barred = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
                at = np.minimum(np.searchsorted(item_keys, barred), len(item_keys) - 1)
                hit = item_keys[at] == barred
                scores[rows[hit], at[hit]] = -np.inf
            if exclude_self:
                own = qkeys.take(pa.array(some)).to_numpy(zero_copy_only=False)
                scores[own[:, None] == item_keys[None, :]] = -np.inf
            r, c = top_k_rows(scores, k)
            s = scores[r, c]
            ok = np.isfinite(s)
            rows = pa.array(some[r[ok]], type=pa.int64())
            parts.append(pa.table({"qk": qkeys.take(rows), "ik": pa.array(item_keys[c[ok]], type=pa.int64()),
                                   "score": pa.array(s[ok], type=pa.float64())}, schema=out_schema))
        return pa.concat_tables(parts) if parts else empty

    return score_cell


def nearest(
    queries: DataFrame,
    items: DataFrame,
    k: int = 5,
    query_key: str = "question",
    item_key: str = "product_id",
    query_vector: str = "embeddings",
    item_vector: str = "embeddings",
    exclude_self: bool = False,
    decimals: int | None = None,
    query_block_rows: int = 32768,
    item_block_rows: int = 16384,
    rank_col: str = "rank",
    excluded: str | None = None,
) -> DataFrame:
    """Top ``k`` items per query by cosine.

    ``excluded`` names a column with the item keys that a query must not get, an
    array of bigint that is never NULL.
    Returns ``query_key, rank (int), item_key, score (double)``. Pass stored
    (or checkpointed) inputs: each side is counted once to size the blocks.
    ``decimals`` rounds scores before ordering, which makes ties between
    identical float vectors deterministic; integer-valued vectors need none.
    """
    spark = queries.sparkSession
    barred = [F.col(excluded).alias("excluded")] if excluded else []
    q = queries.select(F.col(query_key).alias("qk"), F.col(query_vector).alias("qv"), *barred).where(F.col("qv").isNotNull())
    i = items.select(F.col(item_key).cast("bigint").alias("ik"), F.col(item_vector).alias("iv")).where(F.col("iv").isNotNull())
    n_queries, n_items = q.count(), i.count()
    key_type = q.schema["qk"].dataType
    out_schema = T.StructType(
        [T.StructField("qk", key_type, True), T.StructField("ik", T.LongType(), True), T.StructField("score", T.DoubleType(), True)]
    )
    if n_queries == 0 or n_items == 0:
        cells = spark.createDataFrame([], out_schema)
    else:
        q_blocks, i_blocks = block_counts(
            n_queries, n_items, query_block_rows, item_block_rows, CELLS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        # Both sides must give the block keys the same type, or equal keys
        # would hash to different shuffle partitions.
        q, i = (side.withColumn(v, short_form(F.col(v), side.schema[v].dataType)) for side, v in ((q, "qv"), (i, "iv")))
        qb = q.withColumn("qb", block_of("qk", q_blocks)).withColumn("ib", every_block(i_blocks))
        ib = i.withColumn("ib", block_of("ik", i_blocks)).withColumn("qb", every_block(q_blocks))
        cells = (
            qb.groupBy("qb", "ib")
            .cogroup(ib.groupBy("qb", "ib"))
            .applyInArrow(_cell_scorer(k, exclude_self, decimals, _arrow_type(key_type)), out_schema)
        )
    return _best(cells, k, query_key, item_key, rank_col)


def _best(scored: DataFrame, k: int, query_key: str, item_key: str, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy("qk").orderBy(F.desc("score"), F.asc("ik"))
    ranked = scored.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    return ranked.select(
        F.col("qk").alias(query_key),
        F.col(rank_col).cast("int").alias(rank_col),
        F.col("ik").alias(item_key),
        "score",
    )


def nearest_to_few(
    queries: DataFrame,
    items: DataFrame,
    k: int = 5,
    query_key: str = "question",
    item_key: str = "product_id",
    vec: str = "embeddings",
    decimals: int | None = None,
) -> DataFrame:
    """:func:`nearest` for queries that are few by the caller's purpose, such as
    one typed question. They are sent to the items, which stay where they are;
    only each batch's own top ``k`` is shuffled."""
    few = queries.select(F.col(query_key).alias("qk"), F.col(vec).alias("qv")).where(F.col("qv").isNotNull()).toArrow()
    score = _cell_scorer(k, False, decimals, few.schema.field("qk").type)

    def batch_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from score(few, pa.Table.from_batches([batch])).to_batches()

    candidates = items.select(F.col(item_key).cast("bigint").alias("ik"), F.col(vec).alias("iv")).where(F.col("iv").isNotNull())
    key_type = queries.schema[query_key].dataType.simpleString()
    return _best(candidates.mapInArrow(batch_hits, f"qk {key_type}, ik bigint, score double"), k, query_key, item_key)


def nearest_of_few(queries: DataFrame, items: DataFrame, query_key: str, item_key: str, vec: str = "embeddings") -> DataFrame:
    """The nearest item of each query, from items that are few by the caller's
    purpose, such as centroids: ``query_key, item_key, score``. The items are sent
    to the queries and nothing is shuffled."""
    few = items.select(F.col(item_key).cast("bigint").alias("ik"), F.col(vec).alias("iv")).toArrow()
    score = _cell_scorer(1, False, None, pa.int64())

    def nearest_item(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from score(pa.Table.from_batches([batch]), few).to_batches()

    asked = queries.select(F.col(query_key).cast("bigint").alias("qk"), F.col(vec).alias("qv")).where(F.col("qv").isNotNull())
    found = asked.mapInArrow(nearest_item, "qk bigint, ik bigint, score double")
    return found.select(F.col("qk").alias(query_key), F.col("ik").alias(item_key), "score")


def nearest_in_groups(
    queries: DataFrame,
    items: DataFrame,
    k: int = 5,
    query_key: str = "question",
    item_key: str = "product_id",
    group: str = "cell",
    query_vector: str = "embeddings",
    item_vector: str = "embeddings",
    exclude_self: bool = False,
    decimals: int | None = None,
    query_block_rows: int = 16384,
    item_block_rows: int = 16384,
    rank_col: str = "rank",
) -> DataFrame:
    """Top ``k`` items per query, scoring a query only against the items of
    the groups it is listed with (a query row per probed group).

    Each group's items and queries are split into blocks of about ``item_block_rows``
    and ``query_block_rows``, so one large group never lands in a single task,
    and items are copied only for the query blocks of their own group. The
    number of groups must be small enough to collect their sizes (cells of a
    coarse index)."""
    spark = queries.sparkSession
    q = queries.select(
        F.col(query_key).alias("qk"), F.col(query_vector).alias("qv"), F.col(group).cast("int").alias("g")
    ).where(F.col("qv").isNotNull())
    i = items.select(
        F.col(item_key).cast("bigint").alias("ik"), F.col(item_vector).alias("iv"), F.col(group).cast("int").alias("g")
    ).where(F.col("iv").isNotNull())
    sizes = {r["g"]: r["count"] for r in i.groupBy("g").count().collect()}
    asking = {r["g"]: r["count"] for r in q.groupBy("g").count().collect()}
    key_type = q.schema["qk"].dataType
    out_schema = T.StructType(
        [T.StructField("qk", key_type, True), T.StructField("ik", T.LongType(), True), T.StructField("score", T.DoubleType(), True)]
    )
    shared = sorted(sizes.keys() & asking.keys())
    if not shared:
        cells = spark.createDataFrame([], out_schema)
    else:
        blocks = spark.createDataFrame(
            [(g, math.ceil(asking[g] / query_block_rows), math.ceil(sizes[g] / item_block_rows)) for g in shared], "g int, nq int, ni int"
        )
        # One row per group: a small, size-bounded broadcast side.
        qb = (
            q.join(F.broadcast(blocks), "g")
            .withColumn("qb", F.pmod(F.xxhash64("qk"), F.col("nq")).cast("int"))
            .withColumn("ib", F.explode(F.sequence(F.lit(0), F.col("ni") - 1).cast("array<int>")))
            .drop("nq", "ni")
        )
        ib = (
            i.join(F.broadcast(blocks), "g")
            .withColumn("ib", F.pmod(F.xxhash64("ik"), F.col("ni")).cast("int"))
            .withColumn("qb", F.explode(F.sequence(F.lit(0), F.col("nq") - 1).cast("array<int>")))
            .drop("nq", "ni")
        )
        cells = (
            qb.groupBy("g", "qb", "ib")
            .cogroup(ib.groupBy("g", "qb", "ib"))
            .applyInArrow(_cell_scorer(k, exclude_self, decimals, _arrow_type(key_type)), out_schema)
        )
    return _best(cells, k, query_key, item_key, rank_col)
