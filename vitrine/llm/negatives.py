"""Hard negatives for contrastive training: items of another label that score
nearly as high with an anchor as one of its positives.

Scores are exact integer inner products. Vectors are stored as bit planes: one
byte holds one bit of eight dimensions. For an anchor, the sums of all subsets
of eight of its components fill a table of 256 entries; each byte of a candidate
then costs one look-up, and planes are added up by shifting (the method of the
Four Russians). No component is multiplied.

Anchors and candidates are dealt to blocks, and every block of anchors meets
every block of candidates. A copy of a candidate takes about as many bytes as
the anchors of one block take microseconds to be scored with it, so scoring, not
copying, is what a larger table costs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm import tables

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
LOWEST_PERCENT = 80  # of the positive's score
ANCHOR_BLOCK = 8_000
ROW_BLOCK = 20_000
ANCHORS_AT_ONCE = 64  # whose tables stay in the processor's cache


def counted_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, counts``: every component times SCALE, rounded down.
    Rows without an id, a label, a vector or with a component that is null or not
    finite are left out. Of rows that share a vec_id the smallest is taken."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull() & finite)
    counts = F.transform(value, lambda x: F.floor(x.cast("double") * SCALE))
    own = whole.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), counts.alias("counts")).alias("row"))
    return own.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.counts")


def bit_planes(counts: np.ndarray, bits: int) -> np.ndarray:
    """(plane, group of eight dimensions, row): the two's complement of each
    count, one byte for each bit of eight neighbouring dimensions."""
    planes = [np.packbits((counts >> np.int64(p)) & 1, axis=1, bitorder="little").T for p in range(bits)]
    return np.ascontiguousarray(np.stack(planes))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group, subset, anchor): the sum of each subset of eight components."""
    rows, dims = anchors.shape
    groups = np.zeros((-(-dims // 8) * 8, rows), np.int64)
    groups[:dims] = anchors.T
    groups = groups.reshape(-1, 8, rows)
    sums = np.zeros((len(groups), 256, rows), np.int64)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + groups[:, i : i + 1]
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(row, anchor): the inner products. The highest plane holds the sign."""
    sums = subset_sums(anchors)
    total = np.zeros((planes.shape[2], len(anchors)), np.int64)
    for p in reversed(range(len(planes))):
        total <<= 1
        for table, own in zip(sums, planes[p]):
            if p == len(planes) - 1:
                total -= table[own]
            else:
                total += table[own]
    return total


def first_places(score: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest allowed scores; among equal ones the first."""
    places = np.flatnonzero(allowed)
    if len(places) > k:
        own = score[places]
        least = np.partition(own, len(own) - k)[len(own) - k]
        above = places[own > least]
        places = np.concatenate((above, places[own == least][: k - len(above)]))
    return places


def scored_blocks(anchors: pa.Table, rows: pa.Table, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """The place of each anchor and its scores with all rows."""
    packed = np.frombuffer(b"".join(rows["planes"].to_pylist()), np.uint8)
    planes = np.ascontiguousarray(packed.reshape(len(rows), bits, -1).transpose(1, 2, 0))
    counts = anchors["counts"].combine_chunks()
    asked = counts.flatten().to_numpy().reshape(len(anchors), -1)
    for first in range(0, len(anchors), ANCHORS_AT_ONCE):
        found = np.ascontiguousarray(scores(asked[first : first + ANCHORS_AT_ONCE], planes).T)
        yield from enumerate(found, first)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, the negatives that are hard
    for the two.

    ``vectors`` has vec_id, label and embedding. An anchor's positives are the
    POSITIVES other rows of its label with the highest scores; ``rank`` orders
    the NEGATIVES highest rows of other labels whose score is between
    LOWEST_PERCENT and all of the positive's. Ties go to the smaller vec_id.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; pairs without any such row are absent. Shorter vectors
    count as if they ended in zeros.
    """
    known = tables.stored(counted_vectors(vectors), "counted-vectors")
    n, dims, low, high = known.agg(F.count("*"), F.max(F.size("counts")), F.min(F.array_min("counts")), F.max(F.array_max("counts"))).first()
    anchors = known.where(is_anchor)
    bits = max((high or 0).bit_length(), (-(low or 0)).bit_length()) + 1
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(-(-n // ROW_BLOCK), min(parallel, -(-n // 1000)), 1)
    anchor_blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1

    def whole_width(counts: pa.Array) -> np.ndarray:
        """One row per vector, filled up with zeros."""
        sizes = pa.compute.list_value_length(counts).to_numpy(zero_copy_only=False).astype(np.int64)
        out = np.zeros((len(counts), max(dims or 0, 1)), np.int64)
        out[np.arange(out.shape[1]) < sizes[:, None]] = counts.flatten().to_numpy(zero_copy_only=False)
        return out

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = np.ascontiguousarray(bit_planes(whole_width(batch.column("counts")), bits).transpose(2, 0, 1)).reshape(len(batch), -1)
            held = pa.array([row.tobytes() for row in planes], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), held], names=["vec_id", "label", "planes"])

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_width(batch.column("counts"))
            counts = pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), counts], names=["vec_id", "label", "counts"])

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    packed = tables.stored(known.mapInArrow(pack, "vec_id long, label long, planes binary"), "bit-planes")
    rows = packed.select("*", block(row_blocks).alias("r")).select("*", every(anchor_blocks).alias("a"))
    asked = anchors.mapInArrow(widen, "vec_id long, label long, counts array<long>").select("*", block(anchor_blocks).alias("a"))

    def positives_of(own: pa.Table, others: pa.Table) -> pa.Table:
        out = []
        if len(own) and len(others):
            others = others.sort_by("vec_id")
            ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
            anchor_ids, anchor_labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
            for i, score in scored_blocks(own, others, bits):
                best = first_places(score, (labels == anchor_labels[i]) & (ids != anchor_ids[i]), POSITIVES)
                out.append((np.full(len(best), anchor_ids[i]), ids[best], score[best]))
        return _table(("anchor_id", "positive_id", "positive_score"), out)

    def negatives_of(own: pa.Table, others: pa.Table) -> pa.Table:
        out = []
        if len(own) and len(others):
            others = others.sort_by("vec_id")
            ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
            anchor_ids, anchor_labels, wanted = own["vec_id"].to_numpy(), own["label"].to_numpy(), own["positives"].to_pylist()
            for i, score in scored_blocks(own, others, bits):
                different = labels != anchor_labels[i]
                for limit in set(wanted[i]):
                    best = first_places(score, different & (score <= limit) & (score * 100 >= limit * LOWEST_PERCENT), NEGATIVES)
                    out.append((np.full(len(best), anchor_ids[i]), np.full(len(best), limit), ids[best], score[best]))
        return _table(("anchor_id", "positive_score", "negative_id", "negative_score"), out)

    cell = ["a", "r", "label"]
    found = asked.select("*", every(row_blocks).alias("r")).groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInArrow(positives_of, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = tables.stored(found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= POSITIVES).drop("place"), "positives")

    limits = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positives"))
    asked = asked.join(limits, "vec_id").select("*", every(row_blocks).alias("r"))
    found = asked.groupBy("a", "r").cogroup(rows.groupBy("a", "r")).applyInArrow(negatives_of, "anchor_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    negatives = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEGATIVES)
    return positives.join(negatives, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(names: tuple[str, ...], parts: list[tuple]) -> pa.Table:
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))
