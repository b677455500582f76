"""Packing tokenized documents into sequences of fixed length.

Sequences are filled by patterns, short lists of lengths that fill a sequence
exactly. Non-negative least squares fits how often each pattern repeats to the
histogram of lengths; the counts are rounded down and what is left is packed
best-fit. All of that works on the histogram, whose size is the sequence
length, however many documents there are. Documents then find their places
from their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm import tables
from vitrine.llm.byte_tokens import byte_encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"
PLACE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def cut_pieces(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document row, piece number, start and length of every piece. Only
    documents over ``size`` are cut; their first piece takes the remainder."""
    pieces = -(-counts // size)
    row = np.repeat(np.arange(len(counts)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = (counts - (pieces - 1) * size)[row]
    start = np.where(piece == 0, 0, first + (piece - 1) * size)
    return row, piece, start, np.where(piece == 0, first, size)


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """One row per piece, with the CRC-32 of its ids and its rank among the
    pieces of equal length in the same part. A null text counts as empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = byte_encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            ids, counts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            row, piece, start, length = cut_pieces(counts, size)
            raw = memoryview(ids).cast("B")
            at = ((np.cumsum(counts) - counts)[row] + start) * 4
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist())]
            order = np.argsort(length, kind="stable")
            run = np.arange(len(order)) - np.searchsorted(length[order], length[order])
            rank = np.empty(len(order), np.int64)
            rank[order] = run
            rank += seen[length]
            seen += np.bincount(length, minlength=size + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums, pa.int64()), pa.array(np.full(len(row), part, np.int32)), pa.array(rank)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def exact_patterns(size: int, present: np.ndarray) -> np.ndarray:
    """All lists of one to three present lengths that add up to ``size``,
    padded with zeros: one row per pattern."""
    own = np.flatnonzero(present[: size + 1])
    own = own[own > 0]
    a, b = own[:, None], own[None, :]
    c = size - a - b
    good = (a >= b) & (b >= c) & (c >= 0)
    good &= (c == 0) | present[np.clip(c, 0, size)].astype(bool)
    i, j = np.nonzero(good)
    found = np.stack([own[i], own[j], size - own[i] - own[j]], axis=1)
    return np.concatenate([np.array([[size, 0, 0]] * int(size in own), dtype=found.dtype).reshape(-1, 3), found])


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose pattern lengths come closest to the
    histogram in squares, by accelerated projected gradient steps."""
    size = len(histogram)
    target = histogram.astype(float)
    target[0] = 0
    used = np.maximum(np.bincount(patterns.ravel(), minlength=size), 1.0)
    used[0] = 1
    scale = 1 / np.where(patterns > 0, used[patterns], 0).sum(axis=1)  # a diagonal bound of the curvature
    x = np.zeros(len(patterns))
    ahead, momentum = x, 1.0
    for _ in range(steps):
        left = target - np.bincount(patterns.ravel(), weights=np.repeat(ahead, patterns.shape[1]), minlength=size)
        left[0] = 0
        new = np.maximum(0, ahead + scale * left[patterns].sum(axis=1))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def pack_best_fit(left: np.ndarray, size: int) -> list[tuple[int, dict[int, int]]]:
    """Pack counted lengths, longest first, each into the fullest sequences
    that still take it. Equal sequences are handled together: the result lists
    how many there are and the lengths in them with their numbers."""
    open_by_room: dict[int, list[tuple[int, dict[int, int]]]] = defaultdict(list)
    rooms = np.zeros(size + 1, bool)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            fitting = np.flatnonzero(rooms[length:])
            if len(fitting):
                room = length + int(fitting[0])
                n, held = open_by_room[room].pop()
                rooms[room] = bool(open_by_room[room])
            else:
                room, held = size, {}
                n = -(-count // (size // length))
            each = min(room // length, max(1, count // n))
            taken = min(n, count // each)
            if taken < n and held:
                open_by_room[room].append((n - taken, held))
                rooms[room] = True
            after = room - each * length
            open_by_room[after].append((taken, held | {length: held.get(length, 0) + each}))
            rooms[after] = True
            count -= taken * each
    return [x for group in open_by_room.values() for x in group]


def plan_sequences(histogram: np.ndarray, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for all counted lengths. Each row gives a length, the first rank
    it covers, how many ranks, the first sequence, how many of the length stand
    in one sequence, and the offset of the first."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    groups: list[tuple[int, dict[int, int]]] = []
    patterns = exact_patterns(size, left > 0)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left) + 1e-6).astype(np.int64)
        for p in np.argsort(-repeats, kind="stable")[: int((repeats > 0).sum())].tolist():
            lengths, each = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
            n = min(int(repeats[p]), int((left[lengths] // each).min()))
            if n:
                left[lengths] -= n * each
                groups.append((n, dict(zip(lengths.tolist(), each.tolist()))))
    groups += pack_best_fit(left, size)
    rows, next_rank, sequence = [], defaultdict(int), 0
    for n, held in groups:
        offset = 0
        for length, each in held.items():
            rows.append((length, next_rank[length], n * each, sequence, each, offset))
            next_rank[length] += n * each
            offset += each * length
        sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 6)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a sequence and an offset. ``pieces`` is read three
    times, so it should be a stored table."""
    sizes = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = np.zeros(size + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``size`` rows
        histogram[row["length"]] = row["n"]
    plan = plan_sequences(histogram, size)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = np.int64(histogram.max() + 1)
        keys = plan[:, 0] * span + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = plan[np.searchsorted(keys, length * span + rank, side="right") - 1] if len(rank) else plan[:0]
            nth = rank - slot[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")), pa.array(slot[:, 3] + nth // slot[:, 4]), pa.array(slot[:, 5] + nth % slot[:, 4] * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    ranked = pieces.join(bases, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("base"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(place, PLACE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack all of them. An empty table
    gives no rows; repeated documents are packed as often as they occur."""
    return pack(tables.stored(tokenized_pieces(docs, tokenizer or tokenizer_file(), size), "pieces"), size)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of SEQUENCE_TOKENS tokens."""
    return pack_documents(tables.read(spark, tables_dir, "documents"))
