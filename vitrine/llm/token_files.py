"""Token ids of documents in ORC files.

Documents are written in ascending doc_id order. Ids are an integer array,
which ORC stores run-length encoded; each file has row indexes and a Bloom
filter on doc_id, so a reader that asks for some documents skips the other
stripes and row groups, and a full read is split by stripe.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm import tables
from vitrine.llm.byte_tokens import byte_encoder, tokenizer_file
from vitrine.session import work_dir

FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, token_ids array<int>"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``text`` of every document, append ``end_id`` and write the ids
    under ``path``.

    A null text counts as empty and gives the end id alone. Documents that
    repeat a doc_id are all written. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = byte_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, counts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype(np.int32)
            counts = counts + 1
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(counts), part, np.int32)),
                    pa.array(written + ends - counts),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids)),
                ],
                names=["doc_id", "part", "part_start", "n_tokens", "token_ids"],
            )
            written += int(counts.sum())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document with its ids and ``start``, the number of ids of
    all documents before it. The sums before each file are one small row per file,
    sent to all tasks, so the ids are read in parallel by stripe and stay there."""
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "token_ids")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` of some documents. Stripes and row groups
    whose ranges or Bloom filters rule out all of ``doc_ids`` are not read."""
    return spark.read.schema(FILE_SCHEMA).orc(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "n_tokens", "token_ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens`` and the CRC-32 of each document's ids as
    little-endian unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ids = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            at = lists.offsets.to_numpy().astype(np.int64) * 4
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and return what the files hold."""
    docs = tables.read(spark, tables_dir, "documents")
    path = work_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_file())
    return token_checksums(read_token_files(spark, path))
