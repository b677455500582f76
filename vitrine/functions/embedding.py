"""Embedders: text column in, ``array<float>`` column out.

The default is signed feature hashing (Weinberger et al., "Feature Hashing
for Large Scale Multitask Learning", ICML 2009). Tokenising and hashing run
in the JVM with built-in functions; only the scatter of signed positions into
a dense vector crosses to Python, as one vectorised Arrow batch at a time.

A user model plugs in through :class:`BatchEmbedder`: a picklable factory
that each task calls once to build the model, then feeds Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.text import tokens

DEFAULT_DIMENSION = 1024


def _scatter_udf(dim: int):
    """Arrow UDF: list of signed 1-based positions -> dense float vector."""

    @F.arrow_udf(T.ArrayType(T.FloatType(), True))
    def scatter(signed: pa.Array) -> pa.Array:
        if isinstance(signed, pa.ChunkedArray):
            signed = signed.combine_chunks()
        n = len(signed)
        if n == 0:
            return pa.array([], type=pa.list_(pa.float32()))
        values = signed.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        rows = pc.list_parent_indices(signed).to_numpy(zero_copy_only=False).astype(np.int64)
        dense = np.bincount(
            rows * dim + (np.abs(values) - 1), weights=np.sign(values), minlength=n * dim
        ).astype(np.float32)
        offsets = pa.array(np.arange(0, (n + 1) * dim, dim, dtype=np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(dense), mask=signed.is_null())

    return scatter


@dataclass(frozen=True)
class HashingEmbedder:
    """Signed feature hashing of lower-cased letter-and-digit tokens.

    Position of a token: the first 8 hex digits of its UTF-8 MD5 as an
    integer, modulo ``dim``. Sign: + when the 9th hex digit is 0-7. Values are
    unnormalised counts, so sums are exact. NULL text gives a NULL vector and
    text without tokens gives zeros.
    """

    dim: int = DEFAULT_DIMENSION

    @property
    def name(self) -> str:
        return f"hashing-md5-{self.dim}"

    def signed_positions(self, text: Column) -> Column:
        """``array<bigint>`` of ``±(position + 1)`` per token occurrence."""
        dim = self.dim

        def one(token: Column) -> Column:
            digest = F.md5(token)
            pos = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(dim) + F.lit(1)
            return F.when(F.substring(digest, 9, 1) < F.lit("8"), pos).otherwise(-pos)

        return F.transform(tokens(text), one)

    def embed(self, text: Column) -> Column:
        return _scatter_udf(self.dim)(self.signed_positions(text))


@dataclass(frozen=True)
class BatchEmbedder:
    """A user model: ``factory()`` returns a function from a list of texts to
    a list of vectors of length ``dim``. The factory runs once per task."""

    name: str
    dim: int
    factory: Callable[[], Callable[[list[str]], list[list[float]]]]

    def embed(self, text: Column) -> Column:
        factory, dim = self.factory, self.dim

        @F.pandas_udf(T.ArrayType(T.FloatType(), True))
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = factory()
            for texts in batches:
                present = np.nonzero(texts.notna().to_numpy())[0]
                values: list = [None] * len(texts)
                if len(present):
                    vectors = model(texts.iloc[present].tolist())
                    if len(vectors) != len(present):
                        raise ValueError("the model returned a wrong number of vectors")
                    for i, v in zip(present, vectors):
                        if len(v) != dim:
                            raise ValueError(f"model returned {len(v)} values, expected {dim}")
                        values[i] = np.asarray(v, dtype=np.float32)
                yield pd.Series(values, dtype=object)

        return run(text)


def embed_column(df, text_col: str, embedder=None, out: str = "embeddings"):
    """Add a vector column computed from a text column."""
    embedder = embedder or HashingEmbedder()
    return df.withColumn(out, embedder.embed(F.col(text_col)))

