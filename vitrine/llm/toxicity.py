"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text,
and each window of a text is compressed with both. A window that the toxic
dictionary compresses better counts towards the text's score.

A plain dictionary hardly sees single words, because a match costs about as
many bytes as it saves. So each letter position is written as an 8-byte code
of the letters from there on: a word known to a dictionary then saves many
bytes, and all else is incompressible and costs the same with either.
There is a pair of dictionaries for short codes, which find words anywhere, and
one for long codes, which tell apart words that only begin alike.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import tables
from vitrine.llm.words import flat_bytes, mix, slices

SHORT, LONG = 5, 8  # letters in a code
WINDOW = 128  # positions in a window
DICTIONARY_BYTES = 48_000
SAMPLE_ROWS = 1500  # labelled texts taken per class
THRESHOLD = 0.7

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER[[9, 10, 11, 12, 13]] = 32


def letter_codes(data: np.ndarray, letters: int) -> np.ndarray:
    """The code of the ``letters`` bytes from each position on, in lower case."""
    lower = np.concatenate((_LOWER[data], np.full(letters - 1, 32, np.uint64)))
    packed = np.zeros(len(data), np.uint64)
    for k in range(letters):
        packed = (packed << np.uint64(8)) | lower[k : k + len(data)]
    return mix(packed + np.uint64(1))


def distances(data: np.ndarray, bounds: np.ndarray, letters: int, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Per text, the bytes that the toxic dictionary saves over the ordinary one:
    summed over the windows where it saves any, in the best window, and in a
    hundred windows on average."""
    by_toxic, by_ordinary = _compressor(toxic), _compressor(ordinary)
    raw = memoryview(letter_codes(data, letters)).cast("B")
    out = np.zeros((len(bounds) - 1, 3))
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        saved = [0]
        for at in range(a, b, WINDOW):
            window = raw[8 * at : 8 * min(b, at + WINDOW)]
            saved.append(max(0, len(by_ordinary.compress(window)) - len(by_toxic.compress(window))))
        out[i] = sum(saved), max(saved), 100 * sum(saved) / max(1, len(saved) - 1)
    return out


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: tuple[tuple[int, bytes, bytes], ...]  # letters in a code, toxic, ordinary
    weights: tuple[float, ...] = ()

    def features(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        found = [np.log1p(distances(data, bounds, *pair)) for pair in self.dictionaries]
        return np.column_stack((np.ones(len(bounds) - 1), *found))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each text; null counts as empty."""
        data, bounds = flat_bytes(texts)
        found = [np.zeros((0, len(self.weights)))]
        for first, last in slices(bounds):
            found.append(self.features(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]))
        return _logistic(np.concatenate(found) @ np.array(self.weights))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    own = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    own.precompute_compress(level=1)
    return zstandard.ZstdCompressor(level=1, dict_data=own, write_content_size=False, write_dict_id=False)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def class_dictionary(own: list[np.ndarray], other: list[np.ndarray], by_place: bool, size: int = DICTIONARY_BYTES) -> bytes:
    """The most frequent runs of codes that are typical of one class: each code
    stands in at least three of the class's texts, so that rare words count too, and
    20 times as often as in the other's. That is counted by text or, with
    ``by_place``, by all places, so a code may stand in many texts of both."""
    counts = []
    for texts in (own, other):
        codes, n = np.unique(np.concatenate([*(np.unique(t) for t in texts), np.zeros(0, np.uint64)]), return_counts=True)
        share = n / max(1, len(texts))
        if by_place:
            places = np.concatenate([*texts, np.zeros(0, np.uint64)])
            share = np.unique(places, return_counts=True)[1] / max(1, len(places))
        counts.append((codes, n, share))
    (codes, n, share), (others, _, other_share) = counts
    elsewhere = np.zeros(len(codes))
    if len(others):
        at = np.minimum(np.searchsorted(others, codes), len(others) - 1)
        elsewhere = np.where(others[at] == codes, other_share[at], 0)
    typical = codes[(n >= 3) & (share >= 20 * elsewhere)]
    if not len(typical):
        return bytes(8)
    runs: Counter[bytes] = Counter()
    for text in own:
        inside = np.concatenate(([False], typical[np.minimum(np.searchsorted(typical, text), len(typical) - 1)] == text, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        runs.update({text[a : min(b, a + 16)].tobytes() for a, b in zip(edges[::2], edges[1::2])})
    chosen, total = [], 0
    for run, _ in sorted(runs.items(), key=lambda r: (-r[1], r[0])):
        if total + len(run) > size:
            break
        chosen.append(run)
        total += len(run)
    return b"".join(chosen[::-1]) or bytes(8)


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit the dictionaries on two thirds of the texts and the score on the
    rest, so that it is calibrated on text the dictionaries haven't seen.

    Texts that share their lowest codes are mostly near copies. One of them is
    used, or all words of a text copied often would seem typical of its class.
    """
    distinct = {}
    for text, mark in zip(texts, toxic):
        data = np.frombuffer(text.encode(), np.uint8)
        distinct.setdefault(np.unique(letter_codes(data, SHORT))[:3].tobytes(), (data, bool(mark)))
    known = list(distinct.values())
    fit, held = [k for i, k in enumerate(known) if i % 3], known[::3]
    pairs = []
    for letters in (SHORT, LONG):
        rude, plain = ([letter_codes(data, letters) for data, mark in fit if mark == wanted] for wanted in (True, False))
        pairs.append((letters, class_dictionary(rude, plain, letters == LONG), class_dictionary(plain, rude, letters == LONG)))
    model = ToxicityModel(tuple(pairs))
    x = model.features(np.concatenate([*(data for data, _ in held), np.zeros(0, np.uint8)]), np.cumsum([0, *(len(data) for data, _ in held)]))
    y, w = np.array([mark for _, mark in held], float), np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps of a ridge-regularised logistic regression
        p = _logistic(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), x.T @ (p - y) + 0.05 * w)
    return ToxicityModel(model.dictionaries, tuple(w))


def in_training_part(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's labels may be learned from: two thirds of all ids."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 != 1


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on at most SAMPLE_ROWS texts of each class, those with the lowest
    hashes of their ids. Their whole texts are used. A task trains the model, so
    the driver gets no texts."""
    marked = labels.where(in_training_part()).select("doc_id", "toxic").distinct()
    by_class = [marked.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS) for c in (0, 1)]
    chosen = by_class[0].unionByName(by_class[1])
    rows = docs.where(F.length("text") > 0).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.to_pandas() for batch in batches]
        if parts:
            sample = pd.concat(parts).sort_values(["doc_id", "text"]).drop_duplicates("text")
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(sample["text"].tolist(), sample["toxic"].tolist()))])], names=["model"])

    found = rows.repartition(1).mapInArrow(fit, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else train([], [])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each document. A null text
    counts as empty and gets the score of a text without toxic windows."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(batch.column("text")))], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", (~in_training_part()).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the texts that score THRESHOLD or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column("text")) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled part and score every document."""
    docs = tables.read(spark, tables_dir, "documents")
    return score_documents(docs, train_on(docs, tables.read(spark, tables_dir, "labels")))
