"""Language identification with a convolutional network over bytes.

Filters of two, three and four bytes slide over fixed-length windows; each
filter's highest response in a window goes to a softmax over the languages. A
text's prediction is the mean over all of its windows. The network is trained
and applied in NumPy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm import tables
from vitrine.llm.words import flat_bytes, slices

WINDOW = 256  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
# Training texts per language. Spark picks up to 1000 rows of a group before the
# shuffle, so a language with most of the texts doesn't meet in one task.
SAMPLE_ROWS = 1000
SAMPLE_CHARS = 512  # of a training text, from a place that depends on its id
UNDETERMINED = "und"
MIN_SCORE = 0.3  # below it, no language stands out
_LETTER = re.compile(r"[^\W\d_]")


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, the last of each padded with zero bytes, and
    the number of windows of each text."""
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    out = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    shift = (np.cumsum(counts) - counts) * WINDOW - bounds[:-1]
    out[np.arange(len(data)) + np.repeat(shift, sizes)] = data
    return out.reshape(-1, WINDOW), counts


@dataclass
class LanguageModel:
    languages: list[str]
    filters: list[np.ndarray]  # per width: (width, 256, FILTERS)
    dense: np.ndarray  # (filters of all widths + 1, languages)

    def __post_init__(self) -> None:
        self._pairs: list[list[np.ndarray]] = []

    def _tables(self) -> list[list[np.ndarray]]:
        """Responses to each two bytes, so that a filter takes half the lookups."""
        if not self._pairs:
            for own in self.filters:
                steps = [(own[k][:, None] + own[k + 1][None, :]).reshape(65536, -1) for k in range(0, len(own) - 1, 2)]
                self._pairs.append(steps + ([own[-1]] if len(own) % 2 else []))
        return self._pairs

    def probabilities(self, batch: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window."""
        out = []
        for at in range(0, len(batch), 128):
            own = batch[at : at + 128]
            pairs = own[:, :-1].astype(np.int32) * 256 + own[:, 1:]
            pooled = []
            for width, steps in zip(WIDTHS, self._tables()):
                n = WINDOW - width + 1
                found = steps[0][pairs[:, :n]]
                for k, table in enumerate(steps[1:], 1):
                    found += table[own[:, 2 * k : 2 * k + n]] if len(table) == 256 else table[pairs[:, 2 * k : 2 * k + n]]
                while found.shape[1] > 1:  # halving is quicker than max() over a middle axis
                    half = found.shape[1] // 2
                    found = np.maximum(found[:, : found.shape[1] - half], found[:, half:])
                pooled.append(np.maximum(found[:, 0], 0))
            out.append(_softmax(np.concatenate(pooled, axis=1) @ self.dense[:-1] + self.dense[-1]))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text. Null texts and texts without a
        letter are undetermined, with score 0."""
        data, bounds = flat_bytes(texts)
        names, scores = [], []
        for first, last in slices(bounds):
            own = bounds[first : last + 1] - bounds[first]
            batch, counts = windows(data[bounds[first] : bounds[last]], own)
            sums = np.concatenate((np.zeros((1, len(self.languages))), np.cumsum(self.probabilities(batch), axis=0)))
            ends = np.cumsum(counts)
            mean = (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)[:, None]
            names += [self.languages[i] for i in mean.argmax(axis=1)]
            scores.append(mean.max(axis=1))
        score = np.clip(np.concatenate([*scores, np.zeros(0)]), 0, 1)
        for i, text in enumerate(texts):
            if not _LETTER.search(text.as_py() or ""):
                names[i], score[i] = UNDETERMINED, 0.0
        return names, score


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 6, rate: float = 0.01, seed: int = 7) -> LanguageModel:
    """Fit filters and softmax with Adam. Only the bytes under each filter's
    highest response get a gradient, as max pooling passes no other."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    data, bounds = flat_bytes(pa.array(texts, pa.string()))
    batch, counts = windows(data, bounds)
    target = np.repeat([names.index(x) for x in languages], counts)
    weights = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights.append(rng.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(names))).astype(np.float32))
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(batch))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            own, n = batch[rows], len(rows)
            tops, pooled = [], []
            for width, filters in zip(WIDTHS, weights):
                found = sum(filters[k][own[:, k : WINDOW - width + 1 + k]] for k in range(width))
                tops.append(found.argmax(axis=1))
                pooled.append(found.max(axis=1))
            hidden = np.concatenate(pooled, axis=1)
            active = np.column_stack((np.maximum(hidden, 0), np.ones(n, np.float32)))
            error = _softmax(active @ weights[-1])
            error[np.arange(n), target[rows]] -= 1
            back = (error @ weights[-1][:-1].T) * (hidden > 0) / n
            gradients = []
            for i, width in enumerate(WIDTHS):
                gradient = np.zeros_like(weights[i])
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(width):
                    np.add.at(gradient[k], (own[np.arange(n)[:, None], tops[i] + k], np.arange(FILTERS)[None, :]), part)
                gradients.append(gradient)
            gradients.append(active.T @ error / n)
            step += 1
            for w, g, m, s in zip(weights, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(names, weights[:-1], weights[-1])


def in_training_part(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's language may be learned from: two thirds of all ids."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 != 1


def train_on(docs: DataFrame) -> LanguageModel:
    """Train on at most SAMPLE_ROWS texts of each language, those with the
    lowest hashes of their ids, and SAMPLE_CHARS characters of each. With no
    text to learn from, every language is undetermined."""
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0) & in_training_part())
    room = F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS + 1)
    part = F.substring("text", (F.pmod(F.xxhash64("doc_id"), room) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "part")
    ranked = known.select("doc_id", "lang", part.alias("part")).withColumn("n", F.row_number().over(order))
    sample = ranked.where(F.col("n") <= SAMPLE_ROWS).toPandas().sort_values(["lang", "n"])
    if sample.empty:
        return train(["-"], [UNDETERMINED])
    return train(sample["part"].tolist(), sample["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for each document."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = model.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    found = docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", (~in_training_part()).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the texts whose language is undetermined or unclear."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = model.predict(batch.column("text"))
            yield batch.filter(pa.array([n != UNDETERMINED and s >= MIN_SCORE for n, s in zip(names, score)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled part and predict the language of every document."""
    docs = tables.read(spark, tables_dir, "documents")
    return identify(docs, train_on(docs))
