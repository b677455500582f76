"""Phrases whose words stand together more often than their parts explain.

Phrases of up to three words are counted in a HAT-trie: a shallow trie over
word numbers whose leaves are hash tables. A leaf that grows too large bursts
into two, between two first words where it can. When a task holds too many
phrases, it gives away whole subtrees, those that repeat least, as sorted runs.
Runs are dealt to partitions by the first two words of a phrase and merged
there, so every phrase meets its own counts and that of its first two words.

Words are known by 64-bit hashes of their language and letters; two of V words
share one with a probability of V**2 / 2**65.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm import tables
from vitrine.llm.words import flat_bytes, hash_ranges, mix, slices, word_ranges

MIN_COUNT = 10
CONTAINED_PERCENT = 50
TOP_PHRASES = 2000
NO_LANGUAGE = "und"

# A phrase is one number: 21 bits for each word, zero where it has none.
WORD_BITS = 21
PAIR_MASK = ~((1 << WORD_BITS) - 1)
FIRST_MASK = ~((1 << 2 * WORD_BITS) - 1)
MAX_WORDS = (1 << WORD_BITS) - 1
CHUNK_WORDS = 250_000  # words that are counted at once
SLOT_BITS = 17
LEAF_PHRASES = 2**SLOT_BITS * 2 // 3
MAX_PHRASES = 1_000_000  # what a task holds before it gives subtrees away
PARTITION_BYTES = 4_000_000  # of text whose phrases one partition merges
RANK_PARTS = 64  # parts of a language that are ranked by themselves first

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS = np.zeros(256, bool)  # bytes that end a piece of text
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _ENDS.copy()
_BETWEEN[[0x20, 0x09]] = True

RUN = "pairs binary, pair_counts binary, widths binary, thirds binary, third_counts binary"


class Leaf:
    """Phrase counts in a hash table with open addresses, filled many at a time."""

    def __init__(self, floor: int):
        self.floor = floor  # the lowest phrase that belongs here
        self.keys, self.counts = np.zeros(1 << SLOT_BITS, np.int64), np.zeros(1 << SLOT_BITS, np.int64)
        self.size = self.total = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Keys must be distinct and fit into the free slots."""
        self.total += int(counts.sum())
        at = (mix(keys.view(np.uint64)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        while len(keys):
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[free]
            own = self.keys[at] == keys
            self.size += int((free & own).sum())
            self.counts[at[own]] += counts[own]
            at, keys, counts = (at[~own] + 1) & ((1 << SLOT_BITS) - 1), keys[~own], counts[~own]

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Phrases, ascending, and their counts."""
        used = np.flatnonzero(self.keys)
        used = used[np.argsort(self.keys[used])]
        return self.keys[used], self.counts[used]


class PhraseTrie:
    """Counts of all words and phrases seen, within a fixed amount of memory."""

    def __init__(self) -> None:
        self.ids = np.zeros(0, np.uint64)  # of the known words, ascending, with their numbers
        self.numbers = np.zeros(0, np.int64)
        self.langs: list[str] = []
        self.words: list[bytes] = []
        self.by_number = np.zeros(1, np.uint64)
        self.totals = np.zeros(1, np.int64)
        self.leaves = [Leaf(0)]

    def size(self) -> int:
        return sum(leaf.size for leaf in self.leaves)

    def number(self, ids: np.ndarray, name: Callable[[np.ndarray], tuple[list[str], list[bytes]]]) -> np.ndarray:
        """The numbers of distinct word ids; new ones take the next numbers.
        ``name`` gives the languages and letters of the ids at given places."""
        at = np.searchsorted(self.ids, ids)
        known = at < len(self.ids)
        known[known] = self.ids[at[known]] == ids[known]
        new = np.flatnonzero(~known)
        self.numbers = np.insert(self.numbers, at[new], len(self.words) + 1 + np.arange(len(new)))
        self.ids = np.insert(self.ids, at[new], ids[new])
        langs, words = name(new)
        self.langs += langs
        self.words += words
        self.by_number = np.append(self.by_number, ids[new])
        self.totals = np.append(self.totals, np.zeros(len(new), np.int64))
        return self.numbers[np.searchsorted(self.ids, ids)]

    def count(self, words: np.ndarray, pieces: np.ndarray, n: int) -> None:
        """Count the phrases that start at one of the first ``n`` words and stay
        in their piece."""
        self.totals += np.bincount(words[:n], minlength=len(self.totals))
        first = words << (2 * WORD_BITS)
        pairs = (first[:-1] | words[1:] << WORD_BITS)[:n]
        triples = (pairs[: max(len(words) - 2, 0)] | words[2:])[:n]
        keys = np.concatenate((pairs[(pieces[1:] == pieces[:-1])[:n]], triples[(pieces[2:] == pieces[:-2])[:n]]))
        self.insert(*np.unique(keys, return_counts=True))

    def insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        edges = np.searchsorted(keys, [leaf.floor for leaf in self.leaves[1:]])
        grown = []
        for leaf, own, n in zip(self.leaves, np.split(keys, edges), np.split(counts, edges)):
            grown += self.filled(leaf, own, n)
        self.leaves = grown

    def filled(self, leaf: Leaf, keys: np.ndarray, counts: np.ndarray) -> list[Leaf]:
        """The leaf with more phrases in it, burst into several if need be."""
        if leaf.size + len(keys) <= LEAF_PHRASES:
            leaf.add(keys, counts)
            return [leaf]
        held, held_counts = leaf.items()
        both = np.sort(np.concatenate((held, keys)))
        middle = int(both[len(both) // 2])
        cut = next(c for c in (middle & FIRST_MASK, middle & PAIR_MASK, middle) if c > both[0])
        parts = []
        for floor, where, new in ((leaf.floor, held < cut, keys < cut), (cut, held >= cut, keys >= cut)):
            part = Leaf(floor)
            part.add(held[where], held_counts[where])
            parts += self.filled(part, keys[new], counts[new])
        return parts

    def give_away(self, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out whole subtrees until at most ``keep`` phrases are left: those
        first whose phrases repeat least, as they gain least from staying."""
        left, out = self.size(), []
        for leaf in sorted(self.leaves, key=lambda leaf: leaf.total / max(leaf.size, 1)):
            if left <= keep:
                break
            left -= leaf.size
            out.append(leaf)
        taken = [leaf.items() for leaf in sorted(out, key=lambda leaf: leaf.floor)]
        gone = {id(leaf) for leaf in out}
        self.leaves = [Leaf(leaf.floor) if id(leaf) in gone else leaf for leaf in self.leaves]
        return tuple(np.concatenate(x) for x in zip(*taken)) if taken else (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def runs(self, phrases: np.ndarray, counts: np.ndarray, partitions: int) -> pa.RecordBatch:
        """Phrases as one sorted run per partition: pairs of word ids with their
        counts, how many third words follow each pair, and those with theirs."""
        mask = np.int64(MAX_WORDS)
        a, b, c = (self.by_number[(phrases >> np.int64(shift)) & mask] for shift in (2 * WORD_BITS, WORD_BITS, 0))
        part = partition_of(a, b, partitions)
        order = np.lexsort((c, b, a, part))
        a, b, c, counts, part = a[order], b[order], c[order], counts[order], part[order]
        new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else np.zeros(0, bool)
        starts, alone = np.flatnonzero(new), c == 0
        pair_counts = np.where(alone[starts], counts[starts], 0).astype(np.int64)
        widths = np.add.reduceat(~alone, starts, dtype=np.int64) if len(starts) else starts
        third_ends = np.concatenate(([0], np.cumsum(widths)))
        pairs, thirds, third_counts = np.stack((a[starts], b[starts]), axis=1), c[~alone], counts[~alone]
        rows = []
        edges = np.searchsorted(part[starts], np.arange(partitions + 1))
        for p in np.flatnonzero(np.diff(edges)).tolist():
            i, j = edges[p], edges[p + 1]
            own = slice(third_ends[i], third_ends[j])
            rows.append((p, pairs[i:j].tobytes(), pair_counts[i:j].tobytes(), widths[i:j].astype(np.int32).tobytes(), thirds[own].tobytes(), third_counts[own].tobytes()))
        return _batch({"part": pa.int32()} | {c.split()[0]: pa.binary() for c in RUN.split(", ")}, rows)

    def word_counts(self, partitions: int) -> pa.RecordBatch:
        ids = self.by_number[1:]
        part = partition_of(ids, np.zeros_like(ids), partitions)
        columns = {"part": pa.array(part, pa.int32()), "lang": pa.array(self.langs, pa.string()), "word": pa.array(self.words, pa.binary()).cast(pa.string()), "id": pa.array(ids.view(np.int64)), "n": pa.array(self.totals[1:])}
        return pa.RecordBatch.from_pydict(columns)


def _batch(kinds: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_pydict({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns)})


def partition_of(a: np.ndarray, b: np.ndarray, partitions: int) -> np.ndarray:
    return ((mix(a * np.uint64(3) + mix(b)) >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)


def word_ids(texts: pa.Array, langs: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, Callable]]:
    """For slices of the texts: the id of each word, its piece, and a function
    that names the words at given places."""
    data, bounds = flat_bytes(texts)
    names = langs.cast(pa.string()).fill_null(NO_LANGUAGE)
    raw_names, at = flat_bytes(names)
    spoken = hash_ranges(raw_names, at[:-1], at[1:])
    names = [sys.intern(x) for x in names.to_pylist()]
    for first, last in slices(bounds):
        part, inner = _LOWER[data[bounds[first] : bounds[last]]], bounds[first : last + 1] - bounds[first]
        starts, ends = word_ranges(part, inner, _BETWEEN)
        if not len(starts):
            continue
        text = np.searchsorted(inner, starts, side="right") - 1
        # A word may itself be the name of a language, so the two are not interchangeable.
        ids = np.maximum(mix(hash_ranges(part, starts, ends) + mix(spoken[first + text])), np.uint64(1))
        pieces = np.cumsum(_ENDS[part])[starts] + text

        def name(places: np.ndarray, part=part, starts=starts, ends=ends, text=text, first=first) -> tuple[list[str], list[bytes]]:
            raw = part.tobytes()
            return [names[first + t] for t in text[places].tolist()], [raw[a:b] for a, b in zip(starts[places].tolist(), ends[places].tolist())]

        yield ids, pieces, name


def phrase_runs(docs: DataFrame, partitions: int) -> DataFrame:
    """Counts of words and phrases as sorted runs, dealt to partitions."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()

        def given(keep: int) -> Iterator[pa.RecordBatch]:
            yield filled_up(trie.runs(*trie.give_away(keep), partitions))
            if not keep:
                yield filled_up(trie.word_counts(partitions))

        for batch in batches:
            for ids, pieces, name in word_ids(batch.column("text"), batch.column("lang")):
                for a in range(0, len(ids), CHUNK_WORDS):
                    own, sample, inverse = np.unique(ids[a : a + CHUNK_WORDS + 2], return_index=True, return_inverse=True)
                    if len(trie.words) + len(own) > MAX_WORDS:
                        yield from given(0)
                        trie = PhraseTrie()
                    words = trie.number(own, lambda new: name(sample[new] + a))[inverse]
                    trie.count(words, pieces[a : a + CHUNK_WORDS + 2], CHUNK_WORDS)
                    if trie.size() > MAX_PHRASES:
                        yield from given(MAX_PHRASES // 2)
        yield from given(0)

    names = [c.split()[0] for c in RUN.split(", ")]
    kinds = {"part": pa.int32(), "lang": pa.string(), "word": pa.string(), "id": pa.int64(), "n": pa.int64()} | {c: pa.binary() for c in names}

    def filled_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(c) if c in batch.schema.names else pa.nulls(len(batch), kind) for c, kind in kinds.items()], names=list(kinds))

    return docs.select("text", F.col("lang").cast("string").alias("lang")).mapInArrow(count, f"part int, lang string, word string, id long, n long, {RUN}")


class MergedPhrases:
    """Sums of the runs of one partition. Runs are merged whenever they hold as
    many phrases as the merged ones, so repeats between runs don't pile up."""

    def __init__(self) -> None:
        self.parts: list[np.ndarray] = []
        self.waiting, self.merged = 0, MAX_PHRASES // 4

    def add(self, run: dict[str, bytes]) -> None:
        pairs, thirds = np.frombuffer(run["pairs"], np.uint64).reshape(-1, 2), np.frombuffer(run["thirds"], np.uint64)
        owner = np.repeat(pairs, np.frombuffer(run["widths"], np.int32), axis=0)
        rows = np.empty((4, len(pairs) + len(thirds)), np.uint64)
        rows[:2], rows[2, : len(pairs)], rows[2, len(pairs) :] = np.concatenate((pairs, owner)).T, 0, thirds
        rows[3] = np.concatenate((np.frombuffer(run["pair_counts"], np.uint64), np.frombuffer(run["third_counts"], np.uint64)))
        self.parts.append(rows)
        self.waiting += rows.shape[1]
        if self.waiting > 2 * self.merged:
            self.merge()

    def merge(self) -> np.ndarray:
        """``a, b, c, count`` of all phrases so far, in order."""
        rows = np.concatenate(self.parts, axis=1) if self.parts else np.zeros((4, 0), np.uint64)
        rows = rows[:, np.lexsort((rows[2], rows[1], rows[0]))]
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)
        starts = np.flatnonzero(new)
        sums = np.add.reduceat(rows[3], starts) if len(starts) else rows[3]
        rows = np.concatenate((rows[:3, starts], sums[None]))
        self.parts, self.waiting, self.merged = [rows], rows.shape[1], max(rows.shape[1], MAX_PHRASES // 4)
        return rows


def merged_counts(runs: DataFrame) -> DataFrame:
    """All words, and the phrases that occur MIN_COUNT times or more.

    ``lang, word, a, n`` for a word with the id ``a``; ``a, b, c, n, n_ab`` for a
    phrase, with the count of its first two words; ``c`` is 0 if it has two.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, words = MergedPhrases(), None
        for batch in batches:
            named = batch.filter(pa.compute.is_valid(batch.column("id"))).select(["lang", "word", "id", "n"])
            counted = pa.Table.from_batches([named]).rename_columns(["lang", "word", "a", "n"])
            words = counted if words is None else pa.concat_tables([words, counted])
            words = words.group_by(["lang", "word", "a"]).aggregate([("n", "sum")]).rename_columns(["lang", "word", "a", "n"])
            for run in batch.filter(pa.compute.is_valid(batch.column("pairs"))).to_pylist():
                phrases.add(run)
        a, b, c, n = phrases.merge()
        heads = np.maximum.accumulate(np.where(c == 0, np.arange(len(c)), 0))
        often = n >= MIN_COUNT
        found = pa.table({"a": a[often].view(np.int64), "b": b[often].view(np.int64), "c": c[often].view(np.int64), "n": n[often].astype(np.int64), "n_ab": n[heads][often].astype(np.int64)})
        both = pa.concat_tables([found, words], promote_options="default") if words is not None else found
        kinds = {"lang": pa.string(), "word": pa.string()} | {c: pa.int64() for c in ("a", "b", "c", "n", "n_ab")}
        for out in both.to_batches():
            yield pa.RecordBatch.from_arrays([out.column(c) if c in out.schema.names else pa.nulls(len(out), kind) for c, kind in kinds.items()], names=list(kinds))

    return runs.groupBy("part").applyInArrow(merge, "lang string, word string, a long, b long, c long, n long, n_ab long")


def exact_score(n: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * n * n / (left * right)) without rounding or overflow."""
    n, left, right = (x.cast("decimal(15,0)") for x in (n, left, right))
    return F.call_function("div", n * n * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the TOP_PHRASES phrases of each
    language whose words belong together most.

    Words are runs without blanks or punctuation, with A to Z in lower case; a
    phrase doesn't cross punctuation or line ends. ``a`` is its count, ``l`` and
    ``r`` are those of its two parts where it is cut so that the score is
    lowest, ``n`` is the number of words of the language. A phrase is left out
    if a longer one accounts for half of its occurrences. Texts without a
    language form one of their own, ``und``; null texts hold no words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    partitions = -(-(size or 0) // PARTITION_BYTES) or 1
    counts = tables.stored(merged_counts(phrase_runs(docs, partitions)), "phrase-counts")
    words, phrases = counts.where("word is not null"), counts.where("word is null")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    often = words.where(F.col("n") >= MIN_COUNT)

    def named(x: str) -> DataFrame:
        return often.select(F.col("a").alias(x), F.col("word").alias(f"word_{x}"), F.col("n").alias(f"n_{x}"), *(["lang"] if x == "a" else []))

    longer = phrases.where("c != 0")
    inside = longer.select("a", "b", "n").unionByName(longer.select(F.col("b").alias("a"), F.col("c").alias("b"), "n")).groupBy("a", "b").agg(F.max("n").alias("n_longer"))
    pairs = phrases.where("c = 0").select("a", "b", "c", "n", "n_ab").join(inside, ["a", "b"], "left")
    free = pairs.where(F.coalesce(F.col("n_longer") * 100 < F.col("n") * CONTAINED_PERCENT, F.lit(True)))
    tails = phrases.where("c = 0").select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc"))
    wanted = longer.select("a", "b", "c", "n", "n_ab").join(tails, ["b", "c"]).unionByName(free.drop("n_longer"), allowMissingColumns=True)
    joined = wanted.join(named("a"), "a").join(named("b"), "b").join(named("c"), "c", "left")

    early = F.struct(exact_score(F.col("n"), F.col("n_a"), F.coalesce("n_bc", "n_b")).alias("score"), F.lit(1).alias("k"), F.col("n_a").alias("l"), F.coalesce("n_bc", "n_b").alias("r"))
    late = F.when(F.col("c") != 0, F.struct(exact_score(F.col("n"), F.col("n_ab"), F.col("n_c")).alias("score"), F.lit(2).alias("k"), F.col("n_ab").alias("l"), F.col("n_c").alias("r")))
    scored = joined.select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"), F.array_min(F.array_compact(F.array(early, late))).alias("cut"))

    def best(rows: DataFrame, *keys: Column | str) -> DataFrame:
        order = Window.partitionBy("lang", *keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_PHRASES)

    top = best(best(scored, F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))))
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(tables.read(spark, tables_dir, "documents"))
