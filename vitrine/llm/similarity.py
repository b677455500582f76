"""Exact Jaccard join of documents on word shingles, by vertical partitioning.

All shingles have one global order, which is cut into fragments. Each fragment
holds its part of every document's set and is worked on by itself: it knows how
many texts hold a shingle, and it counts its part of the overlap of a pair.
Sums over the fragments give the full figures.

Most texts drop out early: a text can only link if three quarters of its
shingles stand in other texts too. Among the rest, two linked texts share a
shingle among their rarest quarter (prefix filtering). Groups of such texts are
first joined through one leader each. Only pairs that share a rare shingle and
still lie in different components are then compared one by one, so large
groups of near copies don't cost all their pairs, and no link is lost.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import tables
from vitrine.llm.words import flat_bytes, hash_ranges, mix, slices, word_ranges

SHINGLE_WORDS = 5
PERCENT = 75
FRAGMENT_SHINGLES = 3_000_000  # what one task of a fragment holds
BATCH_SHINGLES = 2_000_000  # what a task gathers before it deals them to fragments
BUCKET_TEXTS = 10_000  # texts that are put together again in one task
OVERLAP_PARTS = 8  # partial overlaps counted per pair
SIGNATURE_WORDS = 16  # of 64 bits
SENT_BYTES = 6  # of a shingle's hash, the highest; enough to tell shingles apart within a pair
NO_LINK = 2**62
BLOCK_TEXTS = 1000  # of one shingle that are compared with as many others in a task
CELL_TEXTS = 20_000  # of rarer shingles that a task works on

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending. Only A to Z are
    lower-cased. Fewer words than a shingle make one of all of them."""
    data, bounds = flat_bytes(texts)
    for first, last in slices(bounds):
        part, inner = _LOWER[data[bounds[first] : bounds[last]]], bounds[first : last + 1] - bounds[first]
        starts, ends = word_ranges(part, inner)
        words = hash_ranges(part, starts, ends)
        rolled = np.zeros(len(words), np.uint64)
        for k in range(min(SHINGLE_WORDS, len(words))):
            rolled[: len(words) - k] += words[k:] * np.uint64(2 * k + 3)
            rolled = mix(rolled)
        at = np.searchsorted(starts, inner)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(rolled[a : b - SHINGLE_WORDS + 1])
            else:
                yield _short_set(words[a:b])


def _short_set(words: np.ndarray) -> np.ndarray:
    value = np.uint64(len(words))
    for word in words:
        value = mix(np.array([value], np.uint64) * np.uint64(31) + word)[0]
    return np.array([value], np.uint64)[: len(words)]


def set_key(hashes: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal keys."""
    spread = mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    return int(mix(np.array([spread.sum() + np.uint64(len(hashes))], np.uint64)).view(np.int64)[0])


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key``; the key is null for texts without words."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_key(s) if len(s) else None) for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array([k for _, k in found], pa.int64())], names=["doc_id", "n_shingles", "set_key"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_key long")


def fragment_of(hashes: np.ndarray, fragments: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)


def sent(hashes: np.ndarray) -> bytes:
    """The highest SENT_BYTES of each hash."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - SENT_BYTES :].tobytes()


def received(rows: pa.Table, name: str) -> np.ndarray:
    """Hashes from a column made with :func:`sent`; their lowest bytes are zero."""
    short = packed(rows, name, np.uint8).reshape(-1, SENT_BYTES)
    whole = np.zeros((len(short), 8), np.uint8)
    whole[:, 8 - SENT_BYTES :] = short
    return whole.view("<u8").ravel()


def dealt_shingles(docs: DataFrame, fragments: int) -> DataFrame:
    """The shingles of all texts, dealt to fragments: per fragment and batch of
    texts one row with the texts' keys and sizes, their numbers of shingles
    there, and the shingles. Equal sets of a batch are sent once."""

    def deal(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        keys, sizes = np.array(list(held), np.int64), np.array([len(s) for s in held.values()])
        hashes, owner = np.concatenate(list(held.values())), np.repeat(np.arange(len(held)), sizes)
        own = fragment_of(hashes, fragments)
        order = np.argsort(own, kind="stable")
        hashes, owner, own = hashes[order], owner[order], own[order]
        rows = []
        edges = np.searchsorted(own, np.arange(fragments + 1))
        for f in np.flatnonzero(np.diff(edges)).tolist():
            who, counts = np.unique(owner[edges[f] : edges[f + 1]], return_counts=True)
            rows.append((f, keys[who].tobytes(), sizes[who].astype(np.int32).tobytes(), counts.astype(np.int32).tobytes(), sent(hashes[edges[f] : edges[f + 1]])))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))], names=["fragment", "keys", "sizes", "counts", "hashes"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        total = 0
        for batch in batches:
            for own in shingle_sets(batch.column("text")):
                if len(own) and (key := set_key(own)) not in held:
                    held[key] = own
                    total += len(own)
                    if total >= BATCH_SHINGLES:
                        yield deal(held)
                        held, total = {}, 0
        if held:
            yield deal(held)

    return docs.select("text").mapInArrow(gather, "fragment int, keys binary, sizes binary, counts binary, hashes binary")


def packed(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    """The binary values of a column, joined into one array."""
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def shared_in_fragment(rows: pa.Table, buckets: int) -> pa.Table:
    """For each text of a fragment the shingles that other texts hold too, and
    how many texts hold each (255 stands for more). Texts are dealt to buckets
    by their keys; each bucket gets one row."""
    keys, sizes, counts = packed(rows, "keys", np.int64), packed(rows, "sizes", np.int32), packed(rows, "counts", np.int32)
    hashes = received(rows, "hashes")
    _, first = np.unique(keys, return_index=True)
    once = np.zeros(len(keys), bool)  # a set that several batches sent counts once
    once[first] = True
    kept = np.repeat(once, counts)
    owner, hashes = np.repeat(np.arange(len(keys), dtype=np.int32), counts)[kept], hashes[kept]
    order = np.argsort(hashes)
    ranked = hashes[order]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    times = np.diff(np.append(starts, len(ranked)))
    holders = np.empty(len(hashes), np.uint8)
    holders[order] = np.repeat(np.minimum(times, 255), times)
    bucket = (keys % buckets).astype(np.int32)
    shared = np.flatnonzero(holders > 1)
    shared = shared[np.argsort(bucket[owner[shared]], kind="stable")]
    owner, hashes, holders = owner[shared], hashes[shared], holders[shared]
    out = []
    edges = np.searchsorted(bucket[owner], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        own = slice(edges[b], edges[b + 1])
        who, n = np.unique(owner[own], return_counts=True)
        out.append((b, keys[who].tobytes(), sizes[who].tobytes(), n.astype(np.int32).tobytes(), sent(hashes[own]), holders[own].tobytes()))
    columns = list(zip(*out)) or [()] * 6
    return pa.table({c: pa.array(x, pa.binary() if i else pa.int32()) for i, (c, x) in enumerate(zip(("bucket", "keys", "sizes", "counts", "hashes", "holders"), columns))})


def texts_of_bucket(rows: pa.Table) -> pa.Table:
    """Put the texts of a bucket together again from all fragments, and keep
    those of whose shingles PERCENT or more stand in other texts."""
    keys, sizes, counts = packed(rows, "keys", np.int64), packed(rows, "sizes", np.int32), packed(rows, "counts", np.int32)
    own, first, text = np.unique(keys, return_index=True, return_inverse=True)
    n, n_shared = sizes[first].astype(np.int64), np.bincount(text, weights=counts, minlength=len(own)).astype(np.int64)
    fit = n_shared * 100 >= n * PERCENT
    owner = np.repeat(text, counts)
    kept = fit[owner]
    owner, hashes, holders = (np.cumsum(fit) - 1)[owner[kept]], received(rows, "hashes")[kept], packed(rows, "holders", np.uint8)[kept]
    order = np.lexsort((hashes, owner))
    owner, hashes, holders = owner[order], hashes[order], holders[order]
    texts = int(fit.sum())
    part = owner * OVERLAP_PARTS + fragment_of(hashes, OVERLAP_PARTS)
    edges = np.searchsorted(part, np.arange(texts * OVERLAP_PARTS + 1)).astype(np.int32)
    every = pa.array(np.arange(0, texts * OVERLAP_PARTS + 1, OVERLAP_PARTS, dtype=np.int32))
    parts = pa.ListArray.from_arrays(every, pa.ListArray.from_arrays(pa.array(edges), pa.array(hashes.view(np.int64))))
    return pa.table({"set_key": own[fit], "n": n[fit], "n_shared": n_shared[fit], "parts": parts, "holders": pa.ListArray.from_arrays(pa.array(edges[::OVERLAP_PARTS]), pa.array(holders.astype(np.int16)))})


def linkable_texts(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_key, n, n_shared, parts, holders`` of the texts that share enough
    of their shingles with others to link with any. ``parts`` has the shared
    ones, cut into OVERLAP_PARTS fragments of the global order."""
    total, rows = sets.agg(F.sum("n_shingles"), F.count("*")).first()
    buckets = -(-rows // BUCKET_TEXTS) or 1
    dealt = dealt_shingles(docs, -(-(total or 0) // FRAGMENT_SHINGLES) or 1)

    def share(own: pa.Table) -> pa.Table:
        return shared_in_fragment(own, buckets)

    shared = dealt.groupBy("fragment").applyInArrow(share, "bucket int, keys binary, sizes binary, counts binary, hashes binary, holders binary")
    return shared.groupBy("bucket").applyInArrow(texts_of_bucket, "set_key long, n long, n_shared long, parts array<array<long>>, holders array<short>")


def rare_shingles(texts: DataFrame) -> DataFrame:
    """``shingle, set_key, n, rest``: the shared ones among each text's rarest,
    and how many of the text's shingles come from there on. If a text of n
    shingles links, one of its rarest n - ceil(0.75 n) + 1 is among the
    partner's rarest too; those that no other text holds come first."""
    ranked = F.array_sort(F.arrays_zip(F.col("holders"), F.flatten("parts").alias("hashes")))
    room = F.col("n_shared") - F.ceil(F.col("n") * PERCENT / 100) + 1
    rare = F.slice(ranked, F.lit(1), F.greatest(room, F.lit(0)).cast("int"))
    placed = texts.select("set_key", "n", "n_shared", F.posexplode(rare).alias("at", "r"))
    return placed.select(F.col("r.hashes").alias("shingle"), "set_key", "n", (F.col("n_shared") - F.col("at")).alias("rest"))


def signatures(texts: DataFrame) -> DataFrame:
    """``set_key, alone, signature``: how many shingles only this text holds,
    and for the others one bit per hash value, set if an odd number of them
    have it. Two sets differ in at least as many shingles as bits."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hashes")
            at, flat = hashes.offsets.to_numpy(), hashes.values.to_numpy() >> 8 * (8 - SENT_BYTES) & (64 * SIGNATURE_WORDS - 1)
            odd = [np.bincount(flat[a:b], minlength=64 * SIGNATURE_WORDS) & 1 for a, b in zip(at[:-1], at[1:])]
            words = np.packbits(np.array(odd, np.uint8).reshape(len(batch), -1), axis=1).view(np.int64)
            ends = pa.array(np.arange(0, words.size + 1, SIGNATURE_WORDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("set_key"), batch.column("alone"), pa.ListArray.from_arrays(ends, pa.array(words.ravel()))], names=["set_key", "alone", "signature"])

    rows = texts.select("set_key", (F.col("n") - F.col("n_shared")).alias("alone"), F.flatten("parts").alias("hashes"))
    return rows.mapInArrow(sign, "set_key long, alone long, signature array<long>")


def differences(left: dict[str, np.ndarray], right: dict[str, np.ndarray]) -> np.ndarray:
    """(left, right): at least how many shingles only one of two texts has, or
    NO_LINK where they can't link two components. If a given shingle is the
    first that both share, the overlap is at most what follows in either, and
    the sets must not differ in more shingles than the similarity allows."""
    count = left["alone"][:, None] + right["alone"]
    for a, b in zip(left["signature"].T, right["signature"].T):
        count += np.bitwise_count(a[:, None] ^ b)
    total = left["n"][:, None] + right["n"]
    enough = np.minimum(left["rest"][:, None], right["rest"]) * (100 + PERCENT) >= total * PERCENT
    fit = enough & (count * (100 + PERCENT) <= total * (100 - PERCENT)) & (left["component"][:, None] != right["component"])
    return np.where(fit, count, NO_LINK)


def candidates(groups: DataFrame, every: bool) -> DataFrame:
    """Pairs (a, b) of texts that share a rare shingle and may link two
    components: all of them, or for each text only the one that differs least.

    The texts of a shingle are dealt to blocks, and blocks are compared with
    each other in one task each. Pairs are compared there; only the result
    leaves the task.
    """
    total = groups.count()
    buckets = -(-total // CELL_TEXTS) or 1
    sizes = groups.groupBy("shingle").agg((F.floor((F.count("*") - 1) / BLOCK_TEXTS) + 1).cast("int").alias("blocks"))
    dealt = groups.join(sizes, "shingle").withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = [F.pmod(F.xxhash64("shingle"), F.lit(buckets)).alias("bucket"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("shingle")
        own = {c: rows[c].to_numpy() for c in ("shingle", "set_key", "n", "rest", "component", "alone", "block")}
        # Unsigned, as NumPy counts the bits of a negative number's absolute value.
        own["signature"] = rows["signature"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(rows), SIGNATURE_WORDS)
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        edges = np.append(np.unique(own["shingle"], return_index=True)[1], len(rows))
        out = []
        for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
            places = np.arange(first, last)
            left, right = (places[own["block"][places] == b] for b in (low, high))
            for at in range(0, len(left), 256):
                some = left[at : at + 256]
                count = differences({c: x[some] for c, x in own.items()}, {c: x[right] for c, x in own.items()})
                if every:
                    a, b = np.nonzero(count < NO_LINK)
                elif count.size:
                    a = np.concatenate((np.arange(len(some)), count.argmin(axis=0)))
                    b = np.concatenate((count.argmin(axis=1), np.arange(len(right))))
                    fit = count[a, b] < NO_LINK
                    a, b = a[fit], b[fit]
                else:
                    continue
                keys = np.sort(np.stack((own["set_key"][some[a]], own["set_key"][right[b]])), axis=0)
                out.append(np.unique(np.concatenate((keys, count[a, b][None])), axis=1))
        a, b, count = np.unique(np.concatenate(out, axis=1), axis=1) if out else np.zeros((3, 0), np.int64)
        return pa.table({"a": a, "b": b, "differing": count})

    found = dealt.select(*cell, "block", *groups.columns).groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long, differing long")
    if every:
        return found.select("a", "b").distinct()
    ends = found.select(F.explode(F.array("a", "b")).alias("text"), F.struct("differing", "a", "b").alias("pair"))
    return ends.groupBy("text").agg(F.min("pair").alias("pair")).select("pair.a", "pair.b").distinct()


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The stored ``pairs`` (a, b) whose Jaccard similarity reaches PERCENT.
    Overlaps are counted for each fragment by itself and summed. Only the
    shingles of texts that stand in a pair are shuffled."""
    left, right = (texts.select(F.col("set_key").alias(x), F.col("n").alias(f"n_{x}"), F.col("parts").alias(f"in_{x}")) for x in "ab")
    partial = F.zip_with("in_a", "in_b", lambda a, b: F.size(F.array_intersect(a, b)))
    both = pairs.join(left, "a").join(right.join(pairs.select("b"), "b", "left_semi"), "b")
    counted = both.select("a", "b", "n_a", "n_b", F.aggregate(partial, F.lit(0), lambda total, n: total + n).alias("both"))
    return counted.where(F.col("both") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("both")) * PERCENT).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``set_key, component`` for every end of a link; the component is the
    smallest key in it. Alternates large-star and small-star steps (Kiveris et
    al., 2014) until every key points at its component's smallest."""
    stars = tables.stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.unionByName(lowest.select("u", F.col("m").alias("v"))).where("u != v").distinct()
        floor = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(floor, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(floor.select("u", F.col("m").alias("v")))
        stars = tables.stored(small.where("u != v").distinct(), "stars")
        new = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return stars.select(F.col("u").alias("set_key"), F.col("v").alias("component")).unionByName(stars.select(F.col("v").alias("set_key"), F.col("v").alias("component")).distinct())


def open_groups(rare: DataFrame, found: DataFrame) -> DataFrame:
    """``rare`` with components, for the shingles whose texts lie in several."""
    placed = rare.join(found, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(mixed.select("shingle"), "shingle")


def text_components(texts: DataFrame) -> DataFrame:
    """``set_key, component`` of all linked texts.

    First each text is compared with one leader of its groups. Then the texts
    of groups that still hold several components are compared with each other,
    and for each the closest that may link is tried, until that links no more.
    What is left then, near misses for the most part, is tried pair by pair.
    A text without any candidate gets none later, as components only grow, so
    each pass looks only at the texts that had one in the pass before.
    """
    rare = tables.stored(rare_shingles(texts), "rare-shingles")
    leaders = rare.groupBy("shingle").agg(F.min("set_key").alias("b"), F.count("*").alias("holders")).where("holders > 1")
    led = rare.join(leaders, "shingle").where("set_key != b").groupBy(F.col("set_key").alias("a")).agg(F.min("b").alias("b"))
    links = tables.stored(linked(tables.stored(led, "pairs"), texts), "links")
    found = components(links)
    groups = tables.stored(open_groups(rare, found).join(signatures(texts), "set_key"), "open-groups")
    every = False
    while True:
        pairs = tables.stored(candidates(groups, every), "pairs")
        if pairs.isEmpty():
            return found
        more = tables.stored(linked(pairs, texts), "links")
        new = not more.isEmpty()
        if new:
            links = links.unionByName(more)
            found = components(links)
        if every:
            return found
        every = not new
        tried = pairs.select(F.explode(F.array("a", "b")).alias("set_key"))
        left = groups.drop("component").join(tried, "set_key", "left_semi")
        groups = tables.stored(open_groups(left, found), "open-groups")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents link when their shingle sets have a Jaccard similarity of 0.75 or
    more; component_id is the smallest doc_id that links reach. Texts that are
    null or hold no words have no shingles and link with nothing.
    """
    sets = tables.stored(document_sets(docs), "shingle-sets")
    found = text_components(tables.stored(linkable_texts(docs, sets), "linkable-texts"))
    labelled = sets.join(found, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar texts: that with the
    smallest doc_id, and the first of several such. Rows without a doc_id count
    after all others. Texts without words are similar to none and stay."""
    row = next(name for name in map("row_{}".format, itertools.count()) if name not in docs.columns)
    numbered = tables.stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-texts")
    found = similar_documents(numbered.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = found.join(numbered.select(row, "doc_id"), row).groupBy("component_id").agg(F.min_by(row, first).alias(row))
    return numbered.join(kept.select(row), row).select(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents over the whole table."""
    return similar_documents(tables.read(spark, tables_dir, "documents"))
