"""Document fingerprints: threshold-scaled sketches.

A sketch keeps every shingle hash below a fixed fraction of the hash range. So
its size follows the text's, sketches merge, and the share of a small text found
in a large one can be estimated from their sketches alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm import tables

SHINGLE_WORDS = 5
FRACTION = 8  # one hash in so many is kept
LOWEST = -(2**31)


def kept(hashes: Column) -> Column:
    """The hashes below the threshold, or the lowest if there is none."""
    low = F.filter(hashes, lambda h: h < LOWEST + 2**32 // FRACTION)
    return F.when(F.size(low) > 0, low).otherwise(F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull()))


def merge(a: Column, b: Column) -> Column:
    """The sketch of all shingles of two texts, from their sketches."""
    return F.array_sort(kept(F.array_union(a, b)))


def sketch(text: Column) -> Column:
    """The kept 32-bit hashes of a text's word shingles, ascending. A text with
    fewer words than a shingle has one of all its words. If no hash is below
    the threshold the lowest is kept, so only a text without words has none."""
    words = F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != "")

    def shingle_hashes(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(own) - (SHINGLE_WORDS - 1), F.lit(1)))
        hashes = F.transform(starts, lambda i: F.hash(F.slice(own, i, SHINGLE_WORDS)))
        return F.when(F.size(own) > 0, hashes).otherwise(F.array().cast("array<int>"))

    # transform() over a one-element array computes its argument once, however
    # often the function refers to it.
    hashes = F.transform(F.array(words), shingle_hashes)
    return F.array_sort(F.array_distinct(F.transform(hashes, kept)[0]))


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h.cast("long") - LOWEST)), 8, "0")), "")


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the smaller text's shingles that the other has:
    1 for two texts without words, 0 if only one has none."""
    smaller = F.least(F.size(a), F.size(b))
    share = F.size(F.array_intersect(a, b)) / smaller
    return F.when(F.greatest(F.size(a), F.size(b)) == 0, 1.0).when(smaller == 0, 0.0).otherwise(share)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the document that follows by doc_id;
    the first follows the last.

    Documents are dealt to ranges of doc_id, and the first document of each
    range is also sent to the range before it. So no task sees more than its
    range, and each text is shuffled once.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fractions = [i / parts for i in range(1, parts)] or [0.5]
    first, cuts = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", fractions, 10 * parts)).first()
    cuts = sorted(set(cuts or []) - {first})
    own = F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda c: c <= F.coalesce(F.col("doc_id"), F.lit(first))))
    here = F.struct(own.alias("range"), F.lit(False).alias("guest"))
    before = F.when(F.col("doc_id") == first, F.lit(len(cuts))).when(F.col("doc_id").isin(cuts), own - 1)
    copies = F.filter(F.array(here, F.struct(before.alias("range"), F.lit(True).alias("guest"))), lambda c: c["range"].isNotNull())
    dealt = docs.select(F.explode(copies).alias("at"), "doc_id", *columns).select("at.range", "at.guest", "doc_id", *columns)
    order = Window.partitionBy("range").orderBy("guest", "doc_id")
    following = F.lead(F.struct(*columns)).over(order).alias("following")
    return dealt.select("guest", "doc_id", *columns, following).where(~F.col("guest")).select("doc_id", *columns, *(F.col(f"following.{c}").alias(f"next_{c}") for c in columns))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and the same text with its last quarter replaced
    by the start of the next document, and estimate how much the text shares
    with the edited one and with the next document. A null text counts as empty."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts.withColumn("own", sketch(F.col("text"))), ["text", "own"])
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    sketched = paired.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "own", "next_own")
    sketched = sketched.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "next_own", sketch(F.col("edited")).alias("changed"))
    return sketched.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        containment(F.col("own"), F.col("changed")).alias("near_edited"),
        containment(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(tables.read(spark, tables_dir, "documents"))
