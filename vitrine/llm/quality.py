"""Quality rules with limits that follow the data.

What is normal differs between languages and sources: a fixed limit on symbols
or on word length that suits prose rejects every forum or every German text. So
each measure of a text is compared with the distribution of that measure over
the texts of its language and source. Distributions are held as quantile
sketches of a few kilobytes. Sketches merge, so small sources use the
distribution of their language, and days or shards can be sketched apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import tables

WHITE_SPACE = r"[ \t-\r]"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A source or language with fewer texts than this uses the next wider group.
MIN_GROUP = 500
SKETCH_K = 400  # rank error below 1%
# How far above the median a measure may lie: so many times the distance from
# the median to the upper quartile, and at least the margin, which keeps groups
# whose texts are all alike from rejecting the first one that differs.
SPREADS = 8.0
MARGINS = {"symbol_share": 0.02, "line_repeats": 0.35, "word_repeats": 0.35, "word_length": 2.0}
# Up to this many groups the limits are sent to every task; beyond it, each
# group is dealt to SALTS parts, so that a hot source spans several tasks.
BROADCAST_GROUPS = 50_000
SALTS = 32


def measures(text: Column) -> Column:
    """Counts of a text, as a struct; a null text counts as empty.

    ``n_words`` and ``word_chars``: runs without ASCII white space, and the
    characters in them. ``n_symbols``: markup and table characters.
    ``n_lines``: lines with a word, of which ``n_dup_lines`` equal an earlier
    one. ``n_repeat_words``: words inside three-word windows that occur more
    than once.
    """

    def count(parts: Column) -> Column:
        own, words, lines = parts["text"], parts["words"], parts["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(own, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    own = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(own, WHITE_SPACE + "+"), "")
    lines = F.filter(F.split(own, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    # transform() over a one-element array computes its argument once, however
    # often the function refers to it.
    return F.transform(F.array(F.struct(own.alias("text"), words.alias("words"), lines.alias("lines"))), count)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur more than once.

    Most texts repeat no window, which a set of the windows' hashes tells. For
    the others the windows are sorted by hash, so that equal ones are
    neighbours, and each repeated window adds the words that the repeated one
    before it lacks.
    """

    def repeated(ranked: Column) -> Column:
        def same(i: Column) -> Column:
            return F.get(ranked, i)["hash"]

        return F.filter(ranked, lambda w, i: (w["hash"] == same(i - 1)) | (w["hash"] == same(i + 1)))

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        places = F.sort_array(F.transform(F.transform(F.array(ranked), repeated)[0], lambda w: w["at"]))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(places, start, lambda s, at: F.struct((s["n"] + F.least(at - s["last"], F.lit(3))).alias("n"), at.alias("last")), lambda s: s["n"])

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(F.lit(0).cast("long"))

    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.transform(F.array(F.slice(hashes, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))), count)[0]


def rates(m: Column) -> dict[str, Column]:
    """The measures that are compared with those of similar texts."""
    return {
        "symbol_share": m["n_symbols"] / F.greatest(m["word_chars"], F.lit(1)),
        "line_repeats": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "word_repeats": m["n_repeat_words"] / F.greatest(m["n_words"], F.lit(1)),
        "word_length": m["word_chars"] / F.greatest(m["n_words"], F.lit(1)),
    }


def fails_base(m: Column) -> Column:
    """Too short for any use, or mostly repetition."""
    return (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEATED_PERCENT)


def sketch_groups(measured: DataFrame) -> DataFrame:
    """One row per ``lang, source`` with a quantile sketch of each rate. Only
    texts that pass the fixed rules count. Rows of several runs can be put
    together: ``limits`` merges the sketches of equal groups."""
    return measured.where(~fails_base(F.col("m"))).groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(rate, SKETCH_K).alias(name) for name, rate in rates(F.col("m")).items()))


def limits(sketches: DataFrame) -> DataFrame:
    """``lang, source`` and the highest allowed value of each rate.

    A group with fewer than MIN_GROUP texts takes the limits of its language,
    and a language with fewer those of all texts.
    """

    def merged(keys: list[str], suffix: str) -> DataFrame:
        sketched = sketches.groupBy(*keys).agg(*(F.kll_merge_agg_double(c, SKETCH_K).alias(c) for c in MARGINS))

        def limit(name: str) -> Column:
            middle, upper = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, 0.75))
            return middle + F.greatest((upper - middle) * SPREADS, F.lit(MARGINS[name]))

        found = sketched.select(*keys, F.kll_sketch_get_n_double("symbol_share").alias("n"), *MARGINS).where("n > 0")
        return found.select(*keys, F.struct("n", *(limit(c).alias(c) for c in MARGINS)).alias(suffix))

    own, wider, widest = merged(["lang", "source"], "own"), merged(["lang"], "wider"), merged([], "widest")
    wider = wider.withColumnRenamed("lang", "wider_lang")
    joined = own.join(wider, F.col("lang").eqNullSafe(F.col("wider_lang")), "left").join(F.broadcast(widest), F.lit(True), "left")
    used = F.when(F.col("own.n") >= MIN_GROUP, F.col("own")).when(F.col("wider.n") >= MIN_GROUP, F.col("wider")).otherwise(F.col("widest"))
    return joined.select("lang", "source", used.alias("most"))


def with_limits(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with ``most``, the limits of its group."""
    right = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "most")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    if limits.count() <= BROADCAST_GROUPS:
        return measured.join(F.broadcast(right), same, "left").drop("_lang", "_source")
    right = right.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = measured.withColumn("_part", F.pmod(F.xxhash64("doc_id", "m"), F.lit(SALTS)).cast("int"))
    return salted.join(right, same & (F.col("_part") == F.col("_copy")), "left").drop("_lang", "_source", "_part", "_copy")


def judge(docs: DataFrame) -> DataFrame:
    """Measure every text and decide which to keep.

    ``docs`` has doc_id, text, lang and source; other columns are ignored. One
    row comes back for each row: doc_id, the counts of ``measures``,
    ``base_failed`` for texts that break the fixed rules, ``exceeded``, the
    names of the rates above the limit of the text's group, and ``kept``, true
    if nothing speaks against the text. A null language or source is a group of
    its own. Empty texts fail the fixed rules.
    """
    measured = tables.stored(docs.select("doc_id", "lang", "source", measures(F.col("text")).alias("m")), "text-measures")
    most = tables.stored(limits(sketch_groups(measured)), "quality-limits")
    above = F.array_compact(F.array(*(F.when(rate > F.col("most")[name], F.lit(name)) for name, rate in rates(F.col("m")).items())))
    judged = with_limits(measured, most).select("doc_id", "m.*", fails_base(F.col("m")).alias("base_failed"), above.alias("exceeded"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("exceeded") == 0))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document of the table."""
    return judge(tables.read(spark, tables_dir, "documents"))
