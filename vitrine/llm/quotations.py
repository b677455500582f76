"""Linking quoted passages in messages to the messages they come from.

Replies quote earlier messages with ">" before each line, once per level, and
mail programs wrap the lines anew. So quoted lines are joined to passages, cut
into sentences, normalised, hashed and looked up among the sentences and lines
that other messages of the conversation wrote themselves. That tells which
message each one answers, and lets the conversation be read without its quotes,
each thread in the order of its replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm import tables

QUOTE_MARKS = r"^[> \t]*>"
# A line that names the writer of the quote below it: the next line that isn't
# empty is quoted once more.
ATTRIBUTION = r"(?imd)^((?:[ \t]*+>)*+)[^\n]*\bwrote:[ \t]*\r?\n(?=(?:\1[ \t]*\r?\n)*+\1[ \t]*>)"
# Ends of sentences, and empty lines between paragraphs.
BREAKS = r"(?<=[.!?:;。！？])\s+|(?<=[。！？])|\n\s*\n"


def parsed_lines(text: Column) -> Column:
    """Every line with its quote level and its wording without marks; lines
    that name the writer of a quote are left out."""
    lines = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), ATTRIBUTION, ""), r"\r?\n")

    def level(line: Column) -> Column:
        return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), r"[ \t]", ""))

    return F.transform(lines, lambda line: F.struct(level(line).alias("level"), F.regexp_replace(line, QUOTE_MARKS + " ?", "").alias("wording")))


def passage_hash(wording: Column) -> Column:
    """Equal for passages that differ only in case, spacing and punctuation."""
    return F.xxhash64(F.regexp_replace(F.lower(wording), r"[^\p{L}\p{N}]+", ""))


def has_words(wording: Column) -> Column:
    return wording.rlike(r"[\p{L}\p{N}]")


def joined_passages(lines: Column) -> Column:
    """The consecutive lines of one level as one passage each, with its level
    and hash. Each line is marked with its level, so that a single search finds
    the runs."""
    marked = F.array_join(F.transform(lines, lambda x: F.concat(F.repeat(F.lit("\x02"), x["level"]), F.lit("\x03"), x["wording"])), "\n")
    runs = F.regexp_extract_all(marked, F.lit(r"(?md)^(\x02*+)\x03[^\n]*+(?:\n\1\x03[^\n]*+)*+"), F.lit(0))
    passages = F.transform(runs, lambda run: F.struct(F.length(F.regexp_extract(run, r"^\x02*", 0)).alias("level"), F.regexp_replace(run, r"(?md)^\x02*\x03", "").alias("wording")))
    worded = F.filter(passages, lambda x: has_words(x["wording"]))
    return F.transform(worded, lambda x: F.struct(x["level"].alias("level"), x["wording"].alias("wording"), passage_hash(x["wording"]).alias("hash")))


def pieces(passage: Column) -> Column:
    """Hashes of the sentences of a passage, however it is wrapped, and of its
    other lines. Those may be parts of sentences, cut where the text was wrapped."""

    def hashes(parts: Column) -> Column:
        return F.array_distinct(F.transform(F.filter(parts, has_words), passage_hash))

    sentences, lines = hashes(F.split(passage, BREAKS)), hashes(F.split(passage, "\n"))
    return F.concat(
        F.transform(sentences, lambda h: F.struct(h.alias("piece"), F.lit(True).alias("whole"))),
        F.transform(F.array_except(lines, sentences), lambda h: F.struct(h.alias("piece"), F.lit(False).alias("whole"))),
    )


def reply_order(replies: DataFrame) -> DataFrame:
    """``conv_id, turn, thread, position`` for messages with ``reply_to``.

    A thread is named after its first turn. Each message is followed by the
    answers to it, with all that answer those, and only answers to the same
    message are ordered by turn. Entering and leaving a message are the steps of
    a walk through the thread; doubling how far each step sees ahead gives its
    place after a logarithmic number of joins.
    """

    def step(turn: str, leaving: bool) -> Column:
        return F.when(F.col(turn).isNotNull(), F.struct(F.col(turn).alias("turn"), F.lit(leaving).alias("leaving")))

    answers = replies.where("reply_to is not null")
    siblings = answers.withColumn("sibling", F.lead("turn").over(Window.partitionBy("conv_id", "reply_to").orderBy("turn")))
    siblings = siblings.unionByName(replies.where("reply_to is null"), allowMissingColumns=True)
    children = answers.groupBy("conv_id", "reply_to").agg(F.min("turn").alias("child")).withColumnRenamed("reply_to", "turn")
    entering = F.struct(step("turn", False).alias("at"), F.coalesce(step("child", False), step("turn", True)).alias("next"), F.lit(1).cast("long").alias("ahead"))
    leaving = F.struct(step("turn", True).alias("at"), F.coalesce(step("sibling", False), step("reply_to", True)).alias("next"), F.lit(0).cast("long").alias("ahead"))
    both = siblings.join(children, ["conv_id", "turn"], "left").select("conv_id", F.col("turn").alias("last"), F.explode(F.array(entering, leaving)).alias("s"))
    steps = tables.stored(both.select("conv_id", "s.at", "s.next", "s.ahead", "last"), "reply-steps")
    while not steps.where("next is not null").isEmpty():
        further = steps.select("conv_id", F.col("at").alias("next"), F.col("next").alias("beyond"), F.col("ahead").alias("more"), F.col("last").alias("end"))
        moved = steps.where("next is not null").join(further, ["conv_id", "next"])
        moved = moved.select("conv_id", "at", F.col("beyond").alias("next"), (F.col("ahead") + F.col("more")).alias("ahead"), F.col("end").alias("last"))
        steps = tables.stored(moved.unionByName(steps.where("next is null")), "reply-steps")
    entered = steps.where("not at.leaving").select("conv_id", F.col("at.turn").alias("turn"), F.col("last").alias("thread"), "ahead")
    sizes = entered.where("turn = thread").select("conv_id", "thread", F.col("ahead").alias("size"))
    return entered.join(sizes, ["conv_id", "thread"]).select("conv_id", "turn", "thread", (F.col("size") - F.col("ahead")).alias("position"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, without quotes.

    ``messages`` has conv_id, turn, role and text; turns of a conversation
    ascend with time. Returns for each message its ``body`` (its own lines),
    ``quote_levels`` (the deepest), ``n_quoted`` and ``n_linked`` (quoted
    passages, and those with a sentence or line found in an earlier message),
    ``reply_to``, the latest turn that it quotes at the first level, and its
    ``thread`` and ``position`` by ``reply_order``. A sentence that several
    messages wrote belongs to the first. Messages without a conv_id or turn are
    kept and link to nothing; a null text gives an empty body. Repeated rows
    stay repeated.
    """
    lines = messages.select("conv_id", "turn", "role", parsed_lines(F.col("text")).alias("lines"))
    body = F.trim(F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["wording"]), "\n"))
    levels = F.coalesce(F.array_max(F.transform("lines", lambda x: x["level"])), F.lit(0))
    parsed = tables.stored(lines.select("conv_id", "turn", "role", body.alias("body"), levels.alias("quote_levels"), joined_passages(F.col("lines")).alias("passages")), "parsed-messages")
    quoted = F.transform(F.filter("passages", lambda x: x["level"] > 0), lambda x: x["hash"])
    bodies = parsed.select("conv_id", "turn", "role", "body", "quote_levels", F.size(F.array_distinct(quoted)).cast("long").alias("n_quoted"))

    passages = parsed.where("conv_id is not null and turn is not null").select("conv_id", "turn", F.explode("passages").alias("p"))
    written = passages.where("p.level = 0").select("conv_id", "turn", F.explode(pieces(F.col("p.wording"))).alias("s"))
    first = written.groupBy("conv_id", "s.piece").agg(F.min("turn").alias("source"))
    looked_up = passages.where("p.level > 0").select("conv_id", "turn", "p.level", F.col("p.hash").alias("passage"), F.explode(pieces(F.col("p.wording"))).alias("s"))
    found = looked_up.select("conv_id", "turn", "level", "passage", "s.*").join(first, ["conv_id", "piece"]).where(F.col("source") < F.col("turn"))
    latest = [F.max(F.when((F.col("level") == 1) & sure, F.col("source"))) for sure in (F.col("whole"), F.lit(True))]
    links = found.groupBy("conv_id", "turn").agg(F.count_distinct("passage").alias("n_linked"), F.coalesce(*latest).alias("reply_to"))
    known = messages.where("conv_id is not null and turn is not null").select("conv_id", "turn").distinct()
    links = tables.stored(known.join(links, ["conv_id", "turn"], "left"), "quotation-links")
    ordered = links.join(reply_order(links.select("conv_id", "turn", "reply_to")), ["conv_id", "turn"])
    return bodies.join(ordered, ["conv_id", "turn"], "left").na.fill({"n_linked": 0}).orderBy("conv_id", "thread", "position", "turn")
