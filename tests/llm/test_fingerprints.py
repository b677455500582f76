"""Sketches of parts merge into the sketch of the whole."""

from pyspark.sql import functions as F

from vitrine.llm.fingerprints import SHINGLE_WORDS, merge, sketch


def test_merged_sketches_equal_that_of_all_shingles(spark):
    words = [f"w{i * i % 97}" for i in range(400)]
    rows = []
    for size in (5, 6, 7, 9, 12, 20, 50, 400):
        for cut in (5, size // 2, size - 5):
            if SHINGLE_WORDS <= cut:
                # The second part begins so that both parts together have all shingles.
                rows.append((" ".join(words[:size]), " ".join(words[:cut]), " ".join(words[cut - SHINGLE_WORDS + 1 : size])))
    parts = spark.createDataFrame([r for r in rows if len(r[2].split()) >= SHINGLE_WORDS], "whole string, a string, b string")
    merged = parts.select(sketch(F.col("whole")).alias("whole"), merge(sketch(F.col("a")), sketch(F.col("b"))).alias("merged")).collect()
    assert len(merged) > 10 and all(r.whole == r.merged and r.whole for r in merged)
    empty = spark.createDataFrame([("one two three four five six", "")], "a string, b string")
    assert empty.where(merge(sketch(F.col("a")), sketch(F.col("b"))) == sketch(F.col("a"))).count() == 1
