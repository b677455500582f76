"""Quality rules against a plain count of every measure, and against groups
whose normal texts differ."""

import random
import re
from collections import Counter

from tests.conftest import spark
from vitrine.llm import quality

ODD = [None, "", " \n\t ", "one", "a b c", "a a a a", "a b c a b c a b", "x\n\nx\r\nx\r\n x\nx", "#$ |<>| é日本 𝒳", "\x1cw\xa0w \x0b\x0cw", "a b c d " * 300, "\n".join(["same line here"] * 40)]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def judged(spark, rows):
    return quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, m string, most int")).collect()


def prose(rng, words=60):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


def test_measures_equal_plain_counts(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(["a", "b", " ", "  ", "\n", "#", "ü "], k=rng.randint(1, 200))) for _ in range(300)]
    found = judged(spark, [(i, t, None, "s", "x", 1) for i, t in enumerate(texts)])
    assert len(found) == len(texts)
    for r in found:
        want = plain_measures(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, texts[r["doc_id"]]
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["base_failed"] and r["kept"])


def test_limits_follow_the_source(spark):
    """Symbols are normal in one source and junk in another; a tiny source is
    held against its language."""
    rng = random.Random(2)

    def marked(share):
        return " ".join(w + "#" * (rng.random() < share) for w in prose(rng).split())

    rows = [(i, prose(rng), "en", "news", None, None) for i in range(600)]
    rows += [(1000 + i, marked(0.6), "en", "code", None, None) for i in range(600)]
    rows += [(5000, marked(0.6), "en", "news", None, None), (5001, marked(0.6), "de", "tiny", None, None), (None, prose(rng), None, None, None, None)]
    rows += [(5002, prose(rng), "en", "news", None, None)] * 2
    kept = {}
    for r in judged(spark, rows):
        kept.setdefault(r["doc_id"], []).append(r["kept"])
    assert kept[5000] == [False] and kept[None] == [True] and kept[5002] == [True, True]
    assert all(kept[i] == [True] for i in (*range(600), *range(1000, 1600)))


def test_sketches_of_parts_merge(spark):
    """Sketching two halves apart gives the limits of the whole."""
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, prose(rng, 50 + i % 60), "en", "s") for i in range(600)], "doc_id long, text string, lang string, source string")
    measured = docs.select("doc_id", "lang", "source", quality.measures(docs.text).alias("m")).cache()
    whole = quality.limits(quality.sketch_groups(measured)).first()
    halves = quality.sketch_groups(measured.where("doc_id < 250")).unionByName(quality.sketch_groups(measured.where("doc_id >= 250")))
    parts = quality.limits(halves).first()
    assert parts["most"]["n"] == whole["most"]["n"] == 600
    assert all(abs(parts["most"][c] - whole["most"][c]) < 0.05 * (1 + whole["most"][c]) for c in quality.MARGINS)


def test_empty_table(spark):
    assert judged(spark, []) == []
