"""Groups of similar texts, and which row of each stays."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import spark
from vitrine.llm import similarity


def grouped(sets):
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_a_large_group_of_near_misses_equals_brute_force(spark, monkeypatch):
    """Variants of one text, many of them just too different from each other."""
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", 60)
    monkeypatch.setattr(similarity, "CELL_TEXTS", 500)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(400):
        words = list(base)
        for at in rng.sample(range(120), rng.choice([1, 2, 3, 4, 5])):
            words[at] = f"x{rng.randrange(10**9)}"
        texts[i] = words
    sets = {i: {tuple(w[k : k + 5]) for k in range(116)} for i, w in texts.items()}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in similarity.similar_documents(docs).collect()}
    want = grouped(sets)
    assert found == want and 3 < len(set(want.values())) < 400


def test_no_link_is_lost_to_signatures(spark):
    """Pairs of texts that just reach the threshold, compared as candidates."""
    rng = random.Random(3)
    rows = []
    for i in range(60):
        words = [f"v{rng.randrange(10**9)}" for _ in range(60)]
        changed = words[:20] + ["x"] + words[21:]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed)), (1000 + 2 * i, " ".join(words)), (1001 + 2 * i, " ".join([*changed, "y"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = similarity.tables.stored(similarity.linkable_texts(docs, similarity.document_sets(docs)), "texts")
    groups = similarity.rare_shingles(texts).withColumn("component", F.col("set_key")).join(similarity.signatures(texts), "set_key")
    pairs = similarity.candidates(groups, True)
    assert similarity.linked(pairs, texts).count() == 180


def test_later_passes_leave_out_texts_without_candidates(spark, monkeypatch):
    """Pairs that share a third of their shingles stay in one group each but can't
    link; only the variants of one text are looked at again."""
    rng = random.Random(5)
    rows = []
    for i in range(8):
        common = [f"c{i}_{k}" for k in range(60)]
        copied = [[f"{side}{i}_{k}" for k in range(30)] for side in "ab"]
        rows += [" ".join(common + own) for own in copied] + [" ".join(own) for own in copied] + [" ".join(own + ["end"]) for own in copied]
    base = [f"w{i}" for i in range(120)]
    for _ in range(300):
        changed = set(rng.sample(range(120), rng.randrange(1, 6)))
        rows.append(" ".join(f"x{rng.randrange(10**9)}" if k in changed else w for k, w in enumerate(base)))
    passes, compare = [], similarity.candidates

    def noted(groups, every):
        pairs = similarity.tables.stored(compare(groups, every), "noted-pairs")
        texts = {r["set_key"] for r in groups.select("set_key").distinct().collect()}
        passes.append((texts, {x for r in pairs.collect() for x in (r["a"], r["b"])}))
        return pairs

    monkeypatch.setattr(similarity, "candidates", noted)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    similarity.similar_documents(docs).collect()
    assert len(passes) > 1 and passes[0][0] > passes[0][1]
    assert all(texts <= tried for (_, tried), (texts, _) in zip(passes, passes[1:]))


@pytest.mark.parametrize("words", range(8))
def test_a_short_text_that_comes_alone(words):
    [found] = similarity.shingle_sets(pa.array([" ".join("abcdefgh"[:words])]))
    assert len(found) == (max(words - 4, 1) if words else 0)


def test_long_regular_words_stay_apart(spark):
    """Words of 2048 letters in two mirrored patterns, made up for the test."""
    one, other = "a", "b"
    for _ in range(11):
        one, other = one + other, other + one
    docs = spark.createDataFrame([(1, one), (2, other), (3, f"{one} {other}"), (4, f"{other} {one}"), (5, one.upper())], "doc_id long, text string")
    assert {tuple(r) for r in similarity.similar_documents(docs).collect()} == {(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 4), (5, 1, 1)}


def test_one_row_of_each_group_stays(spark):
    one, other = " ".join(map(str, range(40))), " ".join(map(str, range(100, 140)))
    rows = [(None, one, 0), (5, one, 1), (5, one, 2), (5, other, 3), (None, "alone here", 4), (None, None, 5), (7, "", 6), (7, other + " end", 7), (None, "alone here", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_0 int").coalesce(1)
    kept = similarity.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["row_0"] for r in kept.collect()) == [1, 3, 4, 5, 6]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similarity.similar_documents(docs).collect() == [] == similarity.keep_one_of_each_group(docs).collect()
