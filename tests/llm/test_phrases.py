"""Phrase scores against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from tests.conftest import spark
from vitrine.llm import phrases


def plain_collocations(rows, top=2000):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own = counts.setdefault(lang, Counter())
            for size in (1, 2, 3):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        hidden = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p, a in often.items():
            if p not in hidden:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def found(spark, rows):
    docs = spark.createDataFrame([(t, x, 1, "w") for t, x in rows], "text string, lang string, n int, word string")
    return sorted(tuple(r) for r in phrases.collocations(docs.repartition(3)).collect())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = ["a", "B", "b", "of", "New", "york", "city", "é", "日本", "x\xa0y", "\x1c", "zz"]
    weights = [9, 2, 3, 8, 4, 4, 3, 1, 1, 1, 1, 1]
    texts = ["".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for w in rng.choices(words, weights, k=rng.randint(1, 80))) for _ in range(200)]
    odd = [(None, "en"), ("", None), (" \t\n", "en"), ("a " * 3000, None), ("...", "fr"), ("same row here " * 12, "fr"), ("same row here " * 12, "fr")]
    return [(t, rng.choice(["en", "en", "de", None])) for t in texts] + odd


def test_equals_plain_counts(spark, rows):
    assert found(spark, rows) == plain_collocations(rows)


def test_words_that_are_names_of_languages(spark):
    rows = [("es de es en la casa de es", "de"), ("de es en la casa en de es", "es"), ("en es de und en", "en"), ("und de en und es", None)] * 12
    assert found(spark, rows) == plain_collocations(rows)


def test_small_memory_changes_nothing(rows):
    """Leaves burst and subtrees are given away all the time, and the sums stay."""
    import pyarrow as pa

    small = {"SLOT_BITS": 5, "LEAF_PHRASES": 20, "MAX_PHRASES": 120}
    with pytest.MonkeyPatch.context() as patch:
        for name, value in small.items():
            patch.setattr(phrases, name, value)
        trie, given = phrases.PhraseTrie(), Counter()
        texts, langs = zip(*rows)
        for ids, pieces, name in phrases.word_ids(pa.array(texts), pa.array(langs)):
            for a in range(0, len(ids), 50):
                own, sample, inverse = phrases.np.unique(ids[a : a + 52], return_index=True, return_inverse=True)
                trie.count(trie.number(own, lambda new: name(sample[new] + a))[inverse], pieces[a : a + 52], 50)
                if trie.size() > 120:
                    for k, n in zip(*trie.give_away(60)):
                        given[int(k)] += int(n)
        assert len(trie.leaves) > 5 and given
        for k, n in zip(*trie.give_away(0)):
            given[int(k)] += int(n)
        names = trie.words
    plain = Counter()
    for text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (2, 3):
                plain.update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    counted = Counter()
    for key, n in given.items():
        parts = [(key >> shift) & phrases.MAX_WORDS for shift in (42, 21, 0)]
        counted[" ".join(names[p - 1].decode() for p in parts if p)] += n
    assert counted == plain


def test_scores_beyond_64_bits(spark):
    n = 3_000_000_000_000
    table = spark.createDataFrame([(n, n + 7, n + 9)], "n long, l long, r long")
    got = table.select(phrases.exact_score(table.n, table.l, table.r).alias("s")).first()["s"]
    assert got == 1000000 * n * n // ((n + 7) * (n + 9))


def test_empty_table(spark):
    assert found(spark, []) == []
