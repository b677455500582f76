"""Property tests: block top-k selection and the hashed embedder."""

import hashlib

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.functions.embedding import HashingEmbedder
from vitrine.operators.search import top_k_rows


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([-1.0, -0.5, 0.0, 0.25, 0.5, 1.0]), min_size=1, max_size=12), min_size=1, max_size=6),
    st.integers(min_value=1, max_value=6),
)
def test_top_k_rows_equals_sorting(rows, k):
    width = min(len(r) for r in rows)
    scores = np.array([r[:width] for r in rows])
    r, c = top_k_rows(scores, k)
    for i in range(scores.shape[0]):
        want = sorted(range(width), key=lambda j: (-scores[i, j], j))[:k]
        assert sorted(c[r == i].tolist()) == sorted(want)


def python_embedding(text, dim):
    out = np.zeros(dim, dtype=np.float32)
    for tok in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        h = hashlib.md5(tok.encode("utf-8")).hexdigest()
        out[int(h[:8], 16) % dim] += 1 if h[8] in "01234567" else -1
    return out


# Letters and digits follow the JVM's Unicode tables; characters assigned
# only in recent Unicode versions may be classified differently elsewhere, so
# the comparison draws from long-assigned blocks (Latin to CJK symbols).
@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(max_codepoint=0x33FF, exclude_categories=["Cs"]), max_size=40), min_size=1, max_size=20))
def test_embedder_matches_python_on_random_text(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.e for r in df.select("i", HashingEmbedder(dim=64).embed(F.col("t")).alias("e")).collect()}
    for i, t in enumerate(texts):
        assert np.array_equal(np.array(got[i], dtype=np.float32), python_embedding(t, 64)), repr(t)
