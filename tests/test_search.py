import hashlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for
from vitrine.functions.embedding import HashingEmbedder
from vitrine.operators import search
from vitrine.operators.search import nearest, top_k_rows
from vitrine.plans import search as jobs


def python_embedding(text, dim=1024):
    """Independent restatement of the hashed embedder for the test."""
    if text is None:
        return None
    out = np.zeros(dim, dtype=np.float32)
    for tok in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        h = hashlib.md5(tok.encode("utf-8")).hexdigest()
        out[int(h[:8], 16) % dim] += 1 if h[8] in "01234567" else -1
    return out


def test_embedder_matches_python(spark):
    texts = ["Business DRESS, business!", "", None, "Zoë ｆｕｌｌ-width 123 😀 ok", "no\ttokens? yes", "%s {} []"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.e for r in df.select("i", HashingEmbedder().embed(F.col("t")).alias("e")).collect()}
    for i, t in enumerate(texts):
        want = python_embedding(t)
        if want is None:
            assert got[i] is None
        else:
            assert np.array_equal(np.array(got[i], dtype=np.float32), want), t
            assert np.abs(want).sum() == len(regex.findall(r"[\p{L}\p{N}]+", t.lower()))


def test_top_k_rows_breaks_ties_by_column():
    scores = np.array([[0.5, 0.0, 0.5, 0.9, 0.5, -1.0], [0.0, 0.0, 0.0, 0.0, 0.0, 0.0]])
    r, c = top_k_rows(scores, 3)
    picked = {row: sorted(c[r == row].tolist()) for row in (0, 1)}
    assert picked == {0: [0, 2, 3], 1: [0, 1, 2]}


def test_text_index_and_searches_match_sql(spark, mid_dir):
    con = duck_for(mid_dir)
    assert_same_rows(jobs.build_text_index(spark, mid_dir), con, jobs.TEXT_INDEX_SQL)
    assert_same_rows(jobs.search_by_text(spark, mid_dir), con, jobs.SEARCH_BY_TEXT_SQL)
    assert_same_rows(jobs.embed_questions(spark, mid_dir), con, jobs.EMBED_QUESTIONS_SQL)


def test_batch_search_matches_sql(spark, mid_dir):
    con = duck_for(mid_dir)
    assert_same_rows(jobs.search_batch(spark, mid_dir), con, jobs.SEARCH_BATCH_SQL)
    assert_same_rows(jobs.result_images(spark, mid_dir), con, jobs.RESULT_IMAGES_SQL)


def test_answer_request_shape(spark, small_dir):
    rows = jobs.answer_request(spark, small_dir).collect()
    assert len(rows) == 1 and rows[0].customer_id == "1" and rows[0].question == "a white dress"
    assert len(rows[0].images) <= 5
    index = jobs.text_index_rows(spark, small_dir)
    empty = jobs.answer_form(index, "7", "?! ...").collect()
    assert empty[0].images == []


def test_description_vectors_and_form_match_sql(spark, mid_dir):
    con = duck_for(mid_dir)
    assert_same_rows(jobs.embed_product_descriptions(spark, mid_dir), con, jobs.PRODUCT_DESCRIPTION_VECTORS_SQL)
    assert_same_rows(jobs.answer_request(spark, mid_dir), con, jobs.ANSWER_REQUEST_SQL)


def test_index_rejects_repeated_keys_and_stays_invisible(spark):
    import pytest

    from vitrine.operators import text_index
    from vitrine.session import work_dir
    from vitrine.sources.versioned import VersionedTable

    root = work_dir(spark, "test_bad_index")
    good = spark.createDataFrame([(1, "red dress"), (2, "blue shirt")], "product_id long, combined_column string")
    text_index.build(good, root)
    bad = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "product_id long, combined_column string")
    with pytest.raises(ValueError):
        text_index.build(bad, root)
    current = VersionedTable(spark, root).read()
    assert sorted(r.product_id for r in current.collect()) == [1, 2]


def test_stored_index_is_reused_for_the_same_catalog_files(spark, small_dir):
    first = jobs.current_text_index(spark, small_dir).inputFiles()
    again = jobs.current_text_index(spark, small_dir).inputFiles()
    assert first == again


def _length_model():
    """A made-up model for the test: a text's length and word count."""
    def embed(texts):
        return [[float(len(t)), float(len(t.split())), 0.0] for t in texts]
    return embed


def test_user_model_embedder(spark):
    from vitrine.functions.embedding import BatchEmbedder, embed_column

    df = spark.createDataFrame([(1, "ab cd"), (2, None), (3, "")], "id int, t string")
    out = {r.id: r.embeddings for r in embed_column(df, "t", BatchEmbedder("length", 3, _length_model)).collect()}
    assert out == {1: [5.0, 2.0, 0.0], 2: None, 3: [0.0, 0.0, 0.0]}


def test_search_plans_have_no_cross_join(spark, small_dir):
    from vitrine.sources.tables import read_table
    from vitrine.operators import text_search

    index = jobs.current_text_index(spark, small_dir)
    requests = read_table(spark, small_dir, "search_requests")
    for df in (text_search.search_batch(index, requests), text_search.result_images(index, requests)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_batch_rows_equal_single_searches(spark, small_dir):
    from vitrine.operators import text_search

    index = jobs.current_text_index(spark, small_dir)
    # Made-up requests for the test: two spellings of one question and one other.
    texts = ["Red  Kurta?", "red kurta", "blue denim jacket"]
    requests = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id long, question string")
    batch = {}
    for r in text_search.search_batch(index, requests).collect():
        batch.setdefault(r.request_id, []).append((r.rank, r.product_id, r.score))
    single = {}
    for r in text_search.search_texts(spark, index, texts).collect():
        single.setdefault(r.text, []).append((r.rank, r.product_id, r.score))
    for i, t in enumerate(texts):
        assert sorted(batch[i]) == sorted(single[t])
    assert sorted(batch[0]) == sorted(batch[1])


def test_first_image_url_edge_cases(spark):
    from vitrine.functions.text import first_image_url

    cases = [
        ('["https://x/1.jpg", "https://x/2.jpg"]', "https://x/1.jpg"),
        ('  [ "u" ]', "u"),
        ("[]", None),
        ('[""]', None),
        ("[1, \"u\"]", None),
        ('{"a": "u"}', None),
        ('["cut', None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, images string")
    got = {r.i: r.u for r in df.select("i", first_image_url(F.col("images")).alias("u")).collect()}
    assert [got[i] for i in range(len(cases))] == [w for _, w in cases]


def test_normalize_question_edge_cases(spark):
    from vitrine.functions.text import normalize_question

    cases = [
        ("  Black  Jacket? ", "black jacket?"),
        ("\tRED\n\nkurta", "red kurta"),
        ("Zoë  ÉTÉ", "zoë été"),
        ("   ", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, q string")
    got = {r.i: r.n for r in df.select("i", normalize_question(F.col("q")).alias("n")).collect()}
    assert [got[i] for i in range(len(cases))] == [w for _, w in cases]


def test_a_replaced_catalog_file_is_indexed_anew(spark, small_dir, tmp_path):
    import pyarrow.parquet as pq

    from vitrine.plans.search import current_text_index

    table = pq.read_table(f"{small_dir}/catalog_raw.parquet")
    pq.write_table(table.slice(0, 40), tmp_path / "catalog_raw.parquet")
    few = current_text_index(spark, str(tmp_path)).count()
    pq.write_table(table, tmp_path / "catalog_raw.parquet")
    assert current_text_index(spark, str(tmp_path)).count() > few


def test_whole_numbers_beyond_single_precision_keep_exact_scores(spark):
    """The products differ by one in 2**26, which single precision can't tell."""
    items = spark.createDataFrame([(1, [8192.0, 0.0]), (2, [8192.0, 1.0])], "product_id long, embeddings array<float>")
    queries = spark.createDataFrame([("q", [8192.0, 1.0])], "question string, embeddings array<float>")
    rows = nearest(queries, items, 2).orderBy("rank").collect()
    assert [r.product_id for r in rows] == [2, 1]
    assert rows[0].score == 1.0 and abs(rows[1].score - 8192 / (8192**2 + 1) ** 0.5) < 1e-15


def test_short_queries_get_the_hits_of_the_full_product(spark):
    rng = np.random.default_rng(3)
    items = np.zeros((1000, 64), np.float32)
    for row in items:
        np.add.at(row, rng.integers(0, 64, 12), rng.choice([-1, 1], 12))
    items[500:520] = items[0]  # ties
    asked = np.zeros((30, 64), np.float32)
    asked[np.arange(30), np.arange(30)] = 1
    asked[29] = -asked[0]
    i = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(items)], "product_id long, embeddings array<float>")
    q = spark.createDataFrame([(str(n), v.tolist()) for n, v in enumerate(asked)], "question string, embeddings array<float>")
    lengths = np.sqrt((items.astype(float) ** 2).sum(axis=1))
    want = {}
    for n, v in enumerate(asked):
        scores = (items @ v) / np.where(lengths > 0, lengths, np.inf)
        order = np.lexsort((np.arange(1000), -scores))
        want[str(n)] = [p for p in order.tolist() if lengths[p] > 0][:5]
    for block in (16384, 300):
        got = {}
        for r in nearest(q, i, 5, item_block_rows=block).orderBy("question", "rank").collect():
            got.setdefault(r.question, []).append(r.product_id)
        assert got == want


def test_copies_of_text_vectors_hold_only_their_values(spark):
    from vitrine.operators.search import short_form

    rows = [(1, [0.0, 2.0, 0.0, 0.0, 0.0]), (2, [1.0, 2.0, 0.0, 4.0, 5.0]), (3, [0.0] * 5)]
    df = spark.createDataFrame(rows, "id int, v array<float>").coalesce(1)
    got = {r.id: (r.s.width, r.s.places, r.s.kept) for r in df.select("id", short_form(F.col("v"), df.schema["v"].dataType).alias("s")).collect()}
    assert got == {1: (5, [1], [2.0]), 2: (5, [], [1.0, 2.0, 0.0, 4.0, 5.0]), 3: (5, [], [])}


def test_long_questions_leave_short_ones_their_own_way(monkeypatch):
    """Two short questions and long ones, which are most of all values."""
    rng, by_few = np.random.default_rng(4), []
    items = rng.integers(-2, 3, (300, 64)).astype(np.float32)
    queries = rng.integers(1, 4, (6, 64)).astype(np.float32)
    queries[[1, 4], 2:] = 0
    plain = search._best_by_few_values
    monkeypatch.setattr(search, "_best_by_few_values", lambda asked, *rest: plain([by_few.append(q) or q for q in asked], *rest))
    tables = [pa.table({key: range(len(rows)), value: list(rows)}) for key, value, rows in (("qk", "qv", queries), ("ik", "iv", items))]
    found = search._cell_scorer(5, False, None, pa.int64())(*tables).to_pylist()
    cosine = (queries.astype(float) @ items.T) / np.sqrt((queries.astype(float) ** 2).sum(1)[:, None] * (items.astype(float) ** 2).sum(1))
    for row, scores in enumerate(cosine):
        got = sorted((-r["score"], r["ik"]) for r in found if r["qk"] == row)
        assert [i for _, i in got] == np.argsort(-scores, kind="stable")[:5].tolist()
    assert len(by_few) == 2
