import numpy as np
from pyspark.sql import functions as F

from vitrine.operators import cells as cell_index
from vitrine.operators import search
from vitrine.plans import cells as jobs
from vitrine.plans import vectors as vector_jobs


def test_cells_are_a_spherical_kmeans_fixed_point(spark, mid_dir):
    index = {r.product_id: np.array(r.embeddings, dtype=np.float64) for r in vector_jobs.build_vector_index(spark, mid_dir).collect()}
    cells = {r.product_id: r.cell for r in jobs.cluster_product_vectors(spark, mid_dir).collect()}
    assert set(cells) == set(index)
    assert all(0 <= c < 64 for c in cells.values())
    units = {p: v / np.linalg.norm(v) for p, v in index.items()}
    cent = {}
    for c in set(cells.values()):
        s = sum(units[p] for p in cells if cells[p] == c)
        cent[c] = s / np.linalg.norm(s)
    for p, c in cells.items():
        best = max(float(units[p] @ v) for v in cent.values())
        assert float(units[p] @ cent[c]) >= best - 1e-6 * max(1.0, abs(best))
    if len(index) >= 64:
        assert len(set(cells.values())) == 64


def test_approximate_search_meets_recall(spark, mid_dir):
    approx = jobs.search_approximate(spark, mid_dir)
    n_questions = vector_jobs.normalized_question_vectors(spark, mid_dir).count()
    per_q = approx.groupBy("question").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("product_id").alias("d"))
    assert per_q.count() == n_questions
    assert per_q.where("n <> 5 OR d <> 5").count() == 0
    index = {r.product_id: np.array(r.embeddings, dtype=np.float64) for r in vector_jobs.build_vector_index(spark, mid_dir).collect()}
    qv = {r.question: np.array(r.embeddings, dtype=np.float64) for r in vector_jobs.normalized_question_vectors(spark, mid_dir).collect()}
    keys = sorted(index)
    mat = np.array([index[k] for k in keys])
    norms = (mat * mat).sum(1)
    rows = approx.collect()
    hits, by_q = 0, {}
    for r in rows:
        by_q.setdefault(r.question, []).append(r)
    for q, rs in by_q.items():
        v = qv[q]
        scores = (mat @ v) / np.sqrt(norms * (v @ v))
        kth = np.sort(scores)[-5]
        exact = dict(zip(keys, scores))
        for r in rs:
            assert abs(r.score - exact[r.product_id]) <= 1e-6 * max(1.0, abs(exact[r.product_id]))
            hits += exact[r.product_id] >= kth - 1e-12
    assert hits / (5 * len(by_q)) >= 0.9


def test_approximate_similar_products(spark, mid_dir):
    found = {}
    for r in jobs.similar_products_approximate(spark, mid_dir).collect():
        found.setdefault(r.product_id, {})[r.similar_id] = r.score
    index = {r.product_id: np.array(r.embeddings, dtype=np.float64) for r in vector_jobs.build_vector_index(spark, mid_dir).collect()}
    assert set(found) == set(index)
    keys = sorted(index)
    units = np.array([index[k] / np.linalg.norm(index[k]) for k in keys])
    hits = 0
    for row, key in enumerate(keys):
        exact = dict(zip(keys, units @ units[row]))
        del exact[key]
        fifth = sorted(exact.values())[-5]
        assert len(found[key]) == 5
        for other, score in found[key].items():
            assert abs(score - exact[other]) <= 1e-6
            hits += exact[other] >= fifth - 1e-12
    assert hits / (5 * len(keys)) >= 0.9


def test_searches_reuse_the_cells_and_score_part_of_the_index(spark, mid_dir, monkeypatch):
    recall = {r.searched_by: r.recall_at_5 for r in jobs.approximate_search_recall(spark, mid_dir).collect()}
    assert set(recall) == {"question", "product"} and min(recall.values()) >= 0.9

    def rebuilt(*args, **kwargs):
        raise AssertionError("the stored cells were not used")

    monkeypatch.setattr(jobs.cells, "spherical_kmeans", rebuilt)
    monkeypatch.setattr(jobs, "nearest", rebuilt)
    members, centroids, _ = jobs.current_cells(spark, mid_dir)
    sizes = members.groupBy("cell").agg(F.count("*").alias("size"))
    questions = vector_jobs.normalized_question_vectors(spark, mid_dir)
    probed = jobs.cells.probe_cells(questions, centroids, sizes, jobs.N_CELLS, jobs.PROBES, 50)
    scored = probed.join(sizes, "cell").agg(F.sum("size")).first()[0]
    assert scored < 0.7 * questions.count() * members.count()
    assert jobs.search_approximate(spark, mid_dir).count() == 5 * questions.count()


def test_recall_is_measured_on_all_queries(spark, monkeypatch):
    asked, exact = [], jobs.nearest

    def counted(queries, *args, **kwargs):
        asked.append(queries.count())
        return exact(queries, *args, **kwargs)

    monkeypatch.setattr(jobs, "nearest", counted)
    queries = spark.range(501).selectExpr("cast(id as string) question", "array(1D, cast(id as double)) embeddings")
    members = spark.range(10).selectExpr("cast(id as string) product_id", "array(cast(id as double), 1D) embeddings", "0 cell")
    centroids = spark.createDataFrame([(0, [0.6, 0.8])], "cell int, embeddings array<double>")
    assert jobs._measured_recall(queries, members, centroids, "question") == 1.0
    assert asked == [501]


def test_a_search_never_compares_with_all_products(spark, small_dir, monkeypatch):
    def exact(*args, **options):
        raise AssertionError("exact search")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "nearest", exact)
        assert jobs.search_approximate(spark, small_dir).count() > 0
        assert jobs.similar_products_approximate(spark, small_dir).count() > 0
    assert jobs.approximate_search_recall(spark, small_dir).count() == 2


def test_steps_of_kmeans_shuffle_no_vectors(spark):
    """Two far directions, with as many cells; sums come from where the vectors are."""
    rows = spark.range(0, 400, 1, 7).selectExpr("id as product_id", "array(if(id % 2 = 0, 1D, 0D), if(id % 2 = 0, 0D, 1D), id / 4000) embeddings")
    units = cell_index.unit_vectors(rows)
    ends = np.array([[1.0, 0, 0], [0, 1.0, 0]])
    found = {r.cell: (r.moved, r.total.toArray()) for r in cell_index._cell_sums(units, ends, ends[::-1], "embeddings")}
    vectors = {r.product_id: np.array(r.embeddings) for r in units.collect()}
    for cell in (0, 1):
        moved, total = found[cell]
        assert moved == 200 and np.allclose(total, sum(v for i, v in vectors.items() if i % 2 == cell))
    cells = {r.product_id: r.cell for r in cell_index.spherical_kmeans(rows, 2).assignments.collect()}
    assert len(cells) == 400 and len({(i % 2, c) for i, c in cells.items()}) == 2


def test_items_are_copied_for_queries_of_their_own_group_only(spark):
    """One group is asked by many, the others by few."""
    items = spark.range(60).selectExpr("id as product_id", "array(1D, cast(id as double)) embeddings", "cast(id % 3 as int) cell")
    queries = spark.range(500).selectExpr("id as query_id", "array(1D, id / 10) embeddings", "if(id < 480, 0, cast(id % 3 as int)) cell")
    found = search.nearest_in_groups(queries, items, 2, query_key="query_id", query_block_rows=50, item_block_rows=7)
    got = {(r.query_id, r.rank): r.product_id for r in found.collect()}
    for query in (3, 111, 479, 481, 482, 499):
        group = 0 if query < 480 else query % 3
        cosine = {i: (1 + i * query / 10) / np.hypot(1, i) for i in range(60) if i % 3 == group}
        assert [got[query, 1], got[query, 2]] == sorted(cosine, key=cosine.get, reverse=True)[:2]
    assert len(got) == 1000


def test_queries_are_not_shuffled_to_find_their_cells(spark):
    """The first cell is too small for the items wanted, so the next one is probed too."""
    centroids = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.8, 0.6]), (2, [0.0, 1.0])], "cell int, embeddings array<double>")
    sizes = spark.createDataFrame([(0, 3), (1, 9), (2, 9)], "cell int, size long")
    queries = spark.createDataFrame([("a", [2.0, 0.1]), ("b", [0.1, 2.0]), ("c", None)], "question string, embeddings array<float>")
    probed = cell_index.probe_cells(queries, centroids, sizes, 3, 1, 5)
    assert sorted((r.question, r.cell) for r in probed.collect()) == [("a", 0), ("a", 1), ("b", 2)]
    assert "Exchange" not in probed._jdf.queryExecution().executedPlan().toString()
