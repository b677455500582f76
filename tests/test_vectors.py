import numpy as np

from tests.conftest import assert_same_rows, duck_for
from vitrine.plans import vectors as jobs


def brute_force(queries: dict, items: dict, k: int, exclude_self: bool = False) -> dict:
    """Exact top k by cosine with ties to the smaller key, in plain NumPy."""
    keys = sorted(items)
    mat = np.array([items[i] for i in keys], dtype=np.float64)
    norms = (mat * mat).sum(1)
    out = {}
    for q, v in queries.items():
        v = np.asarray(v, dtype=np.float64)
        scores = (mat @ v) / np.sqrt(norms * (v @ v))
        order = sorted(range(len(keys)), key=lambda j: (-round(scores[j], 12), keys[j]))
        order = [j for j in order if not (exclude_self and keys[j] == q)][:k]
        out[q] = [(keys[j], scores[j]) for j in order]
    return out


def test_vector_index_and_reports_match_sql(spark, mid_dir):
    con = duck_for(mid_dir)
    assert_same_rows(jobs.build_vector_index(spark, mid_dir), con, jobs.VECTOR_INDEX_SQL, digits=6)
    assert_same_rows(jobs.invalid_product_vectors(spark, mid_dir), con, jobs.INVALID_PRODUCT_VECTORS_SQL)
    assert_same_rows(jobs.vectors_to_refresh(spark, mid_dir), con, jobs.VECTORS_TO_REFRESH_SQL)
    assert_same_rows(jobs.index_status(spark, mid_dir), con, jobs.INDEX_STATUS_SQL)
    assert_same_rows(jobs.missing_question_vectors(spark, mid_dir), con, jobs.MISSING_QUESTION_VECTORS_SQL)


def test_sync_equals_rebuild(spark, odd_dir):
    con = duck_for(odd_dir)
    assert_same_rows(jobs.sync_vector_index(spark, odd_dir), con, jobs.VECTOR_INDEX_SQL, digits=6)


def test_vector_searches_match_brute_force(spark, mid_dir):
    index = {r.product_id: r.embeddings for r in jobs.build_vector_index(spark, mid_dir).collect()}
    qv = {r.question: r.embeddings for r in jobs.normalized_question_vectors(spark, mid_dir).collect()}
    first = min(qv, key=lambda s: s.encode("utf-8"))
    want = brute_force({first: qv[first]}, index, 5)[first]
    got = [(r.product_id, r.score) for r in jobs.search_by_vector(spark, mid_dir).orderBy("rank").collect()]
    assert [g[0] for g in got] == [w[0] for w in want]
    assert np.allclose([g[1] for g in got], [w[1] for w in want], rtol=1e-9)

    sim = jobs.similar_products(spark, mid_dir).collect()
    want = brute_force(index, index, 5, exclude_self=True)
    got = {}
    for r in sorted(sim, key=lambda r: (r.product_id, r.rank)):
        got.setdefault(r.product_id, []).append(r.similar_id)
    assert got == {p: [w[0] for w in ws] for p, ws in want.items()}


def test_batch_vector_search_matches_brute_force(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        index = {r.product_id: r.embeddings for r in jobs.build_vector_index(spark, tables).collect()}
        vectors = {r.question: r.embeddings for r in jobs.normalized_question_vectors(spark, tables).collect()}
        con = duck_for(tables)
        asked = dict(con.execute(f"SELECT DISTINCT request_id, {jobs._NORMALIZED_QUESTION_SQL} FROM search_requests").fetchall())
        best = brute_force({q: v for q, v in vectors.items() if q in set(asked.values())}, index, 5)
        want = sorted((i, rank, p) for i, q in asked.items() if q in best for rank, (p, _) in enumerate(best[q], 1))
        assert want and sorted((r.request_id, r.rank, r.product_id) for r in jobs.search_batch_vectors(spark, tables).collect()) == want


def test_invalid_reasons_follow_their_order(spark):
    import datetime as dt

    from vitrine.operators import vectors as vec
    from vitrine.sources.tables import PRODUCT_VECTORS_SCHEMA

    t = dt.datetime(2024, 7, 1)
    good = [0.1] * 1024
    rows = [
        (1, "fashion-embed-v1", t, None),           # wrong model wins over NULL
        (2, "fashion-embed-v2", t, None),
        (3, "fashion-embed-v2", t, [0.1] * 768),
        (4, "fashion-embed-v2", t, [float("nan")] + [0.1] * 1023),
        (5, "fashion-embed-v2", t, [0.0] * 1024),
        (6, "fashion-embed-v2", t, good),
        (6, "fashion-embed-v2", t, good),           # exact copy
    ]
    df = spark.createDataFrame(rows, PRODUCT_VECTORS_SCHEMA)
    got = {r.product_id: r.reason for r in vec.quarantine(df).collect()}
    assert got == {1: "wrong model", 2: "null vector", 3: "wrong length", 4: "non-finite", 5: "zero vector"}
    assert [r.product_id for r in vec.latest_valid(df).collect()] == [6]


def test_syncing_the_vector_index_twice_changes_nothing(spark, mid_dir):
    from vitrine.operators import vectors as vec
    from vitrine.session import work_dir
    from vitrine.sources.versioned import VersionedTable

    rows = jobs.vector_rows(spark, mid_dir)
    root = work_dir(spark, "test_vector_sync")
    vec.build(rows.where(rows.embedded_at < jobs.SYNC_CUTOFF), root)
    first, changed = vec.sync(rows, root)
    assert changed.count() > 0
    second, changed_again = vec.sync(rows, root)
    assert changed_again.count() == 0
    table = VersionedTable(spark, root)
    as_rows = lambda v: sorted((r.product_id, r.embedded_at) for r in table.read(v).collect())
    assert as_rows(first) == as_rows(second)


def test_question_backlog_matches_sql(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        assert_same_rows(jobs.question_vector_backlog(spark, tables), duck_for(tables), jobs.QUESTION_VECTOR_BACKLOG_SQL)
