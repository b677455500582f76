"""Reading single documents from token files."""

from vitrine.llm.byte_tokens import tokenizer_file
from vitrine.llm.token_files import read_documents, read_token_files, write_token_files


def test_bloom_filters_spare_reading_row_groups(spark, tmp_path):
    docs = spark.range(0, 60_000, 2).selectExpr("id AS doc_id", "concat('text ', id) AS text", "1 AS part")
    write_token_files(docs, str(tmp_path / "ids"), tokenizer_file())

    def found(doc_id):
        rows = read_documents(spark, str(tmp_path / "ids"), [doc_id])
        got = rows.collect()
        scan = rows._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        return len(got), scan.metrics().apply("numOutputRows").value()

    # Row groups hold 1,000 documents; odd ids lie within their ranges but in none.
    present, absent = [found(i) for i in range(20_000, 20_100, 10)], [found(i) for i in range(20_001, 20_101, 10)]
    assert all(n == 1 and read <= 2_000 for n, read in present)
    assert all(n == 0 for n, _ in absent) and sum(read == 0 for _, read in absent) >= 8


def test_reading_back_moves_no_ids_between_tasks(spark, tmp_path):
    write_token_files(spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string"), str(tmp_path / "ids"), tokenizer_file())
    rows = read_token_files(spark, str(tmp_path / "ids"))
    assert "BroadcastHashJoin" in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.doc_id, r.start, r.n_tokens) for r in rows.collect()) == [(1, 0, 2), (2, 2, 1)]
