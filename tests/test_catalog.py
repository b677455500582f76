from pyspark.sql import Row

from tests.conftest import assert_same_rows, duck_for
from vitrine.operators import catalog as cat
from vitrine.plans import catalog as jobs
from vitrine.sources.tables import CATALOG_SCHEMA


def test_search_text_edge_rows(spark):
    rows = [
        Row(title="A", product_description=None, product_details='{"k":"v","n":1}', sizes="[S,M]"),
        Row(title=None, product_description=None, product_details=None, sizes=None),
        Row(title="A", product_description="", product_details="B", sizes="1,299"),
        Row(title="Zoë\t", product_description=" ｆｕｌｌ", product_details="{}", sizes="[S, M]"),
    ]
    df = spark.createDataFrame(rows, "title string, product_description string, product_details string, sizes string")
    got = [r.combined_column for r in cat.with_search_text(df).collect()]
    assert got == ['A "k":"v""n":1 SM', "", "A  B 1299", "Zoë\t  ｆｕｌｌ  S M"]


def test_drop_incomplete_keeps_empty_and_null_text(spark):
    base = {c.name: None for c in CATALOG_SCHEMA.fields}
    filled = {**base, "product_id": 1, "title": "t", "product_description": "d", "rating": 1.0,
              "ratings_count": 1, "final_price": "1", "currency": "INR", "images": "[]",
              "product_details": "{}", "product_specifications": "[]", "amount_of_stars": "{}",
              "what_customers_said": "x", "seller_name": "s", "sizes": "[S]"}
    rows = [
        {**filled, "product_id": 1, "rating": float("nan")},
        {**filled, "product_id": 2, "sizes": None},
        {**filled, "product_id": 3, "title": ""},
        {**filled, "product_id": 4, "title": "null"},
    ]
    df = spark.createDataFrame([Row(**r) for r in rows], CATALOG_SCHEMA)
    assert sorted(r.product_id for r in cat.prepare_catalog(df).collect()) == [3, 4]
    missing = {r.product_id: r.missing_columns for r in cat.incomplete_rows(df).collect()}
    assert missing == {1: ["rating"], 2: ["sizes"]}


def test_catalog_jobs_match_sql(spark, mid_dir):
    con = duck_for(mid_dir)
    assert_same_rows(jobs.prepare_catalog(spark, mid_dir), con, jobs.COMPLETE_CATALOG_ROWS_SQL)
    assert_same_rows(jobs.catalog_search_text(spark, mid_dir), con, jobs.CATALOG_SEARCH_TEXT_SQL)
    assert_same_rows(jobs.latest_catalog(spark, mid_dir), con, jobs.LATEST_CATALOG_SQL)
    assert_same_rows(jobs.incomplete_products(spark, mid_dir), con, jobs.INCOMPLETE_PRODUCT_ROWS_SQL)


def test_catalog_jobs_on_odd_rows(spark, odd_dir):
    con = duck_for(odd_dir)
    assert_same_rows(jobs.prepare_catalog(spark, odd_dir), con, jobs.COMPLETE_CATALOG_ROWS_SQL)
    assert_same_rows(jobs.latest_catalog(spark, odd_dir), con, jobs.LATEST_CATALOG_SQL)
    raw = jobs.raw_catalog(spark, odd_dir)
    dropped = con.execute("SELECT count(*) FROM catalog_raw WHERE NOT (" + jobs.COMPLETE_PREDICATE_SQL + ") OR "
                          + " OR ".join(f"{c} IS NULL" for c in ["title", "rating"]) + "").fetchall()[0][0]
    assert jobs.prepare_catalog(spark, odd_dir).count() == raw.count() - dropped
