from tests.conftest import assert_same_rows, duck_for
from vitrine.plans import reports


def test_seller_coverage_matches_sql(spark, mid_dir, odd_dir):
    for tables in (mid_dir, odd_dir):
        assert_same_rows(reports.seller_index_coverage(spark, tables), duck_for(tables), reports.SELLER_INDEX_COVERAGE_SQL)


def test_price_history_matches_sql(spark, mid_dir, odd_dir):
    for tables in (mid_dir, odd_dir):
        assert_same_rows(reports.price_history(spark, tables), duck_for(tables), reports.PRICE_HISTORY_SQL)


def test_parse_price(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(" Rs. 1,299\t",), ("799",), ("n/a",), (None,)], "p string")
    got = [r[0] for r in df.select(reports.parse_price(F.col("p"))).collect()]
    assert [None if g is None else float(g) for g in got] == [1299.0, 799.0, None, None]


def test_previous_in_order_with_one_hot_key(spark):
    from pyspark.sql import functions as F

    # One key holds most rows; every row's previous value must be the value
    # of the row just before it within the key, whatever the partitioning.
    rows = [(1, t, float(t)) for t in range(500)] + [(k, 0, float(k)) for k in range(2, 40)] + [(0, t, -float(t)) for t in range(3)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    out = reports.previous_in_order(df, "k", "t", "v", 8).collect()
    got = {(r.k, r.t): r.previous_v for r in out}
    assert len(got) == len(rows)
    for k, t, _ in rows:
        earlier = [v for kk, tt, v in rows if kk == k and tt < t]
        want = None
        if earlier:
            want = [v for kk, tt, v in rows if kk == k and tt == max(tt2 for kk2, tt2, _ in rows if kk2 == k and tt2 < t)][0]
        assert got[(k, t)] == want, (k, t)
