"""Versions that store only what changed."""

import pytest

from vitrine.operators import text_index
from vitrine.session import work_dir
from vitrine.sources import versioned
from vitrine.sources.versioned import VersionedTable


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def written(spark, version):
    """The rows in the version's own folder."""
    return spark.read.parquet(f"{version.changes[-1]}/rows").count()


def test_later_rows_hide_earlier_ones(spark, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGES", 3)
    table, want = VersionedTable(spark, work_dir(spark, "test_layers")), {i: "a" for i in range(20)}
    table.commit(spark.createDataFrame(list(want.items()), "id long, v string"), {"key": "id"})
    first = table.current()
    folders = set()
    for step in range(6):
        new = {step: f"b{step}", 19 - step: f"c{step}", 100: f"d{step}"}
        gone = [10 + step, 200]
        want = {i: v for i, v in (want | new).items() if i not in gone or i in new}
        changed = spark.createDataFrame(list(new.items()), "id long, v string")
        keys = spark.createDataFrame([(i,) for i in [*new, *gone]], "id long")
        version = table.commit_changes(changed, keys, {"key": "id", "step": step})
        folders.add(version.data_path)
        assert rows(table.read()) == sorted(want.items()) and table.current().meta["step"] == step
    assert len(folders) == 2, "the changes were put together once"
    assert table.read(first).where("v != 'a'").isEmpty(), "earlier versions stay as they were"


def test_a_version_without_changes_adds_no_folder(spark):
    table = VersionedTable(spark, work_dir(spark, "test_layers"))
    data = spark.createDataFrame([(1, "a")], "id long, v string")
    table.commit(data, {"key": "id"})
    version = table.commit_changes(data.limit(0), data.limit(0), {"key": "id"})
    assert version.version == 1 and not version.changes and rows(table.read()) == [(1, "a")]


def test_a_text_index_sync_writes_changed_rows_only(spark):
    schema = "product_id long, price string, combined_column string"
    root = work_dir(spark, "test_text_sync")
    old = [(i, "10", f"dress number {i}") for i in range(50)]
    text_index.build(spark.createDataFrame(old, schema), root)
    new = spark.createDataFrame([(0, "12", "dress number 0"), (1, "10", "another dress"), (99, "10", "new coat"), *old[3:]], schema)
    result = text_index.sync(new, root)
    assert written(spark, result.version) == 3  # a price, a text and a new product; product 2 left
    rebuilt = text_index.build(new, work_dir(spark, "test_text_rebuild"))
    assert rows(result.rows.select(*rebuilt.rows.columns)) == rows(rebuilt.rows)
    again = text_index.sync(new, root)
    assert again.version.changes == result.version.changes


def test_a_vector_sync_writes_one_new_vector(spark):
    import datetime as dt

    from vitrine.operators import vectors
    from vitrine.sources.tables import PRODUCT_VECTORS_SCHEMA

    def row(product, day, value):
        return (product, "fashion-embed-v2", dt.datetime(2024, 7, day), [value] * 1024)

    root = work_dir(spark, "test_vector_sync")
    old = [row(i, 1, 0.5) for i in range(30)]
    vectors.build(spark.createDataFrame(old, PRODUCT_VECTORS_SCHEMA), root)
    every = spark.createDataFrame([*old, row(7, 2, 0.25), (8, "fashion-embed-v2", dt.datetime(2024, 7, 3), None)], PRODUCT_VECTORS_SCHEMA)
    version, _ = vectors.sync(every, root)
    assert written(spark, version) == 1
    assert rows(VersionedTable(spark, root).read(version)) == rows(vectors.latest_valid(every))


def test_repeated_keys_are_refused(spark):
    root = work_dir(spark, "test_text_sync")
    schema = "product_id long, combined_column string"
    text_index.build(spark.createDataFrame([(1, "a")], schema), root)
    with pytest.raises(ValueError):
        text_index.sync(spark.createDataFrame([(1, "b"), (1, "c")], schema), root)
    assert VersionedTable(spark, root).current().version == 0
