import pytest

from vitrine.session import work_dir
from vitrine.sources.sinks import CHANGE_TRACKING, create_table, write_table


def test_schema_modes(spark):
    path = work_dir(spark, "test_sink")
    first = spark.createDataFrame([(1, "a")], "id long, t string")
    write_table(first, path, name="sink_probe", properties=CHANGE_TRACKING)
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES sink_probe").collect()}
    assert props.get("vitrine.change_tracking") == "true"

    wider = spark.createDataFrame([(2, "b", 1.5)], "id long, t string, x double")
    with pytest.raises(ValueError):
        write_table(wider, path, mode="overwrite")
    narrower_new = spark.createDataFrame([(3, 7)], "id long, y int")
    merged = write_table(narrower_new, path, mode="merge_schema")
    assert merged.columns == ["id", "t", "y"]
    assert [tuple(r) for r in merged.collect()] == [(3, None, 7)]
    conflict = spark.createDataFrame([("x",)], "id string")
    with pytest.raises(ValueError):
        write_table(conflict, path, mode="merge_schema")
    replaced = write_table(conflict, path, mode="replace_schema")
    assert replaced.columns == ["id"]


def test_create_table_keeps_same_schema(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType())])
    path = work_dir(spark, "test_create")
    assert create_table(spark, "create_probe", schema, path, CHANGE_TRACKING) is True
    assert create_table(spark, "create_probe", schema, path, CHANGE_TRACKING) is False
    other = T.StructType([T.StructField("id", T.StringType())])
    assert create_table(spark, "create_probe", other, work_dir(spark, "test_create2")) is True
