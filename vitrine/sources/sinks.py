"""Table sinks with the three schema modes, plus table declarations.

Parquet has no transaction log, so schema handling is explicit here:

- ``overwrite``       replace rows; reject new columns and type conflicts
- ``replace_schema``  replace rows and schema
- ``merge_schema``    replace rows; keep old columns (as NULL) and append new
                      ones; reject type conflicts

Tables live at paths; a name, when given, registers the path in the session
catalog together with table properties such as change tracking.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE_TRACKING = {"vitrine.change_tracking": "true"}


def read_if_stored(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | str | None = None) -> DataFrame | None:
    """The rows stored at ``path``, or None when the path does not exist. Any
    other failure to read them is raised."""
    reader = spark.read.format(fmt)
    try:
        return (reader.schema(schema) if schema else reader).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def existing_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """Schema of the table stored at ``path``, or None when there is none."""
    stored = read_if_stored(spark, path, fmt)
    return None if stored is None else stored.schema


def _check_types(old: T.StructType, new: T.StructType) -> None:
    old_types = {f.name: f.dataType for f in old.fields}
    for f in new.fields:
        if f.name in old_types and old_types[f.name] != f.dataType:
            raise ValueError(f"column {f.name}: type {f.dataType.simpleString()} conflicts with {old_types[f.name].simpleString()}")


def with_earlier_columns(df: DataFrame, old: T.StructType) -> DataFrame:
    """``df`` under the merged schema: the columns of ``old`` first, NULL where
    ``df`` lacks them, then new ones. Type conflicts are rejected."""
    _check_types(old, df.schema)
    kept = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in old.fields]
    return df.select(*kept, *[c for c in df.columns if c not in old.fieldNames()])


def _register(spark: SparkSession, name: str | None, path: str, fmt: str, properties: dict | None) -> None:
    if not name:
        return
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'{props}")


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    name: str | None = None,
    fmt: str = "parquet",
    properties: dict | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` under one of the schema modes and return the
    stored table read back (which also cuts the lineage)."""
    spark = df.sparkSession
    old = existing_schema(spark, path, fmt)
    out = df
    if old is not None and mode != "replace_schema":
        _check_types(old, df.schema)
        new_cols = [c for c in df.columns if c not in old.fieldNames()]
        if mode == "overwrite" and new_cols:
            raise ValueError(f"new columns {new_cols} need replace_schema or merge_schema")
        if mode == "merge_schema":
            out = with_earlier_columns(df, old)
    elif mode not in ("overwrite", "replace_schema", "merge_schema"):
        raise ValueError(f"unknown mode {mode}")
    out.write.format(fmt).mode("overwrite").save(path)
    _register(spark, name, path, fmt, properties)
    return spark.read.format(fmt).load(path)


def write_path(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a folder path, with no catalog entry."""
    df.write.format(fmt).mode("overwrite").save(path)


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    path: str,
    properties: dict | None = None,
    fmt: str = "parquet",
) -> bool:
    """Declare a typed table. An existing table with the same schema is kept;
    one with another schema is dropped and declared again. Returns True when
    the table was (re)created."""
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == schema:
            return False
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.createDataFrame([], schema).write.format(fmt).mode("overwrite").save(path)
    _register(spark, name, path, fmt, properties)
    return True


def create_table_as(df: DataFrame, name: str, path: str, properties: dict | None = None, fmt: str = "parquet") -> DataFrame:
    """Store a query result as a table, replacing any earlier one."""
    return write_table(df, path, mode="replace_schema", name=name, fmt=fmt, properties=properties)
