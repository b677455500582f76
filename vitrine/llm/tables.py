"""Reading the text tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import ensure_checkpoint_dir, work_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder; the session is made ready to run this package."""
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back, so that
    it is computed once and lost executors cost no recomputation."""
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
