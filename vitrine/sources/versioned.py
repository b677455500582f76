"""A versioned table on plain files: data versions plus a manifest.

Each version is written to its own folder; only then is a one-row manifest
entry for it written. Readers take the highest committed manifest entry, so
a half-written version is never visible and switching is the last step.
Writing the same version again (a replayed batch) replaces it, which makes
streaming writes idempotent. The manifest entry carries free metadata such as
the key, the source schema, the embedder and its dimension.

A version can also hold only what changed since the one before it: the new rows
and the keys they concern. Its manifest entry then lists the folders that make
up the table, and on reading a row counts only if no later folder names its
key. Only keys are compared for that, so a small change costs little to write
and to read. After MAX_CHANGES such versions the next one is written whole.

Old versions stay on disk until a user removes them; this module never
deletes what it did not create in the same call.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.sinks import read_if_stored, with_earlier_columns

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), True),
        T.StructField("data_path", T.StringType(), True),
        T.StructField("meta", T.StringType(), True),
        T.StructField("changes", T.ArrayType(T.StringType()), True),
    ]
)
MAX_CHANGES = 12


def source_hash(table: DataFrame) -> str:
    """One number for the path, size and modification time of a table's files."""
    parts = [F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_size", "file_modification_time")]
    files = table.select(*parts).distinct()
    return str(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0])


def location_key(tables_dir: str) -> str:
    """A short name for a folder of tables, for what is kept about them."""
    location = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    return hashlib.sha1(location.encode("utf-8")).hexdigest()[:16]


@dataclass
class Version:
    version: int
    data_path: str
    meta: dict
    changes: list[str] = field(default_factory=list)  # folders of changes, oldest first


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def current(self) -> Version | None:
        """The highest committed version, or None when nothing is committed."""
        entries = read_if_stored(self.spark, self.manifest_path, "json", MANIFEST_SCHEMA)
        rows = [] if entries is None else entries.orderBy(F.desc("version")).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        return Version(int(r["version"]), r["data_path"], json.loads(r["meta"] or "{}"), list(r["changes"] or []))

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, version: Version | None = None) -> DataFrame:
        v = version or self.current()
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        rows = self.spark.read.format(self.fmt).load(v.data_path)
        if not v.changes:
            return rows
        key = v.meta["key"]
        parts = [rows, *(self.spark.read.format(self.fmt).schema(rows.schema).load(f"{path}/rows") for path in v.changes)]
        named = [self.spark.read.format(self.fmt).schema(rows.select(key).schema).load(f"{path}/keys") for path in v.changes]
        later = reduce(DataFrame.unionByName, (keys.withColumn("_last", F.lit(i)) for i, keys in enumerate(named, 1)))
        every = reduce(DataFrame.unionByName, (part.withColumn("_part", F.lit(i)) for i, part in enumerate(parts)))
        # A row of the last folder that names its key passes; so do keys that none names.
        hidden = later.groupBy(key).agg(F.max("_last").alias("_last")).withColumnRenamed(key, "_key")
        return every.join(hidden, (F.col(key) == F.col("_key")) & (F.col("_part") < F.col("_last")), "left_anti").drop("_part")

    def commit_changes(self, rows: DataFrame, keys: DataFrame, meta: dict, validate: Callable[[DataFrame], None] | None = None) -> Version:
        """Commit a version that differs from the current one in the given
        ``keys`` only: ``rows`` replace theirs, and keys without a row leave the
        table. ``meta["key"]`` names the key column, which must not be NULL."""
        current, key = self.current(), meta["key"]
        columns = self.spark.read.format(self.fmt).load(current.data_path).columns
        number = current.version + 1
        path = f"{self.root}/v={number:012d}"
        rows.select(*columns).write.format(self.fmt).mode("overwrite").save(f"{path}/rows")
        keys.select(key).distinct().write.format(self.fmt).mode("overwrite").save(f"{path}/keys")
        if validate is not None:
            validate(self.spark.read.format(self.fmt).load(f"{path}/rows"))
        unchanged = self.spark.read.format(self.fmt).load(f"{path}/keys").isEmpty()
        version = Version(number, current.data_path, {**meta}, current.changes + ([] if unchanged else [path]))
        if len(version.changes) > MAX_CHANGES:
            return self.commit(self.read(version), meta, version=number + 1)
        return self._switch(version)

    def _switch(self, version: Version) -> Version:
        entry = self.spark.createDataFrame(
            [(version.version, version.data_path, json.dumps(version.meta, sort_keys=True), version.changes)], MANIFEST_SCHEMA
        )
        entry.coalesce(1).write.mode("overwrite").json(f"{self.manifest_path}/v={version.version:012d}")
        return version

    def commit(
        self,
        df: DataFrame,
        meta: dict,
        version: int | None = None,
        validate: Callable[[DataFrame], None] | None = None,
        merge_schema: bool = False,
    ) -> Version:
        """Write ``df`` as a new version (or replace ``version``), then switch
        the manifest to it. ``validate`` runs on the written data before the
        switch; if it raises, the version stays invisible. ``merge_schema``
        keeps the columns of the current version."""
        if merge_schema and (earlier := self.current()) is not None:
            df = with_earlier_columns(df, self.read(earlier).schema)
        if version is None:
            cur = self.current()
            version = 0 if cur is None else cur.version + 1
        data_path = f"{self.root}/v={version:012d}"
        df.write.format(self.fmt).mode("overwrite").save(data_path)
        if validate is not None:
            validate(self.spark.read.format(self.fmt).load(data_path))
        return self._switch(Version(int(version), data_path, meta))
