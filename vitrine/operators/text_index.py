"""The product text index: build, sync and refresh a versioned index of
``key, payload..., search text, embeddings``.

The manifest of every version records the key, the source schema, the
embedder and its dimension, so a refresh can tell a plain sync from a change
that needs a rebuild. A sync writes only the rows that differ from the stored
ones, and embeds only those whose search text is new or changed. Each write is a
new version, switched to last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.embedding import HashingEmbedder
from vitrine.operators.catalog import SEARCH_TEXT_COLUMN
from vitrine.sources.versioned import Version, VersionedTable


@dataclass
class IndexResult:
    action: str  # "build", "rebuild", "sync" or "unchanged"
    version: Version
    rows: DataFrame


def check_keys(df: DataFrame, key: str) -> None:
    """Reject a source whose key is NULL or repeated. Run on stored rows, the
    check reads the key column only."""
    bad = df.select(key).groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).limit(1).collect()
    if bad:
        raise ValueError(f"index key {key!r} is NULL or repeated, e.g. {bad[0][key]!r}")


def _key_check(key: str):
    return lambda stored: check_keys(stored, key)


def _meta(source: DataFrame, key: str, text_col: str, embedder, action: str) -> dict:
    schema = source.drop("embeddings").schema.json()
    return {
        "key": key,
        "text_column": text_col,
        "source_schema": schema,
        "embedder": embedder.name,
        "dimension": embedder.dim,
        "action": action,
    }


def build(source: DataFrame, root: str, key: str = "product_id", text_col: str = SEARCH_TEXT_COLUMN,
          embedder=None, action: str = "build", extra_meta: dict | None = None, version: int | None = None) -> IndexResult:
    """Embed the text column of every source row and commit a new version."""
    embedder = embedder or HashingEmbedder()
    rows = source.withColumn("embeddings", embedder.embed(F.col(text_col)))
    table = VersionedTable(source.sparkSession, root)
    meta = {**_meta(source, key, text_col, embedder, action), **(extra_meta or {})}
    committed = table.commit(rows, meta, version=version, validate=_key_check(key))
    return IndexResult(action, committed, table.read(committed))


def sync(source: DataFrame, root: str, key: str = "product_id", text_col: str = SEARCH_TEXT_COLUMN,
         embedder=None, extra_meta: dict | None = None) -> IndexResult:
    """Bring the current index version in line with ``source``.

    Rows whose key and search text are already indexed keep their vector;
    new or changed text is embedded; keys gone from the source leave."""
    table = VersionedTable(source.sparkSession, root)
    return _write_changes(source, table.read(), table, key, text_col, embedder or HashingEmbedder(), extra_meta)


def _row_hash(columns: list[str]) -> Column:
    """Differs if any value does; the flags tell on which side a NULL is."""
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))


def _write_changes(source: DataFrame, stored: DataFrame, table: VersionedTable, key: str, text_col: str, embedder, extra_meta: dict | None) -> IndexResult:
    """Commit what turns the ``stored`` rows into those of ``source``.

    Rows are compared by hashes, so neither texts nor vectors are shuffled but
    those of rows that changed."""
    payload = [c for c in source.columns if c != "embeddings"]
    new = source.select(key, _row_hash(payload).alias("_row"), _row_hash([text_col]).alias("_text"))
    old = stored.select(key, _row_hash(payload).alias("_old_row"), _row_hash([text_col]).alias("_old_text"), F.col("embeddings").isNotNull().alias("_embedded"))
    differing = new.join(old, key, "full_outer").where(~F.col("_row").eqNullSafe(F.col("_old_row")) | ~F.coalesce("_embedded", F.lit(True)))
    same_text = (F.col("_text") == F.col("_old_text")) & F.col("_embedded")
    touched = differing.select(key, F.col("_row").isNotNull().alias("_stays"), F.coalesce(same_text, F.lit(False)).alias("_same_text")).checkpoint()
    vectors = stored.select(key, "embeddings").join(touched.where("_same_text").select(key), key, "left_semi")
    rows = source.join(touched.where("_stays and not _same_text").select(key), key, "left_semi").withColumn("embeddings", embedder.embed(F.col(text_col)))
    rows = rows.unionByName(source.drop("embeddings").join(vectors, key))
    meta = {**_meta(source, key, text_col, embedder, "sync"), **(extra_meta or {})}
    version = table.commit_changes(rows, touched, meta, validate=_key_check(key))
    return IndexResult("sync", version, table.read(version))


def refresh(source: DataFrame, root: str, key: str = "product_id", text_col: str = SEARCH_TEXT_COLUMN,
            embedder=None, extra_meta: dict | None = None) -> IndexResult:
    """Build when no index exists, rebuild when the source schema, key or
    embedder changed, otherwise sync."""
    embedder = embedder or HashingEmbedder()
    current = VersionedTable(source.sparkSession, root).current()
    if current is None:
        return build(source, root, key, text_col, embedder, action="build", extra_meta=extra_meta)
    wanted = _meta(source, key, text_col, embedder, "")
    same = all(current.meta.get(f) == wanted[f] for f in ("key", "text_column", "source_schema", "embedder", "dimension"))
    if not same:
        return build(source, root, key, text_col, embedder, action="rebuild", extra_meta=extra_meta)
    return sync(source, root, key, text_col, embedder, extra_meta)


def sync_keys(source: DataFrame, touched: DataFrame, root: str, key: str = "product_id",
              text_col: str = SEARCH_TEXT_COLUMN, embedder=None, extra_meta: dict | None = None) -> IndexResult:
    """Sync only the keys in ``touched``: ``source`` holds their current
    complete rows (keys absent from it leave the index)."""
    table = VersionedTable(source.sparkSession, root)
    keys = touched.select(key).distinct()
    source, stored = source.join(keys, key, "left_semi"), table.read().join(keys, key, "left_semi")
    return _write_changes(source, stored, table, key, text_col, embedder or HashingEmbedder(), extra_meta)
