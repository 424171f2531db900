"""Publishing derived tables as snapshots, and appending to stored tables.

A snapshot table is a folder of versions.  Each refresh writes a complete
new version folder; Spark's commit writes ``_SUCCESS`` only after every task
has committed.  Readers take the newest version that has ``_SUCCESS``, so
they see the previous snapshot until the new one is complete, and a failed
or stopped run leaves the previous one readable.  Rerunning simply writes a
new version.  Old versions are left in place.

A stored table is such a folder that only grows: each append writes the rows
whose key is not there yet as a further version, and readers take all complete
versions together (``read_stored``).  An append that was stopped is not seen;
running it again adds its rows once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.session import list_dir, path_exists

VERSION_PREFIX = "v="


def _version_name() -> str:
    return f"{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, table_root: str) -> list[str]:
    root = table_root.rstrip("/")
    return [name for name in list_dir(spark, root)
            if name.startswith(VERSION_PREFIX) and path_exists(spark, f"{root}/{name}/_SUCCESS")]


def current_version(spark: SparkSession, table_root: str) -> str | None:
    versions = complete_versions(spark, table_root)
    return f"{table_root.rstrip('/')}/{versions[-1]}" if versions else None


def read_snapshot(spark: SparkSession, table_root: str,
                  schema: T.StructType | None = None) -> DataFrame | None:
    """The newest complete snapshot, or None when none was published."""
    path = current_version(spark, table_root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def version_for_batch(batch_id: int) -> str:
    """Version-name prefix of a streaming micro-batch.  Versions of earlier
    batches sort before it; a replayed batch writes another version with the
    same prefix and the same content."""
    return f"{VERSION_PREFIX}{int(batch_id):015d}"


def version_for_run(run: str) -> str:
    """Version-name prefix of one run that writes several tables."""
    return f"{VERSION_PREFIX}{int(time.time() * 1000):015d}-{run}"


def read_snapshot_before(spark: SparkSession, table_root: str, version: str,
                         schema: T.StructType | None = None) -> DataFrame | None:
    """The newest complete snapshot whose version sorts before ``version``."""
    older = [v for v in complete_versions(spark, table_root) if v < version]
    if not older:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table_root.rstrip('/')}/{older[-1]}")


def publish_snapshot(df: DataFrame, table_root: str, with_id: bool = False,
                     sort_by: list[str] | None = None, version: str | None = None,
                     spread: bool = False) -> str:
    """Write ``df`` as a new complete version; return its path.

    ``with_id`` adds a unique 64-bit ``id`` per row.  Ids come from the
    partition index and the row's place in it, so they are unique even when
    tasks are retried.  ``sort_by`` clusters rows within files so Parquet
    statistics can skip row groups for selective reads.  ``spread`` also
    gives each file a range of its own in that order, so that a lookup opens
    few files; name a second column to split a value that many rows share.
    """
    out = df.repartitionByRange(*sort_by) if spread else df
    if with_id:
        out = out.select(F.monotonically_increasing_id().alias("id"), *df.columns)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    name = _version_name() if version is None else f"{version}-{uuid.uuid4().hex[:8]}"
    path = f"{table_root.rstrip('/')}/{name}"
    out.write.mode("errorifexists").parquet(path)
    return path


def read_stored(spark: SparkSession, table_path: str) -> DataFrame | None:
    """All completed appends of a stored table, or None when there is none."""
    versions = complete_versions(spark, table_path)
    if not versions:
        return None
    return spark.read.parquet(*(f"{table_path.rstrip('/')}/{name}" for name in versions))


def append_if_absent(spark: SparkSession, rows: DataFrame, table_path: str,
                     key: str) -> DataFrame:
    """Append the rows whose key is not yet in the table; return them.

    The first append creates the table.  Rows must already be unique by key.
    """
    existing = read_stored(spark, table_path)
    fresh = rows if existing is None else rows.join(existing.select(key), key, "left_anti")
    path = publish_snapshot(fresh.select(*rows.columns), table_path)
    return spark.read.schema(rows.schema).parquet(path)
