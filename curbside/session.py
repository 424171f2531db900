"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every fleet job relies on.  Times in the feeds are UTC instants, and
# rendering them as ISO text uses the session zone.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "curbside",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the fleet defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: feed times are UTC instants and all
    rendered times carry a +00:00 offset."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and
    it is used as is; a cluster session without it is an error, since a
    machine-local folder would lose work with its executor.  Only a local
    session (a laptop or a test) falls back to a fresh local folder, which
    the context remembers as its checkpoint folder.
    """
    context = spark.sparkContext
    named = (spark.conf.get("spark.checkpoint.dir", None)
             or context.getConf().get("spark.checkpoint.dir", None))
    if context.getCheckpointDir() is None:
        if not named and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="curbside-"))
    return named or context.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/curbside/{name}-{uuid.uuid4().hex[:12]}"


def filesystem(spark: SparkSession, path: str):
    """Hadoop's FileSystem and Path for ``path``: the same rules as Spark's
    readers and writers, so a path without a scheme means the default file
    system of the cluster."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    fs, target = filesystem(spark, path)
    return bool(fs.exists(target))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder."""
    fs, target = filesystem(spark, path)
    return bool(fs.exists(target) and fs.getFileStatus(target).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is no folder)."""
    if not is_dir(spark, path):
        return []
    fs, target = filesystem(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(target))


def glob_status(spark: SparkSession, pattern: str):
    """Hadoop's file statuses of the paths matching a glob, hidden names included."""
    fs, target = filesystem(spark, pattern)
    return fs.globStatus(target) or []


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file once; an existing marker is left as it is.

    The text goes to a temporary name first and is renamed into place, so a
    reader never sees a half-written marker.
    """
    fs, target = filesystem(spark, path)
    if fs.exists(target):
        return
    _, partial = filesystem(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(partial, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(partial, target) and not fs.exists(target):
        raise OSError(f"could not write the marker {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, or None if there is none."""
    if not path_exists(spark, path):
        return None
    return "\n".join(row.value for row in spark.read.text(path).collect())
