"""Deployment cycles kept current while deployment and pickup rows stream in.

Both feeds arrive as one stream of tagged rows (late rows and repeated keys
included).  The winning row per key, by (file_name, line_no), and the cycles
are kept in parts by a hash of the vehicle.  As a vehicle's cycles depend on
nothing but its own rows, a micro-batch rewrites only the parts of vehicles whose
stored rows it changes, and repeated keys rewrite nothing.  To know which keys are
stored, it reads the key columns of the stored rows.

All parts of a micro-batch become visible with one manifest.  A batch reads the
manifest of earlier batches, so a batch replayed after a failure computes the
same result again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from curbside import schemas
from curbside.operators.dedup import first_per_key
from curbside.plans import cycles as cyc
from curbside.session import shared_dir
from curbside.sources import snapshots
from curbside.sources.parts import PartedTables, part_of

DEPLOYMENT_STATE = T.StructType(schemas.DEPLOYMENTS_FEED.fields + [
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])
PICKUP_STATE = T.StructType(schemas.PICKUPS_FEED.fields + [
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])


def tagged_feed_stream(deployment_rows: DataFrame, pickup_rows: DataFrame) -> DataFrame:
    """Union of the two feed streams with a ``feed`` tag and a common schema."""
    d = deployment_rows.select(
        F.lit("deployments").alias("feed"), "task_id", "vehicle_id",
        F.lit(None).cast("string").alias("qr_code"), "time_task_created",
        "time_task_resolved", "file_name", "line_no")
    p = pickup_rows.select(
        F.lit("pickups").alias("feed"), "task_id", "vehicle_id", "qr_code",
        "time_task_created", "time_task_resolved", "file_name", "line_no")
    return d.unionByName(p)


def _merged(tables: PartedTables, table: str, schema: T.StructType,
            rows: DataFrame) -> tuple[DataFrame, DataFrame, set[int]]:
    """The keys that ``rows`` carry, their winning rows from now on, and the parts
    that change.  At most as many part numbers as there are parts reach the driver."""
    keys = rows.select("task_id").distinct()
    before = tables.read(table, schema).join(keys, "task_id", "left_semi").checkpoint()
    after = first_per_key(before.unionByName(rows.select(*before.columns)), "task_id").checkpoint()
    changes = after.exceptAll(before).unionByName(before.exceptAll(after))
    changed = changes.select(part_of("vehicle_id", "task_id").alias("part")).distinct().collect()
    return keys, after, {row.part for row in changed}


def cycles_micro_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str) -> None:
    """Merge one micro-batch and publish the parts that it changes."""
    version = snapshots.version_for_batch(batch_id)
    tables = PartedTables(spark, state_root, before=version)
    rows = batch.checkpoint(eager=True)
    feeds = {"deployments": DEPLOYMENT_STATE, "pickups": PICKUP_STATE}
    merged = {feed: _merged(tables, feed, schema, rows.where(F.col("feed") == feed).select(*schema.fieldNames()))
              for feed, schema in feeds.items()}
    touched = sorted(set().union(*(parts for _, _, parts in merged.values())))
    if not touched:
        return
    part = part_of("vehicle_id", "task_id")
    for feed, (keys, after, parts) in merged.items():
        if parts:
            kept = tables.read(feed, feeds[feed], parts).join(keys, "task_id", "left_anti")
            tables.replace(feed, kept.unionByName(after.where(part.isin(parts))), part, parts)
    deployments, pickups = (tables.read(feed, schema, touched) for feed, schema in feeds.items())
    tables.replace("deployment_cycles", cyc.deployment_cycles(deployments, pickups),
                   part_of("vehicle_id", "deployment_task_id"), touched)
    tables.publish(version)


def start_stream_cycles(spark: SparkSession, tagged_rows: DataFrame, state_root: str,
                        checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining the cycles under ``state_root`` from ``tagged_rows``."""
    shared_dir(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        cycles_micro_batch(batch.sparkSession, batch, batch_id, state_root)

    writer = (tagged_rows.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def current_cycles(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest published cycles (empty before the first batch)."""
    return PartedTables(spark, state_root).read("deployment_cycles", schemas.CYCLES)
