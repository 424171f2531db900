"""Continuous import of feed objects as they land in the bucket.

Objects arrive as a stream of (object_name, updated_at, body) rows, in
object-name order.  Each micro-batch is imported with the batch rules: the
objects of the batch are taken in name order, the first object with a bad
record is rejected and the feed stops loading (a marker next to the stored
table records it, so later batches and restarts skip the feed); the first
record per key wins and keys already stored are skipped.

Progress lives in the query's checkpoint.  A micro-batch replayed after a
failure appends nothing twice, because the append anti-joins the keys that
were committed; the stop marker is written only after the loaded objects of
that batch are appended.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbside import schemas
from curbside.plans import ingest
from curbside.session import read_marker, shared_dir, write_marker
from curbside.sources import snapshots
from curbside.sources.csv_records import objects_under_prefix

log = logging.getLogger(__name__)

OBJECT_SCHEMA = "object_name string, updated_at timestamp, body string"


def stop_marker(table_path: str) -> str:
    return f"{table_path.rstrip('/')}._rejected"


def import_micro_batch(spark: SparkSession, batch: DataFrame, table_path: str, feed: str) -> None:
    """Import one micro-batch of objects into the stored table."""
    marker = stop_marker(table_path)
    if read_marker(spark, marker) is not None:
        return
    prefix, key, _ = schemas.FEEDS[feed]
    objects = objects_under_prefix(batch, prefix).select("object_name", "body").checkpoint(eager=True)
    typed = ingest.scan_feed(objects, feed).checkpoint(eager=True)
    rejected = ingest.rejected_object(objects, feed, typed)
    snapshots.append_if_absent(spark, ingest.staged_rows(objects, feed, typed), table_path, key)
    if rejected is not None:
        log.warning("stream import %s: stopped at bad file %s", feed, rejected)
        write_marker(spark, marker, rejected)


def start_stream_import(spark: SparkSession, objects_stream: DataFrame, table_path: str,
                        feed: str, checkpoint_path: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start importing ``objects_stream`` into the stored table of ``feed``."""
    shared_dir(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        import_micro_batch(batch.sparkSession, batch, table_path, feed)

    writer = (objects_stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def object_stream(spark: SparkSession, folder: str, file_glob: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of object rows from Parquet files in ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(OBJECT_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select("object_name", "updated_at", "body")


def rejected_file(spark: SparkSession, table_path: str) -> str | None:
    """The object that stopped the feed's stream, if any."""
    return read_marker(spark, stop_marker(table_path))
