"""Answering report requests as they are logged.

Requests stream in, some hours or days late.  Each is answered by a
stream-static join with a per-code summary of the current report (status
and list sizes); the join keeps no state, so late requests are answered
like punctual ones and no watermark is needed.  Answers are appended to a
Parquet sink; the checkpoint records progress, and the file sink's commit
log makes a replayed micro-batch write nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside import schemas

LOOKUP_SCHEMA = ("lookup_id bigint, requested_at timestamp, logged_at timestamp, "
                 "qr_code string, client string")


def report_sizes(report: DataFrame) -> DataFrame:
    """Per code: status, rides_count and deployments_count (0 when absent)."""
    return report.select(
        "qr_code", "status",
        F.coalesce(F.size("rides"), F.lit(0)).cast("int").alias("rides_count"),
        F.coalesce(F.size("deployments"), F.lit(0)).cast("int").alias("deployments_count"))


def answer_lookups(lookups: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each request with its code's status and report sizes; not_found and
    zero sizes for codes without a report."""
    return (lookups.select("lookup_id", "qr_code")
                   .join(sizes, "qr_code", "left")
                   .select("lookup_id", "qr_code",
                           F.coalesce("status", F.lit(schemas.STATUS_NOT_FOUND)).alias("status"),
                           F.coalesce("rides_count", F.lit(0)).alias("rides_count"),
                           F.coalesce("deployments_count", F.lit(0)).alias("deployments_count")))


def lookup_stream(spark: SparkSession, folder: str, file_glob: str) -> DataFrame:
    return (spark.readStream.schema(LOOKUP_SCHEMA).option("pathGlobFilter", file_glob)
                 .parquet(folder))


def start_lookup_answers(lookups_stream: DataFrame, sizes: DataFrame, sink_path: str,
                         checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    writer = (answer_lookups(lookups_stream, sizes).writeStream.format("parquet")
              .option("path", sink_path).option("checkpointLocation", checkpoint_path)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
