"""Reading the delivered tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` under the folder.
Only the columns a job selects are read: Spark prunes the scan and pushes
filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.session import use_utc

RIDE_FEED = "ride_feed"
DEPLOYMENT_FEED = "deployment_feed"
PICKUP_FEED = "pickup_feed"
BUCKET_OBJECTS = "bucket_objects"
QR_LOOKUPS = "qr_lookups"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class FleetTables:
    """The delivered fleet tables under one folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def ride_feed(self) -> DataFrame:
        return self._read(RIDE_FEED)

    @property
    def deployment_feed(self) -> DataFrame:
        return self._read(DEPLOYMENT_FEED)

    @property
    def pickup_feed(self) -> DataFrame:
        return self._read(PICKUP_FEED)

    @property
    def bucket_objects(self) -> DataFrame:
        return self._read(BUCKET_OBJECTS)

    @property
    def qr_lookups(self) -> DataFrame:
        return self._read(QR_LOOKUPS)
