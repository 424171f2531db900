"""Tables kept in parts, of which a write replaces only some.

The rows of a table are dealt to parts by a hash, and each part is a folder.  A
manifest names the folders that make up the tables at present.  A write puts the
changed parts into new folders and then publishes a new manifest, which switches
all tables at once.  Until then readers see the tables as they were, and a write
that was stopped is simply done again.  Folders that no manifest names any more are
left in place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.session import list_dir, read_marker, write_marker

PARTS = 64
MANIFESTS = "_manifests"


def part_of(*keys: str, parts: int = PARTS) -> Column:
    """The part of a row: by the first of its ``keys`` that isn't NULL."""
    return F.pmod(F.xxhash64(F.coalesce(*keys)), F.lit(parts)).cast("int")


class PartedTables:
    """The tables under ``root`` as the newest manifest has them, or the newest
    whose version sorts before ``before``."""

    def __init__(self, spark: SparkSession, root: str, before: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        names = [name for name in list_dir(spark, f"{self.root}/{MANIFESTS}")
                 if not name.endswith(".tmp") and (before is None or name < before)]
        text = read_marker(spark, f"{self.root}/{MANIFESTS}/{names[-1]}") if names else "{}"
        #: table -> part -> folder below the root
        self.folders: dict[str, dict[str, str]] = json.loads(text)

    def read(self, table: str, schema: T.StructType, parts: Iterable[int] | None = None) -> DataFrame:
        """The whole table, or the given parts of it."""
        held = self.folders.get(table, {})
        wanted = held.values() if parts is None else [held[str(part)] for part in parts if str(part) in held]
        if not wanted:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{folder}" for folder in wanted))

    def replace(self, table: str, rows: DataFrame, part: Column, parts: Iterable[int]) -> None:
        """Write ``rows``, which are all rows of ``parts``, to new folders.  A part
        with very many rows is written by several tasks."""
        folder = f"{table}/{uuid.uuid4().hex[:12]}"
        rows.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.root}/{folder}")
        written = set(list_dir(self.spark, f"{self.root}/{folder}"))
        held = self.folders.setdefault(table, {})
        for number in parts:
            held.pop(str(number), None)
            if f"part={number}" in written:
                held[str(number)] = f"{folder}/part={number}"

    def publish(self, version: str) -> None:
        """Make the replaced parts visible, all at once."""
        write_marker(self.spark, f"{self.root}/{MANIFESTS}/{version}", json.dumps(self.folders))
