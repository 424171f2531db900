"""Splits a corpus into shards that all have the corpus's mixture of sources.

Within each source, rows are shuffled by a seeded hash and get a fractional
rank: the place in the shuffled order divided by the size of the source.  Sorted
by fractional rank, the sources interleave in proportion, so any run of rows has
the mixture of the whole.  Cutting the order into equal runs gives shards whose
row counts differ by one at most.

Places are counted in buckets that follow the order, so that neither a source
with most of the rows nor the whole corpus is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.staging import stage
from curbside.operators.numbering import bucketed_row_number

SHARDS = 8
SEED = 42
#: Rows that one task sorts, about.
BUCKET_ROWS = 50_000


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, source_column: str = "source",
                  id_column: str = "doc_id", keep: list[str] | None = None, **derived: Column) -> DataFrame:
    """One row per document: ``doc`` (the columns in ``keep``, default all),
    ``shard`` (from 0), ``slot`` (place within the shard, from 0) and ``derived``.

    Rows without a source form a source of their own.  Rows without an id and
    repeated rows are placed like all others.  With fewer rows than shards, some
    shards stay empty.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    shuffle = F.when(F.col(id_column).isNotNull(), F.xxhash64(F.lit(seed), F.col(id_column)))
    store = stage(docs, "shards", keep, source=source, shuffle=shuffle, **derived)
    rows = store.withColumn("shuffle", F.coalesce("shuffle", F.xxhash64(F.lit(seed), "row")))
    sizes = rows.groupBy("source").agg(F.count("*").alias("source_rows")).checkpoint()
    total = sizes.agg(F.coalesce(F.sum("source_rows"), F.lit(0))).first()[0]
    buckets = 1 + total // BUCKET_ROWS
    # Half the hash range on either side of zero, cut into equal buckets.
    bucket = F.floor((F.col("shuffle") / F.lit(2.0**64) + 0.5) * buckets)
    ranked = bucketed_row_number(rows, "source", bucket, [F.col("shuffle"), F.col("row")], "rank")
    placed = (ranked.join(sizes, "source")
                    .withColumn("fraction", (F.col("rank") - 0.5) / F.col("source_rows"))
                    .withColumn("corpus", F.lit(0)))
    order = [F.col("fraction"), F.col("source"), F.col("row")]
    placed = bucketed_row_number(placed, "corpus", F.floor(F.col("fraction") * buckets), order, "place")
    place, count = F.col("place") - 1, F.lit(max(total, 1))
    shard = F.expr(f"(place - 1) * {shards} div {max(total, 1)}")
    first = F.ceil(F.col("shard") * count / shards)
    return (placed.withColumn("shard", shard.cast("int"))
                  .select("doc", "shard", (place - first).cast("long").alias("slot"), *derived))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the documents as Parquet, one folder per shard, in slot order."""
    (assigned.select("doc.*", F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
             .repartitionByRange("_shard", "_slot").sortWithinPartitions("_shard", "_slot")
             .write.partitionBy("_shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    assigned = assign_shards(docs, keep=["doc_id"], size=(F.octet_length(text) + 1).cast("long"),
                             text_crc32=F.crc32(text))
    return assigned.select("doc.doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))
