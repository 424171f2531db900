"""Exact duplicates, found by a streaming query with keyed state on disk.

Texts are equal when nothing but ASCII white space tells them apart.  The
documents are staged as a content store; a Structured Streaming aggregation
reads the store's digests and keeps, per SHA-256 digest and without expiry,
the size of the group and its best row: its id and its row number, which
locates the content in the store.  The state lives in RocksDB, so it may
outgrow memory, and is checkpointed to the shared folder.  Copies are counted
within each task before the shuffle, so a digest that a third of all rows
share costs no more than any other.

A digest that occurs twice is only a hint.  The full bytes of all such texts
are then compared, and should different texts ever share a digest, their rows
are grouped by the texts themselves.
"""

from __future__ import annotations

from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.staging import stage, without_rows
from curbside.session import fresh_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: State on disk, without the megabytes that RocksDB else reserves for each partition.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Digests that occur more than once are broadcast up to this many (about 100 bytes each).
BROADCAST_DIGESTS = 500_000


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@contextmanager
def disk_backed_state(spark: SparkSession):
    """Streaming queries started inside keep their state in RocksDB."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def grouped(rows, *keys: str):
    """Per key: how many rows there are, and the one that stays: the longest
    original text, then the smallest id, then the first row."""
    order = F.struct((-F.col("n_chars")).alias("shortness"), F.col("id").isNull().alias("no_id"),
                     F.col("id"), F.col("row"))
    return rows.groupBy(*keys).agg(F.count("*").alias("group_size"), F.min(order).alias("best"))


def digest_state(store: DataFrame, id_column: str) -> DataFrame:
    """Stream the content store through the keyed state; the final groups."""
    spark = store.sparkSession
    work = fresh_dir(spark, "dedup-state")

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/groups/batch={batch_id}")

    source = unquote(store.inputFiles()[0]).rpartition("/")[0]
    stream = (spark.readStream.schema(store.schema).parquet(source)
                   .select("row", "digest", "n_chars", F.col("doc")[id_column].alias("id")))
    with disk_backed_state(spark):
        query = (grouped(stream, "digest").writeStream.outputMode("update").foreachBatch(save)
                 .option("checkpointLocation", f"{work}/checkpoint")
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    groups = spark.read.parquet(f"{work}/groups")
    latest = F.max_by(F.struct("group_size", "best"), "batch").alias("latest")
    return groups.groupBy("digest").agg(latest).select("digest", "latest.*")


def clashing_digests(store: DataFrame, groups: DataFrame, text_column: str) -> DataFrame:
    """Digests under which the store holds different texts, by comparing bytes."""
    repeated = groups.where("group_size > 1").select("digest")
    texts = store.select("digest", without_white_space(F.col("doc")[text_column]).alias("bytes"))
    if repeated.count() <= BROADCAST_DIGESTS:
        texts = texts.join(F.broadcast(repeated), "digest", "left_semi")
    return (texts.groupBy("digest", "bytes").agg(F.count("*").alias("rows"))
                 .groupBy("digest").agg(F.count("*").alias("texts"))
                 .where("texts > 1").select("digest"))


def content_store(docs: DataFrame, text_column: str, digest=sha256) -> DataFrame:
    return stage(docs, "dedup-content",
                 digest=digest(without_white_space(F.col(text_column))),
                 n_chars=F.length(F.coalesce(F.col(text_column), F.lit(""))))


def find_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    digest=sha256) -> DataFrame:
    """One row per document: ``doc`` (its columns), ``digest``, ``group_size``,
    ``keep_id`` and ``kept``.

    A null text counts as empty, and all empty texts are copies of each other.
    Of equal texts the longest original stays, then the smallest id (rows
    without an id last), and of fully repeated rows one.  An empty table gives
    an empty result.
    """
    return groups_of_equals(content_store(docs, text_column, digest), id_column, text_column)


def groups_of_equals(store: DataFrame, id_column: str, text_column: str) -> DataFrame:
    if store.isEmpty():
        return decided(store.withColumn("group_size", F.lit(0).cast("long"))
                            .withColumn("best", F.struct(F.col("doc")[id_column].alias("id"), "row")))
    groups = digest_state(store, id_column)
    clashes = clashing_digests(store, groups, text_column).checkpoint()
    if clashes.isEmpty():
        return decided(store.join(groups, "digest"))
    mixed = (store.join(clashes, "digest", "left_semi")
                  .withColumn("id", F.col("doc")[id_column])
                  .withColumn("bytes", without_white_space(F.col("doc")[text_column])))
    alike = mixed.join(grouped(mixed, "digest", "bytes"), ["digest", "bytes"])
    clear = store.join(clashes, "digest", "left_anti").join(groups, "digest")
    return decided(clear).unionByName(decided(alike))


def decided(rows: DataFrame) -> DataFrame:
    return rows.select("row", "doc", "digest", "group_size", F.col("best.id").alias("keep_id"),
                       (F.col("row") == F.col("best.row")).alias("kept"))


def without_duplicates(docs: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """The documents that stay, with their own columns."""
    store = content_store(docs, text_column)
    return without_rows(store, groups_of_equals(store, id_column, text_column).where("not kept"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_duplicates(docs).select(
        F.col("doc.doc_id"), "keep_id", "group_size", "kept",
        F.col("digest").alias("text_sha256"))
