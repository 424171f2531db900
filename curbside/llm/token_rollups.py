"""Token totals by source, language and tokenizer, kept up to date by changes.

Totals are additive: an inserted document adds its tokens, a deleted one
subtracts them, and a revised one does both.  Each batch of changes is summed and
stored once, so keeping totals costs as much as the batch, not as the corpus.

A batch counts when its marker is there, which is written last.  A batch that is
sent again after a success changes nothing, and what a failed attempt left behind
is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.sentencepiece_codec import Tokenizer
from curbside.session import list_dir, read_marker, write_marker

GROUP = ["source", "lang", "tokenizer"]
COUNTS = ["doc_id", *GROUP, "tokens"]


def token_counts(docs: DataFrame, model_file: str, tokenizer: str) -> DataFrame:
    """One row per document (COUNTS); a null text has no tokens."""
    count = Tokenizer(docs.sparkSession, model_file).count
    return docs.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), count("text").alias("tokens"))


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What leads from one state of the counts to another: rows to take away
    (sign -1) and to add (sign 1).  Repeated rows count as often as they occur."""
    gone, new = before.select(COUNTS), after.select(COUNTS)
    signed = gone.withColumn("sign", F.lit(-1)).union(new.withColumn("sign", F.lit(1)))
    net = signed.groupBy(COUNTS).agg(F.sum("sign").alias("sign"))
    return net.where("sign != 0")


class TokenRollup:
    """Totals in a folder of their own."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add signed rows (COUNTS and sign) under the name of their batch.
        False if that batch was committed before."""
        marker = f"{self.folder}/batches/{batch}"
        if read_marker(self.spark, marker) is not None:
            return False
        part = f"{self.folder}/sums/{uuid.uuid4().hex}"
        (changes.groupBy(GROUP).agg(F.sum("sign").cast("long").alias("documents"),
                                    F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens"))
                .write.parquet(part))
        write_marker(self.spark, marker, part)
        return read_marker(self.spark, marker) == part

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) of groups with documents."""
        batches = [name for name in list_dir(self.spark, f"{self.folder}/batches") if not name.endswith(".tmp")]
        parts = [read_marker(self.spark, f"{self.folder}/batches/{name}") for name in batches]
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        sums = self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)
        return (sums.groupBy(GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                    .where("documents != 0"))
