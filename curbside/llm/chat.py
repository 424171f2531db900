"""Formats conversations as training examples, one for each assistant turn.

An example holds all turns up to and including one assistant turn, and only
that reply is trainable: ``loss_start`` and ``loss_chars`` mark it in the text.
Turns after the last reply form an example without a trainable part, so that no
turn is lost.

The template is ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``.
Control strings begin with ``<|``.  Where a text has ``<|``, or ``<`` and ``|``
with backslashes between, one backslash is added, which ``unescaped`` removes.
Roles are percent-encoded.

All steps are DataFrame expressions.  By its nature the output grows with the
square of a conversation's length, and one conversation must fit in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """From rows (conv_id, turn, role, text): ``conv_id``, ``example`` (from 0),
    ``text``, ``loss_start`` (characters before the reply), ``loss_chars``
    (0 without a reply) and ``complete`` (holds the whole conversation).

    Turns are ordered by number, then role and text; turns without a number come
    first.  A null text or role counts as empty.  Repeated turns stay.  Rows
    without a conv_id form one conversation.
    """
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), head.alias("head"),
                    escaped(F.coalesce("text", F.lit(""))).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    last = F.size("turns") - 1
    targets = F.filter(F.sequence(F.lit(0), last),
                       lambda i: (F.get("turns", i)["role"] == "assistant") | (i == last))
    target, body = F.get("turns", F.col("end")), F.col("turns")
    reply = target["role"] == "assistant"
    text = F.array_join(F.transform(F.slice(body, F.lit(1), F.col("end") + 1),
                                    lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    return (turns.select("conv_id", "turns", F.posexplode(targets).alias("example", "end"))
                 .select("conv_id", "example", text.alias("text"),
                         F.when(reply, F.length(target["text"])).otherwise(0).alias("loss_chars"),
                         (F.col("end") == last).alias("complete"))
                 .withColumn("loss_start", F.length("text") - len(END) - F.col("loss_chars")))


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted text."""
    parts = F.split(text, r"<\|im_end\|>", -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(
        F.url_decode(F.substring_index(F.substr(part, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(part, F.instr(part, "\n") + 1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: the number and digest of
    its turns, the length and digest of all trainable text, and the characters
    of all examples."""
    reply = unescaped(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    turns = F.when(F.col("complete"), read_turns(F.col("text")))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select("conv_id", "example", F.length("text").alias("chars"), reply.alias("reply"),
                           turns.alias("turns"))
    whole = read.select("conv_id", "example", "chars", "reply", F.size("turns").alias("size"),
                        F.when(F.col("turns").isNotNull(), F.sha2(written.cast("binary"), 256)).alias("digest"))
    loss = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "reply"))),
                                    lambda x: x["reply"]), "").alias("loss")
    return (whole.groupBy("conv_id").agg(F.max("size").cast("long").alias("n_turns"),
                                         F.max("digest").alias("turns_sha256"), loss,
                                         F.sum("chars").cast("long").alias("formatted_chars"))
                 .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                         F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
