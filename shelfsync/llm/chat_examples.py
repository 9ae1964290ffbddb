"""Chat training examples: one for every assistant turn, with all turns before it as context.

A conversation is formatted once, as one text, and its examples are cut out of that text. Each is
written with its whole context. Examples of one conversation lie together and begin alike, so
compression takes out most of what they repeat.

A turn is written as ``<s>role<m>text</s>``. Inside roles and texts every backslash is doubled and
a backslash follows every ``<`` and ``[``, so that neither these marks nor other control strings
such as ``[/INST]`` can occur there; ``unescaped`` reverses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.components import stored
from shelfsync.session import new_work_dir

#: How a reply is written: what stands before and after the text that is trained on.
REPLY_HEAD, TURN_END = "<s>assistant<m>", "</s>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"([<\[])", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"([<\[])\\", "$1"), F.lit("\\\\"), F.lit("\\"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, text and examples: an array of (turn, context_end, reply_start, reply_end).

    Offsets count characters from 0; only [reply_start, reply_end) of an example is trained on.
    Turns are ordered by ``turn``, then role and text; a null role or text is an empty one, and a
    null conv_id is a conversation of its own. A conversation without an assistant turn has no
    example. One conversation is held in memory at a time.
    """
    turns = conversations.select("conv_id", F.struct(
        F.col("turn").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).alias("said"))
    one = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    marked = F.transform("said", lambda t: F.struct(
        F.concat(F.lit("<s>"), escaped(t["role"]), F.lit("<m>")).alias("head"), escaped(t["text"]).alias("body"), (t["role"] == "assistant").alias("reply")))
    # A span's start is the length of all turns before it; the fold keeps the running length.
    step = F.aggregate("marked", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<turn:int,context_end:int,reply_start:int,reply_end:int>>").alias("found"), F.lit(0).alias("turn")),
                       lambda s, t: F.struct(
                           (s["at"] + F.length(t["head"]) + F.length(t["body"]) + 4).alias("at"),
                           F.when(t["reply"], F.concat(s["found"], F.array(F.struct(
                               s["turn"].alias("turn"), s["at"].alias("context_end"), (s["at"] + F.length(t["head"])).alias("reply_start"),
                               (s["at"] + F.length(t["head"]) + F.length(t["body"])).alias("reply_end"))))).otherwise(s["found"]).alias("found"),
                           (s["turn"] + 1).alias("turn")), lambda s: s["found"])
    return (one.select("conv_id", marked.alias("marked"))
            .select("conv_id", F.array_join(F.transform("marked", lambda t: F.concat(t["head"], t["body"], F.lit("</s>"))), "").alias("text"), step.alias("examples")))


def expanded(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: conv_id, turn (position from 0), context and reply, both as formatted."""
    return (formatted.select("conv_id", "text", F.explode("examples").alias("e"))
            .select("conv_id", "e.turn", F.col("text").substr(F.lit(1), F.col("e.context_end")).alias("context"),
                    F.col("text").substr(F.col("e.context_end") + 1, F.col("e.reply_end") - F.col("e.context_end") + 4).alias("reply")))


def written_examples(spark: SparkSession, formatted: DataFrame, path: str) -> DataFrame:
    """Write one row per assistant turn with its whole context (see ``expanded``), and read them back."""
    examples = expanded(formatted)
    examples.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(examples.schema).parquet(path)


def conversation_digests(formatted: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """What the formatted conversations and their examples hold, one row per conversation.

    turns_sha256 covers role, line feed, text, line feed of every turn; loss_sha256 and loss_chars
    cover the replies of the examples, which alone are trained on, with escapes undone.
    """
    examples = expanded(formatted) if examples is None else examples
    reply = F.col("reply").substr(F.lit(len(REPLY_HEAD) + 1), F.length("reply") - len(REPLY_HEAD) - len(TURN_END))
    losses = examples.select("conv_id", F.struct("turn", unescaped(reply).alias("reply")).alias("r")).groupBy(F.col("conv_id").alias("of")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("r")), lambda r: r["reply"]), "").alias("loss"))
    turns = F.transform(F.filter(F.split("text", "</s>"), lambda t: t != ""), lambda t: F.split(F.substring(t, 4, 2 ** 31 - 1), "<m>", 2))
    said = F.array_join(F.transform("turns", lambda t: F.concat(unescaped(t[0]), F.lit("\n"), unescaped(t[1]), F.lit("\n"))), "")
    held = (formatted.select("conv_id", "text", turns.alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                    F.length("text").cast("long").alias("formatted_chars")))
    return (held.join(losses, F.col("conv_id").eqNullSafe(F.col("of")), "left").withColumn("loss", F.coalesce("loss", F.lit("")))
            .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    "formatted_chars"))


def example_digests(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Format all conversations, write their texts and examples, and return what the written rows hold."""
    work = new_work_dir(spark, "chat-examples")
    formatted = stored(spark, formatted_conversations(conversations), f"{work}/formatted")
    return conversation_digests(formatted, written_examples(spark, formatted, f"{work}/examples"))
