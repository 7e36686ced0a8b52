"""Chat training examples: one per assistant reply, with everything before it as context.

Each turn is written as ``<s>role``, a line break, the text and ``</s>``.
Marks that occur inside a text get a backslash after their ``<``, one more
than they had, so that every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = r"(/?s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)" + MARK, r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)" + MARK, r"<$1$2")


def format_examples(conversations: DataFrame) -> DataFrame:
    """Expand conversations (``conv_id``, ``turn``, ``role``, ``text``) into training examples.

    One row per assistant turn: ``text`` holds all turns up to the reply, and
    only the ``loss_length`` characters from ``loss_start`` (from 1) are
    trainable: the reply.  Turns after the last reply follow in an example
    without a trainable part, so that a conversation's last example holds all
    of it.  Turns are in order of ``turn``; equal turns by role, then text.  A
    null text or role is empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    formatted = F.transform("turns", lambda t: F.concat(F.lit("<s>"), F.url_encode(t.role), F.lit("\n"), escape(t.text), F.lit("</s>")))
    numbers = F.sequence(F.lit(1), F.size("turns"))
    last = F.size("turns")
    ends = F.filter(numbers, lambda i: (F.element_at("turns", i).role == "assistant") | (i == last))
    rows = whole.select("conv_id", "turns", formatted.alias("formatted"), F.explode(ends).alias("n_turns"))
    reply = F.element_at("turns", F.col("n_turns"))
    loss = F.when(reply.role == "assistant", F.length(escape(reply.text))).otherwise(0)
    example = F.array_join(F.slice("formatted", F.lit(1), F.col("n_turns")), "")
    rows = rows.select("conv_id", "n_turns", example.alias("text"), loss.alias("loss_length"))
    start = F.length("text") - F.length(F.lit("</s>")) - F.col("loss_length") + 1
    return rows.withColumn("loss_start", start)


def read_turns(text: Column) -> Column:
    """The turns of a formatted example: an array of role and text."""
    marked = F.split(text, "</s>", -1)
    marked = F.slice(marked, F.lit(1), F.size(marked) - 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(role) + 2)
        return F.struct(F.url_decode(F.substr(role, F.lit(4))).alias("role"), unescape(body).alias("text"))

    return F.transform(marked, turn)


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: its turns and all trainable text, as counts and digests."""
    read = examples.select(
        "conv_id",
        "n_turns",
        "text",
        unescape(F.substr("text", F.col("loss_start"), F.col("loss_length"))).alias("loss"),
    )
    whole = read.groupBy("conv_id").agg(
        read_turns(F.max_by("text", "n_turns")).alias("turns"),
        F.sort_array(F.collect_list(F.struct("n_turns", "loss"))).alias("losses"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    whole = whole.withColumn("all_loss", F.array_join("losses.loss", ""))
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("all_loss").cast("long").alias("loss_chars"),
        F.sha2("all_loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
