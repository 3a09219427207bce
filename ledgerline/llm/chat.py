"""Chat formatting with Spark expressions only: turns of a conversation become one training text.

Turns are sorted, neighbours of the same role share one block, and everything
is joined into a text of this form, with the parts to learn marked apart:

    <|start|>user
    first text<|next|>second text of the same role<|end|>
    <|start|>assistant
    answer<|end|>

A text that holds such a control string itself gets a backslash after each
``<`` that stands before a bar, and ``read_back`` takes it away again, so every
conversation can be recovered exactly.

Odd input: turns without a number come first, equal numbers are ordered by role
and text; a null role or text counts as empty; rows that repeat are turns of
their own; rows without a conversation id form one conversation; an empty table
gives an empty result. One conversation is one row, so it has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, BREAK = "<|start|>", "<|next|>", "<|end|>\n", "<|line|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and its segments, each with whether it is learned."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def opening(t: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        block = F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
        return F.when(i == 0, block).when(before == t["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), block))

    segments = F.flatten(F.transform("turns", lambda t, i: F.array(
        F.struct(opening(t, i).alias("text"), F.lit(False).alias("learned")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == LEARNED_ROLE).alias("learned")))))
    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")))
    return sorted_turns.select("conv_id", F.concat(segments, closing).alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|start\|>", -1), lambda _, i: i > 0)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        return F.transform(F.split(body, r"<\|next\|>", -1), lambda text: F.struct(
            unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, taken from the formatted text alone."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), learned.alias("learned"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
