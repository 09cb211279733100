"""Training dialogues seen from every participant.

A dialogue with n speakers gives n renderings.  In each, one speaker is the assistant and
all others are users who carry their names; only the assistant's words count in training.
All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffa.llm.common import table

SYSTEM = "system"
UNNAMED = "unknown"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """Text in which no turn marker can occur; a backslash after ``<`` is dropped to read it back."""
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|"))


def perspectives(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", speaker_col: str = "role",
                 text_col: str = "text", system: str = SYSTEM) -> DataFrame:
    """Render every dialogue once per participant.

    Returns ``conv_id``, ``participant``, ``n_turns``, ``text`` and ``mask``: runs of
    (``length`` in code points, ``trained``) that cover the text in order.  System turns keep
    their role in all views and have no view of their own, so a dialogue of system turns
    alone has one view without a participant and nothing to train.  Turns that share a
    place go by speaker and text, repeated ones stay, null texts are empty, speakers
    without a name are ``unknown``, and a turn without a conversation is one by itself.
    """
    speaker, text = F.coalesce(F.col(speaker_col), F.lit(UNNAMED)), F.coalesce(F.col(text_col), F.lit(""))
    # Stray turns are kept apart by content, so they never pile up in one group.
    stray = F.when(F.col(id_col).isNull(), F.xxhash64(order_col, speaker, text))
    dialogues = turns.select(
        F.col(id_col).alias("conv_id"), stray.alias("stray"),
        F.struct(F.col(order_col).alias("place"), speaker.alias("speaker"), escaped(text).alias("text")).alias("turn"),
    ).groupBy("conv_id", "stray").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    speakers = F.array_sort(F.array_distinct(F.filter(F.col("turns.speaker"), lambda s: s != system)))
    views = dialogues.select("conv_id", "turns", F.explode_outer(speakers).alias("participant"))

    def part(turn: Column) -> Column:
        own = turn["speaker"].eqNullSafe(F.col("participant"))
        head = F.when(own, F.lit("assistant")).when(turn["speaker"] == system, F.lit(system)).otherwise(
            F.concat(F.lit("user name="), escaped(F.replace(turn["speaker"], F.lit("\n"), F.lit(" ")))))
        return F.struct(F.concat(F.lit(OPEN), head, F.lit("\n")).alias("head"),
                        F.concat(turn["text"], F.lit(CLOSE)).alias("body"), own.alias("own"))

    parts = views.select("conv_id", "participant", F.transform("turns", part).alias("parts"))
    return parts.select(
        "conv_id", "participant", F.size("parts").alias("n_turns"),
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.flatten(F.transform("parts", lambda p: F.array(
            F.struct(F.length(p["head"]).alias("length"), F.lit(False).alias("trained")),
            F.struct(F.length(p["body"]).alias("length"), p["own"].alias("trained"))))).alias("mask"))


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored conversations, rendered from every participant's side."""
    return perspectives(table(spark, data_dir, "conversations"))
