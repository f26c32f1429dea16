"""Training texts from dialogues with any number of speakers: one text per participant, who speaks as the assistant.

For every participant the whole dialogue is rendered with that speaker's turns as `assistant` and everyone else's as
`user`, with the speaker's name. A mask marks the assistant's words, which are all that a model learns from. System
turns stay system turns in every rendering and have no text of their own. Built-in expressions only.

Turn markup:

    <|im_start|>user name=alice
    words<|im_end|>

A `<|` inside a turn gets a backslash between its two characters (and one more if it already has some), so text cannot
pass for markup and can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PART_TURNS = 512
UNNAMED = "unknown"


def escape(text: Column) -> Column:
    """Keep text from passing for turn markup."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation, part and participant from turns (conv_id, turn, role, text).

    Columns: conv_id, part, speaker, n_turns, text and mask, an array of (start, length) in code points, one for each
    turn of the speaker. Turns numbered within the same `part_turns` numbers form a part, so that a dialogue of any
    length is rendered whole in rows of bounded size; null turn numbers count as 0. Rows equal in all four columns are
    one turn, others with the same number follow in order of role and text. A null role is a participant named
    "unknown", a null text an empty turn, and rows with a null conv_id are one conversation. A conversation of system turns
    only has no participants and no row. Every participant gets all parts, also those without a turn of theirs.
    """
    clean = turns.select(
        "conv_id",
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit(UNNAMED)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    clean = clean.withColumn("part", F.floor(F.col("turn") / part_turns))
    said = clean.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("said"))
    speakers = clean.filter(F.col("role") != "system").select(F.col("conv_id").alias("__conv"), F.col("role").alias("speaker")).distinct()
    rows = said.join(speakers, F.col("conv_id").eqNullSafe(F.col("__conv"))).drop("__conv")

    def head(t: Column) -> Column:
        other = F.concat(F.lit("user name="), escape(F.regexp_replace(t["role"], r"\s+", "_")))
        role = F.when(t["role"] == F.col("speaker"), "assistant").when(t["role"] == "system", "system").otherwise(other)
        return F.concat(F.lit(START), role, F.lit("\n"))

    pieces = F.transform("said", lambda t: F.struct(head(t).alias("head"), escape(t["text"]).alias("words"), (t["role"] == F.col("speaker")).alias("own")))
    rows = rows.select("conv_id", "part", "speaker", F.size("said").alias("n_turns"), pieces.alias("pieces"))
    whole = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["words"], F.lit(END))), "")
    lengths = F.transform("pieces", lambda p: F.length(p["head"]) + F.length(p["words"]) + len(END))
    rows = rows.withColumn("text", whole).withColumn("lengths", lengths)

    def before(i: Column) -> Column:
        return F.aggregate(F.slice("lengths", 1, i), F.lit(0), lambda total, n: total + n)

    spans = F.transform(
        "pieces",
        lambda p, i: F.when(p["own"], F.struct((before(i) + F.length(p["head"])).alias("start"), F.length(p["words"]).alias("length"))),
    )
    return rows.select("conv_id", "part", "speaker", "n_turns", "text", F.filter(spans, lambda s: s.isNotNull()).alias("mask"))
