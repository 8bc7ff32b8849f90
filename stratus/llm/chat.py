"""Render conversations for training, once from the view of each speaker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A conversation of more turns is rendered in parts, as one text of it all could outgrow a row.
PART_TURNS = 4096
#: Turns that a later part repeats from the one before it, and among which opening system turns are looked for.
CONTEXT_TURNS = 256

_SPAN = 1 << 12


def speaker_views(conversations: DataFrame, part_turns: int = PART_TURNS, context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """One row per conversation and speaker, with that speaker as the assistant.

    The other speakers are users who keep their names; system turns stay system turns
    and take no view of their own.  ``text`` is the dialogue as
    ``<|im_start|>role name=...`` / content / ``<|im_end|>`` and ``loss_spans`` are the
    character ranges (start, end) of what the speaker says, end marks included: a
    model is trained on these alone.  Markers inside a text are spaced out, so that
    no turn can open another.

    Turns follow ``turn``, then speaker and text; turns without a number come last.
    Repeated rows count once, a null text is empty and a null role is ``unknown``.
    Conversations without an id form one conversation.  Other columns are ignored.

    Up to ``part_turns`` turns the dialogue is whole (``part`` 0).  A longer one continues in further
    parts, each for those who speak in it.  They open with the system turns of the first
    ``context_turns`` turns and with as many turns before the part, all outside the loss spans, so that every
    turn is trained once and with context.  So output grows with the turns even when one
    conversation holds a third of all rows.  ``n_turns`` counts the turns that are new in the part.
    """
    plain = lambda name, empty: F.regexp_replace(F.coalesce(name, F.lit(empty)), r"<\|(?=im_(start|end)\|>)", "< |")
    turns = (
        conversations.select("conv_id", "turn", plain("role", "unknown").alias("role"), plain("text", "").alias("text"))
        .distinct()
        .withColumn("stretch", F.coalesce(F.floor(F.col("turn") / _SPAN), F.lit((1 << 62))))
    )
    # Numbers run on over stretches of the turn column, so no task sorts a whole long conversation.
    counts = turns.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("size"))
    before = "sum(size) OVER (PARTITION BY conv_id ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    starts = counts.select(F.col("conv_id").alias("_conv"), F.col("stretch").alias("_stretch"), F.expr(f"coalesce({before}, 0)").alias("start"), F.expr("sum(size) OVER (PARTITION BY conv_id)").alias("total"))
    place = "row_number() OVER (PARTITION BY conv_id, stretch ORDER BY turn, role, text)"
    placed = (
        turns.withColumn("place", F.expr(place))
        .join(starts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("stretch") == F.col("_stretch")))
        .withColumn("place", F.col("start") + F.col("place") - 1)
    )
    own, last = F.floor(F.col("place") / part_turns), F.floor((F.col("total") - 1) / part_turns)
    none = F.array().cast("array<bigint>")
    opens = (F.col("role") == "system") & (F.col("place") < context_turns) & (own < last)
    repeats = (F.col("place") % part_turns >= part_turns - context_turns) & (own < last)
    later = F.when(opens, F.sequence(own + 1, last)).when(repeats, F.array(own + 1)).otherwise(none)
    dealt = placed.withColumn("own", own).withColumn("part", F.explode(F.concat(F.array(own), later)))
    parts = dealt.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text", (F.col("part") == F.col("own")).alias("new")))).alias("turns")
    )
    fresh = F.filter("turns", lambda turn: turn["new"])
    speakers = F.array_sort(F.array_distinct(F.filter(fresh["role"], lambda role: role != "system")))
    views = parts.select("conv_id", "part", F.explode(speakers).alias("speaker"), "turns", F.size(fresh).alias("n_turns"))

    def head(turn: Column) -> Column:
        role = (
            F.when(turn["role"] == F.col("speaker"), F.lit("assistant"))
            .when(turn["role"] == "system", F.lit("system"))
            .otherwise(F.concat(F.lit("user name="), F.regexp_replace(turn["role"], r"\s+", "_")))
        )
        return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))

    said = F.transform(
        "turns",
        lambda turn: F.struct(
            head(turn).alias("head"), F.concat(turn["text"], F.lit("<|im_end|>")).alias("body"), (turn["new"] & (turn["role"] == F.col("speaker"))).alias("own")
        ),
    )
    sizes = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(turn["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return views.withColumn("said", said).select(
        "conv_id",
        "part",
        "speaker",
        "n_turns",
        F.concat(F.array_join(F.transform("said", lambda turn: F.concat(turn["head"], turn["body"])), "\n"), F.lit("\n")).alias("text"),
        F.aggregate("said", sizes, add)["spans"].alias("loss_spans"),
    )
