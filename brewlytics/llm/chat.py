"""Dialogues as training texts, once from the perspective of each participant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

TURN_END = "<|end|>\n"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One row per conversation and participant: the whole dialogue with that participant as the assistant.

    ``turns`` has ``conv_id, turn, role, text``; every role but ``system`` is a participant. In ``text`` the
    participant's turns are headed ``assistant``, the system's ``system`` and all others ``user`` with the speaker's
    name. ``mask`` lists where the participant's own words stand, each with the mark that ends the turn, as
    ``start`` and ``length`` in characters; only these are to be learned.

    Turns go by number, then speaker and text; a turn that was delivered twice counts once. Null texts are empty,
    a null speaker is ``unknown``, and rows without conversation or turn are left out. A dialogue is one text however
    long it is, so it has to fit a row. Other columns are ignored.
    """
    rows = (turns.where("conv_id IS NOT NULL AND turn IS NOT NULL")
            .select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = F.lag("turn").over(in_order).eqNullSafe(F.col("turn")) & F.lag("role").over(in_order).eqNullSafe(F.col("role")) & F.lag("text").over(in_order).eqNullSafe(F.col("text"))
    rows = rows.withColumn("again", same).where("NOT again")

    # Where each turn's words end if nobody is the assistant; a participant's own heads then shift them by a fixed length.
    name = F.when(F.col("role") == "system", F.col("role")).otherwise(F.concat(F.lit("user "), "role"))
    rows = rows.withColumn("head", F.concat(F.lit("<|"), name, F.lit("|>\n"))).withColumn("body", F.concat("text", F.lit(TURN_END)))
    size = (F.length("head") + F.length("body")).cast("long")
    rows = rows.withColumn("stop", F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("stop", "role", "head", "body"))).alias("said"))
    speakers = F.array_sort(F.filter(F.array_distinct("said.role"), lambda role: role != "system"))
    talks = talks.withColumn("participant", F.explode(speakers))

    mine = lambda turn: turn["role"] == F.col("participant")
    own_head = F.lit("<|assistant|>\n")
    text = F.array_join(F.transform("said", lambda turn: F.concat(F.when(mine(turn), own_head).otherwise(turn["head"]), turn["body"])), "")
    mask = F.transform(F.filter("said", mine), lambda turn, i: F.struct(
        (turn["stop"] - F.length(turn["body"]) + (i + 1) * (F.length(own_head) - F.length(turn["head"]))).cast("int").alias("start"),
        F.length(turn["body"]).alias("length")))
    return talks.select("conv_id", "participant", text.alias("text"), mask.alias("mask"))
