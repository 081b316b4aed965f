"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both begin with are rendered once, as the prompt. What follows
becomes the two completions. A mask marks the assistant's words in them, the
only ones to learn from. All of it is DataFrame work inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, TAIL = "<|{role}|>\n", "<|end|>\n"


def _head(turn: Column) -> Column:
    before, after = HEAD.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("unknown")), F.lit(after))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TAIL))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: F.concat(_head(turn), _body(turn))), "")


def _mask(turns: Column) -> Column:
    """Begin and end, in characters of the rendered turns, of what the assistant says, end marks included."""
    spans = F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda done, turn: F.struct(
            (done["at"] + F.length(_head(turn)) + F.length(_body(turn))).alias("at"),
            F.when(
                turn["role"] == "assistant",
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + F.length(_head(turn))).alias("start"),
                            (done["at"] + F.length(_head(turn)) + F.length(_body(turn))).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
    )
    return spans["spans"]


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: pair_id, common_turns, prompt, chosen, rejected, chosen_mask and rejected_mask.

    ``turns`` has pair_id, chosen (boolean), turn, role and text. Turns are
    equal if role and text are; null equals null. A pair with only one side
    has an empty completion for the other and no common turn. Turns without a
    pair_id or a side belong to no pair and are left out. Repeated turns stay,
    in the order of turn, role and text. A pair is gathered in one row, as
    the result needs it, and no more than that.
    """
    turn = F.struct("turn", "role", "text")
    side = lambda chosen: F.array_sort(F.collect_list(F.when(F.col("chosen") == chosen, turn)))
    pairs = (
        turns.where("pair_id is not null and chosen is not null")
        .groupBy("pair_id")
        .agg(side(True).alias("good"), side(False).alias("bad"))
    )
    said = lambda turns: F.transform(turns, lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))
    # The shorter side is padded with null, which equals no turn.
    equal = F.zip_with(said("good"), said("bad"), lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(equal, F.lit(False))
    common = F.when(differs == 0, F.size("good")).otherwise(differs - 1).cast("int")
    rest = lambda turns: F.slice(turns, F.col("common_turns") + 1, F.greatest(F.size(turns), F.lit(1)))
    return pairs.withColumn("common_turns", common).select(
        "pair_id",
        "common_turns",
        _rendered(F.slice("good", F.lit(1), F.col("common_turns"))).alias("prompt"),
        _rendered(rest("good")).alias("chosen"),
        _rendered(rest("bad")).alias("rejected"),
        _mask(rest("good")).alias("chosen_mask"),
        _mask(rest("bad")).alias("rejected_mask"),
    )
