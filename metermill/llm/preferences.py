"""Training rows from preferred and rejected versions of a conversation.

The turns that both versions begin with are rendered once, as the prompt. What
follows becomes two completions; in each, only what the assistant says is to be
learned, and spans tell where that is. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn begins and ends; the role stands between the two parts of the beginning.
TURN_START, ROLE_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit(ROLE_END))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END))), "")


def _learned(turns: Column) -> Column:
    """(begin, length) in characters of each learned part of the rendered turns, the mark that ends it included."""
    length = lambda t: F.length(_head(t)) + F.length(t["text"]) + len(TURN_END)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,length:int>>").alias("spans"))
    return F.aggregate(
        turns,
        start,
        lambda s, t: F.struct(
            (s["at"] + length(t)).alias("at"),
            F.when(
                t["role"] == LEARNED_ROLE,
                F.concat(
                    s["spans"],
                    F.array(F.struct((s["at"] + F.length(_head(t))).alias("begin"), (F.length(t["text"]) + len(TURN_END.rstrip())).alias("length"))),
                ),
            )
            .otherwise(s["spans"])
            .alias("spans"),
        ),
        lambda s: s["spans"],
    )


def preference_rows(pairs: DataFrame) -> DataFrame:
    """Prompt and masked completions of each row of ``pairs``.

    ``pairs`` has conv_id, chosen and rejected, both arrays of (role, text) in
    order. Returns conv_id, n_shared (turns of the prompt), prompt, and for both
    versions the completion and the spans in it to learn from.

    Missing versions count as empty, missing turns are left out, a missing role
    counts as user and a missing text as empty. If a version is the beginning of
    the other, its completion is empty. A completion in which the assistant says nothing has
    no spans, so nothing is learned from it; such rows are returned like others. Rows that repeat are formatted each.
    """
    whole = lambda name: F.transform(
        F.filter(F.coalesce(F.col(name), F.array().cast("array<struct<role:string,text:string>>")), lambda t: t.isNotNull()),
        lambda t: F.struct(F.coalesce(t["role"], F.lit("user")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )
    rows = pairs.select("conv_id", whole("chosen").alias("chosen"), whole("rejected").alias("rejected"))
    equal = F.transform(F.col("chosen"), lambda t, i: F.coalesce(t == F.get(F.col("rejected"), i), F.lit(False)))
    first_unequal = F.array_position(equal, F.lit(False)).cast("int")
    shared = F.when(first_unequal == 0, F.size("chosen")).otherwise(first_unequal - 1)
    rows = rows.withColumn("n_shared", shared)
    rest = lambda name: F.slice(F.col(name), F.col("n_shared") + 1, F.greatest(F.size(name) - F.col("n_shared"), F.lit(0)))
    return rows.select(
        "conv_id",
        "n_shared",
        _rendered(F.slice("chosen", F.lit(1), F.col("n_shared"))).alias("prompt"),
        _rendered(rest("chosen")).alias("chosen"),
        _learned(rest("chosen")).alias("chosen_learned"),
        _rendered(rest("rejected")).alias("rejected"),
        _learned(rest("rejected")).alias("rejected_learned"),
    )
