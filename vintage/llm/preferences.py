"""Training examples from pairs of conversations of which one was preferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def format_preferences(
    turns: DataFrame,
    turn_start: str = "<|{role}|>\n",
    turn_end: str = "<|end|>\n",
    trained_role: str = "assistant",
    part_turns: int | None = None,
) -> DataFrame:
    """Render a shared prompt once, and the two completions with the parts to train on.

    ``turns`` has ``pair_id``, ``side`` ("chosen" or "rejected"), ``turn``, ``role``
    and ``text``.  The prompt is the longest run of turns from the start that both
    sides have alike, role and text.  Returns ``pair_id``, ``section`` ("prompt",
    "chosen" or "rejected"), ``part``, ``text``, and ``trained``: an array of (start, length) character ranges, the
    text and end mark of each ``trained_role`` turn of a completion.  The prompt
    has none.

    A null text is empty and a null role "unknown".  Turns are ordered by number,
    ties by role and text, and repeated turns count as often as they occur.  Pairs
    that lack a side have no prompt; a side equal to the prompt has no rows of its
    own.  Rows with a null pair or side are left out.

    A section is one row, with ``part`` 0, put together in one task.  For data
    with endless conversations, ``part_turns`` cuts sections into rows of so many turns.
    """
    clean = turns.where("pair_id is not null and side in ('chosen', 'rejected')").select(
        "pair_id", "side", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("pair_id", "side").orderBy("turn", "role", "text")
    numbered = clean.withColumn("place", F.row_number().over(order) - 1)
    # A place is shared if both sides have the same turn there; the prompt ends before the first that isn't.
    alike = numbered.groupBy("pair_id", "place").agg(
        (F.count(F.lit(1)) == 2).alias("both"), (F.min(F.struct("role", "text")) == F.max(F.struct("role", "text"))).alias("same")
    )
    splits = alike.groupBy("pair_id").agg(
        F.coalesce(F.min(F.when(~(F.col("both") & F.col("same")), F.col("place"))), F.max("place") + 1).alias("shared")
    )
    in_prompt = F.col("place") < F.col("shared")
    placed = numbered.join(splits, "pair_id").where(~(in_prompt & (F.col("side") == "rejected")))
    head = F.replace(F.lit(turn_start), F.lit("{role}"), F.col("role"))
    rendered = placed.select(
        "pair_id",
        F.when(in_prompt, "prompt").otherwise(F.col("side")).alias("section"),
        (F.floor(F.col("place") / part_turns) if part_turns else F.lit(0)).cast("int").alias("number"),
        F.struct(
            "place",
            F.concat(head, "text", F.lit(turn_end)).alias("piece"),
            F.length(head).alias("head"),
            (~in_prompt & (F.col("role") == trained_role)).alias("train"),
        ).alias("turn"),
    )
    joined = rendered.groupBy("pair_id", "section", "number").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("ranges"))

    def add(done, turn):
        size = F.length(turn["piece"])
        own = F.struct((done["at"] + turn["head"]).alias("start"), (size - turn["head"]).alias("length"))
        ranges = F.when(turn["train"], F.concat(done["ranges"], F.array(own))).otherwise(done["ranges"])
        return F.struct((done["at"] + size).alias("at"), ranges.alias("ranges"))

    part = F.row_number().over(Window.partitionBy("pair_id", "section").orderBy("number")) - 1
    return joined.select(
        "pair_id",
        "section",
        part.alias("part"),
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("text"),
        F.aggregate("turns", start, add)["ranges"].alias("trained"),
    )
