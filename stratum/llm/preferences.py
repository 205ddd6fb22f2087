"""Training records from pairs of a preferred and a rejected conversation.

The turns that both conversations share at the start become the prompt, written
once.  What follows is the completion of each side, in segments that say whether
they are trained on: the assistant's words are, everything else is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.arrays import let

OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"


def preference_records(turns: DataFrame) -> DataFrame:
    """One row per pair: pair_id, prompt, chosen, rejected, prompt_turns and differs.

    ``turns`` has pair_id, chosen (boolean), turn, role and text.  ``chosen`` and
    ``rejected`` are arrays of (text, trained); joined after the prompt they give
    the whole conversation.  Turns are ordered by number (null first), then role
    and text; repeated rows count once.  A null role is "user", a null text is
    empty, rows with a null ``chosen`` are left out.  A pair that lacks one side
    has an empty prompt and an empty array there; ``differs`` is false where both
    sides are the same.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    side = lambda chosen: F.array_sort(F.collect_set(F.when(F.col("chosen") == F.lit(chosen), turn)))
    pairs = turns.where("chosen is not null").groupBy("pair_id").agg(
        side(True).alias("ours"), side(False).alias("theirs"))
    equal = F.transform(F.arrays_zip("ours", "theirs"), lambda z: (
        z["ours"]["role"].eqNullSafe(z["theirs"]["role"]) & z["ours"]["text"].eqNullSafe(z["theirs"]["text"])))
    common = let(equal, lambda e: F.when(F.array_position(e, False) > 0, F.array_position(e, False) - 1)
                 .otherwise(F.size(e))).cast("int")
    pairs = pairs.select("pair_id", "ours", "theirs", common.alias("prompt_turns"))
    head = F.transform(F.slice("ours", F.lit(1), F.col("prompt_turns")), _rendered)
    return pairs.select("pair_id", F.array_join(head, "").alias("prompt"), _completion("ours").alias("chosen"),
                        _completion("theirs").alias("rejected"), "prompt_turns",
                        ((F.size("ours") != F.col("prompt_turns")) | (F.size("theirs") != F.col("prompt_turns")))
                        .alias("differs"))


def _opened(turn: Column) -> Column:
    return F.concat(F.lit(OPEN.split("{}")[0]), turn["role"], F.lit(OPEN.split("{}")[1]))


def _rendered(turn: Column) -> Column:
    return F.concat(_opened(turn), turn["text"], F.lit(CLOSE))


def _completion(side: str) -> Column:
    rest = F.slice(side, F.col("prompt_turns") + 1, F.size(side))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_opened(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit(CLOSE)).alias("text"), (t["role"] == "assistant").alias("trained")))))
