"""Format preference data: one prompt, a chosen and a rejected completion.

Both conversations of a pair usually share their first turns. The longest common
prefix of turns is rendered once, as the prompt; what follows is rendered for each
side with a mask that tells which parts a model learns from. Everything is a
DataFrame expression over one row per pair, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def _parts(turns: Column, learned: bool) -> Column:
    """Header, text and end of every turn; a learned turn's text and end count."""
    before, after = OPEN.split("{}")

    def three(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit("unknown"))
        counts = (role == LEARNED_ROLE) if learned else F.lit(False)
        return F.array(
            F.struct(F.concat(F.lit(before), role, F.lit(after)).alias("text"), F.lit(False).alias("learned")),
            F.struct(F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(CLOSE)).alias("text"), counts.alias("learned")),
        )

    return F.flatten(F.transform(turns, three))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Add ``n_common``, ``prompt``, ``chosen_parts`` and ``rejected_parts`` to
    ``pairs``, whose ``chosen`` and ``rejected`` are arrays of ``role, text`` turns
    and give way to them.

    ``*_parts`` are arrays of ``text, learned``; joined, they are the completion.
    Turns are common while role and text are equal, nulls included. Equal
    conversations keep a prompt and two empty completions; a null conversation
    counts as empty. Older columns with the added names are replaced."""
    none = F.array().cast("array<struct<role:string,text:string>>")
    turns = lambda c: F.coalesce(F.transform(c, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))), none)
    added = ["n_common", "prompt", "chosen_parts", "rejected_parts"]
    sides = pairs.drop(*added).withColumns({"chosen": turns("chosen"), "rejected": turns("rejected")})
    same = F.zip_with("chosen", "rejected", lambda a, b: a.isNotNull() & b.isNotNull() & a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False))
    counted = sides.withColumn("n_common", F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int"))
    rest = lambda c: _parts(F.slice(c, F.col("n_common") + 1, F.size(c)), True)
    prompt = _parts(F.slice("chosen", F.lit(1), F.col("n_common")), False)
    return counted.withColumns(
        {
            "prompt": F.array_join(F.transform(prompt, lambda p: p["text"]), ""),
            "chosen_parts": rest("chosen"),
            "rejected_parts": rest("rejected"),
        }
    ).drop("chosen", "rejected")
