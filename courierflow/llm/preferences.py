"""Preference pairs as a shared prompt and two masked completions, with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What stands around every turn of a rendered conversation.
OPEN, MIDDLE, CLOSE = "<|", "|>\n", "<|end|>\n"
# Only this role's words are trained on.
TRAINED_ROLE = "assistant"


def _segments(turns: Column) -> Column:
    """Every turn as its heading, never trained on, and its text, trained on if the assistant says it."""
    heading = lambda t: F.struct(F.concat(F.lit(OPEN), F.coalesce(t["role"], F.lit("")), F.lit(MIDDLE)).alias("text"), F.lit(False).alias("trained"))
    said = lambda t: F.struct(
        F.concat(F.coalesce(t["text"], F.lit("")), F.lit(CLOSE)).alias("text"), F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False)).alias("trained")
    )
    return F.flatten(F.transform(turns, lambda t: F.array(heading(t), said(t))))


def format_preferences(pairs: DataFrame, id_col: str = "pair_id") -> DataFrame:
    """Columns (id_col, shared_turns, prompt, chosen, rejected) for every pair of conversations.

    `chosen` and `rejected` are arrays of (role, text) turns.  The longest run of equal
    turns that both begin with is rendered once, as the prompt; what is left of each becomes a
    completion, an array of (text, trained) segments whose texts follow one another.
    A null conversation counts as one without turns; null roles and texts are rendered as
    empty and equal only each other.  Equal conversations leave two empty completions.
    """
    no_turns = F.expr("CAST(array() AS array<struct<role:string,text:string>>)")
    turns = lambda c: F.coalesce(F.transform(c, lambda t: F.struct(t["role"].cast("string").alias("role"), t["text"].cast("string").alias("text"))), no_turns)
    both = pairs.select(F.col(id_col), turns(F.col("chosen")).alias("a"), turns(F.col("rejected")).alias("b"))
    shortest = F.least(F.size("a"), F.size("b"))
    same = F.zip_with("a", "b", lambda x, y: x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    differs = F.array_position(same, False).cast("int")
    both = both.withColumn("shared_turns", F.when(differs > 0, F.least(differs - 1, shortest)).otherwise(shortest))
    rest = lambda c: F.slice(c, F.col("shared_turns") + 1, F.greatest(F.size(c), F.lit(1)))
    prompt = F.array_join(F.transform(_segments(F.slice("a", F.lit(1), F.col("shared_turns"))), lambda s: s["text"]), "")
    return both.select(id_col, "shared_turns", prompt.alias("prompt"), _segments(rest("a")).alias("chosen"), _segments(rest("b")).alias("rejected"))
