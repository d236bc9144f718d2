"""Training text from pairs of a preferred and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Opens and closes each turn.
OPEN, CLOSE = "<|%s|>\n", "<|end|>\n"


def rendered(turns: Column) -> Column:
    """The turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.format_string(OPEN, t["role"]), t["text"], F.lit(CLOSE))), "")


def mask(turns: Column, trained_role: str) -> Column:
    """One digit for each character of the rendered turns: 1 where the model learns to write it."""
    def digits(t: Column) -> Column:
        own = F.when(t["role"] == trained_role, "1").otherwise("0")
        head = F.repeat(F.lit("0"), F.char_length(F.format_string(OPEN, t["role"])))
        return F.concat(head, F.repeat(own, F.char_length(F.concat(t["text"], F.lit(CLOSE)))))

    return F.array_join(F.transform(turns, digits), "")


def format_preferences(pairs: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Replaces the columns `chosen` and `rejected`, arrays of turns (`role`, `text`), by texts to train on.

    The longest run of turns with which both conversations begin is rendered once, as `prompt`. What follows
    in each becomes `chosen` and `rejected`, with `chosen_mask` and `rejected_mask` marking the characters of
    the trained role's turns and their ends. `n_common` counts the turns of the prompt.

    Null conversations are empty, null turns are skipped, and null roles or texts are empty strings. If one
    conversation is the beginning of the other its completion is empty; equal ones leave both empty. All other
    columns stay, and repeated rows are formatted each on its own. One projection, without a shuffle.
    """
    turns = lambda c: F.transform(
        F.filter(F.coalesce(F.col(c), F.array()), lambda t: t.isNotNull()),
        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )
    sides = pairs.withColumns({"chosen": turns("chosen"), "rejected": turns("rejected")})
    equal = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    first_other = F.array_position(equal, False)
    split = sides.withColumn("n_common", F.when(first_other > 0, first_other - 1).otherwise(F.size("chosen")).cast("int"))
    rest = lambda c: F.slice(c, F.col("n_common") + 1, F.greatest(F.size(c) - F.col("n_common"), F.lit(0)))
    return split.select(
        *[f"`{c}`" for c in pairs.columns if c not in ("chosen", "rejected", "n_common", "prompt", "chosen_mask", "rejected_mask")],
        "n_common",
        rendered(F.slice("chosen", 1, F.col("n_common"))).alias("prompt"),
        rendered(rest("chosen")).alias("chosen"), mask(rest("chosen"), trained_role).alias("chosen_mask"),
        rendered(rest("rejected")).alias("rejected"), mask(rest("rejected"), trained_role).alias("rejected_mask"),
    )
