"""Left lookups that hold up under skew.

Spark hashes every null join key to the same partition, and in the referral
fact table a quarter of referrer and transaction keys are null. A null key never
matches, so such rows can go anywhere: both sides are joined on one value made
of the key and a salt, which is 0 for every real key and differs between rows
without one. The value is new on both sides, so each side is shuffled for the
join, and adaptive execution can split hot keys (one member refers a tenth of
all referrals).

Several lookups in a row move the wide left rows once for each. ``lookups_in_order``
moves only their keys, and brings the rows and all that was found together in stored order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refwatch.sources.tables import POS


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    columns: Sequence[str],
    *,
    salt_nulls: bool = False,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """``left`` left-outer-joined to ``right`` on ``left_key = right_key``,
    adding ``columns`` of ``right`` (renamed by ``rename``).

    Null keys never match. The planner chooses the join from the sides' sizes.
    Null-keyed rows are spread only when ``salt_nulls`` is set.
    """
    rename = rename or {}
    r = right.select(F.col(right_key).alias("_rk"), *[F.col(c).alias(rename.get(c, c)) for c in columns])
    if not salt_nulls:
        return left.join(r, left[left_key] == r["_rk"], "left").drop("_rk")
    row = F.col(POS) if POS in left.columns else F.struct(*[F.col(c) for c in left.columns])
    salt = F.when(F.col(left_key).isNull(), F.xxhash64(row).bitwiseOR(F.lit(1))).otherwise(F.lit(0).cast("long"))
    salted = left.withColumn("_lk", F.struct(F.col(left_key).alias("key"), salt.alias("salt")))
    r = r.where(F.col("_rk").isNotNull()).withColumn("_rk", F.struct(F.col("_rk").alias("key"), F.lit(0).cast("long").alias("salt")))
    return salted.join(r, salted["_lk"] == r["_rk"], "left").drop("_rk", "_lk")


@dataclass(frozen=True)
class Lookup:
    """What ``left_lookup`` needs to know of a right side."""

    right: DataFrame
    left_key: str
    right_key: str
    columns: Sequence[str]
    rename: Mapping[str, str] = field(default_factory=dict)
    salt_nulls: bool = False

    def join(self, left: DataFrame) -> DataFrame:
        return left_lookup(
            left, self.right, self.left_key, self.right_key, self.columns, salt_nulls=self.salt_nulls, rename=dict(self.rename)
        )

    def listed(self, name: str) -> Lookup:
        """The same lookup with all matches of a key in one list ``name``, so that every left row stays one row."""
        match = F.struct(*[F.col(c).alias(self.rename.get(c, c)) for c in self.columns])
        by_key = self.right.groupBy(self.right_key).agg(F.collect_list(match).alias(name))
        return Lookup(by_key, self.left_key, self.right_key, [name], salt_nulls=self.salt_nulls)

    def found(self, keys: DataFrame, pos: str = POS) -> DataFrame:
        """The columns found for each row of ``keys`` with a match, at that row's position."""
        r = self.right.select(F.col(self.right_key).alias("_rk"), *[F.col(c).alias(self.rename.get(c, c)) for c in self.columns])
        return keys.select(pos, F.col(self.left_key).alias("_lk")).join(r, F.col("_lk") == F.col("_rk")).drop("_lk", "_rk")


def lookups_in_order(
    left: DataFrame, keys: DataFrame, single: Sequence[Lookup], many: Lookup, many_pos: str, pos: str = POS
) -> DataFrame:
    """``left`` left-outer-joined to the ``single`` lookups, which match a row at most once, and to ``many``.

    Rows come in the order of ``pos`` and then of ``many_pos``, a column of ``many``, over all partitions. ``keys``
    holds the key columns at the positions of ``left``; other positions in it are ignored. Only keys move to the right sides.
    What they find goes to the position of its row, where each row of ``left`` arrives in the same, only shuffle of its own.
    """
    found = [lookup.found(keys, pos).withColumn("_kind", F.lit(0)) for lookup in single]
    rows = left.withColumns({"_kind": F.lit(1), "_is_left": F.lit(True)})
    matches = many.found(keys, pos).withColumn("_kind", F.lit(2))
    own = [c for c in matches.columns if c not in (pos, "_kind")]
    pieces = rows
    for piece in (*found, matches):
        pieces = pieces.unionByName(piece, allowMissingColumns=True)
    shared = [c for c in pieces.columns if c not in (pos, "_kind", *own)]
    # Pieces of a row lie together: what was found once, the row itself, then its matches in order.
    at_row = Window.partitionBy(pos).orderBy("_kind", many_pos)
    so_far = at_row.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    together = pieces.repartitionByRange(pos).select(
        pos, "_kind", *own, *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in shared], F.lead("_kind").over(at_row).alias("_next")
    )
    complete = F.col("_is_left") & ((F.col("_kind") == 2) | F.col("_next").isNull())
    return together.where(complete).drop("_kind", "_is_left", "_next")
