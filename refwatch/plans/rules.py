"""The audit's predicates and ordered rules.

Each predicate is two-valued: a missing operand makes it false, never null.
Rules are tried in order and the first that holds names the reason; R1 and
R2 mean valid, every other rule means potentially fraudulent. The verdict is
one CASE expression evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refwatch.functions.time import localize_instant

# Status labels as stored (Indonesian): successful, pending, failed.
SUCCESSFUL = "Berhasil"
PENDING_OR_FAILED = ("Menunggu", "Tidak Berhasil")
PAID = "Paid"
NEW = "New"

PREDICATES = (
    "has_reward", "is_successful", "is_pending_or_failed", "has_transaction", "is_paid", "is_new",
    "referrer_active", "reward_granted", "membership_valid", "transaction_after_referral", "same_month",
)

VALID_RULES = ("R1", "R2")


def _two_valued(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def predicates(df: DataFrame, mode: str = "compat") -> dict[str, Column]:
    """The eleven predicates over an enriched frame, plus ``_before_referral`` (R7's test).

    ``compat`` compares the displayed local values (transaction time shifted
    twice). ``corrected`` compares true instants for the order tests and both
    times in the referrer's zone for the month test.
    """
    referral_at = F.col("referral_at")
    if mode == "compat":
        tx = F.col("transaction_at")
        after = tx > referral_at
        before = tx < referral_at
        tx_month_clock = tx
    else:
        after = F.col("_transaction_utc") > F.col("_referral_utc")
        before = F.col("_transaction_utc") < F.col("_referral_utc")
        tx_month_clock = localize_instant(F.col("_transaction_utc"), F.col("timezone_homeclub"))
    same_month = (F.year(tx_month_clock) == F.year(referral_at)) & (F.month(tx_month_clock) == F.month(referral_at))
    return {
        "has_reward": _two_valued(F.col("reward_days") > 0),
        "is_successful": _two_valued(F.col("description") == F.lit(SUCCESSFUL)),
        "is_pending_or_failed": _two_valued(F.col("description").isin(*PENDING_OR_FAILED)),
        "has_transaction": F.col("transaction_id").isNotNull(),
        "is_paid": _two_valued(F.col("transaction_status") == F.lit(PAID)),
        "is_new": _two_valued(F.col("transaction_type") == F.lit(NEW)),
        "referrer_active": ~_two_valued(F.col("is_deleted")),
        "reward_granted": _two_valued(F.col("is_reward_granted")),
        "membership_valid": _two_valued(F.col("membership_expired_at") > referral_at),
        "transaction_after_referral": _two_valued(after),
        "same_month": _two_valued(same_month),
        "_before_referral": _two_valued(before),
    }


def rule_conditions(p: dict[str, Column] | None = None) -> list[tuple[str, Column]]:
    """(rule, condition) in evaluation order, over predicate columns or the
    given predicate expressions."""
    p = p or {name: F.col(name) for name in (*PREDICATES, "_before_referral")}
    return [
        ("R1", p["has_reward"] & p["is_successful"] & p["has_transaction"] & p["is_paid"] & p["is_new"]
         & p["referrer_active"] & p["membership_valid"] & p["transaction_after_referral"] & p["same_month"]),
        ("R2", p["is_pending_or_failed"] & ~p["has_reward"]),
        ("R3", p["has_reward"] & ~p["is_successful"]),
        ("R4", p["has_reward"] & ~p["has_transaction"]),
        ("R5", ~p["has_reward"] & p["has_transaction"] & p["is_paid"] & p["transaction_after_referral"]),
        ("R6", p["is_successful"] & ~p["has_reward"]),
        ("R7", p["has_transaction"] & p["_before_referral"]),
    ]


def first_rule(p: dict[str, Column] | None = None) -> Column:
    conditions = rule_conditions(p)
    name, cond = conditions[0]
    expr = F.when(cond, F.lit(name))
    for name, cond in conditions[1:]:
        expr = expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("R8"))


def judge(enriched: DataFrame, mode: str = "compat") -> DataFrame:
    """Add the predicates, ``rule`` and ``is_business_logic_valid`` (never null)."""
    with_preds = enriched.withColumns(predicates(enriched, mode))
    with_rule = with_preds.withColumn("rule", first_rule())
    return with_rule.withColumn("is_business_logic_valid", F.col("rule").isin(*VALID_RULES))
