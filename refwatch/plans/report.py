"""The referral audit report and the queries that read it.

``audit`` builds one numbered frame holding, per report row, the enriched
values, the eleven predicates, the first matching rule and the verdict. The
frame is numbered 101, 102, ... in input order: the stored order of each
distinct referral row's first copy, then the stored order of the
transactions it fans out to. Every report-level query selects from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.functions.time import DEFAULT_ZONE, localize_instant
from refwatch.operators.numbering import number_rows
from refwatch.plans.clean import clean_referrals
from refwatch.plans.enrich import COMPAT, CORRECTED, enrich
from refwatch.plans.rules import PREDICATES, VALID_RULES, first_rule, judge, predicates
from refwatch.schemas import REPORT, REPORT_COLUMNS
from refwatch.session import drop_table, stable_output, store_table
from refwatch.sources.csv import read_csv_table, read_csv_tables, write_csv_table
from refwatch.sources.tables import POS, AuditTables, read_tables

FIRST_ID = 101

# Tables whose text exports are parsed once and stored: the audit reads referrals several times, and joins
# the others without moving the referrals where it knows that they are small.
READ_OFTEN = ("user_referrals", "user_referral_statuses", "referral_rewards")

# Report column -> enriched column it is taken from, where the names differ.
REPORT_RENAMES = {
    "referrer_name": "name",
    "referrer_phone_number": "phone_number",
    "referrer_homeclub": "homeclub",
    "referral_status": "description",
    "num_reward_days": "reward_days",
    "reward_granted_at": "log_created_at",
}


def shown(*columns: str) -> list[Column]:
    """Report columns, taken from the enriched columns that hold them."""
    return [F.col(REPORT_RENAMES.get(c, c)).alias(c) for c in columns]


def report_view(audited: DataFrame) -> DataFrame:
    """The 22 report columns, in report order."""
    return audited.select(*shown(*REPORT_COLUMNS))


def audit(tables: AuditTables, columns: Sequence[str] | None = None, mode: str = COMPAT) -> DataFrame:
    """Numbered report rows: ``referral_details_id`` and the given ``columns`` (default: all) of the judged referrals.

    Rows are stored once to number them, so only the columns that a job names are written. Report columns may
    be named as in the report; ``shown`` gives them their report names.
    """
    judged = judge(enrich(tables, mode, in_order=True), mode)
    needed = None
    if columns is not None:
        needed = list(dict.fromkeys(REPORT_RENAMES.get(c, c) for c in columns if c != "referral_details_id"))
        judged = judged.select(*needed, POS, "_tx_pos")
    return number_rows(
        judged, [F.col(POS), F.col("_tx_pos")], id_col="referral_details_id", start=FIRST_ID, columns=needed, in_order=True
    )


def report_of(tables: AuditTables, mode: str = COMPAT) -> DataFrame:
    return report_view(audit(tables, REPORT_COLUMNS, mode))


def report_rows(tables: AuditTables, mode: str = COMPAT) -> DataFrame:
    """The report's rows without their numbers, for jobs that only aggregate
    them: no materialisation and no numbering pass."""
    judged = judge(enrich(tables, mode), mode)
    return judged.select(*shown(*[c for c in REPORT_COLUMNS if c != "referral_details_id"]))


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as header CSV at ``path``, replacing earlier output.

    A numbered report comes in the order of its ids, and its files keep that order.
    """
    write_csv_table(report, path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back with the report schema."""
    return read_csv_table(spark, path, REPORT, null_tokens=("",))  # only an empty cell was a null


def referral_report(spark: SparkSession, path: str) -> DataFrame:
    """Flagship audit report; written as CSV when an output folder is configured.

    The written folder is replaced on every run, so a rerun after a stop leaves
    exactly one copy of the same report.
    """
    report = report_of(read_tables(spark, path), COMPAT)
    target = stable_output(spark, "referral_report")
    if target is not None:
        write_report(report, target)
    return report


def report_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The audit report over CSV exports ``{path}/{table}.csv`` of the seven tables, written as CSV like any report."""
    tables, folders = read_csv_tables(spark, path), []
    for name in READ_OFTEN:
        stored, folder = store_table(tables.get(name))
        tables = tables.with_table(name, stored)
        folders.append(folder)
    report = report_of(tables)  # its rows are stored, so the tables aren't read again
    for folder in folders:
        drop_table(spark, folder)
    target = stable_output(spark, "report_from_csv")
    if target is not None:
        write_report(report, target)
    return report


def referral_report_corrected(spark: SparkSession, path: str) -> DataFrame:
    """The report with the two time defects removed (see ``enrich`` and ``rules``)."""
    report = report_of(read_tables(spark, path), CORRECTED)
    target = stable_output(spark, "referral_report_corrected")
    if target is not None:
        write_report(report, target)
    return report


def report_csv_export(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the report as CSV and return it as read back with the report schema."""
    target = out or stable_output(spark, "report_csv_export")
    report = report_of(read_tables(spark, path), COMPAT)
    if target is None:
        raise ValueError("report_csv_export needs an output folder")
    write_report(report, target)
    return read_report(spark, target)


def sequential_ids(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned referrals numbered gap-free from 101 in stored order."""
    refs = clean_referrals(read_tables(spark, path).user_referrals)
    numbered = number_rows(refs, [F.col(POS)], id_col="referral_details_id", start=FIRST_ID)
    return numbered.select("referral_details_id", "referral_id", "updated_at")


def rule_predicates(spark: SparkSession, path: str) -> DataFrame:
    return audit(read_tables(spark, path), PREDICATES).select("referral_details_id", *PREDICATES)


def verdicts_of(tables: AuditTables) -> DataFrame:
    """Each report row's deciding rule and verdict."""
    columns = ("referral_details_id", "referral_id", "rule", "is_business_logic_valid")
    return audit(tables, columns).select(*columns)


def verdict_reasons(spark: SparkSession, path: str) -> DataFrame:
    return verdicts_of(read_tables(spark, path))


RULE_LIST_COLUMNS = (
    "referral_details_id", "referral_id", "referrer_id", "referral_status", "num_reward_days", "transaction_id",
    "transaction_status", "is_business_logic_valid",
)


def rows_by_rule(tables: AuditTables, rule: str) -> DataFrame:
    audited = audit(tables, (*RULE_LIST_COLUMNS, "rule"))
    return audited.filter(F.col("rule") == rule).select(*shown(*RULE_LIST_COLUMNS))


def earned_reward_referrals(spark: SparkSession, path: str) -> DataFrame:
    """R1: reward earned (successful, paid new purchase after the referral in the same month, active, valid)."""
    return rows_by_rule(read_tables(spark, path), "R1")


def reward_without_success(spark: SparkSession, path: str) -> DataFrame:
    """R3: a reward although the referral did not succeed."""
    return rows_by_rule(read_tables(spark, path), "R3")


def reward_without_transaction(spark: SparkSession, path: str) -> DataFrame:
    """R4: successful rewarded referrals naming no transaction."""
    return rows_by_rule(read_tables(spark, path), "R4")


def paid_but_unrewarded(spark: SparkSession, path: str) -> DataFrame:
    """R5: paid after the referral, no reward, status neither pending nor failed."""
    return rows_by_rule(read_tables(spark, path), "R5")


def successful_unrewarded(spark: SparkSession, path: str) -> DataFrame:
    """R6: successful without a reward, not caught earlier."""
    return rows_by_rule(read_tables(spark, path), "R6")


def transaction_before_referral(spark: SparkSession, path: str) -> DataFrame:
    """R7: the transaction precedes the referral."""
    return rows_by_rule(read_tables(spark, path), "R7")


def unmatched_rule_referrals(spark: SparkSession, path: str) -> DataFrame:
    """R8: no rule explains the referral."""
    return rows_by_rule(read_tables(spark, path), "R8")


def shadowed_rule_referrals(spark: SparkSession, path: str) -> DataFrame:
    """Valid by R2 although R5's or R7's fraud condition also holds."""
    audited = audit(read_tables(spark, path), (
        "referral_id", "description", "transaction_id", "rule", "has_transaction", "is_paid", "transaction_after_referral", "_before_referral",
    ))
    meets_r5 = F.col("has_transaction") & F.col("is_paid") & F.col("transaction_after_referral")
    meets_r7 = F.col("has_transaction") & F.col("_before_referral")
    return (
        audited.filter(F.col("rule") == "R2")
        .withColumns({"meets_r5": meets_r5, "meets_r7": meets_r7})
        .filter(F.col("meets_r5") | F.col("meets_r7"))
        .select(
            "referral_details_id", "referral_id", F.col("description").alias("referral_status"), "transaction_id",
            "meets_r5", "meets_r7",
        )
    )


def ungranted_reward_audit(spark: SparkSession, path: str) -> DataFrame:
    """Valid by R1 although no log event ever granted the reward."""
    columns = ("referral_details_id", "referral_id", "referrer_id", "num_reward_days", "reward_granted_at")
    audited = audit(read_tables(spark, path), (*columns, "rule", "reward_granted"))
    return audited.filter((F.col("rule") == "R1") & ~F.col("reward_granted")).select(*shown(*columns))


def deleted_referrer_rewards(spark: SparkSession, path: str) -> DataFrame:
    """Rewarded referrals whose referrer's latest member state is deleted."""
    columns = (
        "referral_details_id", "referral_id", "referrer_id", "num_reward_days", "referral_status", "is_business_logic_valid",
    )
    audited = audit(read_tables(spark, path), (*columns, "is_deleted"))
    # A matched referrer has a non-null member id; unmatched ones were filled with false.
    rewarded_deleted = (F.col("reward_days") > 0) & F.col("is_deleted")
    return audited.filter(rewarded_deleted).select(*shown(*columns))


def verdict_mode_changes_of(tables: AuditTables) -> DataFrame:
    """Report rows whose deciding rule differs once the two time defects are
    corrected, with both rules, verdicts and transaction times.

    Both rule sets are evaluated over one enriched plan (the corrected
    predicates need only the true instants it carries), so the rows and their
    numbering are the report's own.
    """
    enriched = enrich(tables, COMPAT, in_order=True)
    compat = first_rule(predicates(enriched, COMPAT))
    corrected = first_rule(predicates(enriched, CORRECTED))
    zone_tx = F.coalesce(F.col("timezone_transaction"), F.lit(DEFAULT_ZONE))
    ruled = enriched.withColumns({
        "rule": compat,
        "corrected_rule": corrected,
        "corrected_transaction_at": localize_instant(F.col("_transaction_utc"), zone_tx),
    })
    numbered = number_rows(
        ruled, [F.col(POS), F.col("_tx_pos")], id_col="referral_details_id", start=FIRST_ID, in_order=True
    )
    return numbered.filter(F.col("rule") != F.col("corrected_rule")).select(
        "referral_details_id", "referral_id", "rule", "corrected_rule",
        F.col("rule").isin(*VALID_RULES).alias("is_business_logic_valid"),
        F.col("corrected_rule").isin(*VALID_RULES).alias("corrected_is_valid"),
        "transaction_at", "corrected_transaction_at",
    )


def verdict_mode_changes(spark: SparkSession, path: str) -> DataFrame:
    """Which report rows change their deciding rule when time is handled correctly."""
    return verdict_mode_changes_of(read_tables(spark, path))
