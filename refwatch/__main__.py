"""Command line: run one audit job over a folder of input tables.

    python -m refwatch report_summary --input /exports/2024-12-31 --format csv --output /audit/summary
    spark-submit --py-files refwatch.zip refwatch/__main__.py referral_report --input /exports/2024-12-31

Jobs are the functions of ``(spark, path)`` listed by ``--list``. The result
is written as Parquet (default) or header CSV to ``--output``, replacing what
is there; without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from refwatch.plans import (
    clean,
    enrich,
    erasure,
    fields,
    incremental,
    keys,
    membership,
    network,
    outlook,
    payments,
    profile,
    quality,
    report,
    review,
    rewards,
    signals,
    state,
    summaries,
)
from refwatch.sources.csv import write_csv_table
from refwatch.streaming import jobs as streaming
from refwatch.streaming import payments as payment_stream

JOBS = {
    fn.__name__: fn
    for fn in (
        report.referral_report, report.referral_report_corrected, report.rule_predicates, report.verdict_reasons,
        report.sequential_ids, report.earned_reward_referrals, report.reward_without_success,
        report.reward_without_transaction, report.paid_but_unrewarded, report.successful_unrewarded,
        report.transaction_before_referral, report.unmatched_rule_referrals, report.shadowed_rule_referrals,
        report.ungranted_reward_audit, report.deleted_referrer_rewards, report.verdict_mode_changes,
        enrich.enriched_referrals, enrich.source_categories, clean.clean_tables, clean.distinct_row_counts,
        state.latest_member_state, state.latest_lead_state, state.referral_log_rollup,
        state.referral_log_rollup_corrected, state.latest_referral_version, state.referrer_state_history,
        summaries.invalid_rate_by_source, summaries.monthly_verdict_trend, summaries.club_verdict_summary,
        summaries.top_referrers, summaries.reward_days_liability, summaries.report_summary,
        summaries.lead_conversion_summary, signals.shared_phone_referrals, signals.referral_bursts,
        signals.referral_payment_lag, signals.approx_lag_quantiles, quality.dangling_key_report,
        quality.duplicate_key_report, quality.transaction_fanout, quality.input_validation,
        quality.audited_report, profile.null_count_profile, profile.distinct_count_profile,
        profile.approx_distinct_profile, profile.table_profile, profile.data_dictionary,
        network.referral_chain_components, network.referral_reach, network.referral_reach_approx, review.audit_sample,
        review.referrer_anomaly_score, incremental.incremental_report_refresh, fields.title_case_names,
        fields.transaction_local_time, fields.reward_days, streaming.streaming_referral_verdicts,
        streaming.streaming_log_rollup, streaming.streaming_monthly_counts, report.report_from_csv,
        membership.lapsed_referrer_rewards, membership.existing_member_referees, membership.member_club_moves,
        network.linked_identities, payments.reward_payment_reconciliation, rewards.member_reward_statement,
        rewards.reward_rule_relaxation, review.referrer_review_queue, erasure.personal_data_erasure,
        keys.join_key_discovery, outlook.pending_referral_outlook, payment_stream.streaming_payment_matching,
    )
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="refwatch", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--input", help="folder holding the seven input tables")
    parser.add_argument("--output", help="where to write the job's result")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.input:
        parser.error("give a known job and --input")
    spark = SparkSession.builder.appName(f"refwatch {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.input)
    if args.output is None:
        result.show(20, truncate=False)
    elif args.format == "csv":
        write_csv_table(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
