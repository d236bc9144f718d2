"""SQL statements (DuckDB dialect) that state what the membership, payment and reward jobs return."""

from __future__ import annotations

from refwatch.plans.audit_sql import AUDIT_PREFIX, CLEAN_PREFIX
from refwatch.plans.rewards import WAIVABLE

TIMES = """
times AS (SELECT user_log_id, max(logged_at) AS logged_at FROM user_log_times WHERE logged_at IS NOT NULL GROUP BY 1)
"""

LAPSED_REFERRER_REWARDS_SQL = AUDIT_PREFIX.rstrip() + "," + TIMES + """
SELECT a.referral_details_id, a.referral_id, a.referrer_id, a.reward_days AS num_reward_days, a.referral_at, s.expiry_then,
       a.membership_expired_at AS expiry_now
FROM audited a, LATERAL (
  SELECT u.membership_expired_at AS expiry_then
  FROM c_ul u JOIN times t ON t.user_log_id = u.id
  WHERE u.user_id = a.referrer_id AND u.membership_expired_at IS NOT NULL AND t.logged_at <= a.referral_utc
  ORDER BY t.logged_at DESC, u.id DESC LIMIT 1) s
WHERE a.rule = 'R1' AND s.expiry_then <= a.referral_at
"""

EXISTING_MEMBER_REFEREES_SQL = AUDIT_PREFIX.rstrip() + "," + TIMES + """
SELECT a.referral_details_id, a.referral_id, a.referrer_id, a.referee_id, m.member_since, a.description AS referral_status,
       a.reward_days AS num_reward_days, a.is_business_logic_valid
FROM audited a JOIN (
  SELECT u.user_id, min(t.logged_at) AS member_since FROM user_logs u JOIN times t ON t.user_log_id = u.id GROUP BY 1) m
ON m.user_id = a.referee_id AND m.member_since < a.referral_utc
"""

MEMBER_CLUB_MOVES_SQL = CLEAN_PREFIX.rstrip() + "," + TIMES + """,
clubs AS (
  SELECT u.user_id, u.id AS user_log_id, t.logged_at AS moved_at, u.homeclub AS to_club,
         lag(u.homeclub) OVER (PARTITION BY u.user_id ORDER BY t.logged_at, u.id) AS from_club
  FROM c_ul u JOIN times t ON t.user_log_id = u.id WHERE u.homeclub IS NOT NULL),
made AS (SELECT DISTINCT referrer_id, referral_id, referral_at FROM user_referrals)
SELECT c.user_id, c.user_log_id, c.moved_at, c.from_club, c.to_club, m.referral_id, m.referral_at
FROM clubs c LEFT JOIN made m ON m.referrer_id = c.user_id
  AND m.referral_at BETWEEN c.moved_at - INTERVAL 720 HOUR AND c.moved_at + INTERVAL 720 HOUR
WHERE c.from_club != c.to_club
"""

REWARD_PAYMENT_RECONCILIATION_SQL = CLEAN_PREFIX + """
SELECT user_referral_id, source_transaction_id, count(*) AS grants, min(created_at) AS first_granted_at,
       CASE WHEN user_referral_id NOT IN (SELECT referral_id FROM user_referrals) THEN 'unknown_referral'
            WHEN source_transaction_id IS NULL THEN 'no_payment'
            WHEN EXISTS (SELECT 1 FROM user_referrals r WHERE r.referral_id = c_rl.user_referral_id
                         AND r.transaction_id = c_rl.source_transaction_id) THEN 'same_payment'
            ELSE 'other_payment' END AS outcome,
       EXISTS (SELECT 1 FROM c_pt WHERE c_pt.transaction_id = c_rl.source_transaction_id AND transaction_status = 'Paid') AS is_paid
FROM c_rl WHERE is_reward_granted GROUP BY user_referral_id, source_transaction_id
"""

MEMBER_REWARD_STATEMENT_SQL = AUDIT_PREFIX.rstrip() + """,
earned AS (
  SELECT referrer_id, referral_id, min(referral_at) AS referral_at, max(reward_days) AS reward_days, bool_or(reward_granted) AS granted
  FROM audited WHERE rule = 'R1' GROUP BY 1, 2)
SELECT referrer_id, row_number() OVER w AS entry, referral_id, referral_at, reward_days, granted AS is_reward_granted,
       sum(reward_days) OVER w AS total_days, sum(CASE WHEN granted THEN 0 ELSE reward_days END) OVER w AS open_days
FROM earned WINDOW w AS (PARTITION BY referrer_id ORDER BY referral_at, referral_id ROWS UNBOUNDED PRECEDING)
"""

REWARD_RULE_RELAXATION_SQL = AUDIT_PREFIX.rstrip() + f""",
sets AS (SELECT range AS s FROM range({1 << len(WAIVABLE)}))
SELECT concat_ws(',', {', '.join(f"CASE WHEN s & {1 << at} != 0 THEN '{c}' END" for at, c in enumerate(WAIVABLE))}) AS waived,
       count(reward_days) AS rewards, coalesce(sum(reward_days), 0) AS reward_days
FROM sets LEFT JOIN audited ON has_reward AND {' AND '.join(f"({c} OR s & {1 << at} != 0)" for at, c in enumerate(WAIVABLE))}
GROUP BY s
"""

PERSONAL_DATA_ERASURE_SQL = CLEAN_PREFIX + """
SELECT m.user_id,
       (SELECT count(*) FROM user_logs u WHERE u.user_id = m.user_id AND coalesce(u.name, u.phone_number) IS NOT NULL) AS snapshots,
       (SELECT count(*) FROM user_referrals r WHERE r.referee_id = m.user_id AND coalesce(r.referee_name, r.referee_phone) IS NOT NULL) AS referrals
FROM m_state m WHERE m.is_deleted
"""

STREAMING_PAYMENT_MATCHING_SQL = """
SELECT r.referral_id, r.transaction_id, min(r.referral_at) AS referral_at, min(p.transaction_at) AS paid_at
FROM user_referrals r LEFT JOIN paid_transactions p ON p.transaction_id = r.transaction_id AND lower(p.transaction_status) = 'paid'
WHERE r.transaction_id IS NOT NULL GROUP BY 1, 2
"""
