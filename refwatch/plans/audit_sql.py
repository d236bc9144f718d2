"""SQL statements (DuckDB dialect) that state what the cleaning, state and audit jobs return.

Each constant states, over views named after the seven input tables, what
one query returns. The tests compare the Spark jobs with them. Stored order
is the scan order of each view, ``row_number() OVER ()``.
"""

from __future__ import annotations


def _title(col: str) -> str:
    """Title case: upper-case the first letter of each run of letters."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({col}, '\\p{{L}}+|\\P{{L}}+'), "
        f"lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


CLEAN_CTES = f"""
ur_raw AS (SELECT *, row_number() OVER () AS _pos FROM user_referrals),
c_ur AS (
  SELECT referral_at, referral_id, referee_id, {_title('referee_name')} AS referee_name, referee_phone,
         referral_reward_id, referral_source, referrer_id, transaction_id, updated_at, user_referral_status_id,
         min(_pos) AS _pos
  FROM ur_raw GROUP BY ALL),
c_st AS (SELECT id, description, created_at FROM user_referral_statuses GROUP BY ALL),
c_rw AS (SELECT id, reward_value, created_at, reward_type FROM referral_rewards GROUP BY ALL),
ul_raw AS (SELECT *, row_number() OVER () AS _pos FROM user_logs),
ul_d AS (
  SELECT id, user_id, {_title('name')} AS name, phone_number, homeclub, timezone_homeclub,
         membership_expired_date, is_deleted, min(_pos) AS _pos
  FROM ul_raw GROUP BY ALL),
c_ul AS (
  SELECT id, user_id, name, phone_number, homeclub, timezone_homeclub,
         coalesce(timezone(timezone_homeclub, timezone('UTC', CAST(membership_expired_date AS TIMESTAMP))),
                  CAST(membership_expired_date AS TIMESTAMP)) AS membership_expired_at,
         is_deleted, _pos
  FROM ul_d),
pt_raw AS (SELECT *, row_number() OVER () AS _pos FROM paid_transactions),
pt_d AS (
  SELECT transaction_id, {_title('transaction_status')} AS transaction_status, transaction_at,
         transaction_location, timezone_transaction, {_title('transaction_type')} AS transaction_type,
         min(_pos) AS _pos
  FROM pt_raw GROUP BY ALL),
c_pt AS (
  SELECT transaction_id, transaction_status,
         coalesce(timezone(timezone_transaction, transaction_at), timezone('UTC', transaction_at)) AS transaction_at,
         transaction_location, timezone_transaction, transaction_type, transaction_at AS transaction_utc, _pos
  FROM pt_d),
ll_raw AS (SELECT *, row_number() OVER () AS _pos FROM lead_log),
ll_d AS (
  SELECT id, lead_id, source_category, created_at, preferred_location, timezone_location, current_status,
         min(_pos) AS _pos
  FROM ll_raw GROUP BY ALL),
c_ll AS (
  SELECT id, lead_id, source_category,
         coalesce(timezone(timezone_location, created_at), timezone('UTC', created_at)) AS created_at,
         preferred_location, timezone_location, current_status, _pos
  FROM ll_d),
rl_raw AS (SELECT *, row_number() OVER () AS _pos FROM user_referral_logs),
c_rl AS (
  SELECT id, user_referral_id, source_transaction_id, created_at, is_reward_granted, min(_pos) AS _pos
  FROM rl_raw GROUP BY ALL)
"""


def _latest(col: str, order: str) -> str:
    return f"last({col} ORDER BY {order}) FILTER (WHERE {col} IS NOT NULL) AS {col}"


_MEMBER_ORDER = "membership_expired_at IS NULL, membership_expired_at, _pos"
_LEAD_ORDER = "created_at IS NULL, created_at, _pos"

STATE_CTES = f"""
m_state AS (
  SELECT user_id, {', '.join(_latest(c, _MEMBER_ORDER) for c in (
      'id', 'name', 'phone_number', 'homeclub', 'timezone_homeclub', 'membership_expired_at', 'is_deleted'))}
  FROM c_ul WHERE user_id IS NOT NULL GROUP BY user_id),
l_state AS (
  SELECT lead_id, {', '.join(_latest(c, _LEAD_ORDER) for c in (
      'id', 'source_category', 'created_at', 'preferred_location', 'timezone_location', 'current_status'))}
  FROM c_ll WHERE lead_id IS NOT NULL GROUP BY lead_id),
rollup_file AS (
  SELECT user_referral_id,
         last(created_at ORDER BY _pos) FILTER (WHERE created_at IS NOT NULL) AS created_at,
         coalesce(bool_or(is_reward_granted), false) AS is_reward_granted
  FROM c_rl WHERE user_referral_id IS NOT NULL GROUP BY user_referral_id),
rollup_time AS (
  SELECT user_referral_id, max(created_at) AS created_at,
         coalesce(bool_or(is_reward_granted), false) AS is_reward_granted
  FROM user_referral_logs WHERE user_referral_id IS NOT NULL GROUP BY user_referral_id)
"""

_REWARD_DAYS = "try_cast(regexp_extract(w.reward_value, '([0-9]+)', 1) AS DOUBLE)"


def _audit_ctes(mode: str) -> str:
    rollup = "rollup_file" if mode == "compat" else "rollup_time"
    if mode == "compat":
        tx_shown = "timezone(zone_tx, timezone('UTC', transaction_local))"
        after = "transaction_at > referral_at"
        before = "transaction_at < referral_at"
        tx_clock = "transaction_at"
    else:
        tx_shown = "timezone(zone_tx, transaction_utc)"
        after = "transaction_utc > referral_utc"
        before = "transaction_utc < referral_utc"
        tx_clock = "timezone(timezone_homeclub, transaction_utc)"
    return f"""
joined AS (
  SELECT r.*, s.description, w.reward_value, w.reward_type, {_REWARD_DAYS} AS reward_days,
         m.name, m.phone_number, m.homeclub, m.timezone_homeclub, m.membership_expired_at, m.is_deleted,
         t.transaction_status, t.transaction_at AS transaction_local, t.transaction_location,
         t.transaction_type, t.timezone_transaction, t.transaction_utc, t._pos AS _tx_pos,
         g.created_at AS log_utc, g.is_reward_granted AS granted, l.source_category,
         coalesce(m.timezone_homeclub, 'Asia/Jakarta') AS zone_home,
         coalesce(t.timezone_transaction, 'Asia/Jakarta') AS zone_tx
  FROM c_ur r
  LEFT JOIN c_st s ON r.user_referral_status_id = s.id
  LEFT JOIN c_rw w ON r.referral_reward_id = w.id
  LEFT JOIN m_state m ON r.referrer_id = m.user_id
  LEFT JOIN c_pt t ON r.transaction_id = t.transaction_id
  LEFT JOIN {rollup} g ON r.referral_id = g.user_referral_id
  LEFT JOIN l_state l ON r.referee_id = l.lead_id),
enriched AS (
  SELECT referral_id,
         timezone(zone_home, referral_at) AS referral_at,
         timezone(zone_home, updated_at) AS updated_at,
         referral_source,
         CASE WHEN referral_source = 'User Sign Up' THEN 'Online'
              WHEN referral_source = 'Draft Transaction' THEN 'Offline'
              WHEN referral_source = 'Lead' THEN coalesce(source_category, 'Unknown')
              ELSE 'Unknown' END AS referral_source_category,
         referrer_id, name, phone_number, homeclub, zone_home AS timezone_homeclub, membership_expired_at,
         coalesce(is_deleted, false) AS is_deleted, referee_id, referee_name, referee_phone, description,
         reward_days, transaction_id, transaction_status, {tx_shown} AS transaction_at, transaction_location,
         transaction_type, zone_tx AS timezone_transaction,
         timezone(zone_home, log_utc) AS log_created_at,
         coalesce(granted, false) AS is_reward_granted,
         referral_at AS referral_utc, transaction_utc, _pos, _tx_pos
  FROM joined),
preds AS (
  SELECT *,
         coalesce(reward_days > 0, false) AS has_reward,
         coalesce(description = 'Berhasil', false) AS is_successful,
         coalesce(description IN ('Menunggu', 'Tidak Berhasil'), false) AS is_pending_or_failed,
         transaction_id IS NOT NULL AS has_transaction,
         coalesce(transaction_status = 'Paid', false) AS is_paid,
         coalesce(transaction_type = 'New', false) AS is_new,
         NOT coalesce(is_deleted, false) AS referrer_active,
         coalesce(is_reward_granted, false) AS reward_granted,
         coalesce(membership_expired_at > referral_at, false) AS membership_valid,
         coalesce({after}, false) AS transaction_after_referral,
         coalesce(year({tx_clock}) = year(referral_at) AND month({tx_clock}) = month(referral_at), false)
           AS same_month,
         coalesce({before}, false) AS before_referral
  FROM enriched),
ruled AS (
  SELECT *,
         CASE
           WHEN has_reward AND is_successful AND has_transaction AND is_paid AND is_new AND referrer_active
                AND membership_valid AND transaction_after_referral AND same_month THEN 'R1'
           WHEN is_pending_or_failed AND NOT has_reward THEN 'R2'
           WHEN has_reward AND NOT is_successful THEN 'R3'
           WHEN has_reward AND NOT has_transaction THEN 'R4'
           WHEN NOT has_reward AND has_transaction AND is_paid AND transaction_after_referral THEN 'R5'
           WHEN is_successful AND NOT has_reward THEN 'R6'
           WHEN has_transaction AND before_referral THEN 'R7'
           ELSE 'R8' END AS rule
  FROM preds),
audited AS (
  SELECT CAST(100 + row_number() OVER (ORDER BY _pos, _tx_pos NULLS FIRST) AS BIGINT) AS referral_details_id,
         *, rule IN ('R1', 'R2') AS is_business_logic_valid
  FROM ruled)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"


AUDIT_PREFIX = _with(CLEAN_CTES, STATE_CTES, _audit_ctes("compat"))
AUDIT_CORRECTED_PREFIX = _with(CLEAN_CTES, STATE_CTES, _audit_ctes("corrected"))
CLEAN_PREFIX = _with(CLEAN_CTES, STATE_CTES)

REPORT_SELECT = """
SELECT referral_details_id, referral_id, referral_source, referral_source_category, referral_at, referrer_id,
       name AS referrer_name, phone_number AS referrer_phone_number, homeclub AS referrer_homeclub, referee_id,
       referee_name, referee_phone, description AS referral_status, reward_days AS num_reward_days,
       transaction_id, transaction_status, transaction_at, transaction_location, transaction_type, updated_at,
       log_created_at AS reward_granted_at, is_business_logic_valid
FROM audited
"""

REFERRAL_REPORT_SQL = AUDIT_PREFIX + REPORT_SELECT
REFERRAL_REPORT_CORRECTED_SQL = AUDIT_CORRECTED_PREFIX + REPORT_SELECT

ENRICHED_REFERRALS_SQL = AUDIT_PREFIX + """
SELECT referral_id, referral_at, updated_at, referral_source, referral_source_category, referrer_id, name,
       phone_number, homeclub, timezone_homeclub, membership_expired_at, is_deleted, referee_id, referee_name,
       referee_phone, description, reward_days, transaction_id, transaction_status, transaction_at,
       transaction_location, transaction_type, timezone_transaction, log_created_at, is_reward_granted
FROM enriched
"""

RULE_PREDICATES_SQL = AUDIT_PREFIX + """
SELECT referral_details_id, has_reward, is_successful, is_pending_or_failed, has_transaction, is_paid, is_new,
       referrer_active, reward_granted, membership_valid, transaction_after_referral, same_month
FROM audited
"""

VERDICT_REASONS_SQL = AUDIT_PREFIX + """
SELECT referral_details_id, referral_id, rule, is_business_logic_valid FROM audited
"""


def _rule_rows(rule: str) -> str:
    return AUDIT_PREFIX + f"""
SELECT referral_details_id, referral_id, referrer_id, description AS referral_status,
       reward_days AS num_reward_days, transaction_id, transaction_status, is_business_logic_valid
FROM audited WHERE rule = '{rule}'
"""


EARNED_REWARD_REFERRALS_SQL = _rule_rows("R1")
REWARD_WITHOUT_SUCCESS_SQL = _rule_rows("R3")
REWARD_WITHOUT_TRANSACTION_SQL = _rule_rows("R4")
PAID_BUT_UNREWARDED_SQL = _rule_rows("R5")
SUCCESSFUL_UNREWARDED_SQL = _rule_rows("R6")
TRANSACTION_BEFORE_REFERRAL_SQL = _rule_rows("R7")
UNMATCHED_RULE_REFERRALS_SQL = _rule_rows("R8")

SHADOWED_RULE_REFERRALS_SQL = AUDIT_PREFIX + """
SELECT referral_details_id, referral_id, description AS referral_status, transaction_id,
       has_transaction AND is_paid AND transaction_after_referral AS meets_r5,
       has_transaction AND before_referral AS meets_r7
FROM audited
WHERE rule = 'R2' AND ((has_transaction AND is_paid AND transaction_after_referral)
                       OR (has_transaction AND before_referral))
"""

UNGRANTED_REWARD_AUDIT_SQL = AUDIT_PREFIX + """
SELECT referral_details_id, referral_id, referrer_id, reward_days AS num_reward_days,
       log_created_at AS reward_granted_at
FROM audited WHERE rule = 'R1' AND NOT reward_granted
"""

DELETED_REFERRER_REWARDS_SQL = AUDIT_PREFIX + """
SELECT referral_details_id, referral_id, referrer_id, reward_days AS num_reward_days,
       description AS referral_status, is_business_logic_valid
FROM audited WHERE reward_days > 0 AND is_deleted
"""

# Cleaning and state ----------------------------------------------------------------

CLEAN_USER_REFERRALS_SQL = CLEAN_PREFIX + """
SELECT referral_at, referral_id, referee_id, referee_name, referee_phone, referral_reward_id, referral_source,
       referrer_id, transaction_id, updated_at, user_referral_status_id FROM c_ur
"""

CLEAN_PAID_TRANSACTIONS_SQL = CLEAN_PREFIX + """
SELECT transaction_id, transaction_status, transaction_at, transaction_location, timezone_transaction,
       transaction_type FROM c_pt
"""

CLEAN_USER_LOGS_SQL = CLEAN_PREFIX + """
SELECT id, user_id, name, phone_number, homeclub, timezone_homeclub, membership_expired_at, is_deleted FROM c_ul
"""

CLEAN_LEAD_LOG_SQL = CLEAN_PREFIX + """
SELECT id, lead_id, source_category, created_at, preferred_location, timezone_location, current_status FROM c_ll
"""

CLEAN_USER_REFERRAL_LOGS_SQL = CLEAN_PREFIX + """
SELECT id, user_referral_id, source_transaction_id, created_at, is_reward_granted FROM c_rl
"""

LATEST_MEMBER_STATE_SQL = CLEAN_PREFIX + """
SELECT user_id, id, name, phone_number, homeclub, timezone_homeclub, membership_expired_at, is_deleted FROM m_state
"""

LATEST_LEAD_STATE_SQL = CLEAN_PREFIX + """
SELECT lead_id, id, source_category, created_at, preferred_location, timezone_location, current_status FROM l_state
"""

REFERRAL_LOG_ROLLUP_SQL = CLEAN_PREFIX + "SELECT user_referral_id, created_at, is_reward_granted FROM rollup_file\n"
REFERRAL_LOG_ROLLUP_CORRECTED_SQL = (
    CLEAN_PREFIX + "SELECT user_referral_id, created_at, is_reward_granted FROM rollup_time\n"
)

SEQUENTIAL_IDS_SQL = CLEAN_PREFIX + """
SELECT CAST(100 + row_number() OVER (ORDER BY _pos) AS BIGINT) AS referral_details_id, referral_id, updated_at
FROM c_ur
"""

JOIN_REFERRAL_STATUS_SQL = CLEAN_PREFIX + """
SELECT r.referral_id, r.updated_at, r.user_referral_status_id, s.description
FROM c_ur r LEFT JOIN c_st s ON r.user_referral_status_id = s.id
"""

JOIN_REFERRAL_REWARD_SQL = CLEAN_PREFIX + f"""
SELECT r.referral_id, r.updated_at, r.referral_reward_id, w.reward_value, w.reward_type, {_REWARD_DAYS} AS reward_days
FROM c_ur r LEFT JOIN c_rw w ON r.referral_reward_id = w.id
"""

JOIN_REFERRER_SQL = CLEAN_PREFIX + """
SELECT r.referral_id, r.updated_at, r.referrer_id, m.name, m.phone_number, m.homeclub, m.timezone_homeclub,
       m.membership_expired_at, m.is_deleted
FROM c_ur r LEFT JOIN m_state m ON r.referrer_id = m.user_id
"""

JOIN_TRANSACTION_SQL = CLEAN_PREFIX + """
SELECT r.referral_id, r.updated_at, r.transaction_id, t.transaction_status, t.transaction_at,
       t.transaction_location, t.transaction_type, t.timezone_transaction
FROM c_ur r LEFT JOIN c_pt t ON r.transaction_id = t.transaction_id
"""

JOIN_REWARD_LOG_SQL = CLEAN_PREFIX + """
SELECT r.referral_id, r.updated_at, g.created_at AS log_created_at, g.is_reward_granted
FROM c_ur r LEFT JOIN rollup_file g ON r.referral_id = g.user_referral_id
"""

JOIN_LEAD_CATEGORY_SQL = CLEAN_PREFIX + """
SELECT r.referral_id, r.updated_at, r.referee_id, l.source_category
FROM c_ur r LEFT JOIN l_state l ON r.referee_id = l.lead_id
"""

SOURCE_CATEGORY_SQL = CLEAN_PREFIX + """
SELECT r.referral_id, r.referral_source, r.referee_id,
       CASE WHEN r.referral_source = 'User Sign Up' THEN 'Online'
            WHEN r.referral_source = 'Draft Transaction' THEN 'Offline'
            WHEN r.referral_source = 'Lead' THEN coalesce(l.source_category, 'Unknown')
            ELSE 'Unknown' END AS referral_source_category
FROM c_ur r LEFT JOIN l_state l ON r.referee_id = l.lead_id
"""

REWARD_DAYS_SQL = CLEAN_PREFIX + f"""
SELECT w.id, w.reward_value, w.reward_type, {_REWARD_DAYS} AS reward_days FROM c_rw w
"""

TITLE_CASE_NAMES_SQL = f"""
SELECT DISTINCT referee_name AS original, {_title('referee_name')} AS titled
FROM user_referrals WHERE referee_name IS NOT NULL
"""

TRANSACTION_LOCAL_TIME_SQL = CLEAN_PREFIX + """
SELECT transaction_id, timezone_transaction, transaction_utc AS transaction_at_utc,
       transaction_at AS local_once,
       timezone(coalesce(timezone_transaction, 'Asia/Jakarta'), timezone('UTC', transaction_at)) AS report_value
FROM c_pt
"""

# Report-level summaries -------------------------------------------------------------

REPORT_PREFIX = AUDIT_PREFIX.rstrip() + ",\nreport AS (" + REPORT_SELECT + ")\n"

INVALID_RATE_BY_SOURCE_SQL = REPORT_PREFIX + """
SELECT referral_source, referral_source_category, count(*) AS referrals,
       count(*) FILTER (WHERE NOT is_business_logic_valid) AS invalid,
       (count(*) FILTER (WHERE NOT is_business_logic_valid)) / count(*) AS invalid_share
FROM report GROUP BY ALL
"""

MONTHLY_VERDICT_TREND_SQL = REPORT_PREFIX + """
SELECT strftime(referral_at, '%Y-%m') AS month, count(*) AS referrals,
       count(*) FILTER (WHERE is_business_logic_valid) AS valid,
       count(*) FILTER (WHERE NOT is_business_logic_valid) AS invalid,
       coalesce(sum(num_reward_days) FILTER (WHERE is_business_logic_valid), 0) AS reward_days_valid,
       coalesce(sum(num_reward_days) FILTER (WHERE NOT is_business_logic_valid), 0) AS reward_days_invalid
FROM report GROUP BY ALL
"""

CLUB_VERDICT_SUMMARY_SQL = REPORT_PREFIX + """
SELECT referrer_homeclub, count(*) AS referrals,
       count(*) FILTER (WHERE NOT is_business_logic_valid) AS invalid,
       count(DISTINCT referrer_id) AS referrers, coalesce(sum(num_reward_days), 0) AS reward_days
FROM report GROUP BY ALL
"""

TOP_REFERRERS_SQL = REPORT_PREFIX + """
SELECT CAST(row_number() OVER (ORDER BY valid_referrals DESC, referrer_id) AS INTEGER) AS rank,
       referrer_id, valid_referrals, invalid_referrals
FROM (SELECT referrer_id, count(*) FILTER (WHERE is_business_logic_valid) AS valid_referrals,
             count(*) FILTER (WHERE NOT is_business_logic_valid) AS invalid_referrals
      FROM report WHERE referrer_id IS NOT NULL GROUP BY referrer_id)
QUALIFY rank <= 100
"""

REWARD_DAYS_LIABILITY_SQL = REPORT_PREFIX + """
SELECT referrer_homeclub, strftime(referral_at, '%Y-%m') AS month, count(*) AS rewarded,
       coalesce(sum(num_reward_days) FILTER (WHERE is_business_logic_valid), 0) AS days_valid,
       coalesce(sum(num_reward_days) FILTER (WHERE NOT is_business_logic_valid), 0) AS days_invalid
FROM report WHERE num_reward_days > 0 GROUP BY ALL
"""

REPORT_SUMMARY_SQL = REPORT_PREFIX + """
SELECT dimension, value, count(*) AS referrals,
       count(*) FILTER (WHERE NOT is_business_logic_valid) AS invalid, sum(num_reward_days) AS reward_days
FROM (
  SELECT 'referral_status' AS dimension, referral_status AS value, is_business_logic_valid, num_reward_days
  FROM report
  UNION ALL SELECT 'referral_source_category', referral_source_category, is_business_logic_valid,
                   num_reward_days FROM report
  UNION ALL SELECT 'referrer_homeclub', referrer_homeclub, is_business_logic_valid, num_reward_days FROM report
  UNION ALL SELECT 'referral_month', strftime(referral_at, '%Y-%m'), is_business_logic_valid, num_reward_days
            FROM report)
GROUP BY ALL
"""

LEAD_CONVERSION_SUMMARY_SQL = CLEAN_PREFIX + """
SELECT l.source_category, l.current_status, s.description, count(*) AS referrals
FROM c_ur r LEFT JOIN l_state l ON r.referee_id = l.lead_id
LEFT JOIN c_st s ON r.user_referral_status_id = s.id
WHERE r.referral_source = 'Lead'
GROUP BY ALL
"""

TRANSACTION_FANOUT_SQL = REPORT_PREFIX + """
SELECT f.referral_id, f.report_rows,
       (SELECT count(*) FROM c_ur u WHERE u.referral_id = f.referral_id) AS referral_rows,
       coalesce((SELECT count(*) FROM c_pt t
                 WHERE t.transaction_id IN (SELECT u.transaction_id FROM c_ur u
                                            WHERE u.referral_id = f.referral_id)), 0) AS transaction_rows
FROM (SELECT referral_id, count(*) AS report_rows FROM report GROUP BY referral_id HAVING count(*) >= 2) f
"""

# Streaming results (their final state equals these batch statements) ----------------

STREAMING_REFERRAL_VERDICTS_SQL = AUDIT_PREFIX + """
SELECT a.referral_id, r.updated_at, a.transaction_id, a.rule, a.is_business_logic_valid
FROM audited a JOIN c_ur r ON a._pos = r._pos
"""

STREAMING_LOG_ROLLUP_SQL = REFERRAL_LOG_ROLLUP_CORRECTED_SQL

STREAMING_MONTHLY_COUNTS_SQL = """
SELECT strftime(timezone('UTC', referral_at), '%Y-%m') AS month, count(*) AS referrals,
       count(DISTINCT referral_id) AS referral_ids
FROM (SELECT DISTINCT * FROM user_referrals) GROUP BY ALL
"""

# Versions, history, signals and quality -----------------------------------------------

LATEST_REFERRAL_VERSION_SQL = CLEAN_PREFIX + """
SELECT referral_id, referral_at, updated_at, user_referral_status_id, referral_reward_id, referrer_id,
       transaction_id, versions
FROM (
  SELECT *, count(*) OVER (PARTITION BY referral_id) AS versions,
         row_number() OVER (PARTITION BY referral_id
                            ORDER BY updated_at IS NOT NULL DESC, updated_at DESC, _pos DESC) AS pick
  FROM c_ur WHERE referral_id IS NOT NULL)
WHERE pick = 1
"""

REFERRER_STATE_HISTORY_SQL = CLEAN_PREFIX + """
SELECT user_id, id, homeclub, timezone_homeclub, membership_expired_at, is_deleted,
       CASE WHEN first THEN '' ELSE concat_ws(',',
            CASE WHEN ch_club THEN 'homeclub' END, CASE WHEN ch_zone THEN 'timezone_homeclub' END,
            CASE WHEN ch_expiry THEN 'membership_expired_at' END, CASE WHEN ch_deleted THEN 'is_deleted' END) END
         AS changed
FROM (
  SELECT *, lag(_pos) OVER w IS NULL AS first,
         homeclub IS DISTINCT FROM lag(homeclub) OVER w AS ch_club,
         timezone_homeclub IS DISTINCT FROM lag(timezone_homeclub) OVER w AS ch_zone,
         membership_expired_at IS DISTINCT FROM lag(membership_expired_at) OVER w AS ch_expiry,
         is_deleted IS DISTINCT FROM lag(is_deleted) OVER w AS ch_deleted
  FROM c_ul WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY membership_expired_at IS NULL, membership_expired_at, _pos))
WHERE first OR ch_club OR ch_zone OR ch_expiry OR ch_deleted
"""

SHARED_PHONE_REFERRALS_SQL = CLEAN_PREFIX + """
SELECT referee_phone, count(DISTINCT referee_id) AS referees, count(*) AS referrals,
       count(DISTINCT referrer_id) AS referrers
FROM c_ur WHERE referee_phone IS NOT NULL AND referee_id IS NOT NULL
GROUP BY referee_phone HAVING count(DISTINCT referee_id) >= 2
"""

REFERRAL_BURSTS_SQL = CLEAN_PREFIX + """
SELECT r.referrer_id,
       CAST(timezone(coalesce(m.timezone_homeclub, 'Asia/Jakarta'), r.referral_at) AS DATE) AS day,
       count(*) AS referrals, count(DISTINCT r.referee_id) AS referees
FROM c_ur r LEFT JOIN m_state m ON r.referrer_id = m.user_id
WHERE r.referrer_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 10
"""

REFERRAL_PAYMENT_LAG_SQL = CLEAN_PREFIX + """
SELECT category AS referral_source_category, count(*) AS pairs, count(*) FILTER (WHERE lag < 0) AS negative,
       min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS mean_lag
FROM (
  SELECT CASE WHEN r.referral_source = 'User Sign Up' THEN 'Online'
              WHEN r.referral_source = 'Draft Transaction' THEN 'Offline'
              WHEN r.referral_source = 'Lead' THEN coalesce(l.source_category, 'Unknown')
              ELSE 'Unknown' END AS category,
         (epoch_us(t.transaction_utc) - epoch_us(r.referral_at)) / 3600000000.0 AS lag
  FROM c_ur r JOIN c_pt t ON r.transaction_id = t.transaction_id
  LEFT JOIN l_state l ON r.referee_id = l.lead_id)
GROUP BY category
"""

DUPLICATE_KEY_REPORT_SQL = CLEAN_PREFIX + """
SELECT 'user_referrals' AS table_name, referral_id AS key_value, count(*) AS distinct_rows
FROM c_ur WHERE referral_id IS NOT NULL GROUP BY referral_id HAVING count(*) >= 2
UNION ALL
SELECT 'paid_transactions', transaction_id, count(*) FROM pt_d
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2
UNION ALL
SELECT 'user_referral_statuses', CAST(id AS VARCHAR), count(*) FROM c_st
WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'referral_rewards', CAST(id AS VARCHAR), count(*) FROM c_rw
WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

DISTINCT_ROW_COUNTS_SQL = CLEAN_PREFIX + """
SELECT 'user_referrals' AS table_name, (SELECT count(*) FROM user_referrals) AS rows,
       (SELECT count(*) FROM c_ur) AS distinct_rows,
       (SELECT count(*) FROM user_referrals) - (SELECT count(*) FROM c_ur) AS removed
UNION ALL SELECT 'user_referral_statuses', (SELECT count(*) FROM user_referral_statuses), (SELECT count(*) FROM c_st),
       (SELECT count(*) FROM user_referral_statuses) - (SELECT count(*) FROM c_st)
UNION ALL SELECT 'referral_rewards', (SELECT count(*) FROM referral_rewards), (SELECT count(*) FROM c_rw),
       (SELECT count(*) FROM referral_rewards) - (SELECT count(*) FROM c_rw)
UNION ALL SELECT 'user_logs', (SELECT count(*) FROM user_logs), (SELECT count(*) FROM ul_d),
       (SELECT count(*) FROM user_logs) - (SELECT count(*) FROM ul_d)
UNION ALL SELECT 'paid_transactions', (SELECT count(*) FROM paid_transactions), (SELECT count(*) FROM pt_d),
       (SELECT count(*) FROM paid_transactions) - (SELECT count(*) FROM pt_d)
UNION ALL SELECT 'user_referral_logs', (SELECT count(*) FROM user_referral_logs), (SELECT count(*) FROM c_rl),
       (SELECT count(*) FROM user_referral_logs) - (SELECT count(*) FROM c_rl)
UNION ALL SELECT 'lead_log', (SELECT count(*) FROM lead_log), (SELECT count(*) FROM ll_d),
       (SELECT count(*) FROM lead_log) - (SELECT count(*) FROM ll_d)
"""


def _per_column(select: str) -> str:
    """One SELECT per column of the seven tables, from their declared schemas."""
    from refwatch.schemas import INPUT_SCHEMAS

    parts = []
    for table, schema in INPUT_SCHEMAS.items():
        for i, field in enumerate(schema.fields):
            parts.append(select.format(table=table, column=field.name, position=i + 1,
                                       data_type=field.dataType.simpleString()))
    return "\nUNION ALL\n".join(parts) + "\n"


NULL_COUNT_PROFILE_SQL = _per_column(
    "SELECT '{table}' AS table_name, '{column}' AS column_name, "
    "count(*) FILTER (WHERE \"{column}\" IS NULL) AS null_count, count(*) AS rows FROM {table}"
)

DISTINCT_COUNT_PROFILE_SQL = _per_column(
    "SELECT '{table}' AS table_name, '{column}' AS column_name, count(DISTINCT \"{column}\") AS distinct_count "
    "FROM {table}"
)

TABLE_PROFILE_SQL = _per_column(
    "SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({position} AS INTEGER) AS position, "
    "'{data_type}' AS data_type, count(*) FILTER (WHERE \"{column}\" IS NULL) AS null_count, "
    "count(DISTINCT \"{column}\") AS distinct_count FROM {table}"
)


def _dangling(relation: str, col: str, table: str, key: str) -> str:
    return (
        f"SELECT '{relation}' AS relation, count(*) FILTER (WHERE r.{col} IS NULL) AS null_keys, "
        f"count(*) FILTER (WHERE r.{col} IN (SELECT {key} FROM {table})) AS matched, "
        f"count(*) FILTER (WHERE r.{col} IS NOT NULL AND r.{col} NOT IN "
        f"(SELECT {key} FROM {table} WHERE {key} IS NOT NULL)) AS dangling FROM c_ur r"
    )


DANGLING_KEY_REPORT_SQL = CLEAN_PREFIX + "\nUNION ALL\n".join([
    _dangling("status", "user_referral_status_id", "user_referral_statuses", "id"),
    _dangling("reward", "referral_reward_id", "referral_rewards", "id"),
    _dangling("referrer", "referrer_id", "user_logs", "user_id"),
    _dangling("transaction", "transaction_id", "paid_transactions", "transaction_id"),
    _dangling("reward_log", "referral_id", "user_referral_logs", "user_referral_id"),
    _dangling("lead", "referee_id", "lead_log", "lead_id"),
]) + "\n"

CLEAN_TABLES_SQL = CLEAN_PREFIX + """
SELECT 'user_referrals' AS table_name, count(*) AS rows FROM c_ur
UNION ALL SELECT 'user_referral_statuses', count(*) FROM c_st
UNION ALL SELECT 'referral_rewards', count(*) FROM c_rw
UNION ALL SELECT 'user_logs', count(*) FROM c_ul
UNION ALL SELECT 'paid_transactions', count(*) FROM c_pt
UNION ALL SELECT 'user_referral_logs', count(*) FROM c_rl
UNION ALL SELECT 'lead_log', count(*) FROM c_ll
"""


def _repeats(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'exact_repeat' AS check_name, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS violations")


def _null_keys(table: str, key: str) -> str:
    return (f"SELECT '{table}', 'null_key', count(*) FILTER (WHERE {key} IS NULL) FROM {table}")


def _unknown_zones(table: str, zone: str) -> str:
    return (f"SELECT '{table}', 'unknown_zone', count(*) FILTER (WHERE {zone} IS NOT NULL AND {zone} NOT IN "
            f"(SELECT name FROM pg_timezone_names())) FROM {table}")


INPUT_VALIDATION_SQL = "\nUNION ALL\n".join([
    _repeats("user_referrals"), _repeats("user_referral_statuses"), _repeats("referral_rewards"),
    _repeats("user_logs"), _repeats("paid_transactions"), _repeats("user_referral_logs"), _repeats("lead_log"),
    _null_keys("user_referrals", "referral_id"), _null_keys("user_referral_statuses", "id"),
    _null_keys("referral_rewards", "id"), _null_keys("user_logs", "user_id"),
    _null_keys("paid_transactions", "transaction_id"), _null_keys("user_referral_logs", "user_referral_id"),
    _null_keys("lead_log", "lead_id"),
    _unknown_zones("user_logs", "timezone_homeclub"), _unknown_zones("paid_transactions", "timezone_transaction"),
    _unknown_zones("lead_log", "timezone_location"),
    "SELECT 'referral_rewards', 'reward_unparsed', count(*) FILTER (WHERE reward_value IS NOT NULL AND "
    "NOT regexp_matches(reward_value, '[0-9]')) FROM referral_rewards",
]) + "\n"
