"""refwatch: referral-reward auditing on Spark.

The package cleans the seven tables of a member-referral programme, reduces
their logs to the latest state per key, joins them into one record per
referral in local time and applies ordered business rules that mark each
referral as valid or potentially fraudulent. Around that core it offers
profiles, data-quality reports, dashboards, graph analyses of referral
networks and streaming variants of the main jobs.

Every job is a lazy DataFrame plan built from Spark's built-in operators.
"""

from refwatch.sources.tables import AuditTables, read_tables

__all__ = ["AuditTables", "read_tables"]
