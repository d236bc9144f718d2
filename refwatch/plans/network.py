"""Referral networks: who is connected to whom through referrals.

Rings of members referring each other (or the same people) show up as
connected components; a referrer whose chains reach many people shows up in
the reach counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.operators.graph import approximate_reach, connected_components, reachability
from refwatch.sources.tables import read_tables


def chain_components_of(referrals: DataFrame) -> DataFrame:
    labels = connected_components(referrals, "referrer_id", "referee_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("node_id"), F.col("component").alias("component_id"), "size"
    )


def referral_chain_components(spark: SparkSession, path: str) -> DataFrame:
    """Every member or referee on a referral edge, its network's smallest id and size."""
    return chain_components_of(read_tables(spark, path).user_referrals)


def reach_of(referrals: DataFrame) -> DataFrame:
    reach = reachability(referrals, "referrer_id", "referee_id")
    return reach.groupBy(F.col("root").alias("referrer_id")).agg(
        F.count_if(F.col("distance") == 1).alias("direct"),
        F.count(F.lit(1)).alias("reach"),
        F.max("distance").cast("int").alias("depth"),
    )


def referral_reach(spark: SparkSession, path: str) -> DataFrame:
    """For each referrer: people one referral away, people reachable down chains, and the chain depth."""
    return reach_of(read_tables(spark, path).user_referrals)


def referral_reach_approx(spark: SparkSession, path: str) -> DataFrame:
    """For each referrer, an estimate of the people reachable down chains of
    referrals, from mergeable sketches instead of the full reachability relation;
    for networks whose exact reach relation is too large to hold."""
    reach = approximate_reach(read_tables(spark, path).user_referrals, "referrer_id", "referee_id")
    return reach.select(F.col("root").alias("referrer_id"), F.col("reach").alias("approx_reach"))


def linked_identities_of(members: DataFrame, referrals: DataFrame) -> DataFrame:
    """Every member and referee id, grouped with the ids that share a phone number with it, directly or over others.

    Ids and phones are the two kinds of nodes of one graph, so a phone shared by thousands of ids adds one link for
    each of them and no pairs. Phones without any ASCII letter or digit link nobody. ``inner_referrals`` counts
    the referrals whose referrer and referee both belong to the group.
    """
    held = members.select(F.col("user_id").alias("id"), F.col("phone_number").alias("phone")).unionByName(
        referrals.select(F.col("referee_id").alias("id"), F.col("referee_phone").alias("phone"))
    ).where("id is not null")
    # The smallest node of a group is an id, as "i" comes before "p".
    links = held.where(F.col("phone").rlike("[A-Za-z0-9]")).select(F.concat(F.lit("i"), "id").alias("id"), F.concat(F.lit("p"), "phone").alias("phone"))
    groups = connected_components(links, "id", "phone").where("node like 'i%'").select(
        F.substring("node", 2, 2**31 - 1).alias("linked"), F.substring("component", 2, 2**31 - 1).alias("group_id")
    )
    ids = held.select("id").distinct().join(groups, F.col("id") == F.col("linked"), "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
    sizes = ids.groupBy("group_id").agg(F.count("*").alias("group_size"))
    group_of = lambda id_column, group: ids.select(F.col("id").alias(id_column), F.col("group_id").alias(group))
    inner = (
        referrals.select("referral_id", "referrer_id", "referee_id").distinct()
        .join(group_of("referrer_id", "group_id"), "referrer_id").join(group_of("referee_id", "other_group"), "referee_id")
        .where("group_id = other_group").select("group_id", "referral_id").distinct()
        .groupBy("group_id").agg(F.count("*").alias("inner_referrals"))
    )
    return ids.join(sizes, "group_id").join(inner, "group_id", "left").select(
        "id", "group_id", "group_size", F.coalesce("inner_referrals", F.lit(0)).cast("long").alias("inner_referrals")
    )


def linked_identities(spark: SparkSession, path: str) -> DataFrame:
    """Groups of ids that share phones, to expose people who refer themselves."""
    tables = read_tables(spark, path)
    return linked_identities_of(tables.user_logs, tables.user_referrals)
