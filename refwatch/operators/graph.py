"""Graph operators over edge DataFrames, as iterated joins and aggregations.

Each round is one join against the edges plus one aggregation, with the
round's result materialised (reliably checkpointed when the cluster names a
checkpoint folder) so lineage does not grow with the number of rounds. The
driver only reads one count per round to decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refwatch.session import drop_table, materialize, store_table

#: Pairs of nodes that may be sent to every task.
MOST_SENT = 200_000


def clean_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct (src, dst) edges with both ends non-null and different."""
    return (
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every edge end; component is the smallest node id
    of the node's undirected connected component.

    Contraction: each round every node moves to the first node of its closed
    neighbourhood and on to the first node of that one's, edges follow their ends, and edges inside one node vanish.
    Nodes with most neighbours come first, so a hub takes in all its neighbours at once; equal ones come in the order
    of a hash drawn for the round, which shortens any path by a constant factor on average. So rounds grow with the
    logarithm of the number of nodes at most, and edges never multiply.

    Only the nodes still left move, so the stored moves of all rounds together
    are a small multiple of the nodes; they are followed to their ends once, after the last round.
    Rounds are stored as tables, whose sizes Spark reads from the files: the estimates
    that a checkpoint inherits from its plan would triple in length with each round.
    """
    spark = edges.sparkSession
    pairs = clean_edges(edges, src, dst)
    links, folder = store_table(pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    rounds = []
    while not links.isEmpty():
        turn = F.lit(len(rounds))
        degrees = links.groupBy("src").count().toDF("node", "degree")
        rank = lambda node: F.struct((-F.col("degree")).alias("d"), F.xxhash64(turn, node).alias("h"), F.col(node).alias("v"))
        firsts = links.join(degrees, links["dst"] == degrees["node"]).groupBy("src").agg(
            F.min(rank("dst")).alias("other"), F.count("*").alias("degree")
        )
        step = firsts.select(F.col("src").alias("old"), F.least(rank("src"), F.col("other"))["v"].alias("to"))
        second = step.toDF("via", "new")
        moves, moves_folder = store_table(step.join(second, F.col("to") == F.col("via")).select("old", "new"))
        rounds.append((moves, moves_folder))
        ends = moves.toDF("old_dst", "new_dst")
        left, left_folder = store_table(
            links.join(moves, links["src"] == moves["old"])
            .join(ends, F.col("dst") == F.col("old_dst"))
            .select(F.col("new").alias("src"), F.col("new_dst").alias("dst"))
            .where("src != dst")
            .distinct()
        )
        drop_table(spark, folder)
        links, folder = left, left_folder
    if not rounds:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    labels = rounds[-1][0].toDF("node", "label")
    for moves, _ in reversed(rounds[:-1]):
        later = labels.toDF("moved", "end")
        labels = moves.join(later, moves["new"] == later["moved"], "left").select(
            F.col("old").alias("node"), F.coalesce("end", "new").alias("label")
        )
    labels = materialize(labels)
    for _, moves_folder in rounds:
        drop_table(spark, moves_folder)
    drop_table(spark, folder)
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")


def reachability(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(root, node, distance): every node reachable from ``root`` by one or more
    directed edges, at its shortest distance, excluding the root itself.

    Breadth-first from all roots at once: each round extends only the newest
    frontier by one edge and keeps pairs not reached before. The output is the
    reachability relation itself, which is what reach counts are made of.
    Small frontiers are sent to the edges and to the pairs reached before, so
    late rounds of long chains don't move those again.
    """
    e = materialize(clean_edges(edges, src, dst))
    frontier = visited = e.select(F.col("src").alias("root"), F.col("dst").alias("node"), F.lit(1).alias("distance"))
    depth, size = 1, frontier.count()
    while size:
        depth += 1
        step = materialize(
            _sent_if_small(frontier, size).join(e.toDF("via", "next"), F.col("node") == F.col("via"))
            .select("root", F.col("next").alias("node"))
            .filter(F.col("node") != F.col("root"))
            .distinct()
        )
        known = visited.select("root", "node").join(_sent_if_small(step, step.count()), ["root", "node"], "left_semi")
        frontier = materialize(step.join(known, ["root", "node"], "left_anti").withColumn("distance", F.lit(depth)))
        size = frontier.count()
        visited = visited.unionByName(frontier)  # each round's pairs are stored once
    return visited


def _sent_if_small(pairs: DataFrame, size: int) -> DataFrame:
    """``pairs``, of which there are ``size``, marked to be sent to every task if they are few."""
    return F.broadcast(pairs) if size <= MOST_SENT else pairs


def approximate_reach(edges: DataFrame, src: str, dst: str, lg_k: int = 12) -> DataFrame:
    """(root, reach): an estimate of how many nodes each root reaches by one or
    more directed edges, without materialising the reachability relation.

    Each node keeps a HyperLogLog sketch of what it reaches; a round merges
    into every node the sketches of its children. Union is idempotent, so the
    sketches reach a fixed point (after as many rounds as the longest shortest
    path); the loop stops when no estimate changes. Memory per node is one
    sketch of 2^lg_k registers, whatever the size of its reach. A root on a
    cycle reaches itself and is counted.
    """
    e = materialize(clean_edges(edges, src, dst))
    sketch = materialize(e.groupBy("src").agg(F.hll_sketch_agg("dst", lg_k).alias("h")))
    estimate = sketch.select("src", F.hll_sketch_estimate("h").alias("n"))
    while True:
        children = e.join(sketch.select(F.col("src").alias("_c"), F.col("h").alias("_ch")), e["dst"] == F.col("_c"))
        merged = sketch.unionByName(children.select("src", F.col("_ch").alias("h")))
        grown = materialize(merged.groupBy("src").agg(F.hll_union_agg("h").alias("h")))
        new_estimate = grown.select("src", F.hll_sketch_estimate("h").alias("n"))
        changed = new_estimate.join(estimate.withColumnRenamed("n", "_old"), "src").filter(
            F.col("n") != F.col("_old")
        ).limit(1).count()
        sketch, estimate = grown, new_estimate
        if changed == 0:
            return estimate.select(F.col("src").alias("root"), F.col("n").cast("long").alias("reach"))
