"""Connected components of an undirected edge list, as iterated DataFrame joins.

Implements the alternating large-star / small-star contraction of Kiveris et
al. ("Connected Components in MapReduce and Beyond", SoCC 2014).  Every step
is a per-node min aggregate joined back to the edges.  The minima are
checkpointed before that join: it then has two exchanges of its own, so
adaptive execution can split a hub node's edges over many tasks, which it
can't do where the join reuses the aggregate's partitioning.  No node's
neighbourhood is ever collected into one row.  The loop converges in
O(log^2 n) rounds; each step's edges are checkpointed to the cluster's
checkpoint folder to keep the lineage short and survive executor loss.
Spark estimates a join's size as the product of its sides, through checkpoints
too, so that the estimate of an iterated frame becomes a number of megabytes.
Each search therefore starts from edges whose size was measured.

At convergence every edge (u, v) has u > v and v is the smallest node of the
component: the graph is a set of stars centred on the component minimum.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import ensure_checkpoint_dir

MAX_ROUNDS = 64


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the minimum of u's closed neighbourhood."""
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    return (both.filter(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Point u and its smaller neighbours at the minimum of those neighbours."""
    oriented = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(
        F.col("u") != F.col("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    out = oriented.join(m, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _settled(e: DataFrame) -> bool:
    """True when the edges form stars: every node has one parent, and no parent has a parent."""
    heads = e.select(F.col("u").alias("v")).distinct()
    chained = e.select("v").join(heads, "v", "left_semi").limit(1).count() > 0
    if chained:
        return False
    return e.groupBy("u").agg(F.count_distinct("v").alias("n")).filter(F.col("n") > 1).limit(1).count() == 0


def _measured(rows: DataFrame) -> DataFrame:
    """The rows, checkpointed with their real size in place of Spark's estimate."""
    kept = rows.persist(StorageLevel.DISK_ONLY)
    try:
        kept.count()
        return kept.select("*").checkpoint()
    finally:
        kept.unpersist()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component_id, component_size) for every node on an edge; id = smallest node."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = _measured(edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
                  .filter(F.col("u") != F.col("v")).distinct())
    for _ in range(MAX_ROUNDS):
        e = _small_star(_large_star(e).checkpoint()).checkpoint()
        if _settled(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    leaves = e.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct()
    members = leaves.unionByName(roots)
    sizes = members.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return members.join(sizes, "component_id").select("node", "component_id", "component_size")
