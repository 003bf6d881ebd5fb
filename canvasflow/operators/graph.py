"""Iterative graph algorithms on DataFrames: connected components and PageRank.

Both iterate joins and aggregates over an edge table.  Every few rounds the
current table is written with ``checkpoint()`` (to the cluster's
``spark.checkpoint.dir``), which cuts the growing lineage and lets a lost
executor recompute from the last checkpoint rather than from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.session import ensure_checkpoint_dir


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % F.lit(1_000_000_007))).first()
    return (row[0], row[1])


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour v > u of u is linked to the smallest node in u's closed neighbourhood."""
    adj = _both_ways(edges)
    smallest = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (adj.where(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """u and its neighbours below it are all linked to the smallest of them."""
    adj = _both_ways(edges)
    low = adj.where(F.col("v") < F.col("u"))
    smallest = low.groupBy("u").agg(F.min("v").alias("m"))
    linked = low.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (linked.unionByName(smallest.select("u", F.col("m").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Component of every node: the smallest node id reachable from it.

    ``nodes`` has a long ``id``; ``edges`` has long ``src``, ``dst`` (undirected).
    Alternates large-star and small-star rounds until the edge set stops
    changing; the result is a set of stars whose centres are the component
    minima.  Rounds are O(log^2 n) in the worst case.  Each round reads its
    input edge table several times, so every round's output is checkpointed:
    the next round starts from a written table, never from a growing plan.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(F.col("u") != F.col("v"))
    e = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    last = _fingerprint(e)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e).checkpoint()).checkpoint()
        current = _fingerprint(e)
        if current == last:
            break
        last = current
    else:
        raise RuntimeError("connected components did not converge")
    parent = e.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.join(parent, nodes["id"] == parent["u"], "left").select(
        "id", F.coalesce("component", "id").alias("component"))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Removes a query's shuffle files when it ends, so that those of an iteration do not add up."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def name_id(name: str, salt: int) -> Column:
    """The number that stands for a long name in a graph, once ``numbered`` has found the salt."""
    return F.xxhash64(F.lit(salt), F.col(name))


def numbered(names: DataFrame) -> tuple[DataFrame, int]:
    """Every distinct text of the one column of ``names`` with its ``id``, and the salt of these ids.

    An id is a hash, so any row can be numbered without a join.  A salt that gives two names
    the same id is passed over.
    """
    names, salt = names.distinct().checkpoint(), 0
    while True:
        ids = names.withColumn("id", name_id(names.columns[0], salt))
        if ids.groupBy("id").count().where(F.col("count") > 1).isEmpty():
            return ids, salt
        salt += 1


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 500) -> DataFrame:
    """Stationary scores of a weighted directed graph ``(src, dst, weight)``.

    Nodes are all endpoints.  A node's score is spread over its out-edges in
    proportion to weight; a node without out-edges spreads it over all nodes;
    with probability 1 - damping the walk restarts uniformly.  Iterates until the
    L1 change is below ``tol``.  Returns ``node``, ``score`` (summing to 1).

    Each iteration reads the previous scores twice (as the source of the flow
    and as the base of the update), so every iteration's scores are
    checkpointed; the dangling mass and the change for the stopping test come
    from one aggregate over the written scores.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    nodes = (edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
             .distinct())
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    share = (edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("w_out")).alias("p"))
             .checkpoint())
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    nodes = nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    scores = nodes.withColumn("score", F.lit(1.0 / n)).checkpoint()
    dangling = scores.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    with shuffles_removed(spark):
        for _ in range(max_iter):
            flow = (share.join(scores.select(F.col("node").alias("src"), "score"), "src")
                    .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("score")).alias("inflow")))
            base = (1.0 - damping) / n + damping * dangling / n
            scores = (scores.join(flow, "node", "left")
                      .select("node", "has_out",
                              (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"),
                              F.col("score").alias("old"))
                      .checkpoint())
            row = scores.agg(F.sum(F.abs(F.col("score") - F.col("old"))),
                             F.sum(F.when(~F.col("has_out"), F.col("score")).otherwise(F.lit(0.0)))).first()
            delta, dangling = row[0], row[1] or 0.0
            scores = scores.drop("old")
            if delta < tol:
                return scores.select("node", "score")
    raise RuntimeError(f"scores still change by {delta:.2g} after {max_iter} rounds")
