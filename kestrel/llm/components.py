"""Connected components of a link table, for grouping near copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import scratch_path


def _saved(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges written to the shared folder and read back, with a signature of their content."""
    path = scratch_path(edges.sparkSession, "component-edges")
    edges.write.parquet(path)
    saved = edges.sparkSession.read.parquet(path)
    mark = saved.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    return saved, tuple(mark)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    around = edges.union(edges.select("low", "high")).toDF("node", "other")
    smallest = around.groupBy("node").agg(F.min("other").alias("other"))
    joined = edges.join(smallest, edges["low"] == smallest["node"])
    return joined.select("high", F.least("low", "other").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    others = edges.join(smallest, "high").where("low != root").select("low", "root")
    return smallest.union(others).toDF("high", "low").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest reachable node, ``root``, of every linked ``node`` that is not itself a root.

    Alternates large-star and small-star steps, which keep the components and end in one star
    around each smallest node, in about the logarithm of the longest chain. Every step is a
    grouped minimum and an equi-join; its edges are written to the shared folder, so that plans
    stay short and a lost executor costs no earlier step. Links with a null end, self-links and
    repeated links do not matter.
    """
    edges = (links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct())
    edges, before = _saved(edges)
    while before[0]:
        edges, after = _saved(_small_star(_large_star(edges)))
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
