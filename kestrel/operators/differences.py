"""Differences between two versions of a table, found through digests of key ranges."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import scratch_path

FAN_OUT = 64


def _leaf(key: str, first: int, width: int) -> Column:
    return F.floor((F.col(key) - F.lit(first)) / F.lit(width)).cast("bigint")


def range_digests(df: DataFrame, key: str, values: list[str], first: int, width: int) -> DataFrame:
    """For each range of ``width`` keys the number of rows and a digest of ``key`` and ``values``, whatever their order."""
    row = F.xxhash64(key, *values).cast("decimal(38,0)")
    return df.groupBy(_leaf(key, first, width).alias("node")).agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("digest"))


def differing_ranges(old: DataFrame, new: DataFrame, levels: int) -> DataFrame:
    """The ranges (``node``) whose digests differ, found from the top of a tree.

    A node's digest is the sum of its ``FAN_OUT`` children's. Only children of nodes that differ are compared.
    """
    differing: DataFrame | None = None
    for level in reversed(range(levels)):
        sides = []
        for side in (old, new):
            nodes = side.groupBy(F.floor(F.col("node") / FAN_OUT ** level).cast("bigint").alias("node")).agg(
                F.sum("rows").alias("rows"), F.sum("digest").alias("digest"))
            if differing is not None:
                parents = differing.select(F.col("node").alias("parent"))
                nodes = nodes.join(parents, F.floor(F.col("node") / FAN_OUT) == F.col("parent"), "left_semi")
            sides.append(nodes)
        a, b = sides[0], sides[1].select(F.col("node").alias("other"), F.col("rows").alias("other_rows"), F.col("digest").alias("other_digest"))
        differing = (a.join(b, F.col("node") == F.col("other"), "full")
                     .where(~(F.col("rows").eqNullSafe(F.col("other_rows")) & F.col("digest").eqNullSafe(F.col("other_digest"))))
                     .select(F.coalesce("node", "other").alias("node")))
    return differing


def table_differences(old: DataFrame, new: DataFrame, key: str, values: list[str], range_rows: int = 1000) -> DataFrame:
    """One row per whole-number ``key`` whose ``values`` differ: ``old`` and ``new`` as structs, NULL where it is missing.

    Both tables have each key once. Keys are cut into ranges of about ``range_rows`` rows. The rows of a range are
    compared only if its digests differ, so equal parts of large tables cost one aggregate and no join.
    """
    spark = old.sparkSession
    both = old.select(key).union(new.select(key))
    first, last, rows = both.agg(F.min(key), F.max(key), F.count(key)).first()
    leaves = max(rows // range_rows, 1)
    first, width = first or 0, max(math.ceil(((last or 0) - (first or 0) + 1) / leaves), 1)
    path = scratch_path(spark, "range-digests")
    for name, side in (("old", old), ("new", new)):
        range_digests(side, key, values, first, width).write.parquet(f"{path}/{name}")
    levels = math.ceil(math.log(leaves, FAN_OUT)) + 1 if leaves > 1 else 1
    ranges = differing_ranges(spark.read.parquet(f"{path}/old"), spark.read.parquet(f"{path}/new"), levels)

    def suspects(side: DataFrame, name: str) -> DataFrame:
        return side.join(ranges, _leaf(key, first, width) == ranges["node"], "left_semi").select(
            F.col(key), F.struct(*values).alias(name))
    joined = suspects(old, "old").join(suspects(new, "new"), key, "full")
    return joined.where(~F.col("old").eqNullSafe(F.col("new")))
