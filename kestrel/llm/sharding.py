"""Stable shards for training data, drawn level by level in a weighted tree."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import read_table

SLOT_BLOCKS = 4096


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. A shard has a number and a weight of its own; others weigh what they hold."""

    name: str
    shard: int | None = None
    own_weight: float = 1.0
    children: tuple[Node, ...] = field(default=())

    @property
    def weight(self) -> float:
        return sum(child.weight for child in self.children) if self.children else self.own_weight


def regular_tree(shards: int, regions: int = 2, racks: int = 2) -> Node:
    """``shards`` equal shards spread evenly over regions and their racks."""
    places = regions * racks
    held = [tuple(Node(f"shard-{i}", i) for i in range(rack, shards, places)) for rack in range(places)]
    racked = [Node(f"rack-{i}", children=leaves) for i, leaves in enumerate(held) if leaves]
    return Node("root", children=tuple(
        Node(f"region-{r}", children=own) for r in range(regions) if (own := tuple(racked[r::regions]))))


def grown(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """``tree`` with one more shard in a region of its own, so that rows only move into that shard."""
    leaf = Node(f"shard-{shard}", shard, weight)
    region = Node(f"region-of-{shard}", children=(Node(f"rack-of-{shard}", children=(leaf,)),))
    return Node(tree.name, children=(*tree.children, region))


def shard_of(tree: Node, key: Column) -> Column:
    """The shard that ``key`` reaches by descending ``tree``.

    At every level each child draws a keyed exponential number, divided by its weight, and the
    smallest draw wins: children win in proportion to their weights, and a changed weight moves keys
    only into or out of the child that changed.
    """
    if tree.shard is not None:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return shard_of(tree.children[0], key)
    draws = []
    for place, child in enumerate(tree.children):
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(child.name), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(unit) / F.lit(child.weight)).alias("draw"), F.lit(place).alias("place")))
    won = F.least(*draws)["place"]
    reached = F.lit(None).cast("int")
    for place, child in enumerate(tree.children):
        reached = F.when(won == place, shard_of(child, key)).otherwise(reached)
    return reached


def assign(docs: DataFrame, tree: Node, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The id alone decides the shard, so that a document stays where it is when others come or go.
    Slots count the rows of a shard from 0 without gaps. They are numbered in parallel: each shard is
    cut into blocks by id, and a block begins where the ones before it end. Null texts count as empty,
    rows without an id share one shard, and repeated rows get slots of their own.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(id_col, (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(tree, F.col(id_col)).alias("shard"),
                       F.pmod(F.xxhash64(F.lit("slot"), id_col), F.lit(SLOT_BLOCKS)).alias("block"))
    sizes = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("held"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("begin"))
    within = Window.partitionBy("shard", "block").orderBy(id_col, "size", "text_crc32")
    numbered = rows.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "block"])
    return numbered.select(id_col, "size", "text_crc32", "shard", (F.col("begin") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """All documents in ``shards`` equal shards, and where each would be with one shard more."""
    tree = regular_tree(shards)
    placed = assign(read_table(spark, root, "documents"), tree)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         shard_of(grown(tree, shards), F.col("doc_id")).alias("grown_shard"))
