"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.session import read_table, scratch_path

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one text.

    A-Z are lower-cased, words are runs without ASCII white space, and every shingle of
    ``shingle_words`` words counts as often as it occurs. A shorter text is one shingle; a text
    without words has fingerprint 0. Hashes are added up in slices, so that the memory for bit
    counts does not grow with the text.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    spans = list(zip(starts, ends[shingle_words - 1:])) or [(0, len(joined) + 1)]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(spans), SHINGLES_AT_ONCE):
        part = spans[at:at + SHINGLES_AT_ONCE]
        hashes = np.fromiter((digest(joined[s:e - 1], HASH_SEED) for s, e in part), np.uint64, len(part))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(spans)))


def _fingerprints_of(shingle_words: int):
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "bits"])
    return hashed


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``bits``, the SimHash as a signed 64-bit number, of every document."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(_fingerprints_of(shingle_words), f"id {kind}, bits bigint")


def _block_masks(within: int, distance: int, blocks: int) -> list[int]:
    """Masks of ``blocks - distance`` of the blocks that the set bits of ``within`` are cut into.

    Two values that differ in at most ``distance`` bits agree under at least one of the masks,
    as each differing bit spoils one block.
    """
    places = [bit for bit in range(BITS) if within >> bit & 1]
    cuts = [sum(1 << bit for bit in places[i * len(places) // blocks:(i + 1) * len(places) // blocks])
            for i in range(blocks)]
    return [sum(chosen) for chosen in combinations(cuts, blocks - distance)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _keyed(prints: DataFrame, masks: Column) -> DataFrame:
    """One row per fingerprint and mask, with the bits under the mask."""
    rows = prints.select("bits", F.explode(masks).alias("mask"))
    return rows.withColumn("block", F.col("bits").bitwiseAND(F.col("mask")))


def _pairs(keyed: DataFrame, distance: int) -> DataFrame:
    """Fingerprints that share a block and differ in at most ``distance`` bits."""
    other = keyed.select(F.col("bits").alias("other"), "mask", "block")
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= distance
    return keyed.join(other, ["mask", "block"]).where((F.col("bits") < F.col("other")) & near).select("bits", "other")


def near_fingerprints(prints: DataFrame, distance: int = 3, split_over: int = 1000) -> DataFrame:
    """All pairs ``bits``, ``other`` of different fingerprints at most ``distance`` bits apart.

    The 64 bits are cut into twice ``distance`` blocks; a close pair shares at least half of them,
    so that each set of half the blocks is a join key. Texts never enter the join, only distinct
    fingerprints. A key with more than ``split_over`` of them is not joined: its fingerprints get
    keys again, from the bits that the first key left open, which keeps every close pair.
    """
    if distance < 1:
        return prints.select("bits", F.col("bits").alias("other")).where("false")
    blocks = 2 * distance
    everywhere = (1 << BITS) - 1
    first = _block_masks(everywhere, distance, blocks)
    finer = {mask: [mask | more for more in _block_masks(everywhere & ~mask, distance, blocks)] for mask in first}
    keyed = _keyed(prints, F.array(*(F.lit(_signed(mask)) for mask in first)))
    sizes = keyed.groupBy("mask", "block").agg(F.count(F.lit(1)).alias("size"))
    large = sizes.where(F.col("size") > split_over).select("mask", "block")
    small = keyed.join(sizes.where(F.col("size").between(2, split_over)).select("mask", "block"), ["mask", "block"])
    masks_of = F.create_map(*(part for mask, more in finer.items() for part in
                              (F.lit(_signed(mask)), F.array(*(F.lit(_signed(m)) for m in more)))))
    split = keyed.join(large, ["mask", "block"]).select("bits", F.explode(masks_of[F.col("mask")]).alias("mask"))
    split = split.distinct().withColumn("block", F.col("bits").bitwiseAND(F.col("mask")))
    return _pairs(small, distance).union(_pairs(split, distance)).distinct()


def near_copies(docs: DataFrame, shingle_words: int = 3, distance: int = 3,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; the
    component id is the smallest id that links lead to, the document's own included. Null and
    empty texts share fingerprint 0. Repeated rows stay, with the same result. A row without an
    id gets the component of its fingerprint's other rows, or null if there are none. Other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, shingle_words, id_col, text_col).write.parquet(path)
    hashed = spark.read.parquet(path)
    smallest = hashed.groupBy("bits").agg(F.min("id").alias("first_id"))
    groups = connected_components(near_fingerprints(smallest.select("bits"), distance), "bits", "other")
    grouped = smallest.join(groups, smallest["bits"] == groups["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    roots = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(roots, "root").select("bits", "component_id")
    return hashed.join(labels, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy groups of the document table, by three-word shingles and at most three differing bits."""
    return near_copies(read_table(spark, root, "documents"), shingle_words=3, distance=3)
