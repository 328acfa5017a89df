"""From raw documents to training tokens: the stages of the corpus pipeline.

Each stage takes the documents that the one before it kept. The stages that filter return the
columns of the document table; the last one adds the tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import bpe, contamination, pseudonyms, quality_model, simhash
from kestrel.llm.names import unused
from kestrel.session import read_table, scratch_path

MIN_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts. It learns from the labelled documents of the raw table."""
    model = quality_model.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    score = unused(docs, "score")
    return quality_model.scored(docs, model, score_col=score).where(F.col(score) >= MIN_QUALITY).drop(score)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id; repeated rows of it stay once.

    Ids count together with their texts, so that a repeated or missing id costs no other text.
    """
    own = unused(docs, "identity")
    rows = docs.withColumn(own, F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    groups = simhash.near_copies(rows.select(F.col(own).alias("id"), "text"), shingle_words=3, distance=3, id_col="id")
    kept = groups.where("id = component_id").select(F.col("id").alias(own)).distinct()
    # Both steps use the same key, so the texts are shuffled once.
    return rows.join(kept, own, "left_semi").dropDuplicates([own]).select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not consist of benchmark passages to a noticeable part."""
    found = contamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    dirty = found.where("contaminated").select("doc_id", "text_key")
    return docs.join(dirty, docs["doc_id"].eqNullSafe(dirty["doc_id"]) & (F.xxhash64(docs["text"]) == dirty["text_key"]), "left_anti")


def pseudonymous(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and its length brought up to date."""
    count = unused(docs, "n_pseudonyms")
    changed = pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark), count_col=count)
    n_chars = F.when(F.col(count) > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its packed token ids and their number, for training."""
    return bpe.encode(docs).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_quality),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", uncontaminated),
    ("PII", pseudonymous),
    ("BPE encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the document table, each written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
