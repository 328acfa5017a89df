"""Quality rules for documents, enforced host by host."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import read_table, scratch_path

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
# Per rule, how many times over its limit a document is, and the most that the limit is loosened on a host without failures.
HOST_RULES = {
    "symbols": ("10 * n_symbols / greatest(n_words, 1)", 10.0),
    "repeated_lines": ("n_lines / (2 * greatest(n_lines - n_dup_lines, 1))", 5.0),
    "word_length": ("greatest(2 * n_words / greatest(word_chars, 1), word_chars / (15 * greatest(n_words, 1)))", 1.5),
}


def _repeated_words(words: list[bytes]) -> int:
    """Words inside any three-word window that the text has at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """``MEASURES`` of one whole text; all are 0 for a null or empty one."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words), len(lines))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``id_col``, ``host`` and the measures of every document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text.as_py()) for text in batch.column(2)]
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * len(MEASURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], [id_col, "host", *MEASURES])
    kind = docs.schema[id_col].dataType.simpleString()
    columns = ", ".join(f"{name} bigint" for name in MEASURES)
    return docs.select(id_col, F.col(host_col).cast("string"), text_col).mapInArrow(run, f"`{id_col}` {kind}, host string, {columns}")


def host_limits(rows: DataFrame, strict_rate: float = 0.2) -> DataFrame:
    """``host`` and, per rule, how many times over the rule's limit a document may be there.

    That is 1 where at least ``strict_rate`` of the host's documents break the rule, and more the
    rarer failures are, up to the rule's own bound: a clear breach counts on every host.
    A host's failure rate is shrunk towards the mean of all hosts: the prior is a beta distribution
    with the mean of the hosts' rates and their spread, less the part of it that chance alone gives to
    hosts of their sizes, so that a host with few documents needs more than a few failures. Counts are summed on the map side, whatever a host's size.
    """
    failures = [F.sum((F.expr(excess) > 1).cast("long")).alias(name) for name, (excess, _) in HOST_RULES.items()]
    hosts = rows.groupBy("host").agg(F.count(F.lit(1)).alias("held"), *failures)
    spread = hosts.agg(*(part for name in HOST_RULES for part in (
        (F.sum(name) / F.sum("held")).alias(f"{name}_mean"),
        F.coalesce(F.var_samp(F.col(name) / F.col("held")), F.lit(0.0)).alias(f"{name}_spread"))),
        F.avg(1 / F.col("held")).alias("chance")).first()
    limits = []
    for name, (_, loosest) in HOST_RULES.items():
        mean = spread[f"{name}_mean"] or 0.0
        variance = spread[f"{name}_spread"] - mean * (1 - mean) * (spread["chance"] or 0.0)
        strength = min(max(mean * (1 - mean) / variance - 1, 1.0), 1000.0) if variance > 0 else 1000.0
        rate = (F.col(name) + F.lit(mean * strength)) / (F.col("held") + F.lit(strength))
        limits.append(F.greatest(F.lit(1.0), strict_rate / F.greatest(rate, F.lit(strict_rate / loosest))).alias(name))
    return hosts.select("host", *limits)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 50 words or with over half of them in repeated
    three-word windows. Any other rule drops only documents that break it themselves, by more than
    their host's limit allows. Documents without a host are judged as one host; repeated rows stay.
    """
    path = scratch_path(docs.sparkSession, "quality-measures")
    measured(docs, id_col, text_col, host_col).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    limits = host_limits(rows).withColumnRenamed("host", "judged_host")
    joined = rows.join(limits, rows["host"].eqNullSafe(limits["judged_host"]), "left")
    base_failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    broken = F.lit(False)
    for name, (excess, _) in HOST_RULES.items():
        broken = broken | (F.expr(excess) > F.col(name))
    return joined.select(id_col, *MEASURES[:-1], base_failed.alias("base_failed"), (~base_failed & ~broken).alias("kept"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document, with its source as the host."""
    return judge(read_table(spark, root, "documents"))
