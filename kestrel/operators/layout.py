"""Data layout operators: writes, bucketed tables, caching and repartitioning."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sort_merge_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    how: str = "inner") -> DataFrame:
    """Equi-join of two large tables by sort-merge, keeping both keys.

    The per-join hint replaces session-wide switches. Adaptive execution still splits a key
    that holds a large share of one side (skew join) into several tasks.
    """
    return left.hint("merge").join(right, left[left_key] == right[right_key], how)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> None:
    """Drop and recreate ``table`` as Parquet hash-bucketed and sorted by ``key``, stored at ``path``.

    Repartitioning by the bucket key first gives one file per bucket instead of one per task
    and bucket. Later joins on ``key`` between tables with the same bucket count need no shuffle.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    (df.repartition(buckets, key)
     .write.bucketBy(buckets, key).sortBy(key)
     .option("path", path).mode("overwrite").saveAsTable(table))


def bucketed_join(spark: SparkSession, left_table: str, right_table: str, left_key: str,
                  right_key: str, how: str = "inner") -> DataFrame:
    """Join two co-bucketed catalog tables by name; the plan has no exchange on either side."""
    left, right = spark.table(left_table), spark.table(right_table)
    return left.hint("merge").join(right, left[left_key] == right[right_key], how)


def cache_table(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Materialise ``df`` at ``level``. A frame already cached at another level is released
    first, since ``persist`` on a cached frame keeps the old level."""
    if df.storageLevel != StorageLevel(False, False, False, False) and df.storageLevel != level:
        df.unpersist(blocking=True)
    return df.persist(level)


def repartition_table(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` partitions of near-equal size, whatever the key skew (round robin)."""
    return df.repartition(n)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Parquet sink; ``overwrite`` replaces the folder's earlier contents."""
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Header CSV. With ``single_file`` the rows are gathered into one file by one writer task;
    the work before the write stays parallel (``repartition(1)``, not ``coalesce(1)``)."""
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).option("header", True).csv(path)


def multiply_rows(df: DataFrame, copies: int) -> DataFrame:
    """Every row ``copies`` times, as a generator inside one scan (no self-joins or unions)."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_copy")


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over as many partitions as the session's ``kestrel.spread.partitions`` says.

    For CPU-heavy work on long texts that are stored as a few large row groups, which Spark reads in as
    few tasks. Unset, as it should be for tables of many files, nothing is shuffled.
    """
    partitions = df.sparkSession.conf.get("kestrel.spread.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys holding more than ``share`` of the rows of ``df``.

    One scan counts rows per key (combined on the map side); that per-key table, far smaller
    than ``df``, is kept for the two small questions asked of it (the total, then the keys over
    the threshold) and released. At most ``1 / share`` keys can qualify, so the list brought to
    the driver has a proven bound whatever the size of the table.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = counts.agg(F.sum("_n")).first()[0] or 0
        if total == 0:
            return []
        rows = counts.where(F.col("_n") > share * total).collect()
    finally:
        counts.unpersist()
    return [r[key] for r in rows]


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                hot: list, salts: int = 16, how: str = "inner") -> DataFrame:
    """Equi-join that splits each hot key of ``left`` over ``salts`` tasks.

    Rows of ``left`` with a hot key get a salt from a hash of the whole row; the matching rows
    of ``right`` (one per key on the dimension side) are repeated once per salt. Other keys keep
    salt 0 on both sides. The join runs on (key, salt), so no task receives a hot key's rows
    whole. ``hot`` must be a short list, such as the result of ``hot_keys``.
    """
    if not hot:
        return left.hint("merge").join(right, left[left_key] == right[right_key], how)
    is_hot_left = F.col(left_key).isin(hot)
    is_hot_right = F.col(right_key).isin(hot)
    salted_left = left.withColumn("_salt", F.when(is_hot_left, F.pmod(F.xxhash64(*left.columns), F.lit(salts)))
                                  .otherwise(F.lit(0)).cast("int"))
    salted_right = right.withColumn("_salt", F.explode(
        F.when(is_hot_right, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    cond = (salted_left[left_key] == salted_right[right_key]) & (salted_left["_salt"] == salted_right["_salt"])
    return salted_left.hint("merge").join(salted_right, cond, how).drop(salted_left["_salt"]).drop(salted_right["_salt"])
