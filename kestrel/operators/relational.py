"""Generic relational operators over DataFrames: projections, aggregates, sorts and stacking.

Where an operator is a single Spark call the jobs call Spark directly; these functions exist
where an operator adds semantics (tie-breaks, NULL as a group, skew handling) or is reused.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project(df: DataFrame, *exprs: str | Column) -> DataFrame:
    """Select, reorder and rename by name, ``*`` or SQL text (``"a AS b"``)."""
    cols = [F.expr(e) if isinstance(e, str) and e != "*" else (F.col("*") if e == "*" else e) for e in exprs]
    return df.select(*cols)


def derive_columns(df: DataFrame, **exprs: str | Column) -> DataFrame:
    """Add or replace columns from SQL text or Column expressions."""
    return df.withColumns({k: F.expr(v) if isinstance(v, str) else v for k, v in exprs.items()})


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where ``predicate`` (a Column or SQL text) is true; NULL counts as false."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def flatten_fields(df: DataFrame, **paths: str) -> DataFrame:
    """Lift nested fields (``name="a.b.c"``) to top-level columns, keeping every original
    column and the row count."""
    return df.withColumns({name: F.col(path) for name, path in paths.items()})


def sql_over_views(spark, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each table as a temporary view under its keyword name and run ``sql``."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(sql)


def flag_threshold(df: DataFrame, col: str, threshold, name: str) -> DataFrame:
    """Boolean column: ``col`` strictly greater than ``threshold``; the name may contain spaces."""
    return df.withColumn(name, F.col(col) > F.lit(threshold))


def grouped_totals(df: DataFrame, keys: list[str], value: str, name: str = "total",
                   where: Column | str | None = None, cast: str | None = None) -> DataFrame:
    """Sum of ``value`` per key combination, largest first; NULL keys form their own group."""
    if where is not None:
        df = df.where(where)
    total = F.sum(value)
    if cast:
        total = total.cast(cast)
    return df.groupBy(*keys).agg(total.alias(name)).orderBy(F.desc(name), *keys)


def grouped_counts(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per key combination, NULL forming its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """Number of rows, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(name))


def mean_group_size(df: DataFrame, key: str, distinct_of: str | None = None, name: str = "mean") -> DataFrame:
    """Mean over keys of the number of rows (or distinct ``distinct_of`` values) per key."""
    size = F.count_distinct(distinct_of) if distinct_of else F.count(F.lit(1))
    return df.groupBy(key).agg(size.alias("_n")).agg(F.avg("_n").cast("double").alias(name))


def collect_sorted(df: DataFrame, key: str, value: str, name: str, salt_buckets: int = 64) -> DataFrame:
    """All values per key as one ascending list, repeats kept, never truncated.

    A key may hold a large share of all rows, so values are first collected and sorted per
    (key, salt) on many tasks and only the sorted runs are merged per key; the final sort of
    concatenated sorted runs is close to linear.
    """
    salt = F.pmod(F.xxhash64(F.col(value)), F.lit(salt_buckets))
    runs = (df.select(key, value).withColumn("_salt", salt)
            .groupBy(key, "_salt").agg(F.array_sort(F.collect_list(value)).alias("_run")))
    return runs.groupBy(key).agg(F.array_sort(F.flatten(F.collect_list("_run"))).alias(name))


def top_k(df: DataFrame, k: int, order_by: Iterable[Column]) -> DataFrame:
    """First ``k`` rows of a total order; Spark runs it as a per-partition top-k and one merge."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(df: DataFrame, group: str, k: int, order_by: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order_by`` (ties must be broken by the caller).

    The ``rank <= k`` filter over ``row_number`` lets Spark insert a partial per-group limit
    before the shuffle, so each group ships at most ``k`` rows per map task.
    """
    w = Window.partitionBy(group).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional union that keeps every duplicate."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.union(df)
    return out


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows (fewer if the table is smaller)."""
    return df.limit(n)


def sort_rows(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Global sort by the given keys (range-partitioned, then sorted per partition)."""
    return df.orderBy(*keys)
