"""Table-level jobs over the rental log: large joins, bucketing, caching, partitioning,
stacking, generated tables sized by the log and user functions over them."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.rental import moment
from kestrel.operators.layout import (cache_table, hot_keys,
                                      repartition_table as spread_evenly, salted_join, write_bucketed)
from kestrel.operators.relational import limit_rows as any_rows, row_count, union_all as stack
from kestrel.operators.udfs import exact_square_root, map_partitions, map_rows, task_sink
from kestrel.session import qualified, read_table, read_tables, scratch_path
from kestrel.sources.generated import candy_table, range_table as integer_range

JOIN_COLUMNS = ["rental_id", "rental_renter_id", "renter_renter_id", "store_id", "first_name", "last_name"]


def _join_sides(rental: DataFrame, renter: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (rental.select("rental_id", F.col("renter_id").alias("rental_renter_id")),
            renter.select(F.col("renter_id").alias("renter_renter_id"), "store_id", "first_name", "last_name"))


def sort_merge_join(spark: SparkSession, root: str, hot_share: float = 0.01) -> DataFrame:
    """Every rental row (repeats and versions included) with its renter, by sort-merge join.

    Renters holding more than ``hot_share`` of the rentals (the club account holds a tenth) are
    salted, so their rows are joined by many tasks instead of one.
    """
    left, right = _join_sides(*read_tables(spark, root, "rental", "renter"))
    hot = hot_keys(left, "rental_renter_id", hot_share)
    return salted_join(left, right, "rental_renter_id", "renter_renter_id", hot).select(*JOIN_COLUMNS)


SORT_MERGE_JOIN_SQL = """
SELECT r.rental_id, r.renter_id AS rental_renter_id, c.renter_id AS renter_renter_id,
       c.store_id, c.first_name, c.last_name
FROM rental r JOIN renter c ON c.renter_id = r.renter_id
"""


def bucketed_join(spark: SparkSession, root: str, buckets: int = 8) -> DataFrame:
    """Save rentals and renters as tables bucketed by renter_id, then join them by name.

    Both tables have the same number of buckets on the join key, so the join reads matching
    buckets side by side with no shuffle.
    """
    rental, renter = read_tables(spark, root, "rental", "renter")
    base = scratch_path(spark, "bucketed")
    write_bucketed(rental.select("rental_id", "renter_id"), "rental_by_renter", "renter_id", buckets,
                   f"{base}/rental_by_renter")
    write_bucketed(renter.select("renter_id", "store_id", "first_name", "last_name"), "renter_by_renter",
                   "renter_id", buckets, f"{base}/renter_by_renter")
    left, right = spark.table("rental_by_renter"), spark.table("renter_by_renter")
    joined = left.hint("merge").join(right, left["renter_id"] == right["renter_id"])
    return joined.select(left["rental_id"], left["renter_id"].alias("rental_renter_id"),
                         right["renter_id"].alias("renter_renter_id"), right["store_id"],
                         right["first_name"], right["last_name"])


BUCKETED_JOIN_SQL = SORT_MERGE_JOIN_SQL


def cached_repeated_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Count rows and distinct rentals from one cached copy of the log, then release it.

    Only the column the counts read is kept, so the cached copy is a fraction of the table.
    """
    rental = cache_table(read_table(spark, root, "rental").select("rental_id"), StorageLevel.MEMORY_AND_DISK)
    try:
        n_rows = rental.count()
        view = "rental_cached"
        rental.createOrReplaceTempView(view)
        n_rentals = spark.sql(f"SELECT COUNT(DISTINCT rental_id) AS n FROM {view}").first()["n"]
        spark.catalog.dropTempView(view)
    finally:
        rental.unpersist()
    return spark.createDataFrame([(n_rows, n_rentals)], "n_rows bigint, n_rentals bigint")


CACHED_REPEATED_AGGREGATES_SQL = "SELECT COUNT(*) AS n_rows, COUNT(DISTINCT rental_id) AS n_rentals FROM rental"


def repartition_table(spark: SparkSession, root: str, n: int = 16) -> DataFrame:
    """The rental log spread evenly over ``n`` partitions."""
    return spread_evenly(read_table(spark, root, "rental"), n)


REPARTITION_TABLE_SQL = "SELECT * FROM rental"


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Rentals of 2023 stacked on rentals handled by staff 1 to 60; overlaps appear twice."""
    rental = read_table(spark, root, "rental")
    in_2023 = rental.where((F.col("rental_date") >= moment(dt.datetime(2023, 1, 1)))
                           & (F.col("rental_date") < moment(dt.datetime(2024, 1, 1))))
    early_staff = rental.where(F.col("staff_id") <= 60)
    return stack(in_2023, early_staff)


UNION_ALL_SQL = """
SELECT * FROM rental WHERE year(rental_date) = 2023
UNION ALL SELECT * FROM rental WHERE staff_id <= 60
"""


def limit_rows(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Any ``n`` rental rows, for a quick look."""
    return any_rows(read_table(spark, root, "rental"), n)


def parquet_scan_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows in the rental log, versions and repeats included."""
    return row_count(read_table(spark, root, "rental"), "n")


PARQUET_SCAN_COUNT_SQL = "SELECT COUNT(*) AS n FROM rental"


def _rental_rows(spark: SparkSession, root: str) -> int:
    return read_table(spark, root, "rental").count()


def range_table(spark: SparkSession, root: str) -> DataFrame:
    """Integers 0 <= id < number of rental rows."""
    return integer_range(spark, 0, _rental_rows(spark, root), "id")


RANGE_TABLE_SQL = "SELECT range AS id FROM range((SELECT COUNT(*) FROM rental))"


def generate_table(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded candy-count table with one row per rental row."""
    return candy_table(spark, _rental_rows(spark, root), seed)


def squares(spark: SparkSession, root: str) -> DataFrame:
    """Ids 0..n-1 with their squares, n the number of rental rows."""
    return integer_range(spark, 0, _rental_rows(spark, root), "id").withColumn("square", F.col("id") * F.col("id"))


def _root_of(batch):
    import pandas as pd
    return pd.DataFrame({"id": batch["id"], "root": exact_square_root(batch["square"])})


def map_rows_sqrt(spark: SparkSession, root: str) -> DataFrame:
    """A user function maps every (id, square) row to (id, square root)."""
    return map_rows(squares(spark, root), _root_of, "id bigint, root double")


MAP_ROWS_SQRT_SQL = "SELECT range AS id, CAST(range AS DOUBLE) AS root FROM range((SELECT COUNT(*) FROM rental))"


def map_partitions_side_output(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """As ``map_rows_sqrt``, with one sink per partition receiving an 'id,root' line per row."""
    target = qualified(spark, folder or scratch_path(spark, "sqrt-lines"))

    def lines(out):
        return out["id"].astype(str) + "," + out["root"].astype(str)

    return map_partitions(squares(spark, root), lambda: task_sink(target), _root_of, lines,
                          "id bigint, root double")


MAP_PARTITIONS_SIDE_OUTPUT_SQL = MAP_ROWS_SQRT_SQL
