"""Plan shapes and data layout: pushdown, pruning, join strategies, partitions, side outputs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from kestrel.operators.layout import bucketed_join, repartition_table, sort_merge_join, write_bucketed
from kestrel.operators.relational import collect_sorted
from kestrel.plans import tables, text
from kestrel.session import read_table
from kestrel.sources.generated import candy_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parquet_scan_prunes_and_pushes(spark, data_root):
    rental = read_table(spark, os.path.join(data_root, "sf0.001"), "rental")
    plan = plan_of(rental.where(F.col("staff_id") <= 60).select("rental_id"))
    assert "PushedFilters: [IsNotNull(staff_id), LessThanOrEqual(staff_id,60)]" in plan
    assert "ReadSchema: struct<rental_id:bigint,staff_id:int>" in plan


def test_python_stop_words_get_single_words(spark):
    docs = spark.createDataFrame([("The sea, the SEA",), (None,), ("",)], "text string")
    counts = text.counts_without_stopwords_udf(docs, ["the"])
    plan = plan_of(counts)
    assert plan.index("ArrowEvalPython") < plan.index("Generate")  # the plan lists later steps first
    assert counts.collect() == [("sea", 2)]


def test_sort_merge_join_and_bucketed_join_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        left = spark.range(0, 2000).select((F.col("id") % 50).alias("k"), F.col("id").alias("v"))
        right = spark.range(0, 50).select(F.col("id").alias("k2"), (F.col("id") * 2).alias("w"))
        assert "SortMergeJoin" in plan_of(sort_merge_join(left, right, "k", "k2"))
        base = tempfile.mkdtemp(prefix="kestrel-bucket-")
        write_bucketed(left, "t_left", "k", 8, f"{base}/l")
        write_bucketed(right, "t_right", "k2", 8, f"{base}/r")
        joined = bucketed_join(spark, "t_left", "t_right", "k", "k2")
        plan = plan_of(joined)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == 2000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_repartition_gives_exactly_n_even_partitions(spark):
    skewed = spark.range(0, 10000).select(F.when(F.col("id") < 4000, 1).otherwise(F.col("id")).alias("k"))
    out = repartition_table(skewed, 16)
    sizes = out.rdd.glom().map(len).collect()
    assert len(sizes) == 16 and max(sizes) <= 1.05 * (10000 / 16)
    assert out.count() == 10000


def test_collect_sorted_keeps_repeats_for_a_hot_key(spark):
    rows = [(1, v % 97) for v in range(3000)] + [(2, 5), (2, 5), (3, 1)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = {r["k"]: r["vals"] for r in collect_sorted(df, "k", "v", "vals", salt_buckets=7).collect()}
    assert got[1] == sorted(v % 97 for v in range(3000))
    assert got[2] == [5, 5] and got[3] == [1]


def test_generated_table_ignores_partitioning(spark):
    a = sorted(map(tuple, candy_table(spark, 5000).collect()))
    b = sorted(map(tuple, candy_table(spark, 5000).repartition(7).collect()))
    assert a == b
    big = candy_table(spark, 1_000_000)
    shares = big.groupBy("state").count().collect()
    assert len(shares) == 10 and all(abs(r["count"] / 1_000_000 - 0.1) < 0.01 for r in shares)
    counts = big.agg(F.min("count"), F.max("count")).first()
    assert (counts[0], counts[1]) == (10, 100)


def test_square_roots_are_exact(spark, data_root):
    out = tables.map_rows_sqrt(spark, os.path.join(data_root, "sf0.001"))
    assert out.where(F.col("root") != F.col("id").cast("double")).count() == 0


def test_cached_counts_release_the_cache(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    row = tables.cached_repeated_aggregates(spark, root).first()
    rental = read_table(spark, root, "rental")
    assert row["n_rows"] == rental.count()
    assert row["n_rentals"] == rental.select("rental_id").distinct().count()
    assert not spark.catalog.tableExists("rental_cached")


def test_salted_join_equals_plain_join_on_a_hot_key(spark):
    from kestrel.operators.layout import hot_keys, salted_join
    left = spark.range(0, 5000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 400).alias("k"),
                                       F.col("id").alias("v"))
    right = spark.range(0, 300).select(F.col("id").alias("k2"), (F.col("id") * 10).alias("w"))
    hot = hot_keys(left, "k", 0.05)
    assert hot == [7]
    salted = salted_join(left, right, "k", "k2", hot, salts=8)
    plain = left.join(right, left["k"] == right["k2"])
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    assert salted_join(left, right, "k", "k2", [], salts=8).count() == plain.count()


def test_salting_spreads_a_hot_key_over_tasks(spark):
    from kestrel.operators.layout import salted_join
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Nine rows in ten carry key 7; the key is computed, so the optimizer cannot fold it away.
        left = spark.range(0, 4000).select(
            F.when(F.col("id") % 10 != 0, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
        right = spark.range(0, 4000).select(F.col("id").alias("k2"))

        def hot_tasks(df):
            return df.where(F.col("k") == 7).select(F.spark_partition_id().alias("p")).distinct().count()

        salted = salted_join(left, right, "k", "k2", [7], salts=8)
        plain = left.hint("merge").join(right, left["k"] == right["k2"])
        assert salted.count() == plain.count() == 4000
        assert hot_tasks(plain) == 1 and hot_tasks(salted) > 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
