"""Results that must not depend on time zones, letter forms, spaces, hot keys or empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.functions.text import word_tokens
from kestrel.plans import audit, pricing, stock, tables
from kestrel.session import qualified, scratch_path


@pytest.mark.parametrize("job", [tables.union_all, stock.overdue_rentals])
def test_time_bounds_do_not_follow_the_session_zone(spark, data_root, job):
    before, results = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(str, job(spark, f"{data_root}/sf0.001").collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]


def test_capital_sigma_is_lower_cased_alike_everywhere(spark):
    words = spark.createDataFrame([("ΟΔΟΣ Σας",)], "t string").select(word_tokens("t")).first()[0]
    assert words == ["οδοσ", "σας"]


def test_orphans_are_counted_by_row_under_a_hot_key(spark):
    child = spark.createDataFrame([(1,)] * 500 + [(7,)] * 300 + [(8,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (1,), (2,)], "id int")
    assert audit.foreign_violations(child, "child", "k", parent, "id").first()["violations"] == 301
    assert audit.foreign_violations(child.where("k = 1"), "child", "k", parent, "id").first()["violations"] == 0


def test_sketches_are_exact_for_small_and_close_for_large_groups(spark):
    rental = spark.range(60_000).select(F.when(F.col("id") < 50_000, 1).otherwise(2).cast("long").alias("inventory_id"),
                                        F.when(F.col("id") < 50_000, F.col("id")).otherwise(F.col("id") % 700).alias("renter_id"))
    copies = spark.createDataFrame([(1, 10), (2, 20)], "inventory_id long, film_id long")
    found = dict(map(tuple, stock.distinct_renters_per_film(rental, copies).collect()))
    assert found[20] == 700 and abs(found[10] - 50_000) < 2_500


def test_monthly_files_follow_months_and_a_second_write_replaces_only_its_own(spark):
    path = scratch_path(spark, "months")
    rows = spark.range(0, 6000, 1, 30).select("id", F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 3 * 31).cast("int"))
                                              .alias("month"))
    stock.write_monthly(rows, path)
    assert len(spark.read.parquet(path).inputFiles()) < 30
    stock.write_monthly(rows.where("month = '2024-01-01'").limit(5), path)
    assert sorted(row["count"] for row in spark.read.parquet(path).groupBy("month").count().collect()) == [5, 2000, 2000]


def test_forest_importances_name_every_input_once(spark, data_root):
    found = pricing.saved_importances(spark, pricing.save_price_forest(spark, f"{data_root}/sf0.01")).collect()
    assert len({row["feature"] for row in found}) == len(found) == 34
    assert abs(sum(row["importance"] for row in found) - 1) < 1e-9
    assert [row["importance"] for row in found] == sorted((row["importance"] for row in found), reverse=True)


def test_limit_gives_that_many_rows_of_the_table(spark, data_root):
    assert 0 < tables.limit_rows(spark, f"{data_root}/sf0.001").count() <= 1000


def test_paths_without_a_scheme_get_the_one_spark_uses(spark):
    assert qualified(spark, "/a/b") == "file:///a/b"
    assert qualified(spark, "hdfs://x/a") == "hdfs://x/a"
