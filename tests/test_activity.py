"""Retention, late fees, stock use, recommendations, account merging and gap filling on small built tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kestrel.plans import accounts, activity, pricing, text
from kestrel.session import scratch_path

RENTAL = ("rental_id bigint, inventory_id bigint, renter_id bigint, rental_date timestamp_ntz, "
          "return_date timestamp_ntz, last_update timestamp_ntz")


def day(month: int, number: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2022, month, number, hour)


def test_a_copy_with_overlapping_rentals_counts_once(spark):
    rental = spark.createDataFrame([
        (1, 10, 1, day(1, 1), day(1, 4), day(1, 4)), (2, 10, 2, day(1, 2), day(1, 3), day(1, 3)),
        (3, 10, 3, day(1, 3), day(1, 6), day(1, 6)), (4, 11, 1, day(1, 5), None, day(1, 5)),
        (5, 12, 1, day(1, 2), day(1, 2, 20), day(1, 2)), (6, 99, 1, day(1, 1), None, day(1, 1))], RENTAL)
    inventory = spark.createDataFrame([(10, 1), (11, 1), (12, 1), (13, 2)], "inventory_id bigint, store_id int")
    got = activity.stock_utilisation(rental, inventory, dt.date(2022, 1, 2), dt.date(2022, 1, 7)).orderBy("store_id", "day").collect()
    assert [r["copies_out"] for r in got] == [1, 1, 1, 2, 1, 1] + [0] * 6
    assert got[3]["share"] == pytest.approx(2 / 3)


def test_recommendations_are_new_ranked_and_complete(spark):
    rented = spark.createDataFrame([(r, f) for r in range(1, 6) for f in range(1, r + 1)], "renter_id bigint, film_id bigint")
    path = scratch_path(spark, "test-popularity")
    activity.save_popularity(rented, path)
    got: dict[int, list[int]] = {}
    for row in activity.recommend(rented, spark.read.parquet(path), 2).orderBy("renter_id", "rank").collect():
        got.setdefault(row["renter_id"], []).append(row["film_id"])
        assert row["rank"] == len(got[row["renter_id"]])
    assert got == {1: [2, 3], 2: [3, 4], 3: [4, 5], 4: [5]}


def test_facts_of_unknown_renters_keep_their_id(spark):
    facts = spark.createDataFrame([(1, 5), (2, 6), (3, 77), (3, 77)], "rental_id bigint, renter_id bigint")
    known = spark.createDataFrame([(5, 5), (6, 5)], "old_id bigint, account_id bigint")
    assert sorted(map(tuple, accounts.with_accounts(facts, known).collect())) == [(1, 5), (2, 5), (3, 77), (3, 77)]


def test_gaps_become_medians_and_empty_columns_stay_null(spark):
    columns = ", ".join(f"{c} double" for c in pricing.GAP_COLUMNS)
    rest = (None,) * (len(pricing.GAP_COLUMNS) - 1)
    raw = spark.createDataFrame([(1, 1.0, *rest, 9.0), (1, 1.0, *rest, 9.0), (2, math.nan, *rest, 9.0), (3, 4.0, *rest, 9.0), (4, None, *rest, 9.0)],
                                f"listing_id bigint, {columns}, price double")
    got = pricing.fill_gaps(raw, scratch_path(spark, "test-gaps")).orderBy("listing_id").collect()
    assert [(r["bedrooms"], r["bedrooms_na"]) for r in got] == [(1.0, 0.0), (2.5, 1.0), (4.0, 0.0), (2.5, 1.0)]
    assert {(r["beds"], r["beds_na"]) for r in got} == {(None, 1.0)}


def test_both_ways_of_removing_stop_words_are_timed(spark):
    docs = spark.createDataFrame([("The cat and the CAT",), (None,), ("",)], "text string")
    got = text.timed_stopword_removal(docs, ["the", "and"], scratch_path(spark, "test-timing")).collect()
    assert [(r["method"], r["tokens"], r["kept"]) for r in got] == [("native", 5, 2), ("python", 5, 2)]
    assert all(r["seconds"] > 0 for r in got)


def test_a_word_in_every_document_weighs_nothing(spark):
    docs = spark.createDataFrame([(1, "The the cat"), (2, "the"), (3, None)], "doc_id bigint, text string")
    got = {(r["doc_id"], r["word"]): (r["n"], r["documents"], r["weight"])
           for r in text.term_weights(docs, scratch_path(spark, "test-terms")).collect()}
    assert got == {(1, "the"): (2, 2, 0.0), (1, "cat"): (1, 1, pytest.approx(math.log(2))), (2, "the"): (1, 2, 0.0)}


def test_rows_of_a_common_word_stay_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(text, "COMMON_SHARE", 0.1)  # of 80 rows: "the" is common, the other words are not
    docs = spark.createDataFrame([(i, f"the the w{i // 2}") for i in range(40)], "doc_id bigint, text string")
    rows = text.term_weights(docs, scratch_path(spark, "test-terms")).withColumn("task", F.spark_partition_id()).collect()
    assert len({r["task"] for r in rows if r["word"] == "the"}) > 1
    got = {(r["doc_id"], r["word"]): (r["n"], r["documents"], r["weight"]) for r in rows}
    assert len(rows) == 80 and got == {(i, "the"): (2, 40, 0.0) for i in range(40)} | {
        (i, f"w{i // 2}"): (1, 2, pytest.approx(math.log(20))) for i in range(40)}
