"""Generic operators on small built tables, and the database helpers that need no database."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from kestrel.functions.text import first_position, split_on_any
from kestrel.operators.relational import (derive_columns, filter_rows, flag_threshold, flatten_fields,
                                          grouped_counts, grouped_totals, mean_group_size, project,
                                          sql_over_views, top_k, union_all)
from kestrel.sources.jdbc import connection_properties, jdbc_join, vendor_spark_type


def test_grouped_totals_and_counts(spark):
    # The candy-count example: seven rows, five groups.
    rows = [("TX", "Red", 20), ("NV", "Blue", 66), ("CO", "Blue", 79), ("OR", "Blue", 71),
            ("WA", "Yellow", 93), ("CO", "Blue", 11), ("NV", "Blue", 24)]
    df = spark.createDataFrame(rows, "State string, Color string, Count int")
    totals = [tuple(r) for r in grouped_totals(df, ["State", "Color"], "Count").collect()]
    assert [t[2] for t in totals] == [93, 90, 90, 71, 20]
    assert totals[1][:2] == ("CO", "Blue") and totals[2][:2] == ("NV", "Blue")
    counts = {(r[0], r[1]): r[2] for r in grouped_counts(df, ["State", "Color"]).collect()}
    assert counts[("CO", "Blue")] == 2 and counts[("TX", "Red")] == 1


def test_mean_group_size_and_top_k(spark):
    words = spark.createDataFrame([("cat",), ("elephant",), ("rat",), ("rat",), ("cat",), (None,)], "word string")
    assert mean_group_size(words, "word").first()["mean"] == pytest.approx(1.5)
    usage = spark.createDataFrame([(i, i % 7) for i in range(20)], "uid int, usage int")
    top = [tuple(r) for r in top_k(usage, 3, [F.desc("usage"), F.asc("uid")]).collect()]
    assert top == [(6, 6), (13, 6), (5, 5)]


def test_projection_filter_flags_and_flatten(spark):
    df = spark.createDataFrame([Row(id=1, hits=4535, s=Row(a=Row(b=7))), Row(id=2, hits=12000, s=None)])
    assert project(df, "id AS ident", "hits * 2 AS doubled").columns == ["ident", "doubled"]
    assert [r.id for r in filter_rows(df, "hits > 10000").collect()] == [2]
    assert [r.id for r in filter_rows(df, F.col("s").isNotNull()).collect()] == [1]
    flagged = flag_threshold(df, "hits", 10000, "Big Hitters")
    assert [r["Big Hitters"] for r in flagged.orderBy("id").collect()] == [False, True]
    derived = derive_columns(df, squared="hits * hits")
    assert derived.orderBy("id").first()["squared"] == 4535 * 4535
    flat = flatten_fields(df, b="s.a.b")
    assert flat.count() == 2 and "s" in flat.columns
    assert [r.b for r in flat.orderBy("id").collect()] == [7, None]


def test_union_keeps_duplicates_and_sql_over_views(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(2, "y"), (2, "y")], "k int, v string")
    assert union_all(a, b).count() == 4
    out = sql_over_views(spark, "SELECT v, COUNT(1) AS n FROM t GROUP BY v", t=union_all(a, b))
    assert {r.v: r.n for r in out.collect()} == {"x": 1, "y": 3}


@pytest.mark.parametrize("text,delims,limit", [
    ("asdf fjdk; afed, fjek,asdf, foo", ";, ", -1),
    ("a.b|c.d", ".|", 1),
    ("one\ntwo three", "\n ", -1),
    ("", ",", -1),
])
def test_split_on_any_matches_python(spark, text, delims, limit):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(split_on_any("t", delims, limit).alias("p")).first()["p"]
    want = re.split("[" + re.escape(delims) + "]", text, maxsplit=0 if limit < 0 else limit)
    assert got == want


def test_first_position(spark):
    df = spark.createDataFrame([("in the end",), ("nothing",), (None,), ("Æthe",)], "t string")
    assert [r[0] for r in df.select(first_position("t", "the")).collect()] == [3, -1, None, 1]


def test_vendor_type_mapping():
    assert vendor_spark_type("SERIAL") == "INT"
    assert vendor_spark_type("st_point") == "BINARY"
    assert vendor_spark_type("TimeSeries(row)") == "BINARY"
    assert vendor_spark_type("varchar") is None


def test_jdbc_helpers_refuse_duplicate_names(monkeypatch, spark):
    # Made-up credentials for the test.
    monkeypatch.setenv("TEST_DB_PASSWORD", "not-a-real-secret")
    props = connection_properties(user="reader", password_env="TEST_DB_PASSWORD", driver="x.Driver")
    assert props == {"driver": "x.Driver", "user": "reader", "password": "not-a-real-secret"}
    with pytest.raises(ValueError):
        jdbc_join(spark, "jdbc:none", [("actor", "a"), ("film_actor", "fa")], ["a.actor_id = fa.actor_id"],
                  [("a.actor_id", "actor_id"), ("fa.actor_id", "actor_id")])
