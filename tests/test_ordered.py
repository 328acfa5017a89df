"""Running totals, as-of joins, overlaps and ranks over small built tables in which one key holds half the rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import differences, ordered
from kestrel.plans import stock, text
from kestrel.streaming.visits import sessions_of

from .oracle import duck, rows_of_duck, rows_of_spark

START = dt.datetime(2022, 1, 1)


def moments(rng: random.Random, n: int) -> list[dt.datetime]:
    return [START + dt.timedelta(minutes=rng.randrange(400)) for _ in range(n)]


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_as_of_join_equals_brute_force(spark, ranges):
    rng = random.Random(ranges)
    keys = [1] * 6 + [2, 3, 4, 5, None, 7]
    left = [(i, rng.choice(keys), t) for i, t in enumerate(moments(rng, 150))]
    # Key 7 has no right rows, and key 1's lie early, so that its match is carried over many ranges.
    right = [(i, key, START + (t - START) / (20 if key == 1 else 1)) for i, t in enumerate(moments(rng, 60)) if (key := rng.choice(keys)) != 7]
    got = ordered.as_of_join(spark.createDataFrame(left, "id int, k int, t timestamp_ntz"),
                             spark.createDataFrame(right, "rid int, k int, at timestamp_ntz"), "k", "t", "at", "rid", ranges=ranges)
    expected = {i: max(((at, rid) for rid, k, at in right if key is not None and k == key and at <= t), default=(None, None))[1] for i, key, t in left}
    rows = got.select("id", "match.rid").collect()
    assert len(rows) == len(left) and dict(map(tuple, rows)) == expected


@pytest.mark.parametrize("ranges", [1, 6, 30])
def test_running_totals_equal_a_window(spark, ranges):
    rng = random.Random(1)
    rows = [(i, t, rng.randint(-5, 9)) for i, t in enumerate(moments(rng, 120))]
    got = ordered.running_totals(spark.createDataFrame(rows, "id int, t timestamp_ntz, v int"), ["t", "id"], {"n": F.lit(1), "sum": F.col("v")}, ranges)
    expected, total = {}, 0
    for n, (i, _, v) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), 1):
        total += v
        expected[i] = (n, total)
    assert {r["id"]: (r["n"], r["sum"]) for r in got.collect()} == expected


def test_counts_before_equal_brute_force(spark):
    rng = random.Random(2)
    # Half of all rows fall on one moment.
    rows = [(t if rng.random() < 0.5 else START + dt.timedelta(minutes=200), rng.randint(-3, 6)) for t in moments(rng, 200)]
    got = ordered.counts_before(spark.createDataFrame(rows, "t timestamp_ntz, v int"), "t", "v", 7).collect()
    assert {(r["t"], r["v"]): (r["earlier"], r["larger"]) for r in got} == {
        (t, v): (sum(a < t for a, _ in rows), sum(a < t and b > v for a, b in rows)) for t, v in rows} and len(got) == len(set(rows))


def test_larger_before_takes_any_values():
    for values in ([], [3], [5, 5, 5], [9, 1, 9, 0]):
        n = len(values)
        earlier, larger = ordered.larger_before(np.arange(n), np.array(values, np.int64), np.ones(n, np.int64))
        assert earlier.tolist() == list(range(n)) and larger.tolist() == [sum(b > v for b in values[:i]) for i, v in enumerate(values)]


def test_overlaps_equal_brute_force_without_a_cross_join(spark):
    rng = random.Random(3)
    spans = []
    for i in range(120):
        start = START + dt.timedelta(days=rng.randrange(300))
        end = None if rng.random() < 0.1 else start + dt.timedelta(days=rng.randrange(-1, 90))
        spans.append((rng.choice([1, 1, 1, 2, 3]), i, start, end))
    got = ordered.overlapping_pairs(spark.createDataFrame(spans, "k int, id int, start timestamp_ntz, end timestamp_ntz"), "k")
    lasting = [s for s in spans if s[3] is None or s[3] > s[2]]
    last = dt.datetime(9999, 1, 1)
    expected = {(a[0], a[1], b[1]) for a in lasting for b in lasting
                if a[0] == b[0] and (a[2], a[1]) < (b[2], b[1]) and b[2] < (a[3] or last)}
    rows = [tuple(r)[:3] for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_differences_read_only_ranges_that_differ(spark):
    old = spark.range(0, 9000, 3).select("id", (F.col("id") % 7).alias("v"))
    new = old.where("id != 300").withColumn("v", F.when(F.col("id") == 6000, None).otherwise(F.col("v"))).union(spark.sql("SELECT 301L, 5L"))
    got = differences.table_differences(old, new, "id", ["v"], range_rows=20).collect()
    assert {r["id"]: (r["old"] and r["old"]["v"], r["new"] and r["new"]["v"]) for r in got} == {300: (6, None), 301: (None, 5), 6000: (1, None)}
    digests = [differences.range_digests(side, "id", ["v"], 0, 30) for side in (old, new)]
    assert sorted(r["node"] for r in differences.differing_ranges(*digests, levels=3).collect()) == [10, 200]
    assert differences.table_differences(old, old, "id", ["v"]).count() == 0
    assert differences.table_differences(old.limit(0), old.limit(0), "id", ["v"]).count() == 0


def test_reach_is_exact_for_few_and_close_for_many(spark, data_root):
    root = f"{data_root}/sf0.01"
    tables = [spark.read.parquet(f"{root}/{name}.parquet") for name in ("rental", "inventory", "film_category")]
    exact = {row[:3]: row[3] for row in rows_of_duck(duck(root), stock.RENTER_REACH_CUBE_SQL)}
    # Small sketches, so that the larger groups are estimated.
    found = {row[:3]: row[3] for row in rows_of_spark(stock.reach_cube(*tables, log_entries=9))}
    assert found.keys() == exact.keys() and all(found[key] == n for key, n in exact.items() if n <= 100)
    assert max(exact.values()) > 512 and all(abs(found[key] - n) < 0.2 * n for key, n in exact.items())


def test_no_frequent_phrase_is_missed(spark, data_root):
    root = f"{data_root}/sf0.01"
    exact = dict(rows_of_duck(duck(root), text.PHRASE_COUNTS_SQL))
    total, one_in = sum(exact.values()), 1000
    found = dict(rows_of_spark(text.frequent_phrases_of(spark.read.parquet(f"{root}/documents.parquet").repartition(6), one_in)))
    assert {phrase for phrase, n in exact.items() if n * one_in >= total} <= found.keys()
    assert found and all(exact[phrase] * 2 * one_in >= total and abs(n - exact[phrase]) * 2 * one_in <= total for phrase, n in found.items())


def test_a_gap_of_exactly_the_limit_does_not_end_a_session():
    views = {1: (0, 5), 2: (30, 5), 3: (61, 6), 4: (61, 7)}
    assert {started: set(held) for started, held in sessions_of(views, 30).items()} == {0: {1, 2}, 61: {3, 4}}
