"""Jobs without exact SQL, checked by their laws against exact computations."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kestrel.functions.rental import current_rentals
from kestrel.plans import pricing, stock, text
from kestrel.session import read_table


def test_distinct_renters_estimate(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    est = {r[0]: r[1] for r in stock.approx_distinct_renters_per_film(spark, root).collect()}
    rental, inventory = read_table(spark, root, "rental"), read_table(spark, root, "inventory")
    exact = {r[0]: r[1] for r in rental.join(inventory, "inventory_id").groupBy("film_id")
             .agg(F.count_distinct("renter_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(est[f] == n for f, n in exact.items() if n <= 100)
    close = sum(abs(est[f] - n) <= 0.05 * n for f, n in exact.items())
    assert close >= 0.95 * len(exact)


def test_rental_day_quantiles_are_ordered_and_near_exact_ranks(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {r["category"]: r for r in stock.approx_rental_days_quantiles(spark, root).collect()}
    rental = read_table(spark, root, "rental")
    state = current_rentals(rental, ["rental_date", "inventory_id", "return_date"]).where(
        F.col("return_date").isNotNull())
    days = (state.join(read_table(spark, root, "inventory"), "inventory_id")
            .join(read_table(spark, root, "film_category"), "film_id")
            .select("category", (F.expr("timestampdiff(MICROSECOND, rental_date, return_date)") / 86_400_000_000.0)
                    .alias("d")))
    values = {}
    for r in days.collect():
        values.setdefault(r["category"], []).append(r["d"])
    for category, row in got.items():
        xs = sorted(values[category])
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            rank = sum(x <= v for x in xs)
            assert abs(rank - q * len(xs)) <= 0.01 * len(xs) + 1


def test_vocabulary_estimate(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    n = text.approx_vocabulary_size(spark, root).first()["n"]
    exact = text.word_count_whitespace(spark, root).count()
    assert abs(n - exact) <= 0.05 * exact


def test_features_follow_the_indexes(spark, data_root):
    root = os.path.join(data_root, "odd")
    features = pricing.assemble_features(spark, root)
    indexes = pricing.index_categories(spark, root)
    assert features.count() == indexes.count()
    row = features.first()
    assert len(row["features"]) == 34
    idx = indexes.where(F.col("listing_id") == row["listing_id"]).first()
    assert list(row["features"][:8]) == [idx[c + "_index"] for c in pricing.CATEGORICAL]


def test_one_hot_drops_last_category(spark, data_root):
    rows = pricing.one_hot_encode(spark, os.path.join(data_root, "sf0.01")).collect()
    sizes = {len(r["room_type_vec"]) for r in rows}
    assert sizes == {2}
    assert all(sum(r["room_type_vec"]) <= 1 for r in rows)


def test_split_share_at_scale(spark, data_root):
    out = pricing.listing_split(spark, os.path.join(data_root, "sf0.1"))
    ids = out.select("listing_id", "split").distinct()
    assert ids.groupBy("listing_id").count().where("count > 1").count() == 0
    share = ids.where(F.col("split") == "test").count() / ids.count()
    assert abs(share - 0.2) < 0.01
