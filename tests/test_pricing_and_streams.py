"""Price-model helpers against direct formulas, and streaming ingest across a restart."""

from __future__ import annotations

import datetime as dt
import os
import statistics
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.plans import pricing
from kestrel.session import read_table
from kestrel.streaming import reminders, visits


def test_keyed_split_is_stable_and_near_weights(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("listing_id"))
    a = {r[0]: r[1] for r in pricing.keyed_split(df, "listing_id").collect()}
    b = {r[0]: r[1] for r in pricing.keyed_split(df.repartition(5).union(df.limit(10)), "listing_id").collect()}
    assert all(a[k] == v for k, v in b.items())
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) < 0.01


def test_regression_metrics_formula(spark):
    y = np.array([3.0, 5.0, 2.5, 7.0, 4.0])
    p = np.array([2.5, 5.5, 2.0, 8.0, 4.0])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "price double, prediction double")
    row = pricing.regression_metrics(df, "price", "prediction").first()
    assert row["rmse"] == pytest.approx(np.sqrt(np.mean((y - p) ** 2)))
    assert row["r2"] == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2))


def test_exact_medians(spark):
    rows = [("a", 1.0), ("a", 5.0), ("a", 3.0), ("a", 3.0), ("b", 2.0), ("b", 9.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, price double")
    got = {r["g"]: r["m"] for r in pricing.exact_medians(df, ["g"], "price", "m").collect()}
    want = {g: statistics.median([v for k, v in rows if k == g]) for g in {"a", "b", None}}
    assert got == want


def test_forest_beats_the_mean(spark, data_root):
    row = pricing.rf_price_model(spark, os.path.join(data_root, "sf0.01")).first()
    listing = read_table(spark, os.path.join(data_root, "sf0.01"), "listing")
    assert row["r2"] > 0.3 and row["n_train"] > row["n_test"] > 0
    assert row["rmse"] < listing.agg(F.stddev("price")).first()[0]


def test_saved_linear_model_scores_like_the_fitted_one(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    tested = {r["listing_id"]: r["prediction"] for r in pricing.linear_price_model(spark, root).collect()}
    scored = {r["listing_id"]: r["prediction"] for r in pricing.score_listings(spark, root, pricing.save_linear_model(spark, root)).collect()}
    assert tested and all(scored[k] == pytest.approx(v, rel=1e-6) for k, v in tested.items())


def test_more_features_than_the_solver_takes_are_refused(spark, data_root):
    listing = read_table(spark, os.path.join(data_root, "sf0.01"), "listing")
    many = spark.range(pricing.MAX_FEATURES + 5).select(F.concat(F.lit("z"), "id").alias("zipcode"))
    rows = listing.dropna().limit(1).drop("zipcode").join(F.broadcast(many)).select(listing.columns)
    # Any number of zip codes is taken, but not as many neighbourhoods beside them.
    model = pricing.fit_linear_regression(rows.unionByName(listing))
    assert model.stages[-1].numFeatures > pricing.MAX_FEATURES
    assert model.transform(rows).where(F.abs(F.col("prediction") - F.col("price")) < 1e-6).count() == pricing.MAX_FEATURES + 5
    with pytest.raises(ValueError, match="features"):
        pricing.fit_linear_regression(rows.withColumn("neighbourhood_cleansed", F.col("zipcode")))


D = dt.datetime


def test_views_of_finished_sessions_are_forgotten(spark):
    base = tempfile.mkdtemp(prefix="kestrel-visits-")
    start = D(2024, 1, 1, 8)

    def view(visit: int, minute: int, wait: int = 0) -> tuple:
        return visit, 5, visit % 2, start + dt.timedelta(minutes=minute), start + dt.timedelta(minutes=minute + wait)
    first = [view(1, 0), view(2, 30), view(3, 61), view(4, 300)]
    for rows in (first, first, [view(5, 330), view(6, 272, 60), view(7, 200, 140)]):  # the first delivery comes twice
        spark.createDataFrame(rows, visits.VISIT_SCHEMA).write.mode("append").parquet(f"{base}/views")
        visits.follow_visits(spark, f"{base}/views", f"{base}/work")
        kept = spark.read.parquet(f"{base}/work/open")
        assert kept.where("visit_id < 4").count() == 0 and kept.where("visit_id = 4").count() > 0
    at = [start + dt.timedelta(minutes=minute) for minute in (0, 30, 61, 272, 330)]
    assert sorted(visits.sessions(spark, f"{base}/work").collect()) == [(5, at[0], at[1], 2, 2), (5, at[2], at[2], 1, 1), (5, at[3], at[4], 3, 2)]
    assert [row["visit_id"] for row in visits.late_views(spark, f"{base}/work").collect()] == [7]


def test_linear_model_is_the_minimum_norm_least_squares_fit(spark, data_root):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array
    listing = read_table(spark, os.path.join(data_root, "odd"), "listing")
    train, test = pricing.linear_model_split(listing)
    model = pricing.fit_linear_regression(train)
    prep = Pipeline(stages=model.stages[:3]).fit(train)
    rows = prep.transform(train).select(vector_to_array("features").alias("f"), "price").collect()
    design = np.hstack([np.ones((len(rows), 1)), np.array([r.f for r in rows])])
    coef = np.linalg.lstsq(design, np.array([r.price for r in rows]), rcond=None)[0]
    scored = model.transform(test).select(vector_to_array("features").alias("f"), "prediction").collect()
    want = np.hstack([np.ones((len(scored), 1)), np.array([r.f for r in scored])]) @ coef
    assert np.allclose([r.prediction for r in scored], want, rtol=1e-6, atol=1e-4)


def test_linear_model_takes_any_number_of_zip_codes(spark, data_root, monkeypatch):
    from pyspark.ml.functions import vector_to_array
    monkeypatch.setattr(pricing, "MAX_FEATURES", 130)
    listing = read_table(spark, os.path.join(data_root, "sf0.01"), "listing")
    # Made-up zip codes: a third of the listings get one of 200 more.
    codes = F.when(F.col("listing_id") % 3 == 0, F.concat(F.lit("made-up "), F.col("listing_id") % 200)).otherwise(F.col("zipcode"))
    train, test = pricing.linear_model_split(listing.withColumn("zipcode", codes))
    model = pricing.fit_linear_regression(train)
    fitted, scored = (model.transform(df).select(vector_to_array("features").alias("f"), "price", "prediction").collect() for df in (train, test))
    design, price = np.array([r.f for r in fitted]), np.array([r.price for r in fitted])
    coef = np.linalg.lstsq(design - design.mean(axis=0), price - price.mean(), rcond=1e-11)[0]
    assert design.shape[1] > 200 and len(scored) > 100
    assert np.allclose(model.stages[-1].coefficients.toArray(), coef, rtol=1e-6, atol=1e-6)
    assert np.allclose([r.prediction for r in scored], (np.array([r.f for r in scored]) - design.mean(axis=0)) @ coef + price.mean(), atol=1e-6)


def test_saved_model_with_many_zip_codes_scores_every_listing(spark, data_root, monkeypatch, tmp_path):
    monkeypatch.setattr(pricing, "MAX_FEATURES", 130)
    # Made-up zip codes, one for every fourth listing.
    listing = (read_table(spark, os.path.join(data_root, "sf0.01"), "listing").dropna()
               .withColumn("zipcode", F.when(F.col("listing_id") % 4 == 0, F.concat(F.lit("made-up "), "listing_id")).otherwise(F.col("zipcode"))))
    model = pricing.fit_linear_regression(listing)
    model.write().save(f"file://{tmp_path}/model")
    scored = sorted(pricing.score_table(f"file://{tmp_path}/model", listing).select("listing_id", "prediction").collect())
    assert len(scored) == listing.count() and scored == sorted(model.transform(listing).select("listing_id", "prediction").collect())
