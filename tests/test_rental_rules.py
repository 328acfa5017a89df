"""Rental-model rules on small hand-built tables, including the awkward cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kestrel.functions import rental as rental_functions
from kestrel.functions.rental import current_rentals
from kestrel.plans import catalog, stock

D = dt.datetime
RENTAL = ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, renter_id bigint, "
          "return_date timestamp_ntz, staff_id int, last_update timestamp_ntz")
PAYMENT = ("payment_id bigint, renter_id bigint, staff_id int, rental_id bigint, amount decimal(5,2), "
           "payment_date timestamp_ntz, last_update timestamp_ntz")


def test_current_state_takes_latest_version(spark):
    rows = [(1, D(2024, 1, 1), 10, 5, None, 1, D(2024, 1, 1)),
            (1, D(2024, 1, 1), 10, 5, D(2024, 1, 4), 1, D(2024, 1, 4)),
            (1, D(2024, 1, 1), 10, 5, D(2024, 1, 4), 1, D(2024, 1, 4)),
            (2, D(2024, 2, 1), 11, 6, None, 1, D(2024, 2, 1))]
    state = {r["rental_id"]: r for r in current_rentals(spark.createDataFrame(rows, RENTAL)).collect()}
    assert len(state) == 2
    assert state[1]["return_date"] == D(2024, 1, 4)
    assert state[2]["return_date"] is None


def _balance_inputs(spark):
    renter = spark.createDataFrame([(5,), (6,), (7,)], "renter_id bigint")
    inventory = spark.createDataFrame([(10, 100), (11, 100), (12, 101)], "inventory_id bigint, film_id bigint")
    film = spark.createDataFrame([(100, Decimal("2.99"), 3), (101, Decimal("0.99"), 5)],
                                 "film_id bigint, rental_rate decimal(4,2), rental_duration int")
    rental = spark.createDataFrame([
        (1, D(2024, 6, 1, 23), 10, 5, D(2024, 6, 4, 1), 1, D(2024, 6, 4, 1)),      # back on the due day
        (2, D(2024, 6, 10), 11, 5, D(2024, 6, 15), 1, D(2024, 6, 15)),             # two days late
        (3, D(2024, 6, 20), 12, 5, None, 1, D(2024, 6, 20)),                       # still out
        (4, D(2024, 6, 25), 10, 6, D(2024, 7, 10), 1, D(2024, 7, 10)),             # returned after as_of
        (5, D(2024, 7, 2), 10, 6, D(2024, 7, 3), 1, D(2024, 7, 3)),                # after as_of
        (6, D(2024, 6, 1), 999, 6, D(2024, 6, 2), 1, D(2024, 6, 2)),               # unknown item
    ], RENTAL)
    payment = spark.createDataFrame([
        (1, 5, 1, 1, Decimal("2.99"), D(2024, 6, 2), D(2024, 6, 2)),
        (1, 5, 1, 1, Decimal("2.99"), D(2024, 6, 2), D(2024, 6, 2)),               # delivered twice
        (2, 5, 1, None, Decimal("-1.00"), D(2024, 6, 30, 23, 59, 59), D(2024, 7, 1)),
        (3, 6, 1, 4, Decimal("5.00"), D(2024, 7, 1), D(2024, 7, 1)),               # after as_of
    ], PAYMENT)
    return renter, rental, inventory, film, payment


def test_holders_flags_two_open_rentals(spark):
    inventory = spark.createDataFrame([(10,), (11,), (12,)], "inventory_id bigint")
    rental = spark.createDataFrame([
        (1, D(2024, 1, 1), 10, 5, None, 1, D(2024, 1, 1)),
        (2, D(2024, 1, 2), 10, 6, None, 1, D(2024, 1, 2)),
        (3, D(2024, 1, 3), 11, 7, None, 1, D(2024, 1, 3)),
        (4, D(2024, 1, 3), 12, 8, None, 1, D(2024, 1, 3)),
        (4, D(2024, 1, 3), 12, 8, D(2024, 1, 5), 1, D(2024, 1, 5)),
    ], RENTAL)
    out = {r["inventory_id"]: (r["renter_id"], r["open_rentals"]) for r in stock.holders(inventory, rental).collect()}
    assert out == {10: (None, 2), 11: (7, 1), 12: (None, 0)}
    status = {r["inventory_id"]: r["in_stock"] for r in stock.stock_status(inventory, rental).collect()}
    assert status == {10: False, 11: False, 12: True}


def test_catalogue_and_actor_info(spark):
    film = spark.createDataFrame([(1, "ALPHA", None, Decimal("0.99"), 90, "G"), (2, "BETA", "d", Decimal("2.99"), None, None),
                                  (3, "ALPHA", None, Decimal("0.99"), 80, "PG")],
                                 "film_id bigint, title string, description string, rental_rate decimal(4,2), "
                                 "length int, rating string")
    category = spark.createDataFrame([(1, "Action"), (1, "Action Hero"), (2, "Drama"), (3, "Action")],
                                     "film_id bigint, category string")
    actor = spark.createDataFrame([(1, "ANA LU", "DE SOUZA"), (2, "bo", "z"), (3, "Nobody", "Ever")],
                                  "actor_id bigint, first_name string, last_name string")
    cast = spark.createDataFrame([(1, 1), (2, 1), (1, 3)], "actor_id bigint, film_id bigint")
    rows = catalog.film_catalogue(film, category, cast, actor).collect()
    assert sorted((r["fid"], r["category"]) for r in rows) == [(1, "Action"), (1, "Action Hero"), (3, "Action")]
    assert {r["actors"] for r in rows if r["fid"] == 1} == {"ANA LU DE SOUZA, bo z"}
    titled = catalog.film_catalogue(film, category, cast, actor, titlecase=True).collect()
    assert {r["actors"] for r in titled if r["fid"] == 1} == {"Ana lu De souza, Bo Z"}
    info = {r["actor_id"]: r["film_info"] for r in catalog.actor_film_info(actor, cast, film, category).collect()}
    assert info[1] == "Action: ALPHA, ALPHA; Action Hero: ALPHA"
    assert info[3] is None


def test_films_with_copies_keeps_films_without_any(spark):
    film = spark.createDataFrame([(1, "A"), (2, "B")], "film_id bigint, title string")
    inventory = spark.createDataFrame([(10, 1, 1), (11, 1, 2), (12, 9, 1)],
                                      "inventory_id bigint, film_id bigint, store_id int")
    got = sorted(tuple(r) for r in catalog.films_with_copies(film, inventory).collect())
    assert got == [(1, "A", 10, 1), (1, "A", 11, 2), (2, "B", None, None)]


def test_duplicate_renters(spark):
    # Made-up renter records for the test: one person typed three ways, one near miss.
    renter = spark.createDataFrame([
        (1, "José", "Ramos", "jr@x.example"),
        (2, " JOSÉ ", "ramos", "JR@x.example"),
        (3, "jose\u0301", "RAMOS ", "jr@x.example"),
        (4, "Jose", "Ramos", "jr@x.example"),
        (5, "Ann", "Lee", None),
        (6, "ann", "LEE", None),
    ], "renter_id bigint, first_name string, last_name string, email string")
    groups = sorted(r["renter_ids"] for r in catalog.duplicate_renters(renter).collect())
    assert groups == [[1, 2, 3], [5, 6]]


def test_rentals_per_task_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(rental_functions, "ROWS_PER_TASK", 100)
    small, large = spark.range(10).toDF("rental_id"), spark.range(3000).toDF("rental_id")
    dealt = rental_functions.dealt_by_rental(small, large)
    assert [table.rdd.getNumPartitions() for table in dealt] == [30, 30]
    assert max(dealt[1].rdd.glom().map(len).collect()) < 200
