"""Reports on what renters and stores do over time: retention, late fees, stock use, recommendations.

A very active renter or a very popular copy is reduced to its distinct days, months or films by a
map-side aggregate before anything is ordered or joined.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.rental import calendar_days, current_rentals, moment, month_start, unique_payments
from kestrel.operators.layout import hot_keys, salted_join
from kestrel.operators.ordered import running_totals
from kestrel.operators.relational import grouped_counts
from kestrel.session import read_table, read_tables, scratch_path

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- renters by month

def rentals_per_return_month(rental: DataFrame) -> DataFrame:
    """Rental rows per renter and month of return; rentals still out have a NULL month."""
    return grouped_counts(rental.select("renter_id", month_start("return_date").alias("bucket")), ["renter_id", "bucket"])


def rentals_per_priority_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Rental rows per renter and month of return."""
    return rentals_per_return_month(read_table(spark, root, "rental"))


RENTALS_PER_PRIORITY_BUCKET_SQL = """
SELECT renter_id, CAST(date_trunc('month', return_date) AS DATE) AS bucket, COUNT(*) AS n
FROM rental GROUP BY 1, 2
"""


def retention(rental: DataFrame) -> DataFrame:
    """Per cohort (renters who began in the same month) and later month, how many still rent.

    Each renter becomes one short list of active months in a single aggregate, from which both the
    cohort and the later months follow.
    """
    months = (rental.groupBy("renter_id").agg(F.collect_set(month_start("rental_date")).alias("months"))
              .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")))
    active = (months.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("renters")))
    # Everybody is active in the first month of their cohort, so its count is the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("renters"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).withColumn("rate", F.col("renters") / F.col("cohort_size"))


def renter_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new renters who still rent in each later month."""
    return retention(read_table(spark, root, "rental"))


RENTER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT renter_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM rental),
     c AS (SELECT renter_id, MIN(month) AS cohort FROM a GROUP BY 1),
     s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_since, COUNT(*) AS renters,
       s.cohort_size, COUNT(*) / s.cohort_size AS rate
FROM a JOIN c USING (renter_id) JOIN s ON s.cohort = c.cohort GROUP BY 1, 2, 4
"""


# ---------------------------------------------------------------- late fees

def late_fees(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Every payment for a rental after its first one, with the days the rental was overdue.

    The first payment is found by an aggregate over rentals paid more than once, so only those
    rentals' payments are joined.
    """
    paid = unique_payments(payment.where(F.col("rental_id").isNotNull()), "renter_id", "rental_id", "amount", "payment_date")
    order = F.struct("payment_date", "payment_id")
    first = (paid.groupBy("rental_id").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("paid"))
             .where(F.col("paid") > 1).select("rental_id", "first"))
    fees = paid.join(first, "rental_id").where(order != F.col("first"))
    state = current_rentals(rental, ["inventory_id", "rental_date", "return_date"])
    terms = inventory.select("inventory_id", "film_id").join(film.select("film_id", "rental_duration"), "film_id")
    days = calendar_days("return_date", "rental_date") - F.col("rental_duration")
    return (fees.join(state, "rental_id").join(terms, "inventory_id", "left")
            .select("payment_id", "rental_id", "renter_id", F.col("amount").alias("late_fee"),
                    F.when(days > 0, days).when(days <= 0, 0).cast("int").alias("overdue_days")))


def payment_late_fee_report(spark: SparkSession, root: str) -> DataFrame:
    """Late fees next to the overdue days of their rentals."""
    return late_fees(*read_tables(spark, root, "payment", "rental", "inventory", "film"))


PAYMENT_LATE_FEE_REPORT_SQL = """
WITH s AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
     p AS (SELECT DISTINCT payment_id, rental_id, renter_id, amount, payment_date FROM payment WHERE rental_id IS NOT NULL),
     late AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY payment_date, payment_id) > 1)
SELECT l.payment_id, l.rental_id, l.renter_id, l.amount AS late_fee,
       CASE WHEN s.return_date IS NOT NULL AND f.film_id IS NOT NULL THEN
         GREATEST(CAST(s.return_date AS DATE) - CAST(s.rental_date AS DATE) - f.rental_duration, 0) END AS overdue_days
FROM late l JOIN s USING (rental_id) LEFT JOIN inventory i ON i.inventory_id = s.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id
"""


# ---------------------------------------------------------------- stock use

def stock_utilisation(rental: DataFrame, inventory: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Copies and copies out per store at the end of every day from ``first_day`` to ``last_day``.

    Rentals of one copy that begin on the same day are merged first, then overlapping ones, so that a
    copy counts once. Each stretch adds one to its store on its first day and takes it off on its last;
    running sums over the days give the copies out, without a row per copy and day.
    """
    end = F.lit(last_day + dt.timedelta(days=1))
    state = current_rentals(rental, ["inventory_id", "rental_date", "return_date"])
    spans = (state.select("inventory_id", F.greatest(F.to_date("rental_date"), F.lit(first_day)).alias("start"),
                          F.least(F.coalesce(F.to_date("return_date"), end), end).alias("stop"))
             .where("start < stop").groupBy("inventory_id", "start").agg(F.max("stop").alias("stop")))
    earlier = Window.partitionBy("inventory_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stretches = spans.withColumn("start", F.greatest("start", F.max("stop").over(earlier))).where("start < stop")
    changes = (stretches.join(inventory.select("inventory_id", "store_id"), "inventory_id")
               .select("store_id", F.inline(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
                                                    F.struct(F.col("stop").alias("day"), F.lit(-1).alias("change")))))
               .groupBy("store_id", "day").agg(F.sum("change").alias("change")))
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    grid = inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies")).select("store_id", "copies", days)
    so_far = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = F.coalesce(F.sum("change").over(so_far), F.lit(0))
    return (grid.join(changes, ["store_id", "day"], "left").withColumn("copies_out", out)
            .select("store_id", "day", "copies", "copies_out", (F.col("copies_out") / F.col("copies")).alias("share")))


def store_stock_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Share of each store's copies out at the end of every day of 2022 to 2024."""
    return stock_utilisation(*read_tables(spark, root, "rental", "inventory"), dt.date(2022, 1, 1), dt.date(2024, 12, 31))


STORE_STOCK_UTILISATION_SQL = """
WITH s AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
     d AS (SELECT CAST(range AS DATE) AS day FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)),
     c AS (SELECT store_id, COUNT(*) AS copies FROM inventory GROUP BY 1),
     o AS (SELECT i.store_id, d.day, COUNT(DISTINCT s.inventory_id) AS n
           FROM s JOIN inventory i USING (inventory_id)
           JOIN d ON CAST(s.rental_date AS DATE) <= d.day
                 AND CAST(COALESCE(s.return_date, TIMESTAMP '9999-01-01') AS DATE) > d.day
           GROUP BY 1, 2)
SELECT c.store_id, d.day, c.copies, COALESCE(o.n, 0) AS copies_out, COALESCE(o.n, 0) / c.copies AS share
FROM c CROSS JOIN d LEFT JOIN o ON o.store_id = c.store_id AND o.day = d.day
"""


# ---------------------------------------------------------------- recommendations

def films_rented(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Distinct pairs of a renter and a film they rented; unknown copies and films are left out."""
    known = inventory.select("inventory_id", "film_id").join(film.select("film_id"), "film_id")
    return rental.select("renter_id", "inventory_id").distinct().join(known, "inventory_id").select("renter_id", "film_id").distinct()


def save_popularity(rented: DataFrame, path: str) -> None:
    """Write every film's ``place`` by the number of its renters, from 1 without gaps.

    Films are numbered range by range, so no task sees all of them.
    """
    renters = rented.groupBy("film_id").agg(F.count(F.lit(1)).alias("renters")).withColumn("fewest_last", -F.col("renters"))
    places = running_totals(renters, ["fewest_last", "film_id"], {"place": F.lit(1)})
    places.select(F.col("place").cast("bigint").alias("place"), "film_id", "renters").write.parquet(path)


def recommend(rented: DataFrame, model: DataFrame, k: int) -> DataFrame:
    """The ``k`` most popular films that each renter has not rented, ranked from 1.

    A renter with n films finds them within the first n + k places, so no renter is paired with the
    whole catalogue. Popular places are shared by most renters; their join is salted.
    """
    films = model.count()
    places = rented.join(model.select("film_id", "place"), "film_id")
    seen = places.groupBy("renter_id").agg(F.collect_list("place").alias("seen"))
    reach = F.sequence(F.lit(1).cast("bigint"), F.least(F.size("seen") + k, F.lit(films)).cast("bigint"))
    fresh = seen.select("renter_id", F.posexplode(F.slice(F.array_except(reach, "seen"), 1, k)).alias("rank", "wanted"))
    found = salted_join(fresh, model.select("place", "film_id"), "wanted", "place", hot_keys(fresh, "wanted"))
    return found.select("renter_id", (F.col("rank") + 1).cast("int").alias("rank"), "film_id")


def film_recommendations(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1), k: int = 10) -> DataFrame:
    """Ten films for every renter, learned before ``cutoff``; the share rented afterwards is logged."""
    rental, inventory, film = read_tables(spark, root, "rental", "inventory", "film")
    work = scratch_path(spark, "film-recommendations")
    films_rented(rental.where(F.col("rental_date") < moment(cutoff)), inventory, film).write.parquet(f"{work}/rented")
    rented = spark.read.parquet(f"{work}/rented")
    save_popularity(rented, f"{work}/model")
    recommend(rented, spark.read.parquet(f"{work}/model"), k).write.parquet(f"{work}/films")
    films = spark.read.parquet(f"{work}/films")
    later = films_rented(rental.where(F.col("rental_date") >= moment(cutoff)), inventory, film)
    hits, given = films.join(later, ["renter_id", "film_id"], "left_semi").count(), films.count()
    log.warning("film_recommendations: %d of %d recommended films were rented later (%.2f%%)", hits, given, 100 * hits / max(given, 1))
    return films
