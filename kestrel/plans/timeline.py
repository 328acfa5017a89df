"""Jobs that follow rentals and payments in order of time: journal, ranks, histories, overlaps and monthly series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.rental import current_rentals, month_start, unique_payments
from kestrel.operators.ordered import as_of_join, counts_before, overlapping_pairs, running_totals
from kestrel.session import read_table, read_tables, scratch_path


# ---------------------------------------------------------------- views before rentals

def last_views(rental: DataFrame, visit: DataFrame, inventory: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every rental with the page its renter viewed last before it, and whether it showed the rented film.

    Repeated deliveries of a view are the same view, so they need not be removed first.
    """
    state = current_rentals(rental, ["rental_date", "renter_id", "inventory_id"]).drop("last_update")
    views = visit.select("visit_id", "renter_id", "film_id", "visit_time")
    seen = as_of_join(state, views, "renter_id", "rental_date", "visit_time", "visit_id", "view", ranges)
    return (seen.join(inventory.select("inventory_id", F.col("film_id").alias("rented_film_id")), "inventory_id", "left")
            .select("rental_id", "renter_id", "rental_date", "view.visit_id", "view.visit_time", F.col("view.film_id").alias("viewed_film_id"),
                    (F.col("view.film_id") == F.col("rented_film_id")).alias("same_film")))


def rental_last_view(spark: SparkSession, root: str) -> DataFrame:
    """The film page each renter viewed last before each of their rentals."""
    return last_views(*read_tables(spark, root, "rental", "visit", "inventory"))


RENTAL_LAST_VIEW_SQL = """
WITH s AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
     v AS (SELECT s.rental_id, v.visit_id, v.visit_time, v.film_id FROM s JOIN visit v
           ON v.renter_id = s.renter_id AND v.visit_time <= s.rental_date
           QUALIFY row_number() OVER (PARTITION BY s.rental_id ORDER BY v.visit_time DESC, v.visit_id DESC) = 1)
SELECT s.rental_id, s.renter_id, s.rental_date, v.visit_id, v.visit_time, v.film_id AS viewed_film_id, v.film_id = i.film_id AS same_film
FROM s LEFT JOIN v USING (rental_id) LEFT JOIN inventory i ON i.inventory_id = s.inventory_id
"""


# ---------------------------------------------------------------- double bookings

def double_bookings(rental: DataFrame) -> DataFrame:
    """All pairs of rentals that have one copy out at the same time."""
    state = current_rentals(rental, ["inventory_id", "rental_date", "return_date"])
    spans = state.select("inventory_id", F.col("rental_id").alias("id"), F.col("rental_date").alias("start"), F.col("return_date").alias("end"))
    return (overlapping_pairs(spans, "inventory_id")
            .withColumnsRenamed({"first_id": "first_rental_id", "second_id": "second_rental_id"}))


def copy_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of rentals of one copy that overlap in time, to be corrected."""
    return double_bookings(read_table(spark, root, "rental"))


COPY_DOUBLE_BOOKINGS_SQL = """
WITH s AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
     r AS (SELECT * FROM s WHERE return_date IS NULL OR return_date > rental_date)
SELECT a.inventory_id, a.rental_id AS first_rental_id, b.rental_id AS second_rental_id, b.rental_date AS overlap_start,
       LEAST(a.return_date, b.return_date) AS overlap_end
FROM r a JOIN r b ON a.inventory_id = b.inventory_id AND (a.rental_date, a.rental_id) < (b.rental_date, b.rental_id)
  AND (a.return_date IS NULL OR b.rental_date < a.return_date)
"""


# ---------------------------------------------------------------- journal and ranks of payments

def journal(payment: DataFrame, ranges: int | None = None) -> DataFrame:
    """All payments in order of time, numbered from 1, with the balance after each."""
    entries = unique_payments(payment, "payment_date", "amount")
    totals = running_totals(entries, ["payment_date", "payment_id"], {"entry": F.lit(1).cast("bigint"), "balance": F.col("amount")}, ranges)
    return totals.select("payment_id", "payment_date", "amount", F.col("entry").cast("bigint"), F.col("balance").cast("decimal(18,2)"))


def payment_journal(spark: SparkSession, root: str) -> DataFrame:
    """The chain's cash journal: every payment with its number and the running total."""
    return journal(read_table(spark, root, "payment"))


PAYMENT_JOURNAL_SQL = """
SELECT payment_id, payment_date, amount, row_number() OVER w AS entry, CAST(SUM(amount) OVER w AS DECIMAL(18,2)) AS balance
FROM (SELECT DISTINCT payment_id, payment_date, amount FROM payment)
WINDOW w AS (ORDER BY payment_date, payment_id ROWS UNBOUNDED PRECEDING)
"""


def size_ranks(payment: DataFrame, ranges: int | None = None) -> DataFrame:
    """For every payment the number of earlier ones, and how many of them were larger."""
    paid = unique_payments(payment, "payment_date", "amount")
    counts = counts_before(paid, "payment_date", "amount", ranges)
    return paid.join(counts, ["payment_date", "amount"]).select(
        "payment_id", "amount", "earlier", "larger", F.when(F.col("earlier") > 0, F.col("larger") / F.col("earlier")).alias("share"))


def payment_size_rank(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each payment was when it was made: the share of earlier payments that were larger."""
    return size_ranks(read_table(spark, root, "payment"))


PAYMENT_SIZE_RANK_SQL = """
WITH p AS (SELECT DISTINCT payment_id, payment_date, amount FROM payment),
     c AS (SELECT a.payment_id, a.amount, COUNT(b.payment_id) AS earlier, COUNT(*) FILTER (WHERE b.amount > a.amount) AS larger
           FROM p a LEFT JOIN p b ON b.payment_date < a.payment_date GROUP BY 1, 2)
SELECT payment_id, amount, earlier, larger, CASE WHEN earlier > 0 THEN larger / earlier END AS share FROM c
"""


# ---------------------------------------------------------------- monthly series

def monthly_spend(renter: DataFrame, payment: DataFrame, last_month: dt.date) -> DataFrame:
    """One row per renter and month, from their first month to ``last_month``, with payments, amount and total so far.

    Payments become one short map of months per renter, from which the series is drawn without a join per month.
    """
    paid = unique_payments(payment, "renter_id", "amount", "payment_date").select("renter_id", "amount", month_start("payment_date").alias("month"))
    months = (paid.where(F.col("month") <= F.lit(last_month)).groupBy("renter_id", "month").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
              .groupBy("renter_id").agg(F.min("month").alias("first_paid"),
                                        F.map_from_entries(F.collect_list(F.struct("month", F.struct("payments", "amount")))).alias("paid")))
    series = (renter.select("renter_id", month_start("create_date").alias("created")).join(months, "renter_id", "left")
              .withColumn("first", F.least("created", "first_paid")).where(F.col("first") <= F.lit(last_month))
              .select("renter_id", "paid", F.explode(F.sequence("first", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month")))
    of_month = F.try_element_at("paid", "month")
    so_far = Window.partitionBy("renter_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (series.select("renter_id", "month", F.coalesce(of_month["payments"], F.lit(0)).alias("payments"),
                          F.coalesce(of_month["amount"], F.lit(0)).cast("decimal(15,2)").alias("amount"))
            .withColumn("total", F.sum("amount").over(so_far).cast("decimal(18,2)")))


def renter_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Each renter's spending per month up to the end of 2024, months without payments included."""
    return monthly_spend(*read_tables(spark, root, "renter", "payment"), dt.date(2024, 12, 1))


RENTER_MONTHLY_SPEND_SQL = """
WITH p AS (SELECT renter_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, COUNT(*) AS payments, SUM(amount) AS amount
           FROM (SELECT DISTINCT payment_id, renter_id, amount, payment_date FROM payment) WHERE payment_date < '2025-01-01' GROUP BY 1, 2),
     f AS (SELECT r.renter_id, LEAST(CAST(date_trunc('month', r.create_date) AS DATE), MIN(p.month)) AS first
           FROM renter r LEFT JOIN p USING (renter_id) GROUP BY r.renter_id, r.create_date),
     m AS (SELECT renter_id, CAST(unnest(generate_series(first, DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM f)
SELECT m.renter_id, m.month, COALESCE(p.payments, 0) AS payments, CAST(COALESCE(p.amount, 0) AS DECIMAL(15,2)) AS amount,
       CAST(SUM(COALESCE(p.amount, 0)) OVER (PARTITION BY m.renter_id ORDER BY m.month) AS DECIMAL(18,2)) AS total
FROM m LEFT JOIN p ON p.renter_id = m.renter_id AND p.month = m.month
"""


# ---------------------------------------------------------------- history of rentals

def save_history(rental: DataFrame, path: str) -> None:
    """Write every state each rental was in, with the time from which and up to which it held, to the new folder ``path``.

    Log rows that change nothing but ``last_update`` add no state.
    """
    values = ["rental_date", "inventory_id", "renter_id", "return_date", "staff_id"]
    log = rental.groupBy("rental_id", "last_update").agg(*(F.first(name).alias(name) for name in values))
    versions = Window.partitionBy("rental_id").orderBy("last_update")
    state = F.struct(*values)
    changed = log.withColumn("before", F.lag(state).over(versions)).where(~state.eqNullSafe(F.col("before")))
    changed.select("rental_id", *values, F.col("last_update").alias("valid_from"), F.lead("last_update").over(versions).alias("valid_to")).write.parquet(path)


def rental_history_build(spark: SparkSession, root: str) -> DataFrame:
    """The history table of all rentals, built from the change log."""
    path = scratch_path(spark, "rental-history")
    save_history(read_table(spark, root, "rental"), path)
    return spark.read.parquet(path)


RENTAL_HISTORY_BUILD_SQL = """
WITH d AS (SELECT DISTINCT * FROM rental),
     c AS (SELECT *, lag(struct_pack(a := rental_date, b := inventory_id, c := renter_id, d := return_date, e := staff_id)) OVER w AS before,
                  row_number() OVER w AS version FROM d WINDOW w AS (PARTITION BY rental_id ORDER BY last_update))
SELECT rental_id, rental_date, inventory_id, renter_id, return_date, staff_id, last_update AS valid_from,
       lead(last_update) OVER (PARTITION BY rental_id ORDER BY last_update) AS valid_to
FROM c WHERE version = 1
   OR struct_pack(a := rental_date, b := inventory_id, c := renter_id, d := return_date, e := staff_id) IS DISTINCT FROM before
"""
