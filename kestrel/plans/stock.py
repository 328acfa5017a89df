"""Stock and rental-activity reports: availability, holders, overdue loans, rankings and facts.

All of them start from the current state of each rental (its latest version) or from the
rental-to-copy mapping, aggregate per copy or film, and only then join descriptive tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.rental import (calendar_days, current_rentals, moment, month_start, open_rentals,
                                      rental_items)
from kestrel.operators.layout import hot_keys, salted_join
from kestrel.operators.relational import collect_sorted, mean_group_size, top_k, top_k_per_group
from kestrel.session import read_table, read_tables, scratch_path

log = logging.getLogger(__name__)

CURRENT_STATE_CTE = ("s AS (SELECT * FROM rental QUALIFY row_number() OVER "
                     "(PARTITION BY rental_id ORDER BY last_update DESC) = 1)")


# ---------------------------------------------------------------- availability

def items_out(rental: DataFrame) -> DataFrame:
    """Distinct inventory items with at least one rental still out."""
    return open_rentals(rental).select("inventory_id").distinct()


def stock_status(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """in_stock per inventory item: false when a rental of it is out, true otherwise."""
    out = items_out(rental).withColumn("_out", F.lit(True))
    return (inventory.select("inventory_id").join(out, "inventory_id", "left")
            .select("inventory_id", F.col("_out").isNull().alias("in_stock")))


def inventory_in_stock(spark: SparkSession, root: str) -> DataFrame:
    """Whether each copy is on the shelf."""
    return stock_status(*read_tables(spark, root, "inventory", "rental"))


INVENTORY_IN_STOCK_SQL = f"""
WITH {CURRENT_STATE_CTE}
SELECT i.inventory_id,
       NOT EXISTS (SELECT 1 FROM s WHERE s.inventory_id = i.inventory_id AND s.return_date IS NULL) AS in_stock
FROM inventory i
"""


def _copies(inventory: DataFrame, film_id: int | None, store_id: int | None) -> DataFrame:
    copies = inventory.select("inventory_id", "film_id", "store_id")
    if film_id is not None:
        copies = copies.where(F.col("film_id") == film_id)
    if store_id is not None:
        copies = copies.where(F.col("store_id") == store_id)
    return copies


def copies_in_stock(inventory: DataFrame, rental: DataFrame, film_id: int | None = None,
                    store_id: int | None = None) -> DataFrame:
    """Copies with no rental out (never-rented copies included), optionally of one film/store."""
    return _copies(inventory, film_id, store_id).join(items_out(rental), "inventory_id", "left_anti")


def copies_out(inventory: DataFrame, rental: DataFrame, film_id: int | None = None,
               store_id: int | None = None) -> DataFrame:
    """Copies with at least one rental out, each once, optionally of one film/store."""
    return _copies(inventory, film_id, store_id).join(items_out(rental), "inventory_id", "left_semi")


def film_in_stock(spark: SparkSession, root: str) -> DataFrame:
    """Copies available to rent now."""
    return copies_in_stock(*read_tables(spark, root, "inventory", "rental"))


def film_not_in_stock(spark: SparkSession, root: str) -> DataFrame:
    """Copies out on rental now."""
    return copies_out(*read_tables(spark, root, "inventory", "rental"))


FILM_IN_STOCK_SQL = f"""
WITH {CURRENT_STATE_CTE}
SELECT inventory_id, film_id, store_id FROM inventory
WHERE inventory_id NOT IN (SELECT inventory_id FROM s WHERE return_date IS NULL)
"""
FILM_NOT_IN_STOCK_SQL = f"""
WITH {CURRENT_STATE_CTE}
SELECT inventory_id, film_id, store_id FROM inventory
WHERE inventory_id IN (SELECT inventory_id FROM s WHERE return_date IS NULL)
"""


def holders(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per inventory item: number of rentals out and, when exactly one, its renter."""
    held = (open_rentals(rental).groupBy("inventory_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.max("renter_id").alias("_renter")))
    return (inventory.select("inventory_id").join(held, "inventory_id", "left")
            .select("inventory_id",
                    F.when(F.col("_n") == 1, F.col("_renter")).alias("renter_id"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("open_rentals")))


def inventory_holder(spark: SparkSession, root: str) -> DataFrame:
    """Holder of each copy; copies showing several open rentals are written out as errors."""
    work = scratch_path(spark, "inventory-holder")
    holders(*read_tables(spark, root, "inventory", "rental")).write.parquet(f"{work}/holders")
    result, errors_path = spark.read.parquet(f"{work}/holders"), f"{work}/errors"
    result.where(F.col("open_rentals") > 1).write.parquet(errors_path)
    log.warning("inventory_holder: %d copies with several open rentals, written to %s",
                spark.read.parquet(errors_path).count(), errors_path)
    return result


INVENTORY_HOLDER_SQL = f"""
WITH {CURRENT_STATE_CTE},
     o AS (SELECT inventory_id, COUNT(*) AS n, MAX(renter_id) AS r FROM s
           WHERE return_date IS NULL GROUP BY inventory_id)
SELECT i.inventory_id, CASE WHEN o.n = 1 THEN o.r END AS renter_id,
       CAST(COALESCE(o.n, 0) AS INTEGER) AS open_rentals
FROM inventory i LEFT JOIN o ON o.inventory_id = i.inventory_id
"""


# ---------------------------------------------------------------- overdue rentals

def overdue(rental: DataFrame, inventory: DataFrame, film: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rentals out at ``as_of`` whose due time (rental plus the film's duration) has passed."""
    state = (current_rentals(rental, ["rental_date", "inventory_id", "renter_id", "return_date"])
             .where(F.col("return_date").isNull()))
    items = (inventory.select("inventory_id", "film_id")
             .join(film.select("film_id", "rental_duration"), "film_id"))
    due = F.expr("timestampadd(DAY, rental_duration, rental_date)")
    return (state.where(F.col("rental_date") <= moment(as_of))
            .join(items, "inventory_id")
            .withColumn("due", due)
            .where(F.col("due") < moment(as_of))
            .select("rental_id", "renter_id", "inventory_id", "film_id", "due",
                    F.datediff(F.lit(as_of.date()), F.to_date("due")).cast("int").alias("days_overdue")))


def overdue_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Rentals out past their due date at 2024-12-31 23:59:59."""
    return overdue(*read_tables(spark, root, "rental", "inventory", "film"),
                   dt.datetime(2024, 12, 31, 23, 59, 59))


OVERDUE_RENTALS_SQL = f"""
WITH {CURRENT_STATE_CTE}
SELECT s.rental_id, s.renter_id, s.inventory_id, i.film_id,
       s.rental_date + to_days(f.rental_duration) AS due,
       CAST(DATE '2024-12-31' - CAST(s.rental_date + to_days(f.rental_duration) AS DATE) AS INTEGER) AS days_overdue
FROM s JOIN inventory i ON i.inventory_id = s.inventory_id JOIN film f ON f.film_id = i.film_id
WHERE s.return_date IS NULL AND s.rental_date <= TIMESTAMP '2024-12-31 23:59:59'
  AND s.rental_date + to_days(f.rental_duration) < TIMESTAMP '2024-12-31 23:59:59'
"""


# ---------------------------------------------------------------- rankings

def rentals_per_copy(rental: DataFrame) -> DataFrame:
    """Distinct rentals per inventory item."""
    return rental_items(rental).groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))


def most_rented_films(rental: DataFrame, inventory: DataFrame, film: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films with most distinct rentals, ties by film id."""
    per_film = (rentals_per_copy(rental)
                .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("rentals").cast("bigint").alias("rentals"))
                .join(film.select("film_id", "title"), "film_id"))
    return top_k(per_film, k, [F.desc("rentals"), F.asc("film_id")]).select("film_id", "title", "rentals")


def top_films(spark: SparkSession, root: str) -> DataFrame:
    """The ten most rented films, ties by film id."""
    return most_rented_films(*read_tables(spark, root, "rental", "inventory", "film"), k=10)


TOP_FILMS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id FROM rental)
SELECT f.film_id, f.title, COUNT(*) AS rentals
FROM r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
GROUP BY f.film_id, f.title ORDER BY rentals DESC, f.film_id LIMIT 10
"""


def most_rented_per_store(rental: DataFrame, inventory: DataFrame, film: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most rented films of each store, ties by film id."""
    per_store_film = (rentals_per_copy(rental)
                      .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
                      .groupBy("store_id", "film_id").agg(F.sum("rentals").cast("bigint").alias("rentals"))
                      .join(film.select("film_id", "title"), "film_id"))
    ranked = top_k_per_group(per_store_film, "store_id", k, [F.desc("rentals"), F.asc("film_id")])
    return ranked.select(F.col("store_id").cast("int"), F.col("rank").cast("int"), "film_id", "title", "rentals")


def top_films_per_store(spark: SparkSession, root: str) -> DataFrame:
    """The three most rented films at each store."""
    return most_rented_per_store(*read_tables(spark, root, "rental", "inventory", "film"), k=3)


TOP_FILMS_PER_STORE_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
     c AS (SELECT i.store_id, f.film_id, f.title, COUNT(*) AS rentals
           FROM r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
           GROUP BY i.store_id, f.film_id, f.title)
SELECT store_id, CAST(rank AS INTEGER) AS rank, film_id, title, rentals FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY rentals DESC, film_id) AS rank FROM c)
WHERE rank <= 3
"""


# ---------------------------------------------------------------- late returns

def late_return_rates(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                      film_category: DataFrame) -> DataFrame:
    """Share of returned rentals that came back after the film's rental duration, per category."""
    returned = (current_rentals(rental, ["rental_date", "inventory_id", "return_date"])
                .where(F.col("return_date").isNotNull()))
    items = (inventory.select("inventory_id", "film_id")
             .join(film.select("film_id", "rental_duration"), "film_id"))
    per_film = (returned.join(items, "inventory_id")
                .withColumn("_late", (calendar_days("return_date", "rental_date") > F.col("rental_duration")).cast("int"))
                .groupBy("film_id").agg(F.count(F.lit(1)).alias("returned"), F.sum("_late").alias("late")))
    return (per_film.join(film_category.select("film_id", "category"), "film_id")
            .groupBy("category")
            .agg(F.sum("returned").cast("bigint").alias("returned"), F.sum("late").cast("bigint").alias("late"))
            .withColumn("rate", F.col("late") / F.col("returned")))


def late_return_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of returned rentals that came back late, per category."""
    return late_return_rates(*read_tables(spark, root, "rental", "inventory", "film", "film_category"))


LATE_RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH {CURRENT_STATE_CTE},
     x AS (SELECT fc.category,
                  CASE WHEN CAST(s.return_date AS DATE) - CAST(s.rental_date AS DATE) > f.rental_duration
                       THEN 1 ELSE 0 END AS late
           FROM s JOIN inventory i ON i.inventory_id = s.inventory_id JOIN film f ON f.film_id = i.film_id
           JOIN film_category fc ON fc.film_id = f.film_id
           WHERE s.return_date IS NOT NULL)
SELECT category, COUNT(*) AS returned, CAST(SUM(late) AS BIGINT) AS late, SUM(late) / COUNT(*) AS rate
FROM x GROUP BY category
"""


# ---------------------------------------------------------------- staff activity

def staff_activity(rental: DataFrame, staff: DataFrame) -> DataFrame:
    """Distinct rentals handled per staff member and calendar month, with the member's store."""
    per_month = (rental.select("staff_id", month_start("rental_date").alias("month"), "rental_id")
                 .groupBy("staff_id", "month").agg(F.count_distinct("rental_id").alias("rentals")))
    return (per_month.join(staff.select("staff_id", "store_id", "first_name", "last_name"), "staff_id")
            .select(F.col("staff_id").cast("int"), "month", F.col("store_id").cast("int"),
                    "first_name", "last_name", "rentals"))


def store_staff_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rentals handled per staff member and month, with the member's store."""
    return staff_activity(*read_tables(spark, root, "rental", "staff"))


STORE_STAFF_ACTIVITY_SQL = """
SELECT r.staff_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month, s.store_id,
       s.first_name, s.last_name, COUNT(DISTINCT r.rental_id) AS rentals
FROM rental r JOIN staff s ON s.staff_id = r.staff_id
GROUP BY r.staff_id, 2, s.store_id, s.first_name, s.last_name
"""


# ---------------------------------------------------------------- rental facts

FACT_COLUMNS = ["rental_id", "rental_date", "return_date", "renter_id", "inventory_id", "film_id",
                "title", "rental_rate", "store_id", "home_store_id", "city", "country", "month",
                "rental_days"]


def rental_facts(rental: DataFrame, inventory: DataFrame, film: DataFrame, renter: DataFrame,
                 store: DataFrame, city: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """The wide rental fact: current state with copy, film, home store and store city.

    Copies are joined to their film and store city first (a table the size of the inventory),
    so the large fact side is shuffled twice (by copy, then by renter) rather than four times.
    Every join is a left join: a missing match gives NULLs, never a lost rental. Renters holding
    more than ``hot_share`` of the log are salted in the renter join, so the club account's rows
    are spread over many tasks.
    """
    state = current_rentals(rental, ["rental_date", "inventory_id", "renter_id", "return_date"])
    store_city = (store.select("store_id", "city_id")
                  .join(city.select("city_id", "city", "country"), "city_id", "left")
                  .drop("city_id"))
    items = (inventory.select("inventory_id", "film_id", "store_id")
             .join(film.select("film_id", "title", "rental_rate"), "film_id", "left")
             .join(store_city, "store_id", "left"))
    homes = renter.select(F.col("renter_id").alias("home_renter_id"), F.col("store_id").alias("home_store_id"))
    hot = hot_keys(rental.select("renter_id"), "renter_id", hot_share)
    with_items = state.join(items, "inventory_id", "left")
    return (salted_join(with_items, homes, "renter_id", "home_renter_id", hot, how="left")
            .drop("home_renter_id")
            .withColumn("month", month_start("rental_date"))
            .withColumn("rental_days", calendar_days("return_date", "rental_date"))
            .select(*FACT_COLUMNS))


def write_monthly(df: DataFrame, path: str) -> None:
    """Write partitioned by month, replacing only the months present in ``df``.

    Rows are brought together by month first, so that the number of files does not grow with the
    number of tasks; adaptive execution splits a large month near its advisory partition size.
    """
    (df.hint("rebalance", "month").sortWithinPartitions("month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def rental_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the rental fact table, write it partitioned by month and read it back."""
    facts = rental_facts(*read_tables(spark, root, "rental", "inventory", "film", "renter", "store", "city"))
    path = scratch_path(spark, "rental-facts")
    write_monthly(facts, path)
    return spark.read.parquet(path).select(*FACT_COLUMNS)


RENTAL_FACT_BUILD_SQL = f"""
WITH {CURRENT_STATE_CTE}
SELECT s.rental_id, s.rental_date, s.return_date, s.renter_id, s.inventory_id, i.film_id, f.title,
       f.rental_rate, i.store_id, r.store_id AS home_store_id, c.city, c.country,
       CAST(date_trunc('month', s.rental_date) AS DATE) AS month,
       CAST(CAST(s.return_date AS DATE) - CAST(s.rental_date AS DATE) AS INTEGER) AS rental_days
FROM s LEFT JOIN inventory i ON i.inventory_id = s.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN renter r ON r.renter_id = s.renter_id
LEFT JOIN store st ON st.store_id = i.store_id
LEFT JOIN city c ON c.city_id = st.city_id
"""


# ---------------------------------------------------------------- per-renter lists and sizes

def collect_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Every rental id of each renter, repeats and versions kept, sorted ascending."""
    return collect_sorted(read_table(spark, root, "rental"), "renter_id", "rental_id", "rental_ids")


COLLECT_BY_KEY_SQL = """
SELECT renter_id, list(rental_id ORDER BY rental_id) AS rental_ids FROM rental GROUP BY renter_id
"""


def mean_rentals_per_renter(spark: SparkSession, root: str) -> DataFrame:
    """Mean number of distinct rentals per renter who rented at least once."""
    return mean_group_size(read_table(spark, root, "rental"), "renter_id", "rental_id")


MEAN_RENTALS_PER_RENTER_SQL = """
SELECT AVG(n)::DOUBLE AS mean FROM (SELECT renter_id, COUNT(DISTINCT rental_id) AS n FROM rental GROUP BY renter_id)
"""


# ---------------------------------------------------------------- approximate reach and quantiles

def distinct_renters_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct renters per film from one theta sketch per film: exact up to about 8,000 renters,
    then within about one percent."""
    pairs = (rental.select("inventory_id", "renter_id")
             .join(inventory.select("inventory_id", "film_id"), "inventory_id"))
    renters = F.theta_sketch_estimate(F.theta_sketch_agg("renter_id", 13))
    return pairs.groupBy("film_id").agg(renters.cast("bigint").alias("renters"))


def approx_distinct_renters_per_film(spark: SparkSession, root: str) -> DataFrame:
    """Distinct renters per film, estimated for large films and exact for small ones."""
    return distinct_renters_per_film(*read_tables(spark, root, "rental", "inventory"))


def rental_days_quantiles(rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of rental length in fractional days per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the aggregate is
    partial on the map side and its rank error is at most 1/``accuracy`` of the group size.
    """
    days = F.expr("timestampdiff(MICROSECOND, rental_date, return_date)") / F.lit(86_400_000_000.0)
    returned = (current_rentals(rental, ["rental_date", "inventory_id", "return_date"])
                .where(F.col("return_date").isNotNull())
                .select("inventory_id", days.alias("days")))
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return (returned.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film_category.select("film_id", "category"), "film_id")
            .groupBy("category").agg(q.alias("q"))
            .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_rental_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rental length per category."""
    return rental_days_quantiles(*read_tables(spark, root, "rental", "inventory", "film_category"))


def stock_counts(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film and store: copies owned, copies available and copies out on rental."""
    status = stock_status(inventory, rental)
    return (inventory.select("inventory_id", "film_id", "store_id").join(status, "inventory_id")
            .groupBy("film_id", "store_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count(F.when(F.col("in_stock"), 1)).alias("available"),
                 F.count(F.when(~F.col("in_stock"), 1)).alias("out"))
            .select("film_id", F.col("store_id").cast("int"), "copies", "available", "out"))


def film_stock_counts(spark: SparkSession, root: str) -> DataFrame:
    """Copies owned, available and out per film and store, the counts the stock lists add up to."""
    return stock_counts(*read_tables(spark, root, "inventory", "rental"))


FILM_STOCK_COUNTS_SQL = f"""
WITH {CURRENT_STATE_CTE},
     o AS (SELECT DISTINCT inventory_id FROM s WHERE return_date IS NULL)
SELECT i.film_id, i.store_id, COUNT(*) AS copies,
       COUNT(*) FILTER (WHERE o.inventory_id IS NULL) AS available,
       COUNT(*) FILTER (WHERE o.inventory_id IS NOT NULL) AS out
FROM inventory i LEFT JOIN o ON o.inventory_id = i.inventory_id
GROUP BY i.film_id, i.store_id
"""


# ---------------------------------------------------------------- reach of stores, categories and months

def reach_cube(rental: DataFrame, inventory: DataFrame, film_category: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated number of renters per store, category and month, and for every way to merge these.

    The rentals are read once, into one sketch per store, category and month; the sketches are then merged
    upwards. A sketch keeps 2^``log_entries`` hashes: below that number of renters it is exact, above, its
    relative standard error is 2^(-``log_entries`` / 2), 0.8 per cent by default.
    """
    items = inventory.select("inventory_id", "store_id", "film_id").join(film_category.select("film_id", "category").distinct(), "film_id", "left")
    cells = (rental.select("inventory_id", "renter_id", month_start("rental_date").alias("month")).join(items, "inventory_id")
             .groupBy("store_id", "category", "month").agg(F.theta_sketch_agg("renter_id", log_entries).alias("sketch")))
    merged = cells.cube("store_id", "category", "month").agg(F.theta_union_agg("sketch", log_entries).alias("sketch"), F.grouping("category").alias("merged"))
    # Films without a category count only where categories are merged.
    return merged.where("merged = 1 OR category IS NOT NULL").select(
        "store_id", "category", "month", F.theta_sketch_estimate("sketch").cast("bigint").alias("renters"))


def renter_reach_cube(spark: SparkSession, root: str) -> DataFrame:
    """How many different renters each store, film category and month reaches, alone and combined."""
    return reach_cube(*(read_table(spark, root, name) for name in ("rental", "inventory", "film_category")))


# The exact numbers, for comparison.
RENTER_REACH_CUBE_SQL = """
WITH f AS (SELECT r.renter_id, i.store_id, c.category, CAST(date_trunc('month', r.rental_date) AS DATE) AS month
           FROM rental r JOIN inventory i USING (inventory_id)
           LEFT JOIN (SELECT DISTINCT film_id, category FROM film_category) c ON c.film_id = i.film_id)
SELECT store_id, category, month, COUNT(DISTINCT renter_id) AS renters FROM f
GROUP BY CUBE (store_id, category, month) HAVING GROUPING(category) = 1 OR category IS NOT NULL
"""
