"""Building blocks shared by the rental reports.

The rental table is a change log: a rental may appear while out and again once returned, and
some rows are delivered twice. Payments may be delivered twice too. These helpers turn the raw
tables into the facts the reports need, each with one aggregation keyed so that Spark does a
map-side partial aggregate before the shuffle.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RENTAL_COLUMNS = ["rental_id", "rental_date", "inventory_id", "renter_id",
                  "return_date", "staff_id", "last_update"]


def moment(value: dt.datetime) -> Column:
    """``value`` as a time without a zone. A Python datetime given to Spark directly is an instant,
    which shifts against the tables' times with the session's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def latest_by(df: DataFrame, key: str | list[str], order: str, columns: list[str]) -> DataFrame:
    """Per ``key`` the values of the row with the greatest ``order`` (rows of one key with equal
    ``order`` must be identical).

    One ``max_by`` per column keeps every aggregation buffer fixed-width for fixed-width columns,
    so Spark uses a hash aggregate with a map-side partial step; a single ``max`` over a struct
    would force a sort-based aggregate that sorts the whole table on both sides of the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in columns if c not in keys and c != order]
    aggs = [F.max_by(c, order).alias(c) for c in rest] + [F.max(order).alias(order)]
    return df.groupBy(*keys).agg(*aggs).select(*columns)


def current_rentals(rental: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per rental_id: the version with the latest ``last_update``.

    Versions of one rental with equal ``last_update`` are identical, so any of them will do.
    """
    cols = [c for c in (columns or RENTAL_COLUMNS) if c not in ("rental_id", "last_update")]
    return latest_by(rental, "rental_id", "last_update", ["rental_id", *cols, "last_update"])


def open_rentals(rental: DataFrame) -> DataFrame:
    """Rentals whose current state has no return date: (rental_id, inventory_id, renter_id)."""
    state = current_rentals(rental, ["inventory_id", "renter_id", "return_date"])
    return state.where(F.col("return_date").isNull()).select("rental_id", "inventory_id", "renter_id")


def rental_items(rental: DataFrame) -> DataFrame:
    """rental_id to inventory_id. Every version of a rental names the same item."""
    return rental.groupBy("rental_id").agg(F.min("inventory_id").alias("inventory_id"))


def unique_payments(payment: DataFrame, *columns: str) -> DataFrame:
    """Payments counted once per payment_id (rows equal in payment_id are copies)."""
    cols = list(columns) or ["renter_id", "staff_id", "rental_id", "amount", "payment_date"]
    return payment.select("payment_id", *cols).dropDuplicates(["payment_id"])


# Rentals or payments that a task adds up; some hundred MB of memory hold so many in all steps of a report.
ROWS_PER_TASK = 250_000


def dealt_by_rental(*tables: DataFrame) -> list[DataFrame]:
    """The tables dealt by rental_id over the same partitions, as many as keep a task's rows and memory
    the same however large the tables are.

    Shuffled rows take little space next to what it takes to add them up, so partitions that Spark sizes by
    their bytes would need gigabytes each. Aggregations and joins on rental_id need no further shuffle.
    """
    rows = max(table.count() for table in tables)
    partitions = max(tables[0].sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    return [table.repartition(partitions, "rental_id") for table in tables]


def payments_by_rental(payment: DataFrame) -> DataFrame:
    """Sum and count of distinct payments per non-NULL rental_id.

    Copies of a payment share its rental_id, so de-duplicating on (rental_id, payment_id) is the
    same as on payment_id, and both aggregates cluster on rental_id: with payments ``dealt_by_rental``
    the de-duplication, the sum and a following join on rental_id share one shuffle.
    """
    paid = (payment.where(F.col("rental_id").isNotNull())
            .select("rental_id", "payment_id", "amount")
            .dropDuplicates(["rental_id", "payment_id"]))
    return paid.groupBy("rental_id").agg(F.sum("amount").alias("amount"),
                                         F.count(F.lit(1)).alias("payments"))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(col), "month")


def calendar_days(later: str | Column, earlier: str | Column) -> Column:
    """Calendar date of ``later`` minus calendar date of ``earlier``, in whole days."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(F.to_date(a), F.to_date(b))
