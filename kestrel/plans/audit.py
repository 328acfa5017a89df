"""Integrity rules over the rental tables, counted as violations per rule.

Rules on one table share one aggregate (the key and repeat rules share one grouping of
identical rows); foreign-key rules are an anti join against the parent's keys. The
rows are stacked with ``unionByName``; every rule is present, with 0 when nothing is wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import read_table

# The ratings the film table allows, compared exactly.
FILM_RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]

KEY_RULES = [("rental", "rental_id"), ("payment", "payment_id")]
NOT_NULL_RULES = [("payment", "rental_id"), ("film", "rating"), ("film", "length")]
ALLOWED_RULES = [("film", "rating", FILM_RATINGS)]
FOREIGN_RULES = [("rental", "inventory_id", "inventory", "inventory_id"),
                 ("rental", "renter_id", "renter", "renter_id"),
                 ("payment", "rental_id", "rental", "rental_id"),
                 ("payment", "renter_id", "renter", "renter_id"),
                 ("inventory", "film_id", "film", "film_id"),
                 ("film_actor", "actor_id", "actor", "actor_id"),
                 ("film_actor", "film_id", "film", "film_id")]


def _rows(df: DataFrame, table: str, rules: list[tuple[str, str, F.Column]]) -> DataFrame:
    """One aggregate over ``df`` counting each (column, rule, count expression), as one row per rule."""
    counts = df.agg(*[c.cast("bigint").alias(f"_v{i}") for i, (_, _, c) in enumerate(rules)])
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                        F.lit(rule).alias("rule"),
                        F.coalesce(F.col(f"_v{i}"), F.lit(0).cast("bigint")).alias("violations"))
               for i, (col, rule, _) in enumerate(rules)]
    return counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def key_and_repeat_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """From one grouping of identical rows: values of ``key`` held by more than one distinct row,
    and rows beyond the first of identical rows."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = copies.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), F.sum(F.col("_n") - 1).alias("_extra"))
    return _rows(per_key, table, [(key, "key", F.count(F.when(F.col("_rows") > 1, 1))),
                                  ("*", "repeat", F.sum("_extra"))])


def column_violations(df: DataFrame, table: str, not_null: list[str],
                      allowed: list[tuple[str, list[str]]]) -> DataFrame:
    """NULL counts and counts of non-NULL values outside an allowed list, in one pass."""
    rules = [(c, "not_null", F.count(F.when(F.col(c).isNull(), 1))) for c in not_null]
    rules += [(c, "allowed", F.count(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*vals), 1)))
              for c, vals in allowed]
    return _rows(df, table, rules)


def foreign_violations(child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` has no match in ``parent``.

    Rows are counted per key first, so that the anti join sees each key once, however many rows it
    has. It needs no de-duplicated parent keys, as a repeated match changes nothing.
    """
    keys = parent.select(F.col(parent_key).alias(column))
    counts = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    orphans = counts.join(keys, column, "left_anti")
    return _rows(orphans, table, [(column, "foreign", F.coalesce(F.sum("_n"), F.lit(0)))])


def audit(tables: dict[str, DataFrame]) -> DataFrame:
    """All rules over the named tables, one row per rule."""
    parts = [key_and_repeat_violations(tables[t], t, k) for t, k in KEY_RULES]
    for t in sorted({t for t, _ in NOT_NULL_RULES} | {t for t, _, _ in ALLOWED_RULES}):
        parts.append(column_violations(tables[t], t, [c for tt, c in NOT_NULL_RULES if tt == t],
                                       [(c, v) for tt, c, v in ALLOWED_RULES if tt == t]))
    parts += [foreign_violations(tables[t], t, c, tables[p], pk) for t, c, p, pk in FOREIGN_RULES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the rental tables' key, repeat, not-null, allowed-value and foreign-key rules."""
    names = ["rental", "payment", "renter", "inventory", "film", "film_actor", "actor"]
    return audit({n: read_table(spark, root, n) for n in names})


CONSTRAINT_AUDIT_SQL = """
SELECT 'rental' AS table_name, 'rental_id' AS column_name, 'key' AS rule,
       (SELECT COUNT(*) FROM (SELECT rental_id FROM (SELECT DISTINCT * FROM rental) GROUP BY rental_id HAVING COUNT(*) > 1)) AS violations
UNION ALL SELECT 'payment', 'payment_id', 'key',
       (SELECT COUNT(*) FROM (SELECT payment_id FROM (SELECT DISTINCT * FROM payment) GROUP BY payment_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'rental', '*', 'repeat', (SELECT COUNT(*) FROM rental) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rental))
UNION ALL SELECT 'payment', '*', 'repeat', (SELECT COUNT(*) FROM payment) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment))
UNION ALL SELECT 'payment', 'rental_id', 'not_null', (SELECT COUNT(*) FROM payment WHERE rental_id IS NULL)
UNION ALL SELECT 'film', 'rating', 'not_null', (SELECT COUNT(*) FROM film WHERE rating IS NULL)
UNION ALL SELECT 'film', 'length', 'not_null', (SELECT COUNT(*) FROM film WHERE length IS NULL)
UNION ALL SELECT 'film', 'rating', 'allowed',
       (SELECT COUNT(*) FROM film WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17'))
UNION ALL SELECT 'rental', 'inventory_id', 'foreign',
       (SELECT COUNT(*) FROM rental WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory))
UNION ALL SELECT 'rental', 'renter_id', 'foreign',
       (SELECT COUNT(*) FROM rental WHERE renter_id IS NOT NULL AND renter_id NOT IN (SELECT renter_id FROM renter))
UNION ALL SELECT 'payment', 'rental_id', 'foreign',
       (SELECT COUNT(*) FROM payment WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental))
UNION ALL SELECT 'payment', 'renter_id', 'foreign',
       (SELECT COUNT(*) FROM payment WHERE renter_id IS NOT NULL AND renter_id NOT IN (SELECT renter_id FROM renter))
UNION ALL SELECT 'inventory', 'film_id', 'foreign',
       (SELECT COUNT(*) FROM inventory WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film))
UNION ALL SELECT 'film_actor', 'actor_id', 'foreign',
       (SELECT COUNT(*) FROM film_actor WHERE actor_id IS NOT NULL AND actor_id NOT IN (SELECT actor_id FROM actor))
UNION ALL SELECT 'film_actor', 'film_id', 'foreign',
       (SELECT COUNT(*) FROM film_actor WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film))
"""
