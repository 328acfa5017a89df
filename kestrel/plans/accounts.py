"""Renter accounts: merging double registrations and loading deliveries in several formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.rental import unique_payments
from kestrel.operators.layout import hot_keys, salted_join
from kestrel.operators.relational import union_all
from kestrel.plans.catalog import match_key
from kestrel.session import read_tables, scratch_path
from kestrel.sources.files import CSV_NULL_MARKER, parse_json_lines, read_avro, read_orc


# ---------------------------------------------------------------- double registrations

def people(renter: DataFrame) -> DataFrame:
    """One row per person: the smallest of their ids as the account, and all of their ids."""
    keys = [match_key(c).alias(f"{c}_key") for c in ("first_name", "last_name", "email")]
    return (renter.select("renter_id", *keys).groupBy("first_name_key", "last_name_key", "email_key")
            .agg(F.sort_array(F.collect_set("renter_id")).alias("merged_ids"))
            .select(F.col("merged_ids")[0].alias("renter_id"), "merged_ids"))


def with_accounts(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """``facts`` with every ``renter_id`` replaced by its account; unknown ids stay.

    A very active renter's rows are spread over several tasks.
    """
    joined = salted_join(facts, accounts, "renter_id", "old_id", hot_keys(facts, "renter_id"), how="left")
    return joined.withColumn("renter_id", F.coalesce("account_id", "renter_id")).select(facts.columns)


def merge_accounts(renter: DataFrame, rental: DataFrame, payment: DataFrame, work: str) -> DataFrame:
    """Merge renters who are the same person, and move their rentals and payments to one account.

    Writes ``accounts`` (old to account id), ``rental`` and ``payment`` under ``work``; returns one row
    per person with the totals of the rewritten tables.
    """
    spark = renter.sparkSession
    people(renter).write.parquet(f"{work}/people")
    merged = spark.read.parquet(f"{work}/people")
    (merged.select(F.explode("merged_ids").alias("old_id"), F.col("renter_id").alias("account_id"))
     .write.parquet(f"{work}/accounts"))
    accounts = spark.read.parquet(f"{work}/accounts")
    with_accounts(rental, accounts).write.parquet(f"{work}/rental")
    with_accounts(payment, accounts).write.parquet(f"{work}/payment")
    rentals = (spark.read.parquet(f"{work}/rental").select("renter_id", "rental_id").distinct()
               .groupBy("renter_id").agg(F.count(F.lit(1)).alias("rentals")))
    paid = (unique_payments(spark.read.parquet(f"{work}/payment"), "renter_id", "amount")
            .groupBy("renter_id").agg(F.sum("amount").alias("total_paid")))
    return (merged.join(rentals, "renter_id", "left").join(paid, "renter_id", "left")
            .select("renter_id", "merged_ids", F.coalesce("rentals", F.lit(0)).alias("rentals"),
                    F.coalesce("total_paid", F.lit(0)).cast("decimal(18,2)").alias("total_paid")))


def renter_account_merge(spark: SparkSession, root: str) -> DataFrame:
    """One account per person, with the rentals and payments of all their registrations."""
    return merge_accounts(*read_tables(spark, root, "renter", "rental", "payment"), scratch_path(spark, "renter-accounts"))


RENTER_ACCOUNT_MERGE_SQL = r"""
WITH k AS (SELECT renter_id, lower(nfc_normalize(regexp_replace(first_name, '^\s+|\s+$', '', 'g'))) AS a,
                  lower(nfc_normalize(regexp_replace(last_name, '^\s+|\s+$', '', 'g'))) AS b,
                  lower(nfc_normalize(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS c FROM renter),
     g AS (SELECT MIN(renter_id) AS account, list(renter_id ORDER BY renter_id) AS merged_ids FROM k GROUP BY a, b, c),
     m AS (SELECT account, unnest(merged_ids) AS renter_id FROM g),
     r AS (SELECT account, COUNT(DISTINCT rental_id) AS n FROM rental JOIN m USING (renter_id) GROUP BY 1),
     p AS (SELECT account, SUM(amount) AS paid
           FROM (SELECT DISTINCT payment_id, renter_id, amount FROM payment) JOIN m USING (renter_id) GROUP BY 1)
SELECT g.account AS renter_id, g.merged_ids, COALESCE(r.n, 0) AS rentals,
       CAST(COALESCE(p.paid, 0) AS DECIMAL(18,2)) AS total_paid
FROM g LEFT JOIN r USING (account) LEFT JOIN p USING (account)
"""


# ---------------------------------------------------------------- deliveries

DELIVERY_SCHEMA = ("renter_id bigint, store_id int, first_name string, last_name string, email string, address2 string, "
                   "phone string, active boolean, create_date timestamp_ntz")
# Text deliveries spell times out to the microsecond; they are read as text and cast without a time zone.
TEXT_SCHEMA = DELIVERY_SCHEMA.replace("timestamp_ntz", "string")


def load_deliveries(spark: SparkSession, csv: str, json: str, avro: str, orc: str, target: str) -> DataFrame:
    """Renters from deliveries in four formats, as one table with the ``source`` of each row.

    Unreadable lines are kept apart. One pass writes both: renters under ``readable=true``, and the
    damaged lines, with their text in ``line``, under ``readable=false``.
    """
    lines = (spark.read.schema(f"{TEXT_SCHEMA}, line string")
             .options(header=True, escape='"', multiLine=True, nullValue=CSV_NULL_MARKER, emptyValue="",
                      columnNameOfCorruptRecord="line").csv(csv))
    parts = {"csv": lines, "json": parse_json_lines(spark, json, TEXT_SCHEMA, "line"),
             "avro": read_avro(spark, avro), "orc": read_orc(spark, orc)}
    columns = [name.split()[0] for name in DELIVERY_SCHEMA.split(", ")]

    def uniform(part: DataFrame, source: str) -> DataFrame:
        line = F.col("line") if "line" in part.columns else F.lit(None).cast("string")
        return (part.withColumn("create_date", F.col("create_date").cast("timestamp_ntz"))
                .select(*columns, F.lit(source).alias("source"), line.alias("line"), line.isNull().alias("readable")))
    loaded = union_all(*(uniform(part, source) for source, part in parts.items()))
    loaded.write.partitionBy("readable").parquet(target)
    stored = spark.read.schema(f"{DELIVERY_SCHEMA}, source string, line string, readable boolean").parquet(target)
    return stored.where("readable").drop("line", "readable")
