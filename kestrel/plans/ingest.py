"""Ingestion jobs: load exports in various formats, round-trip tables through file formats and
convert CSV to Parquet with the filter applied during the scan.

Jobs that read an export take its path; jobs that write a format themselves take the table
folder ``root`` and write under the shared scratch folder.
"""

from __future__ import annotations

import logging
import math

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.operators.layout import multiply_rows, write_parquet
from kestrel.operators.relational import grouped_totals
from kestrel.session import read_table, scratch_path
from kestrel.sources.files import (from_rdd, read_avro, read_csv, read_csv_dialect, read_csv_exact, read_json_lines,
                                   read_json_multiline, read_json_typed, read_orc, read_text, read_xml,
                                   parse_json_lines, write_avro, write_csv_exact, write_orc)

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- grouped totals

def status_quantity_totals(lineitem: DataFrame) -> DataFrame:
    """Total quantity per return flag and line status, largest first (quantities are whole)."""
    return grouped_totals(lineitem, ["l_returnflag", "l_linestatus"], "l_quantity", "total", cast="bigint")


def quantity_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Total quantity per return flag and line status over the Parquet line items, largest first."""
    return status_quantity_totals(read_table(spark, root, "lineitem"))


QUANTITY_BY_STATUS_SQL = """
SELECT l_returnflag, l_linestatus, CAST(SUM(l_quantity) AS BIGINT) AS total
FROM lineitem GROUP BY 1, 2 ORDER BY 3 DESC
"""


def grouped_totals_from_csv(spark: SparkSession, csv_folder: str) -> DataFrame:
    """The status report over line items exported as header CSV files, types inferred."""
    items = read_csv(spark, csv_folder, text_columns=["l_returnflag", "l_linestatus"])
    return status_quantity_totals(items)


def event_counts_by_sql(spark: SparkSession, csv_folder: str, view: str = "events_csv") -> DataFrame:
    """Events loaded from header CSV, registered as a view and counted per type in SQL."""
    read_csv(spark, csv_folder, text_columns=["event_type"]).createOrReplaceTempView(view)
    return spark.sql(f"SELECT event_type, COUNT(*) AS n FROM {view} GROUP BY event_type")


# ---------------------------------------------------------------- CSV dialects and conversion

FILM_EXPORT_SCHEMA = "id bigint, movieTitle string, summary string, rate decimal(4,2), updated date"


def film_dialect_csv(spark: SparkSession, path: str) -> DataFrame:
    """A film export with ';' separators, '*' quotes, CRLF line ends, quoted line breaks and
    month-first dates, read by position into a renaming schema."""
    films = read_csv_dialect(spark, path, sep=";", quote="*", multiline=True, date_format="MM/dd/yyyy",
                             schema=FILM_EXPORT_SCHEMA)
    return films.withColumn("summary", F.when(F.col("summary") != "", F.col("summary")))


FILM_CSV_SCHEMA = ("film_id bigint, title string, description string, release_year int, language_id int, "
                   "original_language_id int, rental_duration int, rental_rate decimal(4,2), length int, "
                   "replacement_cost decimal(5,2), rating string")


# About 100 MB of films.
CSV_FILE_ROWS = 250_000


def csv_to_parquet(spark: SparkSession, csv_path: str, work: str, copies: int = 1024,
                   rating: str = "PG-13") -> DataFrame:
    """Blow a film CSV up to ``copies`` copies, write it as CSV, then convert to Parquet only the
    rows with ``rating``, the equality filter pushed into the CSV scan.

    Copies are made by generators rather than by repeated self-unions, so the plan stays one scan
    whatever their number. The first few copies of every row are dealt out evenly before the rest are
    made, so that no task multiplies a whole split. Multi-line CSV files cannot be split when they are
    read, so ``CSV_FILE_ROWS`` bounds each file. The copies of a row stand together, so compressed files
    take a small part of the space; LZ4 packs such repeats with much less work than gzip.
    """
    source = read_csv_exact(spark, csv_path, FILM_CSV_SCHEMA)
    dealt = math.gcd(copies, 32)
    spread = multiply_rows(source, dealt).repartition(spark.sparkContext.defaultParallelism)
    multiplied = f"{work}/multiplied_csv"
    write_csv_exact(multiply_rows(spread, copies // dealt), multiplied, file_rows=CSV_FILE_ROWS, compression="lz4")
    kept = read_csv_exact(spark, multiplied, FILM_CSV_SCHEMA).where(F.col("rating") == rating)
    out = f"{work}/filtered_parquet"
    write_parquet(kept.select("film_id", "title", "rating", "rental_rate"), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- JSON

def event_json_flatten(spark: SparkSession, path: str) -> DataFrame:
    """Events from JSON lines with a nested properties object; props.k lifted to a column."""
    events = read_json_lines(spark, path)
    props = events.schema["props"].dataType if "props" in events.columns else None
    has_k = isinstance(props, StructType) and "k" in props.fieldNames()
    k = F.col("props.k").cast("bigint") if has_k else F.lit(None).cast("bigint")
    return events.withColumn("k", k).select("event_id", "event_type", "value", "k")


STORE_DOCUMENT_SCHEMA = ("store_id bigint, manager_staff_id bigint, address struct<street: string, "
                         "district: string, postal_code: string, city: struct<name: string, country: string>>")


def store_documents(spark: SparkSession, path: str) -> DataFrame:
    """Stores from pretty-printed JSON arrays, nested address fields lifted to columns."""
    docs = read_json_multiline(spark, path, STORE_DOCUMENT_SCHEMA)
    return docs.select("store_id", F.col("address.street").alias("street"),
                       F.col("address.district").alias("district"),
                       F.col("address.postal_code").alias("postal_code"),
                       F.col("address.city.name").alias("city"), F.col("address.city.country").alias("country"))


RENTAL_JSON_SCHEMA = ("rental_id bigint, inventory_id bigint, renter_id bigint, "
                      "rental_date timestamp_ntz, return_date timestamp_ntz")


def quarantine_corrupt_rentals(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Rental JSON lines parsed against a declared schema; corrupt lines are written to the
    ``quarantine`` folder as text and counted. Returns every line, corrupt ones included; the lines
    are parsed once and stored."""
    stored = scratch_path(spark, "rental-lines")
    parse_json_lines(spark, path, RENTAL_JSON_SCHEMA, "corrupt").write.parquet(stored)
    parsed = spark.read.parquet(stored)
    parsed.where(F.col("corrupt").isNotNull()).select("corrupt").write.mode("overwrite").text(quarantine)
    log.warning("corrupt rental lines: %d, set aside in %s", spark.read.text(quarantine).count(), quarantine)
    return parsed


FILM_JSON_SCHEMA = "film_id bigint, title string, rating string, length int, special_features array<string>"


def declared_film_json(spark: SparkSession, path: str) -> DataFrame:
    """Film JSON lines read with a declared schema, including the feature array."""
    return read_json_typed(spark, path, FILM_JSON_SCHEMA)


# ---------------------------------------------------------------- XML and text

def staff_xml(spark: SparkSession, path: str) -> DataFrame:
    """Staff from an XML export, one row per <staff> element, types inferred."""
    staff = read_xml(spark, path, "staff")

    def col(name: str, kind: str):
        return F.col(name).cast(kind) if name in staff.columns else F.lit(None).cast(kind)

    return staff.select(col("staff_id", "bigint").alias("staff_id"), col("store_id", "bigint").alias("store_id"),
                        col("active", "boolean").alias("active"), col("first_name", "string").alias("first_name"),
                        col("last_name", "string").alias("last_name"), col("email", "string").alias("email"))


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one row per line."""
    return read_text(spark, path)


# ---------------------------------------------------------------- plain records

PAYMENT_RECORD_SCHEMA = "payment_id bigint, rental_id bigint, amount decimal(5,2), payment_date timestamp_ntz"


def payment_records(records: RDD) -> DataFrame:
    """Payments from a distributed collection of plain four-value records, named and typed by position."""
    return from_rdd(records, PAYMENT_RECORD_SCHEMA)


# ---------------------------------------------------------------- format round trips

RENTER_AVRO_COLUMNS = ["renter_id", "first_name", "last_name", "email", "address2", "active", "create_date"]


def avro_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Renters written as Avro container files and read back unchanged."""
    path = scratch_path(spark, "renter-avro")
    write_avro(read_table(spark, root, "renter").select(*RENTER_AVRO_COLUMNS), path)
    return read_avro(spark, path).select(*RENTER_AVRO_COLUMNS)


AVRO_ROUND_TRIP_SQL = "SELECT renter_id, first_name, last_name, email, address2, active, create_date FROM renter"

PAYMENT_ORC_COLUMNS = ["payment_id", "renter_id", "rental_id", "amount", "payment_date"]


def orc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Payments written as zlib-compressed ORC and read back through the native reader."""
    path = scratch_path(spark, "payment-orc")
    write_orc(read_table(spark, root, "payment").select(*PAYMENT_ORC_COLUMNS), path, "zlib")
    return read_orc(spark, path).select(*PAYMENT_ORC_COLUMNS)


ORC_ROUND_TRIP_SQL = "SELECT payment_id, renter_id, rental_id, amount, payment_date FROM payment"


def write_parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Payments written twice to one folder in overwrite mode; the folder holds one copy."""
    path = scratch_path(spark, "payment-parquet")
    payment = read_table(spark, root, "payment")
    write_parquet(payment, path, "overwrite")
    write_parquet(payment, path, "overwrite")
    return spark.read.parquet(path)


WRITE_PARQUET_OVERWRITE_SQL = "SELECT * FROM payment"

RENTER_EXPORT_SCHEMA = "renter_id bigint, first_name string, last_name string, email string, phone string"


def export_renters_csv(renter: DataFrame, folder: str) -> DataFrame:
    """Renters as one header CSV file, replacing whatever the folder held; returns the folder
    read back with renter_id as bigint and the rest as text."""
    write_csv_exact(renter.select("renter_id", "first_name", "last_name", "email", "phone"), folder,
                    "overwrite", single_file=True)
    return read_csv_exact(renter.sparkSession, folder, RENTER_EXPORT_SCHEMA)


WRITE_CSV_SINGLE_FILE_SQL = "SELECT renter_id, first_name, last_name, email, phone FROM renter"
