"""Relational database sources over JDBC.

Connection settings come from the caller or the environment, never from code. Filters and
joins that should run inside the database are sent as a derived table, so only matching rows
travel; simple filters on a plain table read are also pushed down by Spark itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def connection_properties(user: str | None = None, password: str | None = None,
                          user_env: str | None = None, password_env: str | None = None,
                          **extra: str) -> dict[str, str]:
    """JDBC properties, taking the user and password from environment variables when named."""
    props = dict(extra)
    if user_env:
        user = os.environ[user_env]
    if password_env:
        password = os.environ[password_env]
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    return props


def jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """A whole table, read by one task (use ``jdbc_partitioned`` for large tables)."""
    return spark.read.jdbc(url, table, properties=properties or {})


def jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None,
               alias: str = "q") -> DataFrame:
    """The result of ``sql`` evaluated by the database, read as an aliased derived table."""
    return spark.read.jdbc(url, f"({sql}) {alias}", properties=properties or {})


def jdbc_join(spark: SparkSession, url: str, tables: list[tuple[str, str]], on: list[str],
              columns: list[tuple[str, str]], properties: dict[str, str] | None = None) -> DataFrame:
    """A join evaluated by the database.

    ``tables`` lists (table, alias) in join order, ``on`` the join condition of each table after
    the first, and ``columns`` the (expression, output name) pairs; output names must be unique,
    since a derived table may not repeat a column name.
    """
    names = [name for _, name in columns]
    if len(set(names)) != len(names):
        raise ValueError(f"output column names repeat: {names}")
    select = ", ".join(f"{expr} AS {name}" for expr, name in columns)
    source = f"{tables[0][0]} {tables[0][1]}"
    for (table, alias), cond in zip(tables[1:], on):
        source += f" JOIN {table} {alias} ON {cond}"
    return jdbc_query(spark, url, f"SELECT {select} FROM {source}", properties, alias="j")


def jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Parallel read in ``partitions`` key ranges. The bounds only set the stride: rows below
    ``lower`` go to the first range and rows above ``upper`` to the last, so none are lost."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


# Vendor column types read as integers or as uninterpreted bytes (names compared ignoring case;
# any type whose name starts with "timeseries" is also read as bytes).
VENDOR_INTEGER_TYPES = ["serial"]
VENDOR_BINARY_TYPES = ["calendar", "calendarpattern", "se_metadata", "sysbldsqltext", "st_point",
                       "tspartitiondesc_t"]
VENDOR_BINARY_PREFIXES = ["timeseries"]


def vendor_spark_type(type_name: str) -> str | None:
    """Spark type for a vendor column type, or None when Spark's own mapping applies."""
    name = type_name.lower()
    if name in VENDOR_INTEGER_TYPES:
        return "INT"
    if name in VENDOR_BINARY_TYPES or any(name.startswith(p) for p in VENDOR_BINARY_PREFIXES):
        return "BINARY"
    return None


def jdbc_type_mapped(spark: SparkSession, url: str, table: str, column_types: dict[str, str],
                     properties: dict[str, str] | None = None) -> DataFrame:
    """A table whose vendor-typed columns are read with mapped Spark types.

    ``column_types`` maps column names to their vendor type names; the mapping is applied with
    the ``customSchema`` option. A type the driver cannot describe at all must also be cast in
    a ``jdbc_query``, since ``customSchema`` applies after Spark resolves the remote schema.
    """
    custom = {c: vendor_spark_type(t) for c, t in column_types.items()}
    spec = ", ".join(f"{c} {t}" for c, t in custom.items() if t)
    reader = spark.read.option("url", url).option("dbtable", table)
    if spec:
        reader = reader.option("customSchema", spec)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.format("jdbc").load()
