"""Documents from a search index, or from its JSON-lines export.

Index documents often hold a field as a bare value when it has one element and as an array
otherwise. Readers declare such fields as arrays so every row has the same type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

INDEX_CONNECTOR = "org.elasticsearch.spark.sql"


def read_search_index(spark: SparkSession, resource: str, array_fields: list[str],
                      query: str | None = None, **options) -> DataFrame:
    """All documents of an index through the index connector, with ``array_fields`` always read
    as arrays. Needs the connector on the cluster's class path; connection settings go in
    ``options`` (for example ``es.nodes``)."""
    reader = (spark.read.format(INDEX_CONNECTOR)
              .option("es.read.field.as.array.include", ",".join(array_fields)))
    if query:
        reader = reader.option("es.query", query)
    return reader.options(**options).load(resource)


def read_index_export(spark: SparkSession, path: str, schema: StructType, array_fields: list[str]) -> DataFrame:
    """Documents of a JSON-lines index export with each of ``array_fields`` as an array of strings.

    Each line is parsed twice: once with the field as an array (which fails for a bare value)
    and once with it as text (which holds a bare value, or the array's raw JSON). A bare value
    becomes a one-element array, an array keeps its order and an absent field stays NULL.
    """
    as_text = StructType([f if f.name not in array_fields else StructField(f.name, StringType(), True)
                          for f in schema.fields])
    as_array = StructType([StructField(name, ArrayType(StringType()), True) for name in array_fields])
    lines = spark.read.text(path)
    parsed = lines.select(F.from_json("value", as_text).alias("t"), F.from_json("value", as_array).alias("a"))
    cols = []
    for f in schema.fields:
        if f.name in array_fields:
            bare = F.col(f"t.{f.name}")
            cols.append(F.coalesce(F.col(f"a.{f.name}"),
                                   F.when(bare.isNotNull(), F.array(bare))).alias(f.name))
        else:
            cols.append(F.col(f"t.{f.name}").alias(f.name))
    return parsed.select(*cols)


FILM_DOCUMENT_SCHEMA = StructType([StructField("film_id", LongType()), StructField("title", StringType()),
                                   StructField("special_features", ArrayType(StringType()))])


def film_documents(spark: SparkSession, path: str) -> DataFrame:
    """Film documents with ``special_features`` always an array."""
    return read_index_export(spark, path, FILM_DOCUMENT_SCHEMA, ["special_features"])
