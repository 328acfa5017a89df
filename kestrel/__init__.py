"""Kestrel: batch analytics on Spark for a film-rental chain, its text corpus and its price models.

The package is a set of plain functions over ``pyspark.sql.DataFrame``:

* ``kestrel.sources``   readers for files, generated tables, databases and search-index exports
* ``kestrel.operators`` reusable relational, layout, text and user-function operators
* ``kestrel.functions`` column expressions (text cleaning, tokenising, wildcard matching, rental state)
* ``kestrel.plans``     the jobs: reports, text jobs, ingestion jobs and price models, each a
  function ``(spark, root) -> DataFrame`` over the Parquet tables in folder ``root``
* ``kestrel.streaming`` Structured Streaming ingestion jobs with restartable progress
"""

__all__ = ["session"]
