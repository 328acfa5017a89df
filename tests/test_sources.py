"""Readers and writers on small hand-written files with the awkward cases of real exports."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile
from decimal import Decimal

from pyspark import StorageLevel

from kestrel.operators.layout import cache_table
from kestrel.plans.text import counts_without_stopwords, word_frequencies_of
from kestrel.sources.search_index import FILM_DOCUMENT_SCHEMA, read_index_export


def _write(folder: str, name: str, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_index_export_scalar_or_array(spark):
    folder = tempfile.mkdtemp(prefix="kestrel-index-")
    _write(folder, "docs.json", b'{"film_id": 1, "title": "A", "special_features": "Trailers"}\n'
                                b'{"film_id": 2, "title": "B", "special_features": ["x", "y"]}\n'
                                b'{"film_id": 3, "title": "C", "special_features": []}\n'
                                b'{"film_id": 4, "title": "D"}\n')
    got = {r.film_id: r.special_features for r in read_index_export(spark, folder, FILM_DOCUMENT_SCHEMA,
                                                                     ["special_features"]).collect()}
    assert got == {1: ["Trailers"], 2: ["x", "y"], 3: [], 4: None}


def test_cache_level_change_releases_the_old_copy(spark):
    df = spark.range(0, 100)
    cache_table(df, StorageLevel.MEMORY_ONLY)
    df.count()
    cache_table(df, StorageLevel.DISK_ONLY)
    assert df.storageLevel == StorageLevel.DISK_ONLY
    df.unpersist()


def test_empty_stop_list_counts_every_token(spark):
    docs = spark.createDataFrame([(1, "The cat, the Hat!"), (2, None), (3, "été été_2")], "doc_id bigint, text string")
    counts = {r.word: r.n for r in counts_without_stopwords(docs, []).collect()}
    assert counts == {"the": 2, "cat": 1, "hat": 1, "été": 1, "été_2": 1}
    without = {r.word: r.n for r in counts_without_stopwords(docs, ["the"]).collect()}
    assert "the" not in without and without["cat"] == 1


def test_native_text_plans_stay_in_the_jvm(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    for df in (word_frequencies_of(docs), counts_without_stopwords(docs, ["a"])):
        assert "EvalPython" not in df._jdf.queryExecution().executedPlan().toString()
