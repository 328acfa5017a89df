"""Toxic passages: brute force over all stretches, held-out accuracy, and odd rows."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest

from kestrel.llm import toxicity
from kestrel.llm.toxicity import NEUTRAL, ToxicityModel, passages


def all_maximal(scores: list[float]) -> list[tuple[int, int]]:
    """Brute force: stretches whose every proper beginning and end adds up to more than nothing, and that no such stretch holds."""
    sums = [0.0, *accumulate(scores)]

    def good(a: int, b: int) -> bool:
        return all(sums[k] > sums[a] + 1e-12 for k in range(a + 1, b + 1)) and all(sums[k] < sums[b] - 1e-12 for k in range(a, b))
    found = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1) if good(a, b)]
    return [(a, b) for a, b in found if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in found)]


def test_passages_equal_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.choice([-NEUTRAL] * 30 + [1.5013, 0.3137, 0.0731]) for _ in range(rng.randint(0, 40))]
        hits = [(at, score) for at, score in enumerate(scores) if score != -NEUTRAL]
        assert [(a, b) for _, a, b in passages(hits)] == all_maximal(scores)


def test_scores_tell_held_out_labels(spark, data_root):
    root = f"{data_root}/sf0.01"
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{root}/labels.parquet").collect() if r["toxic"] is not None}
    rows = toxicity.toxicity_scores(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count() and all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] in labels]
    toxic, clean = ([r["predicted"] for r in held if labels[r["doc_id"]] == value] for value in (1, 0))
    assert sum(toxic) >= 0.8 * len(toxic) and sum(clean) <= 0.05 * len(clean)


def test_few_labels_still_rank_held_out_texts(spark, data_root):
    root = f"{data_root}/sf0.001"
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{root}/labels.parquet").collect() if r["toxic"] is not None}
    held = [r for r in toxicity.toxicity_scores(spark, root).collect() if r["held_out"] and r["doc_id"] in labels]
    toxic, clean = ([r["score"] for r in held if labels[r["doc_id"]] == value] for value in (1, 0))
    above = sum((t > c) + (t == c) / 2 for t in toxic for c in clean)
    assert above >= 0.7 * len(toxic) * len(clean)


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    # Made-up marks: "rotten" with any ending.
    return ToxicityModel({"rotten": (9.0, 6.0)}, rate=0.01, bias=-3.0)


def test_passages_have_places_in_the_text(spark, model):
    clean = "It was a calm day by the sea. " * 40
    text = f"{clean}İ ROTTEN fish, rottenest of all! {clean}"
    rows = toxicity.toxic_passages(spark.createDataFrame([(1, text), (2, clean)], "doc_id int, text string"), model).collect()
    assert [text[p["start"]:p["end"]] for p in rows[0]["passages"]] == ["ROTTEN fish, rottenest"]
    assert rows[1]["passages"] == [] and rows[1]["score"] < 0.1 < 0.9 < rows[0]["score"]


def test_odd_rows(spark, model):
    # Made-up rows: null, empty, wordless and very long texts, repeated rows, clashing columns.
    schema = "doc_id long, text string, score string, label int, stem string"
    rows = [(1, None, "x", 1, "s"), (2, "", "x", 1, "s"), (2, "", "x", 1, "s"), (3, " !? ", "x", 1, "s"),
            (4, "a" * 3_000_000, "x", 1, "s"), (None, "rotten " * 9, "x", 1, "s")]
    docs = spark.createDataFrame(rows, schema)
    found = toxicity.toxic_passages(docs, model)
    assert found.columns == ["doc_id", "text", "label", "stem", "score", "passages"]
    got = {(r["doc_id"], round(r["score"], 4), len(r["passages"])) for r in found.collect()}
    low = round(model.probability(0.0), 4)
    assert {g for g in got if g[0]} == {(i, low, 0) for i in (1, 2, 3, 4)} and found.count() == len(rows)
    assert toxicity.toxic_passages(docs.limit(0), model).count() == 0


def test_without_usable_labels_all_scores_are_equal(spark):
    docs = spark.createDataFrame([(1, "one text"), (3, None)], "doc_id long, text string")
    for rows in ([], [(1, None)], [(99, 1)], [(1, 1)]):
        trained = toxicity.train(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert len({r["score"] for r in toxicity.toxic_passages(docs, trained).collect()}) == 1
