"""Spelling variants against brute force over made-up vocabularies, and odd rows."""

from __future__ import annotations

import random
from collections import Counter

from kestrel.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_of(words: list[str], ratio: int = 5) -> set[tuple]:
    """Brute force: compare all words with all."""
    n = {w: k for w, k in Counter(words).items() if len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(found, key=lambda v: (-n[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def made_up_words() -> list[str]:
    rng, words = random.Random(4), []
    for _ in range(60):
        word = "".join(rng.choices("abcéÿdo", k=rng.randint(5, 12)))
        words += [word] * rng.choice([5, 30, 200, 900])
        for _ in range(6):  # misspell the word, or a misspelling of it
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + rng.choice(["", word[at] + rng.choice("abé"), rng.choice("cdÿ")][kind:kind + 1]) + word[at + 1:]
            words += [word] * rng.choice([4, 5, 6, 25, 150])
    return words + ["sssssss"] * 7 + ["ssssssss"] * 50 + ["x" * 200_000] * 5 + ["x" * 200_001] * 25


def test_variants_equal_brute_force(spark):
    words = made_up_words()
    frame = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int").repartition(5)
    found = [tuple(row) for row in spelling.spelling_variants(frame).collect()]
    expected = variants_of(words)
    assert len(found) == len(expected) and set(found) == expected
    assert any(row[1] and row[2] != row[1] for row in found)  # some chains have several forms


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Ab_çÉ-x9Δy Āz"), (2, None), (3, "")], "doc_id int, text string")
    assert sorted(r["word"] for r in spelling.word_runs(docs).collect()) == ["ab", "x", "y", "z", "çÉ"]


def test_a_full_filter_only_lets_more_through():
    # One block for all words: nothing that is there may be missed.
    words = ["abcdef", "abcdeg", "abcde", "zzzzzz"] + [f"w{i:05}" for i in range(500)]
    filters = spelling.BloomFilters({5: 1, 6: len(words) - 1})
    filters.low[:] = 0
    filters.fill([])
    for word in words:
        hashes = spelling.Letters([word]).whole
        filters.blocks[filters.block([len(word)], hashes)] |= spelling._mask(hashes)
    alphabet = spelling.np.array(sorted(map(ord, set("".join(words)))), spelling.np.uint32)
    found = {(words[i], near) for i, near in spelling.probable_pairs(words, filters, alphabet)}
    assert {("abcdef", "abcdeg"), ("abcdef", "abcde"), ("abcdeg", "abcde"), ("w00000", "w00001")} <= found


def test_empty_tables(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
