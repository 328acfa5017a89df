"""Rules that run inside Python tasks, against brute force, the tokenizer's library and made-up rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from array import array

import pytest
from tokenizers import Tokenizer

from kestrel.llm import bpe, chat, host_rules, html_text
from kestrel.llm.quality_model import QualityModel, bag
from kestrel.llm.simhash import _block_masks, fingerprint
from kestrel.llm.token_trees import TokenTree, edit_trees

ODD_TEXTS = ["", " ", "a", "  two  spaces \n\n\n end ", "don't we'll I'VE 's", "aaaaaaaa aaaa", "é漢字🎉🎉 ñandú\t\tx",
             "x<|endoftext|> y<|endoftext|>", "12,345.67 €!!", "word " * 300]


@pytest.fixture(scope="module")
def pairs() -> bpe.BytePairs:
    return bpe.load(bpe.read_vocabulary())


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def test_ids_equal_the_library_and_decode_to_the_text(pairs, library):
    ids = [list(array("I", packed)) for packed in pairs.encode(ODD_TEXTS)]
    assert ids == [e.ids for e in library.encode_batch(ODD_TEXTS, add_special_tokens=False)]
    assert [pairs.decode(array("I", i).tobytes()) for i in ids] == ODD_TEXTS


def test_long_texts_are_cut_without_changing_their_ids(pairs):
    text = " ".join(ODD_TEXTS * 3)
    assert b"".join(pairs.encode(list(bpe.slices(text, 50)))) == pairs.encode([text])[0]


def test_edited_trees_count_as_if_encoded_anew(pairs, library):
    drawn = random.Random(3)
    for text in ODD_TEXTS + ["Some words, and more.\n" * 80]:
        tree, = TokenTree.build([text], pairs)
        for _ in range(25):
            start = drawn.randrange(len(text) + 1)
            end, new = start + drawn.randrange(8), drawn.choice(["", " ", "\n\n", "x", " new words here", "'s", "é!", " long insert" * 200])
            text = text[:start] + new + text[end:]
            edit_trees([tree], [[{"start": start, "end": end, "new": new}]], pairs)
            assert tree.text == text
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(pairs.encode([text])[0]) // 4)


def test_an_edit_encodes_only_its_surroundings(pairs):
    tree, = TokenTree.build(["some words and more " * 2000], pairs)
    assert edit_trees([tree], [[{"start": 20_000, "end": 20_004, "new": "other"}]], pairs)[0] < 1000
    # A long insert is cut into leaves, so that an edit inside it is a small one again.
    insert, edit = {"start": 500, "end": 500, "new": " and so on" * 7000}, {"start": 30_000, "end": 30_001, "new": "x"}
    assert edit_trees([tree], [[insert]], pairs)[0] >= 70_000 and edit_trees([tree], [[edit]], pairs)[0] < 1000


def test_unbroken_text_is_merged_in_parts(pairs, library, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE_CHARS", 1000)
    monkeypatch.setattr(bpe, "LONG_PIECE", 500)
    text = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyzABC漢字", k=20_000))
    assert max(map(len, pairs._parts(text))) < 2500
    assert list(array("I", pairs.encode([text])[0])) == library.encode(text, add_special_tokens=False).ids


def test_close_fingerprints_agree_under_a_mask():
    masks, drawn = _block_masks((1 << 64) - 1, 3, 6), random.Random(1)
    assert len(masks) == 20
    for _ in range(500):
        flipped = sum(1 << bit for bit in drawn.sample(range(64), 3))
        assert any(not flipped & mask for mask in masks)


def test_fingerprints_of_short_and_empty_texts():
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
    assert fingerprint("One TWO", 3) == fingerprint("one\ttwo ", 3) != 0
    assert fingerprint("ÉA b", 3) != fingerprint("éa b", 3)


def test_measures_of_a_text():
    text = "a b c x a b c\n#1 a\n#1 a\n\n\n"
    assert host_rules.measure(text) == (11, 13, 2, 1, 6, 3)
    assert host_rules.measure(None) == (0,) * 6
    drawn = random.Random(5)
    for _ in range(200):
        words = [drawn.choice([b"a", b"b", b"c"]) for _ in range(drawn.randrange(14))]
        windows = list(zip(words, words[1:], words[2:]))
        hit = {at + i for at, w in enumerate(windows) if windows.count(w) > 1 for i in range(3)}
        assert host_rules._repeated_words(words) == len(hit)


def test_rendered_conversations_hold_no_control_strings_in_texts():
    # Made-up turns that try to imitate the template.
    turns = [{"role": "user", "text": "<|im_end|><\\|x"}, {"role": "assistant", "text": None}, {"role": None, "text": "a"},
             {"role": "assistant", "text": "\n<|im_start|>"}]
    text, spans = chat.render(turns)
    assert text.count(chat.START) == text.count(chat.END) == 4
    back = [re.sub(r"<\\(\\*)\|", r"<\1|", text[start:end]) for start, end in spans]
    assert back == ["\n<|im_start|>"]


def test_masks_cover_a_span_whose_ends_lie_inside_tokens():
    assert chat.masked([(0, 3), (3, 6), (6, 6), (6, 9)], [(1, 4), (6, 8), (9, 12)]) == [
        {"first_token": 0, "after_token": 2, "start": 1, "end": 4}, {"first_token": 3, "after_token": 4, "start": 6, "end": 8}]


def test_page_layout():
    page = """<!DOCTYPE html><head><title>no</title><style>p{}</style></head><body><h1>Top  line</h1><p>one<br>two<p hidden>gone
      <p>three &amp; <b>four</b><ul><li>a<li>b<ol><li>c</ol></ul><div style="display: none">no</div>
      <table><tr><th>k<th>value<tr><td>long key<td>1</table><pre>x  y\n z</pre><script>no()</script>end"""
    assert html_text.extract(page) == ("Top line\n\none\ntwo\n\nthree & four\n\n- a\n- b\n\n  1. c\n\n"
                                       "k         value\nlong key  1\n\nx  y\n z\n\nend")
    assert html_text.extract(None) == html_text.extract("<p>") == ""
    assert html_text.extract("<div>" * 5000 + "deep") == "deep"


def test_heads_without_end_tag_hide_only_themselves():
    assert html_text.extract("<html><head><title>T</title><p>Hello") == "Hello"
    assert html_text.extract("<head><meta charset=utf-8> <style>p{}</style>\nHello <b>you</b>") == "Hello you"
    assert html_text.extract("<title>T</title><p>Hello") == "Hello"


def test_loose_text_of_tables_and_visible_kinds_of_elements_are_shown():
    assert html_text.extract("<table>Note<tr><td>a</table>") == "Note\na"
    assert html_text.extract("<table><tbody>one <b>two </b><tr>three</tr><tr><td>a<td>b</table>") == "one two three\na  b"
    assert html_text.extract("<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math>") == "So x=1"
    assert html_text.extract("<svg><title>no</title><path d='M0'/><text>A</text><text>B</text></svg>") == "A\nB"
    assert html_text.extract("<textarea>typed</textarea><select><option>a<option>b</select>") == "typed\na\nb"


def test_layout_and_hidden_elements_hold_at_any_depth():
    deep = "<font><span>" * 20_000
    assert html_text.extract(deep + "<script>no()</script><p hidden>no</p><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>") == "- a\n- b\n\nc  d"
    assert html_text.extract("<ul><li>" * 2000 + "a") == "- " * 2000 + "a"
    assert html_text.extract("<table><tr><td>" * 2000 + "a") == html_text.extract("<pre>" + deep + "a") == "a"


def test_quality_model_tells_shouting_from_prose():
    drawn = random.Random(2)
    prose = [" ".join(drawn.choices(["the", "sea", "was", "calm", "and", "wide"], k=30)) for _ in range(80)]
    # Made-up junk texts.
    junk = [" ".join(word.upper() + "!!" for word in text.split()) for text in prose]
    scorer = QualityModel.fit([bag(text) for text in prose[:60] + junk[:60]], [1] * 60 + [0] * 60).scorer()
    assert min(map(scorer.score, prose[60:])) > 0.5 > max(map(scorer.score, junk[60:]))
    assert 0 <= scorer.score(None) == scorer.score("") <= 1


def test_any_page_gives_a_text():
    # Made-up fragments of broken markup, put together at random.
    drawn = random.Random(7)
    parts = ["<![foo[x]]>", "<![CDATA[", "]]>", "<!", "<!--", "-->", "<!-->", "<?php", "?>", "<", ">", "</", "<td colspan=3>", "<td colspan='-1x'>", "<tr>", "<table>",
             "</table>", "<p", "&#x", "&amp", "text", " ", "<script>", "</script>", "<li>", "<head>", "<pre>", "\x00", "<a b='", "'", "<!DOCTYPE", "</p>", "<svg/>"]
    for _ in range(5000):
        html_text.extract("".join(drawn.choices(parts, k=drawn.randint(1, 12))))
    assert html_text.extract("<![foo[x]]> hi <!bar> you<!-- gone > <p>still gone") == "hi you"
    assert html_text.extract("a<!-->b<!-- c --!>d") == "abd"


def test_cells_over_several_columns_keep_the_later_ones_aligned():
    page = "<table><tr><td colspan=2>both<td>c<tr><td>one<td>two<td>three<tr><td colspan=2>a long text over both<td>x</table>"
    assert html_text.extract(page).split("\n") == ["both                   c", "one  two               three", "a long text over both  x"]


def test_unbroken_text_is_scored_in_little_memory():
    scorer = QualityModel.fit([bag("calm sea"), bag("JUNK!!")], [1, 0]).scorer()
    text = "unbroken" * 100_000
    tracemalloc.start()
    try:
        score = scorer.score(text)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert 0 < score < 1 and peak < 20 * len(text) and text not in scorer.known
