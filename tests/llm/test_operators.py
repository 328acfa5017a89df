"""Corpus operators on Spark: brute force over a small table, and made-up rows with every oddity."""

from __future__ import annotations

import hashlib
import os
import random
import re
from array import array
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kestrel.llm import (bpe, chat, components, contamination, host_rules, html_text, pseudonyms, quality_model, sharding,
                         simhash, token_trees)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, parts int, row int"
PROSE = "It was a calm day by the wide sea and the boats came home one after the other before night fell on the port. "


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: null and empty texts, a long one, repeated rows, a repeated id, a missing id, clashing columns."""
    texts = [(1, None), (2, ""), (3, PROSE), (3, PROSE), (4, PROSE), (4, "another text under the same id"), (5, PROSE * 3000),
             (None, "no id here"), (6, " \n\t")]
    return spark.createDataFrame([(i, text, None, None if i == 3 else "host", len(text or ""), 0.5, 1, 2) for i, text in texts], SCHEMA)


def words(text: str | None) -> list[str]:
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(low))


def test_contamination_equals_brute_force(spark, data_root):
    root = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{root}/benchmark.parquet").union(
        spark.createDataFrame([(9001, "the the"), (9002, "!!"), (9003, None)], "item_id long, text string"))
    windows = defaultdict(set)
    for item in items.collect():
        own = words(item["text"])
        size = min(13, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[at:at + size])].add(str(item["item_id"]))
    expected = {}
    for doc in docs.collect():
        own, hit, found = words(doc["text"]), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(own) - size + 1):
                if ids := windows.get(tuple(own[at:at + size])):
                    hit |= set(range(at, at + size))
                    found |= ids
        expected[doc["doc_id"]] = (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                                   0 < len(hit) and 20 * len(hit) >= len(own))
    rows = contamination.contamination(docs, items).collect()
    assert {row["doc_id"]: tuple(row)[1:6] for row in rows} == expected
    assert any(value[4] for value in expected.values())


def test_reworded_copies_of_long_items_are_near(spark):
    # A made-up item of 50 words, one of them in no document, and a copy with every two words swapped.
    item = [f"w{i}" for i in range(50)]
    copy = [item[i ^ 1] for i in range(50)]
    docs = spark.createDataFrame([(1, " ".join(copy)), (2, PROSE), (3, " so ".join(item[::12]))], "doc_id int, text string")
    items = spark.createDataFrame([(1, " ".join(item[:5] + ["lacking"] + item[5:]))], "item_id int, text string")
    found = {r["doc_id"]: (r["n_hit"], r["n_near_items"]) for r in contamination.contamination(docs, items).collect()}
    assert found == {1: (0, 1), 2: (0, 0), 3: (0, 0)}


def test_near_copy_groups_equal_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    prints = {row["doc_id"]: simhash.fingerprint(row["text"], 3) for row in docs.collect()}
    group = {i: i for i in prints}
    ids = sorted(prints)
    changed = True
    close = [(a, b) for at, a in enumerate(ids) for b in ids[at + 1:] if (prints[a] ^ prints[b]).bit_count() <= 3]
    while changed:
        changed = False
        for a, b in close:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    rows = simhash.near_copies(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (f"{prints[i]:016x}", group[i]) for i in ids}


def test_close_fingerprints_are_found_with_and_without_splitting_large_blocks(spark):
    drawn = random.Random(4)
    seeds = [drawn.getrandbits(64) for _ in range(40)]
    prints = {seed ^ sum(1 << bit for bit in drawn.sample(range(64), flips)) for seed in seeds for flips in (0, 1, 2, 3, 4)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    table = spark.createDataFrame([(p,) for p in signed], "bits long")
    for split_over in (1000, 2):
        found = list(map(tuple, simhash.near_fingerprints(table, 3, split_over).collect()))
        assert len(found) == len(expected) and set(found) == expected


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    assert dict(map(tuple, found.collect())) == {i: 1 for i in range(2, 61)} | {i: 100 for i in range(101, 140)}


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data; the card and account numbers are well-known test numbers.
    rows = [(1, "card 4111 1111 1111 1111, mail jo.doe@site.org, born 1990-02-28, at 10.1.2.3"), (2, "4111111111111111 or +1 (212) 555-0100"),
            (3, "order 4111111111111112, day 2021-02-30, DE89370400440532013000"), (4, "nothing to see"), (5, None)]
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id int, text string"), "key").collect()}
    assert [found[i]["n_pseudonyms"] for i in range(1, 6)] == [4, 2, 1, 0, 0]
    card = re.search(r"card ([\d ]+)", found[1]["text"])[1]
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", card) and found[2]["text"].startswith(card.replace(" ", ""))
    digits = [int(c) for c in card if c != " "][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert re.search(r"or \+1 \(\d{3}\) \d{3}-\d{4}$", found[2]["text"])
    assert "4111111111111112" in found[3]["text"] and "2021-02-30" in found[3]["text"]
    account = re.search(r"DE(\d{2})(\d{18})", found[3]["text"])
    assert int(account[2] + "1314" + account[1]) % 97 == 1
    assert found[4]["text"] == "nothing to see" and found[5]["text"] is None
    assert not re.search("jo.doe|1990-02-28|10.1.2.3", found[1]["text"])


def replaced(spark, texts: list[str]) -> list[tuple[str, int]]:
    rows = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").orderBy("doc_id")
    return [(r["text"], r["n_pseudonyms"]) for r in rows.collect()]


def test_values_beside_other_numbers_are_replaced(spark):
    # Made-up personal data; the card numbers are well-known test numbers.
    found = replaced(spark, ["+1 (826) 555-4081 190.137.223.204", "4111111111111111 12/27", "4111 1111 1111 1111 123",
                             "2024 4111 1111 1111 1111 12", "+44 20 7946 0958 12@site.org", "1 2 3 4 5 6 7 8 9 " * 3000])
    assert [n for _, n in found] == [2, 1, 1, 1, 2, 0]
    assert not any(re.search("555-4081|190.137|4111|7946|12@", text) for text, _ in found)
    assert found[1][0].endswith(" 12/27") and found[2][0].endswith(" 123") and re.match("2024 .* 12$", found[3][0])


def test_long_secrets_are_replaced_to_their_end(spark):
    # A made-up token.
    (text, n), = replaced(spark, ["token: " + "Zq7" * 300 + " end"])
    assert n == 1 and "Zq7" not in text and re.fullmatch("token: [0-9a-f]{900} end", text)


def test_account_letters_day_first_dates_and_upper_case_labels(spark):
    # Made-up secrets and dates; the account numbers are well-known examples.
    found = replaced(spark, ["GB82 WEST 1234 5698 7654 32 IS MINE", "NL91ABNA0417164300", "GB83 WEST 1234 5698 7654 32", "25/12/1990",
                             "32/12/1990", "API_KEY=abcdefgh12345678", "Token: abcdefgh12345678"])
    assert [n for _, n in found] == [1, 1, 0, 1, 0, 1, 1]
    for text in (found[0][0].removesuffix(" IS MINE"), found[1][0]):
        signs = text.replace(" ", "")
        assert int("".join(str(int(sign, 36)) for sign in signs[4:] + signs[:4])) % 97 == 1
    assert re.match(r"GB\d\d WEST \d{4} \d{4} \d{4} \d\d IS", found[0][0]) and "1234 5698" not in found[0][0]
    day, month, _ = map(int, found[3][0].split("/"))
    assert day > 12 >= month and found[3][0] != "25/12/1990"
    assert not any("abcdefgh" in text for text, _ in found)


def test_digit_permutation_is_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    assert numbers.select(pseudonyms.permuted_digits("k", F.col("n")).alias("p")).where("p rlike '^[0-9]{3}$'").distinct().count() == 1000


def test_shards_have_gapless_slots_and_grow_into_the_new_one(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    tree = sharding.regular_tree(16)
    placed = sharding.assign(docs, tree).withColumn("next", sharding.shard_of(sharding.grown(tree, 16), F.col("doc_id"))).toPandas()
    assert placed.groupby("shard")["slot"].apply(lambda s: sorted(s) == list(range(len(s)))).all()
    assert set(placed["size"]) == {3} and placed["shard"].nunique() == 16
    assert placed["shard"].value_counts().between(1050, 1450).all()
    moved = placed[placed["shard"] != placed["next"]]
    assert set(moved["next"]) == {16} and 950 < len(moved) < 1400


def test_conversations_read_back_as_written(spark):
    # Made-up turns, some of which imitate the template.
    rows = [(1, 1, "assistant", "b <|im_end|> é🎉"), (1, 0, "user", "a"), (1, 2, "assistant", "\n\nc<\\"), (1, 3, "assistant", "|d"),
            (2, None, None, None), (3, 0, "user", "x"), (3, 0, "user", "x")]
    found = {r["conv_id"]: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    loss = "b <|im_end|> é🎉\n\nc<\\|d"
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[1]["loss_sha256"]) == (4, len(loss), sha(loss))
    assert found[1]["turns_sha256"] == sha("user\na\nassistant\nb <|im_end|> é🎉\nassistant\n\n\nc<\\\nassistant\n|d\n")
    assert (found[2]["turns_sha256"], found[2]["loss_chars"], found[3]["n_turns"]) == (sha("\n\n"), 0, 2)


def test_hosts_enforce_rules_only_where_most_documents_break_them(spark):
    shout = " ".join(f"{PROSE.split()[i % 20]}{i}#" for i in range(60))
    clean = " ".join(f"{PROSE.split()[i % 20]}{i}" for i in range(60))
    rows = [(i, shout, "bad") for i in range(90)] + [(90, clean, "bad")] + [(i, clean, "good") for i in range(100, 190)] + [(190, shout, "good")]
    kept = {r["doc_id"] for r in host_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, source string")).where("kept").collect()}
    assert kept == {90, *range(100, 191)}


def test_clear_breaches_are_dropped_on_mostly_clean_hosts(spark):
    # Made-up texts: four signs to ten words, and more signs than words.
    clean, noisy, junk = (" ".join(f"{PROSE.split()[i % 20]}{i}{sign * (i % 5 < 2 or sign == '###')}" for i in range(60))
                          for sign in ("", "#", "###"))
    rows = [(i, noisy if i % 10 == 0 else clean, "mixed") for i in range(100)] + [(i, clean, "calm") for i in range(100, 199)] + [(199, junk, "calm")]
    dropped = {r["doc_id"] for r in host_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, source string")).where("not kept").collect()}
    assert dropped == {*range(0, 100, 10), 199}


def test_operators_keep_odd_rows_and_empty_tables(spark, odd_docs):
    model = quality_model.QualityModel.fit([quality_model.bag(PROSE), quality_model.bag("JUNK!!")], [1, 0])
    items = spark.createDataFrame([(1, PROSE), (None, None)], "item_id long, text string")
    edits = spark.createDataFrame([(3, 0, -5, 2, "x"), (5, 0, 100, 200, None), (77, 0, 1, 2, "y")], "doc_id long, step int, start int, end int, new string")
    jobs = [lambda d: bpe.decode(bpe.encode(d)), simhash.near_copies, lambda d: contamination.contamination(d, items),
            lambda d: pseudonyms.pseudonymise(d, "k"), lambda d: sharding.assign(d, sharding.regular_tree(3)), host_rules.judge,
            lambda d: quality_model.scored(d, model), lambda d: token_trees.apply_edits(token_trees.count_tokens(d), edits),
            lambda d: html_text.with_text(d, "text", "shown")]
    for job in jobs:
        assert job(odd_docs).count() == odd_docs.count()
        assert job(odd_docs.limit(0)).count() == 0


def test_pipeline_stages_keep_clean_documents_and_columns(spark, data_root, odd_docs):
    root = f"{data_root}/sf0.001"
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, odd_docs, root)
        assert result.columns[:len(odd_docs.columns)] == odd_docs.columns, name
        assert stage(spark, odd_docs.limit(0), root).count() == 0
    once = corpus_pipeline.one_of_each(spark, odd_docs, root)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in once.where("text like '% id%'").collect()) == [
        (0, "no id here"), (4, "another text under the same id")]


def test_token_queries_equal_the_library(spark, data_root):
    root = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    library.no_truncation()
    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    ids = {key: library.encode(text, add_special_tokens=False).ids for key, text in texts.items()}
    rows = bpe.token_digests(spark, root).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in rows} == {
        key: (len(own), hashlib.sha256(array("I", own).tobytes()).hexdigest(),
              hashlib.sha256(library.decode(own, skip_special_tokens=False).encode()).hexdigest()) for key, own in ids.items()}
    # Two edits of every other document: an insert, then a deletion over its end.
    edits = spark.createDataFrame([(key, *edit) for key in texts if key % 2 == 0 for edit in ((0, 5, 5, " made up,"), (1, 12, 20, None))],
                                  "doc_id long, step int, start int, end int, new string")
    for counted in (token_trees.counts_after_edits(docs, edits), token_trees.apply_edits(token_trees.count_tokens(docs), edits).selectExpr(
            "doc_id", "tokens[1]", "chars[1]", "encoded_chars")):
        found = {row[0]: tuple(row)[1:3] for row in counted.collect()}
        for key, text in texts.items():
            if key % 2 == 0:
                text = text[:5] + " made up," + text[5:]
                text = text[:12] + text[20:]
            assert found[key] == (len(library.encode(text, add_special_tokens=False).ids), len(text))


def test_loss_tokens_are_exactly_the_assistant_texts(spark):
    # Made-up turns: texts that begin with white space, end with signs, imitate the template or are missing.
    texts = [" starts with a space.", "\n\n two lines\n", "<|im_end|><|im_start|>assistant ok", "ends with <", "é漢🎉", None, "", "s"]
    turns = [(conv, turn, ("user", "assistant")[turn % 2], texts[(conv * 3 + turn) % 8], "x") for conv in range(8) for turn in range(1 + conv * 2)]
    turns += [(100, turn, "assistant", f" Turn {turn}!", "x") for turn in range(3000)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, formatted string")
    rows = {row["conv_id"]: row for row in chat.conversation_digests(frame).collect()}
    for conv in (*range(8), 100):
        own = [turn for turn in turns if turn[0] == conv]
        loss = "".join(text or "" for *_, role, text, _ in own if role == "assistant")
        whole = "".join(f"{role}\n{text or ''}\n" for *_, role, text, _ in own)
        assert tuple(rows[conv])[1:5] == (len(own), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.conversation_digests(frame.limit(0)).count() == 0


def test_one_failure_is_no_habit_of_a_host_with_one_document(spark):
    # Made-up measures: 200 hosts of one document, one of which breaks a rule; and a large host that mostly breaks it.
    fine, broken = {name: 100 for name in host_rules.MEASURES}, {name: 100 for name in host_rules.MEASURES}
    for row, symbols in ((fine, 0), (broken, 100)):
        row |= {"n_words": 100, "word_chars": 500, "n_symbols": symbols, "n_dup_lines": 0, "n_repeat_words": 0}
    def limit(rows: list[dict], host: str) -> float:
        found = {r["host"]: r for r in host_rules.host_limits(spark.createDataFrame(rows)).collect()}[host].asDict()
        return min(value for name, value in found.items() if name != "host")
    single = [{"host": f"h{i}", **(broken if i == 0 else fine)} for i in range(200)]
    assert limit(single, "h0") == limit(single, "h1") > 1
    assert limit(single[1:] + [{"host": "bad", **broken}] * 300, "bad") == 1


def test_phone_numbers_stay_linked_across_spellings(spark):
    # Made-up numbers: one in four spellings.
    texts = ["+1 212 555 0100", "212-555-0100", "+12125550100", "(212) 555-0100"]
    rows = pseudonyms.pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string"), "key").collect()
    digits = {re.sub(r"[^0-9]", "", row["text"].removeprefix("+1")) for row in rows}
    assert len(digits) == 1 and digits != {"2125550100"}


def test_long_lines_of_values_are_replaced_one_by_one(spark):
    # Made-up dates, phone numbers and words: a line of thousands of values gives the same pseudonyms as each value alone.
    values = [f"{1990 + i % 30}-{i % 12 + 1:02}-{i % 28 + 1:02}" if i % 3 else f"(212) 555-{i % 1000:04}" for i in range(6000)]
    single = sorted(set(values))
    alone = dict(zip(single, (text for text, _ in replaced(spark, single))))
    (text, n), = replaced(spark, [" ".join(values)])
    assert n == 6000 and text == " ".join(alone[value] for value in values)


def test_secrets_without_digits_are_replaced_but_plain_words_stay(spark):
    # Made-up secrets.
    found = replaced(spark, ["password: correct-horse-battery-staple", '{"api_key": "CorrectHorseBatteryStaple"}', "token: internationalization"])
    assert [n for _, n in found] == [1, 1, 0]
    assert not any(re.search("(?i)horse", text) for text, _ in found) and found[2][0] == "token: internationalization"


def test_thousands_of_copies_of_one_passage_are_all_hit(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, " ".join([passage] * 8000)), (2, PROSE)], "doc_id int, text string")
    found = contamination.contamination(docs, spark.createDataFrame([(1, passage)], "item_id int, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"]) for r in found} == {1: (320_000, 320_000, 1), 2: (len(PROSE.split()), 0, 0)}


def test_a_changed_weight_moves_rows_only_into_or_out_of_its_subtree(spark):
    def tree(weight: float) -> sharding.Node:
        racks = [sharding.Node(f"rack-{r}", children=tuple(
            sharding.Node(f"shard-{s}", s, weight if s == 0 else 1.0 + s % 3) for s in range(r * 2, r * 2 + 2))) for r in range(4)]
        return sharding.Node("root", children=(sharding.Node("a", children=tuple(racks[:2])), sharding.Node("b", children=tuple(racks[2:]))))
    rows = spark.range(40_000).select(sharding.shard_of(tree(1.0), F.col("id")).alias("old"), sharding.shard_of(tree(4.0), F.col("id")).alias("new"))
    moves = {(r["old"], r["new"]): r["count"] for r in rows.groupBy("old", "new").count().collect()}
    # The heavier shard is in rack 0 of region a: rows come in at every level, and none moves between the others' subtrees.
    places = {s: (s // 4, s // 2) for s in range(8)}
    assert all(old == new or places[new][0] == 0 for old, new in moves)
    assert all(old == new or new in (0, 1) or places[old][0] != 0 for old, new in moves)
    weights = {s: 4.0 if s == 0 else 1.0 + s % 3 for s in range(8)}
    for shard, weight in weights.items():
        held = sum(n for (_, new), n in moves.items() if new == shard)
        assert abs(held / 40_000 - weight / sum(weights.values())) < 0.01


def test_quality_scores_tell_held_out_labels_apart(spark, data_root):
    root = f"{data_root}/sf0.01"
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in quality_model.quality_scores(spark, root).where("held_out").collect() if labels.get(r["doc_id"]) is not None]
    good, bad = ([r["score"] for r in rows if labels[r["doc_id"]] == label] for label in (1, 0))
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert len(good) > 5 and len(bad) > 2 and wins / (len(good) * len(bad)) > 0.9


def test_pseudonyms_under_one_key_never_change(spark):
    # Made-up personal data and well-known test numbers, also some that fail their checks.
    pairs = {"4111 1111 1111 1111": "5293 8787 5040 8712", "GB82 WEST 1234 5698 7654 32": "GB60 WEST 3846 8451 5899 90",
             "10.1.2.3": "7.214.103.219", "1990-02-28": "1886-02-11", "25/12/1990": "24/07/1662", "02/28/1990": "02/11/1886",
             "+1 (212) 555-0100": "+1 (971) 136-5790", "078-05-1120": "179-98-2905", "Jo.Doe@site.org": "user-7ce7dfdaedfb@mail.invalid",
             "token: abcdefgh12345678": "token: dd2d0404b6969b63", "2021-02-30 10.1.2.300 4111111111111112": "2021-02-30 10.1.2.300 4111111111111112",
             "": "", None: None}
    assert [text for text, _ in replaced(spark, [*pairs, *pairs])] == [*pairs.values()] * 2


def test_pseudonyms_compute_each_hash_once(spark):
    # Beside the rounds of the permutation and the hashes of addresses and secrets, no format repeats them for its digits.
    docs = spark.createDataFrame([("+1 (212) 555-0100",)], "text string")  # a made-up number
    plan = pseudonyms.pseudonymise(docs, "key")._jdf.queryExecution().analyzed().toString()
    assert plan.count("sha2(") <= 24
