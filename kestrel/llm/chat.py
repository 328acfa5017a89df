"""Chat training examples: rendered conversations with token-aligned loss masks."""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import AddedToken, Tokenizer

START, TEXT, END, BREAK = "<|im_start|>", "<|im_text|>", "<|im_end|>", "<|br|>"
CONTROL = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
VOCABULARY = "byte_bpe_50k.json"


def escape(text: str) -> str:
    """``text`` with one backslash more in every ``<|``, so that it cannot hold a control string."""
    return CONTROL.sub(r"<\\\1|", text)


def unescaped(text: Column) -> Column:
    """The inverse of ``escape``, as a Spark expression."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The whole conversation as one text, and the spans of its assistant texts."""
    parts, spans, at = [], [], 0
    for turn in turns:
        text = escape(turn["text"] or "")
        head = f"{START}{escape(turn['role'] or '').replace(chr(10), BREAK)}{TEXT}"
        if turn["role"] == "assistant" and text:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), spans


def masked(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[dict]:
    """For each span the tokens that touch it, and the characters of it that they cover.

    Tokens and spans are both in order, so that two binary searches find a span's first and last token.
    """
    starts, ends = [start for start, _ in offsets], [end for _, end in offsets]
    found = []
    for start, end in spans:
        first, after = bisect_right(ends, start), bisect_left(starts, end)
        if first < after:
            found.append({"first_token": first, "after_token": after,
                          "start": max(start, starts[first]), "end": min(end, ends[after - 1])})
    return found


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> Tokenizer:
    """The vocabulary with the template's marks as tokens of their own, so that texts begin and end where tokens do."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_tokens([AddedToken(mark, normalized=False, special=False) for mark in (START, TEXT, END, BREAK)])
    tokenizer.encode_special_tokens = True
    return tokenizer


def _vocabulary(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def format_conversations(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One training example per ``conv_id``: ``formatted``, ``token_ids`` and the ``loss`` spans.

    ``turns`` has conv_id, turn, role and text. Turns are taken in order, with a null turn first and
    equal ones by role and text; repeated rows stay. Null roles and texts are empty. Each
    conversation is rendered whole and encoded once. Only assistant texts carry loss.
    """
    spec = _vocabulary(vocabulary)
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    loss = pa.list_(pa.struct([(name, pa.int64()) for name in ("first_token", "after_token", "start", "end")]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec)
        for batch in batches:
            texts, ids, spans = [], [], []
            for value in batch.column(1):
                text, own = render(value.as_py())
                encoded = tokenizer.encode(text, add_special_tokens=False)
                texts.append(text)
                ids.append(encoded.ids)
                spans.append(masked(encoded.offsets, own))
            columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())), pa.array(spans, loss)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "token_ids", "loss"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv_id {kind}, formatted string, token_ids array<int>, loss array<struct<"
                                 "first_token: bigint, after_token: bigint, start: bigint, end: bigint>>")


def with_loss_text(examples: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``examples`` with ``loss_text``: the tokens under the loss mask, decoded and with each text's escapes undone."""
    spec = _vocabulary(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec)
        for batch in batches:
            ids, loss = (batch.column(batch.schema.get_field_index(name)) for name in ("token_ids", "loss"))
            texts = ["".join(ESCAPED.sub(r"<\1|", tokenizer.decode(own[span["first_token"]:span["after_token"]], skip_special_tokens=False)) for span in spans)
                     for own, spans in zip((value.as_py() for value in ids), (value.as_py() for value in loss))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "loss_text"])
    return examples.mapInArrow(run, StructType([*examples.schema, StructField("loss_text", StringType())]))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns and loss text of every conversation, read back from its training example: the text and the masked tokens."""
    examples = with_loss_text(format_conversations(turns))
    text, loss = F.col("formatted"), F.col("loss_text")
    back = F.replace(text, F.lit(START), F.lit(""))
    for mark in (TEXT, END, BREAK):
        back = F.replace(back, F.lit(mark), F.lit("\n"))
    turned = (F.char_length(text) - F.char_length(F.replace(text, F.lit(START), F.lit("")))) / len(START)
    return examples.select("conv_id", turned.cast("long").alias("n_turns"),
                           F.sha2(unescaped(back), 256).alias("turns_sha256"),
                           F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                           F.char_length(text).cast("long").alias("formatted_chars"),
                           F.size("token_ids").cast("long").alias("n_tokens"))
