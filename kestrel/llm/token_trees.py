"""Token counts that follow edits without encoding whole documents again."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import bpe

LEAF_CHARS = 256
TREE_COLUMNS = "text string, chars array<int>, tokens array<int>"


def _count(pairs: bpe.BytePairs, texts: list[str]) -> list[int]:
    return [len(ids) // 4 for ids in pairs.encode(texts)]


class TokenTree:
    """Sums of characters and tokens over the leaves of one document.

    Leaves are stretches of text between places where a pre-token always begins. Node ``i`` holds the
    sums of nodes ``2i`` and ``2i + 1``; node 1 holds those of the document.
    """

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        self.text, self.chars, self.tokens = text, chars, tokens

    @classmethod
    def of_leaves(cls, text: str, chars: list[int], tokens: list[int]) -> TokenTree:
        size = 1 << max(len(chars) - 1, 0).bit_length()
        rest = [0] * (size - len(chars))
        tree = cls(text, [0] * size + chars + rest, [0] * size + tokens + rest)
        for node in range(size - 1, 0, -1):
            tree._add_up(node)
        return tree

    @classmethod
    def build(cls, texts: list[str], pairs: bpe.BytePairs) -> list[TokenTree]:
        """The trees of ``texts``, whose leaves are encoded together."""
        parts = [list(bpe.slices(text, LEAF_CHARS)) for text in texts]
        counts = iter(_count(pairs, [part for leaves in parts for part in leaves]))
        return [cls.of_leaves(text, list(map(len, leaves)), list(islice(counts, len(leaves)))) for text, leaves in zip(texts, parts)]

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, or the last one with text, and where it begins."""
        node, begin = 1, 0
        at = max(min(at, self.chars[1] - 1), 0)
        while node < len(self.chars) // 2:
            node *= 2
            if at >= begin + self.chars[node]:
                begin += self.chars[node]
                node += 1
        return node, begin

    def replace(self, start: int, end: int, new: str) -> tuple[int, int, list[str]]:
        """Replace ``text[start:end]`` by ``new``; return the first and last leaf concerned, and their text to encode again.

        Only leaves that hold the edit, or one of the two characters before or the one after it, are
        concerned: that context decides whether a pre-token still begins at their outer ends. A long
        stretch is cut into leaves. ``settle`` must follow before the next edit.
        """
        start = max(min(start, len(self.text)), 0)
        end = max(min(end, len(self.text)), start)
        first, begin = self._leaf(start - 2)
        last, last_begin = self._leaf(end + 1)
        until = last_begin + self.chars[last]
        stretch = self.text[begin:start] + new + self.text[end:until]
        self.text = self.text[:begin] + stretch + self.text[until:]
        return first, last, list(bpe.slices(stretch, LEAF_CHARS)) if len(stretch) > 4 * LEAF_CHARS else [stretch]

    def settle(self, first: int, last: int, parts: list[str], counts: list[int]) -> None:
        """Take over the token ``counts`` of the ``parts`` that now stand in place of some leaves, and update the sums above."""
        sizes = list(map(len, parts))
        if len(parts) > 1:
            leaves = len(self.chars) // 2
            new = self.of_leaves(self.text, *(sums[leaves:first] + own + sums[last + 1:] for sums, own in ((self.chars, sizes), (self.tokens, counts))))
            self.chars, self.tokens = new.chars, new.tokens
            return
        for leaf in range(first, last + 1):
            self.chars[leaf] = self.tokens[leaf] = 0
        self.chars[first], self.tokens[first] = sizes[0], counts[0]
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2


def edit_trees(trees: list[TokenTree], edits: list[list[dict]], pairs: bpe.BytePairs) -> list[int]:
    """Apply each tree's edits (start, end, new) in order; return the number of characters encoded again per tree.

    The first edits of all trees are encoded together, then the second ones, and so on.
    """
    again = [0] * len(trees)
    for step in range(max(map(len, edits), default=0)):
        changed = [(at, *trees[at].replace(own[step]["start"] or 0, own[step]["end"] or 0, own[step]["new"] or ""))
                   for at, own in enumerate(edits) if step < len(own)]
        counts = iter(_count(pairs, [part for *_, parts in changed for part in parts]))
        for at, first, last, parts in changed:
            trees[at].settle(first, last, parts, list(islice(counts, len(parts))))
            again[at] += sum(map(len, parts))
    return again


def _blocks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """``rows``, whose second value is a text, in lists of a bounded number of characters (or one row)."""
    block, chars = [], 0
    for row in rows:
        block.append(row)
        chars += len(row[1] or "")
        if chars > bpe.BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def _packed(ids: list, trees: list[TokenTree], again: list[int], key: pa.DataType, id_col: str) -> pa.RecordBatch:
    sums = pa.list_(pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, key), pa.array([t.text for t in trees], pa.string()), pa.array([t.chars for t in trees], sums),
         pa.array([t.tokens for t in trees], sums), pa.array(again, pa.int64())], [id_col, "text", "chars", "tokens", "encoded_chars"])


def _listed(edits: DataFrame, id_col: str) -> DataFrame:
    return edits.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("step", "start", "end", "new"))).alias("edits"))


def count_tokens(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, text, and the sums of its tree (``chars`` and ``tokens``).

    ``tokens[1]`` is the token count of the whole text. Null texts count as empty; repeated rows stay.
    """
    return _counted(docs.select(id_col, F.col(text_col).alias("text")), vocabulary, id_col).drop("encoded_chars")


def _counted(docs: DataFrame, vocabulary: str | None, id_col: str) -> DataFrame:
    """The trees of ``docs`` (id, text and perhaps ``edits``), built and edited in one go."""
    spec = bpe.read_vocabulary(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = bpe.load(spec)
        for batch in batches:
            for block in _blocks(zip(*([value.as_py() for value in column] for column in batch.columns))):
                trees = TokenTree.build([row[1] or "" for row in block], pairs)
                again = edit_trees(trees, [row[2] or [] if len(row) > 2 else [] for row in block], pairs)
                yield _packed([row[0] for row in block], trees, again, batch.schema.field(0).type, id_col)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.mapInArrow(run, f"`{id_col}` {kind}, {TREE_COLUMNS}, encoded_chars bigint")


def apply_edits(trees: DataFrame, edits: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """``trees`` (from ``count_tokens``) after ``edits``, with ``encoded_chars``, the characters encoded again.

    ``edits`` has the id, ``step``, ``start``, ``end`` and ``new``: in the order of their steps, each
    replaces the characters from ``start`` to before ``end`` of the text as the edits before left it.
    Positions outside the text are moved to its ends, a null ``new`` deletes, and edits of unknown
    documents are ignored. Trees without edits stay as they are.
    """
    spec = bpe.read_vocabulary(vocabulary)
    joined = trees.join(_listed(edits, id_col), id_col, "left").select(id_col, "text", "chars", "tokens", "edits")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = bpe.load(spec)
        for batch in batches:
            for block in _blocks(zip(*([value.as_py() for value in column] for column in batch.columns))):
                changed = [TokenTree(*row[1:4]) for row in block]
                again = edit_trees(changed, [row[4] or [] for row in block], pairs)
                yield _packed([row[0] for row in block], changed, again, batch.schema.field(0).type, id_col)

    kind = trees.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(run, f"`{id_col}` {kind}, {TREE_COLUMNS}, encoded_chars bigint")


def counts_after_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Token counts of every document after ``edits``, and how much of it was encoded again.

    The edits are joined to the texts first, so that each tree is built and edited by the same task.
    """
    edited = _counted(docs.select("doc_id", "text").join(_listed(edits, "doc_id"), "doc_id", "left"), None, "doc_id")
    return edited.select("doc_id", F.col("tokens")[1].cast("long").alias("n_tokens"),
                         F.col("chars")[1].cast("long").alias("n_chars"), "encoded_chars")
