"""Byte-pair encoding and decoding of whole texts with a published byte-level vocabulary."""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from kestrel.session import read_table

VOCABULARY = "byte_bpe_50k.json"
# Contractions, letters, digits, other signs with one leading space, and white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the white-space character before it, or the rest of a longer run of white space:
# pieces never reach over the ends of such a chunk, so that its ids can be kept and used again.
CHUNK = re.compile(rf"[{WHITE}]?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])")
CUT = re.compile(rf"(?<=[^{WHITE}]) (?=[^{WHITE}])")
SLICE_CHARS = 1 << 20
BLOCK_CHARS = 1 << 21
LONG_PIECE = 1 << 18
KNOWN_CHUNKS = 200_000


def _byte_signs() -> dict[str, int]:
    """The printable sign that a byte-level vocabulary writes for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """A byte-level vocabulary with its merges, read from a tokenizer's JSON text."""

    def __init__(self, spec: str):
        tokenizer = json.loads(spec)
        vocab, merges = tokenizer["model"]["vocab"], tokenizer["model"]["merges"]
        signs = _byte_signs()
        self.token_bytes = {i: bytes(signs[sign] for sign in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.token_bytes |= {i: text.encode() for text, i in self.special.items()}
        self.byte_ids = np.array([vocab[sign] for sign, _ in sorted(signs.items(), key=lambda item: item[1])], np.int32)
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        # Per rank: the two ids that it merges, and the id they become. Pairs are looked up by one sorted number each.
        self.merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        keys = np.array([left << 32 | right for left, right, _ in self.merges], np.int64)
        self.pair_ranks = np.argsort(keys, kind="stable")
        self.pair_keys = np.append(keys[self.pair_ranks], -1)
        self.byte_ranks = self._ranks(*(side.ravel() for side in np.meshgrid(self.byte_ids, self.byte_ids, indexing="ij")))
        # Bytes that follow each other within some token: between two others, a text can always be cut.
        self.joined = np.zeros((256, 256), bool)
        for token in self.token_bytes.values():
            self.joined[list(token[:-1]), list(token[1:])] = True
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.known = {text: array("I", [i]).tobytes() for text, i in self.special.items()}
        self.older: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or -1 where it has no merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pair_keys[:-1], keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[np.minimum(at, len(self.pair_ranks) - 1)], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece.

        All pieces lie in one row of symbols, with a gap after each. An index maps every pair that has a
        merge to all its positions. Active ranks are taken in ascending order: a merge is applied at all its
        positions together, and the pairs that arise beside it join the lists of their own, always later, ranks.
        """
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes + 1)
        symbols = np.full(int(ends[-1]) if len(ends) else 0, -1, np.int32)
        filled = np.ones(len(symbols), bool)
        filled[ends - 1] = False
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        symbols[filled] = self.byte_ids[raw]
        after, before = np.arange(1, len(symbols) + 1, dtype=np.int32), np.arange(-1, len(symbols) - 1, dtype=np.int32)
        fresh = np.zeros(len(symbols), bool)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []
        kind = np.min_scalar_type(len(self.merges))  # short numbers are sorted faster

        def index(at: np.ndarray, ranks: np.ndarray) -> None:
            known = ranks >= 0
            ranks, at = ranks[known].astype(kind), at[known]
            order = np.argsort(ranks, kind="stable")
            ranks, at = ranks[order], at[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(ranks)] if len(ranks) else []
            for start, end, rank in zip(bounds, bounds[1:], ranks[bounds[:-1]].tolist()):
                if rank not in places:
                    heapq.heappush(active, rank)
                    places[rank] = []
                places[rank].append(at[start:end])
        starts = np.flatnonzero(filled).astype(np.int32)
        index(starts[:-1], np.where(starts[1:] == starts[:-1] + 1, self.byte_ranks[raw[:-1].astype(np.int32) << 8 | raw[1:]], -1))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            found = places.pop(rank)
            at = np.concatenate(found) if len(found) > 1 else found[0]
            taken = after[at]
            valid = (symbols[at] == left) & (symbols[taken] == right)  # an earlier merge may have used one of the two
            at, taken = at[valid], taken[valid]
            if left == right and len(at) > 1:  # in a run of equal symbols every other pair is merged, from the left
                order = np.argsort(at)
                at, taken = at[order], taken[order]
                step = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.append(True, taken[:-1] != at[1:]), step, 0))
                at, taken = at[(step - run) % 2 == 0], taken[(step - run) % 2 == 0]
            if not len(at):
                continue
            follower = after[taken]
            symbols[at], symbols[taken] = merged, -2
            after[at], before[follower] = follower, at
            fresh[at] = True
            ahead = before[at]
            old = (symbols[ahead] >= 0) & ~fresh[ahead]  # a neighbour merged just now has the pair as its own right one
            fresh[at] = False
            more = symbols[follower] >= 0
            where = np.concatenate([ahead[old], at[more]])
            if len(where):
                index(where, self._ranks(symbols[where], symbols[after[where]]))
        kept = symbols >= 0
        counts = np.cumsum(kept)[ends - 1].tolist()
        packed = symbols[kept].astype("<u4").tobytes()
        return [packed[4 * start:4 * end] for start, end in zip([0, *counts], counts)]

    def _parts(self, piece: str) -> list[bytes]:
        """``piece`` in UTF-8; a very long one cut between bytes that no token holds together."""
        data = piece.encode("utf-8", "replace")
        if len(data) <= SLICE_CHARS:
            return [data]
        raw, parts, start = np.frombuffer(data, np.uint8), [], 0
        for near in range(SLICE_CHARS, len(data), SLICE_CHARS):
            stretch = raw[near - 1:near + SLICE_CHARS]
            free = np.flatnonzero(~self.joined[stretch[:-1], stretch[1:]])
            if len(free):
                parts.append(data[start:near + int(free[0])])
                start = near + int(free[0])
        return [*parts, data[start:]]

    def _merged(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece with its ids. Long pieces are merged part by part, all others together."""
        short = [piece for piece in pieces if len(piece) <= LONG_PIECE]
        yield from zip(short, self.merge([piece.encode("utf-8", "replace") for piece in short]))
        for piece in pieces:
            if len(piece) > LONG_PIECE:
                yield piece, b"".join(self.merge([part])[0] for part in self._parts(piece))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Packed ids of each text; the pieces of chunks met for the first time are merged together.

        Ids of chunks are kept in two generations: a full younger one replaces the older one, from
        which chunks that are still in use come back.
        """
        parts = [self._chunks(text) for text in texts]
        if len(self.known) > KNOWN_CHUNKS:
            self.known, self.older = {text: self.known[text] for text in self.special}, self.known
        known, older = self.known, self.older
        ids = [list(map(known.get, chunks)) for chunks in parts]
        new = {chunk for chunks, found in zip(parts, ids) for chunk, own in zip(chunks, found) if own is None}
        if not new:
            return list(map(b"".join, ids))
        known.update((chunk, older[chunk]) for chunk in new if chunk in older)
        fresh = [chunk for chunk in new if chunk not in older]
        # A chunk of letters behind at most one space, the usual case, is one piece; and every piece is a chunk by itself.
        mixed = {chunk: PIECE.findall(chunk) for chunk in fresh if not chunk[chunk[0] == " ":].isalpha()}
        pieces = {piece for found in mixed.values() for piece in found if piece not in known}
        pieces.update(chunk for chunk in fresh if chunk not in mixed)
        known.update(self._merged(list(pieces)))
        known.update((chunk, b"".join(map(known.__getitem__, found))) for chunk, found in mixed.items())
        return [b"".join([known[chunk] if own is None else own for chunk, own in zip(chunks, found)]) for chunks, found in zip(parts, ids)]

    def _chunks(self, text: str) -> list[str]:
        """The chunks of ``text``, with each special token in it as a chunk of its own."""
        if not self.special or not self.split_special.search(text):
            return CHUNK.findall(text)
        return [chunk for part in self.split_special.split(text)
                for chunk in ([part] if part in self.special else CHUNK.findall(part))]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, array("I", ids))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(spec: str) -> BytePairs:
    """One vocabulary per worker process, whatever the number of its tasks."""
    return BytePairs(spec)


def read_vocabulary(path: str | None = None) -> str:
    """JSON text of a byte-level tokenizer, by default the 50,257-token one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """``text`` cut where pieces begin, into parts of about ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _encoded(pairs: BytePairs, texts: Iterable[str]) -> Iterator[bytes]:
    """Packed ids of each text, merging the new pieces of a block of texts together."""
    waiting, chars = [], 0
    for text in texts:
        if len(text) > SLICE_CHARS:
            yield from pairs.encode(waiting)
            waiting, chars = [], 0
            yield b"".join(pairs.encode([part])[0] for part in slices(text))
            continue
        waiting.append(text)
        chars += len(text)
        if chars > BLOCK_CHARS:
            yield from pairs.encode(waiting)
            waiting, chars = [], 0
    yield from pairs.encode(waiting)


def encode(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``ids_col``: each whole text's token ids as little-endian unsigned 32-bit numbers.

    The ids are those of the tokenizer's own library without added special tokens. A null or
    empty text has no ids. Every row and column stays; an existing ``ids_col`` is replaced.
    """
    spec = read_vocabulary(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load(spec)
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = (value.as_py() or "" for value in batch.column(at))
            ids = pa.array(_encoded(pairs, texts), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, ids_col])

    docs = docs.drop(ids_col)
    return docs.mapInArrow(run, StructType([*docs.schema, StructField(ids_col, BinaryType())]))


def decode(encoded: DataFrame, vocabulary: str | None = None, ids_col: str = "token_ids",
           text_col: str = "decoded_text") -> DataFrame:
    """``encoded`` with ``text_col``, the text of the packed ids in ``ids_col`` (null: empty), in place of them."""
    spec = read_vocabulary(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load(spec)
        for batch in batches:
            at = batch.schema.get_field_index(ids_col)
            texts = pa.array((pairs.decode(value.as_py() or b"") for value in batch.column(at)), pa.string())
            columns, names = batch.columns, batch.schema.names
            yield pa.RecordBatch.from_arrays([*columns[:at], *columns[at + 1:], texts],
                                             [*names[:at], *names[at + 1:], text_col])

    encoded = encoded.drop(text_col)
    kept = [field for field in encoded.schema if field.name != ids_col]
    return encoded.mapInArrow(run, StructType([*kept, StructField(text_col, StringType())]))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = encode(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return decode(encoded).select("doc_id", "n_tokens", "ids_sha256",
                                  F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))
