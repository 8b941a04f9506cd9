"""Byte-level BPE encoding and decoding by longest matches with backtracking.

A text is cut by the tokenizer's split pattern.  Within a piece, an
Aho-Corasick automaton over the vocabulary (bytes written as Latin-1
characters) finds the longest token at every position.  The encoder walks the
piece from the left with these tokens and steps back to a shorter one where
two neighbours could not stand side by side in a true BPE result.  As the
encoding of every prefix is unique, a position that failed once never has to
be tried again, so the work is linear in the piece's length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import rows_of, with_library

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text that are split at a time.
BLOCK_CHARS = 1 << 20
#: Pieces, and pairs of tokens, that a worker remembers.  Frequent ones come
#: early, so a full memory stays as it is.
MEMO_PIECES, MEMO_PAIRS = 250_000, 400_000

_CUT = regex.compile(r"(?<=\S) (?=\S)")


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file's content; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


class ByteBpe:
    """Encoder and decoder for one table of byte-level merge ranks."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.size = [len(token) for token in self.tokens]
        self.split = regex.compile(PATTERN)
        self.automaton = ahocorasick.Automaton()
        self.shorter: list[int | None] = [None] * len(self.tokens)  # longest proper prefix
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
            prefixes = (self.ranks.get(token[:n]) for n in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next((p for p in prefixes if p is not None), None)
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.memo: dict[str, tuple[int, ...]] = {}

    def merged(self, data: bytes) -> list[int]:
        """BPE by its definition: merge the lowest-ranked pair until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` (-1: begin a piece)."""
        key = left << 32 | right
        known = self.fits.get(key)
        if known is None:
            both = [right] if left < 0 else [left, right]
            known = self.merged(b"".join(self.tokens[t] for t in both)) == both
            if len(self.fits) < MEMO_PAIRS:
                self.fits[key] = known
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if data in self.ranks:
            return [self.ranks[data]]
        size, shorter, fits = self.size, self.shorter, self.fits.get
        longest: list[int | None] = [None] * len(data)
        for end, token in self.automaton.iter(data.decode("latin-1")):
            longest[end + 1 - size[token]] = token  # ends grow: the last is the longest
        failed = bytearray(len(data) + 1)
        out = [-1]
        last, at, token = -1, 0, longest[0]
        while at < len(data):
            while token is not None:
                fit = fits(last << 32 | token)
                if (self.compatible(last, token) if fit is None else fit) and not failed[at + size[token]]:
                    break
                token = shorter[token]
            if token is None:
                failed[at] = 1
                out.pop()
                at -= size[last]
                token, last = shorter[last], out[-1]
            else:
                out.append(token)
                last = token
                at += size[token]
                token = longest[at] if at < len(data) else None
        return out[1:]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for block in blocks(text):
            pieces = self.split.findall(block)
            known = list(map(self.memo.get, pieces))
            for i, found in enumerate(known):
                if found is None:
                    known[i] = self._remembered(pieces[i])
            ids.extend(chain.from_iterable(known))
        return ids

    def _remembered(self, piece: str) -> tuple[int, ...]:
        found = self.memo.get(piece)
        if found is None:
            found = tuple(self.encode_piece(piece.encode()))
            if len(piece) <= 40 and len(self.memo) < MEMO_PIECES:
                self.memo[piece] = found
        return found

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def blocks(text: str) -> Iterator[str]:
    """The text in blocks, cut only before a single space between two other
    characters, where every split of the pattern begins anew."""
    start = 0
    while len(text) - start > BLOCK_CHARS:
        cut = _CUT.search(text, start + BLOCK_CHARS)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


_codecs: dict[int, ByteBpe] = {}


def _codec(rank_file: bytes) -> ByteBpe:
    """One codec per worker process and rank file."""
    key = hash(rank_file)
    if key not in _codecs:
        _codecs[key] = ByteBpe(rank_file)
    return _codecs[key]


def encode_texts(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row's whole text.

    A null or empty text has no ids; repeated rows stay repeated; other
    columns of ``docs`` are not read.  The rank file (under 1 MB) travels with
    a broadcast.
    """
    held = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches):
        codec = _codec(held.value)
        for rows in rows_of(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["doc_id"] for r in rows], pa.int64()),
                 pa.array([codec.encode(r["text"] or "") for r in rows], pa.list_(pa.int32()))],
                ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.transform(with_library).mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` rows with ``decoded``, the bytes that their ids stand for."""
    held = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches):
        codec = _codec(held.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column("ids")
                ids = lists.flatten().to_numpy().tolist()
                ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
                texts = [codec.decode(ids[a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.binary())],
                    [*part.schema.names, "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.transform(with_library).mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``: encode_texts and decode_ids in one
    pass, so that a task needs one Python worker and not two."""
    held = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches):
        codec = _codec(held.value)
        for rows in rows_of(batches):
            ids = [codec.encode(r["text"] or "") for r in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["doc_id"] for r in rows], pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(map(codec.decode, ids), pa.binary())],
                ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.transform(with_library).mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens`` and SHA-256 digests of the ids (in
    decimal, joined by one space) and of the text decoded from them."""
    return round_trip(docs, rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes every document; see token_digests."""
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), read_ranks())
