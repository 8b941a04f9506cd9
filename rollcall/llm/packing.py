"""Packing of tokenised documents into training sequences of several lengths.

A document's tokens are cut at every WINDOW tokens, and each piece waits for the
shortest context (a power of two) that holds it.  From the longest context down, a
sequence starts with the longest piece, and its gap is filled with pieces of shorter
contexts, the last of them cut to fit.  So sequences are full and few pieces are cut.
The last tokens of a shard fill ever shorter powers of two; nothing is padded.

Pieces are dealt to shards by a hash of their document and place, so a shard has a
bounded number of tokens however long a document is.  Within a shard, sequences are
dealt to steps of about equal tokens and equal attention work.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heapreplace
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rollcall.llm.byte_bpe import blocks
from rollcall.llm.common import slices_of, with_library

TOKENIZER_FILE = "word_bpe_49k.json"
#: The id after each document; ids are stored as little-endian unsigned 32-bit numbers.
END, ID = b"\x01\x00\x00\x00", np.dtype("<u4")
#: Tokens of the longest sequences, and of the shortest that pieces wait for.
WINDOW, SHORTEST = 2048, 256
#: Bytes of text for each shard, and tokens that are trained on in one step.
SHARD_BYTES, STEP_TOKENS = 1 << 23, 1 << 18
#: Words whose ids a Python worker remembers, and bytes of text whose tokens it sends at once.
KNOWN_WORDS, SLICE_BYTES = 400_000, 1 << 22
#: Stands between words that are encoded together.
BETWEEN = "\x01"
#: Words of Latin, Greek and Cyrillic characters that the tokenizer only lower-cases before it splits them.
PLAIN = regex.compile("[!-~\xa1-\u02ff\u03ac-\u03ce\u0400-\u0481\u048a-\u052f]{1,99}")


def read_tokenizer(folder: str | None = None) -> str:
    """The word tokenizer's file as text; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def _lowered(text: str) -> str:
    """The text in lower case where the tokenizer gives that the same ids, so that fewer words are distinct."""
    low = text.lower()
    same = text.isascii() or ("Σ" not in text and is_normalized("NFC", text) and is_normalized("NFC", low))
    return low if same else text


class WordEncoder:
    """Encodes by a lower-casing byte-level tokenizer with a split pattern, whose tokens
    never reach over a space, word by word, and looks up the words that it has met before.

    A new plain word is split by the tokenizer's pattern, and only parts that are new go
    to its model, so that a word costs little more with a comma than without.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.between = self._ids(BETWEEN)[0]
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(json.loads(tokenizer)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.model, self.as_bytes = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID)

    def _part(self, part: str) -> bytes:
        """The ids of one match of the split pattern."""
        found = self.known.get(part)
        if found is None:
            mapped = part if part.isascii() else self.as_bytes.pre_tokenize_str(part)[0][0]
            found = self.known[part] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(mapped)])
        return found

    def _learn(self, words: list[str]) -> None:
        others = []
        for word in words:
            if PLAIN.fullmatch(word):
                self.known[word] = b"".join(map(self._part, self.split.findall(word.lower())))
            else:
                others.append(word)
        if others:
            self._learn_others(others)

    def _learn_others(self, words: list[str]) -> None:
        ids = self._ids(f" {BETWEEN} ".join(words))
        data, ends = ids.tobytes(), [*np.flatnonzero(ids == self.between).tolist(), len(ids)]
        start = 0
        for word, end in zip(words, ends):
            self.known[word] = data[4 * start:4 * end]
            start = end + 1

    def encode(self, text: str) -> bytes:
        out = []
        for part in blocks(text):
            if BETWEEN in part:
                out.append(self._ids(part).tobytes())
                continue
            words = _lowered(part).replace("\n", " ").split(" ")
            new = set(words).difference(self.known)
            if new and len(self.known) + len(new) > KNOWN_WORDS:
                self.known, new = {}, set(words)
            if new:
                self._learn(list(new))
            out.append(b"".join(map(self.known.__getitem__, words)))
        return b"".join(out)


@cache
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``start``, ``ids`` and ``doc_tokens``: every text's ids and END, cut at every WINDOW ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for rows in slices_of(batches, "text", SLICE_BYTES):
            out = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                ids = encoder.encode(text or "") + END
                out += [(doc_id, at // 4, ids[at:at + 4 * WINDOW], len(ids) // 4) for at in range(0, len(ids), 4 * WINDOW)]
            kinds = pa.int64(), pa.int64(), pa.binary(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                             ["doc_id", "start", "ids", "doc_tokens"])

    return docs.selectExpr("CAST(doc_id AS LONG)", "text").transform(with_library).mapInArrow(
        run, "doc_id long, start long, ids binary, doc_tokens long")


def fill_sequences(lengths: list[int]) -> list[list[tuple[int, int, int]]]:
    """Full sequences of (piece, its first token there, tokens) from pieces of the given lengths."""
    waiting, left = defaultdict(list), sum(lengths)
    for piece, length in enumerate(lengths):
        waiting[length].append((piece, 0))
    sizes, sequences = sorted(waiting), []
    while left:
        context = max(SHORTEST, 1 << (sizes[-1] - 1).bit_length())
        if context > left:
            context = 1 << (left.bit_length() - 1)
        held, gap = [], context
        while gap:
            at = max(bisect_right(sizes, gap) - 1, 0)  # the longest that fits, or the shortest to be cut
            length = sizes[at]
            piece, start = waiting[length].pop()
            if not waiting[length]:
                del sizes[at]
            if length > gap:
                if not waiting[length - gap]:
                    insort(sizes, length - gap)
                waiting[length - gap].append((piece, start + gap))
                length = gap
            held.append((piece, start, length))
            gap -= length
        left -= context
        sequences.append(held)
    return sequences


def deal_steps(sequences: list[list[tuple[int, int, int]]]) -> list[int]:
    """A step for each sequence, so that steps have about equal tokens, then equal attention work."""
    tokens = [sum(length for _, _, length in s) for s in sequences]
    work = [sum(length * length for _, _, length in s) for s in sequences]
    loads = [(0, 0, step) for step in range(round(sum(tokens) / STEP_TOKENS) or 1)]
    heapify(loads)
    steps = [0] * len(sequences)
    for i in sorted(range(len(sequences)), key=lambda i: (-tokens[i], -work[i])):
        held, done, steps[i] = loads[0]
        heapreplace(loads, (held + tokens[i], done + work[i], steps[i]))
    return steps


def _pack_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")]).combine_chunks()
    ids, starts = rows["ids"].to_pylist(), rows["start"].to_pylist()
    sequences = fill_sequences([len(x) // 4 for x in ids])
    steps, base = deal_steps(sequences), rows["shard"][0].as_py() << 32
    taken, out = [], []
    for number, at in enumerate(sorted(range(len(sequences)), key=steps.__getitem__)):
        offset = 0
        for piece, start, length in sequences[at]:
            taken.append(piece)
            out.append((starts[piece] + start, length, base + number, offset, base + steps[at],
                        ids[piece][4 * start:4 * (start + length)]))
            offset += length
    names = ["start", "length", "sequence_id", "offset", "step_id", "ids"]
    whole = rows.select(["doc_id", "doc_tokens"]).take(taken)
    return pa.table([*whole.columns, *map(pa.array, zip(*out))], [*whole.column_names, *names])


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Packed pieces of all documents: ``doc_id``, ``start`` and ``length`` in the
    document's tokens, ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence,
    ``step_id``, and the piece's ``ids`` as bytes.

    A null or empty text has only the closing id.  Rows with a repeated or null id are
    documents of their own.  A table without rows has no pieces.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id", "start"), F.lit(size // SHARD_BYTES + 1))
    return token_pieces(docs, tokenizer).withColumn("shard", shard).groupBy("shard").applyInArrow(
        _pack_shard, "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, "
                     "step_id long, ids binary")


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each part of every document went, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), read_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "step_id")
