"""Packed sequences put back together, on rows made up for these tests."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from rollcall.llm import packing


def test_encoder_equals_the_tokenizer():
    text = packing.read_tokenizer()
    known, encoder = Tokenizer.from_str(text), packing.WordEncoder(text)
    known.encode_special_tokens = True
    pick = random.Random(1)
    parts = ["the", " ", "  ", "\n", "\t", "\x01", "\x1c", "don't", "'s", "IT'S", "É", "é", "J̌", "ΑΣ", "İ", "漢字", "12", "!!", "a..b", ", ", ". ", "_", "½",
             "\xa0", "<|endoftext|>", "<|ENDOFTEXT|>", "🙂", "Straße"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(1500)] + ["", "word Word " * 200_000]
    for t in texts:
        assert np.frombuffer(encoder.encode(t), packing.ID).tolist() == known.encode(t, add_special_tokens=False).ids


def test_every_plain_character_equals_the_tokenizer():
    text = packing.read_tokenizer()
    known, encoder = Tokenizer.from_str(text), packing.WordEncoder(text)
    known.encode_special_tokens = True
    for c in filter(packing.PLAIN.fullmatch, map(chr, range(0x600))):
        for t in (c, f"ab{c}", f"{c}'s", f"x{c}y '{c}s ,{c}1 1{c}.", f"Σ {c.upper()}n{c}"):
            assert np.frombuffer(encoder.encode(t), packing.ID).tolist() == known.encode(t, add_special_tokens=False).ids, t


def test_marks_do_not_make_words_new():
    encoder = packing.WordEncoder(packing.read_tokenizer())
    tokenize, seen = encoder.model.tokenize, []

    class Counted:
        def tokenize(self, part):
            seen.append(part)
            return tokenize(part)

    encoder.model = Counted()
    encoder.encode("river river, (river) river. River; river's")
    assert sorted(seen) == sorted({"river", ",", "(", ")", ".", ";", "'s"})


def test_sequences_are_full_and_hold_every_token_once():
    pick = random.Random(2)
    for n in (1, 2, 3, 10, 500):
        lengths = [pick.choice([1, 5, 200, 256, 257, 900, 2047, 2048]) for _ in range(n)]
        seen = defaultdict(list)
        for sequence in packing.fill_sequences(lengths):
            size = sum(length for _, _, length in sequence)
            assert size <= packing.WINDOW and size & (size - 1) == 0
            for piece, start, length in sequence:
                seen[piece] += range(start, start + length)
        assert {p: sorted(v) for p, v in seen.items()} == {p: list(range(n)) for p, n in enumerate(lengths)}


def test_steps_are_balanced():
    sequences = packing.fill_sequences([300, 700, 2048, 40] * 600)
    load = defaultdict(int)
    for sequence, step in zip(sequences, packing.deal_steps(sequences)):
        load[step] += sum(length for _, _, length in sequence)
    assert len(load) > 3 and max(load.values()) - min(load.values()) <= packing.WINDOW


def test_pieces_give_the_documents_back(spark):
    known = Tokenizer.from_str(packing.read_tokenizer())
    pick = random.Random(3)
    texts = [" ".join(f"word{pick.randint(0, 99)}" for _ in range(pick.choice([0, 1, 30, 400, 5000]))) for _ in range(150)]
    rows = [*enumerate(texts), (200, None), (None, "no id"), (7, texts[7])]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), packing.read_tokenizer()).collect()
    places, docs = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r["ids"]) == 4 * r["length"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        docs[r["doc_id"]].append((r["start"], r["doc_tokens"], np.frombuffer(r["ids"], packing.ID).tolist()))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end & (end - 1) == 0 and end <= packing.WINDOW
    repeated = docs.pop(7)
    assert sum(len(ids) for _, _, ids in repeated) == 2 * repeated[0][1]
    for doc_id, text in rows:
        if doc_id != 7:
            want = known.encode(text or "", add_special_tokens=False).ids + [1]
            pieces = sorted(docs[doc_id])
            assert [i for _, _, ids in pieces for i in ids] == want
            assert {n for _, n, _ in pieces} == {len(want)}


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), packing.read_tokenizer()).count() == 0
