"""Periodic runs against their definition, on rows made up for these tests."""

import random

import numpy as np

from rollcall.llm.word_runs import LEAST, find_runs, lyndon_lengths, text_runs


def plain_runs(words):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for at, equal in enumerate(same):
            if equal and start is None:
                start = at
            elif not equal and start is not None:
                length = at + period - start
                smaller = {p for s, n, p in found if s <= start and start + length <= s + n}
                if length >= max(LEAST, 2 * period) and not smaller:
                    found.add((start, length, period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating(pick, most):
    words = [pick.randrange(pick.choice([1, 2, 3, 40])) for _ in range(pick.randint(0, most))]
    for _ in range(pick.randint(0, 3)):
        at, period = pick.randint(0, len(words)), pick.randint(1, 12)
        words[at:at + period] = words[at:at + period] * pick.randint(1, 8)
    return words


def test_lyndon_lengths_follow_their_definition():
    pick = random.Random(2)
    for _ in range(300):
        words = repeating(pick, 10)[:30]
        ranks = np.unique(words, return_inverse=True)[1].tolist()
        want = [max(n for n in range(1, len(ranks) - i + 1)
                    if all(ranks[i:i + n] < ranks[i + k:i + n] for k in range(1, n))) for i in range(len(ranks))]
        assert lyndon_lengths(ranks) == want


def test_runs_follow_their_definition(spark):
    pick = random.Random(3)
    lists = [repeating(pick, 60) for _ in range(400)] + [[0] * 3000, list(range(6)) * 500]
    assert [find_runs(np.array(w, np.int64)) for w in lists] == [plain_runs(w) for w in lists]
    texts = [" \n".join(f"w{x}" for x in w) for w in lists] + [None, "", " \t\r\n", "one", "a b " * 100_000, "a b " * 12]
    rows = list(enumerate(texts)) + [(None, "x " * 20), (0, texts[0])]
    got = text_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    known = {r["doc_id"]: r for r in got}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in known[doc_id]["runs"]] == runs
        assert known[doc_id]["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
