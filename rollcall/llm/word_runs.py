"""Periodic runs of words: stretches in which a text repeats itself at once.

A run is a longest stretch of consecutive words in which words a period apart are
identical and that holds at least two of its periods.  Every run holds a Lyndon word as
long as its period (a word smaller than all its proper suffixes) that is the longest
one to start there, under the order of words or under the reversed one.  The first
phase of grouping suffixes for a suffix array gives these lengths for all positions at
once; extending each root to both sides, as far as the text agrees with itself one
period away, gives the runs.

Only words in windows of WINDOW words that a text repeats take part, as every word of a
run of LEAST words or more is in one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollcall.llm.common import slices_of, with_library

#: Words of the shortest run, and those of a window that it surely repeats.
LEAST = 12
WINDOW = LEAST // 2
#: Bytes of text that are worked on at once; a longer text stands alone.
SLICE_BYTES = 1 << 23


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position of ``ranks``
    (dense, from 0).

    Suffixes are grouped by what is known of that word, at first one symbol.  From the
    greatest group down, the word of each member is appended to that of the nearest
    suffix before it in a smaller group; suffixes that grow alike move to a new group
    just above their old one.
    """
    size, group_of = [1] * len(ranks), list(ranks)
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for at, rank in enumerate(ranks):
        members[rank].append(at)
    above, below = list(range(1, len(members) + 1)), list(range(-1, len(members) - 1))
    before = list(range(-1, len(ranks) - 1))
    done = bytearray(len(ranks))
    group = len(members) - 1
    while group >= 0:
        here = [at for at in members[group] if group_of[at] == group]
        for at in here:
            done[at] = 1
        grown: dict[int, int] = {}
        for at in here:
            head = before[at]
            while head >= 0 and done[head]:
                head = before[head]
            before[at] = head
            if head >= 0:
                grown[head] = grown.get(head, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for head in sorted(grown):
            size[head] += grown[head] * size[here[0]]
            moves.setdefault((grown[head], group_of[head]), []).append(head)
        for times, old in sorted(moves, reverse=True):  # those that grew most end up highest
            new = len(members)
            members.append(moves[times, old])
            for head in members[new]:
                group_of[head] = new
            above.append(above[old])
            below.append(old)
            below[above[old]] = new
            above[old] = new
        group = below[group]
    return size


def _agreement(words: bytes, a: int, b: int) -> int:
    """How many four-byte words from ``a`` on equal those from ``b`` on."""
    room, found, step = len(words) // 4 - max(a, b), 0, 4

    def same() -> bool:
        return found + step <= room and (
            words[4 * (a + found):4 * (a + found + step)] == words[4 * (b + found):4 * (b + found + step)])

    while same():
        found += step
        step *= 2
    while step := step // 2:
        if same():
            found += step
    return found


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of LEAST words or more, sorted by start and period."""
    ranks, n = np.unique(words, return_inverse=True)[1].astype(np.int32), len(words)
    ahead, back = ranks.tobytes(), ranks[::-1].tobytes()
    found = set()
    for order in (ranks, ranks.max(initial=0) - ranks):
        periods = np.array(lyndon_lengths(order.tolist()), np.int64)
        at = np.arange(n)
        after = np.minimum(at + periods, n - 1)
        goes_on = (at + periods < n) & (ranks[at] == ranks[after])
        came_so = (at > 0) & (ranks[at - 1] == ranks[at + periods - 1])
        ends: dict[int, int] = {}
        for start in np.flatnonzero(goes_on | came_so).tolist():
            period = int(periods[start])
            if start + period <= ends.get(period, 0):  # a root of the run before
                continue
            first = start - _agreement(back, n - start, n - start - period)
            end = start + period + _agreement(ahead, start, start + period)
            if end - first >= 2 * period:
                ends[period] = end
                if end - first >= LEAST:
                    found.add((first, end - first, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeated(words: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Which words are in a window that its part of the text holds more than once."""
    last = len(words) - WINDOW + 1
    if last < 1:
        return np.zeros(len(words), bool)
    keys = part[:last].astype(np.uint64)
    for i in range(WINDOW):  # equal windows have equal keys; a rare false match does no harm
        keys = (keys * np.uint64(0x9E3779B97F4A7C15)) ^ (keys >> np.uint64(29)) ^ words[i:last + i].astype(np.uint64)
    inside = np.flatnonzero(part[:last] == part[WINDOW - 1:])
    starts = inside[pd.Series(keys[inside]).duplicated(keep=False).to_numpy()]
    steps = np.zeros(len(words) + 1, np.int64)
    steps[starts] += 1
    steps[starts + WINDOW] -= 1
    return np.cumsum(steps[:-1]) > 0


def _runs_of_texts(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of all runs, where ``text`` numbers the text of each word."""
    places, part = np.arange(len(words)), text
    for _ in range(2):  # first within texts, then within the stretches that are left
        places = places[_repeated(words[places], part)]
        cuts = (np.diff(places, prepend=-2) > 1) | (np.diff(text[places], prepend=-1) != 0)
        part = np.cumsum(cuts)
    bounds = [*np.flatnonzero(np.diff(part, prepend=0)).tolist(), len(places)]
    for first, end in zip(bounds, bounds[1:]):
        if end - first >= LEAST:
            offset = int(places[first])
            for start, length, period in find_runs(words[offset:offset + end - first]):
                yield offset + start, length, period


def text_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words, by start and period) and
    ``collapsed``: the text's words without those that a run repeats, joined by spaces.

    Words are separated by ASCII white space.  Null and empty texts have no runs and
    collapse to an empty text; repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices_of(batches, "text", SLICE_BYTES):
            lists = pc.ascii_split_whitespace(pc.fill_null(rows.column("text"), ""))
            words, text = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
            real = pc.greater(pc.binary_length(words), 0)
            words, text = words.filter(real), text[real.to_numpy(zero_copy_only=False)]
            first = np.searchsorted(text, np.arange(rows.num_rows + 1))
            kept, runs = np.ones(len(words), bool), [[] for _ in range(rows.num_rows)]
            for start, length, period in _runs_of_texts(words.dictionary_encode().indices.to_numpy(), text):
                kept[start + period:start + length] = False
                of = int(text[start])
                runs[of].append({"start": start - int(first[of]), "length": length, "period": period})
            left = np.concatenate([[0], np.cumsum(kept)])[first]
            texts = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(runs, kind), pc.binary_join(texts, " ")], ["doc_id", "runs", "collapsed"])

    return docs.selectExpr("CAST(doc_id AS LONG)", "text").transform(with_library).mapInArrow(
        run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
