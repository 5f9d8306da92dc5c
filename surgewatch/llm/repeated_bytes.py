"""Remove later copies of long byte strings with longest-previous-factor arrays.

The longest previous factor of a position is the longest string starting there
that also starts earlier, here in a document with a smaller identifier. In a
suffix array it is the larger of two common prefixes: with the previous and
with the next suffix of a smaller document. Runs of positions sharing a
minimiser are dealt to buckets, so each bucket holds every place where its
strings occur, and builds its own suffix array.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from surgewatch.llm.shared_windows import Units, _expand, _gram_hashes, covered, remove_repeats

# Positions compared at once, which bounds the memory of a bucket's sort.
ROWS = 1 << 18


def _split(text: bytes):
    return text, np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)


def _join(text, a: int, b: int) -> bytes:
    return text[a:b]


def nearest_smaller(values: np.ndarray, common: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in order, the nearest previous one with a smaller value
    and the length of their common prefix; -1 and 0 where that is below ``least``.

    ``common[i]`` is the common prefix of suffixes i - 1 and i. A candidate that
    is not smaller hands on its own candidate, so chains halve in every pass.
    """
    at = np.arange(len(values)) - 1
    length = common.copy()
    while True:
        at[length < least] = -1
        go = np.flatnonzero((at >= 0) & (values[at] >= values))
        if not len(go):
            return at, np.where(at >= 0, length, 0)
        to = at[go]
        length[go] = np.minimum(length[go], np.where(at[to] >= 0, length[to], 0))
        at[go] = at[to]


def longest_previous_factors(suffixes: np.ndarray, owners: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest previous factor of each suffix, as far as its rows reach, and the
    smaller owner that holds it (0 and the own owner where it is below ``least``)."""
    n, width = suffixes.shape
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel(), kind="stable")
    common = np.zeros(n, np.int64)
    for a in range(1, n, ROWS):
        differ = suffixes[order[a : a + ROWS]] != suffixes[order[a - 1 : min(a + ROWS, n) - 1]]
        common[a : a + ROWS] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    values = owners[order]
    before, above = nearest_smaller(values, common, least)
    turned, below = nearest_smaller(values[::-1], np.concatenate(([0], common[:0:-1])), least)
    after, below = np.where(turned >= 0, n - 1 - turned, -1)[::-1], below[::-1]
    best = np.where(above >= below, before, after)
    factor, holder = np.zeros(n, np.int64), owners.copy()
    factor[order] = np.maximum(above, below)
    holder[order] = np.where(best >= 0, values[best], values)
    return factor, holder


def earlier_copies(length: int):
    """A judge that marks positions whose longest previous factor reaches ``length``."""

    def judge(strings: list[bytes], owners: np.ndarray, copies: np.ndarray):
        text = np.frombuffer(b"".join(strings), np.uint8)
        sizes = np.array([len(s) for s in strings], np.int64)
        count = sizes - length + 1
        start = np.cumsum(sizes) - sizes
        which, at = np.repeat(np.arange(len(strings)), count), _expand(start, count)
        # A position whose string is alone in the bucket has no earlier copy and needs no place in the suffix order.
        with np.errstate(over="ignore"):
            hashes = _gram_hashes(text.astype(np.uint64) + np.uint64(1), length)[at]
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        shared = np.zeros(len(at), bool)
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        some = np.flatnonzero(shared)
        bound = np.where(copies > 1, owners, np.iinfo(np.int64).max)[which]
        if len(some):
            suffixes = np.lib.stride_tricks.sliding_window_view(text, length)[at[some]]
            factor, holder = longest_previous_factors(suffixes, owners[which[some]], length)
            earlier = factor >= length
            bound[some[earlier]] = holder[earlier]
        # Neighbouring positions of one string with one bound are reported as one stretch.
        first = at - start[which]
        new = np.flatnonzero(np.concatenate(([True], (np.diff(which) != 0) | (np.diff(bound) != 0)))) if len(at) else at
        many = np.diff(np.append(new, len(at)))
        held = bound[new] < np.iinfo(np.int64).max
        return which[new][held], first[new][held], many[held], bound[new][held]

    return judge


def remove_later_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                        gram: int = 16) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts
    in a document with a smaller identifier; the first copy stays.

    Texts are taken as UTF-8 bytes, matches never cross documents and overlaps
    count. Returns one row per input row: ``id``, ``kept`` (binary), ``n_units``
    (bytes) and the removed stretches as ``first`` and ``count`` in bytes. Null,
    empty and shorter texts lose nothing. Rows without an identifier count as
    the smallest; rows that share an identifier take nothing from each other.
    """

    def finish(text: bytes, first: np.ndarray, count: np.ndarray):
        spans = covered(len(text), first, count) if len(first) else np.empty((0, 2), np.int64)
        kept, at = [], 0
        for a, b in spans.tolist():
            kept.append(text[at:a])
            at = b
        return b"".join([*kept, text[at:]]), len(text), spans

    units = Units(_split, _join, length, gram, once_per_document=True)
    return remove_repeats(docs, id_col, text_col, units, earlier_copies(length), finish)
