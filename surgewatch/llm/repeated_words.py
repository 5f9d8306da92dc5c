"""Remove passages of many words that stand more than once in a corpus.

Windows of consecutive words are cut to runs sharing a minimiser (super-k-mers).
Each run travels as one packed string to the bucket of its minimiser, where
sorting its windows counts them exactly.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from surgewatch.llm.shared_windows import Units, covered, remove_repeats


def _split(text: bytes):
    # Splitting bytes breaks at the six ASCII white-space characters only.
    words = text.split()
    return words, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _join(words, a: int, b: int) -> bytes:
    return b" ".join(words[a:b])


def count_windows(window: int):
    """A judge that sorts the windows of a bucket and marks those found twice."""

    def judge(strings: list[bytes], owners: np.ndarray, copies: np.ndarray):
        windows, which, first = [], [], []
        for k, string in enumerate(strings):
            ends = np.flatnonzero(np.frombuffer(string + b" ", np.uint8) == 32).tolist()
            starts = [0, *(e + 1 for e in ends)]
            n = len(ends) - window + 1
            windows += [string[a:b] for a, b in zip(starts[:n], ends[window - 1 :])]
            which += [k] * n
            first += range(n)
        which, first = np.array(which, np.int64), np.array(first, np.int64)
        order = np.array(sorted(range(len(windows)), key=windows.__getitem__), np.int64)
        new = np.array([True] + [windows[a] != windows[b] for a, b in zip(order[1:].tolist(), order[:-1].tolist())], bool)
        group = np.cumsum(new[: len(order)]) - 1
        found = np.bincount(group, copies[which[order]]) > 1 if len(order) else np.empty(0, bool)
        hit = np.zeros(len(order), bool)
        hit[order] = found[group]
        # Consecutive windows of one string are reported as one stretch.
        at = np.flatnonzero(hit)
        begin = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(which[at]) != 0)))) if len(at) else at
        count = np.diff(np.append(begin, len(at)))
        return which[at[begin]], first[at[begin]], count, np.zeros(len(begin), np.int64)

    return judge


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35,
                          gram: int = 6) -> DataFrame:
    """Remove every word covered by a window of ``window`` words whose word
    sequence also starts anywhere else in the corpus, same document included.

    Words are split at ASCII white space and compared unchanged. Returns one row
    per input row: ``id``, ``kept`` (UTF-8, words joined by one space),
    ``n_units`` (words), and the removed stretches as ``first`` and ``count`` in
    words. Null, empty and shorter texts lose nothing; rows repeated in the
    input are repeats of each other and lose every full window.
    """

    def finish(text: bytes, first: np.ndarray, count: np.ndarray):
        words = text.split()
        spans = covered(len(words), first, count)
        kept, at = [], 0
        for a, b in spans.tolist():
            kept += words[at:a]
            at = b
        return b" ".join(kept + words[at:]), len(words), spans

    units = Units(_split, _join, window, gram, once_per_document=False)
    return remove_repeats(docs, id_col, text_col, units, count_windows(window), finish)
