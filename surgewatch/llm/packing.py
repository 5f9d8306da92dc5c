"""Pack documents into training sequences with lexical neighbours side by side.

Documents are tokenised once and dealt to shards by the rarest tokens that they
share with a shard's worth of others, so that similar documents of the whole
corpus meet. Each shard builds an inverted index of its documents over token ids,
weighted by BM25 with document frequencies of the whole corpus. A seed document opens a sequence; the index
returns its best unused neighbours, which fill the window greedily. The last one
is cut where the window ends and its rest seeds the next sequence, so sequences
are full. What is left at the end of a shard is cut to powers of two, which need
no padding either.

A sequence's number is the place of its first token in the corpus as it came in,
so sequences in the order of their numbers follow the order of the documents.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgewatch.config import new_work_dir

WINDOW = 2048
END = 1
# Documents and tokens of one shard, which bound its index.
SHARD_DOCS = 4096
SHARD_TOKENS = 1 << 22
# The seed's rarest tokens that are looked up, and the neighbours fetched at once.
QUERY_TOKENS = 12
NEIGHBOURS = 16
K1, B = 1.2, 0.75
# Distinct words whose ids are remembered while tokenising.
CACHE = 1 << 19
LAST_RANK = (1 << 21) - 1
TOKEN_SCHEMA = "id bigint, tokens binary, part string, last bigint, counts binary"
TOKEN_COLUMNS = ["id", "tokens", "part", "last", "counts"]


# Letters that the tokenizer keeps as they are once in lower case, so that a word of them is one piece.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN = re.compile(rf"([{LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")


class WordTokenizer(dict):
    """Ids of whole texts from a tokenizer that never joins across white space.

    Words are tokenised once each and remembered here. Plain words, of letters with
    marks behind them, go straight to the subword model, which skips most of
    the tokenizer's work; all others take the full way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in LETTERS}

    def _full(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        """Tokenise a word seen for the first time."""
        if word.isalpha():  # ASCII letters only
            found = self._letters(word.lower().decode())
        elif word[:-1].isalpha() and word[-1:] in b".,":
            found = self[word[:-1]] + self[word[-1:]]
        elif plain := _PLAIN.fullmatch(word.decode().lower()):
            letters, marks = plain.groups()
            found = self[letters.encode()] + self[marks.encode()] if marks else self._letters(letters.translate(self.spelling))
        else:
            found = self._full(word.decode())
        self[word] = found
        return found

    def ids(self, text: str) -> bytes:
        # Splitting bytes breaks at ASCII white space only, which the tokenizer drops.
        if len(self) > CACHE:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split()))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that later tasks know its words."""
    return WordTokenizer(path)


def file_part() -> Column:
    """The piece of a file that a row is read from, for tables read from files."""
    return F.concat_ws(":", F.col("_metadata.file_path"), F.col("_metadata.file_block_start").cast("string"))


def tokenised(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, part: Column) -> DataFrame:
    """``id`` and ``tokens`` (little-endian 32-bit ids, closed by the end id) of each
    document, its ``part`` and the number of tokens there up to its ``last``.

    Each task closes with a row without tokens. Its ``counts`` say how many of the
    task's documents hold each token id, and last how many documents there were.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer_path)
        end = np.array([END], "<u4").tobytes()
        read: Counter[str] = Counter()
        held, n = np.zeros(words.tokenizer.get_vocab_size(), np.int64), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                tokens = [words.ids(t.as_py() or "") + end for t in some.column(1)]
                last = []
                for name, data in zip(some.column(2).to_pylist(), tokens):
                    read[name] += len(data) // 4
                    last.append(read[name])
                    held[np.frombuffer(data, "<u4")] += 1  # once for each different id
                n += len(tokens)
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(tokens, pa.binary()), some.column(2), pa.array(last, pa.int64()),
                                                  pa.nulls(len(tokens), pa.binary())], TOKEN_COLUMNS)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.string()), pa.nulls(1, pa.int64()),
                                          pa.array([np.append(held, n).tobytes()], pa.binary())], TOKEN_COLUMNS)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"), part.alias("part"))
    return rows.mapInArrow(encode, TOKEN_SCHEMA)


def part_starts(tokens: DataFrame) -> tuple[dict[str, int], int]:
    """How many tokens come before each part, and in all. Numbers in names are compared as numbers."""
    sizes = {r["part"]: r["n"] for r in tokens.where("last is not null").groupBy("part").agg(F.max("last").alias("n")).collect()}
    names = sorted(sizes, key=lambda name: [int(x) if k % 2 else x for k, x in enumerate(re.split("([0-9]+)", name))])
    return dict(zip(names, accumulate((sizes[name] for name in names), initial=0))), sum(sizes.values())


def similarity_keys(texts: list[np.ndarray], rank: np.ndarray) -> np.ndarray:
    """The three tokens of lowest rank in each text as one number, lowest first."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    ranks, keys = rank[np.concatenate(texts)], np.zeros(len(texts), np.int64)
    for _ in range(3):
        least = np.minimum.reduceat(ranks, starts)
        keys = keys << 21 | least
        ranks[ranks == np.repeat(least, sizes)] = LAST_RANK
    return keys


def token_ranks(frequency: np.ndarray) -> np.ndarray:
    """Tokens from rare to common; those that too few documents hold to fill a shard come last."""
    shared = np.flatnonzero(frequency >= SHARD_DOCS // 2)
    rank = np.full(len(frequency), LAST_RANK, np.int64)
    rank[shared[np.argsort(frequency[shared], kind="stable")]] = np.minimum(np.arange(len(shared)), LAST_RANK)
    return rank


def document_frequencies(tokens: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each token id occurs, and the number of documents.

    Adds up what the tasks counted. The result has one number per id of the
    vocabulary, however large the corpus is.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(counts.as_py(), np.int64) for batch in batches for counts in batch.column(0))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["token", "n"])

    rows = tokens.where("counts is not null").select("counts").mapInArrow(add, "token bigint, n bigint")
    found = rows.groupBy("token").agg(F.sum("n").alias("n")).toPandas().sort_values("token")["n"].to_numpy()
    return (found[:-1], int(found[-1])) if len(found) else (np.zeros(1, np.int64), 0)


class Index:
    """A BM25 inverted index of one shard's documents."""

    def __init__(self, texts: list[np.ndarray], weight: np.ndarray):
        sizes = np.array([len(t) for t in texts], np.int64)
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        # Sorting (document, token) pairs as one number counts each document's tokens.
        pairs = np.concatenate(texts).astype(np.uint64) | np.repeat(np.arange(len(texts), dtype=np.uint64) << np.uint64(32), sizes)
        pairs.sort()
        first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
        many = np.diff(np.append(first, len(pairs)))
        docs, terms = (pairs[first] >> np.uint64(32)).astype(np.int32), (pairs[first] & np.uint64(0xFFFFFFFF)).astype(np.int32)
        scores = (weight[terms] * many * (K1 + 1) / (many + norm[docs])).astype(np.float32)
        ends = np.searchsorted(docs, np.arange(len(texts) + 1)).tolist()
        self.queries = []
        for a, b in zip(ends[:-1], ends[1:]):
            best = np.argpartition(-scores[a:b], QUERY_TOKENS)[:QUERY_TOKENS] if b - a > QUERY_TOKENS else slice(None)
            self.queries.append(terms[a:b][best])
        order = np.argsort(terms, kind="stable")
        self.docs, self.scores = docs[order], scores[order]
        self.start = np.searchsorted(terms[order], np.arange(len(weight) + 1))
        self.unused = np.ones(len(texts), bool)

    def take(self, doc: int) -> None:
        self.unused[doc] = False

    def neighbours(self, doc: int) -> list[int]:
        """The best unused documents for a seed, best first; empty if none shares a rare token."""
        spans = [slice(self.start[t], self.start[t + 1]) for t in self.queries[doc].tolist()]
        score = np.bincount(np.concatenate([self.docs[s] for s in spans]), np.concatenate([self.scores[s] for s in spans]),
                            len(self.unused)) * self.unused
        best = np.argpartition(-score, NEIGHBOURS)[:NEIGHBOURS] if len(score) > NEIGHBOURS else np.arange(len(score))
        best = best[score[best] > 0]
        return best[np.argsort(-score[best], kind="stable")].tolist()


def pack_shard(texts: list[np.ndarray], weight: np.ndarray, window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every token once."""
    index = Index(texts, weight)
    queue: list[int] = []
    order = iter(range(len(texts)))
    sequence, offset = 0, 0
    pieces = []
    doc = 0
    for _ in texts:
        while queue and not index.unused[queue[0]]:
            queue.pop(0)
        if not queue:
            # The last document placed is the seed of what follows it.
            queue = index.neighbours(doc) if pieces else []
        doc = queue.pop(0) if queue else next(k for k in order if index.unused[k])
        index.take(doc)
        start = 0
        while start < len(texts[doc]):
            length = min(len(texts[doc]) - start, window - offset)
            pieces.append((doc, start, length, sequence, offset))
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset = sequence + 1, 0
                # A new window starts with the rest of this document as its seed.
                queue = []
    last = [p for p in pieces if p[3] == sequence]
    yield from pieces[: len(pieces) - len(last)]
    # The tail goes to sequences as long as the powers of two that add up to it.
    room, used = 1 << offset.bit_length() >> 1, 0
    for doc, start, length, _, _ in last:
        while length:
            part = min(length, room - used)
            yield doc, start, part, sequence, used
            start, length, used, offset = start + part, length - part, used + part, offset - part
            if used == room:
                sequence, used, room = sequence + 1, 0, 1 << offset.bit_length() >> 1


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, part: Column | None = None) -> DataFrame:
    """Cut and place every token of every document in exactly one sequence.

    Returns a row per piece: ``id``, ``start`` and ``length`` in the document's
    ids, ``ids`` (the token ids, little-endian 32-bit), ``doc_tokens``,
    ``sequence`` and ``offset`` there. A sequence has ``window`` tokens or a
    power of two, and its number is the place of its first token in the corpus.
    The corpus is in the order of ``part`` and of rows in each part; parts are
    Spark's partitions by default. A table read from files needs ``file_part()``,
    as Spark does not read files in their order. Null and empty texts hold the end id only. Rows that repeat an
    identifier are packed one by one. ``tokenizer_path`` defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = f"{new_work_dir(spark, 'packing')}/tokens"
    part = F.spark_partition_id().cast("string") if part is None else part
    tokenised(docs, tokenizer_path, id_col, text_col, part).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.schema(TOKEN_SCHEMA).parquet(path)
    frequency, n = document_frequencies(tokens)
    weight = np.log1p((n - frequency + 0.5) / (frequency + 0.5))

    rank, (starts, total) = token_ranks(frequency), part_starts(tokens)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                texts = [np.frombuffer(data.as_py(), "<u4") for data in some.column(1)]
                place = [starts[name] + last - len(t) for name, last, t in zip(some.column(2).to_pylist(), some.column(3).to_pylist(), texts)]
                yield pa.RecordBatch.from_arrays([pa.array(similarity_keys(texts, rank)), pa.array(place, pa.int64()), some.column(0), some.column(1)],
                                                 ["key", "place", "id", "tokens"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(ids: list, places: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
            rows = list(pack_shard(texts, weight, window))
            doc, start, length, sequence, offset = zip(*rows)
            first = {s: places[d] + a for d, a, _, s, at in rows if at == 0}
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[d] for d in doc], pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array([texts[d][a : a + n].tobytes() for d, a, n, *_ in rows], pa.binary()),
                 pa.array([len(texts[d]) for d in doc], pa.int64()), pa.array([first[s] for s in sequence], pa.int64()),
                 pa.array(offset, pa.int64())], ["id", "start", "length", "ids", "doc_tokens", "sequence", "offset"])

        ids, places, texts, size = [], [], [], 0
        for batch in batches:
            for place, key, data in zip(*batch.columns):
                ids.append(key.as_py())
                places.append(place.as_py())
                texts.append(np.frombuffer(data.as_py(), "<u4"))
                size += len(texts[-1])
                if len(ids) == SHARD_DOCS or size >= SHARD_TOKENS:
                    yield packed(ids, places, texts)
                    ids, places, texts, size = [], [], [], 0
        if ids:
            yield packed(ids, places, texts)

    # Somewhat more ranges than full shards, so that most ranges are one shard.
    shards = 1 + int(1.25 * max(n / SHARD_DOCS, total / SHARD_TOKENS))
    near = tokens.where("last is not null").select("id", "tokens", "part", "last").mapInArrow(keyed, "key bigint, place bigint, id bigint, tokens binary")
    near = near.repartitionByRange(shards, "key", "place").sortWithinPartitions("key", "place").select("place", "id", "tokens")
    return near.mapInArrow(pack, "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence bigint, offset bigint")
