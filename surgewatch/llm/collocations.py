"""Find phrases whose words occur together more often than their parts suggest.

Counts are kept as sorted streams. In prefix order a phrase directly follows the
phrases it begins with, so one pass over the stream gives the counts of all its
beginnings, and tells each beginning how often it goes on as the longer phrase.
The same pass over the stream in suffix order gives the counts of its endings.
A pass remembers only the phrases that the current one begins with.

Most word sequences of a corpus are rare. To keep them out of the streams, two
readings count them by hash, words and pairs first and then what frequent pairs
make up, and mark the frequent ones in a bit table of fixed size. A chance hit
there only adds a sequence to the count streams, where its exact count removes it.
Most frequent words are in no frequent pair, so in no phrase: the second reading
also marks those that are, and only these are counted exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.config import new_work_dir

# Text counted at once inside a task, in bytes.
BLOCK_BYTES = 4 << 20
# Different sequences a task adds up before it passes the rarer half on.
HELD_COUNTS = 300_000
# Size of the table of frequent words and pairs: 2 ** 27 bits are 16 MB.
TABLE_BITS = 27
# The table is counted in this many sections, by the first bits of a hash.
SECTION_BITS = 10

LOWER = bytes(range(256)).translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))
# Characters that end a piece of text, and those that part words inside one.
ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
GAPS = ENDS | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))

SECTION_SCHEMA = "section int, hashes binary, counts binary"
COUNT_SCHEMA = "lang string, words array<string>, count bigint"


class Words:
    """The words of a block of texts in one language, in order.

    ``word`` numbers each word's spelling, ``opens`` is true where a word does
    not continue the piece of text before it, ``hash`` has one value a spelling.
    """

    def __init__(self, lang: str, texts: list[bytes]):
        data = np.frombuffer(b"\n".join(texts).translate(LOWER), np.uint8)
        gap = GAPS[data]
        inside = np.concatenate(([False], ~gap, [False]))
        start, end = np.flatnonzero(inside[1:] > inside[:-1]), np.flatnonzero(inside[1:] < inside[:-1])
        offsets = np.concatenate(([0], np.cumsum(end - start))).astype(np.int64)
        spelled = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gap])])
        encoded = spelled.dictionary_encode()
        self.spellings = encoded.dictionary.to_pylist()
        self.word = encoded.indices.to_numpy().astype(np.int64)
        pieces = np.cumsum(ENDS[data], dtype=np.int32)[start] if len(start) else start
        self.opens = np.concatenate(([True], pieces[1:] != pieces[:-1]))[: len(start)]
        seed = xxhash.xxh64_intdigest(lang)
        self.hash = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.spellings], np.uint64)

    def sequences(self, longest: int, table: np.ndarray | None, known: int,
                  paired: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Size, starts and hashes of the sequences inside one piece of text.

        Those of up to ``known`` words must be marked in ``table``. A longer one is
        made of two that overlap, so both of these were given before. With
        ``paired``, a single word must be marked as part of a pair.
        """
        single = hashes = self.hash[self.word]
        at = np.arange(len(single))
        for size in range(1, longest + 1):
            if size > 1:
                given = np.zeros(len(single) + 1, bool)
                given[at] = True
                goes_on = np.flatnonzero(given[at + 1])
                goes_on = goes_on[~self.opens[at[goes_on] + size - 1]]
                at = at[goes_on]
                with np.errstate(over="ignore"):
                    hashes = (hashes[goes_on] ^ (hashes[goes_on] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                    hashes = (hashes + single[at + size - 1]) * np.uint64(0x94D049BB133111EB)
                    hashes ^= hashes >> np.uint64(31)
            if size <= known:
                place = ((~hashes if paired and size == 1 else hashes) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                marked = (table[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
                at, hashes = at[marked], hashes[marked]
            yield size, at, hashes


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """Read texts as blocks of one language each."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held.setdefault(lang, []).append(text.as_py())
            sizes[lang] = sizes.get(lang, 0) + len(held[lang][-1])
            if sizes[lang] >= BLOCK_BYTES:
                yield lang, Words(lang, held.pop(lang))
                del sizes[lang]
            elif sum(sizes.values()) >= 4 * BLOCK_BYTES:  # many small languages at once
                for name in list(held):
                    yield name, Words(name, held.pop(name))
                sizes.clear()
    for name in list(held):
        yield name, Words(name, held.pop(name))


def _ints(data: list[bytes], kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in data] or [np.empty(0, kind)])


def _hashes(block: Words, longest: int, marked: np.ndarray | None) -> Iterator[np.ndarray]:
    """Words and pairs; given their table, what marked pairs make up, and under
    its inverted hash each word that is part of one."""
    if marked is None:
        yield from (hashes for _, _, hashes in block.sequences(2, None, 0))
        return
    for size, at, hashes in block.sequences(longest, marked, 2):
        if size == 2:
            inside = np.zeros(len(block.word), bool)
            inside[at] = inside[at + 1] = True
            yield ~block.hash[block.word[inside]]
        elif size > 2:
            yield hashes


def _frequent(rows: DataFrame, least: int, longest: int = 2, marked: np.ndarray | None = None) -> np.ndarray:
    """Bit table of words and pairs that occur ``least`` times or more.

    Given that table as ``marked``, adds to it the sequences of up to ``longest``
    words made up of marked pairs, and the words that are part of such a pair.
    """
    shift, low = np.uint64(64 - TABLE_BITS), TABLE_BITS - SECTION_BITS
    shared = rows.sparkSession.sparkContext.broadcast(marked)

    def count(batches):
        for _, block in _word_blocks(batches):
            places = np.concatenate(list(_hashes(block, longest, shared.value))) >> shift
            places, counts = np.unique(places.astype(np.uint32), return_counts=True)
            cuts = np.searchsorted(places, np.arange((1 << SECTION_BITS) + 1) << low)
            kept = np.flatnonzero(np.diff(cuts))
            spans = list(zip(cuts[kept].tolist(), cuts[kept + 1].tolist()))
            yield pa.record_batch([
                pa.array(kept, pa.int32()), pa.array([places[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([np.minimum(counts[a:b], least).astype(np.uint32).tobytes() for a, b in spans], pa.binary())],
                names=["section", "hashes", "counts"])

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One counter for each place of the section, whatever the number of blocks.
        total, section = np.zeros(1 << low, np.int64), None
        for part in parts:
            section = part.column("section")[0].as_py()
            places, counts = _ints(part.column("hashes").to_pylist(), np.uint32), _ints(part.column("counts").to_pylist(), np.uint32)
            total += np.bincount(places & ((1 << low) - 1), counts, 1 << low).astype(np.int64)
        yield pa.record_batch([pa.array([section], pa.int32()), pa.array([np.packbits(total >= least).tobytes()], pa.binary())],
                              names=["section", "bits"])

    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8).reshape(1 << SECTION_BITS, -1)
    sections = rows.mapInArrow(count, SECTION_SCHEMA).groupBy("section").applyInArrow(add, "section int, bits binary")
    for row in sections.toLocalIterator():  # the table has a fixed size
        table[row.section] = np.frombuffer(row.bits, np.uint8)
    return table.ravel() if marked is None else table.ravel() | marked


def _count_block(block: Words, table: np.ndarray, longest: int) -> Iterator[tuple[tuple, int]]:
    """Each different marked sequence of a block as words, with its count."""
    name = np.zeros(len(block.word), np.int64)
    for size, at, _ in block.sequences(longest, table, longest, paired=True):
        if not len(at):
            return
        # A sequence is named by its beginning and its last word, not by its hash.
        names = name[at] * len(block.spellings) + block.word[at + size - 1]
        _, first, own, counts = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        name[at] = own
        spelled = block.word[at[first][:, None] + np.arange(size)]
        for words, count in zip(spelled.tolist(), counts.tolist()):
            yield tuple(block.spellings[w] for w in words), count


def _task_counts(rows: DataFrame, table: np.ndarray, longest: int) -> DataFrame:
    """Counts of word sequences as each task adds them up.

    Every task passes on much the same sequences, so there is one task a core.
    """
    context = rows.sparkSession.sparkContext
    shared = context.broadcast(table)

    def count(batches):
        held: dict[str, Counter] = {}

        def passed_on(most: float) -> pa.RecordBatch:
            """The sequences counted up to ``most`` times, which are held no longer."""
            done = [(lang, words, n) for lang, counts in held.items() for words, n in counts.items() if n <= most]
            for lang, words, _ in done:
                del held[lang][words]
            return pa.record_batch([
                pa.array([lang for lang, _, _ in done], pa.string()),
                pa.array([[w.decode(errors="replace") for w in words] for _, words, _ in done], pa.list_(pa.string())),
                pa.array([n for _, _, n in done], pa.int64())], names=["lang", "words", "count"])

        for lang, block in _word_blocks(batches):
            counts = held.setdefault(lang, Counter())
            counts[()] += len(block.word)
            for words, many in _count_block(block, shared.value, longest):
                counts[words] += many
            if sum(map(len, held.values())) > HELD_COUNTS:
                yield passed_on(np.median([n for counts in held.values() for n in counts.values()]))
        yield passed_on(np.inf)

    return rows.coalesce(context.defaultParallelism).mapInArrow(count, COUNT_SCHEMA)


def _count_stream(rows: DataFrame, table: np.ndarray, longest: int) -> DataFrame:
    """Exact counts of word sequences, and under no words the number of all words."""
    return _task_counts(rows, table, longest).groupBy("lang", "words").agg(F.sum("count").alias("count"))


def _with_beginnings(stream: DataFrame, order: Column, name: str) -> DataFrame:
    """Walk the count stream in one order.

    Adds ``name``, the counts of the first 1, 2, ... words in that order, and
    ``widest``, the largest count of a phrase that is one word longer.
    """
    schema = f"{stream.withColumn(name, F.array().cast('array<bigint>')).schema.simpleString()[7:-1]}"
    columns = [*stream.columns, name]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[dict] = []  # the phrases that the current one begins with

        def written(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{c: r[c] for c in columns} for r in rows], schema=kinds)

        kinds = None
        for batch in batches:
            if kinds is None:
                kinds = pa.schema([*[f for f in batch.schema if f.name in columns], pa.field(name, pa.list_(pa.int64()))])
            done = []
            for row in batch.to_pylist():
                key = (row["lang"], row["in_order"])
                while path and (path[-1]["lang"] != key[0] or path[-1]["in_order"] != key[1][: len(path[-1]["in_order"])]):
                    done.append(path.pop())
                if path:
                    path[-1]["widest"] = max(path[-1]["widest"], row["count"])
                row[name] = [*(path[-1][name] if path else []), row["count"]]
                path.append(row)
            yield written(done)
        if path:
            yield written(path)

    ordered = stream.withColumn("in_order", order)
    parts = ordered.repartitionByRange("lang", F.element_at("in_order", 1)).sortWithinPartitions("lang", "in_order")
    return parts.mapInArrow(walk, schema.replace(":", " "))


def find_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, least: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by the lift of their weakest cut.

    Words are parted by spaces and tabs; ``.,;:!?`` and line ends also end a
    piece, and no phrase crosses one. A phrase has 2 to ``longest`` words and
    occurs ``a >= least`` times. Cut into two parts that occur ``l`` and ``r``
    times among ``n`` words, it scores ``floor(1000 * a * n / (l * r))``; its
    lowest score counts. A phrase that only ever occurs inside a longer one is
    left out. ASCII capitals are lower-cased; a null language is ``und``, a null
    text is empty. Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "phrases")
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.col(text_col).cast("binary").alias("text")).where(F.octet_length("text") > 0)
    table = _frequent(rows, least)
    table = _frequent(rows, least, max(longest, 2), table)
    counted = _count_stream(rows, table, longest)
    counted.where((F.col("count") >= least) | (F.size("words") == 0)).write.parquet(f"{work}/counts")
    counted = spark.read.schema(COUNT_SCHEMA).parquet(f"{work}/counts")

    stream = counted.where(F.size("words") > 0).withColumn("widest", F.lit(0).cast("bigint"))
    stream = _with_beginnings(stream, F.col("words"), "left")
    stream = _with_beginnings(stream, F.reverse("words"), "right")
    totals = counted.where(F.size("words") == 0).select("lang", F.col("count").alias("n"))

    def exact(column) -> Column:
        return column.cast("decimal(19,0)")

    phrases = stream.where((F.size("words") > 1) & (F.col("widest") < F.col("count"))).join(totals, "lang")
    phrases = phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.col("count").alias("a"), "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - 1),
        lambda k: F.struct(k.alias("k"), F.get("left", k - 1).alias("l"), F.get("right", F.size("words") - k - 1).alias("r")),
    )).alias("cut")).select("lang", "phrase", "a", "n", "cut.*")
    times, parts = exact(F.col("a") * 1000) * exact(F.col("n")), exact(F.col("l")) * exact(F.col("r"))
    phrases = phrases.withColumn("top", times).withColumn("bottom", parts).withColumn("score", F.expr("top div bottom"))
    lowest = F.struct("score", "k", "l", "r")
    phrases = phrases.groupBy("lang", "phrase", "a", "n").agg(F.min(lowest).alias("cut")).select("lang", "phrase", "a", "n", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
