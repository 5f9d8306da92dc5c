"""Find text that documents share, window by window, without moving every window.

A window is a fixed number of consecutive units (bytes or words) of one
document. Its minimiser is the smallest hash among the short grams inside it,
so equal windows always have equal minimisers, and neighbouring windows mostly
have the same one. Consecutive windows with one minimiser form a run, which
travels as a single packed string. The work goes in four distributed steps:

1. ``pack``: documents are written once as chunks of a few thousand texts, dealt
   to buckets, so that later steps read them in place instead of moving them.
2. ``repeated_minimisers``: every chunk sends its distinct minimisers to
   buckets; a minimiser seen only once in the corpus cannot belong to a
   repeated window and its run is never sent anywhere.
3. ``runs``: the runs of repeated minimisers go to buckets as packed strings,
   each distinct string once per chunk, however many documents hold it. There
   the caller's ``judge`` compares real text, so hashes only route the work.
4. ``settle``: verdicts return to the chunks and are laid over the documents.

Very common minimisers (a line that a large share of all documents holds, with
different text around it) would fill one bucket. Their runs are cut to single
windows, which are dealt by the hash of the whole window instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.config import new_work_dir

# Text per chunk, and per bucket of minimisers and of stored chunks, in bytes.
CHUNK_BYTES = 6 << 20
BUCKET_BYTES = 12 << 20
STORED_BYTES = 24 << 20
# A minimiser with more runs than this is dealt by whole windows.
CROWDED = 4000
# Units handled at once when grams are hashed, which bounds memory for a very long text.
BLOCK = 1 << 19
NO_ID = -(1 << 63)

CHUNK_SCHEMA = "chunk string, ids array<bigint>, sizes array<bigint>, texts binary, n_bytes bigint"
SEED_SCHEMA = "bucket int, chunk string, hashes binary, counts binary"
REPLY_SCHEMA = "chunk string, bucket int, repeated binary, crowded binary"
RUN_SCHEMA = (
    "chunk string, bucket int, numbers binary, strings binary, sizes binary, owners binary, copies binary, "
    "places binary"
)
VERDICT_SCHEMA = "chunk string, verdicts binary"
RESULT_SCHEMA = "id bigint, kept binary, n_units bigint, first array<bigint>, count array<bigint>"


@dataclass(frozen=True)
class Units:
    """How a text is cut to units and how runs of units are written as strings.

    ``split`` gives a text's units with one 64-bit hash each; ``join`` writes
    units ``a`` to ``b`` as bytes; ``window`` and ``gram`` are counts of units.
    """

    split: Callable
    join: Callable
    window: int
    gram: int
    once_per_document: bool


def _squeeze(data: bytes) -> bytes:
    """Compressed bytes: what is shuffled and stored here is mostly text and rising numbers."""
    return zstandard.ZstdCompressor(level=5).compress(data)


def _loosen(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _ints(values, kind=np.int64) -> bytes:
    return np.ascontiguousarray(values, dtype=kind).tobytes()


def _table(schema: str, **columns) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(),
             "array<bigint>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary())}
    fields = [part.strip().split(" ") for part in schema.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(columns[n], kinds[k]) for n, k in fields], [n for n, _ in fields])


def pack(docs: DataFrame, id_col: str, text_col: str, path: str, n_buckets: int) -> DataFrame:
    """Write the documents as compressed chunks, with their identifiers."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0

        def full():
            return _table(CHUNK_SCHEMA, chunk=[uuid.uuid4().hex], ids=[ids], sizes=[[len(t) for t in texts]],
                          texts=[_squeeze(b"".join(texts))], n_bytes=[size])

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or b""
                ids.append(key.as_py())
                texts.append(text)
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield full()
                    ids, texts, size = [], [], 0
        if ids:
            yield full()

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    # Only a named table keeps its buckets. The name is given up at once; the files at ``path`` stay.
    name = f"chunks_{uuid.uuid4().hex}"
    written = rows.mapInArrow(chunks, CHUNK_SCHEMA).write.option("compression", "none").option("path", path)
    written.bucketBy(n_buckets, "chunk").saveAsTable(name)
    stored = docs.sparkSession.table(name)
    docs.sparkSession.sql(f"DROP TABLE {name}")
    return stored


def unpack(chunk: dict) -> Iterator[tuple[int | None, bytes]]:
    """The identifiers and texts of one chunk row."""
    data, at = memoryview(_loosen(chunk["texts"])), 0
    for key, size in zip(chunk["ids"], chunk["sizes"]):
        yield key, bytes(data[at : at + size])
        at += size


def _gram_hashes(h: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of every run of ``gram`` units, built up by doubling."""
    factor, width, rest, shift = np.uint64(0x9E3779B97F4A7C15), 1, gram, 0
    total, part, weight = None, h, factor
    n = len(h) - gram + 1
    while rest:
        if rest & 1:
            piece = part[shift : shift + n]
            total = piece.copy() if total is None else total * weight + piece
            shift += width
        rest >>= 1
        if rest:
            part = part[:-width] * weight + part[width:]
            weight = weight * weight
            width *= 2
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    total ^= total >> np.uint64(29)
    return total


def _sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        h = np.minimum(h[:-done], h[done:])
        done *= 2
    return np.minimum(h[: len(h) - (width - done)], h[width - done :]) if width > done else h


def minimiser_runs(h: np.ndarray, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window, window count of every run in one text, and
    whether the run may repeat a window inside itself (its minimiser stands in
    it twice; not asked for where repeats inside a document don't count)."""
    width = units.window - units.gram + 1
    found = []
    with np.errstate(over="ignore"):
        for at in range(0, len(h) - units.window + 1, BLOCK):
            grams = _gram_hashes(h[at : at + BLOCK + units.window - 1], units.gram)
            least = _sliding_min(grams, width) >> np.uint64(16)
            first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
            count = np.diff(np.append(first, len(least)))
            twice = np.zeros(len(first), bool)
            if not units.once_per_document:
                span = count + width - 1
                equal = grams[_expand(first, span)] >> np.uint64(16) == np.repeat(least[first], span)
                twice = np.add.reduceat(equal.astype(np.int64), np.cumsum(span) - span) > 1
            found.append((least[first], first + at, count, twice))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    return tuple(np.concatenate(part) for part in zip(*found))


def _short(hashes: np.ndarray) -> bytes:
    """Minimisers as six bytes each."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _cuts(keys: np.ndarray) -> np.ndarray:
    """Bounds of the equal runs in sorted keys."""
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)])) if len(keys) else np.zeros(1, int)


def _by_bucket(found: list[tuple], units: Units, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different minimisers of a chunk in order of their buckets, how often each counts, and the buckets."""
    parts = [np.unique(least) if units.once_per_document else np.repeat(least, twice + 1) for least, _, _, twice in found]
    hashes, counts = np.unique(np.concatenate(parts or [np.empty(0, np.uint64)]), return_counts=True)
    bucket = (hashes % np.uint64(n_buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    return hashes[order], np.minimum(counts, 65535)[order], bucket[order]


def repeated_minimisers(chunks: DataFrame, units: Units, n_buckets: int) -> DataFrame:
    """Which of a chunk's minimisers occur again elsewhere: one bit for each, in the order in which they were sent."""

    def send(batches):
        for batch in batches:
            for chunk in batch.to_pylist():
                found = [minimiser_runs(units.split(text)[1], units) for _, text in unpack(chunk)]
                hashes, counts, bucket = _by_bucket(found, units, n_buckets)
                cuts = _cuts(bucket)
                spans = list(zip(cuts[:-1], cuts[1:]))
                yield _table(SEED_SCHEMA, bucket=[int(bucket[a]) for a, _ in spans], chunk=[chunk["chunk"]] * len(spans),
                             hashes=[_short(hashes[a:b]) for a, b in spans],
                             counts=[_ints(counts[a:b], np.uint16) for a, b in spans])

    def reply(table: pa.Table) -> pa.Table:
        names, blobs = table["chunk"].to_pylist(), [_long(x.as_py()) for x in table["hashes"]]
        every = np.concatenate(blobs)
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in table["counts"]]).astype(np.int64)
        order = np.argsort(every, kind="stable")
        cuts = _cuts(every[order])
        totals = np.add.reduceat(counts[order], cuts[:-1]) if len(every) else counts
        total = np.empty(len(every), np.int64)
        total[order] = np.repeat(totals, np.diff(cuts))
        ends = np.cumsum([len(x) for x in blobs])
        split = [total[e - len(x) : e] for e, x in zip(ends, blobs)]
        return pa.Table.from_batches([_table(
            REPLY_SCHEMA, chunk=names, bucket=table["bucket"].to_pylist(), repeated=[np.packbits(t > 1).tobytes() for t in split],
            crowded=[np.packbits(t > CROWDED).tobytes() for t in split])])

    return chunks.mapInArrow(send, SEED_SCHEMA).groupBy("bucket").applyInArrow(reply, REPLY_SCHEMA)


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def runs(chunks: DataFrame, replies: DataFrame, units: Units, n_buckets: int) -> DataFrame:
    """The packed strings of every run whose minimiser occurs again.

    A row with a bucket holds distinct strings of one chunk, with the smallest
    document holding each and in how many places it stands; the row with bucket
    -1 holds those places (string number, document, first unit).
    """

    def extract(_, left: pa.Table, right: pa.Table) -> pa.Table:
        batches = []
        for chunk in left.to_pylist():
            found = [minimiser_runs(units.split(text)[1], units) for _, text in unpack(chunk)]
            hashes, _, buckets = _by_bucket(found, units, n_buckets)
            marks = np.zeros((2, len(hashes)), bool)
            for bucket, *bits in zip(*(right[c].to_pylist() for c in ("bucket", "repeated", "crowded"))):
                a, b = np.searchsorted(buckets, [bucket, bucket + 1])
                marks[:, a:b] = [np.unpackbits(np.frombuffer(x, np.uint8), count=b - a) for x in bits]
            wanted, crowded = np.sort(hashes[marks[0]]), np.sort(hashes[marks[1]])
            numbers: dict[tuple[int, bytes], int] = {}
            owners, copies, places = [], [], []
            for doc, (key, text) in enumerate(unpack(chunk)):
                key = NO_ID if key is None else key
                least, first, count, _ = found[doc]
                kept = _member(least, wanted)
                if not kept.any():
                    continue
                pieces = units.split(text)[0]
                least, first, count = least[kept], first[kept], count[kept]
                single = _member(least, crowded)
                for hash_, a, n, alone in zip(least.tolist(), first.tolist(), count.tolist(), single.tolist()):
                    for at, width in ((i, 1) for i in range(a, a + n)) if alone else ((a, n),):
                        string = units.join(pieces, at, at + width + units.window - 1)
                        bucket = (xxhash.xxh64_intdigest(string) if alone else hash_) % n_buckets
                        number = numbers.setdefault((bucket, string), len(numbers))
                        if number == len(owners):
                            owners.append(key)
                            copies.append(0)
                        elif key < owners[number]:
                            owners[number] = key
                        copies[number] += 1
                        places.append((number, doc, at))
            by_bucket: dict[int, list] = {}
            for (bucket, string), number in numbers.items():
                by_bucket.setdefault(bucket, []).append((number, string))
            rows = {"chunk": [], "bucket": [], "numbers": [], "strings": [], "sizes": [], "owners": [], "copies": [], "places": []}
            for bucket, held in by_bucket.items():
                which = [n for n, _ in held]
                for name, value in zip(rows, (
                    chunk["chunk"], bucket, _ints(which, np.int32), _squeeze(b"".join(s for _, s in held)),
                    _ints([len(s) for _, s in held], np.int32), _ints([owners[n] for n in which]),
                    _ints([copies[n] for n in which], np.int32), None)):
                    rows[name].append(value)
            for name, value in zip(rows, (chunk["chunk"], -1, None, None, None, None, None, _squeeze(_ints(np.array(places or np.empty((0, 3))).T)))):
                rows[name].append(value)
            batches.append(_table(RUN_SCHEMA, **rows))
        return pa.Table.from_batches(batches, batches[0].schema if batches else _table(RUN_SCHEMA, **{
            n.split(" ")[0]: [] for n in RUN_SCHEMA.split(", ")}).schema)

    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(extract, RUN_SCHEMA)


def judged(held: DataFrame, judge: Callable) -> DataFrame:
    """Let ``judge`` compare the strings of each bucket.

    ``judge(strings, owners, copies)`` gets each distinct string once, and gives
    arrays (string, first window, window count, bound): these windows of the
    string are to be removed from every document whose identifier is above the
    bound.
    """

    def decide(table: pa.Table) -> pa.Table:
        names = table["chunk"].to_pylist()
        strings: dict[bytes, int] = {}
        owners, copies, back = [], [], []
        for row in table.select(["numbers", "strings", "sizes", "owners", "copies"]).to_batches():
            for r in range(row.num_rows):
                numbers, data, sizes, least, many = (row.column(c)[r].as_py() for c in range(5))
                data, at = _loosen(data), 0
                own = np.empty(len(sizes) // 4, np.int64)
                for i, (size, owner, n) in enumerate(zip(np.frombuffer(sizes, np.int32).tolist(),
                                                         np.frombuffer(least, np.int64).tolist(),
                                                         np.frombuffer(many, np.int32).tolist())):
                    own[i] = k = strings.setdefault(data[at : at + size], len(strings))
                    at += size
                    if k == len(owners):
                        owners.append(owner)
                        copies.append(n)
                    else:
                        owners[k] = min(owners[k], owner)
                        copies[k] += n
                back.append((np.frombuffer(numbers, np.int32), own))
        which, first, count, bound = judge(list(strings), np.array(owners, np.int64), np.array(copies, np.int64))
        order = np.argsort(which, kind="stable")
        which, first, count, bound = which[order], first[order], count[order], bound[order]
        out = []
        for numbers, own in back:
            a, b = np.searchsorted(which, own), np.searchsorted(which, own, side="right")
            at = _expand(a, b - a)
            out.append(_squeeze(_ints(np.stack([np.repeat(numbers, b - a), first[at], count[at], bound[at]]))))
        return pa.Table.from_batches([_table(VERDICT_SCHEMA, chunk=names, verdicts=out)])

    return held.where("bucket >= 0").drop("places").groupBy("bucket").applyInArrow(decide, VERDICT_SCHEMA)


def _expand(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each pair, one after another."""
    if not len(count):
        return np.empty(0, np.int64)
    return np.arange(int(count.sum())) + np.repeat(start - np.cumsum(count) + count, count)


def covered(n: int, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Bounds (start, end) of the maximal covered stretches among n units."""
    step = np.zeros(n + 1, np.int64)
    np.add.at(step, first, 1)
    np.add.at(step, first + count, -1)
    inside = np.concatenate(([0], (np.cumsum(step[:-1]) > 0).astype(np.int8), [0]))
    return np.flatnonzero(np.diff(inside)).reshape(-1, 2)


def settle(chunks: DataFrame, held: DataFrame, verdicts: DataFrame, units: Units, finish: Callable) -> DataFrame:
    """Lay the verdicts over the documents: ``finish(text, first, count)`` gives
    what is kept of a text, its number of units and the stretches removed."""
    notes = held.where("bucket < 0").select("chunk", "places", F.lit(None).cast("binary").alias("verdicts")).unionByName(
        verdicts.select("chunk", F.lit(None).cast("binary").alias("places"), "verdicts"))

    def lay(_, left: pa.Table, right: pa.Table) -> pa.Table:
        places = [np.frombuffer(_loosen(x.as_py()), np.int64).reshape(3, -1) for x in right["places"] if x.is_valid]
        said = [np.frombuffer(_loosen(x.as_py()), np.int64).reshape(4, -1) for x in right["verdicts"] if x.is_valid]
        places = np.concatenate(places or [np.empty((3, 0), np.int64)], axis=1)
        said = np.concatenate(said or [np.empty((4, 0), np.int64)], axis=1)
        said = said[:, np.argsort(said[0], kind="stable")]
        a, b = np.searchsorted(said[0], places[0]), np.searchsorted(said[0], places[0], side="right")
        at = _expand(a, b - a)
        doc, first = np.repeat(places[1], b - a), np.repeat(places[2], b - a) + said[1][at]
        count, bound = said[2][at] + units.window - 1, said[3][at]
        rows = []
        for chunk in left.to_pylist():
            ids = np.array([NO_ID if i is None else i for i in chunk["ids"]], np.int64)
            own = ids[doc] > bound if units.once_per_document else np.ones(len(doc), bool)
            d, f, c = doc[own], first[own], count[own]
            starts = np.searchsorted(d, np.arange(len(ids) + 1))
            for k, (key, text) in enumerate(unpack(chunk)):
                x, y = starts[k], starts[k + 1]
                kept, n, spans = finish(text, f[x:y], c[x:y])
                rows.append((key, kept, n, spans[:, 0].tolist(), (spans[:, 1] - spans[:, 0]).tolist()))
        columns = list(zip(*rows)) if rows else [[]] * 5
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "kept", "n_units", "first", "count"])

    return chunks.groupBy("chunk").cogroup(notes.groupBy("chunk")).applyInArrow(lay, RESULT_SCHEMA)


def remove_repeats(docs: DataFrame, id_col: str, text_col: str, units: Units, judge: Callable, finish: Callable) -> DataFrame:
    """Run the four steps. One row per document: ``id``, ``kept`` (what is left
    of the text), ``n_units`` and the removed stretches as ``first`` and
    ``count``. The steps' tables go to the shared work folder, so a lost
    executor repeats its own tasks only."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "shared-windows")
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("binary")))).first()[0] or 0
    chunks = pack(docs, id_col, text_col, f"{work}/chunks", max(8, -(-size // STORED_BYTES)))
    n_buckets = max(8, -(-size // BUCKET_BYTES))
    replies = repeated_minimisers(chunks, units, n_buckets)
    runs(chunks, replies, units, n_buckets).write.option("compression", "zstd").parquet(f"{work}/runs")
    held = spark.read.schema(RUN_SCHEMA).parquet(f"{work}/runs")
    return settle(chunks, held, judged(held, judge), units, finish)
