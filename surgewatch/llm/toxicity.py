"""Grade how toxic documents are with a cumulative-link ordinal regression.

The model gives P(grade >= k) = sigmoid(w . x - t_k) with one weight vector for
all grades and rising thresholds t_1 < t_2 < ...; the expected severity is the
sum of these probabilities. Features are sparse: which words a text holds, and
which word beginnings (``abcd*``), so that inflected forms share a weight.

The labels say only toxic or not. The grade of a toxic text comes from how many
different words it holds that the labels tie to toxicity: one, two or three, more.

Fitting uses a bounded sample of labelled documents; every document is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Most labelled documents used for fitting, and most words weighed.
MAX_LABELLED = 8000
MAX_WORDS = 4000
GRADES = 3

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class SeverityModel:
    words: dict  # word -> weight
    thresholds: tuple  # rising, one per grade above zero
    cut: float = 0.5  # a text is toxic if its chance of a grade above zero reaches this

    @cached_property
    def heads(self) -> frozenset:
        return frozenset(w[:4].rstrip("*") for w in self.words)

    def chances(self, text: str) -> np.ndarray:
        """P(severity >= k) for each grade k above zero."""
        heads = self.heads
        held = [w for w in set(_WORD.findall(text.lower())) if w[:4] in heads]
        score = sum(self.words[w] for w in self.words.keys() & features(held))
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -30, 30)))


def features(words) -> set[str]:
    """The words and their beginnings of 4 to 7 letters."""
    words = set(words)
    return words | {w[:k] + "*" for w in words for k in range(4, 8) if len(w) > k}


def _marks(words: list[str]) -> list[str]:
    """Four smallest hashes of a text's 5-word shingles; near copies share some."""
    shingles = {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    return [f"{seed}:{min(xxhash.xxh64_intdigest(s, seed) for s in shingles)}" for seed in range(4)]


def vocabulary_features(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The ``features`` of each word of a vocabulary, as columns of numbers (-1 for
    none), and the features' names."""
    forms = [vocabulary]
    for k in range(4, 8):
        head = pc.binary_join_element_wise(pc.utf8_slice_codeunits(vocabulary, 0, k), "*", "")
        forms.append(pc.if_else(pc.greater(pc.utf8_length(vocabulary), k), head, pa.scalar(None, pa.string())))
    coded = pa.concat_arrays(forms).dictionary_encode()
    return coded.indices.fill_null(-1).to_numpy().reshape(len(forms), -1), coded.dictionary


def choose_features(names: pa.Array, inside: np.ndarray, every: np.ndarray, n_bad: int, n: int, least: float = 30.0) -> dict[str, int]:
    """Those features whose presence is tied to toxic labels beyond doubt, with their numbers: a likelihood
    ratio statistic above ``least``, and more common in toxic texts. ``inside`` and ``every`` count the
    toxic texts and all texts that hold each feature."""
    some = np.flatnonzero(inside)
    a, total = inside[some].astype(float), every[some].astype(float)
    table = np.array([a, total - a, n_bad - a, n - n_bad - total + a])
    mean = np.array([total * n_bad, total * (n - n_bad), (n - total) * n_bad, (n - total) * (n - n_bad)]) / n
    with np.errstate(divide="ignore", invalid="ignore"):
        score = 2 * np.where(table > 0, table * np.log(table / mean), 0).sum(axis=0)
    found = [(-score[k], names[some[k]].as_py(), int(some[k])) for k in np.flatnonzero((score > least) & (a > mean[0])).tolist()]
    chosen: dict[str, int] = {}
    for _, word, number in sorted(found):
        # A longer form says nothing beyond a beginning that is chosen already.
        if not any(word[:k] + "*" in chosen for k in range(4, len(word.rstrip("*")))):
            chosen[word] = number
    return dict(list(chosen.items())[:MAX_WORDS])


def fit_ordinal(x: np.ndarray, grade: np.ndarray, penalty: float = 1e-4, steps: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and rising thresholds by gradient ascent (Adam) on the
    cumulative-link likelihood. The gaps between thresholds are kept positive."""
    n, levels = len(x), int(grade.max())
    params = np.concatenate([np.zeros(x.shape[1]), [2.0], np.full(levels - 1, 0.5)])
    m, v = np.zeros_like(params), np.zeros_like(params)
    at = np.arange(n)
    for step in range(1, steps + 1):
        w, cuts = params[: x.shape[1]], params[x.shape[1] :]
        t = np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
        above = 1 / (1 + np.exp(np.clip(t[None, :] - (x @ w)[:, None], -30, 30)))
        edge = np.concatenate([np.ones((n, 1)), above, np.zeros((n, 1))], axis=1)
        chance = np.maximum(edge[at, grade] - edge[at, grade + 1], 1e-9)
        slope = edge * (1 - edge)
        up, down = slope[at, grade] / chance, slope[at, grade + 1] / chance
        g_t = np.array([(down * (grade + 1 == k)).sum() - (up * (grade == k)).sum() for k in range(1, levels + 1)]) / n
        tail = np.cumsum(g_t[::-1])[::-1]
        g = np.concatenate([x.T @ (up - down) / n - penalty * w, tail[:1], tail[1:] * np.exp(cuts[1:])])
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        params = params + 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    cuts = params[x.shape[1] :]
    return params[: x.shape[1]], np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))


def best_cut(chance: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest errors on the fitted texts, midway in its gap (in log odds)."""
    order = np.argsort(chance)
    odds = np.log(chance / (1 - chance + 1e-12) + 1e-12)[order]
    errors = np.cumsum(toxic[order]) + (~toxic).sum() - np.cumsum(~toxic[order])
    errors[:-1][odds[1:] == odds[:-1]] = len(toxic)
    k = int(np.argmin(errors[:-1]))
    return float(1 / (1 + np.exp(-(odds[k] + odds[k + 1]) / 2)))


def fit_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 toxic_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> SeverityModel:
    """Fit on at most ``max_labelled`` labelled documents, chosen by a hash of
    their identifier. Near copies count once, or the words of one much-copied
    text would look typical. Without toxic labels the model finds nothing toxic."""
    labels = labels.where(F.col(toxic_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("label_id"), (F.col(toxic_col) > 0).alias("is_toxic"))
    share = min(1.0, max_labelled / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) < int(share * 1_000_000)).limit(max_labelled)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_WORD.findall(t.as_py().lower()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([sorted(set(w)) for w in words], pa.list_(pa.string())),
                 pa.array([_marks(w) for w in words], pa.list_(pa.string())), batch.column(1)], ["words", "marks", "toxic"])

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    # The chosen labels are few by construction, so they travel to the documents.
    sample = texts.join(F.broadcast(chosen), F.col("id") == F.col("label_id")).select("text", "is_toxic").mapInArrow(
        counted, "words array<string>, marks array<string>, toxic boolean")
    # Words are held once and numbered, so that the sample takes little of the driver's memory.
    table = sample.toArrow()
    seen, rows = set(), []
    for row, marks in enumerate(table["marks"]):
        marks = marks.as_py()
        if not seen.intersection(marks):
            rows.append(row)
        seen.update(marks)
    toxic = table["toxic"].to_numpy()[rows].astype(bool)
    lists = table["words"].combine_chunks()
    coded, ends = lists.flatten().cast(pa.string()).dictionary_encode(), lists.offsets.to_numpy()
    forms, names = vocabulary_features(coded.dictionary)
    held_words = coded.indices.to_numpy()
    texts = [held_words[ends[r] : ends[r + 1]] for r in rows]
    inside, every = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    for text, bad in zip(texts, toxic):
        own = np.unique(forms[:, text])
        own = own[own >= 0]
        every[own] += 1
        inside[own] += bad
    words = choose_features(names, inside, every, int(toxic.sum()), len(toxic)) if toxic.any() and not toxic.all() else {}
    if not words:
        return SeverityModel({}, (30.0,) * GRADES)
    place = np.full(len(names) + 1, -1)
    place[list(words.values())] = np.arange(len(words))
    x, held = np.zeros((len(texts), len(words))), np.zeros(len(texts), int)
    for i, text in enumerate(texts):
        hits = place[forms[:, text]]
        x[i, hits[hits >= 0]] = 1
        held[i] = (hits >= 0).any(axis=0).sum()
    grade = np.where(toxic, 1 + (held > 1) + (held > 3), 0)
    weights, thresholds = fit_ordinal(x, grade)
    thresholds = np.append(thresholds, np.full(GRADES - len(thresholds), 30.0))
    chance = 1 / (1 + np.exp(thresholds[0] - x @ weights))
    return SeverityModel(dict(zip(words, weights.tolist())), tuple(thresholds.tolist()), best_cut(chance, toxic))


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text",
                   payload: list[str] | None = None) -> DataFrame:
    """One row per input row: ``id``, ``severity`` (expected grade, 0 to 3),
    ``grade`` (the highest grade at least as likely as not) and ``toxic`` (a grade
    above zero is likelier than the model's cut), and the columns of ``payload`` in
    a struct of that name. Null and empty texts hold no words and get what the thresholds
    alone give, which is close to zero."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = [model.chances(t.as_py() or "") for t in batch.column(1)]
            grades = [int((c >= 0.5).sum()) for c in chances]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([float(c.sum()) for c in chances], pa.float64()), pa.array(grades, pa.int32()),
                 pa.array([bool(c[0] >= model.cut) for c in chances], pa.bool_()), *batch.columns[2:]],
                ["id", "severity", "grade", "toxic", *(["payload"] if payload else [])])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"),
                       *([F.struct(*payload).alias("payload")] if payload else []))
    schema = StructType.fromDDL("id bigint, severity double, grade int, toxic boolean")
    return rows.mapInArrow(scored, schema.add(rows.schema["payload"]) if payload else schema)
