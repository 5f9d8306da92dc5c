"""Find credentials in documents: fixed patterns, and a small character network
for what the patterns miss.

The patterns cover assignments to password-like names, access-key identifiers and
long hexadecimal strings; what they find always stays. Every other long token
that mixes letters and digits is a candidate. A convolutional network in numpy
reads its characters and those on both sides and gives the chance that it is a
secret; a long candidate is read whole in overlapping windows, and its highest
chance counts. The network is trained on labelled findings; its chances are calibrated
on held-out ones, and the threshold is the highest that keeps the wanted recall.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KINDS = ("assign", "access", "hex", "model")
_TOKEN = "A-Za-z0-9+/_.=-"
ASSIGN = re.compile(rf"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([{_TOKEN}]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST = 16
CANDIDATE = re.compile(rf"[{_TOKEN}]{{{SHORTEST},}}")
# Every match of ASSIGN holds one of these in lower case.
NAMES = (b"passw", b"secret", b"token", b"api")

BEFORE, INSIDE, AFTER = 24, 40, 12  # characters of a window: before a candidate, of it and after it
STEP = 20  # characters from one window of a long candidate to the next
FILTERS, WIDTH, DEPTH = 24, 5, 8
RECALL = 0.98


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Findings of the fixed patterns as (start, end, kind), by start and kind."""
    found = []
    low = text.encode("utf-8", "replace").lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def candidates(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Long tokens with letters and digits, without the parts that patterns have found."""
    out = []
    for m in CANDIDATE.finditer(text):
        at, end = m.span()
        for a, b in [*((a, b) for a, b, _ in found if a < end and at < b), (end, end)]:
            if a - at >= SHORTEST and re.search("[0-9]", text[at:a]) and re.search("[A-Za-z]", text[at:a]):
                out.append((at, a))
            at = max(at, b)
    return out


def windows(text: str, start: int, end: int) -> Iterator[tuple[str, str, str]]:
    """Overlapping windows over all of a candidate, as text before, in and after each."""
    last = max(start, end - INSIDE)
    for a in (*range(start, last, STEP), last):
        b = min(end, a + INSIDE)
        yield text[max(0, a - BEFORE) : a], text[a:b], text[b : b + AFTER]


def _codes(windows: list[tuple]) -> np.ndarray:
    """Characters before, in and (if given) after each candidate as numbers; 0 pads, 1 is any other character."""
    out = np.zeros((len(windows), BEFORE + INSIDE + AFTER), np.int64)
    for row, (before, token, *after) in zip(out, windows):
        for at, part in ((BEFORE - len(before[-BEFORE:]), before[-BEFORE:]), (BEFORE, token[:INSIDE]),
                         (BEFORE + INSIDE, "".join(after)[:AFTER])):
            row[at : at + len(part)] = [ord(c) - 30 if 32 <= ord(c) < 127 else 1 for c in part]
    return out


@dataclass
class SecretModel:
    weights: list
    scale: tuple = (1.0, 0.0)  # calibration of the score
    threshold: float = 0.5

    def score(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([_forward(self.weights, codes[a : a + 1024])[-1] for a in range(0, len(codes), 1024)] or [np.empty(0)])

    def chance(self, windows: list[tuple]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self.score(_codes(windows)) + self.scale[1], -30, 30)))


def _forward(weights: list, codes: np.ndarray):
    table, filters, bias, out, shift = weights
    letters = table[codes]
    at = np.arange(codes.shape[1])
    inside = np.broadcast_to(((at >= BEFORE) & (at < BEFORE + INSIDE))[None, :, None], (*codes.shape, 1)).astype(float)
    x = np.concatenate([letters, inside], axis=2)
    cols = np.lib.stride_tricks.sliding_window_view(x, WIDTH, axis=1).reshape(len(codes), codes.shape[1] - WIDTH + 1, -1)
    hidden = np.maximum(cols @ filters + bias, 0)
    peak, mean = hidden.max(axis=1), hidden.mean(axis=1)
    return cols, hidden, peak, mean, np.concatenate([peak, mean], axis=1) @ out + shift[0]


def _gradient(weights: list, codes: np.ndarray, label: np.ndarray) -> list:
    cols, hidden, peak, mean, score = _forward(weights, codes)
    table, filters, _, out, _ = weights
    error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) / len(label)
    back = error[:, None] * out[None, :]
    grown = np.repeat(back[:, None, FILTERS:] / hidden.shape[1], hidden.shape[1], axis=1)
    rows, top = np.arange(len(codes))[:, None], hidden.argmax(axis=1)
    grown[rows, top, np.arange(FILTERS)] += back[:, :FILTERS]
    grown *= hidden > 0
    to_cols = (grown @ filters.T).reshape(len(codes), hidden.shape[1], DEPTH + 1, WIDTH)
    to_table = np.zeros_like(table)
    for k in range(WIDTH):
        np.add.at(to_table, codes[:, k : k + hidden.shape[1]], to_cols[:, :, :DEPTH, k])
    return [to_table, np.tensordot(cols, grown, axes=([0, 1], [0, 1])), grown.sum(axis=(0, 1)),
            np.concatenate([peak, mean], axis=1).T @ error, np.array([error.sum()])]


def fit_secrets(findings: list[tuple], recall: float = RECALL, rounds: int = 12) -> SecretModel:
    """Train on labelled findings (text before, token, whether it is a secret and, if known, text after).
    Three quarters fit the network; the rest calibrate it and set the threshold."""
    pick = np.random.default_rng(3)
    order = pick.permutation(len(findings))
    codes = _codes([(*findings[i][:2], *findings[i][3:]) for i in order])
    label = np.array([findings[i][2] for i in order], float)
    n = len(order) * 3 // 4
    weights = [pick.normal(size=(98, DEPTH)) * 0.3, pick.normal(size=((DEPTH + 1) * WIDTH, FILTERS)) * 0.2, np.zeros(FILTERS),
               pick.normal(size=2 * FILTERS) * 0.2, np.zeros(1)]
    m, v, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(rounds):
        for some in np.array_split(pick.permutation(n), max(1, n // 64)):
            step += 1
            for k, g in enumerate(_gradient(weights, codes[some], label[some])):
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                weights[k] = weights[k] - 0.004 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    model = SecretModel(weights)
    score, truth = model.score(codes[n:]), label[n:]
    a, b = 1.0, 0.0
    for _ in range(300):
        error = 1 / (1 + np.exp(-np.clip(a * score + b, -30, 30))) - truth
        a, b = a - 0.05 * ((error * score).mean() + 0.01 * (a - 1)), b - 0.05 * error.mean()
    chance = np.sort(1 / (1 + np.exp(-np.clip(a * score[truth > 0] + b, -30, 30))))
    return SecretModel(weights, (a, b), min(0.9, float(chance[int((1 - recall) * len(chance))])))


def example_findings(n: int = 3000, seed: int = 1) -> list[tuple[str, str, bool, str]]:
    """Labelled findings for training, all made up: random strings in the shapes of
    common credentials, and harmless tokens such as file names, addresses, versions
    and record numbers. Some are windows of longer strings, joined from harmless
    parts with or without a credential among them."""
    pick = random.Random(seed)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    letters = lower + lower.upper()
    some = lambda chars, low, high: "".join(pick.choice(chars) for _ in range(pick.randint(low, high)))
    word = lambda: some("aeioun", 1, 2).join(some("bcdlmnrst", 1, 2) for _ in range(pick.randint(2, 4)))
    secret = (
        lambda: pick.choice(["ghp_", "gho_", "npm_", "pat_", "key-", "sk-", "sk_live_", "rk_live_"]) + some(letters + digits, 24, 44),
        lambda: some(letters + digits + "+/", 32, 60) + pick.choice(["", "=", "=="]),
        lambda: pick.choice(["xoxb-", "xoxp-"]) + some(digits, 10, 12) + "-" + some(letters + digits, 22, 30),
        lambda: "eyJ" + some(letters + digits + "_-", 20, 40) + "." + some(letters + digits + "_-", 20, 60),
        lambda: some(digits + "ABCDEF", 32, 64),
        lambda: some(letters + digits, 20, 40),
    )
    harmless = (
        lambda: "/".join(word() for _ in range(pick.randint(2, 5))) + "/" + some(digits, 1, 6),
        lambda: "-".join([*(word() for _ in range(pick.randint(2, 5))), some(digits, 1, 4)]),
        lambda: "_".join([*(word() for _ in range(pick.randint(2, 4))), some(digits, 2, 8)]) + pick.choice([".txt", ".png", ".html", ".csv"]),
        lambda: some(digits, 1, 2) + "." + some(digits, 1, 2) + "." + some(digits, 1, 3) + "-" + word() + "." + some(digits, 8, 12),
        lambda: f"20{some(digits, 2, 2)}-0{some(digits, 1, 1)}-1{some(digits, 1, 1)}T{some(digits, 2, 2)}.{some(digits, 2, 6)}Z",
        lambda: "www." + word() + word() + some(digits, 1, 3) + "." + pick.choice(["com", "org", "example.net"]) + "/" + word(),
        lambda: word() + word() + word() + some(digits, 1, 4),
        lambda: "mail" + some(digits, 1, 3) + "." + word() + word() + ".example.com",
    )
    names = ("key: ", "auth = '", "bearer ", "credential=\"", "export KEY=", "")
    rows = []
    for _ in range(n):
        is_secret = pick.random() < 0.5
        token = pick.choice(secret if is_secret else harmless)()
        before = " ".join(word() for _ in range(4)) + " " + (pick.choice(names) if pick.random() < (0.5 if is_secret else 0.1) else "")
        after = pick.choice(["", "", " ", "' ", "\" ", ", ", ". "])
        after += word() + " " + word() if after else ""
        if pick.random() < 0.4:
            join = pick.choice("//.=_-")
            head, tail = (join.join(pick.choice(harmless)() for _ in range(pick.randint(low, 3))) for low in (1, 0))
            at, long = len(head) + 1, join.join([head, token, *([tail] if tail else [])])
            # A window of a credential's string shows half of it or more.
            low, high = (at - INSIDE + min(len(token), INSIDE) // 2, at + len(token) // 2) if is_secret else (0, len(long))
            start = max(0, min(pick.randint(low, high), len(long) - INSIDE))
            before, token, after = before + long[:start], long[start : start + INSIDE], long[start + INSIDE :] + after
        if len(token) >= 16:
            rows.append((before[-BEFORE:], token, is_secret, after[:AFTER]))
    return rows


def all_spans(texts: list[str], model: SecretModel) -> list[list[tuple[int, int, str]]]:
    """Findings of patterns and network in each text, by start and kind."""
    found = [base_spans(t) for t in texts]
    asked = [(k, a, b) for k, text in enumerate(texts) for a, b in candidates(text, found[k])]
    chance = np.zeros(len(asked))
    parts = ((n, window) for n, (k, a, b) in enumerate(asked) for window in windows(texts[k], a, b))
    while some := list(islice(parts, 1024)):
        np.maximum.at(chance, [n for n, _ in some], model.chance([window for _, window in some]))
    for (k, a, b), p in zip(asked, chance.tolist()):
        if p >= model.threshold:
            found[k].append((a, b, "model"))
    return [sorted(f, key=lambda x: (x[0], KINDS.index(x[2]))) for f in found]


def redact(text: str, found: list[tuple[int, int, str]], mark: str = "[REDACTED]") -> str:
    """The text with each finding, or run of overlapping ones, replaced."""
    parts, at = [], 0
    for a, b, _ in found:
        if a >= at:
            parts += [text[at:a], mark]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, model: SecretModel | None = None, id_col: str = "doc_id", text_col: str = "text",
                 payload: list[str] | None = None) -> DataFrame:
    """Scan every document.

    Returns one row per input row: ``id``, ``found`` (array of start, end and kind,
    in characters, end exclusive), ``redacted`` (the text with findings replaced,
    null for a null text) and the columns of ``payload`` in a struct of that name.
    Null and empty texts hold nothing.
    """
    model = model or fit_secrets(example_findings())
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = all_spans([t or "" for t in texts], model)
            clean = [t if t is None else redact(t, f) for t, f in zip(texts, found)]
            rows = [[{"start": a, "end": b, "kind": k} for a, b, k in f] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind), pa.array(clean, pa.string()), *batch.columns[2:]],
                                             ["id", "found", "redacted", *(["payload"] if payload else [])])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"),
                       *([F.struct(*payload).alias("payload")] if payload else []))
    schema = StructType.fromDDL("id bigint, found array<struct<start:bigint,end:bigint,kind:string>>, redacted string")
    return rows.mapInArrow(scan, schema.add(rows.schema["payload"]) if payload else schema)
