"""Line-first cleaning: judge each line, drop those that fail, then reject
documents that lose too much text.

Web text mixes prose with menus, notices and decoration. Judged as a whole, a
page with a good article and a long menu looks poor; judged by line, the article
stays. Three rules are applied to each line that holds a word:

* punctuation: a line is punctuated as prose is and not crowded with marks;
* navigation: its words are not menu entries or items between separators;
* boilerplate: it holds none of the usual notices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Entries of site menus; a short line of nothing else is navigation.
MENU_WORDS = frozenset(
    b"home about contact login logout register search menu next previous back top share print "
    b"help faq sitemap archive categories tags comments reply follow tweet like".split()
)
# Notices that are not part of a page's content.
BOILERPLATE = (
    b"all rights reserved", b"terms of use", b"terms of service", b"privacy policy", b"cookie policy", b"uses cookies",
    b"enable javascript", b"licensed under", b"powered by", b"subscribe to our", b"sign up for our", b"click here",
    b"skip to content", b"lorem ipsum",
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and the share of words a document must keep."""

    # One of these must close the line or follow one of its words; a line cut off in mid-sentence still has some.
    endings: tuple = (".", ",", "!", "?", "…", ":", ";", '"', "'", "”", "»", ")", "。", "，", "！", "？")
    most_marks: float = 0.3  # marks per byte of a line
    most_separators: float = 0.2  # separators per word
    boilerplate: tuple = field(default=BOILERPLATE)
    least_kept: float = 0.6


def failed_rule(line: str, rules: LineRules = LineRules()) -> str | None:
    """The first rule that a line with words fails, or None."""
    data = line.encode("utf-8", "replace")
    words = data.split()
    if sum(len(w) == 1 and w in b"|>/" for w in words) > rules.most_separators * len(words):
        return "navigation"
    low = data.lower()
    if len(words) <= 8 and all(w.strip(MARKS) in MENU_WORDS for w in low.split()):
        return "navigation"
    if any(phrase in low for phrase in rules.boilerplate):
        return "boilerplate"
    solid = sum(map(len, words))
    if solid - len(b"".join(words).translate(None, MARKS)) > rules.most_marks * solid:
        return "punctuation"
    if not line.rstrip(WHITE).endswith(rules.endings) and not any(w.endswith(rules.endings) for w in line.split()):
        return "punctuation"
    return None


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that the text holds twice."""
    windows = list(zip(*(words[k:] for k in range(width))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    inside = bytearray(len(words))
    for at, window in enumerate(windows):
        if counts[window] > 1:
            inside[at : at + width] = b"\1" * width
    return inside.count(1)


def measure(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, repeated words."""
    lines = Counter(line for line in text.split("\n") if line.strip(WHITE))
    words = text.encode("utf-8", "replace").split()
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)),
            lines.total() - len(lines), repeated_words(words))


def clean(text: str, rules: LineRules = LineRules()) -> tuple[str, float]:
    """The text without failing lines, and the share of its words that stays."""
    kept, total, stays = [], 0, 0
    for line in text.split("\n"):
        n = len(line.encode("utf-8", "replace").split())
        total += n
        if not n or failed_rule(line, rules) is None:
            kept.append(line)
            stays += n
    return "\n".join(kept), stays / total if total else 0.0


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    rules: LineRules = LineRules()) -> DataFrame:
    """Measure and clean every document.

    Returns one row per input row: ``id``, the counts of ``measure``,
    ``base_failed`` (under 50 words, or over half of them in repeated 3-word
    windows), ``cleaned`` (the text without failing lines), ``kept_share`` and
    ``kept``: whether the document passes the base test and keeps enough words.
    A null, empty or blank text has no words and is not kept.
    """
    kinds = [pa.int64()] * 6 + [pa.bool_(), pa.string(), pa.float64(), pa.bool_()]
    names = ["id", *COUNTS, "base_failed", "cleaned", "kept_share", "kept"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                counts = measure(text)
                failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
                cleaned, share = clean(text, rules)
                rows.append((key.as_py(), *counts, failed, cleaned, share, not failed and share >= rules.least_kept))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(judged, "id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)
                           + ", base_failed boolean, cleaned string, kept_share double, kept boolean")
