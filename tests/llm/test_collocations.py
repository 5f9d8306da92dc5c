import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from surgewatch.llm import collocations
from surgewatch.llm.collocations import find_phrases

SCHEMA = "text string, lang string, phrase string, n int"


def expected(docs, longest, least, top):
    """Every phrase counted with a plain dictionary."""
    count, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                count[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, held in count.items():
        wide = {q: a for q, a in held.items() if a >= least}
        rows = []
        for p, a in wide.items():
            inside = (q for q in wide if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if len(p) < 2 or any(wide[q] >= a for q in inside):
                continue
            cuts = [(1000 * a * n[lang] // (held[p[:k]] * held[p[k:]]), k, held[p[:k]], held[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_phrases_match_plain_counting(spark):
    dice = random.Random(5)
    words = ["a", "b", "A", "c\x01", "c", "Ünder", "ünder", "on", "the", "way", "x" * 300]
    fixed = ["on the way home", "on the way", "way home, on", "a a a a a a a", "b\tb  b", "c c\x01 c"]
    texts = [" ".join(dice.choices(words + fixed, k=dice.randrange(1, 40))) + dice.choice(["", ".", "\n", "!? a"]) for _ in range(400)]
    docs = [(t, dice.choice(["en", "de", None, "und"])) for t in texts] + [(None, "en"), ("", None), (" . ", "fr")]
    rows = spark.createDataFrame([(t, lang, "x", 1) for t, lang in docs], SCHEMA).repartition(6)
    for longest, least, top in ((5, 12, 2000), (3, 40, 7), (2, 12, 2000)):
        got = find_phrases(rows, longest=longest, least=least, top=top).collect()
        assert sorted(map(tuple, got)) == expected(docs, longest, least, top)
        assert got


def test_rare_words_and_empty_tables_give_no_phrases(spark):
    assert find_phrases(spark.createDataFrame([("only once here", "en", "", 0)], SCHEMA)).count() == 0
    assert find_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tasks_count_only_what_phrases_are_made_of(spark):
    # "rare0", "rare1", ... make each pair with "often" a different one.
    texts = [f"on the way. often rare{i}. the" for i in range(400)]
    rows = spark.createDataFrame([("en", t.encode()) for t in texts], "lang string, text binary").repartition(100)
    table = collocations._frequent(rows, 100, 5, collocations._frequent(rows, 100))
    counts = collocations._task_counts(rows, table, 5)
    assert counts.count() <= 7 * spark.sparkContext.defaultParallelism
    added = counts.groupBy("words").agg(F.sum("count")).collect()
    assert {" ".join(words): n for words, n in added} == {
        "": 2400, "on": 400, "the": 800, "way": 400, "on the": 400, "the way": 400, "on the way": 400}


def test_counts_passed_on_early_add_up(spark, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_COUNTS", 3)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 200)
    docs = [(f"on the way {w} home. the end", "en") for w in "abc" * 40]
    got = find_phrases(spark.createDataFrame([(t, lang, "", 0) for t, lang in docs], SCHEMA), least=30).collect()
    assert sorted(map(tuple, got)) == expected(docs, 5, 30, 2000)
