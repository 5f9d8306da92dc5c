"""Line rules and counts on small texts made up for the tests."""

import random

from surgewatch.llm import quality

SCHEMA = "doc_id bigint, text string, kept string, n_words int"
PROSE = "The river rose in spring, and people of the town moved their boats before noon."


def _plain_counts(text):
    words, chars, word = [], 0, ""
    for c in text + " ":
        if c in " \t\n\x0b\x0c\r":
            words += [word] if word else []
            word = ""
        else:
            word += c
            chars += 1
    lines = text.split("\n")
    dup = sum(1 for i, x in enumerate(lines) if x.strip(" \t\x0b\x0c\r") and x in lines[:i])
    tri = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, t in enumerate(tri) if tri.count(t) > 1 for k in range(3)}
    return len(words), chars, sum(c in "#*$%&|<>" for c in text), dup, len(inside)


def test_counts_equal_plain_counts():
    pick = random.Random(1)
    for _ in range(300):
        text = "".join(pick.choice("ab é\n\t #|\x1c") for _ in range(pick.randint(0, 120)))
        assert quality.measure(text) == _plain_counts(text)


def test_each_rule():
    assert quality.failed_rule(PROSE) is None
    assert quality.failed_rule("Home | Products | About us | Contact") == "navigation"
    assert quality.failed_rule("Home About Contact") == "navigation"
    assert quality.failed_rule("Copyright 2020. All rights reserved.") == "boilerplate"
    assert quality.failed_rule("win%%% big*** now$$$ here&&&") == "punctuation"
    assert quality.failed_rule("List of rivers by length") == "punctuation"
    assert quality.failed_rule(PROSE[:-30]) is None


def test_documents(spark):
    pick = random.Random(3)
    varied = "\n".join(" ".join("".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(12)) + "." for _ in range(12))
    menu = "\n".join(f"Page {i} | Part {i * 3} | Item {i * 5}" for i in range(40))
    rows = [(1, varied, "x", 1), (2, varied + "\nHome | About | Login", "x", 1), (3, menu, None, None), (4, None, "x", 1),
            (5, "", "x", 1), (6, "word " * 90000, "x", 1), (None, varied, "x", 1), (1, varied, "x", 1)]
    got = quality.clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = sorted((str(r["id"]), r["kept"]) for r in got)
    assert kept == [("1", True), ("1", True), ("2", True), ("3", False), ("4", False), ("5", False), ("6", False), ("None", True)]
    assert next(r["cleaned"] for r in got if r["id"] == 2) == varied
    assert quality.clean_documents(spark.createDataFrame([], SCHEMA)).collect() == []
