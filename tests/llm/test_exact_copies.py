import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from surgewatch.llm.exact_copies import group_equal_texts, split_equal

SCHEMA = "doc_id bigint, text string, copy string, `a.b` int"


def expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[(text or "").encode()].append(key)
    out = []
    for text, keys in groups.items():
        keep = max((k for k in keys if k is not None), default=None)
        out += [(k, keep, len(keys), hashlib.sha256(text).hexdigest()) for k in keys]
    return sorted(out, key=str)


@given(st.lists(st.binary(max_size=3) | st.sampled_from([b"a" * 40, b"a" * 41, b"a" * 39 + b"b"])))
def test_splitting_by_bytes_groups_equal_texts(texts):
    want = defaultdict(list)
    for i, text in enumerate(texts):
        want[text].append(i)
    assert sorted(map(sorted, split_equal(texts))) == sorted(want.values())


@pytest.mark.parametrize("part_bytes", [1 << 25, 2000])
def test_groups_match_a_plain_dictionary(spark, part_bytes):
    # Small parts force the split by further bytes: most texts share a long beginning.
    dice = random.Random(3)
    head = "same opening words of a notice " * 8
    texts = ["", None, " ", "x", head, head + "\x00", head * 20] + [head + str(dice.randrange(40)) for _ in range(300)]
    texts += ["one text that many documents hold"] * 200
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "c", 1) for i, t in rows], SCHEMA).repartition(5)
    got = group_equal_texts(docs, part_bytes=part_bytes).collect()
    assert sorted(((r.id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected(rows)
    assert all(r.kept == (r.id == r.keep_id) for r in got)


def test_repeated_and_missing_identifiers_keep_one_row(spark):
    rows = [(None, "a"), (5, "a"), (5, "a"), (None, "b"), (None, "b"), (1, None), (2, "")]
    got = group_equal_texts(spark.createDataFrame([(i, t, "c", 1) for i, t in rows], SCHEMA)).collect()
    assert sorted((str(r.keep_id), r.group_size) for r in got if r.kept) == [("2", 2), ("5", 3), ("None", 2)]
    assert len(got) == len(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert group_equal_texts(spark.createDataFrame([], SCHEMA)).count() == 0
