"""License notices in texts made up for the tests."""

import random

from pyspark.sql import functions as F

from surgewatch.llm import licenses

SCHEMA = "doc_id bigint, text string, license string, word int"


def test_every_notice_is_found_wherever_it_stands(spark):
    pick = random.Random(1)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(5))
    rows, want = [], set()
    for k in range(200):
        name = pick.choice(list(licenses.NOTICES))
        before, after = ([word() for _ in range(pick.randint(0, 90))] for _ in range(2))
        rows.append((k, " ".join([*before, licenses.NOTICES[name].upper() + ".\n", *after]), "x", 1))
        want.add((k, name))
    rows += [(900 + k, " ".join(word() for _ in range(300)), "x", 1) for k in range(20)]
    rows += [(950, None, "x", 1), (951, "", "x", 1), (952, "the license", None, None), (953, "under the terms " * 30000, "x", 1), rows[0],
             (None, "Released under the MIT License", "x", 1)]
    got = licenses.find_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {(r["id"], r["license"]) for r in got}
    assert want | {(None, "MIT")} <= found
    assert len(got) == len(found) and not {k for k, _ in found if k and k >= 900}
    assert licenses.find_notices(spark.createDataFrame([], SCHEMA)).collect() == []


def test_whole_license_texts_are_found(spark):
    pick = random.Random(2)
    words = lambda n: " ".join("".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    long = words(700)
    rows = [(1, f"{words(50)} {long} {words(90)}", "x", 1), (2, f"{words(130)} {licenses.NOTICES['MIT text']}", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [(r["id"], r["license"]) for r in licenses.find_notices(docs, {"long": long}).collect()] == [(1, "long")]
    assert (2, "MIT text") in {(r["id"], r["license"]) for r in licenses.find_notices(docs).collect()}


def test_one_shared_shingle_in_eight_is_rarely_missed(spark):
    # Random sets of eight hashes that share one with a notice of a single shingle.
    rows = spark.range(20_000).select(F.array(*(F.xxhash64("id", F.lit(k)) for k in range(8))).alias("held"))
    one = licenses._bands(F.slice("held", 1, 1))
    missed = rows.where(~F.arrays_overlap(licenses._bands(F.col("held")), one)).count()
    assert missed < 20
