"""The corpus pipeline on a small table; its texts and credentials are made up for the test."""

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    pick = random.Random(1)
    text = lambda: " ".join("".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(80)) + "."
    rows = [(k, text(), "en", "ab"[k % 2], 1, "x") for k in range(200)]
    toxic = [(k, text() + " what a nitwit " + text(), "en", "a", 1, "x") for k in range(200, 300)]
    copies = [(k, rows[k - 300][1], "en", None, 1, "x") for k in range(300, 320)]
    leak = [(400, text() + ' token = "abcdef0123456789" ' + text(), None, "b", 1, None)]
    odd = [(500, None, None, None, None, None), (None, text(), "en", "b", 1, "x"), rows[7]]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"
    spark.createDataFrame(rows + toxic + copies + leak + odd, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(r[0], 0) for r in rows] + [(r[0], 1) for r in toxic]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
    got = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(got) == {r[0] for r in rows + leak} | {500, None}
    assert docs.count() == len(got)
    assert "abcdef0123456789" not in got[400] and "[REDACTED]" in got[400]
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == set(got)


def test_sequences_follow_the_mixed_order_over_several_files(spark, tmp_path):
    schema = "doc_id bigint, text string, source string"
    docs = spark.createDataFrame([(k, "plain words " * (20 + k), "aab"[k % 3]) for k in range(300)], schema)
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path))
    place = {r["doc_id"]: k for k, r in enumerate(mixed.collect())}
    mixed.write.option("maxRecordsPerFile", 25).parquet(f"{tmp_path}/mixed")
    pieces = corpus_pipeline.pack(spark, spark.read.parquet(f"{tmp_path}/mixed"), str(tmp_path))
    first = [place[r["doc_id"]] for r in pieces.where("offset = 0").orderBy("sequence").collect()]
    assert len(first) > 20 and first == sorted(first)
