"""The corpus pipeline on the table and on invented odd rows."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    counts = [docs.count()]
    first = docs
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf_small).persist()
        counts.append(out.count())
        if name != "mix":
            assert out.columns == first.columns
        docs = out
    assert counts[0] > counts[1] > counts[2] == counts[3] > counts[4]


def test_odd_rows(spark, sf_small):
    rows = [(1, None, "en", "a", None), (2, "", None, None, 0), (None, "some words here", "en", "a", 15), (3, "x " * 5000, "en", "b", 10000), (3, "x " * 5000, "en", "b", 10000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, id int")
    for some in (docs, docs.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            assert stage(spark, some, sf_small).count() <= 3 * len(rows)
    left = corpus_pipeline.one_of_each_group(spark, docs, sf_small).collect()
    assert sorted(map(repr, left)) == sorted(map(repr, docs.collect()[:4]))


def test_columns_named_like_results(spark, sf_small):
    docs = spark.createDataFrame([(k, f"text {k} " * 40, "a", k, k, k, "x") for k in range(4)], "doc_id long, text string, source string, copy long, n_bytes long, mix_size long, kept_bytes string")
    out = corpus_pipeline.without_repeated_bytes(spark, docs, sf_small)
    assert out.columns == docs.columns and {(r.doc_id, r.copy, r.n_bytes, r.kept_bytes) for r in out.collect()} == {(k, k, k, "x") for k in range(4)}
    mix = corpus_pipeline.mixed_documents(spark, docs, sf_small)
    assert mix.columns == [c for c in docs.columns if c != "copy"] + ["copy"] and all(r.mix_size == r.doc_id for r in mix.collect())


def test_one_row_of_each_group(spark, sf_small):
    story, other = (" ".join(f"{w}{k}" for k in range(60)) for w in ("story", "other"))
    kept = [(3, story), (3, other), (None, "no copy of this"), (None, "nor of that one"), (None, "null ids only"), (None, None), (None, None), (7, ""), (7, "")]
    copies = [(3, story), (5, story + " end"), (None, story), (9, other), (None, "null ids only"), (None, "null ids only")]
    docs = spark.createDataFrame(copies + kept, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.one_of_each_group(spark, docs, sf_small).collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, kept))
