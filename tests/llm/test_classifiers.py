"""Quality scores and language predictions: held-out accuracy and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm.boosted_trees import fit_boosted_trees
from txnrisk.llm.language_id import LanguageModel, document_languages, fit_languages, predict_languages
from txnrisk.llm.quality import document_quality, fit_quality, score_quality


def test_trees_learn_a_rule():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = fit_boosted_trees(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == (y[2000:] == 1)).mean() > 0.97
    assert np.all(fit_boosted_trees(x, np.ones(3000)).score(x) > 0.99)
    assert len(fit_boosted_trees(x[:0], y[:0]).score(x[:5])) == 5


def test_quality_on_held_out_documents(spark, sf_mid):
    scores = document_quality(spark, sf_mid)
    assert scores.count() == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
    labelled = scores.join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (labelled["predicted"] == labelled["quality"]).mean() > 0.95


def test_language_on_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    got = document_languages(spark, sf_mid).join(docs, "doc_id").where("held_out").toPandas()
    assert (got["lang"] == got["lang_pred"]).mean() > 0.95
    assert got["score"].between(0, 1).all()


ODD = [(1, None, "a"), (2, "", "b"), (3, " 12 !!", None), (4, "the " * 200_000, "en"), (None, "der die das", "de"), (5, "der die das", "de"), (5, "der die das", "de")]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, lang, 1.5) for i, t, lang in ODD], "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(4, 1), (5, 0), (5, None), (9, 1), (None, 1), (2, 7)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    found = predict_languages(docs, fit_languages(docs)).collect()
    assert [r.lang_pred == "und" for r in sorted(found, key=lambda r: (r.doc_id is None, r.doc_id))] == [True, True, True, False, False, False, False]
    none = docs.where("false")
    assert score_quality(none, fit_quality(none, labels.where("false"))).count() == 0
    assert predict_languages(none, fit_languages(none)).count() == 0
    assert [r.lang_pred for r in predict_languages(docs, fit_languages(none)).collect()] == ["und"] * len(ODD)


def test_unseen_words_fall_back_to_n_grams(spark):
    rows = [(i, "schlau schule schnee", "de") for i in range(40)] + [(100 + i, "queso quince quien", "es") for i in range(40)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert isinstance(model, LanguageModel)
    assert model.predict(["Schnur", "QUITO", "schlau quien schule", "?"])[0] == ["de", "es", "de", "und"]


def test_rare_language_is_learned_from_a_large_table(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(3000)] + [(3000 + i, "der hund und die katze", "de") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs, rows=20, least=10)
    assert model.languages == ["de", "en"]
    assert model.predict(["die katze", "the cat"])[0] == ["de", "en"]
