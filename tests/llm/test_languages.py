import numpy as np
from pyspark.sql import functions as F

from frictionlens.llm import languages

ROWS = "doc_id long, text string, lang string, language string"


def model_of(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    return documents, languages.learn(documents.where(~languages.held_out(F.col("doc_id"))))


def test_held_out_documents_get_their_language(spark, data_root):
    documents, model = model_of(spark, data_root)
    labelled = documents.where(languages.held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    right = languages.add_languages(labelled, model).agg(F.avg((F.col("language.lang") == F.col("lang")).cast("int"))).first()[0]
    assert right >= 0.97


def test_mixed_texts_have_several_languages(spark, data_root):
    documents, model = model_of(spark, data_root)
    longest = {r.lang: r.text for r in documents.groupBy("lang").agg(F.max_by("text", F.length("text")).alias("text")).collect()}
    mixed = longest["en"][:6000] + " " + longest["de"][:2000]
    texts = [mixed, longest["fr"], None, "", "12 !?", "a", mixed * 30, "½ ² ①"]
    found = {r.doc_id: r.language for r in languages.add_languages(spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], ROWS), model).collect()}
    for i in (0, 6):
        assert set(found[i].shares) == {"en", "de"} and 0.6 < found[i].shares["en"] < 0.9 and found[i].lang == "en"
    assert found[1].lang == "fr" and set(found[1].shares) == {"fr"}
    assert all(found[i].lang == "und" and found[i].score == 0 for i in (2, 3, 4, 7))
    assert found[5].lang in model.languages


def test_proportions_are_the_most_likely_ones():
    rng = np.random.default_rng(1)
    likely = rng.dirichlet(np.full(200, 0.1), 3)
    counts = rng.multinomial(5000, np.array([0.7, 0.3, 0]) @ likely, 4).astype(np.float32)
    assert np.allclose(languages.proportions(counts, np.log(likely + 1e-9)), [0.7, 0.3, 0], atol=0.05)


def test_without_labels_or_texts(spark):
    rows = spark.createDataFrame([(1, "some text", None, ""), (2, None, "en", "")], ROWS)
    model = languages.learn(rows)
    assert model.languages == []
    assert [r.language.lang for r in languages.add_languages(rows, model).collect()] == ["und", "und"]
    assert languages.add_languages(rows.limit(0), model).collect() == []
