from tokenizers import Tokenizer

import corpus_pipeline
from frictionlens.llm import word_bpe

from .conftest import WORDS


def test_stages_keep_clean_documents_and_columns(spark, stored, tmp_path):
    folder = str(tmp_path)
    text, asked = " ".join(WORDS[:60]), " ".join(WORDS[100:130])
    # Made up for the test; the password is no real one.
    rows = [(1, text, "en", "s", len(text), "a"), (2, f"{text} end", "en", "s", 1, "b"), (3, None, "en", "s", None, "c"), (4, "123", None, "s", 3, "d"), (5, asked, None, None, 9, "e"), (6, "Été: password=abcdefgh12", None, "s", 25, "f"), (None, "clean", "en", "s", 5, "g")]
    documents = stored(rows, "doc_id long, text string, lang string, source string, n_chars long, secrets string")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, asked)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(left) == {1, 6, None}
    assert left[6].n_chars == len("Été: [secret]") and left[6].lang == "en"
    kept = {**dict(zip(documents.columns, rows[0], strict=True)), "ids": left[1].ids, "decoded": left[1].decoded}
    assert left[1].asDict() == {c: v for c, v in kept.items() if c != "text"} and left[1].ids
    tokenizer = Tokenizer.from_str(word_bpe.tokenizer_source())
    assert all(r.decoded and r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False) for r in left.values())


def test_stages_take_empty_tables(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, f"{data_root}/sf0.001").count() == 0
