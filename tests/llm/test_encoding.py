import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from frictionlens.llm import id_files, word_bpe

# Made up for the test: contractions, special tokens, characters that change in lower case, long and repeated texts.
TEXTS = [None, "", " \n", "it's 'so x'll'd''re", "a<|startoftext|>b<|endoftext|><|endoftext|>'s", "İΑΣ é É ǅ １２٣ 中文😀", "Été " * 30000, "same", "same", "<|endoftext", "ͅaͅ", *["Été " * 30000] * 12]
DOCUMENTS = "doc_id long, text string, ids string, row int"


@pytest.fixture(scope="module")
def source():
    return word_bpe.tokenizer_source()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("block_chars", [20, 16_000_000])
def test_ids_and_decoded_texts_are_the_tokenizers_own(stored, source, library, block_chars):
    documents = stored([(i, t, "x", 1) for i, t in enumerate(TEXTS)], DOCUMENTS)
    found = {r.doc_id: r for r in word_bpe.encode_texts(documents, source, block_chars=block_chars).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids, text
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_given_documents_have_the_tokenizers_ids(spark, library, data_root):
    documents = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    found = word_bpe.encode_texts(documents.select("text"), word_bpe.tokenizer_source()).collect()
    assert sorted(r.ids for r in found) == sorted(library.encode(r.text or "", add_special_tokens=False).ids for r in documents.collect())


def test_an_empty_table_has_no_ids(stored, source):
    assert word_bpe.encode_texts(stored([], DOCUMENTS), source).count() == 0


@pytest.mark.parametrize("copies", [1, 200])
def test_id_files_return_what_was_written(spark, stored, source, library, tmp_path, copies):
    rows = [(None if i == 7 else i // 2 * 3, t, "x", 1) for i, t in enumerate(TEXTS * copies)]
    id_files.write_ids(stored(rows, DOCUMENTS), str(tmp_path / "ids"), source)
    found = id_files.read_ids(spark, str(tmp_path / "ids"), source).orderBy("start").collect()
    expected = sorted((-1 if k is None else k, zlib.crc32(np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())) for k, t, *_ in rows)
    assert sorted((-1 if r.key is None else r.key, zlib.crc32(r.ids)) for r in found) == expected
    assert [r.key or -1 for r in found] == sorted(r.key or -1 for r in found)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()


def test_single_documents_can_be_read(spark, stored, source, tmp_path):
    id_files.write_ids(stored([(i, f"text {i}", "", 0) for i in range(500)], DOCUMENTS), str(tmp_path / "ids"), source)
    whole = {r.key: r for r in id_files.read_ids(spark, str(tmp_path / "ids"), source).collect()}
    assert id_files.read_ids(spark, str(tmp_path / "ids"), source, keys=(41, 42)).orderBy("key").collect() == [whole[41], whole[42]]


def test_id_files_of_an_empty_table(spark, stored, source, tmp_path):
    id_files.write_ids(stored([], DOCUMENTS), str(tmp_path / "ids"), source)
    assert id_files.read_ids(spark, str(tmp_path / "ids"), source).agg(F.count("*")).first()[0] == 0


def test_the_dictionary_knows_what_follows_the_openings(stored, source, library):
    """Made-up documents that begin with numbers of their own and all end with the same words."""
    rng = np.random.default_rng(4)
    ending = "the same closing words stand at the end of all of these documents"
    texts = [" ".join(map(str, rng.integers(0, 10**9, 900))) + f" {ending}" * 40 for _ in range(60)]
    trained = id_files.train_dictionary(stored(list(enumerate(texts)), "doc_id long, text string"), source)
    ids = np.array(library.encode(ending, add_special_tokens=False).ids, id_files.encoder_of(source).dtype)
    assert len(id_files.encoder_of(source).encode(texts[:1])[0]) > id_files.PIECES * id_files.PIECE_IDS
    assert ids.tobytes() in trained


def test_pieces_come_from_all_over_a_long_document():
    ids = np.arange(100_000)
    pieces = id_files.spread_pieces(ids, 4, 10)
    assert len(pieces) == 40 and pieces[0] == 0 and pieces[-1] == 99_999 and 33_000 < pieces[10] < 34_000
    assert id_files.spread_pieces(ids[:40], 4, 10).tolist() == list(range(40))
