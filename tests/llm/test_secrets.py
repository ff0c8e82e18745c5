import hashlib
import random
import re

from frictionlens.llm import secrets

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Made up for the test: none of these is a real credential.
HEX, MIXED = "0123456789abcdef" * 2, "Zk8vQ2xLr9TbW4nYc7HdJ1pMf6"
TEXTS = [
    None, "", f"é password = '{MIXED}' and token:short x", f"TOKEN: secret : {MIXED}", "AKIAABCDEFGH1234 AKIASHORT AKIAAKIAABCDEFGH12",
    f"{HEX} {HEX[:31]} x{HEX}y", f"api_key={HEX}", f"apikey\"  :  \"{HEX}\n" * 40, f"see {MIXED} there", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa1 only", "\U0001f600 secret=abcdefgh=",
]
DOCUMENTS = "doc_id long, text string, secrets int, end string"


def base_spans(text):
    """The spans of the kinds with a fixed form, found with Python's own patterns."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def spans_of(rows):
    return {r.doc_id: [(s.start, s.kind, s.end) for s in r.secrets] for r in rows}


def test_fixed_kinds_are_where_python_finds_them(spark):
    found = spans_of(secrets.find_secrets(spark.createDataFrame([(i, t, 1, "") for i, t in enumerate(TEXTS)], DOCUMENTS)).collect())
    for i, text in enumerate(TEXTS):
        assert [s for s in found[i] if s[1] < 3] == base_spans(text), text
    start = TEXTS[8].index(MIXED)
    assert found[8] == [(start, 3, start + len(MIXED))]


def test_report_over_given_documents(spark, data_root):
    folder = f"{data_root}/odd"
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    listed = [(i, ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in base_spans(t))) for i, t in texts]
    expected = sorted((str(i), hashlib.sha256(s.encode()).hexdigest()) for i, s in listed)
    assert sorted((str(r.doc_id), r.base_sha256) for r in secrets.secret_report(spark, folder).collect()) == expected


def test_random_tokens_are_told_from_ordinary_ones(spark):
    rng = random.Random(5)
    drawn = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40)) for _ in range(200)]
    ordinary = ["".join(rng.choices(["the", "data", "set", "01", "test", "eee", "user"], k=13)) + "1" for _ in range(200)]
    rows = [(i, f"x {t} y", 0, "") for i, t in enumerate([*drawn, *ordinary])]
    found = spans_of(secrets.find_secrets(spark.createDataFrame(rows, DOCUMENTS)).collect())
    assert sum(bool(found[i]) for i in range(200)) >= 190
    assert sum(bool(found[i]) for i in range(200, 400)) <= 20


def test_redaction_leaves_the_rest_of_the_text(spark):
    found = secrets.find_secrets(spark.createDataFrame([(i, t, 1, "") for i, t in enumerate(TEXTS)], DOCUMENTS))
    texts = {r[0]: r[1] for r in found.select("doc_id", secrets.redacted(found.text, found.secrets)).collect()}
    assert texts[0] is None and texts[1] == "" and texts[8] == "see [secret] there" and texts[9] == TEXTS[9]
    assert texts[2] == "é [secret]' and token:short x"
    assert texts[7] == "[secret]\n" * 40


def test_an_empty_table_has_no_secrets(spark):
    assert secrets.find_secrets(spark.createDataFrame([], DOCUMENTS)).collect() == []
