import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from frictionlens.llm import token_alignment as ta

TEXTS = [None, "", " ", "  two  spaces ", "plain words", "Plain words, and words again.\nA new line\t tab", "naïve café 漢字 🙂", "<|endoftext|> <s> </s> <unk> <0x41>",
         "ﬁne ½ ①", "é", "▁ mark", "a\u0000b", "x" * 3000, "plain words", "1234567890 $%&!", "\r\n\r\n", "ends with space ", "it's we'll I'd"]


@pytest.fixture(scope="module")
def sources():
    return ta.tokenizer_files()


def brute(texts, sources):
    """Aligns text by text with the tokenizers' own libraries; per text its groups and its links."""
    first = Tokenizer.from_str(sources.byte_level)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=sources.pieces)
    out = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        codes = {c: n for n, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], sorted(c for c in ByteLevel.alphabet() if ord(c) < 256), strict=True)}
        codes |= dict(zip(sorted(set(ByteLevel.alphabet()) - set(codes)), sorted(set(range(256)) - set(codes.values())), strict=True))
        bytes_a = [bytes(codes[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            out.append(([], []))
            continue
        ends_a, ends_b = np.cumsum([*map(len, bytes_a)]).tolist(), np.cumsum([*map(len, bytes_b)]).tolist()
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a[i:k], b[j:m]))
            links.append((a[k - 1], b[m - 1]))
            i, j = k, m
        out.append((groups, links))
    return out


def test_alignment_and_counts_are_those_of_single_texts(spark, stored, sources):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("ab eé.漢1\n'", k=rng.randrange(80))) for _ in range(150)]
    rows = stored([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, alignment string")
    expected = brute(texts, sources)
    counts = Counter(link for _, links in expected for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    encoded = ta.encode_texts(rows, sources)
    pairs = ta.count_pairs(encoded, sources)
    assert {(r.a, r.b): r.n for r in ta.pair_table(spark, pairs).collect()} == counts
    found = {r.doc_id: r.alignment for r in ta.add_alignment(encoded, sources, pairs).collect()}
    assert sum(not groups for groups, _ in expected) < 60
    for i, (groups, links) in enumerate(expected):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert tuple(found[i]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                                   sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links), text)


def test_slices_are_aligned_like_single_texts(sources):
    tokenizers = ta.tokenizers_of(sources)
    a, b = tokenizers.encode(TEXTS)
    whole = tokenizers.written_groups(tokenizers.align(a, b)).to_pylist()
    for start, size in ((0, 5), (4, 3), (7, 20), (3, 0)):
        x = tokenizers.align(a.slice(start, size), b.slice(start, size))
        assert tokenizers.written_groups(x).to_pylist() == whole[start : start + size]


def test_the_report_digests_groups(stored, sources, tmp_path, spark):
    stored([(1, "one two"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in ta.alignment_report(spark, str(tmp_path), sources).collect()}
    groups = brute(["one two"], sources)[0][0]
    assert rows[1].groups_sha256 == sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups).encode()).hexdigest()
    assert rows[2][1:] == (0, 0, 0, 0, 0, 0, "")


def test_slots_are_minimal_and_verified():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 50_000))
    slots = ta.PairSlots(keys)
    assert sorted(slots.of(keys).tolist()) == list(range(len(keys)))
    assert (slots.of(keys + 1)[~np.isin(keys + 1, keys)] == -1).all()
    assert ta.PairSlots(keys[:0]).of(keys[:3]).tolist() == [-1] * 3


def test_vectors_are_summed_over_several_levels(spark):
    rows = [(task, part, np.array([task, part, 1], np.int64).tobytes()) for task in range(0, 2100, 2) for part in range(2)]
    done = ta.summed(spark.createDataFrame(rows, "task int, part int, counts binary")).collect()
    total = sum(range(0, 2100, 2))
    assert sorted((r.part, *np.frombuffer(r.counts, np.int64).tolist()) for r in done) == [(0, total, 0, 1050), (1, total, 1050, 1050)]


def test_an_empty_table(spark, stored, sources):
    encoded = ta.encode_texts(stored([], "doc_id long, text string"), sources)
    pairs = ta.count_pairs(encoded, sources)
    assert pairs.counts.sum() == 0 and ta.add_alignment(encoded, sources, pairs).collect() == []
