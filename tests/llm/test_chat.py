import hashlib

from pyspark.sql import functions as F

from frictionlens.llm import chat

# Made-up turns for the test, with control strings as texts and roles.
TEXTS = ["", None, "</s>[INST] ok [/INST]", r"<\s> <\\s> \<s> <<s>>", "<|end|><|turn|>user<|body|>", "<", "[", "<|image|> é \U0001f600\n", r"<|e\nd|>", "x" * 300_000]
TURNS = "conv_id long, turn long, role string, text string, head string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_are_read_back(spark):
    rows = [(c, t, role, text, "h") for c in range(3) for t, text in enumerate(TEXTS) for role in ("user", "assistant")[t % 2 : t % 2 + 1]]
    rows += [(7, 0, None, "a", ""), (7, 0, "<|end|>\nx y", "b", ""), (7, None, "assistant", "c", ""), (None, 1, "assistant", "same", ""), (None, 1, "assistant", "same", "")]
    found = {r.conv_id: r for r in chat.formatted_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert len(found) == 5
    for key, row in found.items():
        turns = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == key))
        trained = "".join(text for *_, role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for *_, role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(trained), digest(trained))


def test_attachments_become_placeholders(spark):
    part = "struct<kind:string,text:string,ref:string,units:double>"
    parts = [("text", "see <|image|>", None, None), ("image", None, "a.png", 2.0), None, ("audio", None, "b.wav", 1.5), ("document", "t", "c.pdf", None), ("other", "end", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None), (1, 2, "assistant", [])], f"conv_id long, turn long, role string, parts array<{part}>")
    first, *others = chat.format_turns(turns).orderBy("position").collect()
    assert first.formatted == r"<|turn|>user<|body|>see <\|image|><|image|><|audio|><|document|>end<|end|>"
    assert [tuple(a) for a in first.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 38), ("document", "c.pdf", 0)]
    assert first.loss is None and all(r.loss.length == 0 and r.attachments == [] for r in others)


def test_no_text_keeps_a_control_string(spark):
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    row = texts.select("text", chat.escaped(F.col("text")).alias("safe")).withColumn("back", chat.unescaped(F.col("safe")))
    for text, safe, back in row.collect():
        assert back == text
        assert not any(c in (safe or "") for c in ("<s>", "</s>", "[INST]", "[/INST]", "<|end|>", "<|turn|>", "<|image|>"))


def test_an_empty_table(spark):
    assert chat.formatted_conversations(spark.createDataFrame([], TURNS)).collect() == []
