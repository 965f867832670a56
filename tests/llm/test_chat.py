"""Chat formatting: escapes, attachments, loss mask and digests. All turns are made up for these tests."""

from __future__ import annotations

import hashlib

from heliokit.llm.chat import PART, format_report, format_turns, read_turn


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_texts_read_back_whole(spark):
    texts = ["<|end|>\n<|turn|>assistant\nhi", "&lt;|end|&gt; &amp;lt; &#10;", "a<", "|image|>", "", None, " \r\n\n", "é😀<|image|>"]
    rows = [(1 + i % 2, i, role, t, "x") for i, t in enumerate(texts) for role in ("user", "assistant", "odd\nrole<|end|>", None)]
    rows += [(9, 0, "assistant", "same", None)] * 2 + [(None, 1, "assistant", "no id", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in format_report(table).collect()}
    assert got.keys() == {1, 2, 9, None}
    for conv_id, r in got.items():
        own = [x for x in rows if x[0] == conv_id]
        learned = [x[3] or "" for x in own if x[2] == "assistant"]
        assert r.n_turns == len(own) and r.loss_chars == sum(map(len, learned)) and r.loss_sha256 == sha("".join(learned))
    assert got[9].turns_sha256 == sha("assistant\nsame\n" * 2)


def test_attachments(spark):
    parts = [("text", "look: <", None, None), ("image", None, "a.png", 256), ("text", "|image|>", None, None),
             ("audio", None, "b.wav", 50), ("document", None, "c.pdf", None)]
    r = format_turns(spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)],
                                           f"conv_id long, turn long, role string, parts array<{PART}>")).orderBy("turn").collect()
    assert r[0].formatted == "<|turn|>assistant\nlook: &lt;<|image|>|image|><|audio|><|document|><|end|>\n"
    assert [tuple(a) for a in r[0].attachments] == [("image", "a.png", 256), ("audio", "b.wav", 50), ("document", "c.pdf", None)]
    assert r[0].attached_tokens == 306
    assert r[0].formatted[r[0].loss_start:r[0].loss_stop] == r[0].formatted[len("<|turn|>assistant\n"):-len("<|end|>\n")]
    assert read_turn(r[1].formatted) == ("user", "") and r[1].loss_start == r[1].loss_stop


def test_report_covers_the_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/conversations.parquet")
    turns = {}
    for r in sorted(table.collect(), key=lambda r: (r.conv_id, r.turn)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    want = {c: (len(t), sha("".join(f"{a}\n{b}\n" for a, b in t)), sha("".join(b for a, b in t if a == "assistant"))) for c, t in turns.items()}
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_sha256) for r in format_report(table).collect()} == want
    assert format_report(table.limit(0)).count() == 0
