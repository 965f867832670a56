"""Byte-level BPE against the tiktoken library."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import tiktoken

from heliokit.llm.byte_bpe import decode, encode, token_report

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def library() -> tiktoken.Encoding:
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_round_trip(spark):
    rng = random.Random(5)
    signs = ["'", "'", "s", "t", "re", "ve", "ll", "m", "d", "S", " ", " ", "\n", "\t", " ", " ", "\x1c", "\x85",
             "é", "ß", "中", "٣", "½", "7", "!", "-", "😀", "́", "\r\n", "the", "<|endoftext|>"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["", None, " ", "'", "a" * 20000, "'" * 300, " " * 5000 + "x", "it's we'll they're I'd'd''s 's 're\n's"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    out = decode(encode(spark.createDataFrame(rows, "doc_id long, text string, ids string"), RANKS), RANKS).collect()
    own = library()
    assert len(out) == len(rows)
    for r in out:
        text = texts[r.doc_id] or ""
        assert r.ids == own.encode_ordinary(text), repr(text[:80])
        assert bytes(r.decoded) == text.encode()
        assert len(r.ends) == len(r.ids) and (not r.ends or r.ends[-1] == len(text.encode()))


def test_every_code_point_is_split_as_the_library_does(spark):
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    rows = [(i, "".join(f"{c}a1{c} " for c in points[i:i + 4096])) for i in range(0, len(points), 4096)]
    own = library()
    for r in encode(spark.createDataFrame(rows, "doc_id long, text string"), RANKS).collect():
        assert r.ids == own.encode_ordinary(rows[r.doc_id // 4096][1]), hex(r.doc_id)


def test_report_covers_the_table(spark, sf0001):
    own = library()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        ids = own.encode_ordinary(r.text or "")
        want.add((r.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(r.text or "")))
    assert {tuple(r) for r in token_report(spark, sf0001).collect()} == want


def test_no_documents(spark):
    assert encode(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
