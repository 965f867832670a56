"""Aligned tokens against a version that encodes whole texts and compares sets of offsets."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from heliokit.llm.token_alignment import align_tokens, alignment_report, common_ends

SCHEMA = "doc_id long, text string, n_a string"


def model_paths() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def brute(rows, digest=False):
    byte_level, pieces = Tokenizer.from_file(model_paths()[0]), sentencepiece.SentencePieceProcessor(model_file=model_paths()[1])
    byte_level.encode_special_tokens = True
    def piece_bytes(i):
        return bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    def ends(ids, token):
        out, at = [], 0
        for i in ids:
            at += len(token(i))
            out.append(at)
        return out
    texts = []
    for doc_id, text, *_ in rows:
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if b"".join(map(piece_bytes, b)) != (" " + (text or "")).encode():
            a = b = []
        # One byte-level character stands for one byte.
        ends_a, ends_b = ends(a, byte_level.id_to_token), ends(b, piece_bytes)
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        texts.append((doc_id, len(a), len(b), groups))
    counts = Counter((a[-1], b[-1]) for *_, groups in texts for a, b in groups)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    out = Counter()
    for doc_id, n_a, n_b, groups in texts:
        n = [counts[a[-1], b[-1]] for a, b in groups]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        out[doc_id, n_a, n_b, len(groups), len(groups), sum(x == highest[b[-1]] for x, (_, b) in zip(n, groups)), sum(n),
            hashlib.sha256(text.encode()).hexdigest() if text and digest else text] += 1
    return out


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    # Invented texts of odd signs, all kinds of white space, and names of special tokens.
    signs = ["a", "the", "İ", "ß", "1234", "'s", "don't", " ", "  ", "\t", "\n", "\r\n ", "\x1f", "\x85", "\xa0", " ", "　", "​",
             "漢字", "🙂", "é", "<s>", "</s>", "<unk>", "<|endoftext|>", "<0x41>", "…", ".", ",", "﷽", "\x00", "ﬁ"]
    rows = [(i, "".join(rng.choice(signs) for _ in range(rng.randint(0, 30))), "x") for i in range(600)]
    rows += rows[:3] + [(700, None, None), (701, "", None), (702, " ", None), (703, "a ", None), (704, "  a", None),
                        (705, "has▁mark", None), (706, "nospace" * 3000, None), (None, "word " * 30_000, None)]
    got = align_tokens(spark.createDataFrame(rows, SCHEMA), *model_paths())
    assert Counter(map(tuple, got.collect())) == brute(rows)


def test_one_to_one_stretches_are_jumped():
    class Counted(list):
        reads = 0
        def __getitem__(self, key):
            Counted.reads += 1
            return list.__getitem__(self, key)
    left, right = [*range(1, 5001), *range(5002, 9000)], [*range(1, 2001), *range(2002, 9000)]
    cuts = common_ends(Counted(left), Counted(right))
    assert [(left[i - 1], right[j - 1]) for i, j in zip(*cuts)] == [(x, x) for x in sorted(set(left) & set(right))]
    assert Counted.reads < 200


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], SCHEMA), *model_paths()).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_report_covers_the_table(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()]
    assert Counter(map(tuple, alignment_report(spark, tables_dir).collect())) == brute(rows, digest=True)
