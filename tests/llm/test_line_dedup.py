"""Removal of repeated and nearly repeated lines against a brute-force version."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from heliokit.llm.line_dedup import (MIN_CHARS, drop_repeated_lines, end_keys, may_be_near, nearly_equal, odd_letters, segment_keys,
                                     within_edits)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def one_small_place(a: str, b: str) -> bool:
    """Whether one replaced run of at most an eighth of the shorter text turns a into b."""
    most = min(len(a), len(b)) // 8
    return abs(len(a) - len(b)) <= most and any(
        a[:i] == b[:i] and a[i + n:] == b[len(b) - (len(a) - i - n):]
        for n in range(most + 1) for i in range(len(a) - n + 1) if 0 <= len(b) - len(a) + n <= most)


def near(a: str, b: str) -> bool:
    return one_small_place(a, b) or abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2


def edited(rng, line: str, edits: int) -> str:
    line = list(line)
    for _ in range(edits):
        i = rng.randrange(len(line) + 1)
        line[i:i + rng.randint(0, 1)] = rng.choice(["", "é", "b", "x"])
    return "".join(line)


@pytest.mark.parametrize("edits", [1, 2])
def test_verification_and_keys(spark, edits):
    rng = random.Random(edits)
    pairs = [("", ""), ("", "a"), ("a", ""), ("", "abc"), ("abc", ""), ("aaa", "aa"), ("abab", "ababab")]
    for _ in range(1500):
        a = "".join(rng.choice("abé") for _ in range(rng.randint(8, 40)))
        pairs.append((a, edited(rng, a, rng.randint(0, 4))))
    a, b = F.col("a"), F.col("b")
    out = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", within_edits(a, b, edits).alias("near"), F.arrays_overlap(segment_keys(a, F.length(a), edits), segment_keys(b, F.length(b), edits)).alias("met")).collect()
    for r in out:
        assert r.near == (distance(r.a, r.b) <= edits), (r.a, r.b)
        if r.near and min(len(r.a), len(r.b)) >= 8:
            assert r.met, (r.a, r.b)


@pytest.mark.parametrize("edits", [1, 2])
def test_one_changed_place_is_met_and_found(spark, edits):
    rng = random.Random(edits)
    pairs = []
    for _ in range(1500):
        a = "".join(rng.choice("abcdé ") for _ in range(rng.randint(8, 120)))
        i, n = rng.randrange(len(a)), rng.randint(0, len(a) // 7)
        pairs.append((a, a[:i] + "".join(rng.choice("abcdé ") for _ in range(rng.randint(0, len(a) // 7))) + a[i + n:]))
    a, b = F.col("a"), F.col("b")
    out = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", nearly_equal(a, b, edits).alias("near"), F.arrays_overlap(segment_keys(a, F.length(a), edits), segment_keys(b, F.length(b), edits)).alias("met")).collect()
    assert sum(r.near for r in out) > 500
    for r in out:
        assert r.near == (one_small_place(r.a, r.b) or distance(r.a, r.b) <= edits), (r.a, r.b)
        assert r.met or not r.near, (r.a, r.b)


def marked(name: str):
    line = F.col(name)
    return F.struct(line.alias("line"), odd_letters(line).alias("letters"), end_keys(line, F.length(line)).alias("ends")).alias(name)


@pytest.mark.parametrize("edits", [1, 2])
def test_marks_let_near_lines_through(spark, edits):
    rng = random.Random(edits)
    pairs = [("", ""), ("a", ""), ("ab", "ba"), ("😀" * 30, "😀" * 29 + "x")]
    for _ in range(1500):
        a = "".join(rng.choice("abcdé 😀") for _ in range(rng.randint(8, 150)))
        i, n = rng.randrange(len(a)), rng.randint(0, len(a) // 7)
        b = a[:i] + "".join(rng.choice("abcdé ") for _ in range(rng.randint(0, len(a) // 7))) + a[i + n:]
        pairs.append((a, b if rng.random() < 0.6 else edited(rng, a, edits)))
    out = (spark.createDataFrame(pairs, "a string, b string").select(marked("a"), marked("b"))
           .where(nearly_equal(F.col("a.line"), F.col("b.line"), edits)))
    assert out.count() > 700
    assert out.where(~may_be_near("a", "b", edits)).count() == 0


def test_marks_tell_variants_of_a_common_line_apart(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghijklmnopqrst") for _ in range(5)) for _ in range(30)]
    variants = [" ".join(words[:10] + [rng.choice(words) if rng.random() < 0.4 else w for w in words[10:]]) for _ in range(60)]
    lines = spark.createDataFrame([(v,) for v in variants], "line string")
    pairs = lines.select(F.col("line").alias("a")).join(lines.select(F.col("line").alias("b")), F.col("a") < F.col("b"))
    met = pairs.where(F.arrays_overlap(segment_keys(F.col("a"), F.length("a"), 2), segment_keys(F.col("b"), F.length("b"), 2)))
    assert met.count() > 1500
    assert met.select(marked("a"), marked("b")).where(may_be_near("a", "b", 2)).count() < 50


def test_a_changed_word_and_short_repeats_go(spark):
    line = "The harbour office opens at nine and closes when the last boat has left."
    rows = [(1, f"{line}\nShort.\n\n \t\nShore."), (2, f"Short.\n{line.replace('office', 'museum')}\n\n \t\nNew."),
            (3, line.replace("harbour", "village").replace("boat", "tram"))]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.document.doc_id: r.document.text for r in out} == {1: rows[0][1], 2: "\n \t\nNew.", 3: rows[2][1]}


def test_lines_equal_brute_force(spark):
    rng = random.Random(9)
    pool = ["".join(rng.choice("abcdeé ") for _ in range(rng.randint(3, 70))) for _ in range(40)]
    rows = []
    for i in range(80):
        lines = [edited(rng, rng.choice(pool), rng.choice([0, 0, 1, 2, 3, 4])) for _ in range(rng.randint(0, 8))]
        rows.append((i, "\n".join(lines), "x", i))
    rows += [(200, None, None, None), (201, "", None, None), (202, "\n\n", None, None), (203, pool[0] * 50, None, None)]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, line string, `h1.x` int"))
    got = {r.document.doc_id: (r.document.text, r.n_lines, r.n_removed) for r in out.collect()}
    before, want = [], {}
    for i, text, *_ in rows:
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip() or line not in before and (
                    len(line) < MIN_CHARS or not any(len(x) >= MIN_CHARS and near(x, line) for x in before)):
                kept.append(line)
            before.append(line)
        n = 0 if text is None else text.count("\n") + 1
        want[i] = (None if text is None else "\n".join(kept), n, n - len(kept) if text is not None else 0)
    assert got == want


def test_repeated_rows_and_no_rows(spark):
    line = "a line that is long enough to count"
    rows = [(1, line), (1, line), (None, line), (2, line + "s")]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.document.doc_id or 0, r.document.text) for r in out) == [(0, line), (1, ""), (1, ""), (2, "")]
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
