"""Collocations against a brute-force version, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from heliokit.llm import collocations as module
from heliokit.llm.collocations import collocations, collocations_report, count_pairs

SCHEMA = "doc_id long, lang string, text string, phrase int"


def made_up_texts() -> list[tuple]:
    """Invented documents: set phrases among loose words, nulls, repeated rows, odd signs and one very long text."""
    rng = random.Random(5)
    words = ["a", "b", "É", "c\x1fd", "New", "york", "CITY", "x y", "hot", "dog", "▁"]
    ends = [" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\r", "?!"]
    phrases = ["new York city", "hot dog", "a a a", "one two three four five six"]
    def text(n):
        return "".join(rng.choice(words + phrases) + rng.choice(ends) for _ in range(n))
    rows = [(i, rng.choice(["en", "fr", None, "und"]), text(rng.randint(0, 40)), 1) for i in range(150)]
    return rows + rows[:4] + [(500, "en", None, 1), (501, "xx", "", 1), (None, "en", text(60_000), 1)]


def brute(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text, _ in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 100 * f[p[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("min_count,top", [(20, 2000), (100, 10)])
def test_phrases_equal_brute_force(spark, min_count, top):
    rows = made_up_texts()
    got = collocations(spark.createDataFrame(rows, SCHEMA), min_count, top=top)
    assert sorted(map(tuple, got.collect())) == brute(rows, min_count, top)


@pytest.mark.parametrize("side", [module.WORD_TILE, module.PHRASE_TILE])
def test_pairs_are_counted_alike_in_dense_and_sparse_tiles(monkeypatch, side):
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 6000, (2, 200_000)) ** 2 // 6000
    expected = Counter(zip(a.tolist(), b.tolist()))
    for dense in (1, 2000, 1 << 40):
        monkeypatch.setattr(module, "DENSE", dense)
        blocks, numbers = count_pairs(a, b, side)
        pairs = [((t >> 32) * side + c // side, (t & 0xFFFFFFFF) * side + c % side, n)
                 for t, cells, counts in blocks for c, n in zip(cells.tolist(), counts.tolist())]
        assert {(x, y): n for x, y, n in pairs} == expected and len(pairs) == len(expected)
        assert [pairs[i][:2] for i in numbers.tolist()] == list(zip(a.tolist(), b.tolist()))


def test_more_words_make_larger_tiles_but_not_more(spark):
    words = spark.range(60_000).selectExpr("'en' lang", "concat('w', id) phrase", "id f")
    level, side = module.numbered(words, "many-words", module.WORD_TILE)
    ids = np.array([r.id for r in level.select("id").collect()])
    assert len(set(ids.tolist())) == 60_000
    assert np.bincount(ids // side).tolist() == [60_000 // module.TILES] * module.TILES


def test_packed_cells_come_back():
    cells, counts = np.array([0, 7, 1 << 40]), np.array([1, 1 << 33, 2])
    assert [x.tolist() for x in module.unpack(module.pack(cells, counts), 3)] == [cells.tolist(), counts.tolist()]


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_report_covers_the_table(spark, sf0001):
    rows = [(None, r.lang, r.text, None) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted(map(tuple, collocations_report(spark, sf0001).collect())) == brute(rows, 100, 2000)
