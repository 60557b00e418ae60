"""Collocations against a plain count of all runs of words."""

import random
import re
from collections import Counter

import pytest

from obsengine.llm import collocations as C


def _plain(rows, least, top):
    f, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                for i in range(len(words) - n + 1):
                    f[lang, tuple(words[i:i + n])] += 1
    found = {k: a for k, a in f.items() if a >= least and 2 <= len(k[1]) <= 4}
    dropped = {(lang, w[i:j]) for (lang, w), b in found.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1)
               if j - i < len(w) and 100 * b >= 80 * f[lang, w[i:j]]}
    out = []
    for lang in {k[0] for k in found}:
        rows = []
        for (_, w), a in ((k, a) for k, a in found.items() if k[0] == lang and k not in dropped):
            cut = min((C.SCALE * a // (f[lang, w[:k]] + f[lang, w[k:]]), k) for k in range(1, len(w)))
            rows.append((-cut[0], -a, " ".join(w).encode(), f[lang, w[:cut[1]]], f[lang, w[cut[1]:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def _texts(seed, n=300):
    rng = random.Random(seed)
    words = ["the", "The", "of", "ñu", "É", "new", "york", "city", "a", "b#", "über", "x"]
    made = [" ".join(rng.choice(words) + rng.choice(["", "", "", "", ",", ".", "\n", "\t", "  "]) for _ in range(rng.randint(0, 40))) for _ in range(n)]
    made += ["in new york city hall"] * 60 + [None, "", " . , ", "one"]
    return [(t, rng.choice(["en", "de", None])) for t in made]


@pytest.mark.parametrize("block", [16 << 20, 200])
def test_phrases_match_a_plain_count(spark, monkeypatch, block):
    rows = _texts(1)
    monkeypatch.setattr(C, "BLOCK", block)
    df = spark.createDataFrame([(t, l, i) for i, (t, l) in enumerate(rows)], "text string, lang string, n int").repartition(3)
    for least, top in ((12, 50), (30, 2000)):
        got = sorted(tuple(r) for r in C.phrases(df, least, top).collect())
        assert got == _plain(rows, least, top) and got


def test_no_phrases_and_no_rows(spark):
    assert C.phrases(spark.createDataFrame([("a b c", "en"), (None, None)], "text string, lang string")).collect() == []
    assert C.phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_counts_beyond_64_bits_in_the_score_are_exact(spark):
    n = 8_999_999_999_999_999
    df = spark.createDataFrame([(n, [n, n + 5], [n + 3, n])], "n long, lefts array<long>, rights array<long>")
    cut = df.select(C._worst_cut(C.SCALE).alias("c")).first().c
    want = min((C.SCALE * n // (l + r), k) for k, (l, r) in enumerate([(n, n + 3), (n + 5, n)]))
    assert (cut.score, cut.k) == want
