"""Scores of the byte model against a plain step-by-step version."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from obsengine.llm import language_model as L


def _plain(texts, held):
    """log10 probability of each text by contexts of five bytes down to none, with escapes and exclusion."""
    data = [bytes([L.EDGE] * L.ORDER) + "".join(c.lower() if c.isascii() else c for c in t or "").encode() + bytes([L.EDGE]) for t in texts]
    counts = defaultdict(Counter)
    for d, h in zip(data, held):
        for i in range(L.ORDER, len(d)):
            for n in range(L.ORDER + 1):
                if not h:
                    counts[n, d[i - n:i]][d[i]] += 1

    def p(context, byte, n):
        if n < 0:
            return 1 / 256
        seen = counts[n, context[L.ORDER - n:]]
        if not seen:
            return p(context, byte, n - 1)
        total, kinds = sum(seen.values()), len(seen)
        if byte in seen:
            return seen[byte] / (total + kinds)
        left = 1 - sum(p(context, b, n - 1) for b in seen)
        return kinds / (total + kinds) * p(context, byte, n - 1) / left

    return [sum(math.log10(p(d[i - L.ORDER:i], d[i], L.ORDER)) for i in range(L.ORDER, len(d))) for d in data]


@pytest.mark.parametrize("batch", [8 << 20, 60])
def test_scores_equal_a_plain_version(spark, monkeypatch, batch):
    monkeypatch.setattr(L, "BATCH", batch)
    rng = random.Random(6)
    texts = ["".join(rng.choice(["ab", "Abc", "b ", "é", "ca"]) for _ in range(rng.randrange(0, 12))) for _ in range(40)] + [None, "", "zz"]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    got = {r.doc_id: r.score for r in L.scored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2), L.TRAINING).collect()}
    assert any(held) and [got[i] for i in range(len(texts))] == pytest.approx(_plain(texts, held), rel=1e-4)
