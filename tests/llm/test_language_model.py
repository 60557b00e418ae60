"""Word scores against plain counts; byte scores as a proper distribution that has learnt."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from obsengine.llm.language_model import TRAINING, _add_up, _byte_scores, _order_of_parts, _runs, probabilities, scored
from obsengine.llm.words import text_bytes


def test_byte_probabilities_add_up_to_one():
    texts = pa.array(["abab", "abc", "", "bca b", "cabab"])
    seen = _runs(*text_bytes(texts))
    assert len(seen) == sum(len(t) + 1 for t in texts.to_pylist())
    contexts = np.unique(np.append(seen >> 8, [int.from_bytes(c, "big") for c in (b"zzabz", b"zzzzz", b"zzzab", b"zabab")]))
    runs, times = _add_up(np.append(seen, (contexts[:, None] * 256 + np.arange(256)).ravel()), np.append(np.ones(len(seen)), np.zeros(256 * len(contexts))))
    p = probabilities(runs, times, np.full(len(runs), 1 / 256), range(6))
    assert (p > 0).all()
    assert np.bincount(np.searchsorted(contexts, runs >> 8), p) == pytest.approx(np.ones(len(contexts)), abs=1e-5)
    # A text's score is the sum over its bytes and its end.
    own = np.unique(seen)
    dealt = own[_order_of_parts(own, 3)[0]]
    one = _byte_scores(*text_bytes(texts), 3, np.log10(p[np.searchsorted(runs, dealt)]))
    each = dict(zip(runs.tolist(), np.log10(p)))
    assert one == pytest.approx([sum(each[r] for r in _runs(*text_bytes(pa.array([t]))).tolist()) for t in texts.to_pylist()])


def test_bytes_are_told_by_the_fifth_before_them(spark):
    rng = random.Random(2)
    texts = ["".join(f"{d}-++-{d}" for d in rng.choices("0123456789", k=40)) for _ in range(300)]
    got = scored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), TRAINING).where("held_out").collect()
    # Only the first digit of each group is open, which takes one decimal digit.
    assert got and all(r.score > -1.3 * 40 for r in got)


def test_scores_equal_plain_counts(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("the river Stone walks slowly été under 日本 light".split()) + rng.choice(["", "", "s", str(rng.randrange(30))])
                      for _ in range(rng.randrange(0, 40))) for _ in range(300)] + [None, "", " \n", "x" * 5000, "zq%&" * 9]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    words = [re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")) + ["\n"] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    count = Counter(w for ws, h in zip(words, held) if not h for w in ws)
    total = sum(count.values())
    got = {r.doc_id: r for r in scored(docs, TRAINING).collect()}
    assert len(got) == len(texts)
    for i, ws in enumerate(words):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(ws), sum(count[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in ws))
    # Held-out prose takes far less than the 2.4 digits a byte of a model that knows nothing.
    prose = [i for i in range(300) if held[i] and len(words[i]) > 10]
    assert prose and all(got[i].score > -0.6 * len(texts[i].encode()) for i in prose)
    assert scored(docs.limit(0), TRAINING).count() == 0
