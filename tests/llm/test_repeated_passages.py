"""Removed bytes against a search for every string of 100 bytes."""

import hashlib
import random

from obsengine.llm.repeated_passages import without_repeats

SCHEMA = "doc_id long, text string, n_bytes string"


def expected(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(data[i:i + 100])
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return out


def test_removes_what_a_full_search_removes(spark):
    rng = random.Random(6)
    words = lambda n: " ".join(rng.choice("stone été river 日本 light walk".split()) + str(rng.randrange(900)) for _ in range(n))
    passages = [words(n) for n in (8, 14, 15, 25, 60)]
    texts = [" ".join(rng.choice([words(rng.randrange(1, 30)), rng.choice(passages)]) for _ in range(rng.randrange(1, 8))) for _ in range(150)]
    texts += [None, "", "a" * 99, "a" * 100, "b" * 1000, "ab" * 300, texts[3], texts[3][5:], texts[9][:-7] + "x", "q" * 101]
    rng.shuffle(texts)
    rows = [(i * 2, t) for i, t in enumerate(texts)]
    got = without_repeats(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(4)).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in got} == expected(rows) and len(got) == len(rows)


def test_repeated_rows_and_no_rows(spark):
    text = "".join(chr(97 + i % 26) + str(i) for i in range(60))
    got = without_repeats(spark.createDataFrame([(1, text, "")] * 3 + [(None, text[:110], "")], SCHEMA)).collect()
    assert sorted(r.n_removed for r in got) == [0, 110, len(text), len(text)]
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
