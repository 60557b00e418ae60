"""Counts against plain Python, and verdicts on made-up sources."""

import random
import re

from obsengine.llm.quality import judged

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_counts_and_verdicts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(700):
        words = [rng.choice("Öl hall river stone walk green paper light été 😀".split()) + str(rng.randrange(50)) for _ in range(rng.randrange(1, 90))]
        if i % 9 == 0:
            words = [w + "***" for w in words]
        if i % 11 == 0:
            words += words
        rows.append((i, re.sub("6 ", "6\n", " ".join(words)), "en", rng.choice(["a", "a", "a", "b", None]), "clash"))
    rows += [(900, None, None, None, ""), (901, "", "en", "a", ""), (902, "x\nx\n x\n\nx", "xx", "b", ""), (903, "w " * 30_000, "en", "a", "")]
    got = judged(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        if r.doc_id != 903:
            assert counts == expected(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed and r.n_symbols == 0)
    assert judged(spark.createDataFrame([], SCHEMA)).count() == 0
