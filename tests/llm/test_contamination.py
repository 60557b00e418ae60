"""Passages of items in texts against a plain search through all windows."""

import hashlib
import random
import re

import pytest

from obsengine.llm import contamination as C


def _words(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def _plain(docs, items):
    windows = {}
    for item_id, text in items:
        w = _words(text)
        for i in range(max(1, len(w) - C.WINDOW + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + C.WINDOW]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        w, hit, found = _words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out.append((-1 if doc_id is None else doc_id, len(w), len(hit), sorted(found)))
    return sorted(out)


def _found(spark, docs, items):
    got = C.contamination(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect())


def test_generated_texts(spark):
    rng = random.Random(8)
    words = ["the", "The", "of", "ñu", "É", "x1", "end", "is", "über", "rare", "b"]
    text = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", ",", "-", "\n"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 9, 10, 11, 25, 40]))) for i in range(25)] + [(90, ""), (91, None), (5, text(12)), (92, "unheard of words " * 5)]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)]
    for i in range(60, 110):  # passages cut from items, some of them too short to count
        source = _words(rng.choice(items)[1])
        a = rng.randint(0, max(0, len(source) - 8))
        docs.append((i, f"{text(5)} {' '.join(source[a:a + rng.randint(8, 20)]).upper()} {text(5)}"))
    docs += [(110, None), (110, items[3][1]), (None, items[3][1]), (111, (items[6][1] + " ") * 300)]
    want = _plain(docs, items)
    assert _found(spark, docs, items) == want and sum(r[2] > 0 for r in want) > 30


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_tables(spark, folder, request):
    table_dir = request.getfixturevalue(folder)
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{table_dir}/{name}.parquet").select(key, "text").collect()]
    want = [(d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0) for d, n, h, i in _plain(read("documents", "doc_id"), read("benchmark", "item_id"))]
    got = C.document_contamination(spark, table_dir).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(want)
    assert any(r.contaminated for r in got) and all(r.n_near >= r.n_items for r in got)


def test_near_matches_allow_a_few_other_words_between(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = [(1, item.replace("epsilon", "some other word")), (2, item.replace("epsilon", "very many and quite different words")), (3, item), (4, "alpha kappa")]
    # All other words are frequent, so the two rarest are the outer ones.
    docs += [(n, " ".join(item.split()[1:-1])) for n in range(10, 20)]
    found = C.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    got = {r.doc_id: (r.n_hit, r.n_near) for r in found.where("doc_id < 10").collect()}
    assert got == {1: (0, 1), 2: (0, 0), 3: (10, 1), 4: (0, 0)}


def test_empty_tables(spark):
    assert _found(spark, [], [(1, "a b")]) == []
    assert _found(spark, [(1, "a b")], []) == [(1, 2, 0, [])]


def test_no_python_on_the_way_of_the_texts(spark, tables):
    plan = C.document_contamination(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
