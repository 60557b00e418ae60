"""Personal data against plain Python patterns; all texts are made up for the test."""

import hashlib
import random
import re

from obsengine.llm.pii import KINDS, redacted, with_personal_data

SCHEMA = "doc_id long, text string, n_chars long, pii_spans string"


def luhn(value):
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def expected(text):
    n = lambda s: sum(c in "0123456789" for c in s)
    tests = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= n(s) <= 19 and luhn(s)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= n(s) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(tests) for m in re.finditer(p, text or "") if ok(m.group()))


def made_up_texts():
    rng = random.Random(3)
    parts = ["a.b@c.de", "x@y", "@", "..", ".", " ", "-", "+1 (555) 010-9999", "+49", "1.2.3.4", "256.1.1.1", "4111 1111-1111 1111", "4111111111111111",
             "é", "😀", "﷐", "77", "(", "5500005555555559", 'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0ffeeddcc"', "Version 2.0.", "word", "\n", "%", "000000000001.2.3.4.5.6.7.8"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(400)]
    return texts + [None, "", "a" * 200_000, "1 " * 5000, "9" * 50_000, "x@a" + ".b" * 5000, "a@b.c_d@e.f..g@h.i"]


def test_validated_kinds_equal_plain_patterns(spark):
    rows = [(i, t, len(t or ""), "clash") for i, t in enumerate(made_up_texts())]
    got = with_personal_data(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [(s.start, s.kind, s.end) for s in r.pii_spans if s.kind < 4] == expected(r.text), r.text
        assert all(r.text[s.start:s.end] == s.value or s.kind in (0, 2) for s in r.pii_spans)


def test_trees_add_secrets_and_leave_plain_text(spark):
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'word token = "{key(i)}" more', 0, "") for i in range(60)]
    rows += [(100 + i, f"under the licence version {i}.0.{i} and 20{i}-01-01 or so", 0, "") for i in range(10, 70)]
    rows += [(200 + i, f"write to me{i}@mail.example.com or call +1 (555) 010-{1000 + i}", 0, "") for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: [KINDS[s.kind] for s in r.pii_spans] for r in with_personal_data(docs).collect()}
    assert all(found[i] == ["secret"] for i in range(60))
    assert all(found[i] == [] for i in range(110, 170))
    clean = {r.doc_id: r.text for r in redacted(spark, docs, "").collect()}
    assert clean[0] == 'word token = "<secret>" more' and clean[200] == "write to <email> or call <phone>"
    assert redacted(spark, docs, "").columns == docs.columns


def test_secrets_deep_inside_texts_are_found(spark):
    rng = random.Random(9)
    prose = lambda: " ".join(rng.choice("river stone under cloud 2024 walk page 17".split()) for _ in range(rng.randrange(0, 400)))
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'{prose()} api_key = "{key(i)}" {prose()}' if i % 8 == 0 else f"{prose()} version {key(i)} {prose()} 1{i:03d}-555-0100", 0, "") for i in range(160)]
    found = {r.doc_id: [s.value for s in r.pii_spans if KINDS[s.kind] == "secret"] for r in with_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: [key(i)] if i % 8 == 0 else [] for i in range(160)}


def test_no_rows(spark):
    assert with_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
