"""The whole way from raw rows to packed sequences. All texts are made up for the test."""

import random
from collections import defaultdict

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
CALM = [f"{a}{b}" for a in "river stone walk green paper light bread music garden window".split() for b in ("", "s", "ly", "er", "ing", "side", "like", "land")]
RUDE = "idiot stupid moron loser pathetic scum".split()


def write_tables(spark, folder, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_effect(spark, scratch, monkeypatch):
    rng = random.Random(8)
    calm = lambda n: [rng.choice(CALM) for _ in range(n)]
    rude = lambda: " ".join(calm(15) + [f"you {rng.choice(RUDE)} {rng.choice(RUDE)}" for _ in range(6)] + calm(15))
    texts = {i: " ".join(calm(60)) for i in range(150)} | {i: rude() for i in range(200, 300)}
    copy = calm(100)
    texts |= {400: " ".join(copy), 401: " ".join(copy), 402: " ".join(copy + calm(2)), 500: " ".join(calm(1500)),
              600: " ".join(calm(20)) + " anna.example@mail.example.org " + " ".join(calm(20)), 700: "", 701: None}
    rows = [(i, t, "en", None if i % 9 == 0 else "web" if i % 3 else "books", len(t or "")) for i, t in texts.items()]
    table_dir = write_tables(spark, scratch, rows, [(i, 1, int(i >= 200)) for i in texts if i < 300 and i % 4])

    steps = {}
    keep = corpus_pipeline.stored
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, name: steps.setdefault(name, keep(df, name)))
    pieces = corpus_pipeline.run(spark, table_dir).collect()
    polite, single, clean, drawn = [[(r.doc_id, r.text) for r in steps[f"corpus-{name}"].collect()] for name, _ in corpus_pipeline.STAGES[:-1]]

    assert {i for i, _ in polite} == {i for i in texts if not 200 <= i < 300}
    assert sorted(i for i, _ in single) == sorted(i for i in texts if not 200 <= i < 300 and i not in (401, 402))
    assert {i: t for i, t in clean if i != 600} == {i: texts[i] for i, _ in single if i != 600}
    assert dict(clean)[600] == texts[600].replace("anna.example@mail.example.org", "<email>")
    assert set(drawn) <= set(clean) and 0.6 * len(clean) < len(drawn) < 1.4 * len(clean)

    assert sum(p.piece == 0 for p in pieces) == len(drawn) and {p.doc_id for p in pieces} == {i for i, _ in drawn}
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024


def test_empty_tables_give_no_pieces(spark, scratch):
    assert corpus_pipeline.run(spark, write_tables(spark, scratch, [], [])).count() == 0
