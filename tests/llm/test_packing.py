"""Packing against plain tokenization and a plain best fit."""

import os
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from obsengine.llm.packing import packed, plan, tokenizer_path, tokens

TEXTS = st.lists(st.lists(st.sampled_from(list("ab é日 \n\t\r\x0b\xa0 \x85\x1c.'s1-Z😀<|>") + ["<|endoftext|>"]), max_size=30).map("".join), max_size=8)


@cache
def plain():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_ids_equal_plain_tokenization(texts):
    got = tokens(tokenizer_path()).encode_all(pa.array(texts, pa.large_string()))
    assert [x.tolist() for x in got] == [e.ids for e in plain().encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=1000, deadline=None)
@example({7: 18, 3: 5, 2: 28})
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 40)))
def test_plan_places_every_piece_without_gaps(counts):
    filled, ranks = {}, Counter()
    for length, rank, number, first, offset in plan(counts, 20):
        ranks.update((length, r) for r in range(rank, rank + number))
        for s in range(first, first + number):
            filled.setdefault(s, []).append((offset, length))
    assert ranks == Counter((length, r) for length, n in counts.items() for r in range(n))
    for own in filled.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 20
    # No more sequences than plain best fit needs.
    free = []
    for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        fit = min((f for f in free if f >= length), default=None)
        if fit is not None:
            free.remove(fit)
        free.append((fit if fit is not None else 20) - length)
    assert len(filled) <= len(free)


def test_pieces_cover_every_text(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["alpha", "beta", "x", "12"]) for _ in range(rng.choice([1, 5, 300, 1500, 6000]))) for _ in range(80)]
    texts += [None, "", "a", "a", " two  spaces\n\n x", "one <|endoftext|> two<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    rows = packed(docs, tokenizer_path()).collect()
    coder = plain()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in enumerate(texts):
        ids, at = np.array(coder.encode(t or "", add_special_tokens=False).ids + [2], "<u4"), 0
        for k, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(ids[at:at + r.length].tobytes()))
            assert r.length == 1024 or k == 0
            at += r.length
        assert at == len(ids)
    for own in by_sequence.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(own), sorted(own)[1:] + [(sum(n for _, n in own), 0)])) and sum(n for _, n in own) <= 1024
    assert packed(docs.limit(0), tokenizer_path()).count() == 0
