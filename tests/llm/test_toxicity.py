"""The network learns made-up insults and finds them in one window of a long text."""

import random

from pyspark.sql import functions as F

from obsengine.llm.toxicity import TRAINING_TEXTS, with_toxicity

SCHEMA = "doc_id long, text string, toxic int, toxicity string"


def made_up(n, length, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice("river stone under cloud walk green seven paper light music".split()) for _ in range(rng.randrange(5, length))]
        if i % 2:
            for _ in range(2):
                words[rng.randrange(len(words))] = rng.choice(["Zorgface!", "blartwit", "GRUMPLOOF"])
        rows.append((i, " ".join(words), i % 2, "clash"))
    return rows


def test_held_out_accuracy_and_odd_texts(spark):
    labelled = spark.createDataFrame(made_up(300, 60, 1), SCHEMA)
    fresh = made_up(200, 900, 2)
    odd = [(1000, None, 0, ""), (1001, "", 0, ""), (1002, "12 34 !!", 0, ""), (1003, "x" * 100_000, 0, "")]
    got = with_toxicity(spark.createDataFrame(fresh + odd, SCHEMA).repartition(3), labelled).collect()
    assert len(got) == 204 and all(0 <= r.toxicity <= 1 for r in got)
    right = sum((r.toxicity >= 0.7) == bool(r.toxic) for r in got if r.doc_id < 1000)
    assert right >= 190
    assert all(r.toxicity == 0 for r in got if 1000 <= r.doc_id < 1003)
    assert with_toxicity(labelled.limit(0), labelled.limit(0)).count() == 0


def test_insults_deep_in_texts_without_spaces_are_found(spark):
    # Made-up strings of characters; the insult has no meaning.
    rng = random.Random(4)
    rows = []
    for i in range(700):
        text = "".join(rng.choice("山川石雲道緑七紙光音水木、。") for _ in range(rng.randrange(60, 300)))
        at = rng.randrange(30, len(text))
        rows.append((i, text[:at] + "鬱龘齉爨" * (i % 2) + text[at:], i % 2, ""))
    got = with_toxicity(spark.createDataFrame(rows[500:], SCHEMA), spark.createDataFrame(rows[:500], SCHEMA)).collect()
    assert sum((r.toxicity >= 0.7) == bool(r.toxic) for r in got) >= 180


def test_copies_of_a_text_do_not_crowd_out_others(spark):
    # Made-up texts; the copied ones come first in the order in which texts are sampled.
    labelled = spark.createDataFrame(made_up(300, 60, 5), SCHEMA)
    least = {r.toxic: r.least for r in labelled.groupBy("toxic").agg(F.min(F.xxhash64("text")).alias("least")).collect()}
    tried = spark.range(200_000).select(F.format_string("cloud %d", "id").alias("text"))
    early = tried.orderBy(F.xxhash64("text")).limit(2).withColumn("key", F.xxhash64("text")).collect()
    assert all(r.key < min(least.values()) for r in early)
    copies = [(k, early[k % 2].text, k % 2, "") for k in range(2 * TRAINING_TEXTS)]
    fresh = made_up(200, 300, 6)
    got = with_toxicity(spark.createDataFrame(fresh, SCHEMA), labelled.union(spark.createDataFrame(copies, SCHEMA))).collect()
    assert sum((r.toxicity >= 0.7) == bool(r.toxic) for r in got) >= 180
