"""Toxicity scores by a bidirectional gated recurrent network with attention pooling.

Every word is read as a word vector plus the mean of its character-trigram
vectors; longer runs of letters, as in scripts without spaces, are read in
pieces. The network reads windows of 32 words that overlap by 8; attention
pools the states of a window into its score, and a text scores as its most
toxic window. Training runs in numpy on a bounded sample of labelled texts;
scoring reads every window of every text inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.llm.tables import last_of_first, read_table, stored
from obsengine.llm.words import ONLY_LETTERS, blocks, text_bytes, tidy, word_bounds, word_hashes

WINDOW, STRIDE = 32, 24
#: Most different labelled texts of each class that training reads.
TRAINING_TEXTS = 1000
#: Most words with a vector of their own; others are known by their trigrams only.
VOCABULARY = 20_000
TRIGRAMS, WIDTH, STATE = 4096, 8, 8
THRESHOLD = 0.7
#: Most bytes of a word that is read whole, and about how many bytes the pieces of longer ones have.
LONGEST, PIECE = 40, 36


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each window's words (the number of words where it has none) and its text."""
    counts = np.diff(first)
    n = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1, 0)
    text = np.repeat(np.arange(len(counts)), n)
    place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    at = (first[text] + place * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(at < first[text + 1][:, None], at, first[-1]), text


def _in_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with spaces put into words of over `LONGEST` bytes, between characters."""
    starts, ends, _ = word_bounds(data, offsets)
    n = np.where(ends - starts > LONGEST, (ends - starts - 1) // PIECE, 0)
    if not n.any():
        return data, offsets
    cuts = np.repeat(starts - PIECE * (np.cumsum(n) - n), n) + PIECE * np.arange(1, n.sum() + 1)
    for _ in range(3):  # a character has at most three bytes after its first
        cuts -= data[cuts] >> 6 == 2
    return np.insert(data, cuts, 32), offsets + np.searchsorted(cuts, offsets)


class Words:
    """Distinct words of some texts: their hashes and trigrams, and where each stands."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data, offsets = _in_pieces(ONLY_LETTERS[data], offsets)
        hashes, self.first = word_hashes(data, offsets, lower=True)
        starts, ends, _ = word_bounds(data, offsets)
        self.hashes, one, self.index = np.unique(hashes, return_index=True, return_inverse=True)
        starts, lengths = starts[one], ends[one] - starts[one]
        low = np.append(np.where((data >= 65) & (data <= 90), data + 32, data), [32, 32]).astype(np.int64)
        self.owner = np.repeat(np.arange(len(one)), lengths)
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(len(self.owner))
        before = np.where(at > np.repeat(starts, lengths), low[at - 1], 32)
        self.trigrams = (before * 961 + low[at] * 31 + low[at + 1]) * 2654435761 % (1 << 32) >> 20
        self.lengths = np.maximum(lengths, 1).astype(np.float32)
        self.begins = np.cumsum(lengths) - lengths

    def only(self, rows: np.ndarray) -> "Words":
        """The given distinct words alone, without their places."""
        part = object.__new__(Words)
        part.hashes, part.lengths = self.hashes[rows], self.lengths[rows]
        n = part.lengths.astype(np.int64)
        part.owner = np.repeat(np.arange(len(rows)), n)
        part.trigrams = self.trigrams[np.repeat(self.begins[rows] - np.cumsum(n) + n, n) + np.arange(len(part.owner))]
        return part


class Network:
    """Weights of the network; `p` maps names to arrays."""

    def __init__(self, vocabulary: np.ndarray, hints: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        near = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.vocabulary = vocabulary
        words = near(len(vocabulary) + 1, WIDTH) * 0.1
        words[:-1, 0] = hints
        self.p = {"words": words, "trigrams": near(TRIGRAMS, WIDTH) * 0.1, "attention": near(2 * STATE), "out": near(2 * STATE), "bias": np.full(1, -1, np.float32)}
        for d in "fb":
            self.p |= {f"W{d}": near(WIDTH, 3 * STATE), f"U{d}": near(STATE, 3 * STATE), f"c{d}": np.zeros(3 * STATE, np.float32)}

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Row of `words` for each hash; the last row stands for unknown words."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def inputs(self, words: Words) -> np.ndarray:
        """Vector of each distinct word, and zeros for a missing one."""
        x = np.zeros((len(words.hashes) + 1, WIDTH), np.float32)
        if len(words.hashes):
            for k in range(WIDTH):
                x[:-1, k] = np.bincount(words.owner, self.p["trigrams"][words.trigrams, k], len(words.hashes)) / words.lengths
            x[:-1] += self.p["words"][self.rows(words.hashes)]
        return x

    def forward(self, x: np.ndarray, at: np.ndarray, keep: bool = False):
        """Logit of each window; `at` has the row of `x` of its words, the last row where it has none."""
        p, n = self.p, len(at)
        states, trace = np.empty((2, WINDOW, n, STATE), np.float32), {}
        for k, d in enumerate("fb"):
            gates_in, h = x @ p[f"W{d}"] + p[f"c{d}"], np.zeros((n, STATE), np.float32)
            for t in range(WINDOW) if d == "f" else range(WINDOW - 1, -1, -1):
                a, u = gates_in[at[:, t]], h @ p[f"U{d}"]
                zr = _sigmoid(a[:, :2 * STATE] + u[:, :2 * STATE])
                z, r = zr[:, :STATE], zr[:, STATE:]
                new = np.tanh(a[:, 2 * STATE:] + r * u[:, 2 * STATE:])
                if keep:
                    trace[d, t] = (h, z, r, new, u[:, 2 * STATE:])
                h = h + z * (new - h)
                states[k, t] = h
        both = np.concatenate([states[0], states[1]], axis=2)
        weight = both @ p["attention"]
        weight[at.T == len(x) - 1] = -1e9
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnk->nk", weight, both)
        logit = pooled @ p["out"] + p["bias"]
        return (logit, both, weight, pooled, trace) if keep else logit

    def gradients(self, words: Words, at: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over windows."""
        p, x = self.p, self.inputs(words)
        logit, both, weight, pooled, trace = self.forward(x, at, keep=True)
        g = {k: np.zeros_like(v) for k, v in p.items()}
        error = ((_sigmoid(logit) - target) / len(at)).astype(np.float32)
        g["bias"][:] = error.sum()
        g["out"][:] = error @ pooled
        to_pooled = error[:, None] * p["out"]
        to_weight = weight * (np.einsum("tnk,nk->tn", both, to_pooled) - (pooled * to_pooled).sum(1))
        g["attention"][:] = np.einsum("tn,tnk->k", to_weight, both)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * p["attention"]
        to_x = np.zeros_like(x)
        for k, d in enumerate("fb"):
            back, to_gates = np.zeros((len(at), STATE), np.float32), np.zeros((len(x), 3 * STATE), np.float32)
            for t in range(WINDOW - 1, -1, -1) if d == "f" else range(WINDOW):
                h, z, r, new, u = trace[d, t]
                back = back + to_states[t][:, k * STATE:(k + 1) * STATE]
                to_new = back * z * (1 - new * new)
                to_z, to_r = back * (new - h) * z * (1 - z), to_new * u * r * (1 - r)
                to_u = np.concatenate([to_z, to_r, to_new * r], 1)
                g[f"U{d}"] += h.T @ to_u
                np.add.at(to_gates, at[:, t], np.concatenate([to_z, to_r, to_new], 1))
                back = back * (1 - z) + to_u @ p[f"U{d}"].T
            to_gates[-1] = 0
            g[f"W{d}"] += x.T @ to_gates
            g[f"c{d}"] += to_gates.sum(0)
            to_x += to_gates @ p[f"W{d}"].T
        np.add.at(g["words"], self.rows(words.hashes), to_x[:-1])
        share = to_x[:-1] / words.lengths[:, None]
        for k in range(WIDTH):
            g["trigrams"][:, k] = np.bincount(words.trigrams, share[words.owner, k], TRIGRAMS)
        return g


def _subset(words: Words, at: np.ndarray) -> np.ndarray:
    """Rows of distinct words for positions in the texts."""
    return np.append(words.index, len(words.hashes))[at]


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 160, batch: int = 256) -> tuple[Network, tuple[float, float]]:
    """Fit the network on labelled texts; also returns slope and shift that turn a top logit into a probability.

    A toxic text teaches by the window that looks most toxic so far, a clean
    one by random windows and by its most toxic-looking ones.
    """
    rng = np.random.default_rng(11)
    words = Words(*text_bytes(texts))
    owner = np.repeat(np.arange(len(toxic)), np.diff(words.first))
    seen = np.unique(words.index * len(toxic) + owner)
    found, by = np.divmod(seen, max(1, len(toxic)))
    bad = np.bincount(found, toxic[by], len(words.hashes))
    good = np.bincount(found, 1 - toxic[by], len(words.hashes))
    own = np.flatnonzero(bad + good >= 3)
    own = np.sort(own[np.argsort(-(bad + good)[own], kind="stable")[:VOCABULARY]])
    odds = np.log((bad[own] + 0.5) / (toxic.sum() + 1)) - np.log((good[own] + 0.5) / ((1 - toxic).sum() + 1))
    net = Network(words.hashes[own], np.clip(odds / 3, -1.5, 1.5).astype(np.float32))
    at, text = _windows(words.first)
    at = _subset(words, at)
    if not len(at) or toxic.min() == toxic.max():
        return net, (1.0, 0.0)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    begins = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    labels = toxic[text[begins]]

    def tops() -> tuple[np.ndarray, np.ndarray]:
        x = net.inputs(words)
        score = np.concatenate([net.forward(x, at[i:i + 4096]) for i in range(0, len(at), 4096)])
        order = np.lexsort((-score, text))
        return score, order[begins]

    for step in range(steps):
        if step % 80 == 0:
            score, top = tops()
            hard = np.flatnonzero(toxic[text] == 0)
            hard = hard[np.argsort(-score[hard])[:4 * batch]]
            clean = np.flatnonzero(toxic[text] == 0)
        chosen = np.concatenate([rng.choice(top[labels == 1], batch // 2), rng.choice(hard, batch // 4), rng.choice(clean, batch // 4)])
        used, places = np.unique(at[chosen], return_inverse=True)
        places = places.reshape(len(chosen), WINDOW)
        if used[-1] == len(words.hashes):
            used = used[:-1]
        grads = net.gradients(words.only(used), places, toxic[text[chosen]])
        rate = 0.02 * (1 - step / steps) + 0.001
        for k, g in grads.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            net.p[k] -= rate * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(v / (1 - 0.99 ** (step + 1))) + 1e-7)
    score, top = tops()
    top, slope, shift = score[top].astype(float), 1.0, 0.0
    for _ in range(300):
        error = _sigmoid(slope * top + shift) - labels
        slope, shift = slope - 0.1 * float((error * top).mean()), shift - 0.3 * float(error.mean())
    return net, (max(slope, 1e-3), shift)


def text_scores(net: Network, calibration: tuple[float, float], texts: pa.Array) -> np.ndarray:
    """Toxicity of each text, 0 to 1; a text without letters scores 0."""
    data, offsets = text_bytes(texts)
    scores = np.zeros(len(offsets) - 1)
    for i, j in blocks(offsets):
        words = Words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        at, text = _windows(words.first)
        if len(at):
            x = net.inputs(words)
            logit = np.concatenate([net.forward(x, _subset(words, at[k:k + 2048])) for k in range(0, len(at), 2048)])
            top = np.full(j - i, -np.inf)
            np.maximum.at(top, text, logit)
            scores[i:j] = np.where(np.isfinite(top), _sigmoid(calibration[0] * top + calibration[1]), 0)
    return scores


def text_key() -> Column:
    """What labelled texts are ordered by for the training sample."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def with_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """All rows and columns of `docs` with a column `toxicity` (0 to 1), learnt from `labelled` (text, toxic).

    Null and empty texts, and texts without letters, score 0. Without labelled
    texts of both classes the scores carry no information. If `labelled` is a
    join, a column `key` made by `text_key` before it spares moving the texts. A column
    `toxicity` that `docs` has already is replaced.
    """
    if "key" not in labelled.columns:
        labelled = labelled.withColumn("key", text_key())
    rows = labelled.where("toxic is not null").select("key", F.coalesce("text", F.lit("")).alias("text"), (F.col("toxic") > 0).cast("int").alias("toxic"))
    order = F.col("key")
    keys = stored(rows.select("toxic", "key"), "toxicity-keys")
    # Copies of a text count once, so none crowds out the others of its class.
    bad, good = (F.lit(last_of_first(keys.where(F.col("toxic") == c), TRAINING_TEXTS)).cast("long") for c in (1, 0))
    sample = (rows.where(order <= F.greatest(bad, good)).where(order <= F.when(F.col("toxic") == 1, bad).otherwise(good))
              .distinct().orderBy(F.desc("toxic"), order).drop("key").toArrow())
    toxic = sample["toxic"].to_numpy().astype(np.int64)
    net, (slope, shift) = train(sample["text"], toxic) if len(toxic) else (Network(np.zeros(0, np.uint64), np.zeros(0, np.float32)), (1.0, 0.0))
    if 0 < toxic.sum() < len(toxic):
        # The sample holds more toxic texts than the labelled rows do.
        share = keys.agg(F.avg("toxic")).first()[0]
        shift += float(np.log(share / (1 - share)) - np.log(toxic.mean() / (1 - toxic.mean())))
    calibration = slope, shift

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(text_scores(net, calibration, batch["text"]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    schema = docs.select("*", F.lit(0.0).cast("double").alias("toxicity")).schema
    return docs.mapInArrow(tidy(score), schema)


def _labelled(spark: SparkSession, table_dir: str) -> DataFrame:
    """Labelled documents that are not held out, with the key of each text."""
    labels = read_table(spark, table_dir, "labels").select("doc_id", "toxic").where(f"not ({HELD_OUT})")
    return read_table(spark, table_dir, "documents").select("doc_id", "text", text_key().alias("key")).join(labels, "doc_id")


#: Documents whose labels are kept for measuring.
HELD_OUT = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, false)"


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score and verdict of every row of `documents`; a third of the labels is held out."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return with_toxicity(docs, _labelled(spark, table_dir)).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The rows of `docs` that are not predicted to be toxic, with their columns."""
    columns = docs.columns
    return with_toxicity(docs, _labelled(spark, table_dir)).where(F.col("toxicity") < THRESHOLD).select(*columns)
