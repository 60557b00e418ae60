"""Phrases whose words stand together more often than their parts suggest.

All runs of two to four words are counted whose every part is frequent too,
in two passes over the texts. A run is written as a pair: the run without its
last word (its prefix) and without its first (its suffix). The frequent runs
are then merged with those one word shorter, once sorted by prefix and once by
suffix. A merge hands on everything known of the shorter run, so after
the last one each phrase has the counts of the parts left and right of every
cut, and the counts of the phrases that extend it.

Tasks count within blocks of text first, so a word or phrase that fills a third
of all texts costs one row per block. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsengine.llm.tables import read_table, stored
from obsengine.llm.words import hash_words, mix, text_bytes, tidy, word_bounds

#: Least number of occurrences of a phrase.
LEAST = 30
#: Phrases returned per language.
TOP = 2000
SCALE = 2_000_000
#: Bytes of text counted at once.
BLOCK = 16 << 20
#: Bits of the largest filter of frequent pairs that tasks carry. A fuller filter lets more rare runs through to be counted.
FILTER_BITS = 28

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\v\f\r"]] = True
#: Letters in lower case, and a space for each byte that ends a piece.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[_BREAK] = 0x20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _joined(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash of the run of words that has this prefix and suffix."""
    return mix(prefix * _BASE + suffix)


class Block:
    """Words of some texts: hash with language, piece, text, and the bytes they are made of."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, salts: np.ndarray):
        self.data = _PLAIN[data]
        self.starts, self.ends, first = word_bounds(self.data, offsets)
        self.text = np.repeat(np.arange(len(salts)), np.diff(first))
        self.words = mix(self._hashes() ^ salts[self.text])
        piece = np.searchsorted(np.flatnonzero(_BREAK[data]), self.starts) + self.text
        #: Whether a word and the next one stand in the same piece.
        self.go_on = piece[1:] == piece[:-1]


    def _hashes(self, many: int = 1 << 16) -> np.ndarray:
        """Hashes of the words, some at a time, as each takes many times its size on the way."""
        found = np.zeros(len(self.starts), np.uint64)
        for i in range(0, len(found), many):
            a, b = self.starts[i:i + many], self.ends[i:i + many]
            found[i:i + many] = hash_words(self.data[a[0]:b[-1]], a - a[0], b - a[0], lower=False)
        return found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, list]]:
    """Texts in blocks of about `BLOCK` bytes, with the language of each text.

    No phrase crosses the end of a piece, so a longer text is cut there.
    """
    held, size = [], 0

    def cut() -> Iterator[tuple[Block, list]]:
        rows = pa.Table.from_batches(held).combine_chunks()
        data, offsets = text_bytes(rows["text"])
        salts, langs = rows["salt"].to_numpy().view(np.uint64), rows["lang"].to_pylist()
        a = 0
        while a < len(data):
            b = min(len(data), a + BLOCK)
            if b < len(data):
                ends = np.flatnonzero(_BREAK[data[a:b]])
                text_end = offsets[np.searchsorted(offsets, b, "right") - 1]
                b = max(a + int(ends[-1]) + 1 if len(ends) else 0, int(text_end))
                if b <= a:  # one piece fills the block: go on to its end
                    later = np.flatnonzero(_BREAK[data[a:]])
                    b = min(a + int(later[0]) + 1 if len(later) else len(data), int(offsets[np.searchsorted(offsets, a, "right")]))
            i, j = np.searchsorted(offsets, a, "right") - 1, np.searchsorted(offsets, b, "left")
            yield Block(data[a:b], np.clip(offsets[i:j + 1], a, b) - a, salts[i:j]), langs[i:j]
            a = b

    for batch in batches:
        held.append(batch)
        size += batch["text"].nbytes
        if size >= BLOCK:
            yield from cut()
            held, size = [], 0
    if held:
        yield from cut()


def _counted(key: np.ndarray, prefix: np.ndarray, suffix: np.ndarray) -> list[np.ndarray]:
    """Distinct runs of a block: prefix, suffix and count."""
    _, one, n = np.unique(key, return_index=True, return_counts=True)
    return [prefix[one].view(np.int64), suffix[one].view(np.int64), n]


def _short_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (with suffix 0) and pairs."""
    for block, _ in _blocks(batches):
        w, at = block.words, np.flatnonzero(block.go_on)
        for runs in (_counted(w, w, np.zeros_like(w)), _counted(_joined(w[at], w[at + 1]), w[at], w[at + 1])):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in runs], ["prefix", "suffix", "n"])


LONG_RUNS = "size int, prefix long, suffix long, n long, lang string, word string"


def _long_runs(frequent: np.ndarray, bits: int):
    """Counts of longer runs made of frequent pairs (size 3 and 4), the words in such pairs (1), and all words per language (0)."""
    empty = lambda n, kind: pa.nulls(n, kind)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["size", "prefix", "suffix", "n", "lang", "word"]
        for block, langs in _blocks(batches):
            w = block.words
            pair = _joined(w[:-1], w[1:])
            slot = pair >> np.uint64(64 - bits)
            known = block.go_on & ((frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            at = np.flatnonzero(known[:-1] & known[1:])
            three = _joined(pair[at], pair[at + 1])
            follows = np.flatnonzero(at[1:] == at[:-1] + 1)
            for size, runs in ((3, _counted(three, pair[at], pair[at + 1])),
                               (4, _counted(_joined(three[follows], three[follows + 1]), three[follows], three[follows + 1]))):
                k = len(runs[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(k, size, np.int32)), *map(pa.array, runs), empty(k, pa.string()), empty(k, pa.string())], names)
            inside = np.append(known, False) | np.append(False, known) if len(w) else np.zeros(0, bool)
            keys, one = np.unique(w[inside], return_index=True)
            one = np.flatnonzero(inside)[one]
            words = [block.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(block.starts[one].tolist(), block.ends[one].tolist())]
            k = len(keys)
            yield pa.RecordBatch.from_arrays([pa.array(np.ones(k, np.int32)), pa.array(keys.view(np.int64)), empty(k, pa.int64()), empty(k, pa.int64()),
                                              pa.array([langs[t] for t in block.text[one].tolist()], pa.string()), pa.array(words, pa.string())], names)
            totals: dict[str, int] = {}
            for lang, n in zip(langs, np.bincount(block.text, minlength=len(langs)).tolist()):
                totals[lang] = totals.get(lang, 0) + n
            k = len(totals)
            yield pa.RecordBatch.from_arrays([pa.array(np.zeros(k, np.int32)), empty(k, pa.int64()), empty(k, pa.int64()), pa.array(list(totals.values()), pa.int64()),
                                              pa.array(list(totals), pa.string()), empty(k, pa.string())], names)

    return read


def _frequent(runs: DataFrame, least: int, *keys: str) -> DataFrame:
    """Runs of words with at least `least` occurrences, and their hash `key`.

    Rows are dealt out before they are added up: the tasks have no equal ones left to combine.
    """
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prefix, suffix = (b[c].to_numpy().view(np.uint64) for c in ("prefix", "suffix"))
            key = np.where(suffix == 0, prefix, _joined(prefix, suffix)).view(np.int64)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(key)], [*b.schema.names, "key"])

    total = runs.repartition("prefix", "suffix").groupBy(*keys, "prefix", "suffix").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return total.mapInArrow(name, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in total.schema) + ", key long")


def _filter_of(pairs: DataFrame) -> tuple[np.ndarray, int]:
    """A bit table that holds the leading bits of every pair's hash, and their number."""
    bits = min(FILTER_BITS, max(15, (16 * pairs.count()).bit_length()))
    slot = F.expr(f"shiftrightunsigned(key, {64 - bits}) + 1")
    table = np.zeros(1 << bits - 3, np.uint8)
    for part, found in pairs.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect():
        table[(part - 1) * 4096:part * 4096] = np.frombuffer(found, np.uint8)
    return table, bits


def _extended(shorter: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs of words with what two merges with the runs one word shorter tell: text, and counts of the parts at each cut."""
    left = shorter.select(F.col("key").alias("prefix"), "lang", "first", F.col("n").alias("left_n"), "lefts").hint("merge")
    right = shorter.select(F.col("key").alias("suffix"), F.col("text").alias("rest"), F.col("n").alias("right_n"), "rights").hint("merge")
    return runs.join(left, "prefix").join(right, "suffix").select(
        "key", "prefix", "suffix", "lang", "first", F.concat_ws(" ", "first", "rest").alias("text"), "n",
        F.concat("lefts", F.array("left_n")).alias("lefts"), F.concat(F.array("right_n"), "rights").alias("rights"))


def _worst_cut(scale: int) -> Column:
    """Score, length of the first part and both counts at the cut with the lowest score."""
    a, wide = F.col("n").cast("decimal(19,0)"), lambda c: c.cast("decimal(19,0)")

    def at(cut: Column, i: Column) -> Column:
        score = F.call_function("div", a * F.lit(scale).cast("decimal(10,0)"), wide(cut["lefts"]) + wide(cut["rights"]))
        return F.struct(score.alias("score"), i.alias("k"), cut["lefts"].alias("l"), cut["rights"].alias("r"))

    return F.array_min(F.transform(F.arrays_zip("lefts", "rights"), at))


def phrases(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The `top` phrases of two to four words per language: lang, rank, phrase, a, l, r, n, score.

    `docs` has text and lang; a null text is empty and a null language `und`.
    Words end at spaces and tabs, phrases don't cross .,;:!? or line breaks,
    and A-Z count as lower case. `a` is the phrase's count, `l` and `r` those of
    the parts at its weakest cut, `score` is 2000000 a / (l + r) there, and `n` all
    words of the language. A phrase is left out where a longer one with at
    least 80 % of its count contains it. Ties go to the higher count, then by text.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("salt"))
    short = stored(_frequent(texts.mapInArrow(tidy(_short_runs), "prefix long, suffix long, n long"), least), "frequent-pairs")
    pairs = short.where("suffix <> 0")
    long = stored(texts.mapInArrow(tidy(_long_runs(*_filter_of(pairs))), LONG_RUNS), "longer-runs")
    longer = stored(_frequent(long.where("size > 2").select("size", "prefix", "suffix", "n"), least, "size"), "frequent-runs")

    names = long.where("size = 1").groupBy(F.col("prefix").alias("key")).agg(F.min("lang").alias("lang"), F.min("word").alias("text"))
    none = F.array().cast("array<long>")
    words = names.join(short.where("suffix = 0").select("key", "n").hint("merge"), "key").select(
        "key", "lang", F.col("text").alias("first"), "text", "n", none.alias("lefts"), none.alias("rights"))
    two = stored(_extended(words, pairs), "phrases")
    three = stored(_extended(two, longer.where("size = 3")), "phrases")
    found = two.unionByName(three).unionByName(_extended(three, longer.where("size = 4")))

    # A phrase inside one that is two words longer is also inside one in between, which is at least as frequent.
    above = longer.select(F.explode(F.array("prefix", "suffix")).alias("key"), "n").groupBy("key").agg(F.max("n").alias("above"))
    kept = (found.join(above.hint("merge"), "key", "left").where("above is null or 5 * above < 4 * n")
            .withColumn("cut", _worst_cut(SCALE)).select("key", "lang", F.col("text").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"))
    # The best of each share of a language first, so that no task ranks a whole language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod("key", F.lit(64))).orderBy(*best)
    few = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    totals = long.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, table_dir: str) -> DataFrame:
    """Collocations of each language of `documents`."""
    return phrases(read_table(spark, table_dir, "documents").select("text", "lang"))
