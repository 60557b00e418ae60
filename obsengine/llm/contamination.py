"""Passages of test items inside training texts, found through a positional index.

The index lists where each word stands: text, position. It is written in one
pass over the texts, and holds the words that occur in test items, sorted by
word in every file, so a lookup reads only the parts with its words.

A window of ten words of an item is looked up by its two rarest words. Each
place of one of them says where the item would have to begin; where both lists
agree, the other words of the item are looked up at their places as well.
Where the two lists agree but for a few words, the texts are near each other.

All of it consists of Spark SQL expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsengine.llm.tables import read_table, small, stored
from obsengine.operators.ordering import number_rows

#: Words of an item that must follow each other in a text.
WINDOW = 10
#: Words that may be missing or added between the two rarest of a window in a near match.
SLOP = 3
#: Letters, digits and everything beyond ASCII make up words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
#: Stands behind the last word of every text. No word equals it, and it sorts before all of them.
END = "."
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def _lower(word: str) -> Column:
    """The word with A-Z in lower case; other letters stay."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def _item_words(items: DataFrame) -> DataFrame:
    """One row per word of each item: item (a number of its own), item_id, size, at, word."""
    rows = items.select(F.monotonically_increasing_id().alias("item"), "item_id", _words("text").alias("words"))
    return rows.select("item", "item_id", F.size("words").alias("size"), F.posexplode("words").alias("at", "word")).withColumn("word", _lower("word"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Places (row, pos, term) of the words in `terms` (word, term) in all texts.

    `row` numbers the rows of `docs`. Behind each text's last word stands the
    term 0, which carries the doc_id.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    places = rows.select("row", "doc_id", F.posexplode(F.array_append(_words("text"), F.lit(END))).alias("pos", "word")).withColumn("word", _lower("word"))
    found = places.join(small(terms), "word").select("term", "row", "pos", F.when(F.col("term") == 0, F.col("doc_id")).alias("doc_id"))
    return stored(found.sortWithinPartitions("term", "row", "pos"), "positional-index")


def _rarest_pairs(words: DataFrame, uses: DataFrame) -> DataFrame:
    """The two rarest words of every window: item, term_1, at_1, term_2, at_2.

    Windows with a word that no text has are left out. A window of one word has it twice.
    """
    first, last = F.greatest(F.col("at") - (WINDOW - 1), F.lit(0)), F.least(F.col("at"), F.greatest(F.col("size") - WINDOW, F.lit(0)))
    rows = words.join(uses, "term", "left").select("item", F.explode(F.sequence(first, last)).alias("window"),
                                                   F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "term", "at").alias("w"))
    ranked = rows.groupBy("item", "window").agg(F.sort_array(F.collect_list("w")).alias("w")).where("w[0].uses > 0")
    one, two = F.col("w")[0], F.coalesce(F.get("w", F.lit(1)), F.col("w")[0])
    return ranked.select("item", one["term"].alias("term_1"), one["at"].alias("at_1"), two["term"].alias("term_2"), two["at"].alias("at_2")).distinct()


def _alignments(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Where the places of both words of a pair agree on where the item begins in a text, but for `SLOP` words: item, row, begins, off.

    Places are compared within short stretches of a text, so words that are frequent in a long text don't all meet.
    """
    key, width = ["item", "at_1", "at_2"], SLOP + 1
    places = lambda k: index.select(F.col("term").alias(f"term_{k}"), "row", "pos").join(pairs, f"term_{k}").select(
        *key, "row", (F.col("pos") - F.col(f"at_{k}")).alias(f"begins_{k}"))
    stretch = F.floor(F.col("begins_1") / width)
    one = places(1).withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    two = places(2).withColumn("stretch", F.floor(F.col("begins_2") / width))
    off = F.abs(F.col("begins_1") - F.col("begins_2"))
    return one.join(two, [*key, "row", "stretch"]).where(off <= SLOP).select("item", "row", F.col("begins_1").alias("begins"), off.alias("off")).distinct()


def find_items(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Look up all `items` (item_id, text) in all `docs` (doc_id, text).

    Returns three tables. Texts: row, doc_id, n_words. Exact matches: row,
    item_id, start, end (words of the text, end exclusive), one per longest run
    of an item's words that holds a window. Near matches: row, item_id, also
    where there is an exact one. An item of fewer than `WINDOW` words is one
    window, one without words matches nothing. Null texts have no words.
    Repeated rows and ids are rows and items of their own.
    """
    spark = docs.sparkSession
    words = stored(_item_words(items), "item-words")
    vocabulary = words.select("word").union(spark.range(1).select(F.lit(END))).distinct()
    terms = stored(number_rows(vocabulary, ["word"], "term").select("word", F.col("term").cast("int").alias("term")), "terms")
    words = stored(words.join(terms, "word").drop("word"), "item-terms")
    index = build_index(docs, terms)

    uses = index.where("term > 0").groupBy("term").agg(F.count("*").alias("uses"))
    pairs = stored(_rarest_pairs(words, uses), "rarest-words")
    near = stored(_alignments(index, small(pairs)), "alignments")

    whole = near.where("off = 0").select("item", "row", "begins").distinct()
    asked = whole.join(words, "item").select("item", "item_id", "size", "row", "begins", "at", "term", (F.col("begins") + F.col("at")).alias("pos"))
    around = index.where("term > 0").join(small(stored(whole.select("row").distinct(), "matched-texts")), "row", "left_semi").select("row", "pos", "term")
    in_place = asked.join(around, ["row", "pos", "term"])
    run = F.col("at") - F.row_number().over(Window.partitionBy("row", "item", "begins").orderBy("at"))
    exact = (in_place.withColumn("run", run).groupBy("row", "item", "begins", "run")
             .agg(F.first("item_id").alias("item_id"), F.min("pos").alias("start"), (F.max("pos") + 1).alias("end"), F.first("size").alias("size"))
             .where(F.col("end") - F.col("start") >= F.least(F.col("size"), F.lit(WINDOW))).select("row", "item_id", "start", "end"))
    texts = index.where("term = 0").select("row", "doc_id", F.col("pos").cast("long").alias("n_words"))
    names = words.select("item", "item_id").distinct()
    return texts, stored(exact, "exact-matches"), near.select("row", "item").distinct().join(names, "item").select("row", "item_id")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, n_words, n_hit (words inside any window of an item), items (sorted ids as text), n_near (items near by).

    Items without an id count as hits but are not listed.
    """
    texts, exact, near = find_items(docs, items)
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("end") - F.greatest(F.col("start"), F.coalesce("before", F.lit(0))), F.lit(0))
    hits = exact.withColumn("before", before).groupBy("row").agg(
        F.sum(new).alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    close = near.groupBy("row").agg(F.countDistinct("item_id").alias("n_near"))
    return texts.join(hits, "row", "left").join(close, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"))


def document_contamination(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which `documents` hold passages of `benchmark` items, and how many of their words these cover."""
    found = contamination(*(read_table(spark, table_dir, name) for name in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")
