"""Personal data in texts: validated formats, and spans that boosted trees select.

Everything on the way of a row is a Spark SQL expression. Patterns propose
spans, with overlaps and far too many. Those of four kinds that pass their
format's test (address parts, check digit, number of digits) are always kept.
For the rest, gradient-boosted trees weigh format and context; the trees run
as nested CASE expressions. They learn from the rows themselves: candidates
that pass a format's test are examples, candidates that fail all of them are
counter-examples, and the tests' results are no features.

Positions are code points, ends exclusive. Patterns use only simple repeats of
character classes, so very long runs neither backtrack nor use up the stack.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.llm.tables import read_table, stored

#: Kinds in the order in which spans of one start are listed.
KINDS = ["email", "ip", "card", "phone", "secret", "number"]
#: Most candidates that the trees learn from.
TRAINING_SPANS = 20_000
#: Least share of right spans among selected ones, measured on the candidates of all texts.
PRECISION = 0.98

# A separator that a pattern must not cross is replaced by this noncharacter, so lengths stay.
_BAR = "\ufdd0"
_LOCAL = rf"[A-Za-z0-9._%+\-{_BAR}]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9][0-9\x20-]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SECRET = r"(?:\G|(?<![A-Za-z0-9_/+-]))[A-Za-z0-9_/+-]{16,}+"
NUMBER = r"(?:\G|(?<![0-9]))[0-9][0-9\x20./-]{6,}+"


def _found(text: Column, pattern: str, kind: int) -> Column:
    """Matches of a pattern from left to right, as an array of (start, kind, end, value)."""
    row = "array<struct<start:int,kind:int,end:int,value:string>>"
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(row).alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(pair["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    return F.aggregate(pairs, first, step, lambda done: done["spans"])


def _count(value: Column, letters: str) -> Column:
    """Characters of `value` that belong to a character class."""
    return F.length(F.regexp_replace(value, f"[^{letters}]", ""))


def _luhn(value: Column) -> Column:
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "(?!^)(?!$)")
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0


def _base(text: Column) -> Column:
    """Spans of the four validated kinds."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    clean = F.regexp_replace(text, _BAR, "?")
    # Dots that end a host name, and separators without a digit on both sides, end a match.
    emails = F.regexp_replace(clean, r"\.(?![A-Za-z0-9-])", _BAR)
    cards = F.regexp_replace(clean, r"(?<![0-9])[\x20-]|[\x20-](?![0-9])", _BAR)
    digits = lambda s: _count(s["value"], "0-9")
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return F.concat(
        F.when(F.contains(text, F.lit("@")), _found(emails, EMAIL, 0)).otherwise(none),
        F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(_found(text, IP, 1), lambda s: s["value"].rlike(rf"^{part}\.{part}\.{part}\.{part}$"))).otherwise(none),
        F.when(text.rlike("[0-9]"), F.filter(_found(cards, CARD, 2), lambda s: F.when(digits(s).between(14, 19), _luhn(s["value"])).otherwise(False))).otherwise(none),
        F.when(F.contains(text, F.lit("+")), F.filter(_found(text, PHONE, 3), lambda s: digits(s).between(10, 15))).otherwise(none))


def _candidates(text: Column) -> Column:
    """Spans that may hold other personal data: long codes and long numbers, overlaps included."""
    return F.filter(F.concat(_found(text, SECRET, 4), _found(text, NUMBER, 5)), lambda s: s["value"].rlike("[0-9]"))


def _features(span: Column, text: Column) -> dict[str, Column]:
    """Format and context of a span; none tells whether a format's test passed."""
    value, before = span["value"], F.lower(F.substring(text, F.greatest(span["start"] - 15, F.lit(0)) + 1, F.least(span["start"], F.lit(15))))
    yes = lambda c: c.cast("double")
    return {
        "length": F.length(value).cast("double"), "digits": _count(value, "0-9").cast("double"),
        "letters": _count(value, "A-Za-z").cast("double"), "hex": yes(value.rlike("^[0-9a-fA-F]+$")),
        "breaks": _count(value, r"\x20./-").cast("double"), "dots": _count(value, ".").cast("double"),
        "assigned": yes(before.rlike(r"[=:]\s*[\"']?$")), "named": yes(before.rlike("token|key|secret|passw|bearer|auth")),
        "version": yes(before.rlike("version|release|isbn|page|http")), "plus": yes(before.rlike(r"\+$|\+[0-9 (]+$")),
    }


FEATURES = ["length", "digits", "letters", "hex", "breaks", "dots", "assigned", "named", "version", "plus"]


def _tree(lines: list[str]) -> tuple | float:
    """One decision tree from the lines in which Spark prints it: (feature, limit, low side, high side) or a value."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return float(line.split()[1])
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines)
    lines.pop(0)  # the matching Else
    return FEATURES[int(feature)], float(limit), low, _tree(lines)


def _value(tree: tuple | float, f: Column) -> Column:
    """A tree's value for a struct of features, as nested CASE expressions."""
    if isinstance(tree, float):
        return F.lit(tree)
    name, limit, low, high = tree
    return F.when(f[name] <= limit, _value(low, f)).otherwise(_value(high, f))


def _score(trees: list[tuple[float, tuple | float]], f: Column) -> Column:
    return sum((weight * _value(tree, f) for weight, tree in trees), F.lit(0.0))


def learn_selection(docs: DataFrame) -> tuple[list, float] | None:
    """Weighted trees, and the least score to select a span.

    None if the texts hold no examples or no counter-examples.
    """
    text = F.col("text")
    spans = (docs.where(text.rlike("[0-9]")).select("text", _base(text).alias("base"), F.explode(_candidates(text)).alias("span")))
    valid = F.exists("base", lambda b: (b["start"] < F.col("span.end")) & (b["end"] > F.col("span.start")))
    # A long code mixing letters and digits that is assigned to a name is a secret.
    secret = (F.col("span.kind") == 4) & (_count(F.col("span.value"), "0-9") >= 4) & (_count(F.col("span.value"), "A-Za-z") >= 4) \
        & F.col("f.assigned").cast("boolean") & F.col("f.named").cast("boolean")
    every = (spans.withColumn("f", F.struct(*(c.alias(k) for k, c in _features(F.col("span"), text).items())))
             .select("f", (valid | secret).cast("double").alias("label"), F.xxhash64("span.value", "text").alias("order")))
    # Copies of a text count once, so none crowds out the others.
    rows = stored(every.dropDuplicates(["order"]).orderBy("order").limit(TRAINING_SPANS), "pii-examples")
    if len(rows.groupBy("label").count().take(2)) < 2:
        return None
    flat = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.select("f.*", "f", "label", "order"))
    model = GBTClassifier(maxIter=8, maxDepth=3, maxBins=32, seed=3, labelCol="label").fit(flat)
    trees = [(float(w), _tree([x for x in t.toDebugString.splitlines()[1:] if x.strip()])) for w, t in zip(model.treeWeights, model.trees)]
    # The lowest threshold from which on the selected candidates of all texts are right often enough.
    held = every.select(F.round(_score(trees, F.col("f")), 2).alias("score"), "label").groupBy("score").agg(
        F.count("*").alias("n"), F.sum("label").alias("right")).orderBy(F.desc("score")).collect()
    n = right = 0
    threshold = float("inf")
    for r in held:
        n, right = n + r.n, right + r.right
        if right >= PRECISION * n:
            threshold = r.score
    return trees, threshold


def with_personal_data(docs: DataFrame) -> DataFrame:
    """All rows and columns of `docs` with `pii_spans`, an array of (start, kind, end, value) by start, then kind.

    `kind` is an index of KINDS. Spans of the first four kinds are all matches
    that pass their test and may overlap; selected others overlap nothing.
    Null and empty texts have an empty array. An existing column of that name is replaced.
    """
    docs = docs.drop("pii_spans")
    text = F.coalesce(F.col("text"), F.lit(""))
    selection = learn_selection(docs.select("text"))
    found = docs.withColumn("pii_spans", _base(text))
    if selection:
        trees, threshold = selection
        base = F.col("pii_spans")
        clash = lambda s, others, of: F.exists(others, lambda o: of(o) & (s["start"] < o["end"]) & (s["end"] > o["start"]))

        def chosen(s: Column) -> Column:
            features = F.array(F.struct(*(c.alias(k) for k, c in _features(s, text).items())))
            return F.exists(features, lambda f: F.round(_score(trees, f), 2) >= threshold) & ~clash(s, base, lambda o: F.lit(True))

        # A code that is selected takes precedence over numbers inside it.
        both = F.array(F.filter(_candidates(text), chosen))
        extra = F.flatten(F.transform(both, lambda e: F.filter(e, lambda s: (s["kind"] == 4) | ~clash(s, e, lambda o: o["kind"] == 4))))
        found = found.withColumn("pii_spans", F.when(text.rlike("[0-9]"), F.concat(base, extra)).otherwise(base))
    return found.withColumn("pii_spans", F.array_sort("pii_spans"))


def redacted(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The rows and columns of `docs` with every found span replaced by its kind, as in <email>; n_chars follows."""
    text, kinds = F.col("text"), F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        new = s["start"] >= done["at"]
        put = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("<"), F.element_at(kinds, s["kind"] + 1), F.lit(">"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(new, put).otherwise(done["out"]).alias("out"))

    clean = F.aggregate("pii_spans", start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    found = with_personal_data(docs).withColumn("text", F.when(F.size("pii_spans") > 0, clean).otherwise(text))
    changed = F.when(F.size("pii_spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def document_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numbers and places of personal data in every row of `documents`."""
    found = with_personal_data(read_table(spark, table_dir, "documents").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, KINDS))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")
    base = F.filter("pii_spans", lambda s: s["kind"] < 4)
    number = lambda k: F.size(F.filter("pii_spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select("doc_id", *map(number, range(4)), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("pii_spans")).alias("spans"))
