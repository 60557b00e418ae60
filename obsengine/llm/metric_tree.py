"""Exact top-k search by inner product with metric trees.

With one more coordinate that brings all vectors to one length, a larger inner
product means a smaller distance, so a metric tree can search. Vectors are
dealt to cells by the nearest of some pivots; each cell, in parts of bounded
size, becomes trees of pages, stored as rows. A page knows its router vector, a
radius that covers its vectors, and each entry its distance to the router.

A query first searches the part that it lies in. The scores found there tell
which other cells can hold better ones, and only those get the query. Inside a
tree, queries visit pages by least possible distance and leave out entries by
stored distances alone where the triangle inequality allows it. Queries that
are at the same page are scored together, as one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsengine.llm.tables import last_of_first, read_table, stored

#: Vectors of a part and queries of a block, about; entries of a page; children of a page.
PART, BLOCK, PAGE, FAN = 16_384, 8_192, 512, 16
#: Most pivots. They are a sample; every vector belongs to a cell.
PIVOTS = 1024
#: Room for rounding in distances.
SLACK = 1e-6
PAGES = "cell int, part int, page int, parent int, leaf boolean, to_parent double, radius double, router binary, ids binary, vectors binary, distances binary"


def build(cell: int, part: int, ids: np.ndarray, points: np.ndarray) -> pd.DataFrame:
    """Pages of a tree over `points`, whose last coordinate makes them equally long. Page 0 is the root."""
    pages, rng = [], np.random.default_rng((cell, part))

    def add(rows: np.ndarray, parent: int, above: np.ndarray) -> None:
        own = points[rows]
        router = own.mean(0)
        distance = np.sqrt(((own - router) ** 2).sum(1))
        page, leaf = len(pages), len(rows) <= PAGE
        pages.append((cell, part, page, parent, leaf, float(np.sqrt(((router - above) ** 2).sum())), float(distance.max()), router.tobytes(),
                      *((a.tobytes() if leaf else b"") for a in (ids[rows], own, distance))))
        if leaf:
            return
        seeds = own[rng.choice(len(rows), FAN, replace=False)]
        near = ((seeds ** 2).sum(1) - 2 * own @ seeds.T).argmin(1)
        if np.bincount(near).max() > 0.9 * len(rows):  # mostly equal vectors
            near = np.argsort(np.argsort(distance, kind="stable")) * FAN // len(rows)
        for k in np.unique(near):
            add(rows[near == k], page, router)

    if len(ids):
        add(np.arange(len(ids)), -1, np.zeros(points.shape[1]))
    return pd.DataFrame(pages, columns=[c.split()[0] for c in PAGES.split(", ")])


class Tree:
    """The pages of one part, ready to search."""

    def __init__(self, pages: pd.DataFrame):
        pages = pages.sort_values("page")
        self.leaf, self.radius = pages["leaf"].to_numpy(), pages["radius"].to_numpy()
        self.routers = np.stack([np.frombuffer(b) for b in pages["router"]])
        self.to_parent, parent = pages["to_parent"].to_numpy(), pages["parent"].to_numpy()
        self.children = [np.flatnonzero(parent == i) for i in range(len(pages))]
        self.ids = [np.frombuffer(b, np.int64) for b in pages["ids"]]
        self.vectors = [np.frombuffer(b).reshape(-1, self.routers.shape[1]) for b in pages["vectors"]]
        self.distances = [np.frombuffer(b) for b in pages["distances"]]
        # The squared length that all stored points share.
        self.length = float((next(v for v in self.vectors if len(v))[0] ** 2).sum())
        #: Inner products computed so far.
        self.scored = 0

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best inner products of each query with other vectors, ties to smaller ids.

        Scores under a query's `least` may be left out. Free places have the score minus infinity.
        """
        n, base = len(queries), (queries ** 2).sum(1)
        ids, scores, least = np.full((n, k), np.iinfo(np.int64).max), np.full((n, k), -np.inf), least.copy()
        # Least possible distance of each page still to visit, and the distance to its router.
        bound, away = np.full((n, len(self.leaf)), np.inf), np.zeros((n, len(self.leaf)))
        away[:, 0] = np.sqrt(((queries - self.routers[0]) ** 2).sum(1))
        bound[:, 0] = np.maximum(0, away[:, 0] - self.radius[0])
        while True:
            limit = np.sqrt(np.maximum(0, base + self.length - 2 * least)) + SLACK
            page = bound.argmin(1)
            nearest = bound[np.arange(n), page]
            going = np.flatnonzero((nearest < np.inf) & (nearest <= limit))
            if not len(going):
                return ids, scores
            for at in np.unique(page[going]):
                # Queries that have k scores already come along if they can't leave the page out.
                rows = np.flatnonzero((bound[:, at] < np.inf) & (bound[:, at] <= limit) & ((page == at) | (least > -np.inf)))
                bound[rows, at] = np.inf
                if self.leaf[at]:
                    self._score(at, rows, own, queries, away[rows, at], limit[rows], ids, scores, least)
                    continue
                for child in self.children[at]:
                    near = rows[np.abs(away[rows, at] - self.to_parent[child]) - self.radius[child] <= limit[rows]]
                    away[near, child] = np.sqrt(((queries[near] - self.routers[child]) ** 2).sum(1))
                    bound[near, child] = np.maximum(0, away[near, child] - self.radius[child])

    def _score(self, page: int, rows: np.ndarray, own: np.ndarray, queries: np.ndarray, away: np.ndarray, limit: np.ndarray,
               ids: np.ndarray, scores: np.ndarray, least: np.ndarray) -> None:
        """Put the best entries of a page in their places for the queries `rows`."""
        k, vectors, found = ids.shape[1], self.vectors[page], self.ids[page]
        # Entries of which no query can be near enough.
        wanted = (self.distances[page] >= (away - limit).min()) & (self.distances[page] <= (away + limit).max())
        if not wanted.all():
            vectors, found = vectors[wanted], found[wanted]
        self.scored += len(rows) * len(found)
        score = queries[rows] @ vectors.T
        score[own[rows][:, None] == found] = -np.inf
        floor = least[rows]
        new = np.flatnonzero(floor == -np.inf)
        if len(new) and len(found) > k:
            floor[new] = np.partition(score[new], -k, axis=1)[:, -k]
        query, entry = np.nonzero((score >= floor[:, None]) & (score > -np.inf))
        if not len(query):
            return
        changed = np.unique(rows[query])
        who = np.concatenate([np.repeat(changed, k), rows[query]])
        which = np.concatenate([ids[changed].ravel(), found[entry]])
        value = np.concatenate([scores[changed].ravel(), score[query, entry]])
        order = np.lexsort((which, -value, who))
        who, which, value = who[order], which[order], value[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        best = place < k
        ids[who[best], place[best]], scores[who[best], place[best]] = which[best], value[best]
        least[changed] = np.maximum(least[changed], scores[changed, -1])


def matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of `width` numbers, short ones filled up with zeros."""
    found, lengths = np.zeros((len(column), width)), column.str.len().to_numpy(int)
    if lengths.sum():
        found[np.arange(width) < lengths[:, None]] = np.concatenate(column.to_numpy())
    return found


def top_k(vectors: DataFrame, queries: str, k: int) -> DataFrame:
    """The k largest inner products of every query with other rows of `vectors` (vec_id, vector array<long>).

    `queries` is a condition on vec_id that picks the querying rows. Returns
    query_id, rank, vec_id, score; ties go to the smaller vec_id. Rows without
    id or vector, or with a null component, take no part; short vectors count
    as ending in zeros. Rows that share a vec_id count as one, with the last of
    their vectors in sorting order. Components must keep inner products below
    2**53.
    """
    given = (vectors.where("vec_id is not null and vector is not null").where(~F.exists("vector", F.isnull))
             .select(F.col("vec_id").cast("long").alias("vec_id"), "vector"))
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)
    n, longest, width = given.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
    longest, width = longest or 0, width or 0

    def points(column: pd.Series) -> np.ndarray:
        found = matrix(column, width + 1)
        found[:, -1] = np.sqrt(np.maximum(0, longest - (found ** 2).sum(1)))
        return found

    keyed = given.withColumn("key", F.xxhash64("vector"))
    last = last_of_first(keyed, min(PIVOTS, -(-n // PART)))
    pivots = points(keyed.where(F.col("key") <= F.lit(last).cast("long")).dropDuplicates(["key"]).orderBy("key").toPandas()["vector"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = points(batch["vector"]) @ pivots.T
            yield batch.assign(cell=near.argmax(1).astype("int32"), away=np.sqrt(np.maximum(0, 2 * (longest - near.max(1)))))

    placed = stored(given.groupBy("vec_id").agg(F.max("vector").alias("vector"))
                    .mapInPandas(place, "vec_id long, vector array<long>, cell int, away double"), "search-vectors")
    parts, reach = np.ones(max(1, len(pivots)), int), np.full(len(pivots), -np.inf)
    for cell, count, radius in placed.groupBy("cell").agg(F.count("*"), F.max("away")).collect():  # at most PIVOTS rows
        parts[cell], reach[cell] = -(-count // PART), radius
    parts_of = lambda cell: F.element_at(F.array(*map(F.lit, parts.tolist())), cell + 1)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts_of(F.col("cell"))).cast("int"))

    def tree(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return build(*key, rows["vec_id"].to_numpy(np.int64), points(rows["vector"]))

    def search(pages: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = asked[["vec_id", "vector", "cell", "part"]].assign(ids=None, scores=None)
        if len(asked):
            ids, scores = Tree(pages).search(asked["vec_id"].to_numpy(np.int64), matrix(asked["vector"], width + 1), k, asked["least"].to_numpy(float))
            taken = scores > -np.inf
            found["ids"] = [i[t] for i, t in zip(ids, taken)]
            found["scores"] = [s[t].astype(np.int64) for s, t in zip(scores, taken)]
        return found

    def onward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cells that can hold better scores than those found at home."""
        for batch in batches:
            asked = matrix(batch["vector"], width + 1)
            least = np.array([s[-1] if len(s) == k else -np.inf for s in batch["scores"]])
            base = (asked ** 2).sum(1) + longest
            limit = np.sqrt(np.maximum(0, base - 2 * least)) + SLACK
            near = np.sqrt(np.maximum(0, base[:, None] - 2 * asked @ pivots.T)) - reach <= limit[:, None]
            yield batch[["vec_id", "vector", "cell", "part"]].assign(least=least, cells=[np.flatnonzero(r).astype("int32") for r in near])

    answer = "vec_id long, ids array<long>, scores array<long>"
    pages = stored(placed.groupBy("cell", "part").applyInPandas(tree, PAGES), "search-pages")
    asked = placed.where(queries).select("vec_id", "vector", "cell", "part", F.lit(float("-inf")).alias("least"))
    home = stored(pages.groupBy("cell", "part").cogroup(asked.groupBy("cell", "part"))
                  .applyInPandas(search, f"{answer}, vector array<long>, cell int, part int"), "search-home")

    blocks = max(1, -(-home.count() // BLOCK))
    sent = (home.mapInPandas(onward, "vec_id long, vector array<long>, cell int, part int, least double, cells array<int>")
            .withColumn("to", F.explode("cells")).withColumn("to_part", F.explode(F.sequence(F.lit(0), parts_of(F.col("to")) - 1)))
            .where("to <> cell or to_part <> part")
            .select("vec_id", "vector", F.col("to").alias("cell"), F.col("to_part").cast("int").alias("part"), "least",
                    F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")))
    copies = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    away = (copies.groupBy("cell", "part", "block").cogroup(sent.groupBy("cell", "part", "block"))
            .applyInPandas(lambda tree, asked: search(tree, asked)[["vec_id", "ids", "scores"]], answer))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (home.select("vec_id", "ids", "scores").union(away.select("vec_id", "ids", "scores"))
            .select(F.col("vec_id").alias("query_id"), F.inline(F.arrays_zip("ids", "scores")).alias("vec_id", "score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth row of `embeddings`, on components in steps of 1/64."""
    value = F.col("embedding")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, table_dir, "embeddings").select(
        "vec_id", F.when(~bad, F.transform(value, lambda x: F.floor(64 * x.cast("double")))).alias("vector"))
    return top_k(vectors, "vec_id % 20 = 0", 20)
