"""Filter orders against SQL that applies them one after the other."""

import os

import duckdb
import numpy as np
import pytest

from obsengine.llm import filter_audit as A
from tests.compare import same_rows


def _sql(table_dir):
    con = duckdb.connect()
    for t in ("documents", "labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con.execute(A.FILTER_ORDERS_SQL).df()


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_all_orders_match_sql(spark, folder, request):
    table_dir = request.getfixturevalue(folder)
    got = A.document_filter_orders(spark, table_dir).toPandas()
    assert len(got) == 600 * got["part"].nunique()
    ok, msg = same_rows(got, _sql(table_dir))
    assert ok, msg


def test_bits_are_counted_by_carrying():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 4, 100, 2187, 70_001):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        assert A.bit_counts(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]


def test_odd_rows(spark, scratch):
    many = " ".join(f"w{i}" for i in range(100))
    docs = [(3, many, "en"), (3, many, "en"), (4, many, "en"), (None, many, "en"), (None, many, "en"), (5, None, None), (6, "", None),
            (7, "x#" * 300_000, ""), (8, "É" * 95 + " ABCDEFGHIJ", "de"), (9, " \t\n", "de")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = [(4, 1, 0), (5, None, 1), (99, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    got = {(r.part, r.filter_order, r.step): r for r in A.document_filter_orders(spark, scratch).collect()}
    # Only id 4 repeats the text of a smaller id; rows without an id are no copies.
    en = got["en", "EABCD", 1]
    assert (en.kept, en.removed, en.unique_fails, en.good_lost, en.shapley) == (4, 1, 1, 1, 120)
    # Null and empty text are equal, and fail the first filter as well.
    assert (got["", "AEBCD", 2].removed, got["", "AEBCD", 2].redundant, got["", "EABCD", 1].removed) == (0, 1, 1)
    assert got["", "ABCDE", 1].toxic_lost == 1 and got["", "DABCE", 1].removed == 1


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, part string")
    assert A.orders(A.survivors(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0
