"""The watch for silent cities on made-up landings."""

import glob
import os

from obsengine.session import setting
from obsengine.sources.observations import stream_feed
from obsengine.streaming.silence import read_alarms, run_silence_watch, watch_batches

DAY = 86_400
FEED = "file_id long, id string, dt string"


def _land(spark, folder, landing, rows):
    """Two files for one landing; rows are (city, time in days)."""
    rows = [(landing * 100 + i % 2, c, str(int(t * DAY)) if isinstance(t, (int, float)) else t) for i, (c, t) in enumerate(rows)]
    spark.createDataFrame(rows, FEED).repartition(2).write.mode("append").parquet(folder)


def _changes(spark, out):
    return sorted((r.landing, r.city_id, r.state, r.lag_seconds / DAY) for r in read_alarms(spark, out).collect())


LANDINGS = [
    [("a", 1), ("b", 1), ("a", 1), (None, 9), ("b", "x")],
    [("a", 2.5), ("old", 0.5)],            # b is 1.5 days behind, and a city is first heard of two days late
    [("a", 3), ("b", 1.5)],                # a late reading of b that does not end its silence
    [("b", 3), ("a", 5), ("b", 4.5)],      # b returns
]
EXPECTED = [(1, "b", "silent", 1.5), (1, "old", "silent", 2.0), (3, "b", "back", 0.5)]


def test_changes_are_reported_once_across_restarts(spark, scratch):
    for n, rows in enumerate(LANDINGS):
        _land(spark, f"{scratch}/feed", n, rows)
        run_silence_watch(stream_feed(spark, f"{scratch}/feed"), f"{scratch}/out", scratch)
    assert _changes(spark, f"{scratch}/out") == EXPECTED


def test_landings_that_pile_up_are_taken_in_order(spark, scratch):
    for n, rows in enumerate(LANDINGS):
        _land(spark, f"{scratch}/feed", n, rows)
    run_silence_watch(stream_feed(spark, f"{scratch}/feed"), f"{scratch}/out", scratch)
    assert _changes(spark, f"{scratch}/out") == EXPECTED


def test_a_replayed_batch_replaces_itself(spark, scratch):
    write = watch_batches(f"{scratch}/out")
    batches = [spark.createDataFrame([(n, c, str(int(t * DAY))) for c, t in rows if isinstance(t, (int, float))], "landing long, id string, dt string")
               for n, rows in enumerate(LANDINGS)]
    for n in (0, 1, 1, 2, 3, 3):
        write(batches[n], n)
    assert _changes(spark, f"{scratch}/out") == EXPECTED
    assert os.path.isdir(f"{scratch}/out/cities/batch_id=3")


def test_a_batch_writes_few_files_however_many_partitions_are_shuffled_into(spark, scratch):
    write = watch_batches(f"{scratch}/out")
    with setting(spark, "spark.sql.shuffle.partitions", "60"):
        for n in range(2):
            rows = spark.range(n * 500, 1000).selectExpr(f"{n} AS landing", "string(id) AS id", f"string({n * 2 * DAY}) AS dt")
            write(rows, n)
            assert len(glob.glob(f"{scratch}/out/cities/batch_id={n}/*.parquet")) < 10
    assert len(_changes(spark, f"{scratch}/out")) == 500


def test_a_batch_without_usable_readings_keeps_the_cities(spark, scratch):
    write = watch_batches(f"{scratch}/out")
    for n, rows in enumerate([[(0, "a", "0"), (0, "b", "0")], [(1, None, "9"), (1, "a", "x")], [(2, "a", str(2 * DAY))]]):
        write(spark.createDataFrame(rows, "landing long, id string, dt string"), n)
    assert _changes(spark, f"{scratch}/out") == [(2, "b", "silent", 2.0)]
