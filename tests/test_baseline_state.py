"""The incrementally merged baseline equals the baseline of all rows."""

from pyspark.sql import functions as F

from obsengine.operators.baseline_state import baseline_from_state, merge_batch, read_state
from obsengine.plans.history import country_baseline
from obsengine.sources.observations import read_observations


def test_batches_and_a_replay_give_the_full_baseline(spark, tables, scratch):
    obs = read_observations(spark, tables).withColumn("b", (F.abs(F.hash("dt", "id")) % 3))
    state = f"{scratch}/state"
    for b in range(3):
        assert merge_batch(spark, state, obs.where(F.col("b") == b).drop("b"), b)
    assert not merge_batch(spark, state, obs.where(F.col("b") == 0).drop("b"), 0)
    got = {r.sys_country: r for r in baseline_from_state(read_state(spark, state)).collect()}
    want = {r.sys_country: r for r in country_baseline(read_observations(spark, tables)).collect()}
    assert set(got) == set(want)
    for c, w in want.items():
        g = got[c]
        assert (g.max, g.min, g.diff) == (w.max, w.min, w.diff)
        assert (g.avg is None and w.avg is None) or abs(g.avg - w.avg) <= 1e-9 * max(1.0, abs(w.avg))
