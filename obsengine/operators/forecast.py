"""Hourly temperature forecasts from a daily cycle and a recent level.

A country's hourly figure is predicted as its mean over the history, plus the
usual deviation at that hour of the day, plus how far its last days were off.
Both deviations are means pulled towards what is known without them: the
cycle of all countries, and zero. So a country with few readings still gets a
sensible forecast, and one with many follows its own data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("avg", "max", "min")
#: Hours before the cut that set the recent level.
RECENT_HOURS = 72
#: As many hours as the pull towards the common cycle, and towards no recent deviation, weighs.
CYCLE_WEIGHT, RECENT_WEIGHT = 5, 5

_DAY = 24


def _each(build, measures=MEASURES) -> list:
    return [build(m).alias(m) for m in measures]


def fit_levels(history: DataFrame, key: str, cut_hour: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The fitted parts: level and recent deviation per key, the common daily cycle, and each key's own cycle.

    `history` has `key`, `hour` (whole hours since the epoch) and one column per
    measure. The parts have one row per key, 24 rows, and 24 rows per key at most.
    """
    level = history.groupBy(key).agg(*[F.avg(m).alias(f"level_{m}") for m in MEASURES])
    off = history.join(level, key).select(
        key, "hour", (F.col("hour") % _DAY).alias("of_day"), *_each(lambda m: F.col(m) - F.col(f"level_{m}")))
    common = off.groupBy("of_day").agg(*[F.avg(m).alias(f"common_{m}") for m in MEASURES])
    own = (off.groupBy(key, "of_day").agg(F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in MEASURES])
           .join(common, "of_day")
           .select(key, "of_day", *[((F.col(m) + CYCLE_WEIGHT * F.col(f"common_{m}")) / (F.col("n") + CYCLE_WEIGHT)).alias(f"own_{m}")
                                    for m in MEASURES]))
    recent = (off.where(F.col("hour") >= cut_hour - RECENT_HOURS).join(own, [key, "of_day"])
              .groupBy(key).agg(*[(F.sum(F.col(m) - F.col(f"own_{m}")) / (F.count(F.lit(1)) + RECENT_WEIGHT)).alias(f"recent_{m}")
                                  for m in MEASURES]))
    return level.join(recent, key, "left"), common, own


def predict(hours: DataFrame, fitted: tuple[DataFrame, DataFrame, DataFrame], key: str) -> DataFrame:
    """All columns of `hours` with pred_avg, pred_max and pred_min; keys without history drop out.

    The three are fitted apart, so the largest is kept as maximum and the smallest as minimum.
    """
    level, common, own = fitted
    rows = (hours.withColumn("of_day", F.col("hour") % _DAY)
            .join(level, key).join(common, "of_day", "left").join(own, [key, "of_day"], "left"))
    zero = F.lit(0.0)
    guess = {m: F.col(f"level_{m}") + F.coalesce(f"own_{m}", f"common_{m}", zero) + F.coalesce(f"recent_{m}", zero) for m in MEASURES}
    return rows.select(*hours.columns, guess["avg"].alias("pred_avg"),
                       F.greatest(*guess.values()).alias("pred_max"), F.least(*guess.values()).alias("pred_min"))
