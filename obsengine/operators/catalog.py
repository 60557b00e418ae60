"""Choosing the polled cities: allow-listed countries, their cities, the
large ones by population, and the roster the poller reads.

The country tables are keyed by two-letter codes, so they hold at most 676
rows; Spark broadcasts them after its own size check. City and population
tables grow with the data and join by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsengine.functions.columns import parse_decimal
from obsengine.operators.ordering import number_rows

# The current-weather endpoint the poller calls; requests carry the city id
# and ask for metric units.
WEATHER_ENDPOINT = "http://api.openweathermap.org/data/2.5/weather"
# Cities with more people than this are polled (strictly greater).
POPULATION_THRESHOLD = 105500


def sort_by_key(df: DataFrame, *columns: str) -> DataFrame:
    """A global ascending sort, applied last (a sort before a join or a
    de-duplication would not survive it)."""
    return df.orderBy(*columns)


def join_region_countries(codes: DataFrame, region: DataFrame) -> DataFrame:
    """Country codes on the allow-list (exact code match): code, name."""
    return codes.join(region.select("code").distinct(), "code", "inner").select("code", "name")


def join_country_cities(countries: DataFrame, cities: DataFrame) -> DataFrame:
    """Every city of the given countries, with the country's name."""
    c = countries.select(F.col("code").alias("CountryCode"), F.col("name").alias("CountryName"))
    return (cities.join(c, cities["country"] == c["CountryCode"], "inner")
                  .select("CountryCode", "CountryName", F.col("name").alias("CityName"),
                          F.col("id").alias("CityID"), F.col("coord.lat").alias("lat"),
                          F.col("coord.lon").alias("lon")))


def population_values(populations: DataFrame) -> DataFrame:
    """Population rows with the parsed number `pop_value` (null if unreadable)."""
    return populations.withColumn("pop_value", parse_decimal("population"))


def filter_above_threshold(populations: DataFrame, threshold: float = POPULATION_THRESHOLD) -> DataFrame:
    """Population rows whose number is strictly above `threshold`; all columns unchanged."""
    return populations.where(parse_decimal("population") > F.lit(threshold))


def join_city_population(region_cities: DataFrame, populations: DataFrame,
                         match_country: bool = False) -> DataFrame:
    """Attach population rows by exact city name (and, optionally, country).

    By name alone the join is many-to-many, as the population list is: a
    name shared by cities abroad attaches their population too.
    """
    p = populations.select(F.col("city").alias("CityName"), "iso2", F.col("id").alias("pop_id"),
                           "population", *([c for c in ["pop_value"] if c in populations.columns]))
    keys = ["CityName"]
    if match_country:
        p = p.withColumnRenamed("iso2", "CountryCode")
        keys = ["CityName", "CountryCode"]
    return region_cities.join(p, keys, "inner")


def best_population_per_name(populations: DataFrame, threshold: float = POPULATION_THRESHOLD) -> DataFrame:
    """Per city name, the population row that wins: the largest value above
    `threshold`, then the lowest row id. One `min` over a struct per name,
    combined map-side."""
    p = population_values(populations).where(F.col("pop_value") > F.lit(threshold))
    rank = F.struct((-F.col("pop_value")).alias("neg_pop"), F.col("id").alias("pop_id"),
                    F.col("population").alias("population"))
    best = p.groupBy(F.col("city").alias("CityName")).agg(F.min(rank).alias("best"))
    return best.select("CityName", F.col("best.pop_id").alias("pop_id"),
                       F.col("best.population").alias("population"),
                       (-F.col("best.neg_pop")).alias("pop_value"))


def first_city_per_name(region_cities: DataFrame) -> DataFrame:
    """Per city name, the region city with the lowest id."""
    cols = [c for c in region_cities.columns if c not in ("CityName", "CityID")]
    rank = F.struct(F.col("CityID").alias("CityID"), *[F.col(c).alias(c) for c in cols])
    first = region_cities.groupBy("CityName").agg(F.min(rank).alias("first"))
    return first.select("CityName", "first.*")


def choose_cities(region_cities: DataFrame, populations: DataFrame,
                  threshold: float = POPULATION_THRESHOLD) -> DataFrame:
    """One row per city name among population-matched region cities.

    The survivor is the largest population, then the lowest city id, then
    the lowest population row id. The population never depends on which
    city of the name is kept, so each side is reduced to one row per name
    first and the two are joined one-to-one: no name ever expands into all
    its city and population pairs, however common it is.
    """
    return first_city_per_name(region_cities).join(best_population_per_name(populations, threshold),
                                                   "CityName", "inner")


def build_catalog(codes: DataFrame, region: DataFrame, cities: DataFrame, populations: DataFrame,
                  threshold: float = POPULATION_THRESHOLD) -> DataFrame:
    """The city catalog: large cities of the allow-listed countries, one per name."""
    rc = join_country_cities(join_region_countries(codes, region), cities)
    kept = choose_cities(rc, populations, threshold)
    return kept.select("CountryName", "CityName", "CountryCode", "lat", "lon", "CityID", "population")


def collect_roster(catalog: DataFrame) -> DataFrame:
    """Per country, aligned lists of city names and ids sorted by name then id.

    One list per country is the output itself; it holds that country's
    catalog cities only.
    """
    pairs = catalog.groupBy("CountryName").agg(
        F.sort_array(F.collect_list(F.struct("CityName", "CityID"))).alias("pairs"))
    return pairs.select("CountryName",
                        F.transform("pairs", lambda p: p["CityName"]).alias("CityName"),
                        F.transform("pairs", lambda p: p["CityID"]).alias("CityID"))


def _size0(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit(0)).otherwise(F.size(col))


def explode_roster(rosters: DataFrame) -> DataFrame:
    """One row per roster position up to the longer list; a shorter or
    missing list gives null at the positions it lacks."""
    n = F.greatest(_size0("CityName"), _size0("CityID"))
    positions = rosters.where(n > 0).select(
        "CountryName", "CityName", "CityID", F.explode(F.sequence(F.lit(0), n - 1)).alias("pos"))
    return positions.select(F.col("CountryName").alias("country_name"), F.col("pos").cast("int").alias("pos"),
                            F.get("CityName", F.col("pos")).alias("city_name"),
                            F.get("CityID", F.col("pos")).alias("city_id"))


def count_roster(rosters: DataFrame) -> DataFrame:
    """Total ids over all rosters (null ids count, missing lists add 0) and
    the number of rosters."""
    return rosters.agg(F.sum(_size0("CityID")).cast("long").alias("n_cities"),
                       F.count(F.lit(1)).alias("n_rosters"))


def listed_cities(rosters: DataFrame) -> DataFrame:
    """The cities to call: names and ids paired by position up to the
    shorter list; pairs without an id are skipped."""
    n = F.least(_size0("CityName"), _size0("CityID"))
    return (rosters.where(F.col("CityID").isNotNull() & (n > 0))
            .select("CountryName", "CityName", "CityID",
                    F.explode(F.sequence(F.lit(0), n - 1)).alias("pos"))
            .select(F.col("CountryName").alias("country"),
                    F.get("CityName", F.col("pos")).alias("city_name"),
                    F.get("CityID", F.col("pos")).alias("city_id"))
            .where(F.col("city_id").isNotNull()))


def request_url(city_id: str, base_url: str) -> F.Column:
    """The address of one city's weather, without a credential."""
    return F.concat(F.lit(base_url), F.lit("?id="), F.col(city_id).cast("string"), F.lit("&units=metric"))


def request_manifest(rosters: DataFrame, rounds: int = 2, base_url: str = WEATHER_ENDPOINT) -> DataFrame:
    """The fetch list: one request per polling round and listed city.

    Rounds are generated per row, not by a cross join. No credential is
    added and no request is sent.
    """
    rounds_col = F.explode(F.sequence(F.lit(1), F.lit(int(rounds)))).alias("round")
    return listed_cities(rosters).select(rounds_col, "country", "city_name", "city_id",
                                         request_url("city_id", base_url).alias("url"))


def timed_requests(rosters: DataFrame, rounds: int = 2, calls_per_minute: int = 60,
                   base_url: str = WEATHER_ENDPOINT) -> DataFrame:
    """The fetch list in calling order, with the minute in which each call may go out.

    Calls are numbered from 1 by round, country, city name and city id. Only
    one round is sorted and numbered; later rounds repeat it, shifted by its length.
    """
    numbered = number_rows(listed_cities(rosters), ["country", "city_name", "city_id"], "place")
    per_round = numbered.count()
    calls = numbered.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(rounds)))).alias("round"))
    calls = calls.withColumn("call_no", (F.col("round") - 1) * F.lit(per_round) + F.col("place") + 1)
    return calls.select("call_no", "round", F.floor((F.col("call_no") - 1) / calls_per_minute).alias("minute"),
                        "country", "city_name", "city_id", request_url("city_id", base_url).alias("url"))


def ambiguous_names(cities: DataFrame) -> DataFrame:
    """City names held by at least two countries, with the sorted codes.

    The code set per name is bounded by the number of two-letter codes.
    """
    named = cities.where(F.col("country").isNotNull())
    g = named.groupBy("name").agg(F.countDistinct("country").alias("n_countries"),
                                  F.count(F.lit(1)).alias("n_cities"),
                                  F.sort_array(F.collect_set("country")).alias("countries"))
    return g.where(F.col("n_countries") >= 2)
