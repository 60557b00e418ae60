"""Catalog rules on small made-up dimension rows."""

from obsengine.operators import catalog as C


def _dims(spark):
    codes = spark.createDataFrame([("DE", "Germany"), ("FR", "France"), ("CA", "Canada")], "code string, name string")
    region = spark.createDataFrame([("DE", "Deutschland"), ("FR", "France"), ("XX", "Nowhere")],
                                   "code string, name string")
    cities = spark.createDataFrame(
        [(1, "Alpha", "DE", (50.0, 8.0)), (2, "Beta", "DE", None), (3, "Alpha", "FR", (48.0, 2.0)),
         (4, "Gamma", "FR", (45.0, 1.0)), (5, "Delta", "CA", (45.0, -73.0)), (6, "Eps", None, None)],
        "id long, name string, country string, coord struct<lat double, lon double>")
    pops = spark.createDataFrame(
        [("Alpha", "DE", "p1", "105500"), ("Beta", "DE", "p2", "105501"), ("Gamma", "FR", "p3", "200000.0"),
         ("Gamma", "FR", "p3", "200000.0"), ("Delta", "CA", "p4", "n/a"), ("Alpha", "CA", "p5", "300000"),
         ("Beta", "DE", "p6", None)],
        "city string, iso2 string, id string, population string")
    return codes, region, cities, pops


def test_threshold_is_strict_and_text_numbers_parse(spark):
    _, _, _, pops = _dims(spark)
    kept = sorted(r.id for r in C.filter_above_threshold(pops, 105500).collect())
    assert kept == ["p2", "p3", "p3", "p5"]


def test_allow_list_codes_absent_from_the_code_list_give_no_row(spark):
    codes, region, _, _ = _dims(spark)
    assert sorted(r.code for r in C.join_region_countries(codes, region).collect()) == ["DE", "FR"]


def test_name_only_join_attaches_homonyms_abroad(spark):
    codes, region, cities, pops = _dims(spark)
    rc = C.join_country_cities(C.join_region_countries(codes, region), cities)
    by_name = C.join_city_population(rc, pops)
    alpha = sorted((r.CityID, r.pop_id) for r in by_name.where("CityName = 'Alpha'").collect())
    assert alpha == [(1, "p1"), (1, "p5"), (3, "p1"), (3, "p5")]
    by_country = C.join_city_population(rc, pops, match_country=True)
    alpha = sorted((r.CityID, r.pop_id) for r in by_country.where("CityName = 'Alpha'").collect())
    assert alpha == [(1, "p1")]


def test_catalog_keeps_one_row_per_name_by_population_then_id(spark):
    codes, region, cities, pops = _dims(spark)
    cat = {r.CityName: r for r in C.build_catalog(codes, region, cities, pops).collect()}
    # Alpha: both region cities match p5 (300000, Canada); the lower id wins.
    assert cat["Alpha"].CityID == 1 and cat["Alpha"].population == "300000"
    assert cat["Alpha"].CountryName == "Germany"
    assert cat["Beta"].lat is None and cat["Beta"].population == "105501"
    assert cat["Gamma"].population == "200000.0"
    assert set(cat) == {"Alpha", "Beta", "Gamma"}


def test_dedupe_survivor_does_not_depend_on_partitioning(spark):
    codes, region, cities, pops = _dims(spark)
    one = C.build_catalog(codes, region, cities.coalesce(1), pops.coalesce(1))
    many = C.build_catalog(codes, region, cities.repartition(5), pops.repartition(7))
    assert sorted(one.collect()) == sorted(many.collect())


def test_request_manifest_pairs_to_the_shorter_list_and_skips_null_ids(spark):
    rosters = spark.createDataFrame(
        [("A", ["x", "y", "z"], [1, None]), ("B", ["q"], None), ("C", [], [])],
        "CountryName string, CityName array<string>, CityID array<bigint>")
    rows = sorted(tuple(r) for r in C.request_manifest(rosters, rounds=2, base_url="http://h/w").collect())
    assert rows == [(1, "A", "x", 1, "http://h/w?id=1&units=metric"), (2, "A", "x", 1, "http://h/w?id=1&units=metric")]


def test_roster_count_counts_null_ids_and_skips_missing_lists(spark):
    rosters = spark.createDataFrame(
        [("A", ["x", "y"], [1, None]), ("B", ["q"], None)],
        "CountryName string, CityName array<string>, CityID array<bigint>")
    r = C.count_roster(rosters).first()
    assert (r.n_cities, r.n_rosters) == (2, 2)
