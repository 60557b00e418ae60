"""Readers of the raw files: JSON-lines history, one-line JSON arrays,
multi-line JSON and CSV with a header. All files are made up for the tests."""

import json
import os

from obsengine.plans.catalog import catalog_job
from obsengine.schemas import CATALOG_SCHEMA
from obsengine.sources.envelopes import scan_enveloped_json
from obsengine.sources.observations import scan_observations


def test_json_lines_history_with_errors_junk_and_unknown_fields(spark, scratch):
    path = os.path.join(scratch, "obs.json")
    docs = [
        '{"main":{"temp":7.5,"pressure":1012.5,"humidity":80},"sys":{"country":"DE"},"dt":1704110400,'
        '"id":101,"cod":200,"unknown":{"x":[1,2]}}',
        '{"cod":429,"message":"slow down"}',
        'this line is not JSON',
        '{"weather":[],"sys":{"country":"NL"},"dt":"x","cod":"200"}',
    ]
    open(path, "w").write("\n".join(docs) + "\n")
    rows = scan_observations(spark, path, "json").collect()
    assert len(rows) == 4
    assert rows[0].main.temp == 7.5 and rows[0].main.pressure is None and rows[0].main.humidity == 80
    assert rows[0].id == "101" and rows[0].cod == "200" and rows[0].dt == "1704110400"
    assert rows[1].cod == "429" and rows[1].sys is None
    assert rows[2].sys is None and rows[2].cod is None
    assert rows[3].weather == [] and rows[3].dt == "x"


def test_catalog_job_over_raw_files(spark, scratch):
    d = scratch
    open(f"{d}/codes.json", "w").write(json.dumps([{"Code": "DE", "Name": "Germany"},
                                                    {"Code": "FR", "Name": "France"},
                                                    {"Code": "CA", "Name": "Canada"}]))
    open(f"{d}/region.json", "w").write(json.dumps([{"code": "DE", "name": "Deutschland"},
                                                     {"code": "FR", "name": "France"}]))
    cities = [{"id": 1, "name": "Alpha", "country": "DE", "coord": {"lat": 50.0, "lon": 8.0}},
              {"id": 2, "name": "Beta", "country": "FR", "coord": {"lat": 48.0, "lon": 2.0}},
              {"id": 3, "name": "Gamma", "country": "CA", "coord": {"lat": 45.0, "lon": -73.0}}]
    open(f"{d}/cities.json", "w").write(json.dumps(cities, indent=2))
    open(f"{d}/pop.csv", "w").write(
        "city,city_ascii,lat,lng,country,iso2,iso3,admin_name,capital,population,id\n"
        "Alpha,Alpha,50,8,Germany,DE,DEU,Hesse,,200000.0,p1\n"
        "Beta,Beta,48,2,France,FR,FRA,IDF,primary,105500,p2\n"
        "Gamma,Gamma,45,-73,Canada,CA,CAN,QC,,900000,p3\n")
    roster = catalog_job(spark, f"{d}/codes.json", f"{d}/region.json", f"{d}/cities.json", f"{d}/pop.csv",
                         f"{d}/catalog", f"{d}/roster")
    assert [(r.CountryName, r.CityName, r.CityID) for r in roster.collect()] == [("Germany", ["Alpha"], [1])]
    cat = scan_enveloped_json(spark, f"{d}/catalog", CATALOG_SCHEMA).collect()
    assert [(r.CityName, r.CountryCode, r.lat, r.population) for r in cat] == [("Alpha", "DE", 50.0, "200000.0")]
