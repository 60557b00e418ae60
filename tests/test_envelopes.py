"""Enveloped JSON: round trips through the writer and the reader, and the
roster folder with its junk files."""

import os

from obsengine.operators.catalog import collect_roster, explode_roster
from obsengine.schemas import BASELINE_SCHEMA, ROSTER_SCHEMA
from obsengine.sinks.files import write_enveloped_json
from obsengine.sources.envelopes import envelope_payloads, scan_baseline, scan_enveloped_json


def test_baseline_round_trip_keeps_types_and_values(spark, scratch):
    rows = [("DE", 7.123456789, 2.7000003, -1.25, 3.9500003), ("NL", None, None, None, None)]
    df = spark.createDataFrame(rows, BASELINE_SCHEMA)
    write_enveloped_json(df, f"{scratch}/b", single_file=True)
    back = scan_enveloped_json(spark, f"{scratch}/b", BASELINE_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    files = [f for f in os.listdir(f"{scratch}/b") if f.endswith(".json")]
    assert len(files) == 1


def test_baseline_range_is_read_under_either_name(spark, scratch):
    os.makedirs(f"{scratch}/named")
    with open(f"{scratch}/named/part-0.json", "w") as out:
        for name in ("diff", "(max - min)"):
            out.write('{"value":"{\\"sys_country\\":\\"DE\\",\\"avg\\":1.0,\\"max\\":3.0,\\"min\\":1.0,\\"%s\\":2.0}"}\n' % name)
    got = scan_baseline(spark, f"{scratch}/named").collect()
    assert [tuple(r) for r in got] == [("DE", 1.0, 3.0, 1.0, 2.0)] * 2


def test_reader_skips_empty_and_non_json_files_and_reads_every_line(spark, scratch):
    folder = f"{scratch}/roster"
    os.makedirs(folder)
    line = '{"value":"{\\"CountryName\\":\\"A\\",\\"CityName\\":[\\"x\\"],\\"CityID\\":[1]}"}'
    open(f"{folder}/part-00000.json", "w").write("")
    open(f"{folder}/part-00001.json", "w").write(line + "\n" + line.replace('\\"A\\"', '\\"B\\"') + "\n")
    open(f"{folder}/_SUCCESS", "w").write("")
    open(f"{folder}/.part-00001.json.crc", "wb").write(b"crc\x00\x11\x7f")  # made-up checksum bytes
    got = sorted(r.CountryName for r in scan_enveloped_json(spark, folder, ROSTER_SCHEMA).collect())
    assert got == ["A", "B"]


def test_roster_explode_inverts_roster_build(spark):
    catalog = spark.createDataFrame(
        [("A", "b", 2), ("A", "a", 1), ("A", "a", 0), ("B", "z", 9)],
        "CountryName string, CityName string, CityID long")
    roster = collect_roster(catalog)
    r = {x.CountryName: (x.CityName, x.CityID) for x in roster.collect()}
    assert r["A"] == (["a", "a", "b"], [0, 1, 2])
    back = explode_roster(roster).select("country_name", "city_name", "city_id")
    assert sorted(back.collect()) == sorted(catalog.collect())


def test_envelope_lines_of_a_roster_folder(spark):
    rows = [
        ("part-1.json", 0, '{"value":"{\\"CountryName\\":\\"A\\",\\"CityName\\":[\\"x\\",\\"y\\"],\\"CityID\\":[1]}"}'),
        ("part-2.json", 0, ""),
        ("part-3.json", 0, "not json"),
        ("_SUCCESS", 0, ""),
        (".part-1.json.crc", 0, "crc"),
        ("part-4.json", 0, '{"value":"{\\"CountryName\\":\\"C\\",\\"CityName\\":[\\"q\\"]}"}'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    rosters = envelope_payloads(lines, ROSTER_SCHEMA)
    exploded = sorted(tuple(r) for r in explode_roster(rosters).collect())
    assert exploded == [("A", 0, "x", 1), ("A", 1, "y", None), ("C", 0, "q", None)]
