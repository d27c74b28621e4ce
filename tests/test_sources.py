"""Readers on real files in each format, malformed lines included."""

from __future__ import annotations

import datetime as dt
import os

from wayfare.schemas import FLIGHT_RECORD_COLUMNS
from wayfare.sources import (
    load_flight_views,
    read_countries_csv,
    read_flights_csv,
    read_places_tsv,
    read_social_dump_text,
)
from wayfare.sources.social import follow_pairs


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_flight_csv_schema_na_and_views(spark, scratch):
    header = ",".join(FLIGHT_RECORD_COLUMNS)
    good = "2008,5,10,6,1,900,2,1000,DL,42,N1,60,61,50,NA,-3,TPA,CVG,773,7,11,0,,0,NA,NA,NA,NA,NA"
    bad = "2008,5,x,6,1,900,2,1000,DL,43,,60,61,50,5,-3,TPA,CVG,773,7,11,1,B,0,1,2,3,4,5"
    flights = _write(scratch, "flights.csv", f"{header}\n{good}\n{bad}\n{good}\n")
    carriers = _write(scratch, "carriers.csv", 'Code,Description\nDL,"Delta, Inc."\n,Unknown\n')
    airports = _write(scratch, "airports.csv", 'iata,airport,city,lat,long\nTPA,"""Tampa"" Intl",Tampa,27.9,-82.5\n')
    df = read_flights_csv(spark, flights)
    assert df.columns == FLIGHT_RECORD_COLUMNS
    rows = df.collect()
    assert len(rows) == 3
    assert rows[0]["ArrDelay"] is None and rows[0]["CancellationCode"] is None
    assert rows[1]["DayofMonth"] is None and rows[1]["TailNum"] is None
    assert rows[1]["CancellationCode"] == "B"
    view = load_flight_views(spark, flights, carriers, airports)
    assert view.count() == 3
    assert spark.sql("SELECT Description FROM carriers WHERE Code = 'DL'").first()[0] == "Delta, Inc."
    assert spark.sql("SELECT count(*) FROM carriers WHERE Code IS NULL").first()[0] == 1
    row = spark.sql("SELECT airport, lat FROM airports").first()
    assert row["airport"] == '"Tampa" Intl' and row["lat"] == 27.9


def test_places_tsv_quotes_blanks_and_bad_fields(spark, scratch):
    fields = ["7", '"Quoted start', "Quoted start", "", "1.5", "-2.25", "S", "HTL", "US", "",
              "06", "", "", "", "120", "", "x", "Zone/Tz", "2012-04-31"]
    line1 = "\t".join(fields)
    fields2 = ["8", " Padded  name ", "Padded name", "A,B", "-0.5", "179.9", "P", "PPL", "NA",
               "", "", "", "", "", "0", "12", "13", "Zone/Tz", "2020-01-02"]
    path = _write(scratch, "places.txt", line1 + "\n" + "\t".join(fields2) + "\n")
    rows = {r["geoname_id"]: r for r in read_places_tsv(spark, path).collect()}
    assert rows[7]["name"] == '"Quoted start'
    assert rows[7]["admin1_code"] == "06"
    assert rows[7]["dem"] is None and rows[7]["modified"] is None
    assert rows[7]["alternate_names"] is None
    assert rows[8]["name"] == " Padded  name " and rows[8]["country_code"] == "NA"
    assert rows[8]["modified"] == dt.date(2020, 1, 2) and rows[8]["dem"] == 13


def test_countries_csv_quoted_commas(spark, scratch):
    text = 'Name,Code\n"Korea, Republic of",KR\nNamibia,NA\nÅland Islands,AX\n"Say ""hi""",SH\n'
    rows = [tuple(r) for r in read_countries_csv(spark, _write(scratch, "c.csv", text)).collect()]
    assert rows == [("Korea, Republic of", "KR"), ("Namibia", "NA"), ("Åland Islands", "AX"),
                    ('Say "hi"', "SH")]


def test_social_dump_text_file(spark, scratch):
    # A console dump made up for the test.
    text = " a | b \n----+----\n 1 | 2\n1\t3\n 1 | 2\n(3 rows)\n\n"
    lines = read_social_dump_text(spark, _write(scratch, "dump.txt", text))
    assert sorted(tuple(r) for r in follow_pairs(lines).collect()) == [(1, 2), (1, 2), (1, 3)]


def test_file_jobs(spark, scratch):
    from wayfare.plans.file_queries import most_common_country_from_files, social_graph_from_dump

    def place(i, code):
        return "\t".join([str(i), f"Place {i}", f"Place {i}", "", "1.0", "2.0", "P", "PPL", code,
                          "", "", "", "", "", "0", "", "5", "Zone/Tz", "2020-01-01"])

    places = _write(scratch, "p.txt", "\n".join(
        [place(1, "KR"), place(2, "KR"), place(3, "US"), place(4, ""), place(5, "")]) + "\n")
    countries = _write(scratch, "c.csv", 'Name,Code\n"Korea, Republic of",KR\nUnited States,US\n')
    assert most_common_country_from_files(spark, places, countries).first()[0] == "Korea, Republic of"

    # A console dump made up for the test.
    dump = _write(scratch, "d.txt", " a | b\n---+---\n 1 | 2\n 1 | 2\n 2 | 1\n(3 rows)\n")
    edges, vertices = social_graph_from_dump(spark, dump)
    assert sorted(tuple(r) for r in edges.collect()) == [(1, 2, 2), (2, 1, 1)]
    assert sorted(tuple(r) for r in vertices.collect()) == [(1, 1), (2, 2)]
