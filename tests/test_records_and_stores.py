"""Validation, repeats, latest versions and the stored tables, reruns included."""

from __future__ import annotations

import datetime as dt
import os

from tests.builders import flights
from tests.conftest import assert_same_rows, plan_text
from wayfare.operators import quality
from wayfare.sources import stores


def _dims(spark):
    carriers = spark.createDataFrame([("DL", "Delta"), (None, "Nobody")], "Code string, Description string")
    airports = spark.createDataFrame([("AAA", "A"), ("BBB", "B")], "iata string, airport string")
    return carriers, airports


def test_validation_reasons_in_rule_order(spark):
    carriers, airports = _dims(spark)
    df = flights(
        spark,
        {"FlightNum": 1},
        {"FlightNum": 2, "Month": 2, "DayofMonth": 30, "UniqueCarrier": "ZZ"},
        {"FlightNum": 3, "UniqueCarrier": "ZZ", "Origin": "QQQ"},
        {"FlightNum": 4, "Dest": "QQQ", "Cancelled": 1, "CancellationCode": "X"},
        {"FlightNum": 5, "Cancelled": 1, "CancellationCode": "d"},
        {"FlightNum": 6, "Cancelled": 1, "CancellationCode": None},
        {"FlightNum": 7, "Cancelled": 0, "CancellationCode": "A"},
        {"FlightNum": 8, "Cancelled": 2},
        {"FlightNum": 9, "Cancelled": 1, "CancellationCode": "D"},
    )
    got = {r["FlightNum"]: r["reason"] for r in quality.annotate_flight_quality(df, carriers, airports).collect()}
    assert got == {1: None, 2: "bad_date", 3: "unknown_carrier", 4: "unknown_airport",
                   5: "bad_cancellation", 6: "bad_cancellation", 7: "bad_cancellation",
                   8: "bad_cancellation", 9: None}


def test_repeated_and_latest_records(spark):
    t1, t2 = dt.datetime(2008, 6, 1), dt.datetime(2008, 7, 1)
    df = flights(
        spark,
        {"FlightNum": 1, "ArrDelay": 5, "received_at": t1},
        {"FlightNum": 1, "ArrDelay": 5, "received_at": t1},
        {"FlightNum": 1, "ArrDelay": 9, "received_at": t2},
        {"FlightNum": 2, "Origin": None, "received_at": t1},
        {"FlightNum": 2, "Origin": None, "ArrDelay": 3, "received_at": t2},
    )
    repeated = quality.repeated_flight_records(df).collect()
    assert len(repeated) == 1 and repeated[0]["copies"] == 2 and repeated[0]["ArrDelay"] == 5
    latest = {r["FlightNum"]: r["ArrDelay"] for r in quality.latest_flight_records(df).collect()}
    assert latest == {1: 9, 2: 3}


def test_month_store_rerun_keeps_each_row_once(spark, scratch):
    df = flights(spark, {"Month": 1}, {"Month": 1}, {"Month": 2, "DayofMonth": 30}, {"Year": 2007, "Month": 12})
    path = os.path.join(scratch, "by_month")
    stores.write_flights_by_month(df, path)
    stores.write_flights_by_month(df, path)
    back = stores.read_flights_by_month(spark, path)
    assert back.columns == df.columns
    assert_same_rows(back.collect(), df.collect())
    assert sorted(os.listdir(os.path.join(path, "Year=2008"))) == ["Month=1", "Month=2"]
    only_feb = back.where("Year = 2008 AND Month = 2")
    assert only_feb.count() == 1
    assert "PartitionFilters: [isnotnull(Year" in plan_text(only_feb)


def test_month_store_stopped_job_leaves_no_rows(spark, scratch):
    path = os.path.join(scratch, "by_month")
    df = flights(spark, {"Month": 3})
    stores.write_flights_by_month(df, path)
    # A stopped job leaves only staging files behind, which readers ignore.
    os.makedirs(os.path.join(path, "_temporary", "0", "task_x"), exist_ok=True)
    with open(os.path.join(path, "_temporary", "0", "task_x", "part-x.parquet"), "wb") as fh:
        fh.write(b"partial")
    stores.write_flights_by_month(df, path)
    assert stores.read_flights_by_month(spark, path).count() == 1


def test_quality_split_and_latest_store_reruns(spark, scratch):
    carriers, airports = _dims(spark)
    df = flights(spark, {"FlightNum": 1}, {"FlightNum": 2, "UniqueCarrier": "ZZ"})
    path = os.path.join(scratch, "checked")
    annotated = quality.annotate_flight_quality(df, carriers, airports)
    stores.write_quality_split(annotated, path)
    stores.write_quality_split(annotated, path)
    assert [r["FlightNum"] for r in stores.read_clean_flights(spark, path).collect()] == [1]
    assert [(r["FlightNum"], r["reason"]) for r in stores.read_quarantine(spark, path).collect()] == [
        (2, "unknown_carrier")
    ]

    latest = os.path.join(scratch, "latest")
    early = flights(spark, {"FlightNum": 1, "ArrDelay": 1, "received_at": dt.datetime(2008, 6, 1)})
    later = flights(spark, {"FlightNum": 1, "ArrDelay": 2, "received_at": dt.datetime(2008, 6, 2)},
                    {"FlightNum": 3, "received_at": dt.datetime(2008, 6, 2)})
    stores.upsert_latest_flights(later, latest)
    stores.upsert_latest_flights(early, latest)
    stores.upsert_latest_flights(later, latest)
    got = {r["FlightNum"]: r["ArrDelay"] for r in stores.read_latest_flights(spark, latest).collect()}
    assert got == {1: 2, 3: None}


def test_latest_store_keeps_flights_that_are_not_delivered_again(spark, scratch):
    path = os.path.join(scratch, "latest")
    assert stores.read_latest_flights(spark, path).count() == 0
    stores.upsert_latest_flights(flights(spark, {"FlightNum": 1}, {"FlightNum": 2, "Month": 6}), path)
    stores.upsert_latest_flights(flights(spark, {"FlightNum": 3}), path)
    table = stores.read_latest_flights(spark, path)
    assert sorted(r["FlightNum"] for r in table.collect()) == [1, 2, 3]
    # An upsert stopped before publishing leaves rows that no reader sees.
    flights(spark, {"FlightNum": 9}).write.partitionBy("Year", "Month").parquet(f"{path}/data/version=3")
    assert stores.read_latest_flights(spark, path).count() == 3


def test_month_store_holds_exactly_the_last_input(spark, scratch):
    path = os.path.join(scratch, "months")
    stores.write_flights_by_month(flights(spark, {"Month": 1}, {"Month": 2}), path)
    stores.write_flights_by_month(flights(spark, {"Month": 3}), path)
    assert [r["Month"] for r in stores.read_flights_by_month(spark, path).collect()] == [3]


def test_checked_store_without_broken_or_clean_records(spark, scratch):
    carriers, airports = _dims(spark)
    for at, (carrier, clean, broken) in enumerate([("DL", 1, 0), ("ZZ", 0, 1)]):
        path = os.path.join(scratch, f"checked{at}")
        df = flights(spark, {"UniqueCarrier": carrier})
        stores.write_quality_split(quality.annotate_flight_quality(df, carriers, airports), path)
        assert stores.read_clean_flights(spark, path).count() == clean
        assert stores.read_quarantine(spark, path).count() == broken
