"""Streaming jobs stopped and resumed give the batch answer, without loss or double counts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.builders import flights
from tests.conftest import assert_same_rows
from wayfare.operators import flights as flight_ops
from wayfare.operators import graph as graph_ops
from wayfare.operators import quality
from wayfare.sources import stores
from wayfare.sources.social import follow_pairs
from wayfare.streaming import flights as streams
from wayfare.streaming import rotations as rotation_streams
from wayfare.streaming import sinks
from wayfare.streaming import social as social_streams


def _records(spark):
    day = dt.datetime(2008, 5, 10)
    rows = []
    for i in range(12):
        rows.append({"TailNum": ["N1", "N2", None, ""][i % 4], "FlightNum": i % 5, "DepDelay": i,
                     "received_at": day + dt.timedelta(days=i * 7)})
    rows.append(dict(rows[0]))
    rows.append({**rows[1], "ArrDelay": 7, "received_at": day + dt.timedelta(days=200)})
    rows.append({"Month": 2, "DayofMonth": 30, "received_at": day})
    return flights(spark, *rows)


def _arrive(df, source):
    df.coalesce(1).write.mode("append").parquet(source)


def _two_runs(spark, scratch, run):
    df = _records(spark)
    first, second = df.where("received_at < '2008-07-01'"), df.where("received_at >= '2008-07-01'")
    source, ckpt, table = (os.path.join(scratch, n) for n in ("source", "ckpt", "table"))
    _arrive(first, source)
    run(source, ckpt, table)
    _arrive(second, source)
    run(source, ckpt, table)
    run(source, ckpt, table)
    return df, table


def test_flights_per_aircraft_stream(spark, scratch):
    df, table = _two_runs(spark, scratch, lambda s, c, t: streams.run_flights_per_aircraft(spark, s, c, t, 1))
    got = streams.read_flights_per_aircraft(spark, table)
    assert_same_rows(got.collect(), flight_ops.flights_per_aircraft(df).collect())


def test_dedup_and_latest_streams(spark, scratch):
    df, table = _two_runs(spark, scratch, lambda s, c, t: streams.run_flight_dedup(spark, s, c, t, 1))
    assert_same_rows(streams.read_deduplicated_flights(spark, table).collect(), df.distinct().collect())
    other = os.path.join(scratch, "latest")
    os.makedirs(other)
    df, table = _two_runs(spark, other, lambda s, c, t: streams.run_latest_flight_records(spark, s, c, t, 1))
    assert_same_rows(streams.read_latest_flight_records(spark, table).collect(),
                     quality.latest_flight_records(df).collect())


def test_dedup_stream_stores_one_file_for_a_small_month(spark, scratch):
    rows = [{"FlightNum": i, "Month": 1 + i % 3} for i in range(60)]
    source, ckpt, table = (os.path.join(scratch, n) for n in ("source", "ckpt", "table"))
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(smallest, "1b")  # so few rows are spread over several tasks, as many are
    try:
        for part in (rows[:30], rows):
            _arrive(flights(spark, *part), source)
            streams.run_flight_dedup(spark, source, ckpt, table, 1)
    finally:
        spark.conf.unset(smallest)
    files = [name for _, _, names in os.walk(table) for name in names if name.endswith(".parquet")]
    assert len(files) == 6  # three months in each of two batches
    assert streams.read_deduplicated_flights(spark, table).count() == 60


def test_daily_delay_stream_sets_late_rows_aside(spark, scratch):
    late_dir = os.path.join(scratch, "late")
    df, table = _two_runs(
        spark, scratch, lambda s, c, t: streams.run_daily_departure_delay(spark, s, c, t, late_dir, 1)
    )
    got = {(r["Origin"], str(r["date"])): (r["flights"], r["avg_dep_delay"])
           for r in streams.read_daily_departure_delay(spark, table).collect()}
    assert got == {("AAA", "2008-05-10"): (10, 3.6)}
    late = streams.read_late_records(spark, late_dir).collect()
    assert sorted(r["DepDelay"] for r in late) == [1, 9, 10, 11]


def test_follow_edges_stream(spark, scratch):
    # Dump lines made up for the test.
    lines = [" 1 | 2", "1\t2", "2 | 1", "x", " 3 | 4 | 5", "-7 | 8"]
    source, ckpt, table = (os.path.join(scratch, n) for n in ("source", "ckpt", "table"))
    for part in (lines[:3], lines[3:], lines[:2]):
        spark.createDataFrame([(x,) for x in part], "value string").coalesce(1).write.mode("append").text(source)
        social_streams.run_follow_edges(spark, source, ckpt, table, 1)
    got = social_streams.read_follow_edges(spark, table).collect()
    all_lines = spark.createDataFrame([(x,) for x in lines + lines[:2]], "line string")
    assert_same_rows(got, graph_ops.graph_edges(follow_pairs(all_lines)).collect())


def test_dedup_writer_after_an_empty_first_batch(spark, scratch):
    table = os.path.join(scratch, "table")
    write = streams.dedup_writer(spark, table)
    rows = _records(spark)
    write(rows.limit(0), 0)
    write(rows, 1)
    write(rows, 2)
    write(rows, 1)
    assert_same_rows(streams.read_deduplicated_flights(spark, table).collect(), rows.distinct().collect())


def test_long_running_changelogs_are_read_from_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 3)
    table, columns = os.path.join(scratch, "table"), "name string, count long"
    write = sinks.changelog_writer(table, ["name"])

    def batch(at):
        return spark.createDataFrame([(f"n{at % 3}", at), (None, at)], columns)

    def current():
        return {tuple(row) for row in sinks.read_changelog(spark, table, ["name"], columns).collect()}

    assert current() == set()
    for at in range(7):
        write(batch(at), at)
    write(batch(5), 5)  # a replay after its snapshot
    assert current() == {("n0", 6), ("n1", 4), ("n2", 5), (None, 6)}
    folders = {row.batch for row in sinks.read_batches(spark, table, batch(0).schema).select("batch").collect()}
    assert folders == {5, 6}
    write(batch(7), 7)
    # A snapshot that stopped before it was finished counts for nothing.
    batch(99).write.parquet(f"{table}/snapshots/batch=8")
    assert current() == {("n0", 6), ("n1", 7), ("n2", 5), (None, 7)}


def test_partial_sums_are_merged_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    table, late = os.path.join(scratch, "table"), os.path.join(scratch, "late")
    write = streams.daily_delay_writer(table, late)
    old = dt.datetime(2009, 1, 1)
    for at in (0, 1, 1, 2, 3, 3):  # two batches are replayed
        write(flights(spark, {"DepDelay": at}, {"DepDelay": None}, {"DepDelay": at, "received_at": old}), at)
    assert [tuple(row)[2:] for row in streams.read_daily_departure_delay(spark, table).collect()] == [(8, 1.5)]
    assert sorted(row["DepDelay"] for row in streams.read_late_records(spark, late).collect()) == [0, 1, 2, 3]


def test_late_arrivals_meet_the_next_departure(spark, scratch):
    def leg(number, day, leaves, lands, delay, received, **values):
        return {"FlightNum": number, "DayofMonth": day, "CRSDepTime": leaves, "CRSArrTime": lands, "ArrDelay": delay,
                "TailNum": "N1", "DepDelay": number, "received_at": dt.datetime(2008, *received), **values}

    first = [
        leg(1, 10, 900, 1000, 20, (5, 12)), leg(2, 10, 2300, 100, 40, (5, 12)), leg(3, 12, 200, 300, 50, (5, 13)),
        leg(4, 11, 100, 200, 0, (5, 13), TailNum="N2"), leg(5, 10, 900, 1000, 99, (5, 13), TailNum="000"),
    ]
    later = [
        leg(6, 10, 1200, 1300, 3, (6, 20)),  # comes weeks later, but leaves before flight 2
        leg(2, 10, 2300, 100, 10, (6, 21)),  # corrected: no longer late
        leg(7, 11, 90, 100, 60, (6, 21)),  # no such time
        leg(8, 10, 1100, 1200, 60, (9, 21)),  # delivered too late
        leg(9, 12, 300, 500, 0, (6, 22), UniqueCarrier="AA"), leg(9, 12, 300, 500, 0, (6, 22), UniqueCarrier="ZZ"),
    ]
    source, checkpoint, table = (os.path.join(scratch, name) for name in ("source", "ckpt", "table"))
    for part in (first, later, first[:2]):
        _arrive(flights(spark, *part), source)
        rotation_streams.run_late_inbound(spark, source, checkpoint, table)
    found = {(row.FlightNum, row.next_carrier, row.next_flight_num, row.turn_minutes) for row in rotation_streams.read_late_inbound(spark, table).collect()}
    assert found == {(1, "DL", 6, 120), (3, "AA", 9, 0)}
    assert [row.FlightNum for row in rotation_streams.read_late_deliveries(spark, table).collect()] == [8]


def test_late_arrival_keeps_only_its_next_departure(spark, tmp_path):
    source, checkpoint, table = (str(tmp_path / name) for name in ("source", "ckpt", "table"))
    same = {"TailNum": "N1", "Year": 2008, "Month": 5, "DayofMonth": 10, "received_at": dt.datetime(2008, 5, 11)}
    # The first flight lands in the minute it leaves, and must not follow itself.
    times = [(1, 900, 900, 20), (2, 930, 1000, 0), (3, 1030, 1100, 0), (4, 1200, 1300, 0), (5, 1400, 1500, 0)]
    _arrive(flights(spark, *[
        {**same, "FlightNum": number, "CRSDepTime": leaves, "CRSArrTime": lands, "ArrDelay": late} for number, leaves, lands, late in times
    ]), source)
    rotation_streams.run_late_inbound(spark, source, checkpoint, table)
    stored = spark.read.parquet(f"{table}/pairs/batches")
    assert [(row.FlightNum, row.next_FlightNum) for row in stored.collect()] == [(1, 2)]


def test_dedup_reads_only_stored_rows_that_can_be_copies(spark, scratch):
    def delivered(*days):
        return flights(spark, *[{"FlightNum": day, "received_at": dt.datetime(2008, 6, day, 12)} for day in days])

    table = os.path.join(scratch, "table")
    write = streams.dedup_writer(spark, table)
    write(delivered(1, 5, 9, 25), 0)
    later = delivered(5, 20)
    assert sorted(row.FlightNum for row in streams._possible_copies(spark, table, later, 1).collect()) == [5, 9]
    write(later, 1)
    assert sorted(row.FlightNum for row in streams.read_deduplicated_flights(spark, table).collect()) == [1, 5, 9, 20, 25]


def test_dedup_finds_copies_with_missing_values_and_in_older_stores(spark, scratch):
    rows = flights(
        spark, {}, {}, {"received_at": None}, {"Year": None}, {"Month": None, "received_at": None}, {"UniqueCarrier": None}, {"TailNum": ""},
    )
    table = os.path.join(scratch, "table")
    # Stores written before the day of delivery was kept hold the records alone.
    rows.distinct().selectExpr("*", "0 AS batch").write.partitionBy("Year", "Month", "batch").parquet(table)
    write = streams.dedup_writer(spark, table)
    changed = flights(spark, {"ArrDelay": 1}, {"ArrDelay": 1, "received_at": None})
    write(rows.unionByName(changed), 1)
    write(rows.unionByName(changed), 2)
    assert_same_rows(streams.read_deduplicated_flights(spark, table).collect(), rows.unionByName(changed).distinct().collect())


def test_an_upsert_reads_its_updates_twice(spark, scratch):
    table = os.path.join(scratch, "table")
    rows = [{"FlightNum": number, "Month": 1 + number % 3} for number in range(9)]
    stores.upsert_latest_flights(flights(spark, *rows), table)
    read = spark.sparkContext.accumulator(0)

    def counted(number):
        read.add(1)
        return True

    changed = flights(spark, *[{**row, "ArrDelay": 5, "received_at": dt.datetime(2008, 7, 1)} for row in rows[:6]])
    stores.upsert_latest_flights(changed.where(F.udf(counted, "boolean")("FlightNum")), table)
    assert read.value == 2 * 6  # once for their months, once to merge them
    assert sorted((row.FlightNum, row.ArrDelay) for row in stores.read_latest_flights(spark, table).collect()) == [
        *[(number, 5) for number in range(6)], *[(number, None) for number in range(6, 9)],
    ]


def _leg(number, month, day, leaves, lands, received, **values):
    return {"FlightNum": number, "Month": month, "DayofMonth": day, "CRSDepTime": leaves, "CRSArrTime": lands,
            "TailNum": "N1", "ArrDelay": 0, "received_at": dt.datetime(2008, 6, received), **values}


def test_late_pairs_follow_corrections_of_the_next_month(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    source, checkpoint, table = (os.path.join(scratch, name) for name in ("source", "ckpt", "table"))
    late, soon, later = (1, 5, 31, 2300, 2350), (2, 6, 1, 30, 100), (3, 6, 1, 100, 200)
    steps = [
        ([_leg(*late, 2, ArrDelay=20), _leg(*later, 2)], {(1, 3, 70)}),
        ([_leg(*soon, 3)], {(1, 2, 40)}),
        ([_leg(*soon, 4, Cancelled=1)], {(1, 3, 70)}),
        ([_leg(*late, 5)], set()),
        ([_leg(*later, 6, ArrDelay=30), _leg(4, 6, 1, 200, 300, 6, UniqueCarrier=None)], set()),  # no next flight without a carrier
    ]
    for rows, expected in steps:
        _arrive(flights(spark, *rows), source)
        rotation_streams.run_late_inbound(spark, source, checkpoint, table)
        pairs = rotation_streams.read_late_inbound(spark, table)
        assert {(row.FlightNum, row.next_flight_num, row.turn_minutes) for row in pairs.collect()} == expected
        assert not [name for name in pairs.inputFiles() if "/records/" in name]  # the flights are not read again


def test_stored_flights_are_paired_where_no_month_is_listed(spark, scratch):
    source, checkpoint, table = (os.path.join(scratch, name) for name in ("source", "ckpt", "table"))
    stored = flights(spark, _leg(1, 5, 10, 900, 1000, 2, ArrDelay=20), _leg(2, 5, 10, 1100, 1200, 2))
    stores.upsert_latest_flights(stored, f"{table}/records")
    assert rotation_streams.read_late_inbound(spark, f"{table}/none").isEmpty()
    for rows in ([_leg(5, 2, 31, 900, 1000, 2)], [_leg(3, 1, 1, 900, 1000, 2), _leg(4, 6, 1, 900, 1000, 2)]):  # the first has no real date
        _arrive(flights(spark, *rows), source)
        rotation_streams.run_late_inbound(spark, source, checkpoint, table)
    assert [(row.FlightNum, row.next_flight_num) for row in rotation_streams.read_late_inbound(spark, table).collect()] == [(1, 2)]
