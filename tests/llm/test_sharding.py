"""The sharding permutation and the places it gives to odd tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wayfare.llm import sharding


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 100, 4_099])
def test_permutation_uses_every_place_once_and_runs_back(spark, rows):
    place = sharding.permuted(F.col("id"), rows, seed=5)
    frame = spark.range(rows).select("id", place.alias("place"))
    found = frame.withColumn("back", sharding.permuted(F.col("place"), rows, seed=5, inverse=True)).collect()
    assert sorted(row.place for row in found) == list(range(rows))
    assert all(row.back == row.id for row in found)


def test_permutation_mixes_neighbours(spark):
    places = [row[0] for row in spark.range(1_000).select(sharding.permuted(F.col("id"), 1_000)).collect()]
    assert sum(abs(a - b) < 50 for a, b in zip(places, places[1:])) < 200


def test_large_tables_stay_in_range(spark):
    rows = 40_000_000_000
    ids = F.col("id") * (rows // 1_000)
    place = sharding.permuted(ids, rows)
    found = spark.range(1_000).select(ids.alias("id"), place.alias("place"), sharding.permuted(place, rows, inverse=True).alias("back"))
    assert all(0 <= row.place < rows and row.back == row.id for row in found.collect())


def places_by_shard(frame) -> dict[int, list[int]]:
    slots = defaultdict(list)
    for row in frame.collect():
        slots[row.shard].append(row.slot)
    return slots


def test_shards_of_odd_rows(spark):
    # Null and repeated ids, whole rows repeated, and columns named like the results.
    rows = [(None, "a", 9), (None, "b", 9), (5, None, 9), (5, "", 9)] + [(7, "same", 9)] * 30
    documents = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(5)
    sharded = sharding.shard_rows(documents, shards=4)
    assert sharded.columns == ["doc_id", "text", "shard", "slot"]
    slots = places_by_shard(sharded)
    assert sorted(map(len, slots.values())) == [8, 8, 9, 9]
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sorted(map(str, sharded.select("doc_id", "text").collect())) == sorted(
        map(str, documents.select("doc_id", "text").collect())
    )
    assert sharding.shard_rows(documents.limit(0)).count() == 0


def test_same_shuffle_whatever_the_partitions(spark):
    documents = spark.range(500).select(F.col("id").alias("doc_id"))
    one, other = (
        sorted(tuple(row) for row in sharding.shard_rows(documents.repartition(parts)).collect()) for parts in (2, 9)
    )
    assert one == other
    # Ids are row numbers here, so each slot can be asked for its row.
    found = spark.createDataFrame(one, "doc_id long, shard int, slot long").withColumn(
        "row", sharding.row_at(F.col("shard"), F.col("slot"), 500)
    )
    assert found.where("row <> doc_id").count() == 0
