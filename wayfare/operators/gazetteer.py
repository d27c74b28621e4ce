"""Keeping the gazetteer in step with other lists: misspelt names and missing places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.geo import sets_within
from wayfare.functions.steps import kept
from wayfare.functions.text import search_name
from wayfare.operators.places import place_name_lookup, same_place_groups

MOST_EDITS = 2
#: Names up to this length are compared whole, longer ones by halves.
SHORT = 24


def without_one(text: Column) -> Column:
    """The text and all that is left of it after dropping one character."""
    dropped = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))),
    )
    return F.array_distinct(F.concat(F.array(text), dropped))


def hashes(part: str, texts: Column) -> Column:
    return F.transform(texts, lambda text: F.xxhash64(F.lit(part), text))


def known_keys(name: Column) -> Column:
    """Keys that a known name shares with every name within two edits of it.

    Dropping up to two characters from each of two such names can make them equal. Of a long
    name one half has one edit at most, so it is enough to drop one character from each half.
    """
    length = F.length(name)
    half = F.floor(length / 2).cast("int")
    whole = hashes("whole", F.array_distinct(F.flatten(F.transform(without_one(name), without_one))))
    halves = F.concat(
        hashes("start", without_one(F.substring(name, F.lit(1), half))),
        hashes("end", without_one(F.substring(name, half + 1, length))),
    )
    none = F.array().cast("array<long>")
    return F.concat(
        F.when(length <= SHORT + MOST_EDITS, whole).otherwise(none), F.when(length > SHORT - MOST_EDITS, halves).otherwise(none)
    )


def unknown_keys(name: Column) -> Column:
    """Keys of a name to look up among `known_keys`."""
    length = F.length(name)
    whole = hashes("whole", F.array_distinct(F.flatten(F.transform(without_one(name), without_one))))
    # The known name's half may be a little longer or shorter than this name's.
    sizes = F.sequence(F.floor(length / 2).cast("int") - 2, F.floor(length / 2).cast("int") + 3)
    starts = F.flatten(F.transform(sizes, lambda size: without_one(F.substring(name, F.lit(1), size))))
    ends = F.flatten(F.transform(sizes, lambda size: without_one(F.substring(name, length - size + 1, size))))
    halves = F.concat(hashes("start", F.array_distinct(starts)), hashes("end", F.array_distinct(ends)))
    return F.when(length <= SHORT, whole).otherwise(halves)


def misspelt_place_names(places: DataFrame, merged: DataFrame) -> DataFrame:
    """Names of `merged` that no place has, each with the known name fewest edits away.

    Columns: search_name, entries (rows with it), suggestion, edits (1 or 2) and geoname_id of
    the most populous place of that name; NULL if no known name is within two edits. Of equally
    close names the one with the most populous place wins, then the first by code point.

    Every name meets only those that share a key with it, and a key is nearly the whole of a
    short name, or of half a long one. So common beginnings such as "hotel" bring no names
    together, and names are distinct before they meet.
    """
    known = kept(
        place_name_lookup(places).where("position = 1")
        .select(F.col("search_name").alias("suggestion"), "geoname_id", "population")
    )
    entries = merged.select(search_name("name").alias("search_name")).where("search_name <> ''")
    counted = entries.groupBy("search_name").agg(F.count("*").alias("entries"))
    unknown = kept(counted.join(known.select(F.col("suggestion").alias("search_name")), "search_name", "left_anti"))
    # A short name has over a hundred keys, so neither side is small enough to send to every task.
    pairs = (
        unknown.select("search_name", F.explode(unknown_keys(F.col("search_name"))).alias("key"))
        .join(known.select("suggestion", F.explode(known_keys(F.col("suggestion"))).alias("key")).hint("merge"), "key")
        .drop("key")
        .distinct()
        .withColumn("edits", F.levenshtein("search_name", "suggestion", MOST_EDITS))
        .where("edits >= 0")
        .join(known, "suggestion")
    )
    order = F.struct("edits", F.col("population").isNull().alias("empty"), (-F.col("population")).alias("size"), "suggestion", "geoname_id")
    best = pairs.groupBy("search_name").agg(F.min(order).alias("best"))
    return unknown.join(best, "search_name", "left").select(
        "search_name", "entries", "best.suggestion", "best.edits", "best.geoname_id"
    )


COLUMNS = ["geoname_id", "name", "latitude", "longitude", "feature_code", "country_code", "modified"]


def is_usable() -> Column:
    """Whether a list entry has a point and a name with at least one letter or digit."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (search_name("name") != "")


def unusable_places(merged: DataFrame) -> DataFrame:
    """Entries of a merged list that cannot be compared with the gazetteer."""
    return merged.where(~is_usable())


def updated_gazetteer(places: DataFrame, merged: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """All `places`, and each place of `merged` that they lack once, with `added` set.

    Entries of one place form a group, see `same_place_groups`. A group is known if one of its
    entries matches a place; of the others the entry changed last is added, on a tie the one
    with the smallest id. Adding the same list again adds nothing.
    """
    groups = kept(same_place_groups(merged, radius_m))
    spots = groups.select("plain", "lat", "lon", F.col("keep_id").alias("key")).distinct()
    there = places.where("latitude is not null and longitude is not null").select(
        search_name("name").alias("plain"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), F.lit(0).alias("other")
    ).distinct()
    known = sets_within(spots, there, radius_m).select(F.col("key").alias("keep_id"))
    missing = groups.join(known, "keep_id", "left_anti").select("geoname_id", "keep_id")
    latest = F.max(F.struct("modified", (-F.col("geoname_id")).alias("first"), *COLUMNS[1:-1])).alias("entry")
    added = merged.where(is_usable()).join(missing, "geoname_id").groupBy("keep_id").agg(latest).select(
        (-F.col("entry.first")).alias("geoname_id"), *[f"entry.{column}" for column in COLUMNS[1:]]
    )
    return places.select(*COLUMNS, F.lit(False).alias("added")).union(added.select(*COLUMNS, F.lit(True)))
