"""Whom to follow next: the users most followed by those whom a user already follows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.steps import kept

#: Sets of hubs are the bits of a 64-bit number.
MOST_HUBS = 62
#: Each part of the sorted ids holds half as many ids again as all parts before it together.
ID_PARTS = 40
#: Blocks into which either side is dealt where every set of hubs meets every other.
BLOCKS = 32


def follow_suggestions(edges: DataFrame, top: int = 10, hubs: int = MOST_HUBS) -> DataFrame:
    """The `top` suggestions for every user: id, position (from 1), suggestion and common.

    `common` counts the users whom id follows and who follow the suggestion; ties go to the
    smallest id. Users already followed are never suggested, and users without a candidate have
    no row. Self-follows, repeated edges and NULL ends change nothing.

    Counting walks every path of two follows. A hub, with many followers and many follows, would
    make the paths grow with the square of the table, so those through the `hubs` largest hubs
    are not walked. Instead, all users who follow the same hubs share one ranking of the users
    whom these hubs follow. Of it, a user needs only `top` places more than there are users that
    it cannot be suggested; a user further down loses to `top` others unless another path leads
    to it, and then it is found on that path.
    """
    if not 1 <= hubs <= MOST_HUBS:
        raise ValueError(f"hubs must lie between 1 and {MOST_HUBS}")
    follows = kept(edges.select("src", "dst").where("src <> dst").distinct())
    largest = largest_hubs(follows, hubs)
    followed_hubs = kept(hub_sets(follows, largest, "dst", "src").toDF("id", "followed_hubs"))
    hubs_following = kept(hub_sets(follows, largest, "src", "dst").toDF("suggestion", "hubs_following"))

    first = follows.where(~F.col("dst").isin(largest)).toDF("id", "through").join(followed_hubs, "id", "left")
    second = follows.toDF("through", "suggestion").join(hubs_following, "suggestion", "left")
    walked = first.join(second, "through").where("id <> suggestion").select(
        "id", "suggestion", F.lit(1).alias("paths"), F.coalesce(shared_hubs(), F.lit(0)).alias("through_hubs")
    )
    # Neither the users that id follows nor id itself can be suggested.
    needed = follows.groupBy(F.col("src").alias("id")).agg((F.count("*") + 1 + top).alias("needed"))
    places = kept(followed_hubs.join(needed, "id"))
    most = places.groupBy("followed_hubs").agg(F.max("needed").alias("needed"))
    ranked = (
        places.select("id", "followed_hubs", F.explode(F.sequence(F.lit(1).cast("long"), "needed")).alias("place"))
        .join(hub_rankings(most, hubs_following), ["followed_hubs", "place"]).where("id <> suggestion")
        .select("id", "suggestion", F.lit(0).alias("paths"), "through_hubs")
    )
    # Users that id follows already are marked by a number that no path has.
    followed = follows.select("src", "dst", F.lit(0), F.lit(-1))
    found = (
        walked.union(ranked).union(followed).repartition("id")
        .groupBy("id", "suggestion")
        .agg((F.sum("paths") + F.max("through_hubs")).alias("common"), F.min("through_hubs").alias("least"))
        .where("least >= 0").drop("least")
    )
    best = Window.partitionBy("id").orderBy(F.desc("common"), "suggestion")
    return (
        found.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
        .select("id", "position", "suggestion", "common")
    )


def largest_hubs(follows: DataFrame, hubs: int) -> list[int]:
    """The `hubs` users through whom most paths of two follows lead."""
    followers = follows.groupBy(F.col("dst").alias("id")).agg(F.count("*").cast("double").alias("followers"))
    followed = follows.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("followed"))
    paths = F.col("followers") * F.col("followed")
    return [row.id for row in followers.join(followed, "id").orderBy(paths.desc(), "id").limit(hubs).collect()]


def hub_sets(follows: DataFrame, largest: list[int], hub: str, user: str) -> DataFrame:
    """Each `user` linked to a hub at the end `hub`, with all its hubs as the bits of a number."""
    ids = F.array(*map(F.lit, largest)).cast("array<bigint>")
    bits = F.array(*[F.lit(1 << number) for number in range(len(largest))]).cast("array<bigint>")
    bit = F.get(bits, F.array_position(ids, F.col(hub)) - 1)
    return follows.where(F.col(hub).isin(largest)).groupBy(user).agg(F.sum(bit))


def shared_hubs() -> Column:
    """How many of the hubs that one user follows do follow the other."""
    return F.bit_count(F.col("followed_hubs").bitwiseAND(F.col("hubs_following")))


def id_part(users: DataFrame, column: str) -> Column:
    """A number that grows with the id: low ids, which win ties, are told apart most finely."""
    shares = [1.5**-number for number in range(1, ID_PARTS)]
    bounds = users.agg(F.percentile_approx(column, shares, 1_000_000)).first()[0] or []
    return F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds)))).cast("array<bigint>"), lambda bound: bound < F.col(column)))


def hub_rankings(most: DataFrame, hubs_following: DataFrame) -> DataFrame:
    """For each set of hubs in most(followed_hubs, needed): whom they follow, most shared first.

    Columns: followed_hubs, place (from 1), suggestion and through_hubs, for `needed` places at
    least if there are so many. Users followed by the same hubs are compared with a set as one, by
    parts of their sorted ids. Counting them tells with which part a set has enough, and only
    users up to there are ranked. Places are counted within ranges of the sorted rows, so no task
    holds everyone whom a hub follows.
    """
    members = kept(hubs_following.withColumn("part", id_part(hubs_following, "suggestion")))
    alike = kept(members.groupBy("hubs_following", "part").agg(F.count("*").alias("members"))).repartition(BLOCKS)

    def meeting(sets: DataFrame) -> DataFrame:
        met = sets.repartition(BLOCKS).crossJoin(alike).where(F.col("followed_hubs").bitwiseAND(F.col("hubs_following")) != 0)
        return met.withColumn("through_hubs", shared_hubs())

    best_first = Window.partitionBy("followed_hubs").orderBy(F.desc("through_hubs"), "part")
    before = F.coalesce(F.sum("members").over(best_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = F.max(F.struct((-F.col("through_hubs")).alias("rank"), "part")).alias("last")
    enough = kept(
        meeting(most).groupBy("followed_hubs", "needed", "through_hubs", "part").agg(F.sum("members").alias("members"))
        .withColumn("before", before).where("before < needed").groupBy("followed_hubs").agg(last)
    )
    order = [F.desc("through_hubs"), F.asc("suggestion")]
    placed = kept(
        meeting(enough).where(F.struct((-F.col("through_hubs")).alias("rank"), "part") <= F.col("last"))
        .select("followed_hubs", "hubs_following", "part", "through_hubs").join(members, ["hubs_following", "part"])
        .select("followed_hubs", "suggestion", "through_hubs")
        .repartitionByRange("followed_hubs", *order)
        .withColumn("range", F.spark_partition_id())
    )
    earlier = Window.partitionBy("followed_hubs").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("followed_hubs", "range").agg(F.count("*").alias("rows")).select(
        "followed_hubs", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("followed_hubs", "range").orderBy(*order))
    return placed.withColumn("within", within).join(before, ["followed_hubs", "range"]).select(
        "followed_hubs", (F.col("before") + F.col("within")).alias("place"), "suggestion", "through_hubs"
    )
