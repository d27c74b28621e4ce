"""How users hang together in the follow graph: circles of mutual reach, and core levels.

Both jobs repeat a step over all edges until nothing changes. Each step only joins and combines
edges, so a popular user's contacts are never collected into one row, and its result is stored,
so a lost executor costs one step at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.steps import kept
from wayfare.operators.graph import graph_vertices


def follows_of_others(edges: DataFrame) -> DataFrame:
    """Each follow (src, dst) between two different users once."""
    return edges.where("src <> dst").select("src", "dst").distinct()


def without_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges from users whom nobody follows and to users who follow nobody, mostly.

    No circle runs through such edges. Each pass can bare new dead ends; the passes end when
    one drops less than a tenth, as what is left does no harm.
    """
    before, now = None, edges.count()
    while now and (before is None or now < 0.9 * before):
        followed = edges.select(F.col("dst").alias("src")).distinct()
        following = edges.select(F.col("src").alias("dst")).distinct()
        edges = kept(edges.join(followed, "src", "left_semi").join(following, "dst", "left_semi").select("src", "dst"))
        before, now = now, edges.count()
    return edges


def highest_mark(edges: DataFrame) -> DataFrame:
    """(id, mark): the highest of the marks of all users from whom a path leads to `id`.

    A user's own mark is (links, id), with the smaller number of follows in and out as links:
    most users of the largest circle then get its busiest user's mark within a few steps.
    """
    sides = F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("in")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("in")),
    ))
    links = F.least(F.sum("out"), F.sum("in"))
    marks = kept(
        edges.select(sides).groupBy("id").agg(links.alias("links"))
        .select("id", F.struct("links", "id").alias("mark"), F.lit(True).alias("changed"))
    )
    while not marks.where("changed").isEmpty():
        sent = edges.join(marks.where("changed").select(F.col("id").alias("src"), "mark"), "src")
        sent = sent.groupBy(F.col("dst").alias("id")).agg(F.max("mark").alias("sent"))
        higher = F.coalesce(F.col("sent") > F.col("mark"), F.lit(False))
        marks = kept(
            marks.join(sent, "id", "left")
            .select("id", F.when(higher, F.col("sent")).otherwise(F.col("mark")).alias("mark"), higher.alias("changed"))
        )
    return marks.select("id", "mark")


def leading_to(edges: DataFrame, ends: DataFrame) -> DataFrame:
    """(id, goal): users with a path to the user `goal`, from ends(id), which are their own goals.

    Every user may have a path to one of the ends at most.
    """
    newest = kept(ends.select("id", F.col("id").alias("goal")))
    steps = []
    while not newest.isEmpty():
        steps.append(newest)
        reached = reduce(DataFrame.union, steps)
        before = edges.join(newest.select(F.col("id").alias("dst"), "goal"), "dst").select(F.col("src").alias("id"), "goal")
        newest = kept(before.distinct().join(reached, "id", "left_anti"))
    return reduce(DataFrame.union, steps) if steps else newest


def mutual_reach_circles(edges: DataFrame) -> DataFrame:
    """Circles of users who can all reach each other by follows: id, circle_id and members.

    `circle_id` is the smallest id of the circle; users who share one with nobody are alone in
    theirs. Works from edges(src, dst) with any repeats.

    Every user learns the highest mark that reaches it. A path back to the mark's owner closes
    a circle, and only edges between users with one mark can do so. What is left after taking
    out the circles found goes through the same again.
    """
    rest, found = kept(follows_of_others(edges)), []
    while not (rest := without_dead_ends(rest)).isEmpty():
        marks = highest_mark(rest)
        owner = marks.select("id", "mark")
        inner = kept(
            rest.join(owner.select(F.col("id").alias("src"), F.col("mark").alias("one")), "src")
            .join(owner.select(F.col("id").alias("dst"), F.col("mark").alias("other")), "dst")
            .where("one = other").select("src", "dst")
        )
        members = leading_to(inner, marks.where("mark.id = id"))
        found.append(members)
        settled = members.select("id")
        rest = kept(
            inner.join(settled.withColumnRenamed("id", "src"), "src", "left_anti")
            .join(settled.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst")
        )
    users = graph_vertices(edges).select("id")
    if not found:
        return users.select("id", F.col("id").alias("circle_id"), F.lit(1).cast("long").alias("members"))
    circles = reduce(DataFrame.union, found)
    sizes = circles.groupBy("goal").agg(F.min("id").alias("circle_id"), F.count("*").alias("members"))
    return users.join(circles.join(sizes, "goal"), "id", "left").select(
        "id", F.coalesce("circle_id", "id").alias("circle_id"), F.coalesce("members", F.lit(1)).alias("members")
    )


def lost_supporters(links: DataFrame, fell: DataFrame, cores: DataFrame) -> DataFrame:
    """(id, lost): how many contacts no longer stand at a user's level, from fell(id, was, now).

    `links` has id, contact and the number of the contact's links. Levels never exceed those, so
    a popular user who falls from high to less high tells only the few contacts that may be above.
    """
    told = (
        links.join(fell.select("id", "was", "now"), "id").where("now < contact_links")
        .groupBy(F.col("contact").alias("id"), "was", "now").agg(F.count("*").alias("contacts"))
    )
    return told.join(cores.select("id", "core"), "id").where("now < core and core <= was").groupBy("id").agg(F.sum("contacts").alias("lost"))


def user_core_levels(edges: DataFrame) -> DataFrame:
    """The largest k for which a user belongs to a group in which all have k links: id and core.

    Links are follows in either direction. Every user starts with its number of links and falls
    to the largest k for which k of its contacts stand at k or higher, until nobody falls.
    Contacts are counted by level before they meet, so popular users have short lists too.

    Each user keeps count of its supporters, the contacts that stand at its level or higher. A
    step looks only at users with too few of them. Links stay cached by user, so a step moves
    only the links of such users and what fallen users tell their contacts.
    """
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    follows = follows_of_others(edges)
    links = kept(follows.union(follows.select("dst", "src")).distinct().toDF("id", "contact"))
    cores = kept(links.groupBy("id").agg(F.count("*").alias("core")).withColumn("supporters", F.lit(0).cast("long")))
    links = links.join(cores.select(F.col("id").alias("contact"), F.col("core").alias("contact_links")), "contact")
    links = links.repartition(partitions, "id").persist()
    everyone = Window.partitionBy("id")
    downwards = everyone.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    while not (unsettled := cores.where("supporters < core")).isEmpty():
        levels = (
            links.join(unsettled.select("id"), "id", "left_semi").select("id", "contact")
            .join(cores.select(F.col("id").alias("contact"), F.col("core").alias("level")), "contact")
            .groupBy("id", "level").agg(F.count("*").alias("contacts"))
        )
        supported = (
            levels.withColumn("so_many", F.sum("contacts").over(downwards))
            .withColumn("now", F.max(F.least("level", "so_many")).over(everyone))
            .where("level >= now").groupBy("id", "now").agg(F.max("so_many").alias("support"))
        )
        fell = kept(supported.join(unsettled.select("id", F.col("core").alias("was")), "id"))
        cores = cores.join(fell, "id", "left").select(
            "id", F.coalesce("now", "core").alias("core"), F.coalesce("support", "supporters").alias("supporters")
        )
        lost = lost_supporters(links, fell.where("now < was"), cores)
        cores = kept(cores.join(lost, "id", "left").select("id", "core", (F.col("supporters") - F.coalesce("lost", F.lit(0))).alias("supporters")))
    links.unpersist()
    return graph_vertices(edges).select("id").join(cores.select("id", "core"), "id", "left").select(
        "id", F.coalesce("core", F.lit(0)).alias("core")
    )
