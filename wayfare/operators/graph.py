"""Follow-graph analytics on two DataFrames: `edges(src, dst, weight)` and `vertices(id, attr)`.

A graph is nothing more than these two tables, so construction, degrees and PageRank are
joins and aggregates. A handful of popular users follow or are followed by a large share of
everyone: degree counts combine partial sums before the shuffle, joins of edges to vertices
are left to adaptive execution's skew-join splitting, and PageRank splits the edges of very
prolific sources across tasks itself, because its edge table never goes through a shuffle
that adaptive execution could split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.session import ensure_checkpoint_dir


def graph_edges(pairs: DataFrame, weighted: bool = True) -> DataFrame:
    """Directed edges, one per distinct (src, dst) pair.

    `weight` is the number of pairs giving the edge, or 1 for every edge with
    `weighted=False`. Self-follows and reverse pairs are separate edges and are kept.
    """
    if weighted:
        return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    return pairs.select("src", "dst").distinct().withColumn("weight", F.lit(1).cast("bigint"))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every id that ends an edge or a follow pair, once, with the id as its attribute.

    Needs only `src` and `dst`, so the parsed pairs serve without being grouped first.
    """
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return ids.select("id", F.col("id").alias("attr"))


def graph_triplets(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Every edge with the attributes of both endpoints."""
    src_attr = vertices.select(F.col("id").alias("src"), F.col("attr").alias("src_attr"))
    dst_attr = vertices.select(F.col("id").alias("dst"), F.col("attr").alias("dst_attr"))
    return (
        edges.join(src_attr, on="src", how="inner")
        .join(dst_attr, on="dst", how="inner")
        .select("src", "src_attr", "dst", "dst_attr", "weight")
    )


def user_degrees(edges: DataFrame) -> DataFrame:
    """Distinct out- and in-edges of every vertex, 0 where none; a self-follow adds one to
    each. Both directions are unpivoted and summed in a single aggregation."""
    sides = F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )
    return (
        edges.select(F.inline(sides))
        .groupBy("id")
        .agg(
            F.sum("o").cast("bigint").alias("out_degree"),
            F.sum("i").cast("bigint").alias("in_degree"),
        )
    )


def out_degree_distribution(edges: DataFrame) -> DataFrame:
    """How many vertices have each out-degree; vertices that follow nobody count at 0."""
    return (
        user_degrees(edges)
        .groupBy("out_degree")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def most_active_user(edges: DataFrame) -> DataFrame:
    """The id with the most distinct outgoing edges; ties go to the smallest id.

    Ordering plus `limit(1)` plans as a top-k, so no global sort runs. No edges, no row.
    """
    return (
        edges.groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("out_degree"))
        .orderBy(F.desc("out_degree"), F.asc("id"))
        .limit(1)
        .select("id")
    )


def mutual_follow_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs a < b with edges both ways; self-follows never pair.

    Each edge is keyed by its sorted endpoints and a pair is mutual when both directions
    arrive at the key, so no self-join of the edge table is needed.
    """
    keyed = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    return (
        keyed.groupBy("a", "b")
        .agg(F.count_if("forward").alias("fwd"), F.count_if(~F.col("forward")).alias("bwd"))
        .where((F.col("fwd") > 0) & (F.col("bwd") > 0))
        .select("a", "b")
    )


class PageRankDidNotConverge(RuntimeError):
    """Raised when PageRank still has changes above the tolerance after the round limit."""


def pagerank(
    edges: DataFrame,
    tol: float = 0.0001,
    reset: float = 0.15,
    max_rounds: int = 200,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank of every vertex, iterated until no change exceeds `tol`; weights ignored.

    Every vertex starts with rank = delta = `reset`. Each round, a vertex whose delta
    exceeds `tol` sends delta / out-degree along each of its edges; a vertex's new delta is
    (1 − `reset`) times what it received, and is added to its rank. The loop stops after
    the first round in which no delta exceeds `tol`; ranks are then scaled to sum to the
    number of vertices. Raises `PageRankDidNotConverge` after `max_rounds` rounds.

    A rank is `reset` plus the sum of the vertex's deltas, so the loop carries only the
    deltas of the vertices that received something, and each round joins just the vertices
    above the tolerance to their edges.

    The distinct edges are written to the shared checkpoint directory once, and everything
    else derives from them. A popular source is split by destination into as many parts as
    its edges exceed the average task's share; most sources have one part. The edges stay
    cached by (source, part), partitioned and sorted, so a round shuffles only the senders'
    deltas and the messages, which are combined per destination before they leave their task.

    Each round's deltas are cached and counted in one job; every `checkpoint_every` rounds
    they are folded into the running ranks, which are checkpointed reliably, so a lost
    executor replays at most that many rounds.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    damping = 1.0 - reset
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    links = edges.select("src", "dst").distinct().checkpoint(eager=True)
    per_task = max(1, -(-links.count() // partitions))
    out_degree = (
        links.groupBy("src")
        .agg(F.count(F.lit(1)).alias("out_degree"))
        .withColumn("parts", F.ceil(F.col("out_degree") / per_task).cast("int"))
    )
    dst_parts = out_degree.select(F.col("src").alias("dst"), F.col("parts").alias("dst_parts"))
    weighted_links = (
        links.join(out_degree, on="src", how="inner")
        .join(dst_parts, on="dst", how="left")
        .select(
            "src",
            F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part"),
            "dst",
            (F.lit(1.0) / F.col("out_degree")).alias("share"),
            F.coalesce(F.col("dst_parts"), F.lit(0)).alias("dst_parts"),
        )
        .repartition(partitions, "src", "part")
        .sortWithinPartitions("src", "part")
        .persist()
    )

    vertices = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    ranks = vertices.select("id", F.lit(reset).alias("rank")).checkpoint(eager=True)
    deltas = vertices.join(out_degree.select(F.col("src").alias("id"), "parts"), on="id", how="left").select(
        "id", F.lit(reset).alias("delta"), F.coalesce(F.col("parts"), F.lit(0)).alias("parts")
    )
    pending: list[DataFrame] = []

    for round_no in range(1, max_rounds + 1):
        senders = deltas.where((F.col("delta") > tol) & (F.col("parts") > 0)).select(
            F.col("id").alias("src"),
            "delta",
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        )
        senders = senders.repartition(partitions, "src", "part")
        deltas = (
            senders.join(weighted_links, on=["src", "part"], how="inner")
            .groupBy(F.col("dst").alias("id"))
            .agg(
                (F.lit(damping) * F.sum(F.col("delta") * F.col("share"))).alias("delta"),
                F.max("dst_parts").alias("parts"),
            )
        )
        if round_no % checkpoint_every == 0:
            deltas = deltas.checkpoint(eager=True)
        else:
            deltas = deltas.persist()
        still_active = deltas.where(F.col("delta") > tol).count()
        pending.append(deltas)
        if round_no % checkpoint_every == 0 or still_active == 0:
            ranks = _fold_deltas(ranks, pending)
            for done in pending:
                done.unpersist()
            pending = []
        if still_active == 0:
            break
    else:
        raise PageRankDidNotConverge(
            f"PageRank changes still exceed {tol} after {max_rounds} rounds"
        )

    weighted_links.unpersist()
    totals = ranks.agg(F.sum("rank").alias("total"), F.count(F.lit(1)).alias("n")).first()
    if totals is None or not totals["n"]:
        return ranks.select("id", "rank")
    scale = float(totals["n"]) / float(totals["total"])
    return ranks.select("id", (F.col("rank") * F.lit(scale)).alias("rank"))


def _fold_deltas(ranks: DataFrame, deltas: list[DataFrame]) -> DataFrame:
    """Add a run of rounds' deltas to the ranks and checkpoint the result."""
    combined = ranks
    for d in deltas:
        combined = combined.unionByName(d.select("id", F.col("delta").alias("rank")))
    return combined.groupBy("id").agg(F.sum("rank").alias("rank")).checkpoint(eager=True)


def top_ranked(ranks: DataFrame, digits: int = 6) -> DataFrame:
    """The id with the highest rank rounded to `digits` places; ties go to the smallest id.

    Rounding first keeps float noise from deciding a tie.
    """
    return (
        ranks.select("id", F.round("rank", digits).alias("rounded"))
        .orderBy(F.desc("rounded"), F.asc("id"))
        .limit(1)
        .select("id")
    )


def follower_overlap(edges: DataFrame, top: int = 100) -> DataFrame:
    """For each two of the `top` most-followed users (a < b): followers in common, and their
    share of all who follow at least one of them.

    A follower contributes the pairs among the top users it follows, so its work is bounded
    by `top` however many accounts it follows, and pairs are counted before the shuffle.
    """
    follows = edges.select("src", "dst").distinct()
    ranked = (
        follows.groupBy("dst").agg(F.count(F.lit(1)).alias("followers"))
        .orderBy(F.desc("followers"), "dst").limit(top)
    )

    def pairs(users: Column) -> Column:
        """All (a, b) with a < b of a sorted array of structs."""
        return F.flatten(F.transform(users, lambda a: F.transform(
            F.filter(users, lambda b: b["dst"] > a["dst"]), lambda b: F.struct(a.alias("a"), b.alias("b")))))

    followed = follows.join(F.broadcast(ranked), "dst")  # `top` rows
    user = F.struct("dst", "followers")
    common = (
        followed.groupBy("src").agg(F.collect_list(user).alias("users"))
        .select(F.explode(pairs(F.col("users"))).alias("pair"))
        .groupBy(F.col("pair.a.dst").alias("a"), F.col("pair.b.dst").alias("b"))
        .agg(F.count(F.lit(1)).alias("common"))
    )
    every = ranked.agg(F.collect_list(user).alias("users")).select(F.explode(pairs(F.col("users"))).alias("pair"))
    every = every.select(
        F.col("pair.a.dst").alias("a"), F.col("pair.b.dst").alias("b"),
        (F.col("pair.a.followers") + F.col("pair.b.followers")).alias("total"),
    )
    shared = F.coalesce("common", F.lit(0))
    return every.join(common, ["a", "b"], "left").select(
        "a", "b", shared.alias("common"), (shared / (F.col("total") - shared)).alias("share")
    )


def post_reach(edges: DataFrame) -> DataFrame:
    """Per vertex, how often a post of the most-followed user must be passed on to reach it.

    A post moves from a user to its followers; unreached vertices have NULL. Every round
    joins only the users reached last to their followers and is checkpointed, so lineage
    stays short; the rounds end when a post reaches nobody new.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    follows = edges.select("src", "dst").distinct().checkpoint()
    author = (
        follows.groupBy("dst").agg(F.count(F.lit(1)).alias("followers"))
        .orderBy(F.desc("followers"), "dst").limit(1)
    )
    newest = author.select(F.col("dst").alias("id"), F.lit(0).alias("steps")).checkpoint()
    reached, steps = newest, 0
    while not newest.isEmpty():
        steps += 1
        followers = follows.join(newest, follows["dst"] == newest["id"], "left_semi").select(F.col("src").alias("id"))
        newest = followers.distinct().join(reached, "id", "left_anti").withColumn("steps", F.lit(steps)).checkpoint()
        reached = reached.union(newest)
    return graph_vertices(follows).select("id").join(reached, "id", "left")


def user_clustering(edges: DataFrame) -> DataFrame:
    """Per vertex: contacts (users linked either way), triangles around it, and the share of
    its pairs of contacts that are linked; NULL with fewer than two contacts.

    Each link points from the user with fewer contacts to the one with more. A triangle then
    has exactly one user from which two links leave, and even the most popular user has few
    links leaving, so the number of open pairs stays far below all pairs of contacts.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    follows = edges.select("src", "dst").distinct().checkpoint()
    links = (
        follows.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    )
    contacts = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("contacts"))
    ends = [contacts.select(F.col("id").alias(end), F.struct("contacts", "id").alias(f"{end}_rank")) for end in "ab"]
    ranked = links.join(ends[0], "a").join(ends[1], "b")
    directed = ranked.select(
        F.least("a_rank", "b_rank")["id"].alias("low"), F.greatest("a_rank", "b_rank").alias("high")
    ).checkpoint()
    first, second = directed.select("low", F.col("high").alias("x")), directed.select("low", F.col("high").alias("y"))
    open_pairs = first.join(second, "low").where("x < y").select("low", F.col("x.id").alias("x"), F.col("y.id").alias("y"))
    closing = directed.select(F.col("low").alias("x"), F.col("high.id").alias("y"))
    around = (
        open_pairs.join(closing, ["x", "y"]).select(F.explode(F.array("low", "x", "y")).alias("id"))
        .groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    )
    number, triangles = F.coalesce("contacts", F.lit(0)), F.coalesce("triangles", F.lit(0))
    return (
        graph_vertices(follows).select("id").join(contacts, "id", "left").join(around, "id", "left")
        .select(
            "id", number.alias("contacts"), triangles.alias("triangles"),
            F.when(number > 1, triangles / (number * (number - 1) / 2)).alias("clustering"),
        )
    )
