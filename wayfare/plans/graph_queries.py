"""Follow-graph jobs over a data folder holding the `social_dump` table of raw dump lines.

Each job parses the dump, builds the graph it needs and returns a lazy DataFrame, except the
PageRank jobs, which iterate. Reference queries in DuckDB SQL sit beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators import circles, suggestions
from wayfare.operators import graph as ops
from wayfare.session import dataset_tag, ensure_checkpoint_dir, shared_path
from wayfare.sources.social import follow_pairs as parse_follow_pairs
from wayfare.sources.tables import read_table


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_follow_pairs(read_table(spark, data_dir, "social_dump"))


def _edges(spark: SparkSession, data_dir: str, weighted: bool = True) -> DataFrame:
    return ops.graph_edges(_pairs(spark, data_dir), weighted=weighted)


# Follow pairs parsed from the dump: lines with exactly two digit runs, both fitting 64 bits.
PAIRS_SQL = """
SELECT src, dst FROM (
  SELECT TRY_CAST(r[1] AS BIGINT) AS src, TRY_CAST(r[2] AS BIGINT) AS dst
  FROM (SELECT regexp_extract_all(line, '[0-9]+') AS r FROM social_dump) WHERE len(r) = 2)
WHERE src IS NOT NULL AND dst IS NOT NULL
"""

_EDGES_SQL = f"SELECT src, dst, count(*) AS weight FROM ({PAIRS_SQL}) GROUP BY src, dst"


def follow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One follow pair per dump line holding exactly two numbers."""
    return _pairs(spark, data_dir)


FOLLOW_PAIRS_SQL = PAIRS_SQL


def graph_tables(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Where `social_graph_load` keeps the edge and vertex tables of an input folder."""
    folder = shared_path(spark, "tables", dataset_tag(data_dir), "social_graph")
    return f"{folder}/edges", f"{folder}/vertices"


def social_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the follow graph of the raw dump as an edge and a vertex table; returns the edges.

    The dump is parsed once; the vertices come from the stored edges.
    """
    edges_path, vertices_path = graph_tables(spark, data_dir)
    _edges(spark, data_dir).write.mode("overwrite").parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    ops.graph_vertices(edges).write.mode("overwrite").parquet(vertices_path)
    return edges


SOCIAL_GRAPH_LOAD_SQL = _EDGES_SQL


def graph_edges_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct follow edges, every weight one."""
    return _edges(spark, data_dir, weighted=False)


GRAPH_EDGES_UNWEIGHTED_SQL = f"SELECT DISTINCT src, dst, 1::BIGINT AS weight FROM ({PAIRS_SQL})"


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id once, with the id as its attribute."""
    return ops.graph_vertices(_pairs(spark, data_dir))


GRAPH_VERTICES_SQL = f"""
SELECT id, id AS attr FROM (SELECT src AS id FROM ({PAIRS_SQL}) UNION SELECT dst FROM ({PAIRS_SQL}))
"""


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weighted edge with both endpoints' attributes; the dump is parsed once."""
    ensure_checkpoint_dir(spark)
    edges = _edges(spark, data_dir).checkpoint()
    return ops.graph_triplets(edges, ops.graph_vertices(edges))


GRAPH_TRIPLETS_SQL = f"""
SELECT src, src AS src_attr, dst, dst AS dst_attr, weight FROM ({_EDGES_SQL})
"""


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users each user follows and is followed by."""
    return ops.user_degrees(_edges(spark, data_dir))


_DEGREES_SQL = f"""
SELECT id, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree FROM (
  SELECT src AS id, 1 AS o, 0 AS i FROM ({_EDGES_SQL})
  UNION ALL SELECT dst, 0, 1 FROM ({_EDGES_SQL}))
GROUP BY id
"""

USER_DEGREES_SQL = _DEGREES_SQL


def out_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users have each out-degree."""
    return ops.out_degree_distribution(_edges(spark, data_dir))


OUT_DEGREE_DISTRIBUTION_SQL = f"""
SELECT out_degree, count(*) AS users FROM ({_DEGREES_SQL}) GROUP BY out_degree
"""


def mutual_follow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct users following each other."""
    return ops.mutual_follow_pairs(_edges(spark, data_dir))


MUTUAL_FOLLOW_PAIRS_SQL = f"""
SELECT e.src AS a, e.dst AS b FROM ({_EDGES_SQL}) e
JOIN ({_EDGES_SQL}) r ON r.src = e.dst AND r.dst = e.src
WHERE e.src < e.dst
"""


def most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user with the most outgoing follow edges."""
    return ops.most_active_user(_edges(spark, data_dir))


MOST_ACTIVE_USER_SQL = f"""
SELECT src AS id FROM ({_EDGES_SQL}) GROUP BY src ORDER BY count(*) DESC, src LIMIT 1
"""


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every user, iterated to a tolerance of 0.0001."""
    return ops.pagerank(_edges(spark, data_dir), tol=0.0001)


# PageRank as a recursive query: each step carries the deltas still above the tolerance.
_RANKS_SQL = f"""
WITH RECURSIVE
links AS (SELECT DISTINCT src, dst FROM ({PAIRS_SQL})),
shares AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS share FROM links),
verts AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
walk(step, id, delta) AS (
  SELECT 0, id, 0.15::DOUBLE FROM verts
  UNION ALL
  SELECT w.step + 1, s.dst, 0.85 * sum(w.delta * s.share)
  FROM walk w JOIN shares s ON s.src = w.id
  WHERE w.delta > 0.0001
  GROUP BY w.step + 1, s.dst
),
raw AS (SELECT id, sum(delta) AS r FROM walk GROUP BY id)
SELECT id, r * (SELECT count(*) FROM raw) / (SELECT sum(r) FROM raw) AS rank FROM raw
"""

PAGERANK_SQL = _RANKS_SQL


def top_pagerank_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user with the highest PageRank (ranks rounded to six places)."""
    return ops.top_ranked(pagerank(spark, data_dir), digits=6)


TOP_PAGERANK_USER_SQL = f"""
SELECT id FROM ({_RANKS_SQL}) ORDER BY round(rank, 6) DESC, id LIMIT 1
"""


def social_graph_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most active user and the top PageRank user, from the raw dump, in one row."""
    edges = _edges(spark, data_dir)
    active = ops.most_active_user(edges).select(F.col("id").alias("most_active_user"))
    top = ops.top_ranked(ops.pagerank(edges, tol=0.0001), 6).select(
        F.col("id").alias("top_pagerank_user")
    )
    # Both sides hold at most one row; a key-less inner join of two single rows.
    return active.withColumn("k", F.lit(1)).join(top.withColumn("k", F.lit(1)), on="k").drop("k")


SOCIAL_GRAPH_RANKINGS_SQL = f"""
SELECT m.id AS most_active_user, t.id AS top_pagerank_user
FROM ({MOST_ACTIVE_USER_SQL}) m, ({TOP_PAGERANK_USER_SQL}) t
"""


def follower_overlap_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers that each two of the hundred most-followed users have in common."""
    return ops.follower_overlap(_pairs(spark, data_dir))


FOLLOWER_OVERLAP_TOP_USERS_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({PAIRS_SQL})),
top AS (SELECT dst, count(*) AS n FROM e GROUP BY dst ORDER BY n DESC, dst LIMIT 100),
common AS (SELECT x.dst AS a, y.dst AS b, count(*) AS common
           FROM (SELECT * FROM e SEMI JOIN top USING (dst)) x JOIN (SELECT * FROM e SEMI JOIN top USING (dst)) y
             ON x.src = y.src AND x.dst < y.dst GROUP BY ALL)
SELECT p.dst AS a, q.dst AS b, coalesce(common, 0) AS common,
       coalesce(common, 0) / (p.n + q.n - coalesce(common, 0))::DOUBLE AS share
FROM top p JOIN top q ON p.dst < q.dst LEFT JOIN common ON common.a = p.dst AND common.b = q.dst
"""


def post_reach_of_top_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a post by the most-followed user must be passed on to reach each user."""
    return ops.post_reach(_pairs(spark, data_dir))


POST_REACH_OF_TOP_USER_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({PAIRS_SQL})),
author AS (SELECT dst AS id FROM e GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1),
moves AS (SELECT id, 0 AS steps FROM author
          UNION SELECT src, steps + 1 FROM moves JOIN e ON dst = id WHERE steps < 30)
SELECT id, min(steps)::INT AS steps FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) LEFT JOIN moves USING (id)
GROUP BY id
"""


def user_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles around each user, and how closely the user's contacts are linked."""
    return ops.user_clustering(_pairs(spark, data_dir))


USER_CLUSTERING_SQL = f"""
WITH p AS (SELECT DISTINCT src, dst FROM ({PAIRS_SQL})),
e AS (SELECT src AS a, dst AS b FROM p WHERE src <> dst UNION SELECT dst, src FROM p WHERE src <> dst),
contacts AS (SELECT a AS id, count(*) AS contacts FROM e GROUP BY a),
triangles AS (SELECT x.a AS id, count(*) AS triangles
              FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT id, coalesce(contacts, 0) AS contacts, coalesce(triangles, 0) AS triangles,
       CASE WHEN contacts > 1 THEN coalesce(triangles, 0) / (contacts * (contacts - 1) / 2) END AS clustering
FROM (SELECT src AS id FROM p UNION SELECT dst FROM p) LEFT JOIN contacts USING (id) LEFT JOIN triangles USING (id)
"""


def mutual_reach_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circles of users who can all reach each other by following follows."""
    return circles.mutual_reach_circles(_pairs(spark, data_dir))


# Lists every pair of users with a path between them, so it suits small graphs only.
MUTUAL_REACH_CIRCLES_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({PAIRS_SQL})),
reach AS (SELECT src AS a, dst AS b FROM e UNION SELECT a, dst FROM reach JOIN e ON b = src),
together AS (SELECT a, b FROM reach SEMI JOIN (SELECT b AS a, a AS b FROM reach) back USING (a, b) WHERE a <> b)
SELECT id, least(id, min(b)) AS circle_id, count(b) + 1 AS members
FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) LEFT JOIN together ON a = id GROUP BY id
"""


def user_core_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each user sits in the densely linked core of the follow graph."""
    return circles.user_core_levels(_pairs(spark, data_dir))


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten users whom each user may want to follow, as many of those it follows do."""
    return suggestions.follow_suggestions(_pairs(spark, data_dir))


# Walks every path of two follows, so it suits small graphs only.
FOLLOW_SUGGESTIONS_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({PAIRS_SQL}) WHERE src <> dst),
found AS (SELECT x.src AS id, y.dst AS suggestion, count(*) AS common
          FROM e x JOIN e y ON y.src = x.dst WHERE x.src <> y.dst GROUP BY ALL)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY common DESC, suggestion)::INT AS position, suggestion, common
FROM found ANTI JOIN (SELECT src AS id, dst AS suggestion FROM e) followed USING (id, suggestion)
QUALIFY position <= 10
"""
