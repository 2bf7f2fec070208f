"""Polls: popularity, per-option results and approximate voter counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.sources.tables import Tables, tables


def poll_options(t: Tables) -> DataFrame:
    """Distinct (pid, option_id) over the non-null option ids of posts whose kind is 'poll'."""
    return (t.posts.filter(F.col("kind") == F.lit("poll"))
            .select("pid", F.explode("option_ids").alias("option_id"))
            .filter(F.col("option_id").isNotNull()).distinct())


def option_votes(t: Tables) -> DataFrame:
    """(pid, option_id, uid) of distinct votes on poll options."""
    votes = t.votes.select("option_id", "uid").filter(F.col("uid").isNotNull()).distinct()
    return poll_options(t).join(votes, "option_id")


def popular_polls(spark: SparkSession, source: "str | Tables", more_than: int = 5) -> DataFrame:
    """Polls with more than ``more_than`` distinct voters, one row per distinct club name.

    Voters and voted options are counted per poll before the club names are attached, so the
    club fan-out never multiplies votes. A poll without clubs, or in a club that does not
    exist, gets a null club name.
    """
    t = tables(spark, source)
    totals = (option_votes(t).groupBy("pid")
              .agg(F.count_distinct("uid").alias("total_votes"),
                   F.count_distinct("option_id").alias("total_options"))
              .filter(F.col("total_votes") > F.lit(more_than)))
    polls = t.posts.filter(F.col("kind") == F.lit("poll")).select(
        "pid", "question", F.explode_outer("club_ids").alias("gid"))
    names = t.clubs.select("gid", F.col("name").alias("club"))
    return (polls.join(totals, "pid").join(names, "gid", "left")
            .select("pid", "question", "club", "total_votes", "total_options").distinct()
            .select("question", "club", "total_votes", "total_options")
            .orderBy(F.desc("total_votes"), "question", "club"))


POPULAR_POLLS_SQL = """
WITH e AS (SELECT * FROM posts WHERE kind = 'poll'),
o AS (SELECT DISTINCT e.pid, x.option_id FROM e, unnest(e.option_ids) AS x(option_id)
      WHERE x.option_id IS NOT NULL),
v AS (SELECT o.pid, count(DISTINCT vv.uid) AS total_votes, count(DISTINCT o.option_id) AS total_options
      FROM o JOIN votes vv ON vv.option_id = o.option_id GROUP BY o.pid),
pg AS (SELECT e.pid, g.gid
       FROM e, unnest(CASE WHEN len(e.club_ids) = 0 THEN [NULL] ELSE e.club_ids END) AS g(gid))
SELECT question, club, total_votes, total_options FROM (
  SELECT DISTINCT e.pid, e.question, c.name AS club, v.total_votes, v.total_options
  FROM e JOIN v ON v.pid = e.pid
  JOIN pg ON pg.pid = e.pid
  LEFT JOIN clubs c ON c.gid = pg.gid
  WHERE v.total_votes > 5)
ORDER BY total_votes DESC
"""


def poll_results(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Distinct voters of every option of every poll, and its share of the poll's voters."""
    t = tables(spark, source)
    opts = poll_options(t)
    ov = option_votes(t)
    per_option = ov.groupBy("pid", "option_id").agg(F.count(F.lit(1)).alias("votes"))
    per_poll = ov.groupBy("pid").agg(F.count_distinct("uid").alias("voters"))
    return (opts.join(per_option, ["pid", "option_id"], "left").join(per_poll, "pid", "left")
            .select("pid", "option_id", F.coalesce("votes", F.lit(0)).cast("bigint").alias("votes"),
                    F.when(F.col("voters") > 0,
                           F.coalesce("votes", F.lit(0)).cast("double") / F.col("voters"))
                    .alias("share")))


POLL_RESULTS_SQL = """
WITH o AS (SELECT DISTINCT p.pid, x.option_id FROM posts p, unnest(p.option_ids) AS x(option_id)
           WHERE p.kind = 'poll' AND x.option_id IS NOT NULL),
ov AS (SELECT DISTINCT o.pid, o.option_id, v.uid FROM o JOIN votes v ON v.option_id = o.option_id
       WHERE v.uid IS NOT NULL),
pv AS (SELECT pid, count(DISTINCT uid) AS voters FROM ov GROUP BY pid)
SELECT o.pid, o.option_id,
  (SELECT count(DISTINCT uid) FROM ov WHERE ov.pid = o.pid AND ov.option_id = o.option_id) AS votes,
  CAST((SELECT count(DISTINCT uid) FROM ov WHERE ov.pid = o.pid AND ov.option_id = o.option_id) AS DOUBLE)
    / pv.voters AS share
FROM o LEFT JOIN pv ON pv.pid = o.pid
"""


def approx_poll_voters(spark: SparkSession, source: "str | Tables", lg_k: int = 14) -> DataFrame:
    """Estimated distinct voters per poll (HyperLogLog sketch of 2^``lg_k`` cells, merged map-side)."""
    t = tables(spark, source)
    votes = t.votes.select("option_id", "uid")
    return (poll_options(t).join(votes, "option_id").groupBy("pid")
            .agg(F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_k)), F.lit(1)).cast("bigint").alias("voters")))


APPROX_POLL_VOTERS_EXACT_SQL = """
WITH o AS (SELECT DISTINCT p.pid, x.option_id FROM posts p, unnest(p.option_ids) AS x(option_id)
           WHERE p.kind = 'poll' AND x.option_id IS NOT NULL)
SELECT o.pid, count(DISTINCT v.uid) AS voters FROM o JOIN votes v ON v.option_id = o.option_id GROUP BY o.pid
"""
