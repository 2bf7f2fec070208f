"""Users, clubs and posts: membership reports, posting activity and per-user statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions import month_start, normal_email, utc_date
from shelfspark.sources.tables import Tables, tables

FANTASY = "Fantasia"


def _distinct_clubs(club_ids: str = "club_ids"):
    """Distinct non-null gids of a post's club list."""
    return F.array_distinct(F.filter(F.col(club_ids), lambda g: g.isNotNull()))


# ---------------------------------------------------------------------------------------------
# Clubs


def members_of_all_clubs(spark: SparkSession, source: "str | Tables", category: str = FANTASY) -> DataFrame:
    """Users who are members of every club of ``category`` (exact text): relational division.

    Instead of testing every (user, club) pair, each user's distinct memberships in the
    category are counted and compared with the number of clubs in it. With no such club every
    user qualifies, including users without memberships.
    """
    t = tables(spark, source)
    wanted = t.clubs.filter(F.col("category") == F.lit(category)).select("gid").distinct()
    needed = wanted.agg(F.count(F.lit(1))).scalar()
    held = (t.memberships.join(wanted, "gid", "left_semi").select("uid", "gid").distinct()
            .groupBy("uid").agg(F.count(F.lit(1)).alias("held")))
    return (t.users.select("uid", "name").join(held, "uid", "left")
            .filter(F.coalesce(F.col("held"), F.lit(0)) == needed)
            .select("uid", "name"))


def clubs_missing_for_user(spark: SparkSession, source: "str | Tables", uid: int | None = None,
                           category: str = FANTASY) -> DataFrame:
    """Clubs of ``category`` that a user has not joined; ``uid`` defaults to the lowest member uid."""
    t = tables(spark, source)
    who = t.memberships.agg(F.min("uid")).scalar() if uid is None else F.lit(uid)
    joined = t.memberships.filter(F.col("uid") == who).select("gid")
    return (t.clubs.filter(F.col("category") == F.lit(category))
            .join(joined, "gid", "left_anti").select("gid", "name"))


CLUBS_MISSING_FOR_USER_SQL = """
SELECT g.gid, g.name FROM clubs g
WHERE g.category = 'Fantasia'
  AND g.gid NOT IN (SELECT gid FROM memberships WHERE uid = (SELECT min(uid) FROM memberships)
                    AND gid IS NOT NULL)
"""


def club_members(spark: SparkSession, source: "str | Tables", gid: int | None = None) -> DataFrame:
    """Members of one club with their names and first join time; ``gid`` defaults to the lowest."""
    t = tables(spark, source)
    which = t.memberships.agg(F.min("gid")).scalar() if gid is None else F.lit(gid)
    members = (t.memberships.filter(F.col("gid") == which)
               .groupBy("uid").agg(F.min("joined_at").alias("joined_at")))
    return (members.join(t.users.select("uid", "name"), "uid", "left")
            .select("uid", "name", "joined_at").orderBy("joined_at", "uid"))


CLUB_MEMBERS_SQL = """
SELECT m.uid, any_value(u.name) AS name, min(m.joined_at) AS joined_at
FROM memberships m LEFT JOIN users u ON u.uid = m.uid
WHERE m.gid = (SELECT min(gid) FROM memberships)
GROUP BY m.uid ORDER BY joined_at
"""


def club_activity(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per club: distinct members, posts and polls posted in it, and challenges it runs."""
    t = tables(spark, source)
    clubs = t.clubs.select("gid", "name", "category")
    members = (t.memberships.select("gid", "uid").distinct()
               .groupBy("gid").agg(F.count(F.lit(1)).alias("members")))
    posted = (t.posts.select("pid", "kind", F.explode(_distinct_clubs()).alias("gid"))
              .groupBy("gid", "pid").agg(F.max((F.col("kind") == F.lit("poll")).cast("int")).alias("poll"))
              .groupBy("gid").agg(F.count(F.lit(1)).alias("posts"), F.sum("poll").alias("polls")))
    runs = t.challenges.groupBy("gid").agg(F.count(F.lit(1)).alias("challenges"))
    out = clubs.join(members, "gid", "left").join(posted, "gid", "left").join(runs, "gid", "left")
    return out.select("gid", "name", "category",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ["members", "posts", "polls", "challenges"]])


CLUB_ACTIVITY_SQL = """
WITH pc AS (SELECT DISTINCT p.pid, p.kind, g.gid FROM posts p, unnest(p.club_ids) AS g(gid))
SELECT c.gid, c.name, c.category,
  (SELECT count(DISTINCT uid) FROM memberships m WHERE m.gid = c.gid) AS members,
  (SELECT count(DISTINCT pid) FROM pc WHERE pc.gid = c.gid) AS posts,
  (SELECT count(DISTINCT pid) FROM pc WHERE pc.gid = c.gid AND pc.kind = 'poll') AS polls,
  (SELECT count(*) FROM challenges d WHERE d.gid = c.gid) AS challenges
FROM clubs c
"""


def club_membership_growth(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """New and cumulative members per club and calendar month (UTC) of first joining.

    The running total runs over the small (gid, month) table, one partition per club.
    """
    t = tables(spark, source)
    firsts = (t.memberships.filter(F.col("joined_at").isNotNull())
              .groupBy("gid", "uid").agg(F.min("joined_at").alias("first")))
    per_month = (firsts.groupBy("gid", month_start(utc_date("first")).alias("month"))
                 .agg(F.count(F.lit(1)).alias("new_members")))
    upto = Window.partitionBy("gid").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("total_members", F.sum("new_members").over(upto).cast("bigint"))


CLUB_MEMBERSHIP_GROWTH_SQL = """
WITH f AS (SELECT gid, uid, min(joined_at) AS first FROM memberships
           WHERE joined_at IS NOT NULL GROUP BY gid, uid),
m AS (SELECT gid, CAST(date_trunc('month', first) AS DATE) AS month, count(*) AS new_members
      FROM f GROUP BY 1, 2)
SELECT gid, month, new_members,
       CAST(sum(new_members) OVER (PARTITION BY gid ORDER BY month) AS BIGINT) AS total_members
FROM m
"""


# ---------------------------------------------------------------------------------------------
# Posting and user statistics


def silent_members(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Users with a membership and no post of any kind, with their distinct clubs."""
    t = tables(spark, source)
    clubs = (t.memberships.select("uid", "gid").distinct()
             .groupBy("uid").agg(F.count("gid").alias("total_clubs")))
    return (t.users.select("uid", "name", "email").join(clubs, "uid")
            .join(t.posts.select("uid"), "uid", "left_anti")
            .orderBy(F.desc("total_clubs"), "uid"))


def prolific_posters(spark: SparkSession, source: "str | Tables", more_than: int = 2) -> DataFrame:
    """Users with more than ``more_than`` posts, counting a post once per club it was posted in.

    A post in k distinct clubs adds max(k, 1) to total_posts; clubs_posted_in counts distinct
    gids over all the user's posts. Both are computed per user before the join to users.
    """
    t = tables(spark, source)
    posts = t.posts.select("pid", "uid", _distinct_clubs().alias("gids")).distinct()
    weights = posts.groupBy("uid").agg(
        F.sum(F.greatest(F.size("gids"), F.lit(1))).alias("total_posts"))
    clubs = (posts.select("uid", F.explode("gids").alias("gid")).distinct()
             .groupBy("uid").agg(F.count(F.lit(1)).alias("clubs_posted_in")))
    return (t.users.select("uid", "name").join(weights, "uid")
            .join(clubs, "uid", "left")
            .filter(F.col("total_posts") > F.lit(more_than))
            .select("name", F.col("total_posts").cast("bigint"),
                    F.coalesce("clubs_posted_in", F.lit(0)).cast("bigint").alias("clubs_posted_in"))
            .orderBy(F.desc("total_posts")))


def user_stats_from(t: Tables, only: DataFrame | None = None) -> DataFrame:
    """Per users row: reviews, discussions, all posts and distinct clubs (0 when none).

    ``only`` (distinct uid) limits the work to some users. Posts and memberships are counted in one
    pass, so a task sorts few tables at a time.
    """
    kind = lambda name: F.coalesce(F.col("kind") == F.lit(name), F.lit(False)).cast("int")
    posts = t.posts.select("uid", F.lit(1).alias("post"), F.col("pid").alias("id"), kind("review").alias("review"),
                           kind("discussion").alias("discussion"))
    clubs = t.memberships.filter(F.col("gid").isNotNull()).select(
        "uid", F.lit(0).alias("post"), F.col("gid").alias("id"), F.lit(0).alias("review"), F.lit(0).alias("discussion"))
    once = (posts.unionByName(clubs).groupBy("uid", "post", "id")
            .agg(F.max("review").alias("review"), F.max("discussion").alias("discussion")))
    totals = once.groupBy("uid").agg(
        F.sum("review").alias("total_reviews"), F.sum("discussion").alias("total_discussions"),
        F.sum("post").alias("total_posts"), F.sum(1 - F.col("post")).alias("total_clubs"))
    users = t.users.select("uid", "name")
    if only is not None:
        users, totals = users.join(only, "uid", "left_semi"), totals.join(only, "uid", "left_semi")
    return users.join(totals, "uid", "left").select(
        "uid", "name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                         for c in ["total_reviews", "total_discussions", "total_posts", "total_clubs"]])


def user_stats(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per-user totals of reviews, discussions, posts and club memberships."""
    return tables(spark, source).derived("user_stats", user_stats_from)


USER_STATS_SQL = """
SELECT u.uid, u.name,
  (SELECT count(DISTINCT pid) FROM posts p WHERE p.uid = u.uid AND p.kind = 'review') AS total_reviews,
  (SELECT count(DISTINCT pid) FROM posts p WHERE p.uid = u.uid AND p.kind = 'discussion') AS total_discussions,
  (SELECT count(DISTINCT pid) FROM posts p WHERE p.uid = u.uid) AS total_posts,
  (SELECT count(DISTINCT gid) FROM memberships m WHERE m.uid = u.uid) AS total_clubs
FROM users u
"""


def follower_in_degree(t: Tables) -> DataFrame:
    """(uid, followers): distinct non-null followers of every followed uid."""
    return (t.follows.filter(F.col("followed_uid").isNotNull())
            .groupBy(F.col("followed_uid").alias("uid"))
            .agg(F.count_distinct("follower_uid").alias("followers")))


def active_users_by_followers(spark: SparkSession, source: "str | Tables", more_than: int = 1,
                              stats: DataFrame | None = None) -> DataFrame:
    """Users with more than ``more_than`` posts and at least one follower, by followers.

    ``stats`` may be any table with the user_stats columns (for example a stored version);
    by default it is computed from the snapshot.
    """
    t = tables(spark, source)
    stats = user_stats(spark, t) if stats is None else stats
    active = stats.filter(F.col("total_posts") > F.lit(more_than))
    return (active.join(follower_in_degree(t).filter(F.col("followers") > 0), "uid")
            .select("name", "total_reviews", "total_discussions", "total_posts", "total_clubs",
                    F.col("followers").cast("bigint"))
            .orderBy(F.desc("followers")))


def user_posts(spark: SparkSession, source: "str | Tables", uid: int | None = None) -> DataFrame:
    """One user's posts, newest first, with the reviewed book's title; ``uid`` defaults to the lowest poster."""
    t = tables(spark, source)
    who = t.posts.agg(F.min("uid")).scalar() if uid is None else F.lit(uid)
    mine = t.posts.filter(F.col("uid") == who)
    titles = t.books.select(F.col("isbn").alias("_isbn"), F.col("title"))
    joined = mine.join(titles, (F.col("kind") == F.lit("review")) & (F.col("isbn") == F.col("_isbn")), "left")
    return (joined.select("pid", "kind", "posted_at", "title", "rating", "question",
                          F.size(_distinct_clubs()).cast("bigint").alias("clubs"))
            .orderBy(F.desc("posted_at"), "pid"))


USER_POSTS_SQL = """
SELECT p.pid, p.kind, p.posted_at, b.title, p.rating, p.question,
       (SELECT count(DISTINCT g) FROM unnest(p.club_ids) AS t(g) WHERE g IS NOT NULL) AS clubs
FROM posts p LEFT JOIN books b ON p.kind = 'review' AND b.isbn = p.isbn
WHERE p.uid = (SELECT min(uid) FROM posts)
ORDER BY p.posted_at DESC, p.pid
"""


def posts_by_month(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Distinct posts and posters per calendar month (UTC) and kind."""
    t = tables(spark, source)
    return (t.posts.filter(F.col("posted_at").isNotNull())
            .groupBy(month_start(utc_date("posted_at")).alias("month"), "kind")
            .agg(F.count_distinct("pid").alias("posts"), F.count_distinct("uid").alias("posters")))


POSTS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', posted_at) AS DATE) AS month, kind,
       count(DISTINCT pid) AS posts, count(DISTINCT uid) AS posters
FROM posts WHERE posted_at IS NOT NULL GROUP BY 1, 2
"""


def shared_emails(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Email addresses (trimmed, lower-cased) held by two or more accounts."""
    t = tables(spark, source)
    return (t.users.select("uid", normal_email("email").alias("email"))
            .filter(F.col("email").isNotNull())
            .groupBy("email").agg(F.count_distinct("uid").alias("accounts"), F.min("uid").alias("first_uid"))
            .filter(F.col("accounts") >= 2))


SHARED_EMAILS_SQL = """
WITH n AS (SELECT uid, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email FROM users)
SELECT email, count(DISTINCT uid) AS accounts, min(uid) AS first_uid
FROM n WHERE email IS NOT NULL AND email <> ''
GROUP BY email HAVING count(DISTINCT uid) >= 2
"""
