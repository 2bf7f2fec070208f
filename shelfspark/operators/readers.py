"""Readers over time: who stays active, and each reader's year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions import month_start, non_empty, utc_date
from shelfspark.operators.shelves import SHELF_STATE_SQL, read_entries
from shelfspark.session import stored
from shelfspark.sources.tables import Tables, tables

# Months in one mask.
SPAN = 60


def months_between(start: Column, end: Column) -> Column:
    """Whole calendar months from one first-of-month date to another."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_masks(rows: DataFrame, who: str, moment: str) -> DataFrame:
    """The months in which each ``who`` has a row, as bits of one 64-bit mask per five years (``era``)."""
    day = utc_date(moment)
    month = F.year(day) * 12 + F.month(day) - 1
    return (rows.select(who, month.alias("month")).filter(F.col("month").isNotNull())
            .groupBy(who, F.floor(F.col("month") / SPAN).alias("era"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(month % {SPAN} AS INT))")).alias("months")))


def reader_retention(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per joining month and number of months since: users who joined then, and those active in that month.

    A post, vote, purchase or shelf change makes a user active. Every table is folded into month masks
    before it is shuffled, shelf changes per bookcase; the masks are then merged per user. So each user
    is counted once per month without comparing activity rows.
    """
    t = tables(spark, source)
    shelves = month_masks(t.shelf_changes, "eid", "changed_at").join(t.bookcases.select("eid", "uid"), "eid")
    masks = [month_masks(t.posts, "uid", "posted_at"), month_masks(t.votes, "uid", "voted_at"),
             month_masks(t.purchase_items, "uid", "purchased_at"), shelves.select("uid", "era", "months")]
    active = reduce(DataFrame.unionByName, masks).groupBy("uid", "era").agg(F.bit_or("months").alias("months"))
    joined = t.users.select("uid", month_start(utc_date("joined_at")).alias("cohort"))
    since = F.col("era") * SPAN + F.col("bit") - (F.year("cohort") * 12 + F.month("cohort") - 1)
    counts = (joined.join(active, "uid").groupBy("cohort", "era", "months").agg(F.count(F.lit(1)).alias("users"))
              .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(SPAN - 1))))
              .filter(F.expr("shiftright(months, bit) & 1") == 1)
              .groupBy("cohort", since.cast("int").alias("months_since")).agg(F.sum("users").alias("active"))
              .filter(F.col("months_since") >= 0))
    sizes = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort").select("cohort", "months_since", "cohort_size", "active")


READER_RETENTION_SQL = """
WITH a AS (SELECT uid, posted_at AS at FROM posts UNION ALL SELECT uid, voted_at FROM votes
           UNION ALL SELECT uid, purchased_at FROM purchase_items
           UNION ALL SELECT b.uid, c.changed_at FROM shelf_changes c JOIN bookcases b ON b.eid = c.eid),
u AS (SELECT uid, CAST(date_trunc('month', joined_at) AS DATE) AS cohort FROM users),
m AS (SELECT u.cohort, u.uid, CAST(date_diff('month', u.cohort, date_trunc('month', a.at)) AS INTEGER) AS months_since
      FROM u JOIN a ON a.uid = u.uid)
SELECT m.cohort, m.months_since, (SELECT count(*) FROM u WHERE u.cohort = m.cohort) AS cohort_size, count(DISTINCT m.uid) AS active
FROM m WHERE m.months_since >= 0 GROUP BY m.cohort, m.months_since
"""


def year_in_books(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Each reader's year: books read, favourite genre, reviews written and the share of readers left behind.

    ``ahead_of`` comes from the year's histogram of book counts: its running total below a reader's
    count is the number of readers with fewer books. That table has a row per distinct count, so no task
    ever ranks all readers of a year. Books without a known genre count as books only.
    """
    t = tables(spark, source)
    dated = (read_entries(t).filter(non_empty("isbn") & F.col("added_on").isNotNull())
             .join(t.users.select("uid"), "uid", "left_semi"))
    read = stored(dated.select("uid", F.year("added_on").alias("year"), "isbn").distinct())
    counts = read.groupBy("uid", "year").agg(F.count(F.lit(1)).alias("books"))
    histogram = counts.groupBy("year", "books").agg(F.count(F.lit(1)).alias("readers"))
    below = Window.partitionBy("year").orderBy("books").rowsBetween(Window.unboundedPreceding, -1)
    shares = histogram.select("year", "books", (F.coalesce(F.sum("readers").over(below), F.lit(0))
                                                / F.sum("readers").over(Window.partitionBy("year"))).alias("ahead_of"))
    genres = t.books.select("isbn", F.explode(F.array_distinct("genres")).alias("genre")).filter(F.col("genre").isNotNull())
    favourite = (read.join(genres, "isbn").groupBy("uid", "year", "genre").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("uid", "year").agg(F.min_by("genre", F.struct(-F.col("n"), "genre")).alias("top_genre")))
    reviews = (t.posts.filter(F.col("kind") == F.lit("review")).groupBy("uid", F.year(utc_date("posted_at")).alias("year"))
               .agg(F.count(F.lit(1)).alias("reviews")))
    return (counts.join(shares, ["year", "books"]).join(favourite, ["uid", "year"], "left").join(reviews, ["uid", "year"], "left")
            .select("uid", "year", "books", "top_genre", F.coalesce("reviews", F.lit(0)).alias("reviews"), "ahead_of"))


YEAR_IN_BOOKS_SQL = f"""
WITH r AS (SELECT DISTINCT b.uid, CAST(year(s.added_on) AS INTEGER) AS year, s.isbn
           FROM ({SHELF_STATE_SQL}) s JOIN bookcases b ON s.eid = b.eid
           WHERE s.shelf = 'Lidos' AND s.isbn <> '' AND s.added_on IS NOT NULL AND b.uid IN (SELECT uid FROM users)),
n AS (SELECT uid, year, count(*) AS books FROM r GROUP BY uid, year),
g AS (SELECT r.uid, r.year, x.genre, count(DISTINCT r.isbn) AS n
      FROM r JOIN (SELECT isbn, unnest(genres) AS genre FROM books) x ON x.isbn = r.isbn WHERE x.genre IS NOT NULL GROUP BY ALL),
h AS (SELECT *, row_number() OVER (PARTITION BY uid, year ORDER BY n DESC, genre) AS rk FROM g)
SELECT n.uid, n.year, n.books, h.genre AS top_genre,
  (SELECT count(*) FROM posts p WHERE p.uid = n.uid AND p.kind = 'review' AND year(p.posted_at) = n.year) AS reviews,
  CAST((SELECT count(*) FROM n o WHERE o.year = n.year AND o.books < n.books) AS DOUBLE)
    / (SELECT count(*) FROM n o WHERE o.year = n.year) AS ahead_of
FROM n LEFT JOIN h ON h.uid = n.uid AND h.year = n.year AND h.rk = 1
"""
