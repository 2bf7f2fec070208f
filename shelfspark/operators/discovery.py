"""What readers are shown: new posts and unread books of the people they follow, and readers like them."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions import non_empty
from shelfspark.functions.hubs import PAIRS_PER_TASK, join_hubs
from shelfspark.operators.graph import edges
from shelfspark.operators.shelves import SHELF_STATE_SQL, read_entries
from shelfspark.session import stored
from shelfspark.sources.tables import Tables, tables


def newest_posts(posts: DataFrame, k: int) -> DataFrame:
    """The ``k`` newest posts of every author, ties by the smaller pid."""
    newest = Window.partitionBy("uid").orderBy(F.desc("posted_at"), "pid")
    return (posts.select("uid", "pid", "posted_at").withColumn("_rank", F.row_number().over(newest))
            .filter(F.col("_rank") <= F.lit(k)).drop("_rank"))


def home_feed(spark: SparkSession, source: "str | Tables", k: int = 20, pairs_per_part: int = PAIRS_PER_TASK) -> DataFrame:
    """The ``k`` newest posts by the people each user follows, newest first.

    No feed can hold more than an author's ``k`` newest posts, so only those meet the followers. The
    join splits authors with very many followers (:func:`join_hubs`).
    """
    t = tables(spark, source)
    follows = edges(t).select(F.col("dst").alias("author_uid"), F.col("src").alias("uid"))
    posts = newest_posts(t.posts, k).withColumnRenamed("uid", "author_uid")
    feed = Window.partitionBy("uid").orderBy(F.desc("posted_at"), "pid")
    return (join_hubs(follows, posts, "author_uid", pairs_per_part)
            .withColumn("rank", F.row_number().over(feed)).filter(F.col("rank") <= F.lit(k))
            .select("uid", "rank", "pid", "author_uid", "posted_at"))


HOME_FEED_SQL = """
SELECT f.uid, CAST(f.rank AS INTEGER) AS rank, f.pid, f.author_uid, f.posted_at FROM (
  SELECT e.follower_uid AS uid, p.pid, p.uid AS author_uid, p.posted_at,
         row_number() OVER (PARTITION BY e.follower_uid ORDER BY p.posted_at DESC, p.pid) AS rank
  FROM (SELECT DISTINCT follower_uid, followed_uid FROM follows WHERE follower_uid <> followed_uid) e
  JOIN posts p ON p.uid = e.followed_uid) f
WHERE f.rank <= 20
"""


def books_of_readers(t: Tables) -> DataFrame:
    """Distinct (uid, isbn) of non-empty isbns on the read shelves of each owner."""
    return read_entries(t).filter(non_empty("isbn")).select("uid", "isbn").distinct()


def recommend_books(spark: SparkSession, source: "str | Tables", k: int = 10, pairs_per_part: int = PAIRS_PER_TASK) -> DataFrame:
    """Per follower, the ``k`` unread books that most of the people they follow have read.

    Each reader's books are handed to their followers; readers with very many followers are split by
    the number of pairs they give (:func:`join_hubs`). Equal (follower, book) pairs are counted before
    the shuffle, then the follower's own books are taken out and the rest ranked, ties by isbn.
    """
    t = tables(spark, source)
    reads = stored(books_of_readers(t).join(t.books.select("isbn"), "isbn", "left_semi"))
    follows = edges(t).select(F.col("dst").alias("reader"), F.col("src").alias("uid"))
    offered = (join_hubs(follows, reads.withColumnRenamed("uid", "reader"), "reader", pairs_per_part)
               .groupBy("uid", "isbn").agg(F.count(F.lit(1)).alias("read_by")))
    best = Window.partitionBy("uid").orderBy(F.desc("read_by"), "isbn")
    return (offered.join(reads, ["uid", "isbn"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= F.lit(k))
            .select("uid", "isbn", "rank", "read_by"))


RECOMMEND_BOOKS_SQL = f"""
WITH r AS (SELECT DISTINCT b.uid, s.isbn FROM ({SHELF_STATE_SQL}) s JOIN bookcases b ON s.eid = b.eid
           WHERE s.shelf = 'Lidos' AND s.isbn IN (SELECT isbn FROM books)),
c AS (SELECT f.follower_uid AS uid, r.isbn, count(DISTINCT f.followed_uid) AS read_by
      FROM follows f JOIN r ON r.uid = f.followed_uid WHERE f.follower_uid <> f.followed_uid GROUP BY ALL),
k AS (SELECT c.*, row_number() OVER (PARTITION BY uid ORDER BY read_by DESC, isbn) AS rank
      FROM c WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.uid = c.uid AND r.isbn = c.isbn))
SELECT uid, isbn, CAST(rank AS INTEGER) AS rank, read_by FROM k WHERE rank <= 10
"""


def similar_readers(spark: SparkSession, source: "str | Tables", min_similarity: "float | str" = 0.3, min_common: int = 3,
                    pairs_per_part: int = PAIRS_PER_TASK) -> DataFrame:
    """Pairs of readers who share at least ``min_common`` books and ``min_similarity`` of all their books.

    No qualifying pair is lost, and few others are compared. A reader of n books must share at least
    need(n) = max(``min_common``, ``min_similarity`` * n) of them with a similar reader. Everyone's books
    are ordered from the rarest to the most read; if two readers are similar, they share one among their
    first n - need(n) + 1 books. So only those meet in the join, and the most read books, which would
    give most pairs, come last. There, the sizes and the books left after the shared one must still
    allow a link. Each remaining pair is compared in full. The similarity is taken as the exact decimal.
    """
    t = tables(spark, source)
    least = Fraction(str(min_similarity))
    top, bottom = F.lit(least.numerator), F.lit(least.denominator)
    reads = stored(books_of_readers(t))
    rarity = reads.groupBy("isbn").agg(F.count(F.lit(1)).alias("readers")).filter(F.col("readers") > 1)
    # Books that nobody else read count in the size, but link nobody.
    sizes = reads.groupBy("uid").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= F.lit(min_common))
    shared = (reads.join(rarity, "isbn").groupBy("uid").agg(F.array_sort(F.collect_list(F.struct("readers", "isbn"))).alias("books")))
    people = stored(sizes.join(shared, "uid").select("uid", "n", F.col("books.isbn").alias("books")))
    need = F.greatest(F.lit(min_common), F.ceil(F.col("n") * top / bottom))
    # The ``n - size(books)`` books read by one reader alone are the rarest of all.
    first = F.slice("books", 1, F.greatest(F.size("books") - need + 1, F.lit(0)).cast("int"))
    entries = people.select("uid", "n", F.size("books").alias("linked"), F.posexplode(first).alias("at", "isbn"))
    side = lambda s: entries.select("isbn", *(F.col(c).alias(f"{c}_{s}") for c in ("uid", "n", "linked", "at")))
    n, left = F.col("n_low") + F.col("n_high"), F.least(F.col("linked_low") - F.col("at_low"), F.col("linked_high") - F.col("at_high"))
    # common / (n - common) >= top / bottom, with common at most the books from the shared one on.
    pairs = (join_hubs(side("low"), side("high"), "isbn", pairs_per_part)
             .filter((F.col("uid_low") < F.col("uid_high")) & (left >= F.lit(min_common)) & ((top + bottom) * left >= top * n))
             .select("uid_low", "uid_high").distinct())
    # A pair's first common book is among both readers' first ones, so ``left`` never rules out a link there.
    whole = lambda s: people.select(F.col("uid").alias(f"uid_{s}"), F.col("n").alias(f"n_{s}"), F.col("books").alias(f"books_{s}"))
    compared = (pairs.join(whole("low"), "uid_low").join(whole("high"), "uid_high")
                .withColumn("common", F.size(F.array_intersect("books_low", "books_high")).cast("bigint")))
    union = n - F.col("common")
    return (compared.filter((F.col("common") >= F.lit(min_common)) & (F.col("common") * bottom >= top * union))
            .select("uid_low", "uid_high", "common", (F.col("common") / union).alias("similarity")))


SIMILAR_READERS_SQL = f"""
WITH r AS (SELECT DISTINCT b.uid, s.isbn FROM ({SHELF_STATE_SQL}) s JOIN bookcases b ON s.eid = b.eid
           WHERE s.shelf = 'Lidos' AND s.isbn <> ''),
n AS (SELECT uid, count(*) AS n FROM r GROUP BY uid),
c AS (SELECT a.uid AS uid_low, b.uid AS uid_high, count(*) AS common FROM r a JOIN r b ON a.isbn = b.isbn AND a.uid < b.uid GROUP BY ALL)
SELECT c.*, CAST(common AS DOUBLE) / (x.n + y.n - common) AS similarity
FROM c JOIN n x ON x.uid = uid_low JOIN n y ON y.uid = uid_high
WHERE common >= 3 AND 10 * common >= 3 * (x.n + y.n - common)
"""
