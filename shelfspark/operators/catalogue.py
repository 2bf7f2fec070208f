"""Books, genres, authors and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.sources.tables import Tables, tables


def genre_pairs(t: Tables) -> DataFrame:
    """Distinct (isbn, genre) over the non-null elements of each book's genres list."""
    return (t.books.select("isbn", F.explode("genres").alias("genre"))
            .filter(F.col("genre").isNotNull()).distinct())


def author_books(t: Tables) -> DataFrame:
    """Distinct (uid, isbn) of authors (users with is_author) and the books listing them."""
    authors = t.users.filter(F.col("is_author")).select("uid")
    listed = (t.books.select("isbn", F.explode("author_uids").alias("uid"))
              .filter(F.col("uid").isNotNull()).distinct())
    return listed.join(authors, "uid", "left_semi")


def reviews(t: Tables) -> DataFrame:
    """Distinct (pid, isbn, rating) of posts whose kind is exactly 'review'."""
    return (t.posts.filter(F.col("kind") == F.lit("review"))
            .select("pid", "isbn", "rating").distinct())


def review_totals(t: Tables) -> DataFrame:
    """Per reviewed isbn: distinct reviews, and the sum and number of non-null ratings."""
    return reviews(t).groupBy("isbn").agg(
        F.count_distinct("pid").alias("reviews"),
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_n"))


def multi_genre_authors(spark: SparkSession, source: "str | Tables", more_than: int = 1) -> DataFrame:
    """Authors whose books span more than ``more_than`` distinct genres (grouped by uid)."""
    t = tables(spark, source)
    genres = (author_books(t).join(genre_pairs(t), "isbn").select("uid", "genre").distinct()
              .groupBy("uid").agg(F.count(F.lit(1)).alias("distinct_genres"))
              .filter(F.col("distinct_genres") > F.lit(more_than)))
    return (t.users.select("uid", F.col("name").alias("author"), "nationality")
            .join(genres, "uid").select("author", "nationality", "distinct_genres"))


def book_popularity_by_genre(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Reviews and mean rating of each book within each of its genres.

    Reviews are aggregated per isbn before meeting the (isbn, genre) pairs, so the join fans out
    per genre of a book, not per review.
    """
    t = tables(spark, source)
    per_book = review_totals(t)
    return (genre_pairs(t).join(t.books.select("isbn", "title"), "isbn")
            .join(per_book, "isbn", "left")
            .select("genre", "title",
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("total_reviews"),
                    (F.col("rating_sum").cast("double") / F.col("rating_n")).alias("avg_rating"))
            .orderBy("genre", F.desc("total_reviews"), "title"))


def genre_popularity(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per genre: books having it, distinct reviews of those books and their mean rating."""
    t = tables(spark, source)
    pairs = genre_pairs(t)
    books = pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("books"))
    rated = (reviews(t).join(pairs, "isbn").select("genre", "pid", "rating").distinct()
             .groupBy("genre").agg(F.count_distinct("pid").alias("reviews"),
                                   (F.sum("rating").cast("double") / F.count("rating")).alias("avg_rating")))
    return (books.join(rated, "genre", "left")
            .select("genre", F.col("books").cast("bigint"),
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"), "avg_rating"))


GENRE_POPULARITY_SQL = """
WITH bg AS (SELECT DISTINCT b.isbn, g.genre FROM books b, unnest(b.genres) AS g(genre) WHERE g.genre IS NOT NULL),
r AS (SELECT DISTINCT pid, isbn, rating FROM posts WHERE kind = 'review'),
gr AS (SELECT DISTINCT bg.genre, r.pid, r.rating FROM r JOIN bg ON bg.isbn = r.isbn)
SELECT g.genre, g.books, coalesce(x.reviews, 0) AS reviews, x.avg_rating
FROM (SELECT genre, count(*) AS books FROM bg GROUP BY genre) g
LEFT JOIN (SELECT genre, count(DISTINCT pid) AS reviews,
                  CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating FROM gr GROUP BY genre) x
ON x.genre = g.genre
"""


def top_books_per_genre(spark: SparkSession, source: "str | Tables", k: int = 10) -> DataFrame:
    """The ``k`` most reviewed books of each genre, ties by isbn, ranked without gaps.

    ``row_number() <= k`` is planned with a partial per-task top-k before the shuffle, so a
    genre holding most books does not ship them all to one task.
    """
    t = tables(spark, source)
    counted = (genre_pairs(t).join(review_totals(t).select("isbn", "reviews"), "isbn", "left")
               .select("genre", "isbn", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("total_reviews")))
    ranked = (counted.withColumn("rank", F.row_number().over(
        Window.partitionBy("genre").orderBy(F.desc("total_reviews"), "isbn")))
        .filter(F.col("rank") <= F.lit(k)))
    return (ranked.join(t.books.select("isbn", "title"), "isbn")
            .select("genre", "isbn", "title", "total_reviews", F.col("rank").cast("int")))


TOP_BOOKS_PER_GENRE_SQL = """
WITH bg AS (SELECT DISTINCT b.isbn, g.genre FROM books b, unnest(b.genres) AS g(genre) WHERE g.genre IS NOT NULL),
c AS (SELECT bg.genre, bg.isbn, count(DISTINCT p.pid) AS total_reviews
      FROM bg LEFT JOIN posts p ON p.kind = 'review' AND p.isbn = bg.isbn GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY total_reviews DESC, isbn) AS rank FROM c)
SELECT k.genre, k.isbn, b.title, k.total_reviews, CAST(k.rank AS INTEGER) AS rank
FROM k JOIN books b ON b.isbn = k.isbn WHERE k.rank <= 10
"""


def rating_distribution(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Distinct reviews per (isbn, rating), null rating its own group."""
    t = tables(spark, source)
    return (t.posts.filter((F.col("kind") == F.lit("review")) & F.col("isbn").isNotNull())
            .groupBy("isbn", "rating").agg(F.count_distinct("pid").alias("reviews")))


RATING_DISTRIBUTION_SQL = """
SELECT isbn, rating, count(DISTINCT pid) AS reviews FROM posts
WHERE kind = 'review' AND isbn IS NOT NULL GROUP BY isbn, rating
"""


def author_nationality_summary(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per author nationality (null its own group): authors, their books and reviews of those books."""
    t = tables(spark, source)
    authors = t.users.filter(F.col("is_author")).select("uid", "nationality")
    counts = authors.groupBy("nationality").agg(F.count_distinct("uid").alias("authors"))
    nat_books = author_books(t).join(authors, "uid").select("nationality", "isbn").distinct()
    books = nat_books.groupBy("nationality").agg(F.count(F.lit(1)).alias("books"))
    revs = (nat_books.join(reviews(t).select("isbn", "pid"), "isbn")
            .groupBy("nationality").agg(F.count_distinct("pid").alias("reviews")))
    key = [F.col("a.nationality").eqNullSafe(F.col("b.nationality"))]
    out = (counts.alias("a").join(books.alias("b"), key, "left")
           .select("a.nationality", "a.authors", "b.books"))
    out = (out.alias("a").join(revs.alias("b"), key, "left")
           .select("a.nationality", "a.authors", "a.books", "b.reviews"))
    return out.select("nationality", F.col("authors").cast("bigint"),
                      F.coalesce("books", F.lit(0)).cast("bigint").alias("books"),
                      F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"))


AUTHOR_NATIONALITY_SUMMARY_SQL = """
WITH a AS (SELECT uid, nationality FROM users WHERE is_author),
ab AS (SELECT DISTINCT x.uid, b.isbn FROM books b, unnest(b.author_uids) AS x(uid)),
nb AS (SELECT DISTINCT a.nationality, ab.isbn FROM a JOIN ab ON ab.uid = a.uid),
r AS (SELECT DISTINCT pid, isbn FROM posts WHERE kind = 'review')
SELECT n.nationality, n.authors,
  (SELECT count(*) FROM nb WHERE nb.nationality IS NOT DISTINCT FROM n.nationality) AS books,
  (SELECT count(DISTINCT r.pid) FROM nb JOIN r ON r.isbn = nb.isbn
   WHERE nb.nationality IS NOT DISTINCT FROM n.nationality) AS reviews
FROM (SELECT nationality, count(DISTINCT uid) AS authors FROM a GROUP BY nationality) n
"""


def author_popularity(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per author: books written, reviews received, mean rating and copies sold.

    Reviews and sales are totalled per isbn first; a review or a sale line concerns one book,
    so per-author sums of per-book totals equal the distinct counts, and co-authored books
    count fully for each author.
    """
    t = tables(spark, source)
    sales = (t.purchase_items.distinct().groupBy("isbn")
             .agg(F.sum("quantity").alias("copies")))
    per_book = author_books(t).join(review_totals(t), "isbn", "left").join(sales, "isbn", "left")
    per_author = per_book.groupBy("uid").agg(
        F.count(F.lit(1)).alias("books"),
        F.sum(F.coalesce("reviews", F.lit(0))).alias("reviews"),
        F.sum("rating_sum").alias("rating_sum"), F.sum("rating_n").alias("rating_n"),
        F.sum("copies").alias("copies"))
    return (t.users.filter(F.col("is_author")).select("uid", "name")
            .join(per_author, "uid", "left")
            .select("uid", "name",
                    F.coalesce("books", F.lit(0)).cast("bigint").alias("books"),
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                    F.when(F.col("rating_n") > 0, F.col("rating_sum").cast("double") / F.col("rating_n"))
                    .alias("avg_rating"),
                    F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies")))


AUTHOR_POPULARITY_SQL = """
WITH ab AS (SELECT DISTINCT x.uid, b.isbn FROM books b, unnest(b.author_uids) AS x(uid)),
r AS (SELECT DISTINCT pid, isbn, rating FROM posts WHERE kind = 'review'),
pi AS (SELECT DISTINCT * FROM purchase_items)
SELECT u.uid, u.name,
  (SELECT count(*) FROM ab WHERE ab.uid = u.uid) AS books,
  (SELECT count(DISTINCT r.pid) FROM ab JOIN r ON r.isbn = ab.isbn WHERE ab.uid = u.uid) AS reviews,
  (SELECT CAST(sum(r.rating) AS DOUBLE) / count(r.rating) FROM ab JOIN r ON r.isbn = ab.isbn
   WHERE ab.uid = u.uid) AS avg_rating,
  (SELECT coalesce(sum(pi.quantity), 0) FROM ab JOIN pi ON pi.isbn = ab.isbn WHERE ab.uid = u.uid) AS copies
FROM users u WHERE u.is_author
"""
