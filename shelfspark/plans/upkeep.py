"""Upkeep of the platform's tables: repaired book numbers, erased accounts, the search index and expected ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.ratings import predicted_ratings, rating_effects, reviews_of, suggested_books
from shelfspark.operators.search import book_search_index
from shelfspark.plans.jobs import open_store
from shelfspark.schemas import TABLE_NAMES, schema_of
from shelfspark.sources.store import TableStore
from shelfspark.sources.tables import Tables, tables


def publish_search_index(spark: SparkSession, source: "str | Tables", store: "TableStore | str | None" = None) -> DataFrame:
    """Write the word index of books, sorted by word within its files so that a search skips most of them."""
    st = open_store(spark, store, "book_search_index")
    st.publish({"search_index": book_search_index(spark, source).sortWithinPartitions("word", "isbn")})
    return st.read("search_index")


def repair_shelf_isbns(spark: SparkSession, source: "str | Tables", store: "TableStore | str | None" = None) -> DataFrame:
    """Give book numbers in the change log the catalogue's spelling where only spaces and hyphens differ.

    Returns one row per stored number that the catalogue lacks, with the number it becomes (null if it
    cannot be repaired) and the changes that carry it. The repaired log is written beside this report; the
    original is only read. The catalogue is searched once per distinct number, not per change.
    """
    t = tables(spark, source)
    st = open_store(spark, store, "repair_shelf_isbns")
    attempt = st.begin()
    known = t.books.select("isbn").distinct()
    unknown = t.shelf_changes.select("isbn").distinct().join(known, "isbn", "left_anti")
    repairs = (unknown.withColumn("bare", F.translate("isbn", " -", "")).join(known.select(F.col("isbn").alias("repaired")), F.col("bare") == F.col("repaired"), "left")
               .select("isbn", "repaired"))
    attempt.write("repairs", repairs)
    repairs = attempt.read("repairs", repairs.schema)

    changes = t.shelf_changes.distinct()
    spelled = repairs.filter(F.col("repaired").isNotNull())
    attempt.write("shelf_changes", changes.join(spelled, "isbn", "left").withColumn("isbn", F.coalesce("repaired", "isbn")).select(*changes.columns))
    named = repairs.withColumnRenamed("isbn", "stored")
    attempt.write("report", t.shelf_changes.join(named, F.col("isbn").eqNullSafe(F.col("stored"))).groupBy("isbn", "repaired")
                  .agg(F.count_distinct("seq").alias("changes")))
    attempt.commit()
    return st.read("report")


REPAIR_SHELF_ISBNS_SQL = """
SELECT c.isbn, b.isbn AS repaired, count(DISTINCT c.seq) AS changes
FROM shelf_changes c LEFT JOIN books b ON b.isbn = replace(replace(c.isbn, ' ', ''), '-', '')
WHERE NOT coalesce(c.isbn IN (SELECT isbn FROM books), false) GROUP BY c.isbn, b.isbn
"""


def without_users(t: Tables, gone: DataFrame) -> dict[str, DataFrame]:
    """Every raw table without the accounts in ``gone`` (distinct ``uid``) and all that belongs to them.

    Their posts take votes for options along that no other post offers, their bookcases the shelf changes.
    Books stay, without these authors.
    """
    def cut(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
        name = keys.columns[0]
        return table.join(keys.select(F.col(name).alias("_gone")), F.col(column) == F.col("_gone"), "left_anti")

    left = {name: cut(t.table(name), gone, "uid") for name in
            ("users", "memberships", "posts", "votes", "bookcases", "enrolments", "purchase_items")}
    options = lambda posts: posts.select(F.explode("option_ids").alias("option_id")).distinct()
    closed = options(t.posts.join(gone, "uid", "left_semi")).join(options(left["posts"]), "option_id", "left_anti")
    left["votes"] = cut(left["votes"], closed, "option_id")
    left["follows"] = cut(cut(t.follows, gone, "follower_uid"), gone, "followed_uid")
    left["shelf_changes"] = cut(t.shelf_changes, t.bookcases.join(gone, "uid", "left_semi").select("eid"), "eid")
    authors = books_by(t, gone).groupBy("isbn").agg(F.collect_set("uid").alias("_gone"))
    kept = F.filter("author_uids", lambda uid: ~F.coalesce(F.array_contains("_gone", uid), F.lit(False)))
    left["books"] = (t.books.join(authors, "isbn", "left")
                     .withColumn("author_uids", F.when(F.col("_gone").isNull(), F.col("author_uids")).otherwise(kept)))
    return {name: left.get(name, t.table(name)).select(*schema_of(name).names) for name in TABLE_NAMES}


def books_by(t: Tables, authors: DataFrame) -> DataFrame:
    """(uid, isbn) of the books by some authors."""
    return t.books.select("isbn", F.explode("author_uids").alias("uid")).join(authors, "uid", "left_semi")


def erase_users(spark: SparkSession, source: "str | Tables", uids: list[int] | None = None,
                store: "TableStore | str | None" = None) -> DataFrame:
    """Write all tables without the accounts ``uids``, publish them together, and report the rows removed, changed and left.

    Without ``uids``, the ten lowest ids of users are erased. Nothing is visible before every table is written, so a
    stopped run can be repeated. Repeated rows count each time. The stored tables are only read: whoever owns them
    deletes them once the new version is in use.
    """
    t = tables(spark, source)
    if uids is None:
        uids = [r.uid for r in t.users.select("uid").distinct().orderBy("uid").limit(10).collect()]
    gone = spark.createDataFrame([(uid,) for uid in sorted(set(uids))], "uid bigint")
    attempt = open_store(spark, store, "erase_users").begin()
    attempt.write_all(without_users(t, gone), parallelism=4)

    def counted(name: str, rows: DataFrame, **signs: int) -> DataFrame:
        number = rows.agg(F.count(F.lit(1)).alias("n"))
        return number.select(F.lit(name).alias("table"), *((F.col("n") * signs.get(c, 0)).alias(c) for c in ("removed", "changed", "remaining")))

    parts = [counted("books", t.books.join(books_by(t, gone), "isbn", "left_semi"), changed=1)]
    for name in TABLE_NAMES:
        parts += [counted(name, t.table(name), removed=1), counted(name, attempt.read(name, schema_of(name)), removed=-1, remaining=1)]
    attempt.write("erased", reduce(DataFrame.unionAll, parts).groupBy("table").agg(
        *(F.sum(c).alias(c) for c in ("removed", "changed", "remaining"))))
    attempt.commit()
    return attempt.read("erased")


ERASE_USERS_SQL = f"""
WITH g AS (SELECT DISTINCT uid FROM users ORDER BY uid LIMIT 10),
o AS (SELECT unnest(option_ids) AS o FROM posts WHERE uid IN (FROM g) EXCEPT SELECT unnest(option_ids) FROM posts WHERE uid NOT IN (FROM g)),
r AS (
  {" UNION ALL ".join(f"SELECT '{name}' AS name, uid IN (FROM g) AS gone, false AS changed FROM {name}"
                      for name in ("users", "memberships", "posts", "bookcases", "enrolments", "purchase_items"))}
  UNION ALL SELECT 'votes', uid IN (FROM g) OR option_id IN (SELECT o FROM o WHERE o IS NOT NULL), false FROM votes
  UNION ALL SELECT 'follows', follower_uid IN (FROM g) OR followed_uid IN (FROM g), false FROM follows
  UNION ALL SELECT 'shelf_changes', eid IN (SELECT eid FROM bookcases WHERE uid IN (FROM g)), false FROM shelf_changes
  UNION ALL SELECT 'books', false, list_has_any(author_uids, (SELECT list(uid) FROM g)) FROM books
  UNION ALL SELECT 'clubs', false, false FROM clubs UNION ALL SELECT 'challenges', false, false FROM challenges)
SELECT name AS "table", count(*) FILTER (gone) AS removed, count(*) FILTER (changed) AS changed, count(*) FILTER (NOT gone) AS remaining
FROM r GROUP BY name
"""


def predict_ratings(spark: SparkSession, source: "str | Tables", since: str = "2026-01-01 00:00:00+00:00",
                    store: "TableStore | str | None" = None) -> DataFrame:
    """Learn from reviews before ``since`` how readers rate and how books are rated; predict the later reviews.

    Writes the predictions together with ten books for every reviewer that they have not reviewed. Without
    earlier reviews, the middle of the scale is expected and nothing is suggested.
    """
    reviews = reviews_of(tables(spark, source))
    moment = F.lit(since).cast("timestamp")
    past, later = reviews.filter(F.col("posted_at") < moment), reviews.filter(F.col("posted_at") >= moment)
    found = rating_effects(past)
    if found is None:
        predictions = later.select("pid", "uid", "isbn", "rating", F.lit(3.0).alias("predicted"))
        suggestions = spark.createDataFrame([], "uid bigint, rank int, isbn string, predicted double")
    else:
        least, most = past.agg(F.min("rating"), F.max("rating")).first()
        predictions, suggestions = predicted_ratings(later, found, least, most), suggested_books(found)
    st = open_store(spark, store, "predict_ratings")
    st.publish({"predictions": predictions, "suggestions": suggestions}, parallelism=2)
    return st.read("predictions")
