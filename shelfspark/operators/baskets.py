"""Books bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions import non_empty
from shelfspark.session import stored
from shelfspark.sources.tables import Tables, tables


def also_bought(spark: SparkSession, source: "str | Tables", min_purchases: int = 3) -> DataFrame:
    """For every set of books in a basket, each further book that ``min_purchases`` purchases hold with it.

    Sets grow by one book at a time. A purchase offers a larger set only where it holds two frequent
    sets that differ in their last book, as every part of a frequent set is frequent. All steps are shuffles of
    single sets, so neither a task nor the driver holds the purchases or the list of frequent books.
    Each frequent set then gives a row per book in it, with the rest of the set as the basket. ``confidence`` is
    the share of the basket's purchases that also hold the book. Repeated lines, quantities and prices do not matter.
    """
    t = tables(spark, source)
    # A set is its last book and the sorted books before it.
    held = stored(t.purchase_items.filter(non_empty("isbn")).select("tid", F.array().cast("array<string>").alias("head"), "isbn").distinct())
    found: list[DataFrame] = []
    while True:
        frequent = stored(held.groupBy("head", "isbn").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= min_purchases))
        found.append(frequent.select(F.concat("head", F.array("isbn")).alias("basket"), "freq"))
        if frequent.isEmpty():
            break
        held = stored(longer_sets(held.join(frequent.select("head", "isbn"), ["head", "isbn"], "left_semi")))
    sets = reduce(DataFrame.unionByName, found)
    offers = (sets.filter(F.size("basket") > 1).select(F.explode("basket").alias("isbn"), "basket", F.col("freq").alias("purchases"))
              .withColumn("basket", F.array_remove("basket", F.col("isbn"))))
    return offers.join(sets, "basket").select("basket", "isbn", "purchases", (F.col("purchases") / F.col("freq")).alias("confidence"))


def longer_sets(held: DataFrame) -> DataFrame:
    """Per purchase (tid), the sets one book larger whose two parts without one of the last two books it holds."""
    ends = held.groupBy("tid", "head").agg(F.array_sort(F.collect_list("isbn")).alias("ends")).filter(F.size("ends") > 1)
    return (ends.select("tid", "head", "ends", F.posexplode("ends").alias("at", "isbn"))
            .select("tid", F.concat("head", F.array("isbn")).alias("head"),
                    F.explode(F.slice("ends", F.col("at") + 2, F.size("ends"))).alias("isbn")))


# Sets grow by one later book at a time, each with the purchases that hold it.
ALSO_BOUGHT_SQL = """
WITH RECURSIVE one AS (SELECT isbn, list(DISTINCT tid) AS tids FROM purchase_items WHERE isbn <> '' GROUP BY isbn HAVING count(DISTINCT tid) >= 3),
s AS (SELECT [isbn] AS items, tids FROM one
      UNION ALL
      SELECT * FROM (SELECT list_append(s.items, o.isbn) AS items, list_intersect(s.tids, o.tids) AS tids
                     FROM s JOIN one o ON o.isbn > s.items[-1]) WHERE len(tids) >= 3),
o AS (SELECT list_filter(items, lambda x: x <> isbn) AS basket, isbn, len(tids) AS purchases
      FROM (SELECT items, tids, unnest(items) AS isbn FROM s WHERE len(items) > 1))
SELECT o.basket, o.isbn, o.purchases, o.purchases / len(s.tids) AS confidence FROM o JOIN s ON s.items = o.basket
"""
