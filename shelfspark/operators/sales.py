"""Purchases: buyers, per-book sales and monthly totals.

Purchase lines repeat identically when delivered twice; every report first drops such copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions import month_start, non_empty, utc_date
from shelfspark.sources.tables import Tables, tables


def lines(t: Tables) -> DataFrame:
    """Distinct purchase lines."""
    return t.purchase_items.distinct()


def top_buyers(spark: SparkSession, source: "str | Tables", more_than: int = 2) -> DataFrame:
    """Users who bought more than ``more_than`` books, with purchases and mean quantity per line."""
    t = tables(spark, source)
    per_user = lines(t).groupBy("uid").agg(
        F.count_distinct("tid").alias("total_purchases"),
        F.sum("quantity").alias("total_books"),
        F.avg("quantity").alias("avg_books_per_line"))
    return (t.users.select("uid", "name").join(per_user, "uid")
            .filter(F.col("total_books") > F.lit(more_than))
            .select("name", F.col("total_purchases").cast("bigint"), F.col("total_books").cast("bigint"),
                    F.col("avg_books_per_line").cast("double"))
            .orderBy(F.desc("total_books")))


def book_sales(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Copies, purchases and buyers per non-empty isbn as stored, with the matching title."""
    t = tables(spark, source)
    per_book = (lines(t).filter(non_empty("isbn")).groupBy("isbn").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("copies"),
        F.count_distinct("tid").alias("purchases"), F.count_distinct("uid").alias("buyers")))
    return (per_book.join(t.books.select("isbn", "title"), "isbn", "left")
            .select("isbn", "title", "copies", "purchases", "buyers"))


BOOK_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_items)
SELECT l.isbn, any_value(b.title) AS title, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS copies,
       count(DISTINCT l.tid) AS purchases, count(DISTINCT l.uid) AS buyers
FROM l LEFT JOIN books b ON b.isbn = l.isbn
WHERE l.isbn IS NOT NULL AND l.isbn <> ''
GROUP BY l.isbn
"""


def monthly_sales(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Purchases, copies, revenue (cents) and buyers per calendar month (UTC)."""
    t = tables(spark, source)
    return (lines(t).filter(F.col("purchased_at").isNotNull())
            .groupBy(month_start(utc_date("purchased_at")).alias("month"))
            .agg(F.count_distinct("tid").alias("purchases"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("copies"),
                 F.coalesce(F.sum(F.col("quantity").cast("bigint") * F.col("unit_price_cents")), F.lit(0))
                 .cast("bigint").alias("revenue_cents"),
                 F.count_distinct("uid").alias("buyers")))


MONTHLY_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_items WHERE purchased_at IS NOT NULL)
SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, count(DISTINCT tid) AS purchases,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS copies,
       CAST(coalesce(sum(CAST(quantity AS BIGINT) * unit_price_cents), 0) AS BIGINT) AS revenue_cents,
       count(DISTINCT uid) AS buyers
FROM l GROUP BY 1
"""
