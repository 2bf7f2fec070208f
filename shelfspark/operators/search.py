"""A word index over books, and searches in it."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from shelfspark.sources.tables import Tables, tables

# Letters and digits of every script.
_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    """The distinct words of a text without case, accents and punctuation; none for null."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text or "") if unicodedata.category(c)[0] != "M")
    # Lower-casing a whole string would give a capital sigma at the end of a word another form.
    return sorted(set(_WORD.findall(plain.replace("Σ", "σ").lower())))


@F.pandas_udf(ArrayType(StringType()))
def search_words(texts: pd.Series) -> pd.Series:
    """:func:`words_of` for a column; decomposing characters is the one step Spark has no function for."""
    return texts.map(words_of)


def book_search_index(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """One row per word and book: whether the title has the word, and how many reviews of the book have it.

    Each text gives a word once, so reviews are counted by partial sums, and a common word or a much
    reviewed book puts no more than one row per task into a group.
    """
    t = tables(spark, source)
    titles = t.books.select("isbn", F.explode(search_words("title")).alias("word"), F.lit(True).alias("title"), F.lit(0).alias("review"))
    reviews = (t.posts.filter((F.col("kind") == F.lit("review")) & F.col("body").isNotNull()).select("isbn", "body")
               .join(t.books.select("isbn"), "isbn", "left_semi")
               .select("isbn", F.explode(search_words("body")).alias("word"), F.lit(False).alias("title"), F.lit(1).alias("review")))
    return titles.unionByName(reviews).groupBy("word", "isbn").agg(F.max("title").alias("in_title"), F.sum("review").alias("reviews"))


BOOK_SEARCH_INDEX_SQL = r"""
WITH w AS (SELECT isbn, NULL AS pid, unnest(regexp_extract_all(lower(strip_accents(title)), '[\p{L}\p{N}]+')) AS word FROM books
           UNION ALL
           SELECT isbn, pid, unnest(regexp_extract_all(lower(strip_accents(body)), '[\p{L}\p{N}]+')) FROM posts
           WHERE kind = 'review' AND isbn IN (SELECT isbn FROM books))
SELECT word, isbn, bool_or(pid IS NULL) AS in_title, count(DISTINCT pid) AS reviews FROM w GROUP BY word, isbn
"""


def find_books(index: DataFrame, phrase: str) -> DataFrame:
    """Books whose title and reviews hold every word of ``phrase``, those with more of them in the title first.

    A phrase without words finds nothing.
    """
    words = words_of(phrase)
    return (index.filter(F.col("word").isin(words)).groupBy("isbn")
            .agg(F.count(F.lit(1)).alias("found"), F.count_if("in_title").alias("in_title"), F.sum("reviews").alias("reviews"))
            .filter(F.col("found") == len(words)).orderBy(F.desc("in_title"), F.desc("reviews"), "isbn").select("isbn", "in_title", "reviews"))
