"""How much groups have in common, counted on bitmaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfspark.operators.discovery import books_of_readers
from shelfspark.operators.shelves import SHELF_STATE_SQL
from shelfspark.session import stored
from shelfspark.sources.tables import Tables, tables

# Items are numbered side by side in this many buckets.
BUCKETS = 1024


def placed(items: DataFrame, item: str) -> DataFrame:
    """Give every distinct ``item`` a bit of its own: ``word`` (bucket and place in it) and ``bit``."""
    bucket = F.pmod(F.xxhash64(item), F.lit(BUCKETS))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(item)) - 1
    return (items.select(item).distinct().withColumn("bucket", bucket).withColumn("place", place)
            .select(item, (F.floor(F.col("place") / 64) * BUCKETS + F.col("bucket")).alias("word"),
                    F.expr("shiftleft(1L, CAST(place % 64 AS INT))").alias("bit")))


def common_items(words: DataFrame, group: str, name: str) -> DataFrame:
    """For each pair of groups (``low`` < ``high``) that share an item, how many they share.

    ``words`` holds (group, word, bits), one row per group and word. Up to 64 items are compared at once.
    """
    side = lambda s: words.select("word", F.col(group).alias(s), F.col("bits").alias(f"bits_{s}"))
    both = F.bit_count(F.col("bits_low").bitwiseAND(F.col("bits_high")))
    return (side("low").join(side("high"), "word").filter((F.col("low") < F.col("high")) & (both > 0))
            .groupBy("low", "high").agg(F.sum(both).alias(name)))


def club_reading_overlap(spark: SparkSession, source: "str | Tables", min_books: int = 5) -> DataFrame:
    """Pairs of clubs with a common member and at least ``min_books`` books read in both.

    Books and members get a bit each. A reader's books are folded into 64-bit words once, a club's words
    are the union of its members', and two clubs are compared word by word. So neither the books of a
    large club nor those of a popular book's readers are ever listed in pairs.
    """
    t = tables(spark, source)
    members = stored(t.memberships.join(t.clubs.select("gid"), "gid", "left_semi").select("gid", "uid").distinct())
    reads = stored(books_of_readers(t).join(members.select("uid"), "uid", "left_semi"))
    of_reader = reads.join(placed(reads, "isbn"), "isbn").groupBy("uid", "word").agg(F.bit_or("bit").alias("bits"))
    of_club = stored(members.join(of_reader, "uid").groupBy("gid", "word").agg(F.bit_or("bits").alias("bits")))
    people = stored(members.join(placed(members, "uid"), "uid").groupBy("gid", "word").agg(F.bit_or("bit").alias("bits")))
    return (common_items(people, "gid", "shared_members").join(common_items(of_club, "gid", "shared_books"), ["low", "high"])
            .filter(F.col("shared_books") >= F.lit(min_books))
            .select(F.col("low").alias("gid_a"), F.col("high").alias("gid_b"), "shared_members", "shared_books"))


CLUB_READING_OVERLAP_SQL = f"""
WITH m AS (SELECT DISTINCT gid, uid FROM memberships WHERE gid IN (SELECT gid FROM clubs)),
r AS (SELECT DISTINCT m.gid, s.isbn FROM ({SHELF_STATE_SQL}) s JOIN bookcases b ON s.eid = b.eid JOIN m ON m.uid = b.uid
      WHERE s.shelf = 'Lidos' AND s.isbn <> ''),
p AS (SELECT a.gid AS gid_a, b.gid AS gid_b, count(*) AS shared_members
      FROM m a JOIN m b ON a.uid = b.uid AND a.gid < b.gid GROUP BY ALL),
q AS (SELECT a.gid AS gid_a, b.gid AS gid_b, count(*) AS shared_books
      FROM r a JOIN r b ON a.isbn = b.isbn AND a.gid < b.gid GROUP BY ALL)
SELECT gid_a, gid_b, shared_members, shared_books FROM p JOIN q USING (gid_a, gid_b) WHERE shared_books >= 5
"""
