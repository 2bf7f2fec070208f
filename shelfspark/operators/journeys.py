"""How books travel: from wish to finished book, and from reader to reader."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions import non_empty, utc_date
from shelfspark.functions.hubs import PAIRS_PER_TASK, join_hubs
from shelfspark.operators.shelves import READ_SHELF, READING_SHELF, SHELF_STATE_SQL, WANT_SHELF, read_entries
from shelfspark.session import stored
from shelfspark.sources.tables import Tables, tables

DROPPED_SHELF = "Abandonados"


def reading_funnel(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per book somebody wanted: readers who wanted it, later started, finished or dropped it, and the median days to finish.

    The whole change log counts, so a later delete undoes nothing. A reader's first wish for a book opens
    their journey; later events in any of their bookcases follow it. Repeated deliveries share their seq
    and change no minimum. Both steps are keyed by reader and book, so a popular book is spread over its
    readers; per book only counters and a count per number of days are merged.
    """
    t = tables(spark, source)
    events = (t.shelf_changes.filter(F.col("op").isin("insert", "update") & non_empty("isbn")
                                     & F.col("shelf").isin(WANT_SHELF, READING_SHELF, READ_SHELF, DROPPED_SHELF))
              .join(t.bookcases.select("eid", "uid"), "eid").select("uid", "isbn", "shelf", "seq", "changed_at"))
    wishes = (events.filter(F.col("shelf") == F.lit(WANT_SHELF)).groupBy("uid", "isbn")
              .agg(F.min("seq").alias("wanted_seq"), F.min_by("changed_at", "seq").alias("wanted_at")))

    def on(shelf: str, value: str):
        return F.when(F.col("shelf") == F.lit(shelf), F.col(value))

    later = (events.filter(F.col("shelf") != F.lit(WANT_SHELF)).join(wishes, ["uid", "isbn"]).filter(F.col("seq") > F.col("wanted_seq"))
             .groupBy("uid", "isbn")
             .agg(F.max(on(READING_SHELF, "seq")).isNotNull().alias("started"), F.max(on(DROPPED_SHELF, "seq")).isNotNull().alias("dropped"),
                  F.min_by(on(READ_SHELF, "changed_at"), on(READ_SHELF, "seq")).alias("finished_at")))
    days = F.datediff(utc_date("finished_at"), utc_date("wanted_at"))
    return (wishes.join(later, ["uid", "isbn"], "left").groupBy("isbn")
            .agg(F.count(F.lit(1)).alias("wanted"), F.count_if("started").alias("started"), F.count("finished_at").alias("finished"),
                 F.count_if("dropped").alias("dropped"), F.median(days).alias("median_days")))


READING_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT b.uid, c.isbn, c.shelf, c.seq, c.changed_at FROM shelf_changes c JOIN bookcases b ON b.eid = c.eid
           WHERE c.op IN ('insert', 'update') AND c.isbn <> ''),
w AS (SELECT * FROM e WHERE shelf = 'Quero Ler' QUALIFY row_number() OVER (PARTITION BY uid, isbn ORDER BY seq) = 1),
l AS (SELECT w.isbn, w.uid, e.shelf, date_diff('day', w.changed_at, e.changed_at) AS days
      FROM w JOIN e ON e.uid = w.uid AND e.isbn = w.isbn AND e.seq > w.seq
      QUALIFY row_number() OVER (PARTITION BY w.isbn, w.uid, e.shelf ORDER BY e.seq) = 1)
SELECT isbn, count(*) AS wanted,
  (SELECT count(*) FROM l WHERE l.isbn = w.isbn AND shelf = 'Lendo') AS started,
  (SELECT count(*) FROM l WHERE l.isbn = w.isbn AND shelf = 'Lidos') AS finished,
  (SELECT count(*) FROM l WHERE l.isbn = w.isbn AND shelf = 'Abandonados') AS dropped,
  (SELECT CAST(median(days) AS DOUBLE) FROM l WHERE l.isbn = w.isbn AND shelf = 'Lidos') AS median_days
FROM w GROUP BY isbn
"""


def reading_cascades(spark: SparkSession, source: "str | Tables", pairs_per_part: int = PAIRS_PER_TASK) -> DataFrame:
    """Per book: its readers, those who follow an earlier reader of it, and the longest chain of such readers.

    A step leads from a reader to a follower who read the same book strictly later. Chains grow by
    one reader per round: a round keeps the steps whose first reader was reached by a step of the round
    before. The steps left shrink every round, and a book's longest chain is one more than the rounds it
    lasts. Much-followed readers are split over tasks; everything else is keyed by reader and book.
    """
    t = tables(spark, source)
    reads = stored(read_entries(t).filter(non_empty("isbn") & F.col("added_on").isNotNull())
                   .groupBy("uid", "isbn").agg(F.min("added_on").alias("read_on")))
    follows = t.follows.select(F.col("followed_uid").alias("earlier"), F.col("follower_uid").alias("uid")).distinct()
    readers = reads.select("uid").distinct()
    met = join_hubs(follows.join(readers, "uid", "left_semi"),
                    reads.select(F.col("uid").alias("earlier"), "isbn", F.col("read_on").alias("earlier_on")), "earlier", pairs_per_part)
    steps = stored(met.join(reads, ["uid", "isbn"]).filter(F.col("read_on") > F.col("earlier_on")).select("isbn", "earlier", "uid"))
    prompted = steps.select("isbn", "uid").distinct().groupBy("isbn").agg(F.count(F.lit(1)).alias("prompted"))
    rounds = [reads.select("isbn").distinct()]
    while not steps.isEmpty():
        rounds.append(steps.select("isbn").distinct())
        reached = steps.select("isbn", F.col("uid").alias("earlier")).distinct()
        steps = stored(steps.join(reached, ["isbn", "earlier"], "left_semi"))
    chains = reduce(DataFrame.unionAll, rounds).groupBy("isbn").agg(F.count(F.lit(1)).alias("longest_chain"))
    return (reads.groupBy("isbn").agg(F.count(F.lit(1)).alias("readers")).join(prompted, "isbn", "left").join(chains, "isbn")
            .select("isbn", "readers", F.coalesce("prompted", F.lit(0)).alias("prompted"), "longest_chain"))


READING_CASCADES_SQL = f"""
WITH RECURSIVE r AS (SELECT b.uid, s.isbn, min(s.added_on) AS day FROM ({SHELF_STATE_SQL}) s JOIN bookcases b ON b.eid = s.eid
                     WHERE s.shelf = 'Lidos' AND s.isbn <> '' AND s.added_on IS NOT NULL GROUP BY b.uid, s.isbn),
e AS (SELECT DISTINCT l.isbn, o.uid AS earlier, l.uid FROM r l JOIN follows f ON f.follower_uid = l.uid
      JOIN r o ON o.uid = f.followed_uid AND o.isbn = l.isbn AND o.day < l.day),
c AS (SELECT isbn, uid, 1 AS n FROM r UNION SELECT e.isbn, e.uid, c.n + 1 FROM c JOIN e ON e.isbn = c.isbn AND e.earlier = c.uid)
SELECT isbn, count(DISTINCT uid) AS readers, count(DISTINCT uid) FILTER (n > 1) AS prompted, CAST(max(n) AS BIGINT) AS longest_chain
FROM c GROUP BY isbn
"""
