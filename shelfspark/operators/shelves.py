"""Bookcase shelves: the shelf state rebuilt from the change log, and the reports built on it.

The change log ``shelf_changes`` (seq, op, eid, isbn, shelf, added_on, changed_at) is the only
record of shelves. For every key (eid, isbn, shelf) the change with the highest seq decides: the
entry exists unless that change is a delete, and carries that change's added_on. Repeated
deliveries share their seq, so they collapse for free in the max-by-seq aggregate, and null key
values group together as Spark's GROUP BY treats nulls as equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions import month_start, non_empty
from shelfspark.session import stored
from shelfspark.sources.tables import Tables, tables

READ_SHELF = "Lidos"
FAVOURITES_SHELF = "Favoritos"
WANT_SHELF = "Quero Ler"
READING_SHELF = "Lendo"

SHELF_KEY = ["eid", "isbn", "shelf"]


def change_marks(changes: DataFrame) -> DataFrame:
    """Change rows as (eid, isbn, shelf, seq, deleted, added_on)."""
    return changes.select(*SHELF_KEY, "seq", F.col("op").eqNullSafe("delete").alias("deleted"),
                          "added_on")


def last_changes(marks: DataFrame) -> DataFrame:
    """The last change per (eid, isbn, shelf) of (eid, isbn, shelf, seq, deleted, added_on) rows.

    One hash aggregate with map-side partial aggregation: per key, the maximum seq and
    ``max_by(.., seq)`` of the delete flag and of added_on. The buffers are fixed-width, so the
    plan stays a HashAggregate instead of the sort aggregate a struct maximum would need.
    Deletes stay as markers, which lets later batches be merged in any order: a late change
    with a lower seq never overrides the stored one.
    """
    return marks.groupBy(*SHELF_KEY).agg(
        F.max("seq").alias("seq"),
        F.max_by("deleted", "seq").alias("deleted"),
        F.max_by("added_on", "seq").alias("added_on"),
    )


def entries_of(last: DataFrame) -> DataFrame:
    """Existing entries (eid, isbn, shelf, added_on) of a last-change table."""
    return last.filter(~F.col("deleted")).select(*SHELF_KEY, "added_on")


def shelf_state_from(changes: DataFrame) -> DataFrame:
    """Current entries (eid, isbn, shelf, added_on) of a change log."""
    return entries_of(last_changes(change_marks(changes)))


def state(t: Tables) -> DataFrame:
    """The shelf state of a snapshot, built once per :class:`Tables`."""
    return t.derived("shelf_state", lambda tt: shelf_state_from(tt.shelf_changes))


def owned_entries(t: Tables, shelf: str | None = None) -> DataFrame:
    """State entries (optionally of one exact shelf) in known bookcases, with the owner uid."""
    entries = state(t)
    if shelf is not None:
        entries = entries.filter(F.col("shelf") == F.lit(shelf))
    return entries.join(t.bookcases.select("eid", "uid"), "eid")


def read_entries(t: Tables) -> DataFrame:
    """(eid, isbn, added_on, uid) of entries on the read shelf of known bookcases."""
    return owned_entries(t, READ_SHELF).select("eid", "isbn", "added_on", "uid")


def read_entries_in(t: Tables, cases: DataFrame) -> DataFrame:
    """Read-shelf entries of a few bookcases, joined to ``cases`` (eid and further columns).

    The change log is reduced to these bookcases before it is aggregated; a preset shelf state is
    filtered instead.
    """
    if t.is_preset("shelf_state"):
        entries = state(t)
    else:
        entries = shelf_state_from(t.shelf_changes.join(cases.select("eid"), "eid", "left_semi"))
    return entries.filter(F.col("shelf") == F.lit(READ_SHELF)).join(cases, "eid")


# ---------------------------------------------------------------------------------------------
# Shelf state tables


def shelf_state(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Current bookcase shelf entries rebuilt from the whole change log."""
    return state(tables(spark, source))


SHELF_STATE_SQL = """
SELECT eid, isbn, shelf, added_on FROM (
  SELECT *, row_number() OVER (PARTITION BY eid, isbn, shelf ORDER BY seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM shelf_changes)
) WHERE rn = 1 AND op <> 'delete'
"""


def shelf_state_as_of(spark: SparkSession, source: "str | Tables", as_of=None) -> DataFrame:
    """Shelf entries as they stood at ``as_of`` (changes with changed_at <= as_of count).

    ``as_of`` is a timestamp or a string Spark can cast to one. When omitted, the moment halfway
    between the first and the last change of the log is used, a scalar subquery that stays in
    the plan.
    """
    t = tables(spark, source)
    changes = t.shelf_changes
    cutoff = default_cutoff(changes, "changed_at") if as_of is None else F.lit(as_of).cast("timestamp")
    return shelf_state_from(changes.filter(F.col("changed_at") <= cutoff))


def _midpoint_micros(df: DataFrame, ts_col: str) -> DataFrame:
    return df.agg(F.shiftright(F.unix_micros(F.min(ts_col)) + F.unix_micros(F.max(ts_col)), 1).alias("m"))


def default_cutoff(df: DataFrame, ts_col: str):
    """Midpoint between the earliest and the latest value of a timestamp column, as a Column.

    A scalar subquery: it stays in the plan and is evaluated once per query.
    """
    return F.timestamp_micros(_midpoint_micros(df, ts_col).scalar())


def midpoint_literal(df: DataFrame, ts_col: str):
    """The same midpoint, evaluated now and returned as a timestamp literal.

    Jobs that write several tables from one cutoff resolve it once, so every plan carries a
    constant that Parquet row-group statistics can prune on.
    """
    micros = _midpoint_micros(df, ts_col).first()["m"]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


# DuckDB: the same midpoint cutoff, in whole microseconds.
def cutoff_sql(table: str, col: str) -> str:
    return (f"(SELECT make_timestamp((epoch_us(min({col})) + epoch_us(max({col}))) >> 1) "
            f"FROM {table})")


DEFAULT_CUTOFF_SQL = cutoff_sql("shelf_changes", "changed_at")

SHELF_STATE_AS_OF_SQL = f"""
SELECT eid, isbn, shelf, added_on FROM (
  SELECT *, row_number() OVER (PARTITION BY eid, isbn, shelf ORDER BY seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM shelf_changes WHERE changed_at <= {DEFAULT_CUTOFF_SQL})
) WHERE rn = 1 AND op <> 'delete'
"""


def compact_shelf_changes(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """The change log reduced to its last change per (eid, isbn, shelf), deletes kept as markers.

    Rows keep all their stored columns. The log is dealt out by key once and each task goes through its
    part in key order, so it holds no table of keys; most keys have a single change, and merging them
    before the shuffle would save nothing.
    """
    t = tables(spark, source)
    last = F.max_by(F.struct("op", "added_on", "changed_at"), "seq").alias("last")
    kept = t.shelf_changes.repartition(*SHELF_KEY).groupBy(*SHELF_KEY).agg(F.max("seq").alias("seq"), last)
    return kept.filter(F.col("seq").isNotNull()).select(
        "seq", "last.op", "eid", "isbn", "shelf", "last.added_on", "last.changed_at")


COMPACT_SHELF_CHANGES_SQL = """
SELECT seq, op, eid, isbn, shelf, added_on, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY eid, isbn, shelf ORDER BY seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM shelf_changes)
) WHERE rn = 1
"""


# ---------------------------------------------------------------------------------------------
# Reports on the shelf state


def book_shelf_counts(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Bookcases currently holding each book on each shelf (names and isbn exactly as stored).

    A key's eid is unique within its (isbn, shelf) group, so a plain count of eid is the distinct
    count and the aggregate is partial on the map side; hot books do not pile up in one task.
    """
    t = tables(spark, source)
    return state(t).groupBy("isbn", "shelf").agg(F.count("eid").alias("bookcases"))


BOOK_SHELF_COUNTS_SQL = f"""
SELECT isbn, shelf, count(DISTINCT eid) AS bookcases FROM ({SHELF_STATE_SQL}) GROUP BY isbn, shelf
"""


def books_read(spark: SparkSession, source: "str | Tables", uid: int | None = None) -> DataFrame:
    """One user's read-shelf entries over all their bookcases, oldest first (nulls last).

    ``uid`` defaults to the lowest uid owning a bookcase. The uid filter reaches the bookcases
    scan; that side is tiny after it and Spark broadcasts it by size.
    """
    t = tables(spark, source)
    cases = t.bookcases.select("eid", "uid")
    who = cases.agg(F.min("uid")).scalar() if uid is None else F.lit(uid)
    mine = cases.filter(F.col("uid") == who).select("eid")
    return (read_entries_in(t, mine)
            .select("eid", "isbn", "shelf", "added_on")
            .orderBy(F.asc_nulls_last("added_on"), "eid", "isbn"))


BOOKS_READ_SQL = f"""
SELECT s.eid, s.isbn, s.shelf, s.added_on FROM ({SHELF_STATE_SQL}) s
JOIN bookcases b ON s.eid = b.eid
WHERE b.uid = (SELECT min(uid) FROM bookcases) AND s.shelf = 'Lidos'
ORDER BY s.added_on NULLS LAST
"""


def user_reading_summary(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per user: bookcases owned and distinct books read, favourited, wanted and being read.

    Distinct (uid, shelf, isbn) triples are formed first, so the per-user counts are plain
    conditional sums rather than four distinct aggregates expanded side by side.
    """
    t = tables(spark, source)
    shelves = [READ_SHELF, FAVOURITES_SHELF, WANT_SHELF, READING_SHELF]
    triples = (owned_entries(t)
               .filter(F.col("shelf").isin(shelves) & F.col("isbn").isNotNull())
               .select("uid", "shelf", "isbn").distinct())
    per_user = triples.groupBy("uid").agg(
        *[F.sum(F.when(F.col("shelf") == F.lit(s), 1).otherwise(0)).alias(a)
          for s, a in zip(shelves, ["read", "favourites", "wanted", "reading"])]
    )
    cases = t.bookcases.groupBy("uid").agg(F.count_distinct("eid").alias("bookcases"))
    out = (t.users.select("uid").join(cases, "uid", "left").join(per_user, "uid", "left"))
    return out.select(
        "uid",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["bookcases", "read", "favourites", "wanted", "reading"]])


USER_READING_SUMMARY_SQL = f"""
WITH s AS ({SHELF_STATE_SQL}),
o AS (SELECT b.uid, s.shelf, s.isbn FROM s JOIN bookcases b ON s.eid = b.eid WHERE s.isbn IS NOT NULL)
SELECT u.uid,
  (SELECT count(DISTINCT eid) FROM bookcases b WHERE b.uid = u.uid) AS bookcases,
  (SELECT count(DISTINCT isbn) FROM o WHERE o.uid = u.uid AND shelf = 'Lidos') AS read,
  (SELECT count(DISTINCT isbn) FROM o WHERE o.uid = u.uid AND shelf = 'Favoritos') AS favourites,
  (SELECT count(DISTINCT isbn) FROM o WHERE o.uid = u.uid AND shelf = 'Quero Ler') AS wanted,
  (SELECT count(DISTINCT isbn) FROM o WHERE o.uid = u.uid AND shelf = 'Lendo') AS reading
FROM users u
"""


def reading_by_month(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Read-shelf entries per month of added_on, with distinct readers and books.

    Entries in unknown bookcases count in ``entries`` but have no reader, hence the left join.
    """
    t = tables(spark, source)
    entries = (state(t).filter((F.col("shelf") == F.lit(READ_SHELF)) & F.col("added_on").isNotNull())
               .join(t.bookcases.select("eid", "uid"), "eid", "left"))
    return (entries.groupBy(month_start("added_on").alias("month"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("uid").alias("readers"),
                 F.count_distinct("isbn").alias("books")))


READING_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', s.added_on) AS DATE) AS month, count(*) AS entries,
       count(DISTINCT b.uid) AS readers, count(DISTINCT s.isbn) AS books
FROM ({SHELF_STATE_SQL}) s LEFT JOIN bookcases b ON s.eid = b.eid
WHERE s.shelf = 'Lidos' AND s.added_on IS NOT NULL
GROUP BY 1
"""


def most_favourited_books(spark: SparkSession, source: "str | Tables", more_than: int = 1) -> DataFrame:
    """Books on the favourites shelf of more than ``more_than`` bookcases, with their owners' names.

    A bookcase has one owner, so favourites are first counted per (book, owner name), which
    collapses each name to one row, and then per book. Names are gathered only for books that are
    known and on enough shelves, so the lists built are those of the answer.
    """
    t = tables(spark, source)
    owners = t.bookcases.select("eid", "uid").join(t.users.select("uid", "name"), "uid")
    favs = (state(t).filter(F.col("shelf") == F.lit(FAVOURITES_SHELF))
            .join(owners, "eid").select("isbn", "eid", "name"))
    per_name = favs.groupBy("isbn", "name").agg(F.count_distinct("eid").alias("cases"))
    chosen = (per_name.groupBy("isbn").agg(F.sum("cases").alias("favourite_bookcases"))
              .filter(F.col("favourite_bookcases") > F.lit(more_than))
              .join(t.books.select("isbn", "title"), "isbn"))
    names = (per_name.join(chosen.select("isbn"), "isbn", "left_semi")
             .groupBy("isbn").agg(F.array_sort(F.collect_list("name")).alias("names")))
    return (chosen.join(names, "isbn")
            .select("title", F.col("favourite_bookcases").cast("bigint"),
                    F.when(F.size("names") > 0, F.array_join("names", ", ")).alias("favourited_by"))
            .orderBy(F.desc("favourite_bookcases"), "title"))


def co_read_books(spark: SparkSession, source: "str | Tables", min_readers: int = 5,
                  split_size: int = 10_000, pairs_per_task: int = 2_000_000) -> DataFrame:
    """Pairs of books read by at least ``min_readers`` common users.

    A pair can only qualify when both books have ``min_readers`` readers, so books below that
    are dropped before pairing (the a-priori pruning of frequent-pair mining). Each reader's
    remaining books are paired with a join on the reader, emitting each (book, book) pair of a
    reader once (isbn_a < isbn_b). A reader with more than ``split_size`` such books is salted:
    the left side is spread over ceil(n / split_size) salts by a hash of the book and the right
    side is copied to each salt, so that reader's pairs are produced by that many tasks, each
    pairing at most about ``split_size`` books with the reader's list. Few readers can give very many
    pairs, so readers are dealt out by the number of pairs, about ``pairs_per_task`` to a task, which
    bounds what a task counts in memory. The distinct (reader, book) pairs feed several branches, so
    they are stored once.
    """
    t = tables(spark, source)
    reads = stored(read_entries(t).filter(non_empty("isbn")).select("uid", "isbn").distinct())
    frequent = (reads.groupBy("isbn").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= F.lit(min_readers)).select("isbn"))
    kept = stored(reads.join(frequent, "isbn", "left_semi"))
    books = kept.groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
    parts = books.select("uid", F.greatest(F.ceil(F.col("n") / F.lit(split_size)), F.lit(1)).cast("int").alias("parts"))
    listed = books.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-listed // (2 * pairs_per_task)))
    salted = kept.join(parts, "uid")
    a = salted.select("uid", F.pmod(F.xxhash64("isbn"), F.col("parts")).cast("int").alias("salt"),
                      F.col("isbn").alias("isbn_a"))
    b = salted.select("uid", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("salt"),
                      F.col("isbn").alias("isbn_b"))
    pairs = (a.repartition(tasks, "uid", "salt").join(b.repartition(tasks, "uid", "salt"), ["uid", "salt"])
             .filter(F.col("isbn_a") < F.col("isbn_b")))
    return (pairs.groupBy("isbn_a", "isbn_b").agg(F.count(F.lit(1)).alias("readers"))
            .filter(F.col("readers") >= F.lit(min_readers)))


CO_READ_BOOKS_SQL = f"""
WITH r AS (
  SELECT DISTINCT b.uid, s.isbn FROM ({SHELF_STATE_SQL}) s JOIN bookcases b ON s.eid = b.eid
  WHERE s.shelf = 'Lidos' AND s.isbn IS NOT NULL AND s.isbn <> ''
)
SELECT a.isbn AS isbn_a, b.isbn AS isbn_b, count(DISTINCT a.uid) AS readers
FROM r a JOIN r b ON a.uid = b.uid AND a.isbn < b.isbn
GROUP BY 1, 2 HAVING count(DISTINCT a.uid) >= 5
"""


def approx_distinct_readers(spark: SparkSession, source: "str | Tables", lg_k: int = 14) -> DataFrame:
    """Estimated distinct owners per book on the read shelf (HyperLogLog sketch of 2^``lg_k`` cells).

    The sketch is merged map-side, so a book held by a third of all bookcases costs one small
    register array per task instead of a shuffle of its readers.
    """
    t = tables(spark, source)
    reads = read_entries(t).filter(F.col("isbn").isNotNull())
    return reads.groupBy("isbn").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_k)), F.lit(1)).cast("bigint").alias("readers"))


APPROX_DISTINCT_READERS_EXACT_SQL = f"""
SELECT s.isbn, count(DISTINCT b.uid) AS readers
FROM ({SHELF_STATE_SQL}) s JOIN bookcases b ON s.eid = b.eid
WHERE s.shelf = 'Lidos' AND s.isbn IS NOT NULL
GROUP BY s.isbn
"""


def reading_streaks(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per reader, the longest run of consecutive calendar months with a book put on the read shelf.

    Months come from added_on of read-shelf entries in the reader's bookcases. Each reader's
    distinct months are numbered in order; months of one unbroken run share the difference
    between month index and rank (gaps and islands). The window runs over at most one row per
    month per reader. One row per reader with a dated read entry: uid, active_months,
    longest_streak, streak_start and streak_end (first days of the months; the earliest run wins
    ties).
    """
    t = tables(spark, source)
    months = (read_entries(t).filter(F.col("added_on").isNotNull())
              .select("uid", month_start("added_on").alias("month")).distinct())
    index = F.year("month") * 12 + F.month("month")
    ranked = months.withColumn(
        "island", index - F.row_number().over(Window.partitionBy("uid").orderBy("month")))
    runs = ranked.groupBy("uid", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("month").alias("start"), F.max("month").alias("end"))
    reader = Window.partitionBy("uid")
    best = (runs.withColumn("active_months", F.sum("length").over(reader))
            .withColumn("rank", F.row_number().over(reader.orderBy(F.desc("length"), "start")))
            .filter(F.col("rank") == 1))
    return best.select("uid", F.col("active_months").cast("bigint"),
                       F.col("length").cast("bigint").alias("longest_streak"),
                       F.col("start").alias("streak_start"), F.col("end").alias("streak_end"))


READING_STREAKS_SQL = f"""
WITH m AS (SELECT DISTINCT b.uid, CAST(date_trunc('month', s.added_on) AS DATE) AS month
           FROM ({SHELF_STATE_SQL}) s JOIN bookcases b ON s.eid = b.eid
           WHERE s.shelf = 'Lidos' AND s.added_on IS NOT NULL),
i AS (SELECT uid, month,
             year(month) * 12 + month(month) - row_number() OVER (PARTITION BY uid ORDER BY month) AS island
      FROM m),
r AS (SELECT uid, island, count(*) AS length, min(month) AS start, max(month) AS "end" FROM i GROUP BY uid, island),
k AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY length DESC, start) AS rk,
             sum(length) OVER (PARTITION BY uid) AS active_months FROM r)
SELECT uid, CAST(active_months AS BIGINT) AS active_months, length AS longest_streak,
       start AS streak_start, "end" AS streak_end
FROM k WHERE rk = 1
"""
