"""Incremental jobs: refresh only what new rows touch, then publish a new version.

Both jobs split their input at a cutoff timestamp ``T``. Rows before it form what is already
stored; rows at or after it are the new arrivals the job processes. Without an explicit cutoff,
the midpoint of the input's time span is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions import is_blank, utc_date
from shelfspark.operators.challenges import (
    completions_from,
    enrolment_windows,
    merge_completions,
    progress_from,
    stored_completions,
)
from shelfspark.operators.community import user_stats_from
from shelfspark.operators.shelves import (
    READ_SHELF,
    change_marks,
    entries_of,
    last_changes,
    midpoint_literal,
    state,
)
from shelfspark.plans.jobs import open_store
from shelfspark.schemas import COMPLETIONS_DDL, SHELF_STATE_DDL, USER_STATS_DDL
from shelfspark.session import stored
from shelfspark.sources.store import TableStore
from shelfspark.sources.tables import Tables, tables


def _cutoff(df: DataFrame, col: str, cutoff) -> "F.Column":
    if cutoff is None:
        return midpoint_literal(df, col)
    if isinstance(cutoff, (str, dt.datetime, dt.date)):
        return F.lit(cutoff).cast("timestamp")
    return cutoff


def refresh_user_stats(spark: SparkSession, source: "str | Tables", cutoff=None,
                       store: "TableStore | str | None" = None) -> DataFrame:
    """Refresh the stored user_stats for users touched since ``cutoff``.

    Touched are users with newer posts or memberships, new users, and users with a new name.

    The stored table is read from ``store``; when the store holds none yet, it is first built
    from the rows before the cutoff (null times count as before). Touched users are recomputed
    over all their rows, merged by uid, and the result is published as a new version.
    """
    t = tables(spark, source)
    st = open_store(spark, store, "refresh_user_stats")
    T = _cutoff(t.posts, "posted_at", cutoff)

    def before(c: str):
        return F.col(c).isNull() | (F.col(c) < T)

    held = st.read("user_stats", USER_STATS_DDL)
    if held is None:
        old = t.with_tables(posts=t.posts.filter(before("posted_at")),
                            memberships=t.memberships.filter(before("joined_at")))
        st.publish({"user_stats": user_stats_from(old)})
        held = st.read("user_stats", USER_STATS_DDL)
    known = held.select(F.col("uid").alias("_uid"), F.col("name").alias("_name"))
    unknown = t.users.join(
        known, (F.col("uid") == F.col("_uid")) & F.col("name").eqNullSafe(F.col("_name")), "left_anti")
    # Every step below reads the touched users, so they are found once.
    touched = stored(t.posts.filter(~before("posted_at")).select("uid")
                     .unionByName(t.memberships.filter(~before("joined_at")).select("uid"))
                     .unionByName(unknown.select("uid"))
                     .filter(F.col("uid").isNotNull()).distinct())
    merged = held.join(touched, "uid", "left_anti").unionByName(user_stats_from(t, touched))
    st.publish({"user_stats": merged})
    return st.read("user_stats", USER_STATS_DDL)


def check_read_requests(t: Tables, base: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct (eid, isbn) read-book requests with the first failing ``reason`` (null if accepted).

    Reasons, in order: 'empty_isbn' (null or ''), 'unknown_bookcase', 'unknown_book' (exact
    isbn), 'already_read' (the entry is already on the read shelf of ``base``).
    """
    known_case = t.bookcases.select("eid").distinct().withColumn("_case", F.lit(True))
    known_book = t.books.select("isbn").distinct().withColumn("_book", F.lit(True))
    already = (base.filter(F.col("shelf") == F.lit(READ_SHELF)).select("eid", "isbn")
               .withColumn("_read", F.lit(True)))
    return (requests.select("eid", "isbn").distinct()
            .join(known_case, "eid", "left").join(known_book, "isbn", "left")
            .join(already, ["eid", "isbn"], "left")
            .withColumn("reason",
                        F.when(is_blank("isbn"), F.lit("empty_isbn"))
                        .when(F.col("_case").isNull(), F.lit("unknown_bookcase"))
                        .when(F.col("_book").isNull(), F.lit("unknown_book"))
                        .when(F.col("_read").isNotNull(), F.lit("already_read")))
            .select("eid", "isbn", "reason"))


def append_read_books(spark: SparkSession, source: "str | Tables", requests: DataFrame,
                      base: DataFrame | None = None, read_date=None,
                      completions: DataFrame | None = None,
                      store: "TableStore | str | None" = None) -> DataFrame:
    """Put requested books on the read shelf and publish the new shelf state with completions.

    ``requests`` holds (eid, isbn) rows. ``base`` is the shelf state to append to and
    ``completions`` the stored completions. Both default to the latest ones in ``store``, so
    appends add up and only the new rows are written; a new store starts from the tables.
    Requests are validated (:func:`check_read_requests`); rejected ones are quarantined with
    their reason, accepted ones added as (eid, isbn, 'Lidos', read_date), read_date defaulting
    to today's UTC date. The owners of accepted requests get their completions recomputed over
    the new state and upserted, as after an insert onto the read shelf. Shelf state,
    completions and quarantine are published together as one version.
    """
    t = tables(spark, source)
    st = open_store(spark, store, "add_read_books")
    held = st.read("shelf_state", SHELF_STATE_DDL) if base is None else None
    if held is not None:
        base = held
        completions = st.read("completions", COMPLETIONS_DDL) if completions is None else completions
    else:
        # The base feeds validation, the new state and the owners' reads: store it once.
        base = stored(state(t) if base is None else base)
    checked = check_read_requests(t, base, requests).persist()
    day = F.current_date() if read_date is None else (
        read_date if isinstance(read_date, F.Column) else F.lit(read_date).cast("date"))
    accepted = (checked.filter(F.col("reason").isNull())
                .select("eid", "isbn", F.lit(READ_SHELF).alias("shelf"), day.alias("added_on")))
    new_state = base.unionByName(accepted)
    cases = t.bookcases.select("eid", "uid")
    owners = accepted.join(cases, "eid").select("uid").distinct()
    reads = (new_state.filter(F.col("shelf") == F.lit(READ_SHELF)).join(cases, "eid")
             .join(owners, "uid", "left_semi"))
    windows = enrolment_windows(t).join(owners, "uid", "left_semi")
    fresh = completions_from(progress_from(windows, reads), t.challenges)
    merged = merge_completions(stored_completions(t) if completions is None else completions, fresh)
    try:
        st.publish({"shelf_state": new_state if held is None else accepted, "completions": merged,
                    "rejected_requests": checked.filter(F.col("reason").isNotNull())},
                   parallelism=3, appended=None if held is None else {"shelf_state"})
    finally:
        checked.unpersist()
    return st.read("shelf_state", SHELF_STATE_DDL)


def add_read_books(spark: SparkSession, source: "str | Tables", cutoff=None, read_date=None,
                   store: "TableStore | str | None" = None) -> DataFrame:
    """Append the read books requested in the change log after ``cutoff`` to the state before it.

    The base is the shelf state built from changes before the cutoff; the requests are the
    distinct (eid, isbn) inserted onto the read shelf at or after it; ``read_date`` defaults to
    the cutoff's UTC date. See :func:`append_read_books` for validation and publishing.
    """
    t = tables(spark, source)
    changes = t.shelf_changes
    T = _cutoff(changes, "changed_at", cutoff)
    base = entries_of(last_changes(change_marks(changes.filter(F.col("changed_at") < T))))
    requests = changes.filter((F.col("changed_at") >= T) & (F.col("op") == F.lit("insert"))
                              & (F.col("shelf") == F.lit(READ_SHELF)))
    day = utc_date(T) if read_date is None else read_date
    return append_read_books(spark, t, requests, base=base, read_date=day, store=store)


ADD_READ_BOOKS_SQL = """
WITH T AS (SELECT make_timestamp((epoch_us(min(changed_at)) + epoch_us(max(changed_at))) >> 1) AS t
           FROM shelf_changes),
c AS (SELECT DISTINCT * FROM shelf_changes),
base AS (SELECT eid, isbn, shelf, added_on FROM (
  SELECT *, row_number() OVER (PARTITION BY eid, isbn, shelf ORDER BY seq DESC) AS rn
  FROM c WHERE changed_at < (SELECT t FROM T)) WHERE rn = 1 AND op <> 'delete'),
req AS (SELECT DISTINCT eid, isbn FROM c
        WHERE changed_at >= (SELECT t FROM T) AND op = 'insert' AND shelf = 'Lidos'),
ok AS (SELECT * FROM req
       WHERE isbn IS NOT NULL AND isbn <> ''
         AND eid IN (SELECT eid FROM bookcases)
         AND isbn IN (SELECT isbn FROM books)
         AND NOT EXISTS (SELECT 1 FROM base b WHERE b.eid = req.eid AND b.isbn = req.isbn
                         AND b.shelf = 'Lidos'))
SELECT * FROM base
UNION ALL
SELECT eid, isbn, 'Lidos', CAST((SELECT t FROM T) AS DATE) FROM ok
"""
