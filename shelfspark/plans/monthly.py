"""Read-book requests appended month by month, as a chain of published versions.

Each month starts from the version that the month before has published, and its own version carries
the month's number. So a run that was stopped goes on with the first month that is missing, and a
finished run has nothing left to do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions import is_blank, utc_date
from shelfspark.functions.keymaps import may_match
from shelfspark.operators.challenges import (
    _PROGRESS_CTE,
    completions_from,
    enrolment_windows,
    merge_completions,
    progress_from,
    stored_completions,
)
from shelfspark.operators.shelves import READ_SHELF, SHELF_STATE_SQL, shelf_state_from
from shelfspark.plans.jobs import open_store
from shelfspark.schemas import COMPLETIONS_DDL, SHELF_STATE_DDL
from shelfspark.session import new_run_dir, stored
from shelfspark.sources.store import Attempt, TableStore
from shelfspark.sources.tables import Tables, tables

FIRST_REQUEST = "2024-07-01"
OWNER_READS_DDL = "uid BIGINT, eid BIGINT, isbn STRING, added_on DATE"


def month_number(day: Column) -> Column:
    """Months since year 0, so that consecutive months have consecutive numbers."""
    return F.year(day) * 12 + F.month(day) - 1


def checked_requests(t: Tables, requests: DataFrame) -> DataFrame:
    """Add the owner's uid and the first ``reason`` to reject a request that no shelf state can change."""
    books = t.books.select("isbn", F.lit(True).alias("known"))
    return (requests.join(t.bookcases.select("eid", "uid"), "eid", "left").join(books, "isbn", "left")
            .withColumn("reason", F.when(is_blank("isbn"), F.lit("empty_isbn"))
                        .when(F.col("uid").isNull(), F.lit("unknown_bookcase"))
                        .when(F.col("known").isNull(), F.lit("unknown_book")))
            .select("eid", "isbn", "read_on", "month", "uid", "reason"))


def append_month(attempt: Attempt, requests: DataFrame, reads: DataFrame, windows: DataFrame, completions: DataFrame,
                 challenges: DataFrame) -> None:
    """Write what a month's checked requests add to ``reads``, and the completions of their owners.

    Reads and windows of users who request nothing are dropped where they lie, so a month shuffles
    about as much as its own users have read, not the whole state.
    """
    reads, windows = may_match(reads, requests, "uid"), may_match(windows, requests, "uid")
    already = reads.select("eid", "isbn", F.lit(True).alias("already"))
    # Stored and not cached: Spark caches every shuffle partition for itself, and each would be written as a file.
    checked = stored(requests.join(already, ["eid", "isbn"], "left")
                     .withColumn("reason", F.coalesce("reason", F.when(F.col("already"), F.lit("already_read")))))
    added = checked.filter(F.col("reason").isNull()).select("uid", "eid", "isbn", F.col("read_on").alias("added_on"))
    owners = added.select("uid").distinct()
    # Not a semi-join: Spark would move it ahead of the filter above and shuffle all reads.
    books = reads.join(owners, "uid").select(*added.columns).unionByName(added)
    # Merging reads the fresh rows twice.
    fresh = stored(completions_from(progress_from(windows, books), challenges))
    attempt.write_all({
        "owner_reads": added,
        "shelf_state": added.select("eid", "isbn", F.lit(READ_SHELF).alias("shelf"), "added_on"),
        "rejected_requests": checked.filter(F.col("reason").isNotNull()).select("eid", "isbn", "reason"),
        "completions": merge_completions(completions, fresh),
    }, parallelism=4)


def monthly_read_appends(spark: SparkSession, source: "str | Tables", since: "str | dt.datetime" = FIRST_REQUEST,
                         store: "TableStore | str | None" = None) -> DataFrame:
    """Append the read books requested from ``since`` on, one UTC month per run, and compare completions.

    The starting shelf state comes from changes before ``since`` (UTC if it names no zone), the starting
    completions from the enrolments. Requests are insertions onto the read shelf. Each month checks
    its requests against the state left by the month before, quarantines bad ones, adds the others
    with the date they were first requested on in that month, and upserts the completions of their
    owners. State, completions and quarantine of a month are published together. Beside the shelf
    state, the store keeps its read entries with their owners, so a month does not join all bookcases.

    Returns one row per published completion: did, uid, achieved and ``before``, its starting value.
    With the ``store`` of an earlier run, only months after the last published one are appended.
    """
    t = tables(spark, source)
    st = open_store(spark, store, "monthly_read_appends")
    start = dt.datetime.fromisoformat(since) if isinstance(since, str) else since
    start = start.replace(tzinfo=start.tzinfo or dt.timezone.utc).astimezone(dt.timezone.utc)
    moment = F.timestamp_micros(F.lit(round(start.timestamp() * 1_000_000)))
    latest = st.latest()
    if latest is None:
        done = start.year * 12 + start.month - 2
        first = st.begin(done)
        first.write("shelf_state", shelf_state_from(t.shelf_changes.filter(F.col("changed_at") < moment)))
        entries = first.read("shelf_state", SHELF_STATE_DDL).filter(F.col("shelf") == F.lit(READ_SHELF))
        first.write_all({"owner_reads": entries.join(t.bookcases.select("eid", "uid"), "eid").select("uid", "eid", "isbn", "added_on"),
                         "completions": stored_completions(t)}, parallelism=2)
        first.commit()
    else:
        done = latest[0]

    day = utc_date("changed_at")
    requests = t.shelf_changes.filter((F.col("changed_at") >= moment) & (F.col("op") == F.lit("insert"))
                                      & (F.col("shelf") == F.lit(READ_SHELF)))
    # One pass over the log serves all months: each reads only its own folder.
    path = new_run_dir(spark, "monthly_requests")
    requests = (requests.select("eid", "isbn", day.alias("read_on"), month_number(day).alias("month")).filter(F.col("month") > done)
                .groupBy("month", "eid", "isbn").agg(F.min("read_on").alias("read_on")))
    checked_requests(t, requests).write.partitionBy("month").parquet(path)
    waiting = spark.read.schema("eid BIGINT, isbn STRING, read_on DATE, uid BIGINT, reason STRING, month INT").parquet(path)

    windows = stored(enrolment_windows(t))
    runs, completions = st.paths("owner_reads"), st.read("completions", COMPLETIONS_DDL)
    for month, in waiting.select("month").distinct().orderBy("month").collect():
        attempt = st.begin(month)
        reads = spark.read.schema(OWNER_READS_DDL).parquet(*runs)
        append_month(attempt, waiting.filter(F.col("month") == month), reads, windows, completions, t.challenges)
        attempt.commit(appended={"owner_reads", "shelf_state"})
        runs.append(attempt.path("owner_reads"))
        completions = attempt.read("completions", COMPLETIONS_DDL)

    before = stored_completions(t).select("did", "uid", F.col("achieved").alias("before"))
    return st.read("completions", COMPLETIONS_DDL).join(before, ["did", "uid"], "left").select("did", "uid", "achieved", "before")


# In one run over all months: the rows are the same.
MONTHLY_READ_APPENDS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM shelf_changes),
first AS ({SHELF_STATE_SQL.replace("FROM shelf_changes", f"FROM shelf_changes WHERE changed_at < TIMESTAMP '{FIRST_REQUEST}'")}),
q AS (SELECT eid, isbn, CAST(min(changed_at) AS DATE) AS day FROM a
      WHERE changed_at >= TIMESTAMP '{FIRST_REQUEST}' AND op = 'insert' AND shelf = 'Lidos' GROUP BY eid, isbn),
ok AS (SELECT q.eid, q.isbn, 'Lidos' AS shelf, q.day AS added_on
       FROM q JOIN bookcases USING (eid) JOIN books USING (isbn) ANTI JOIN (SELECT eid, isbn FROM first WHERE shelf = 'Lidos') f USING (eid, isbn)
       WHERE q.isbn <> ''),
{_PROGRESS_CTE.replace(SHELF_STATE_SQL, "SELECT * FROM first UNION ALL SELECT * FROM ok")},
n AS (SELECT p.did, p.uid, CAST(p.achieved AS INTEGER) AS achieved FROM p JOIN challenges c USING (did)
      WHERE p.achieved >= c.goal AND p.uid IN (SELECT uid FROM bookcases WHERE eid IN (SELECT eid FROM ok))),
o AS (SELECT DISTINCT did, uid, achieved FROM enrolments WHERE achieved IS NOT NULL)
SELECT did, uid, coalesce(n.achieved, o.achieved) AS achieved, o.achieved AS before
FROM n FULL JOIN o USING (did, uid)
"""
