"""Completions maintained by the per-row completion rule, replayed over the shelf change log.

The rule: after every insert or update that puts a book on the read shelf of a known bookcase,
recompute the owner's completions over the shelf state at that moment and upsert them by
(did, uid); nothing is ever deleted. A key's final achieved therefore comes from the owner's last
firing at which it met the goal, and otherwise stays at its stored value.

Replaying row by row is inherently sequential. Instead, the replay is expressed as set
operations over the whole log:

1. Each read-shelf key (eid, isbn) of a known bookcase is present from each non-delete change
   until the key's next change (the next seq of the key, found per seq bucket).
2. Joined to the owner's enrolment windows, the presence intervals whose added_on lies in the
   window become +1/-1 events per (did, uid, isbn); a running count per book turns them into
   the moments a distinct book starts or stops counting.
3. Firings of the owner are merged into the (did, uid) event stream after the change at the same
   seq. The running sum of the book events at a firing is the progress the rule saw then. The
   running sum is bucketed by seq, so a very active reader is spread over many tasks.
4. Per (did, uid) the last firing meeting the goal gives the achieved value, merged into the
   stored completions.

The intervals, the per-book events and the merged event stream are each stored once as a
checkpoint, because the bucketed windows read them twice with different columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.prefix import neighbour_value, running_sum
from shelfspark.operators.challenges import (
    completions_from,
    enrolment_windows,
    merge_completions,
    progress_from,
    stored_completions,
)
from shelfspark.operators.shelves import READ_SHELF, change_marks, entries_of, last_changes
from shelfspark.session import stored
from shelfspark.sources.tables import Tables, tables

# Seq ranges of 2**16 changes: the unit in which per-key and per-enrolment windows are split.
SEQ_BUCKET_BITS = 16


def firings(changes: DataFrame, bookcases: DataFrame) -> DataFrame:
    """(seq, uid) of changes that fire the rule: insert/update onto the read shelf of a known bookcase."""
    fired = changes.filter(F.col("op").isin("insert", "update") & (F.col("shelf") == F.lit(READ_SHELF)))
    return fired.join(bookcases.select("eid", "uid"), "eid").select("seq", "uid").distinct()


def goal_firings(changes: DataFrame, bookcases: DataFrame, windows: DataFrame,
                 bucket_bits: int = SEQ_BUCKET_BITS) -> DataFrame:
    """(did, uid, seq, progress) of every firing at which an enrolment met its goal.

    ``progress`` is the number of distinct books the rule counted at that firing.
    """
    reads = (changes.filter(F.col("shelf") == F.lit(READ_SHELF))
             .join(bookcases.select("eid", "uid"), "eid"))
    bucket = F.shiftright("seq", bucket_bits)
    intervals = stored(neighbour_value(reads, ["eid", "isbn"], "seq", "seq", bucket, "until", "next")
                        .filter(~F.col("op").eqNullSafe("delete") & F.col("isbn").isNotNull()
                                & F.col("added_on").isNotNull())
                        .select("uid", "isbn", "added_on", F.col("seq").alias("since"), "until"))
    counted = windows.join(intervals, "uid").filter(
        F.col("added_on").between(F.col("start_date"), F.col("end_date")))
    edges = counted.select(
        "did", "uid", "isbn",
        F.explode(F.array(
            F.struct(F.col("since").alias("seq"), F.lit(1).alias("delta")),
            F.struct(F.col("until").alias("seq"), F.lit(-1).alias("delta")),
        )).alias("e")).select("did", "uid", "isbn", "e.seq", "e.delta").filter(F.col("seq").isNotNull())
    per_seq = stored(edges.groupBy("did", "uid", "isbn", "seq").agg(F.sum("delta").alias("delta")))
    with_count = running_sum(per_seq, ["did", "uid", "isbn"], ["seq"], "delta", bucket, "covering")
    book_events = with_count.select(
        "did", "uid", "seq",
        ((F.col("covering") > 0).cast("int") - ((F.col("covering") - F.col("delta")) > 0).cast("int"))
        .alias("delta"),
        F.lit(0).alias("is_firing")).filter(F.col("delta") != 0)

    fire = (firings(changes, bookcases).join(windows.select("did", "uid"), "uid")
            .select("did", "uid", "seq", F.lit(0).alias("delta"), F.lit(1).alias("is_firing")))
    stream = stored(book_events.unionByName(fire))
    summed = running_sum(stream, ["did", "uid"], ["seq", "is_firing"], "delta", bucket, "progress")
    return (summed.filter(F.col("is_firing") == 1)
            .join(windows.select("did", "uid", "goal"), ["did", "uid"])
            .filter((F.col("progress") >= F.col("goal")) & (F.col("progress") >= 1))
            .select("did", "uid", "seq", "progress"))


def replay_completions(changes: DataFrame, bookcases: DataFrame, windows: DataFrame,
                       start: DataFrame, bucket_bits: int = SEQ_BUCKET_BITS) -> DataFrame:
    """Completions left behind by applying ``changes`` row by row in seq order onto ``start``.

    ``changes`` are distinct change rows, ``windows`` the (did, uid, start_date, end_date, goal)
    enrolment windows and ``start`` the stored (did, uid, achieved) rows.
    """
    met = goal_firings(changes, bookcases, windows, bucket_bits)
    latest = met.groupBy("did", "uid").agg(
        F.max_by("progress", "seq").cast("int").alias("achieved"))
    return merge_completions(start, latest)


def refresh_completions(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Replay the whole change log with the completion rule over the stored completions."""
    t = tables(spark, source)
    changes = t.shelf_changes.distinct()
    return replay_completions(changes, t.bookcases, enrolment_windows(t), stored_completions(t))


def challenge_completion_times(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """When each enrolment first met its goal under the per-row rule.

    One row per (did, uid) with at least one firing meeting the goal: the seq and changed_at of
    that first firing and the books counted then. Enrolments that never met their goal in the
    log are absent, whatever their stored value.
    """
    t = tables(spark, source)
    changes = t.shelf_changes.distinct()
    met = goal_firings(changes, t.bookcases, enrolment_windows(t))
    first = met.groupBy("did", "uid").agg(F.min("seq").alias("seq"),
                                          F.min_by("progress", "seq").alias("achieved"))
    when = changes.select("seq", "changed_at").distinct()
    return (first.join(when, "seq")
            .select("did", "uid", F.col("seq").alias("first_seq"),
                    F.col("changed_at").alias("first_changed_at"), F.col("achieved").cast("int")))


def apply_change_batch(t: Tables, last: DataFrame, completions: DataFrame,
                       batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply one batch of changes as one statement; return (new last changes, new completions).

    ``last`` is the last change per shelf key (deletes kept as markers, see
    :func:`last_changes`). The batch is folded in by highest seq, so repeats and late rows
    with a lower seq change nothing. The owners of the batch's firing changes are then
    recomputed over the new state and upserted; other users are untouched, and the
    restriction to touched owners is a semi-join, so the work grows with the batch.
    """
    new_last = last_changes(last.unionByName(change_marks(batch)))
    owners = firings(batch, t.bookcases).select("uid").distinct()
    windows = enrolment_windows(t).join(owners, "uid", "left_semi")
    reads = (entries_of(new_last).filter(F.col("shelf") == F.lit(READ_SHELF))
             .join(t.bookcases.select("eid", "uid"), "eid")
             .join(owners, "uid", "left_semi"))
    fresh = completions_from(progress_from(windows, reads), t.challenges)
    return new_last, merge_completions(completions, fresh)


# Brute force in DuckDB: for every firing, rebuild the owner's read entries as of that seq and
# count the books in each window; the last firing meeting the goal wins.
REFRESH_COMPLETIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM shelf_changes),
rc AS (SELECT c.seq, c.op, c.eid, c.isbn, c.added_on, b.uid
       FROM c JOIN bookcases b ON c.eid = b.eid WHERE c.shelf = 'Lidos'),
f AS (SELECT DISTINCT seq AS fseq, uid FROM rc WHERE op IN ('insert', 'update')),
st AS (SELECT * FROM (
         SELECT f.fseq, f.uid, rc.eid, rc.isbn, rc.op, rc.added_on,
                row_number() OVER (PARTITION BY f.fseq, rc.eid, rc.isbn ORDER BY rc.seq DESC) AS rn
         FROM f JOIN rc ON rc.uid = f.uid AND rc.seq <= f.fseq)
       WHERE rn = 1 AND op <> 'delete'),
w AS (SELECT e.did, e.uid, min(e.start_date) AS start_date FROM enrolments e
      WHERE e.did IN (SELECT did FROM challenges) GROUP BY e.did, e.uid),
p AS (SELECT w.did, w.uid, st.fseq, count(DISTINCT st.isbn) AS achieved, any_value(ch.goal) AS goal
      FROM w JOIN challenges ch ON ch.did = w.did JOIN st ON st.uid = w.uid
      WHERE st.added_on BETWEEN w.start_date AND ch.end_date
      GROUP BY w.did, w.uid, st.fseq),
n AS (SELECT did, uid, CAST(arg_max(achieved, fseq) AS INTEGER) AS achieved
      FROM p WHERE achieved >= goal AND achieved >= 1 GROUP BY did, uid),
o AS (SELECT DISTINCT did, uid, achieved FROM enrolments WHERE achieved IS NOT NULL)
SELECT * FROM n
UNION ALL
SELECT o.* FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.did = o.did AND n.uid = o.uid)
"""


# Brute force in DuckDB, as for the completions: the first firing meeting the goal.
CHALLENGE_COMPLETION_TIMES_SQL = REFRESH_COMPLETIONS_SQL.split("n AS (")[0] + """
f1 AS (SELECT did, uid, min(fseq) AS first_seq, CAST(arg_min(achieved, fseq) AS INTEGER) AS achieved
       FROM p WHERE achieved >= goal AND achieved >= 1 GROUP BY did, uid)
SELECT f1.did, f1.uid, f1.first_seq, ch.changed_at AS first_changed_at, f1.achieved
FROM f1 JOIN (SELECT DISTINCT seq, changed_at FROM shelf_changes) ch ON ch.seq = f1.first_seq
"""
