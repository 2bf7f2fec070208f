"""Reading challenges: listings, progress within enrolment windows, completions and summaries.

An enrolment (did, uid) counts the distinct books its user put on the read shelf between the
enrolment's start date and the challenge's end date, both inclusive. A completion is an
enrolment whose count reaches the goal. Stored completions sit in ``enrolments.achieved``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.operators.shelves import SHELF_STATE_SQL, read_entries, read_entries_in
from shelfspark.sources.tables import Tables, tables


def list_challenges(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Every reading challenge with its goal and end date, by did."""
    t = tables(spark, source)
    return t.challenges.select("did", "goal", "end_date").orderBy("did")


LIST_CHALLENGES_SQL = "SELECT did, goal, end_date FROM challenges ORDER BY did"


def stored_completions(t: Tables) -> DataFrame:
    """Stored completions: distinct (did, uid, achieved) of enrolments with an achieved value.

    A maintained table handed over with ``t.preset(completions=...)`` takes their place.
    """
    return t.derived("completions", lambda tt: (
        tt.enrolments.filter(F.col("achieved").isNotNull())
        .select("did", "uid", F.col("achieved").cast("int").alias("achieved")).distinct()))


def completed_challenges(spark: SparkSession, source: "str | Tables", uid: int | None = None) -> DataFrame:
    """One user's stored completions (did, achieved); ``uid`` defaults to the lowest enrolled uid."""
    t = tables(spark, source)
    who = t.enrolments.agg(F.min("uid")).scalar() if uid is None else F.lit(uid)
    return stored_completions(t).filter(F.col("uid") == who).select("did", "achieved").distinct()


COMPLETED_CHALLENGES_SQL = """
SELECT DISTINCT did, achieved FROM enrolments
WHERE uid = (SELECT min(uid) FROM enrolments) AND achieved IS NOT NULL
"""


# ---------------------------------------------------------------------------------------------
# Progress and completions


def enrolment_windows(t: Tables) -> DataFrame:
    """(did, uid, start_date, end_date, goal) per distinct enrolment of a known challenge.

    A book counts for a pair when it lies between any of the pair's start dates and the end date,
    which is the same as lying after the earliest non-null one.
    """
    pairs = t.enrolments.groupBy("did", "uid").agg(F.min("start_date").alias("start_date"))
    return pairs.join(t.challenges.select("did", "end_date", "goal"), "did")


def progress_from(windows: DataFrame, reads: DataFrame) -> DataFrame:
    """Distinct read books per enrolment within its window; pairs with no book are absent.

    ``reads`` holds (uid, isbn, added_on). Both sides are shuffled once by uid; the window test
    is a residual of that equi-join, and the distinct count partitions stay clustered by uid, so
    no further exchange is needed. A user with a large share of all reads is split across tasks
    by adaptive skew-join handling, since the enrolment side per user is small.
    """
    books = reads.filter(F.col("added_on").isNotNull()).select("uid", "isbn", "added_on")
    inside = windows.join(books, "uid").filter(
        F.col("added_on").between(F.col("start_date"), F.col("end_date")))
    return (inside.groupBy("did", "uid").agg(F.count_distinct("isbn").alias("achieved"))
            .filter(F.col("achieved") >= F.lit(1)))


def progress(t: Tables) -> DataFrame:
    return t.derived("challenge_progress",
                     lambda tt: progress_from(enrolment_windows(tt), read_entries(tt)))


def challenge_progress(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Distinct books read within each enrolment's window, per (did, uid)."""
    return progress(tables(spark, source))


_PROGRESS_CTE = f"""
s AS ({SHELF_STATE_SQL}),
r AS (SELECT b.uid, s.isbn, s.added_on FROM s JOIN bookcases b ON s.eid = b.eid WHERE s.shelf = 'Lidos'),
w AS (SELECT e.did, e.uid, min(e.start_date) AS start_date FROM enrolments e
      WHERE e.did IN (SELECT did FROM challenges) GROUP BY e.did, e.uid),
p AS (SELECT w.did, w.uid, count(DISTINCT r.isbn) AS achieved
      FROM w JOIN challenges c ON c.did = w.did JOIN r ON r.uid = w.uid
      WHERE r.added_on BETWEEN w.start_date AND c.end_date
      GROUP BY w.did, w.uid HAVING count(DISTINCT r.isbn) >= 1)
"""

CHALLENGE_PROGRESS_SQL = f"WITH {_PROGRESS_CTE} SELECT did, uid, achieved FROM p"


def completions_from(progress_rows: DataFrame, challenges: DataFrame) -> DataFrame:
    """Progress rows that reach their challenge's goal, as (did, uid, achieved INT)."""
    return (progress_rows.join(challenges.select("did", "goal"), "did")
            .filter(F.col("achieved") >= F.col("goal"))
            .select("did", "uid", F.col("achieved").cast("int").alias("achieved")))


def challenge_completions(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Enrolments whose books read within the window reach the challenge goal."""
    t = tables(spark, source)
    return completions_from(progress(t), t.challenges)


CHALLENGE_COMPLETIONS_SQL = f"""
WITH {_PROGRESS_CTE}
SELECT p.did, p.uid, CAST(p.achieved AS INTEGER) AS achieved
FROM p JOIN challenges c ON c.did = p.did WHERE p.achieved >= c.goal
"""


def merge_completions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keyed upsert by (did, uid): every new row, plus old rows whose key was not recomputed."""
    kept = old.join(new.select("did", "uid"), ["did", "uid"], "left_anti")
    return kept.unionByName(new.select("did", "uid", "achieved"))


def upsert_completions(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Stored completions merged with freshly computed ones; recomputed keys are replaced."""
    t = tables(spark, source)
    return merge_completions(stored_completions(t), challenge_completions(spark, t))


UPSERT_COMPLETIONS_SQL = f"""
WITH {_PROGRESS_CTE},
n AS (SELECT p.did, p.uid, CAST(p.achieved AS INTEGER) AS achieved
      FROM p JOIN challenges c ON c.did = p.did WHERE p.achieved >= c.goal),
o AS (SELECT DISTINCT did, uid, achieved FROM enrolments WHERE achieved IS NOT NULL)
SELECT * FROM n
UNION ALL
SELECT o.* FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.did = o.did AND n.uid = o.uid)
"""


# ---------------------------------------------------------------------------------------------
# Summaries


def challenge_enrolment_summary(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per challenge: users enrolled, holding a stored completion, and meeting the goal with it.

    Enrolments are first reduced to one row per (did, uid) with two flags, so the per-challenge
    counts are sums of flags rather than three distinct aggregates.
    """
    t = tables(spark, source)
    goals = t.challenges.select("did", "goal")
    per_user = (t.enrolments.join(goals, "did")
                .groupBy("did", "uid").agg(
                    F.max(F.col("achieved").isNotNull().cast("int")).alias("has"),
                    F.max(F.coalesce(F.col("achieved") >= F.col("goal"), F.lit(False)).cast("int"))
                    .alias("meets")))
    per_did = per_user.groupBy("did").agg(
        F.count(F.lit(1)).alias("enrolled"), F.sum("has").alias("with_completion"),
        F.sum("meets").alias("meeting_goal"))
    return (t.challenges.select("did", "title", "goal").join(per_did, "did", "left")
            .select("did", "title", "goal",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ["enrolled", "with_completion", "meeting_goal"]]))


CHALLENGE_ENROLMENT_SUMMARY_SQL = """
SELECT c.did, c.title, c.goal,
  count(DISTINCT e.uid) AS enrolled,
  count(DISTINCT CASE WHEN e.achieved IS NOT NULL THEN e.uid END) AS with_completion,
  count(DISTINCT CASE WHEN e.achieved >= c.goal THEN e.uid END) AS meeting_goal
FROM challenges c LEFT JOIN enrolments e ON e.did = c.did
GROUP BY c.did, c.title, c.goal
"""


def challenge_leaderboard(spark: SparkSession, source: "str | Tables", k: int = 10) -> DataFrame:
    """Per challenge, the ``k`` enrolled users with the most books read in the window.

    ``row_number() <= k`` lets Spark insert a partial per-partition top-k before the shuffle
    (window group limit), so a challenge with millions of participants ships only k rows per
    map task.
    """
    t = tables(spark, source)
    ranked = (progress(t).withColumn(
        "rank", F.row_number().over(Window.partitionBy("did").orderBy(F.desc("achieved"), "uid")))
        .filter(F.col("rank") <= F.lit(k)))
    return (ranked.join(t.challenges.select("did", "goal"), "did")
            .select("did", "uid", F.col("achieved").cast("bigint").alias("achieved"),
                    F.col("rank").cast("int").alias("rank"),
                    F.coalesce(F.col("achieved") >= F.col("goal"), F.lit(False)).alias("met_goal")))


CHALLENGE_LEADERBOARD_SQL = f"""
WITH {_PROGRESS_CTE},
k AS (SELECT p.*, row_number() OVER (PARTITION BY p.did ORDER BY p.achieved DESC, p.uid) AS rank FROM p)
SELECT k.did, k.uid, k.achieved, CAST(k.rank AS INTEGER) AS rank,
       coalesce(k.achieved >= c.goal, false) AS met_goal
FROM k JOIN challenges c ON c.did = k.did WHERE k.rank <= 10
"""


def challenge_participants(spark: SparkSession, source: "str | Tables", did: int | None = None) -> DataFrame:
    """Everyone enrolled in one challenge with progress, stored completion and goal status.

    ``did`` defaults to the lowest did with enrolments. Progress is computed for that challenge's
    enrolments only, from the shelf changes of its participants' bookcases.
    """
    t = tables(spark, source)
    enr = t.enrolments
    which = enr.agg(F.min("did")).scalar() if did is None else F.lit(did)
    mine = enr.filter(F.col("did") == which)
    kept = (stored_completions(t).filter(F.col("did") == which)
            .groupBy(F.col("uid").alias("_uid")).agg(F.max("achieved").alias("stored")))
    people = (mine.groupBy("did", "uid").agg(F.min("start_date").alias("start_date"))
              .join(kept, F.col("uid").eqNullSafe(F.col("_uid")), "left").drop("_uid"))
    windows = people.select("did", "uid", "start_date").join(
        t.challenges.select("did", "end_date", "goal"), "did")
    cases = t.bookcases.select("eid", "uid").join(mine.select("uid"), "uid", "left_semi")
    reads = read_entries_in(t, cases)
    prog = progress_from(windows, reads).select("uid", F.col("achieved").alias("progress"))
    goal = t.challenges.select("did", "goal")
    return (people.join(prog, "uid", "left").join(goal, "did", "left")
            .select("uid", "start_date",
                    F.coalesce("progress", F.lit(0)).cast("bigint").alias("progress"),
                    F.col("stored").cast("int").alias("stored"),
                    F.coalesce(F.coalesce("progress", F.lit(0)) >= F.col("goal"), F.lit(False))
                    .alias("met_goal")))


CHALLENGE_PARTICIPANTS_SQL = f"""
WITH {_PROGRESS_CTE},
d AS (SELECT min(did) AS did FROM enrolments),
m AS (SELECT e.uid, min(e.start_date) AS start_date, max(e.achieved) AS stored
      FROM enrolments e, d WHERE e.did = d.did GROUP BY e.uid)
SELECT m.uid, m.start_date, coalesce(p.achieved, 0) AS progress, CAST(m.stored AS INTEGER) AS stored,
       coalesce(coalesce(p.achieved, 0) >= c.goal, false) AS met_goal
FROM m CROSS JOIN d
LEFT JOIN p ON p.did = d.did AND p.uid = m.uid
LEFT JOIN challenges c ON c.did = d.did
"""


def high_attainment_challenges(spark: SparkSession, source: "str | Tables",
                               ratio: "str | Decimal" = "0.7") -> DataFrame:
    """Challenges whose participants reached on average more than ``ratio`` of the goal.

    The test ``mean > ratio * goal`` is evaluated as ``sum > ratio * goal * n`` in exact
    decimals, so 63 out of a goal of 90 at 0.7 is not above it, as it would be in doubles.
    """
    t = tables(spark, source)
    exact_ratio = F.lit(Decimal(str(ratio)))
    per_did = stored_completions(t).groupBy("did").agg(
        F.count_distinct("uid").alias("participants"),
        F.sum("achieved").alias("total"), F.count(F.lit(1)).alias("n"))
    clubs = t.clubs.select(F.col("gid"), F.col("name").alias("club"))
    return (t.challenges.select("did", "gid", "goal").join(per_did, "did")
            .filter(F.col("total").cast("decimal(38,0)")
                    > F.col("goal").cast("decimal(20,0)") * exact_ratio * F.col("n").cast("decimal(20,0)"))
            .join(clubs, "gid", "left")
            .select("did", "club", "goal", "participants",
                    (F.col("total").cast("double") / F.col("n")).alias("avg_achieved"))
            .orderBy(F.desc("avg_achieved"), "did"))
