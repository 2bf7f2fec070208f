"""Validation of incoming rows and of references between the raw tables.

Each validator returns the rejected rows with the first reason that applies; the quarantine jobs
in :mod:`shelfspark.plans.jobs` write them beside the accepted rows. Text is compared exactly:
no trimming, case folding or hyphen repair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfspark.functions import is_blank
from shelfspark.functions.prefix import neighbour_value
from shelfspark.operators.completions import SEQ_BUCKET_BITS
from shelfspark.sources.tables import Tables, row_json, tables


def _first_reason(checks: list[tuple[str, "F.Column"]]):
    """``CASE WHEN c1 THEN r1 WHEN c2 THEN r2 ... END`` over (reason, condition) pairs."""
    expr = None
    for reason, cond in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _flag_known(df: DataFrame, keys: DataFrame, col: str, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``df[col]`` equals some value of ``keys[key]`` (a left join on distinct keys)."""
    known = keys.select(F.col(key).alias(col)).filter(F.col(col).isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))
    return df.join(known, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def shelf_row_checks(t: Tables) -> DataFrame:
    """Distinct insert/update shelf changes with ``reason`` (null when accepted).

    A duplicate insert is an insert whose key's previous change (by seq, among all distinct
    changes) is an insert or update, i.e. no delete came in between. The previous change is
    found per seq bucket, so one key with a very long history is not a single window task.
    """
    changes = t.shelf_changes.distinct().withColumn("_writes", F.col("op").isin("insert", "update"))
    prev = neighbour_value(changes, ["eid", "isbn", "shelf"], "seq", "_writes",
                           F.shiftright("seq", SEQ_BUCKET_BITS), "_prev_writes", "previous")
    rows = prev.filter(F.col("op").isin("insert", "update"))
    rows = _flag_known(rows, t.bookcases, "eid", "eid", "known_case")
    rows = _flag_known(rows, t.books, "isbn", "isbn", "known_book")
    reason = _first_reason([
        ("empty_isbn", is_blank("isbn")),
        ("unknown_bookcase", ~F.col("known_case")),
        ("unknown_book", ~F.col("known_book")),
        ("duplicate_key", (F.col("op") == F.lit("insert")) & F.coalesce(F.col("_prev_writes"), F.lit(False))),
    ])
    return rows.withColumn("reason", reason).drop("_writes", "_prev_writes")


def reject_shelf_rows(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Insert/update shelf changes that fail validation, with the first failing reason."""
    t = tables(spark, source)
    return shelf_row_checks(t).filter(F.col("reason").isNotNull()).select("seq", "reason")


REJECT_SHELF_ROWS_SQL = """
WITH c AS (SELECT DISTINCT * FROM shelf_changes),
p AS (SELECT *, lag(op) OVER (PARTITION BY eid, isbn, shelf ORDER BY seq) AS prev_op FROM c),
r AS (SELECT seq, CASE
    WHEN isbn IS NULL OR isbn = '' THEN 'empty_isbn'
    WHEN eid NOT IN (SELECT eid FROM bookcases WHERE eid IS NOT NULL) OR eid IS NULL THEN 'unknown_bookcase'
    WHEN isbn NOT IN (SELECT isbn FROM books WHERE isbn IS NOT NULL) THEN 'unknown_book'
    WHEN op = 'insert' AND prev_op IN ('insert', 'update') THEN 'duplicate_key'
  END AS reason
  FROM p WHERE op IN ('insert', 'update'))
SELECT seq, reason FROM r WHERE reason IS NOT NULL
"""


def purchase_line_checks(t: Tables) -> DataFrame:
    """Distinct purchase lines with ``reason`` (null when accepted)."""
    rows = t.purchase_items.distinct()
    rows = _flag_known(rows, t.books, "isbn", "isbn", "known_book")
    rows = _flag_known(rows, t.users, "uid", "uid", "known_user")
    reason = _first_reason([
        ("empty_isbn", is_blank("isbn")),
        ("unknown_book", ~F.col("known_book")),
        ("unknown_user", ~F.col("known_user")),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") < 1)),
    ])
    return rows.withColumn("reason", reason)


def reject_purchase_lines(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Purchase lines that fail validation, with the first failing reason."""
    t = tables(spark, source)
    return (purchase_line_checks(t).filter(F.col("reason").isNotNull())
            .select("tid", "isbn", "quantity", "reason"))


REJECT_PURCHASE_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_items)
SELECT tid, isbn, quantity, reason FROM (
  SELECT *, CASE
    WHEN isbn IS NULL OR isbn = '' THEN 'empty_isbn'
    WHEN isbn NOT IN (SELECT isbn FROM books WHERE isbn IS NOT NULL) THEN 'unknown_book'
    WHEN uid IS NULL OR uid NOT IN (SELECT uid FROM users WHERE uid IS NOT NULL) THEN 'unknown_user'
    WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
  END AS reason FROM l)
WHERE reason IS NOT NULL
"""


def vote_checks(t: Tables) -> DataFrame:
    """Distinct votes with ``reason`` (null when accepted)."""
    rows = t.votes.distinct()
    options = (t.posts.filter(F.col("kind") == F.lit("poll"))
               .select(F.explode("option_ids").alias("option_id")))
    rows = _flag_known(rows, options, "option_id", "option_id", "known_option")
    rows = _flag_known(rows, t.users, "uid", "uid", "known_user")
    reason = _first_reason([
        ("unknown_option", ~F.col("known_option")),
        ("unknown_user", ~F.col("known_user")),
    ])
    return rows.withColumn("reason", reason)


def reject_votes(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Votes for options of no poll, or by unknown users."""
    t = tables(spark, source)
    return vote_checks(t).filter(F.col("reason").isNotNull()).select("uid", "option_id", "reason")


REJECT_VOTES_SQL = """
WITH v AS (SELECT DISTINCT * FROM votes),
o AS (SELECT DISTINCT x.option_id FROM posts p, unnest(p.option_ids) AS x(option_id)
      WHERE p.kind = 'poll' AND x.option_id IS NOT NULL)
SELECT uid, option_id, reason FROM (
  SELECT *, CASE
    WHEN option_id IS NULL OR option_id NOT IN (SELECT option_id FROM o) THEN 'unknown_option'
    WHEN uid IS NULL OR uid NOT IN (SELECT uid FROM users WHERE uid IS NOT NULL) THEN 'unknown_user'
  END AS reason FROM v)
WHERE reason IS NOT NULL
"""


# The references between raw tables: (table, column, target table, target column). List
# columns (books.author_uids, posts.club_ids) and the option lists of posts count per element.
REFERENCES = [
    ("memberships", "uid", "users", "uid"),
    ("posts", "uid", "users", "uid"),
    ("votes", "uid", "users", "uid"),
    ("follows", "follower_uid", "users", "uid"),
    ("follows", "followed_uid", "users", "uid"),
    ("bookcases", "uid", "users", "uid"),
    ("enrolments", "uid", "users", "uid"),
    ("purchase_items", "uid", "users", "uid"),
    ("books", "author_uids", "users", "uid"),
    ("memberships", "gid", "clubs", "gid"),
    ("challenges", "gid", "clubs", "gid"),
    ("posts", "club_ids", "clubs", "gid"),
    ("enrolments", "did", "challenges", "did"),
    ("posts", "isbn", "books", "isbn"),
    ("purchase_items", "isbn", "books", "isbn"),
    ("shelf_changes", "isbn", "books", "isbn"),
    ("shelf_changes", "eid", "bookcases", "eid"),
    ("votes", "option_id", "posts", "option_ids"),
]


def _values(t: Tables, table: str, column: str) -> DataFrame:
    """Non-null values of a column (list elements one per row), as ``value``."""
    df = t.table(table)
    col = F.col(column)
    if isinstance(df.schema[column].dataType, ArrayType):
        col = F.explode(col)
    return df.select(col.alias("value")).filter(F.col("value").isNotNull())


def dangling_references(t: Tables) -> DataFrame:
    """(table, column, value, occurrences) of every stored value that points at nothing.

    The values of all references that share a target are counted in one aggregate, partly before the
    shuffle, so a value repeated across a third of a table travels as one row per task. The counts
    are then anti-joined with the target's distinct keys.
    """
    by_target: dict[tuple[str, str], list[DataFrame]] = {}
    for table, column, target, tcol in REFERENCES:
        by_target.setdefault((target, tcol), []).append(
            _values(t, table, column).select(F.lit(table).alias("table"), F.lit(column).alias("column"), "value"))
    parts = []
    for (target, tcol), vals in by_target.items():
        keys = _values(t, target, tcol).distinct()
        counted = reduce(DataFrame.unionByName, vals).groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(counted.join(keys, "value", "left_anti").select("table", "column", F.col("value").cast("string"), "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def dangling_rows(t: Tables, dangling: DataFrame) -> DataFrame:
    """(table, column, value, row) of every stored row with a dangling value; ``row`` is the whole row as JSON."""
    parts = []
    for table, column, _, _ in REFERENCES:
        rows = t.table(table)
        several = isinstance(rows.schema[column].dataType, ArrayType)
        value = F.explode(F.array_distinct(column).cast("array<string>")) if several else F.col(column).cast("string")
        bad = dangling.filter((F.col("table") == F.lit(table)) & (F.col("column") == F.lit(column))).select(F.col("value").alias("_value"))
        parts.append(rows.select("*", value.alias("_value")).join(bad, "_value")
                     .select(F.lit(table).alias("table"), F.lit(column).alias("column"), F.col("_value").alias("value"), row_json(rows).alias("row")))
    return reduce(DataFrame.unionByName, parts)


def validate_references(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per reference between raw tables, the number of values pointing at nothing (0 if none)."""
    return reference_counts(spark, dangling_references(tables(spark, source)))


def reference_counts(spark: SparkSession, dangling: DataFrame) -> DataFrame:
    """One row per declared reference with its count of dangling values."""
    counts = dangling.groupBy("table", "column").agg(F.sum("occurrences").alias("missing"))
    refs = spark.createDataFrame([(a, b) for a, b, _, _ in REFERENCES], "table STRING, column STRING")
    return (refs.join(counts, ["table", "column"], "left")
            .select("table", "column", F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing")))


def _reference_sql(table: str, column: str, target: str, tcol: str) -> str:
    if column in ("author_uids", "club_ids"):
        src = f"(SELECT x.v AS value FROM {table} s, unnest(s.{column}) AS x(v))"
    else:
        src = f"(SELECT {column} AS value FROM {table})"
    if tcol == "option_ids":
        dst = "(SELECT x.v AS value FROM posts p, unnest(p.option_ids) AS x(v))"
    else:
        dst = f"(SELECT {tcol} AS value FROM {target})"
    return (f"SELECT '{table}' AS \"table\", '{column}' AS \"column\", count(*) AS missing FROM {src} s "
            f"WHERE s.value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dst} d WHERE d.value = s.value)")


VALIDATE_REFERENCES_SQL = "\nUNION ALL\n".join(_reference_sql(*r) for r in REFERENCES)
