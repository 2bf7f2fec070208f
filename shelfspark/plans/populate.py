"""Fill the platform's bridge and child tables from the raw tables, with keys and references enforced.

A rejected key takes with it the keys that refer to it, so tables are filled in the order of their
references: each one is checked against the kept keys that were written before it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.shelves import SHELF_STATE_SQL, state
from shelfspark.plans.jobs import open_store
from shelfspark.sources.store import TableStore
from shelfspark.sources.tables import Tables, tables


@dataclass(frozen=True)
class Filled:
    """A table to fill: its key, where its rows come from, and what their values refer to.

    ``references`` maps columns to a raw table or to a table filled before. ``also`` names columns that
    are checked but do not belong to the key.
    """

    key: tuple[str, ...]
    rows: Callable[[Tables], DataFrame]
    references: dict[tuple[str, ...], str]
    also: tuple[str, ...] = ()


def _each(table: str, key: str, elements: str, name: str, where: str = "true") -> Callable[[Tables], DataFrame]:
    """One row per element of a list column."""
    return lambda t: t.table(table).filter(where).select(key, F.explode(elements).alias(name))


def _of(table: str, where: str = "true") -> Callable[[Tables], DataFrame]:
    return lambda t: t.table(table).filter(where)


USER, BOOK = ("uid",), ("isbn",)

# In the order of their references.
FILLED = {
    "book_genres": Filled(("isbn", "genre"), _each("books", "isbn", "genres", "genre"), {}),
    "author_books": Filled(("uid", "isbn"), _each("books", "isbn", "author_uids", "uid"), {USER: "authors"}),
    "memberships": Filled(("uid", "gid"), _of("memberships"), {USER: "users", ("gid",): "clubs"}),
    "follows": Filled(("follower_uid", "followed_uid"), _of("follows"), {("follower_uid",): "users", ("followed_uid",): "users"}),
    "posts": Filled(("pid",), _of("posts"), {USER: "users"}, also=("uid",)),
    "bookcases": Filled(("eid",), _of("bookcases"), {USER: "users"}, also=("uid",)),
    "enrolments": Filled(("did", "uid"), _of("enrolments"), {("did",): "challenges", USER: "users"}),
    "purchases": Filled(("tid", "uid"), _of("purchase_items"), {USER: "users"}),
    "post_clubs": Filled(("pid", "gid"), _each("posts", "pid", "club_ids", "gid"), {("pid",): "posts", ("gid",): "clubs"}),
    "reviews": Filled(("pid",), _of("posts", "kind = 'review'"), {("pid",): "posts", BOOK: "books"}, also=("isbn",)),
    "poll_options": Filled(("pid", "option_id"), _each("posts", "pid", "option_ids", "option_id", "kind = 'poll'"), {("pid",): "posts"}),
    "shelf_entries": Filled(("eid", "isbn", "shelf"), state, {("eid",): "bookcases", BOOK: "books"}),
    "purchase_lines": Filled(("tid", "isbn"), _of("purchase_items"), {("tid",): "purchases", BOOK: "books"}),
    "votes": Filled(("uid", "option_id"), _of("votes"), {USER: "users", ("option_id",): "poll_options"}),
    "completions": Filled(("did", "uid"), _of("enrolments", "achieved is not null"), {("did", "uid"): "enrolments"}),
}


def checked_keys(rows: DataFrame, filled: Filled, target: Callable[[str], DataFrame]) -> DataFrame:
    """Distinct keys with the first ``reason`` to reject them: a null part, or a value missing in its target.

    A key that comes with several values of its ``also`` columns is kept if one of them has no fault.
    """
    checked = rows.select(*filled.key, *filled.also).distinct()
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in filled.key]
    for number, (columns, name) in enumerate(filled.references.items()):
        found = f"_found_{number}"
        named = USER if name in ("users", "authors") else columns
        known = target(name).select(*(F.col(a).alias(b) for a, b in zip(named, columns))).distinct()
        checked = checked.join(known.withColumn(found, F.lit(True)), list(columns), "left")
        reasons.append(F.when(F.col(found).isNull(), F.lit(f"unknown_{'_'.join(columns)}")))
    checked = checked.select(*filled.key, F.coalesce(*reasons).alias("reason"))
    if filled.also:
        checked = checked.groupBy(*filled.key).agg(F.min(F.struct(F.col("reason").isNotNull().alias("bad"), "reason")).alias("least"))
        checked = checked.select(*filled.key, "least.reason")
    return checked.withColumn("status", F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected")))


def populate_tables(spark: SparkSession, source: "str | Tables", store: "TableStore | str | None" = None) -> DataFrame:
    """Fill all tables of :data:`FILLED`, publish them together, and report kept and rejected keys per table.

    Every table is written in two folders: ``status=kept`` and ``status=rejected``, the quarantine with a reason
    per key. Tables that do not wait for each other are written side by side. Nothing is visible before
    all tables are written.
    """
    t = tables(spark, source)
    attempt = open_store(spark, store, "populate_tables").begin()
    raw = {"users": lambda: t.users, "authors": lambda: t.users.filter("is_author"), "books": lambda: t.books,
           "clubs": lambda: t.clubs, "challenges": lambda: t.challenges}

    # An empty table has no folders to tell its columns from.
    schemas = {}

    def written(name: str) -> DataFrame:
        return attempt.read(name, schemas[name])

    def target(name: str) -> DataFrame:
        return raw[name]() if name in raw else written(name).filter(F.col("status") == F.lit("kept"))

    waiting = dict(FILLED)
    while waiting:
        ready = {name: filled for name, filled in waiting.items()
                 if all(r in raw or r not in waiting for r in filled.references.values())}
        frames = {name: checked_keys(filled.rows(t), filled, target) for name, filled in ready.items()}
        attempt.write_all(frames, parallelism=4, partition_by=dict.fromkeys(ready, ["status"]))
        for name, frame in frames.items():
            schemas[name] = frame.schema
            del waiting[name]

    def count(table: str) -> DataFrame:
        of = lambda status: F.count_if(F.col("status") == F.lit(status)).alias(status)
        return written(table).agg(of("kept"), of("rejected")).select(F.lit(table).alias("table"), "kept", "rejected")

    attempt.write("report", reduce(DataFrame.unionByName, map(count, FILLED)))
    attempt.commit()
    return attempt.read("report")


# Each table's keys with whether they are kept (ok); references to filled tables look at their kept keys.
POPULATE_TABLES_SQL = f"""
WITH u AS (SELECT uid FROM users),
book_genres AS (SELECT DISTINCT isbn, g, g IS NOT NULL AS ok FROM (SELECT isbn, unnest(genres) AS g FROM books)),
author_books AS (SELECT DISTINCT isbn, a, coalesce(a IN (SELECT uid FROM users WHERE is_author), false) AS ok
                 FROM (SELECT isbn, unnest(author_uids) AS a FROM books)),
ms AS (SELECT DISTINCT uid, gid, uid IN (FROM u) AND gid IN (SELECT gid FROM clubs) AS ok FROM memberships),
fo AS (SELECT DISTINCT follower_uid, followed_uid, follower_uid IN (FROM u) AND followed_uid IN (FROM u) AS ok FROM follows),
po AS (SELECT DISTINCT pid, uid IN (FROM u) AS ok FROM posts),
pk AS (SELECT pid FROM po WHERE ok),
pc AS (SELECT DISTINCT pid, g, coalesce(pid IN (FROM pk) AND g IN (SELECT gid FROM clubs), false) AS ok
       FROM (SELECT pid, unnest(club_ids) AS g FROM posts)),
re AS (SELECT DISTINCT pid, coalesce(pid IN (FROM pk) AND isbn IN (SELECT isbn FROM books), false) AS ok FROM posts WHERE kind = 'review'),
op AS (SELECT DISTINCT pid, o, coalesce(o IS NOT NULL AND pid IN (FROM pk), false) AS ok
       FROM (SELECT pid, unnest(option_ids) AS o FROM posts WHERE kind = 'poll')),
vo AS (SELECT DISTINCT uid, option_id, uid IN (FROM u) AND coalesce(option_id IN (SELECT o FROM op WHERE ok), false) AS ok FROM votes),
bc AS (SELECT DISTINCT eid, uid IN (FROM u) AS ok FROM bookcases),
se AS (SELECT DISTINCT eid, isbn, shelf, coalesce(eid IN (SELECT eid FROM bc WHERE ok) AND isbn IN (SELECT isbn FROM books), false) AS ok
       FROM ({SHELF_STATE_SQL})),
en AS (SELECT DISTINCT did, uid, did IN (SELECT did FROM challenges) AND uid IN (FROM u) AS ok FROM enrolments),
co AS (SELECT DISTINCT did, uid, (did, uid) IN (SELECT (did, uid) FROM en WHERE ok) AS ok FROM enrolments WHERE achieved IS NOT NULL),
pu AS (SELECT DISTINCT tid, uid, uid IN (FROM u) AS ok FROM purchase_items),
pl AS (SELECT DISTINCT tid, isbn, coalesce(tid IN (SELECT tid FROM pu WHERE ok) AND isbn IN (SELECT isbn FROM books), false) AS ok FROM purchase_items),
k AS ({" UNION ALL ".join(f"SELECT '{name}' AS name, ok FROM {table}" for name, table in {
    "book_genres": "book_genres", "author_books": "author_books", "memberships": "ms", "follows": "fo", "posts": "po", "post_clubs": "pc",
    "reviews": "re", "poll_options": "op", "votes": "vo", "bookcases": "bc", "shelf_entries": "se", "enrolments": "en", "completions": "co",
    "purchases": "pu", "purchase_lines": "pl"}.items())})
SELECT name AS "table", count(*) FILTER (ok) AS kept, count(*) FILTER (NOT ok) AS rejected FROM k GROUP BY name
"""
