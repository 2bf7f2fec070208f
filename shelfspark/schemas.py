"""Declared schemas of the raw platform tables.

Readers never infer types: each table is read with the schema below, and ``load_tables`` fails
when a file disagrees with it.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# The twelve raw tables, as Spark DDL, in the order reports list them.
TABLE_DDL = {
    "users": "uid BIGINT, name STRING, email STRING, is_author BOOLEAN, nationality STRING, "
    "joined_at TIMESTAMP",
    "books": "isbn STRING, title STRING, genres ARRAY<STRING>, author_uids ARRAY<BIGINT>, "
    "published_year INT",
    "clubs": "gid BIGINT, name STRING, category STRING, created_at TIMESTAMP",
    "challenges": "did BIGINT, gid BIGINT, title STRING, goal INT, end_date DATE",
    "memberships": "uid BIGINT, gid BIGINT, joined_at TIMESTAMP",
    "posts": "pid BIGINT, uid BIGINT, kind STRING, posted_at TIMESTAMP, club_ids ARRAY<BIGINT>, "
    "isbn STRING, rating INT, question STRING, option_ids ARRAY<BIGINT>, body STRING",
    "votes": "uid BIGINT, option_id BIGINT, voted_at TIMESTAMP",
    "follows": "follower_uid BIGINT, followed_uid BIGINT, followed_at TIMESTAMP",
    "bookcases": "eid BIGINT, uid BIGINT, label STRING, created_at TIMESTAMP",
    "enrolments": "did BIGINT, uid BIGINT, start_date DATE, achieved INT",
    "purchase_items": "tid BIGINT, uid BIGINT, isbn STRING, quantity INT, unit_price_cents BIGINT, "
    "purchased_at TIMESTAMP",
    "shelf_changes": "seq BIGINT, op STRING, eid BIGINT, isbn STRING, shelf STRING, added_on DATE, "
    "changed_at TIMESTAMP",
}

TABLE_NAMES = tuple(TABLE_DDL)

# Derived tables the jobs write.
SHELF_STATE_DDL = "eid BIGINT, isbn STRING, shelf STRING, added_on DATE"
COMPLETIONS_DDL = "did BIGINT, uid BIGINT, achieved INT"
USER_STATS_DDL = (
    "uid BIGINT, name STRING, total_reviews BIGINT, total_discussions BIGINT, total_posts BIGINT, "
    "total_clubs BIGINT"
)


def schema_of(name: str) -> StructType:
    """The declared StructType of a raw table."""
    return StructType.fromDDL(TABLE_DDL[name])
