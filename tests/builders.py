"""Small made-up tables for edge-case tests; every table not given is empty."""

from __future__ import annotations

import datetime as dt

from shelfspark.schemas import TABLE_NAMES, schema_of
from shelfspark.sources.tables import Tables

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def make_tables(spark, **rows) -> Tables:
    """Tables from lists of dicts; missing columns are null, missing tables empty."""
    frames = {}
    for name in TABLE_NAMES:
        schema = schema_of(name)
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables.of(spark, **frames)


def user(uid, name=None, email=None, is_author=False, nationality=None):
    return dict(uid=uid, name=name if name is not None else f"u{uid}", email=email,
                is_author=is_author, nationality=nationality, joined_at=T0)


def change(seq, op, eid, isbn, shelf="Lidos", added_on="2024-02-01", changed_at=None):
    return dict(seq=seq, op=op, eid=eid, isbn=isbn, shelf=shelf,
                added_on=d(added_on) if added_on else None,
                changed_at=changed_at or T0 + dt.timedelta(minutes=seq))
