"""Table store publishing and strict table reading."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from builders import T0, make_tables, user
from shelfspark.plans.jobs import publish_reference_report
from shelfspark.sources.store import TableStore
from shelfspark.sources.tables import SchemaMismatch, Tables, check_schema, load_tables


def test_publish_is_all_or_nothing(spark):
    st = TableStore(spark, tempfile.mkdtemp(prefix="shelfspark-store-"))
    assert st.latest() is None and st.read("a") is None
    st.publish({"a": spark.range(3), "b": spark.range(1)})
    assert st.read("a").count() == 3
    failing = spark.range(5).selectExpr("assert_true(id < 2) AS id")
    with pytest.raises(Exception):
        st.publish({"a": spark.range(10), "b": failing})
    assert st.read("a").count() == 3 and st.latest()[0] == 0
    st.publish({"a": spark.range(7)})
    assert st.read("a").count() == 7 and st.read("b").count() == 1


def test_load_tables_counts_rows_and_distinct_rows(spark, odd):
    out = {r.table: (r.rows, r.distinct_rows) for r in load_tables(spark, odd).collect()}
    assert len(out) == 12
    assert all(d <= n for n, d in out.values())
    assert out["users"][0] == out["users"][1]


def test_load_tables_fails_on_a_mismatched_file(spark, tiny):
    root = tempfile.mkdtemp(prefix="shelfspark-bad-")
    users = Tables(spark, tiny).users
    users.withColumn("uid", users.uid.cast("string")).write.parquet(f"{root}/users.parquet")
    with pytest.raises(SchemaMismatch):
        load_tables(spark, root)


def test_load_tables_fails_if_one_file_lacks_a_column(spark, tiny):
    root = tempfile.mkdtemp(prefix="shelfspark-bad-")
    users = Tables(spark, tiny).users
    users.write.parquet(f"{root}/users.parquet")
    check_schema(spark, root, "users")
    users.drop("nationality").write.mode("append").parquet(f"{root}/users.parquet")
    with pytest.raises(SchemaMismatch, match="nationality"):
        load_tables(spark, root)


def test_reference_quarantine_keeps_whole_rows(spark):
    clubs = [dict(gid=1, name="c", created_at=T0)]
    posts = [dict(pid=5, uid=1, kind="note", posted_at=T0, club_ids=[1, 8, 9, 9], body="b")]
    t = make_tables(spark, users=[user(1)], clubs=clubs, posts=posts, memberships=[dict(uid=1, gid=7, joined_at=T0)] * 2)
    root = tempfile.mkdtemp(prefix="shelfspark-refs-")
    publish_reference_report(spark, t, store=root)
    rows = [(r.table, r.column, r.value, json.loads(r.row)) for r in TableStore(spark, root).read("quarantine").collect()]
    assert sorted(r[:3] for r in rows) == [("memberships", "gid", "7")] * 2 + [("posts", "club_ids", "8"), ("posts", "club_ids", "9")]
    assert all(r[3]["gid"] == 7 if r[0] == "memberships" else r[3]["body"] == "b" and r[3]["club_ids"] == [1, 8, 9, 9] for r in rows)


def test_reference_quarantine_has_a_folder_per_reference(spark, odd):
    root = tempfile.mkdtemp(prefix="shelfspark-refs-")
    counts = {(r.table, r.column): r.missing for r in publish_reference_report(spark, odd, store=root).collect()}
    quarantine = TableStore(spark, root).paths("quarantine")[0]
    folders = {(a.split("=", 1)[1], b.split("=", 1)[1])
               for a in os.listdir(quarantine) if a.startswith("table=")
               for b in os.listdir(f"{quarantine}/{a}") if b.startswith("column=")}
    assert folders == {k for k, v in counts.items() if v > 0}


def test_jdbc_columns_are_aligned_and_widened(spark):
    from shelfspark.sources.jdbc import align
    # Column names and types as a database driver might report them.
    from decimal import Decimal
    raw = spark.createDataFrame([(1, Decimal(2), "2024-01-01")], "GID INT, UID DECIMAL(18,0), JOINED_AT STRING")
    with pytest.raises(SchemaMismatch):
        align(raw, "memberships")
    ok = spark.createDataFrame([(1, Decimal(2), None)], "GID INT, UID DECIMAL(18,0), JOINED_AT TIMESTAMP")
    out = align(ok, "memberships")
    assert out.schema.simpleString() == "struct<uid:bigint,gid:bigint,joined_at:timestamp>"
    assert out.first() == (2, 1, None)
    with pytest.raises(SchemaMismatch):
        align(ok.drop("GID"), "memberships")


def test_preset_shelf_state_is_used_by_lookups(spark, tiny):
    from shelfspark.operators import shelves
    t = Tables(spark, tiny)
    maintained = shelves.shelf_state(spark, Tables(spark, tiny)).filter("eid IS NULL")
    t.preset(shelf_state=maintained)
    assert shelves.books_read(spark, t).count() == 0
