"""Publishing jobs: reruns, incremental refreshes, idempotent merges and caller SQL."""

from __future__ import annotations

import tempfile
from pathlib import Path

from builders import change, make_tables, ts, user
from comparing import rows_of
from shelfspark.operators import challenges, community, shelves
from shelfspark.operators.challenges import merge_completions, stored_completions
from shelfspark.plans import incremental, jobs, nightly, sql
from shelfspark.session import work_root
from shelfspark.sources.store import TableStore
from shelfspark.sources.tables import Tables


def test_run_sql_binds_named_and_positional_parameters(spark, tiny):
    named = sql.run_sql(spark, tiny, "SELECT count(*) AS n FROM users WHERE uid >= :low", {"low": 0})
    positional = sql.run_sql(spark, tiny, "SELECT count(*) AS n FROM shelf_state WHERE shelf = ?", ["Lidos"])
    assert named.first().n == Tables(spark, tiny).users.count()
    assert positional.first().n > 0


def test_nightly_rerun_writes_the_same_rows(spark, tiny):
    root = tempfile.mkdtemp(prefix="shelfspark-nightly-")
    first = rows_of(nightly.nightly_reports(spark, tiny, store=root))
    before = rows_of(TableStore(spark, root).read("popular_polls"))
    second = rows_of(nightly.nightly_reports(spark, tiny, store=root))
    assert first == second and len(first) == 12
    assert rows_of(TableStore(spark, root).read("popular_polls")) == before


def test_refresh_user_stats_uses_the_stored_table(spark, tiny):
    root = tempfile.mkdtemp(prefix="shelfspark-stats-")
    want = rows_of(community.user_stats(spark, tiny))
    assert rows_of(incremental.refresh_user_stats(spark, tiny, cutoff="2024-06-01", store=root)) == want
    versions = TableStore(spark, root).latest()[0]
    assert rows_of(incremental.refresh_user_stats(spark, tiny, cutoff="2025-06-01", store=root)) == want
    assert TableStore(spark, root).latest()[0] == versions + 1


def test_upsert_twice_changes_nothing(spark, tiny):
    t = Tables(spark, tiny)
    new = challenges.challenge_completions(spark, t)
    once = merge_completions(stored_completions(t), new)
    assert rows_of(merge_completions(once, new)) == rows_of(once)
    assert stored_completions(t).join(once, ["did", "uid"], "left_anti").count() == 0


def test_appends_add_up_and_their_completions_reach_the_lookups(spark):
    root = tempfile.mkdtemp(prefix="shelfspark-append-")
    t = make_tables(
        spark, users=[user(1)], bookcases=[dict(eid=10, uid=1)],
        books=[dict(isbn=x, title=x) for x in "ABC"], shelf_changes=[change(1, "insert", 10, "A")],
        challenges=[dict(did=5, gid=None, title="t", goal=3, end_date=ts("2024-12-31").date())],
        enrolments=[dict(did=5, uid=1, start_date=ts("2024-01-01").date(), achieved=None)])
    for isbn in "BC":
        request = spark.createDataFrame([(10, isbn)], "eid long, isbn string")
        out = incremental.append_read_books(spark, t, request, read_date="2024-03-01", store=root)
    assert sorted(r.isbn for r in out.collect()) == ["A", "B", "C"]
    assert challenges.completed_challenges(spark, t, uid=1).count() == 0
    kept = TableStore(spark, root).read("completions")
    later = t.with_tables().preset(completions=kept)
    assert [tuple(r) for r in challenges.completed_challenges(spark, later, uid=1).collect()] == [(5, 3)]


def test_refresh_user_stats_takes_in_new_and_renamed_users(spark):
    root = tempfile.mkdtemp(prefix="shelfspark-stats-")
    before = make_tables(spark, users=[user(1, "old")])
    after = make_tables(spark, users=[user(1, "new"), user(2)])
    incremental.refresh_user_stats(spark, before, cutoff="2024-01-01", store=root)
    got = incremental.refresh_user_stats(spark, after, cutoff="2024-01-01", store=root)
    assert rows_of(got) == rows_of(community.user_stats(spark, after))


def test_accepted_shelf_rows_keep_deletes(spark):
    root = tempfile.mkdtemp(prefix="shelfspark-rows-")
    t = make_tables(spark, bookcases=[dict(eid=10, uid=1)], books=[dict(isbn="A", title="A")],
                    shelf_changes=[change(1, "insert", 10, "A"), change(2, "delete", 10, "A"),
                                   change(3, "insert", 10, "")])
    rejected = jobs.quarantine_shelf_rows(spark, t, store=root)
    assert [tuple(r) for r in rejected.collect()] == [(3, "empty_isbn")]
    accepted = TableStore(spark, root).read("rows").filter("status = 'accepted'")
    assert shelves.shelf_state_from(accepted).count() == 0


def test_single_user_lookup_filters_the_log_before_it_aggregates(spark, tiny):
    plan = shelves.books_read(spark, tiny, uid=1)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")


def test_approximate_counts_hold_for_many_small_groups_and_a_large_one(spark):
    books = spark.range(20_000).selectExpr("id % 1000 AS book", "id AS eid").unionAll(
        spark.range(50_000).selectExpr("1000L AS book", "id AS eid"))
    state = books.selectExpr("eid", "cast(book AS string) AS isbn", "'Lidos' AS shelf", "current_date() AS added_on")
    cases = spark.range(50_000).selectExpr("id AS eid", "id AS uid")
    t = Tables.of(spark, bookcases=cases).preset(shelf_state=state)
    for row in shelves.approx_distinct_readers(spark, t).collect():
        exact = 50_000 if row.isbn == "1000" else 20
        assert abs(row.readers - exact) <= exact * 0.05


def test_dangling_values_are_stored_per_reference(spark):
    t = make_tables(spark, purchase_items=[dict(tid=1, uid=7, isbn="", unit_price_cents=1), dict(tid=2, uid=7, isbn=None, unit_price_cents=1)])
    folders = lambda: set(Path(work_root(spark).removeprefix("file:")).glob("shelfspark/dangling_values/*/table=*/column=*"))
    before = folders()
    got = {(r.table, r.column): r.missing for r in jobs.publish_reference_report(spark, t).collect()}
    assert {k: n for k, n in got.items() if n} == {("purchase_items", "uid"): 2, ("purchase_items", "isbn"): 1}
    assert sorted(f"{x.parent.name}/{x.name}" for x in folders() - before) == ["table=purchase_items/column=isbn", "table=purchase_items/column=uid"]
