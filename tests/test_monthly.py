"""Monthly appends: the chain of versions, compared with one run and with DuckDB, and resumed after a stop."""

from __future__ import annotations

import pytest

from builders import change, d, make_tables, ts, user
from comparing import assert_same, rows_of
from shelfspark.functions.keymaps import may_match
from shelfspark.plans import monthly
from shelfspark.sources.store import TableStore


@pytest.mark.parametrize("snapshot", ["tiny", "odd"])
def test_months_leave_the_rows_of_one_run(spark, snapshot, request):
    folder = request.getfixturevalue(snapshot)
    assert_same(monthly.monthly_read_appends(spark, folder), folder, monthly.MONTHLY_READ_APPENDS_SQL)


def requests_of_three_months(spark):
    """Invented requests: repeats across months, an unknown book and case, and one made before the start."""
    wanted = [("A", "2024-07-31T23:59:59"), ("B", "2024-08-01T00:00:00"), ("A", "2024-08-02T10:00:00"), ("X", "2024-08-03T10:00:00"),
              ("C", "2024-10-05T10:00:00"), ("C", "2024-10-04T10:00:00"), ("D", "2024-06-30T10:00:00"), ("D", "2024-10-06T10:00:00")]
    changes = [change(i, "insert", 1, isbn, changed_at=ts(at)) for i, (isbn, at) in enumerate(wanted)]
    return make_tables(
        spark, users=[user(1)], books=[dict(isbn=i, title=i, genres=[], author_uids=[]) for i in "ABCD"],
        bookcases=[dict(eid=1, uid=1, label="x", created_at=ts("2024-01-01"))],
        shelf_changes=[*changes, change(99, "insert", 7, "A", changed_at=ts("2024-10-07"))],
        challenges=[dict(did=1, title="c", goal=2, end_date=d("2024-12-31")), dict(did=2, title="c", goal=4, end_date=d("2024-10-04"))],
        enrolments=[dict(did=1, uid=1, start_date=d("2024-07-01"), achieved=1), dict(did=2, uid=1, start_date=d("2024-01-01")),
                    dict(did=3, uid=5, achieved=9)])


def test_each_month_is_a_version_and_a_finished_run_changes_nothing(spark, tmp_path):
    t = requests_of_three_months(spark)
    st = TableStore(spark, str(tmp_path))
    want = {(1, 1, 3, 1), (2, 1, 4, None), (3, 5, 9, 9)}
    assert set(rows_of(monthly.monthly_read_appends(spark, t, store=st))) == want
    versions = sorted(r.version - 2024 * 12 + 1 for r in st._commits().select("version").collect())
    assert versions == [6, 7, 8, 10]
    state = {(r.isbn, str(r.added_on)) for r in st.read("shelf_state").collect()}
    assert state == {("D", "2024-02-01"), ("A", "2024-07-31"), ("B", "2024-08-01"), ("C", "2024-10-04")}
    assert set(rows_of(st.read("rejected_requests"))) == {(1, "D", "already_read"), (7, "A", "unknown_bookcase")}
    assert set(rows_of(monthly.monthly_read_appends(spark, t, store=st))) == want
    assert st._commits().count() == 4


def test_a_stopped_run_goes_on_with_the_missing_months(spark, tmp_path, monkeypatch):
    t = requests_of_three_months(spark)
    append, months = monthly.append_month, []

    def stops_once_in_august(attempt, *tables):
        months.append(attempt.version - 2024 * 12 + 1)
        append(attempt, *tables)
        if months == [7, 8]:
            raise RuntimeError("stopped before the month was published")

    monkeypatch.setattr(monthly, "append_month", stops_once_in_august)
    with pytest.raises(RuntimeError):
        monthly.monthly_read_appends(spark, t, store=str(tmp_path))
    out = monthly.monthly_read_appends(spark, t, store=str(tmp_path))
    assert months == [7, 8, 8, 10]
    assert set(rows_of(out)) == {(1, 1, 3, 1), (2, 1, 4, None), (3, 5, 9, 9)}


def test_a_month_writes_few_files(spark, tmp_path):
    """Small months of many users do not leave a file per shuffle partition for the next month to read."""
    users = range(1, 81)
    t = make_tables(
        spark, users=[user(u) for u in users], books=[dict(isbn="A", title="A", genres=[], author_uids=[])],
        bookcases=[dict(eid=u, uid=u, label="x", created_at=ts("2024-01-01")) for u in users],
        shelf_changes=[change(u, "insert", u, "A", changed_at=ts("2024-08-02")) for u in users],
        challenges=[dict(did=1, title="c", goal=1, end_date=d("2024-12-31"))],
        enrolments=[dict(did=1, uid=u, start_date=d("2024-07-01")) for u in users])
    st = TableStore(spark, str(tmp_path))
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert set(rows_of(monthly.monthly_read_appends(spark, t, store=st))) == {(1, u, 1, None) for u in users}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert len(st.read("completions").inputFiles()) < 10


def test_rows_that_may_match_hold_every_known_key(spark):
    rows = spark.range(-3000, 3000).selectExpr("id as uid", "id % 7 as other")
    kept = may_match(rows, spark.range(-50, 50).selectExpr("id * 40 as uid"), "uid")
    uids = {r.uid for r in kept.collect()}
    assert kept.columns == ["uid", "other"]
    assert {40 * k for k in range(-50, 50)} <= uids and len(uids) < 200
