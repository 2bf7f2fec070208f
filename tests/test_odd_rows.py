"""Odd rows: shared option ids, nulls, empty strings, reason order and null goals."""

from __future__ import annotations

from builders import T0, change, d, make_tables, user
from shelfspark.operators import challenges, polls, quality, sales


def test_poll_results_with_shared_and_null_options(spark):
    posts = [dict(pid=1, uid=1, kind="poll", posted_at=T0, club_ids=[], question="a?", option_ids=[10, 11, None]),
             dict(pid=2, uid=1, kind="poll", posted_at=T0, club_ids=[], question="b?", option_ids=[11, 12]),
             dict(pid=3, uid=1, kind="poll", posted_at=T0, club_ids=[], question="c?", option_ids=[30]),
             dict(pid=4, uid=1, kind="note", posted_at=T0, club_ids=[], option_ids=[10])]
    votes = [dict(uid=7, option_id=11, voted_at=T0), dict(uid=7, option_id=11, voted_at=T0),
             dict(uid=8, option_id=10, voted_at=T0), dict(uid=9, option_id=99, voted_at=T0)]
    t = make_tables(spark, posts=posts, votes=votes, users=[user(7), user(8)])
    got = {(r.pid, r.option_id): (r.votes, r.share) for r in polls.poll_results(spark, t).collect()}
    assert got == {(1, 10): (1, 0.5), (1, 11): (1, 0.5), (2, 11): (1, 1.0), (2, 12): (0, 0.0), (3, 30): (0, None)}
    rejected = {(r.uid, r.option_id): r.reason for r in quality.reject_votes(spark, t).collect()}
    assert rejected == {(9, 99): "unknown_option"}


def test_book_sales_skip_empty_isbn_and_keep_unknown_books(spark):
    lines = [dict(tid=1, uid=1, isbn="", quantity=2, unit_price_cents=5, purchased_at=T0),
             dict(tid=1, uid=1, isbn=None, quantity=2, unit_price_cents=5, purchased_at=T0),
             dict(tid=2, uid=1, isbn="X", quantity=None, unit_price_cents=5, purchased_at=T0),
             dict(tid=3, uid=2, isbn="A", quantity=3, unit_price_cents=5, purchased_at=T0)]
    t = make_tables(spark, purchase_items=lines, books=[dict(isbn="A", title="a", genres=[], author_uids=[])],
                    users=[user(1)])
    got = sorted(tuple(r) for r in sales.book_sales(spark, t).collect())
    assert got == [("A", "a", 3, 1, 1), ("X", None, 0, 1, 1)]
    reasons = {(r.tid, r.isbn, r.reason) for r in quality.reject_purchase_lines(spark, t).collect()}
    assert reasons == {(1, "", "empty_isbn"), (1, None, "empty_isbn"), (2, "X", "unknown_book"),
                       (3, "A", "unknown_user")}


def test_leaderboard_null_goal_is_never_met(spark):
    cases = [dict(eid=10 + u, uid=u, label="x", created_at=T0) for u in (1, 2, 3)]
    log = [change(s, "insert", 10 + u, f"B{s}", added_on="2024-02-01") for s, u in
           [(1, 1), (2, 1), (3, 2), (4, 3), (5, 3), (6, 3)]]
    t = make_tables(spark, bookcases=cases, shelf_changes=log,
                    challenges=[dict(did=1, gid=None, title="c", goal=None, end_date=d("2024-12-31"))],
                    enrolments=[dict(did=1, uid=u, start_date=d("2024-01-01"), achieved=None) for u in (1, 2, 3)])
    got = [tuple(r) for r in challenges.challenge_leaderboard(spark, t, k=2).orderBy("rank").collect()]
    assert got == [(1, 3, 3, 1, False), (1, 1, 2, 2, False)]


def test_duplicate_inserts_only_without_a_delete_between(spark):
    log = [change(1, "insert", 10, "A"), change(2, "insert", 10, "A"), change(3, "delete", 10, "A"),
           change(4, "insert", 10, "A"), change(5, "update", 10, "A"), change(6, "insert", 10, "A", shelf="Lendo")]
    t = make_tables(spark, shelf_changes=log, bookcases=[dict(eid=10, uid=1, label="x", created_at=T0)],
                    books=[dict(isbn="A", title="a", genres=[], author_uids=[])])
    assert [tuple(r) for r in quality.reject_shelf_rows(spark, t).collect()] == [(2, "duplicate_key")]
