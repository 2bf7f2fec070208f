"""Feeds, recommendations and overlaps on small made-up tables; plans and splits that larger ones need."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from builders import T0, change, make_tables, ts, user
from comparing import rows_of
from shelfspark.functions.hubs import join_hubs
from shelfspark.operators import discovery, overlap, readers
from shelfspark.plans import populate
from shelfspark.sources.store import TableStore


@pytest.fixture(scope="module")
def crowd(spark):
    """Invented readers 0-29, each with one bookcase; all follow reader 0, who reads and posts most."""
    draw = random.Random(3)
    books = {u: draw.sample(range(12), 12 if u == 0 else draw.randint(0, 7)) for u in range(30)}
    follows = [(u, 0) for u in range(30)] + [(draw.randrange(30), draw.randrange(30)) for _ in range(60)]
    t = make_tables(
        spark, users=[user(u) for u in range(30)],
        books=[dict(isbn=f"b{i}", title="t", genres=[], author_uids=[]) for i in range(11)],
        bookcases=[dict(eid=100 + u, uid=u, label="x", created_at=T0) for u in range(30)],
        follows=[dict(follower_uid=a, followed_uid=b, followed_at=T0) for a, b in follows],
        posts=[dict(pid=i, uid=i % 7 if i % 2 else 0, kind="note", posted_at=ts(f"2024-01-{1 + i % 9:02d}"), club_ids=[]) for i in range(60)],
        shelf_changes=[change(1000 * u + i, "insert", 100 + u, f"b{i}") for u, some in books.items() for i in some])
    return t, books, {(a, b) for a, b in follows if a != b}


@pytest.mark.parametrize("pairs_per_part", [1, 40, 10_000_000])
def test_recommendations_match_a_plain_count(spark, crowd, pairs_per_part):
    t, books, follows = crowd
    want = set()
    for u in range(30):
        counts = {f"b{i}": sum((u, v) in follows and i in books[v] for v in range(30)) for i in range(11) if i not in books[u]}
        best = sorted((-n, isbn) for isbn, n in counts.items() if n)[:3]
        want |= {(u, isbn, rank, -n) for rank, (n, isbn) in enumerate(best, 1)}
    assert set(rows_of(discovery.recommend_books(spark, t, k=3, pairs_per_part=pairs_per_part))) == want


@pytest.mark.parametrize("pairs_per_part", [1, 10_000_000])
def test_feeds_match_a_plain_sort(spark, crowd, pairs_per_part):
    t, _, follows = crowd
    posts = [(p.pid, p.uid, p.posted_at) for p in t.posts.collect()]
    got = {(r.uid, r["rank"], r.pid) for r in discovery.home_feed(spark, t, k=4, pairs_per_part=pairs_per_part).collect()}
    want = set()
    for u in range(30):
        mine = sorted((p for p in posts if (u, p[1]) in follows), key=lambda p: (-p[2].timestamp(), p[0]))
        want |= {(u, rank, p[0]) for rank, p in enumerate(mine[:4], 1)}
    assert got == want


def test_only_an_authors_newest_posts_meet_the_followers(spark, crowd, monkeypatch):
    joined = []
    monkeypatch.setattr(discovery, "join_hubs", lambda many, posts, *more: joined.append(posts) or join_hubs(many, posts, *more))
    feed = discovery.home_feed(spark, crowd[0], k=2)
    assert max(r["count"] for r in joined[0].groupBy("author_uid").count().collect()) == 2
    assert "WindowGroupLimit" in feed._jdf.queryExecution().toString()


@pytest.mark.parametrize("similarity,common", [(0.3, 3), ("0.5", 1), (0.05, 2), (0.6, 1)])
def test_no_similar_pair_is_lost(spark, crowd, similarity, common):
    t, books, _ = crowd
    want = set()
    for a, b in combinations(range(30), 2):
        both, either = len(set(books[a]) & set(books[b])), len(set(books[a]) | set(books[b]))
        if both >= common and 100 * both >= round(100 * float(similarity)) * either:
            want.add((a, b, both, float(f"{both / either:.9g}")))
    assert want and set(rows_of(discovery.similar_readers(spark, t, similarity, common, pairs_per_part=5))) == want


def test_club_overlap_matches_plain_sets(spark, crowd):
    t, books, _ = crowd
    clubs = {1: range(0, 9), 2: range(8, 20), 3: range(20, 25), 4: [24, 25, 99]}
    members = make_tables(spark, clubs=[dict(gid=g, name="c", created_at=T0) for g in clubs],
                          memberships=[dict(uid=u, gid=g, joined_at=T0) for g, some in [*clubs.items(), (7, [1, 2])] for u in some] * 2)
    want = set()
    for a, b in combinations(clubs, 2):
        read = [{i for u in clubs[g] for i in books.get(u, ())} for g in (a, b)]
        people = len(set(clubs[a]) & set(clubs[b]))
        if people and len(read[0] & read[1]) >= 2:
            want.add((a, b, people, len(read[0] & read[1])))
    both = t.with_tables(clubs=members.clubs, memberships=members.memberships)
    assert want and set(rows_of(overlap.club_reading_overlap(spark, both, min_books=2))) == want


def test_bits_are_given_once(spark):
    items = spark.range(200_000).withColumnRenamed("id", "item")
    places = overlap.placed(items.union(items), "item")
    assert places.count() == places.select("word", "bit").distinct().count() == 200_000
    assert places.select("word").distinct().count() < 6_000


def test_retention_counts_a_user_once_a_month_and_from_the_joining_month_on(spark):
    def joined(uid, at):
        return dict(user(uid), joined_at=ts(at))

    t = make_tables(
        spark, users=[joined(1, "2023-12-31T23:59:59"), joined(2, "2023-12-01"), joined(3, "2024-01-01")],
        posts=[dict(pid=1, uid=1, kind="note", posted_at=ts("2023-12-01"), club_ids=[]), dict(pid=2, uid=3, kind="note", posted_at=ts("2023-12-31"), club_ids=[])],
        votes=[dict(uid=1, option_id=1, voted_at=ts("2024-02-29T23:59:59"))] * 2 + [dict(uid=9, option_id=1, voted_at=ts("2024-02-01"))],
        bookcases=[dict(eid=5, uid=2, label="x", created_at=T0)],
        shelf_changes=[change(1, "delete", 5, None, changed_at=ts("2024-02-01")), change(2, "insert", 5, "A", changed_at=ts("2030-01-01")),
                       change(3, "insert", 6, "A", changed_at=ts("2024-02-01"))])
    assert {(str(r.cohort), r.months_since, r.cohort_size, r.active) for r in readers.reader_retention(spark, t).collect()} == {
        ("2023-12-01", 0, 2, 1), ("2023-12-01", 2, 2, 2), ("2023-12-01", 73, 2, 1)}


def test_year_ranks_readers_by_histogram(spark):
    genres = {"A": ["x", "y", "x"], "B": ["y", None], "C": [], "D": ["é"]}
    entries = [(1, "A"), (1, "B"), (1, "C"), (2, "A"), (3, "D"), (4, "C")]
    t = make_tables(
        spark, users=[user(u) for u in (1, 2, 3)], books=[dict(isbn=i, title=i, genres=g, author_uids=[]) for i, g in genres.items()],
        bookcases=[dict(eid=u, uid=u, label="x", created_at=T0) for u in (1, 2, 3, 4)],
        posts=[dict(pid=1, uid=1, kind="review", posted_at=ts("2024-12-31T23:59:59"), club_ids=[]), dict(pid=2, uid=1, kind="review", posted_at=ts("2025-01-01"), club_ids=[])],
        shelf_changes=[change(i, "insert", u, isbn) for i, (u, isbn) in enumerate(entries)] + [change(90, "insert", 1, "A", shelf="Lendo", added_on="2025-01-01")])
    assert set(rows_of(readers.year_in_books(spark, t))) == {
        (1, 2024, 3, "y", 1, 0.666666667), (2, 2024, 1, "x", 0, 0.0), (3, 2024, 1, "é", 0, 0.0)}


def test_a_rejected_key_takes_its_dependants_along(spark, tmp_path):
    t = make_tables(
        spark, users=[user(1)], clubs=[dict(gid=1, name="c", created_at=T0)],
        posts=[dict(pid=1, uid=1, kind="poll", posted_at=T0, club_ids=[1, 2], option_ids=[10, None]),
               dict(pid=2, uid=7, kind="poll", posted_at=T0, club_ids=[1], option_ids=[20])],
        votes=[dict(uid=1, option_id=10, voted_at=T0), dict(uid=1, option_id=20, voted_at=T0), dict(uid=7, option_id=10, voted_at=T0)])
    st = TableStore(spark, str(tmp_path))
    report = {r.table: (r.kept, r.rejected) for r in populate.populate_tables(spark, t, st).collect()}
    assert {k: v for k, v in report.items() if v != (0, 0)} == {"posts": (1, 1), "post_clubs": (1, 2), "poll_options": (1, 2), "votes": (1, 2)}
    assert len(report) == 15 and len(st.latest()[2]) == 16
    assert set(rows_of(st.read("votes").filter("status = 'rejected'").select("uid", "option_id", "reason"))) == {
        (1, 20, "unknown_option_id"), (7, 10, "unknown_uid")}
    assert set(rows_of(st.read("poll_options").filter("status = 'rejected'").select("pid", "option_id", "reason"))) == {
        (1, None, "null_option_id"), (2, 20, "unknown_pid")}
