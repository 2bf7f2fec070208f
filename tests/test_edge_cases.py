"""Edge cases of the reports and lookups, on small made-up tables."""

from __future__ import annotations

from builders import T0, change, d, make_tables, ts, user
from comparing import rows_of
from shelfspark.operators import catalogue, challenges, community, graph, polls, sales, shelves


def test_books_read_keeps_both_bookcases_and_sorts_null_dates_last(spark):
    t = make_tables(spark, users=[user(1)],
                    bookcases=[dict(eid=10, uid=1, label="a", created_at=T0),
                               dict(eid=11, uid=1, label="b", created_at=T0)],
                    shelf_changes=[change(1, "insert", 10, "B1", added_on=None),
                                   change(2, "insert", 11, "B1", added_on="2024-03-01"),
                                   change(3, "insert", 11, "B2", shelf="lidos")])
    out = [tuple(r) for r in shelves.books_read(spark, t, uid=1).collect()]
    assert out == [(11, "B1", "Lidos", d("2024-03-01")), (10, "B1", "Lidos", None)]


def test_shelf_state_takes_highest_seq_whatever_the_order_and_repeats(spark):
    rows = [change(3, "delete", 1, "A"), change(1, "insert", 1, "A"), change(1, "insert", 1, "A"),
            change(2, "update", 1, "A", added_on="2024-05-05"), change(4, "insert", 1, None),
            change(5, "insert", 1, None, added_on=None)]
    t = make_tables(spark, shelf_changes=rows)
    assert rows_of(shelves.shelf_state(spark, t)) == rows_of(
        spark.createDataFrame([(1, None, "Lidos", None)], "eid BIGINT, isbn STRING, shelf STRING, added_on DATE"))


def test_members_of_all_clubs_division(spark):
    clubs = [dict(gid=1, name="a", category="Fantasia", created_at=T0),
             dict(gid=2, name="b", category="Fantasia", created_at=T0),
             dict(gid=3, name="c", category="fantasia", created_at=T0)]
    members = [dict(uid=1, gid=1, joined_at=T0), dict(uid=1, gid=2, joined_at=T0),
               dict(uid=1, gid=2, joined_at=T0), dict(uid=2, gid=1, joined_at=T0),
               dict(uid=2, gid=3, joined_at=T0), dict(uid=9, gid=1, joined_at=T0),
               dict(uid=9, gid=2, joined_at=T0)]
    t = make_tables(spark, users=[user(1), user(2), user(3)], clubs=clubs, memberships=members)
    assert {r.uid for r in community.members_of_all_clubs(spark, t).collect()} == {1}
    # No club of the category: every user qualifies, even without memberships.
    assert {r.uid for r in community.members_of_all_clubs(spark, t, category="Terror").collect()} == {1, 2, 3}
    assert [r.gid for r in community.clubs_missing_for_user(spark, t, uid=2).collect()] == [2]


def test_multi_genre_authors_keeps_namesakes_apart(spark):
    users = [user(1, "Ana", is_author=True), user(2, "Ana", is_author=True), user(3, "Bo", is_author=True),
             user(4, "Cy")]
    books = [dict(isbn="A", title="a", genres=["x", "y", None], author_uids=[1, 2, 4]),
             dict(isbn="B", title="b", genres=["x"], author_uids=[3]),
             dict(isbn="C", title="c", genres=["x", "x"], author_uids=[3, 3])]
    t = make_tables(spark, users=users, books=books)
    out = sorted(tuple(r) for r in catalogue.multi_genre_authors(spark, t).collect())
    assert out == [("Ana", None, 2), ("Ana", None, 2)]


def test_prolific_posters_counts_a_post_once_per_club(spark):
    posts = [dict(pid=1, uid=1, kind="note", posted_at=T0, club_ids=[5, 6, 7, None]),
             dict(pid=2, uid=2, kind="note", posted_at=T0, club_ids=[]),
             dict(pid=3, uid=2, kind="note", posted_at=T0, club_ids=[])]
    t = make_tables(spark, users=[user(1), user(2)], posts=posts)
    assert rows_of(community.prolific_posters(spark, t, more_than=2)) == rows_of(
        spark.createDataFrame([("u1", 3, 3)], "name STRING, total_posts BIGINT, clubs_posted_in BIGINT"))
    got = {(r.name, r.total_posts, r.clubs_posted_in) for r in community.prolific_posters(spark, t, more_than=1).collect()}
    assert got == {("u1", 3, 3), ("u2", 2, 0)}


def test_book_popularity_counts_null_rating_reviews_but_not_in_mean(spark):
    books = [dict(isbn="A", title="a", genres=["g"], author_uids=[]),
             dict(isbn="B", title="b", genres=["g"], author_uids=[]),
             dict(isbn="C", title="c", genres=[], author_uids=[])]
    posts = [dict(pid=1, uid=1, kind="review", posted_at=T0, club_ids=[], isbn="A", rating=4),
             dict(pid=2, uid=1, kind="review", posted_at=T0, club_ids=[], isbn="A", rating=5),
             dict(pid=3, uid=1, kind="review", posted_at=T0, club_ids=[], isbn="A", rating=None),
             dict(pid=4, uid=1, kind="review", posted_at=T0, club_ids=[], isbn="C", rating=1)]
    t = make_tables(spark, books=books, posts=posts)
    out = [tuple(r) for r in catalogue.book_popularity_by_genre(spark, t).collect()]
    assert out == [("g", "a", 3, 4.5), ("g", "b", 0, None)]


def test_high_attainment_compares_exactly(spark):
    chal = [dict(did=1, gid=None, title="t", goal=90, end_date=d("2024-12-31")),
            dict(did=2, gid=None, title="t", goal=90, end_date=d("2024-12-31"))]
    enr = ([dict(did=1, uid=u, start_date=None, achieved=63) for u in range(3)]
           + [dict(did=2, uid=u, start_date=None, achieved=64) for u in range(3)]
           + [dict(did=2, uid=9, start_date=None, achieved=None)])
    t = make_tables(spark, challenges=chal, enrolments=enr)
    out = [tuple(r) for r in challenges.high_attainment_challenges(spark, t).collect()]
    assert out == [(2, None, 90, 3, 64.0)]


def test_active_users_need_a_follower(spark):
    posts = [dict(pid=i, uid=1, kind="note", posted_at=T0, club_ids=[]) for i in range(5)] + \
            [dict(pid=10 + i, uid=2, kind="review", posted_at=T0, club_ids=[]) for i in range(2)]
    follows = [dict(follower_uid=3, followed_uid=2, followed_at=T0),
               dict(follower_uid=3, followed_uid=2, followed_at=T0),
               dict(follower_uid=2, followed_uid=2, followed_at=T0)]
    t = make_tables(spark, users=[user(1), user(2), user(3)], posts=posts, follows=follows)
    out = [tuple(r) for r in community.active_users_by_followers(spark, t).collect()]
    assert out == [("u2", 2, 0, 2, 0, 2)]


def test_popular_polls_one_row_per_club_name(spark):
    posts = [dict(pid=1, uid=1, kind="poll", posted_at=T0, club_ids=[7, 8, 9], question="q?",
                  option_ids=[11, 12, 13]),
             dict(pid=2, uid=1, kind="poll", posted_at=T0, club_ids=[], question="r?", option_ids=[21, 22])]
    clubs = [dict(gid=7, name="A", category="x", created_at=T0), dict(gid=8, name="B", category="x", created_at=T0),
             dict(gid=9, name="B", category="x", created_at=T0)]
    votes = ([dict(uid=u, option_id=11 + (u % 2), voted_at=T0) for u in range(6)]
             + [dict(uid=u, option_id=o, voted_at=T0) for u in range(5) for o in (21, 22)])
    t = make_tables(spark, posts=posts, clubs=clubs, votes=votes)
    out = sorted(tuple(r) for r in polls.popular_polls(spark, t).collect())
    assert out == [("q?", "A", 6, 2), ("q?", "B", 6, 2)]
    assert {r.votes for r in polls.poll_results(spark, t).filter("pid = 1").collect()} == {3, 0}


def test_top_buyers_mean_is_per_line(spark):
    lines = [dict(tid=1, uid=1, isbn="A", quantity=1, unit_price_cents=100, purchased_at=T0),
             dict(tid=1, uid=1, isbn="B", quantity=3, unit_price_cents=100, purchased_at=T0),
             dict(tid=1, uid=1, isbn="B", quantity=3, unit_price_cents=100, purchased_at=T0)]
    t = make_tables(spark, users=[user(1)], purchase_items=lines)
    assert [tuple(r) for r in sales.top_buyers(spark, t).collect()] == [("u1", 1, 4, 2.0)]


def test_most_favourited_counts_bookcases_names_once(spark):
    cases = [dict(eid=10, uid=1, label="a", created_at=T0), dict(eid=11, uid=1, label="b", created_at=T0)]
    t = make_tables(spark, users=[user(1, "Zé")], books=[dict(isbn="A", title="a", genres=[], author_uids=[])],
                    bookcases=cases,
                    shelf_changes=[change(1, "insert", 10, "A", shelf="Favoritos"),
                                   change(2, "insert", 11, "A", shelf="Favoritos")])
    assert [tuple(r) for r in shelves.most_favourited_books(spark, t).collect()] == [("a", 2, "Zé")]


def test_silent_members_need_a_membership(spark):
    t = make_tables(spark, users=[user(1), user(2), user(3)],
                    memberships=[dict(uid=1, gid=5, joined_at=T0), dict(uid=1, gid=5, joined_at=T0),
                                 dict(uid=1, gid=6, joined_at=T0), dict(uid=2, gid=5, joined_at=T0)],
                    posts=[dict(pid=1, uid=2, kind="note", posted_at=T0, club_ids=[])])
    assert [(r.uid, r.total_clubs) for r in community.silent_members(spark, t).collect()] == [(1, 2)]


def test_follow_graph_reports(spark):
    follows = [(1, 2), (2, 1), (2, 3), (3, 3), (1, 2), (4, None), (5, 6)]
    t = make_tables(spark, follows=[dict(follower_uid=a, followed_uid=b, followed_at=T0) for a, b in follows])
    assert {tuple(r) for r in graph.mutual_follows(spark, t).collect()} == {(1, 2)}
    reach = {r.uid: (r.direct, r.reach) for r in graph.follow_reach_two_hops(spark, t).collect()}
    assert reach == {1: (1, 2), 2: (2, 2), 3: (0, 0), 4: (0, 0), 5: (1, 1)}
    counts = {r.uid: r.followers for r in graph.follower_counts(spark, t).collect()}
    assert counts == {1: 1, 2: 1, 3: 2, 6: 1}


def test_shared_emails_ignore_case_and_spaces(spark):
    # Made-up addresses for the test.
    users = [user(1, email=" Ana@X.org "), user(2, email="ana@x.org"), user(3, email=""),
             user(4, email=""), user(5, email=None), user(6, email="bo@x.org")]
    t = make_tables(spark, users=users)
    assert [tuple(r) for r in community.shared_emails(spark, t).collect()] == [("ana@x.org", 2, 1)]


def test_posts_and_sales_months_are_utc(spark):
    posts = [dict(pid=1, uid=1, kind="note", posted_at=ts("2024-01-31T23:59:59"), club_ids=[]),
             dict(pid=2, uid=1, kind="note", posted_at=ts("2024-02-01T00:00:00"), club_ids=[])]
    t = make_tables(spark, posts=posts)
    got = sorted((r.month, r.posts) for r in community.posts_by_month(spark, t).collect())
    assert got == [(d("2024-01-01"), 1), (d("2024-02-01"), 1)]


def test_reading_streaks_cross_years_and_keep_the_earliest_tie(spark):
    cases = [dict(eid=10, uid=1, label="a", created_at=T0), dict(eid=11, uid=1, label="b", created_at=T0)]
    log = [change(1, "insert", 10, "A", added_on="2023-11-05"), change(2, "insert", 11, "B", added_on="2023-12-31"),
           change(3, "insert", 10, "C", added_on="2024-01-01"), change(4, "insert", 10, "D", added_on="2024-05-02"),
           change(5, "insert", 10, "E", added_on="2024-06-09"), change(6, "insert", 10, "F", added_on="2024-07-01"),
           change(7, "insert", 10, "G", added_on="2024-09-01", shelf="Favoritos"),
           change(8, "delete", 10, "D", added_on="2024-05-02")]
    t = make_tables(spark, bookcases=cases, shelf_changes=log)
    out = [tuple(r) for r in shelves.reading_streaks(spark, t).collect()]
    assert out == [(1, 5, 3, d("2023-11-01"), d("2024-01-01"))]


def test_append_read_books_validates_and_refreshes_completions(spark):
    import tempfile

    from shelfspark.plans.incremental import append_read_books
    from shelfspark.sources.store import TableStore
    t = make_tables(spark, users=[user(1)], bookcases=[dict(eid=10, uid=1, label="a", created_at=T0)],
                    books=[dict(isbn=i, title=i, genres=[], author_uids=[]) for i in ("A", "B")],
                    challenges=[dict(did=1, gid=None, title="c", goal=2, end_date=d("2024-12-31"))],
                    enrolments=[dict(did=1, uid=1, start_date=d("2024-01-01"), achieved=None)],
                    shelf_changes=[change(1, "insert", 10, "A", added_on="2024-03-01")])
    requests = spark.createDataFrame([(10, "A"), (10, "B"), (10, "B"), (11, "A"), (10, ""), (10, "Z")],
                                     "eid BIGINT, isbn STRING")
    root = tempfile.mkdtemp(prefix="shelfspark-append-")
    out = append_read_books(spark, t, requests, read_date="2024-04-01", store=root)
    assert sorted((r.isbn, str(r.added_on)) for r in out.collect()) == [("A", "2024-03-01"), ("B", "2024-04-01")]
    st = TableStore(spark, root)
    assert sorted((r.isbn, r.reason) for r in st.read("rejected_requests").collect()) == [
        ("", "empty_isbn"), ("A", "already_read"), ("A", "unknown_bookcase"), ("Z", "unknown_book")]
    assert [tuple(r) for r in st.read("completions").collect()] == [(1, 1, 2)]


def test_co_read_pairs_are_the_same_with_and_without_salting(spark, small):
    plain = rows_of(shelves.co_read_books(spark, small, min_readers=2))
    assert plain
    assert rows_of(shelves.co_read_books(spark, small, min_readers=2, split_size=3)) == plain
