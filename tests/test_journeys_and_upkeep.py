"""Journeys of books, baskets, search and upkeep of the raw tables, on small made-up tables."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from builders import T0, change, make_tables, ts, user
from comparing import rows_of
from shelfspark.operators import baskets, graph, journeys, ratings, search
from shelfspark.plans import upkeep
from shelfspark.sources.store import TableStore
from shelfspark.sources.tables import Tables


def cases(*uids):
    return [dict(eid=100 + u, uid=u, label="x", created_at=T0) for u in uids]


def test_funnel_counts_only_what_follows_the_first_wish(spark):
    log = [change(5, "insert", 101, "A", "Quero Ler", changed_at=ts("2024-01-01T23:59:59")), change(9, "insert", 101, "A", "Quero Ler"),
           change(4, "insert", 101, "A", "Lidos"), change(7, "update", 101, "A", "Lidos", changed_at=ts("2024-01-03")), change(8, "delete", 101, "A", "Lidos"),
           change(1, "insert", 102, "A", "Quero Ler", changed_at=ts("2024-01-01")), change(2, "insert", 102, "A", "Lidos", changed_at=ts("2024-01-06")),
           change(1, "insert", 102, "A", "Quero Ler", changed_at=ts("2024-01-01")), change(3, "insert", 102, "A", "Abandonados"),
           change(10, "insert", 103, "B", "Quero Ler"), change(11, "delete", 103, "B", "Lendo"), change(12, "insert", 103, "C", "Lidos"),
           change(13, "insert", 999, "D", "Quero Ler"), change(14, "insert", 103, "", "Quero Ler")]
    t = make_tables(spark, bookcases=cases(1, 2, 3), shelf_changes=log)
    assert set(rows_of(journeys.reading_funnel(spark, t))) == {("A", 2, 0, 2, 1, 3.5), ("B", 1, 0, 0, 0, None)}


@pytest.mark.parametrize("pairs_per_part", [1, 10_000_000])
def test_cascades_match_a_plain_walk(spark, pairs_per_part):
    draw = random.Random(8)
    day = {(u, b): draw.randint(1, 28) for u in range(25) for b in "ABC" if draw.random() < 0.7}
    follows = {(draw.randrange(25), draw.randrange(25)) for _ in range(90)} | {(u, 0) for u in range(25)}
    t = make_tables(spark, bookcases=cases(*range(25)), follows=[dict(follower_uid=a, followed_uid=b, followed_at=T0) for a, b in follows] * 2,
                    shelf_changes=[change(i, "insert", 100 + u, b, added_on=f"2024-02-{d:02d}") for i, ((u, b), d) in enumerate(day.items())])

    def chain(u, b):
        return 1 + max((chain(v, b) for v in range(25) if (u, v) in follows and (v, b) in day and day[v, b] < day[u, b]), default=0)

    want = set()
    for b in "ABC":
        lengths = [chain(u, b) for u in range(25) if (u, b) in day]
        want.add((b, len(lengths), sum(n > 1 for n in lengths), max(lengths)))
    assert max(n for *_, n in want) > 2
    assert set(rows_of(journeys.reading_cascades(spark, t, pairs_per_part))) == want


@pytest.mark.parametrize("least", [2, 3, 50])
def test_baskets_of_every_size_match_a_plain_count(spark, least):
    draw = random.Random(4)
    bought = [draw.sample("ABCDEF", draw.randint(1, 5)) for _ in range(20)]
    t = make_tables(spark, purchase_items=[dict(tid=i, uid=1, isbn=b, unit_price_cents=1, purchased_at=T0) for i, some in enumerate(bought) for b in [*some, some[0], "", None]])
    count = lambda some: sum(set(some) <= set(b) for b in bought)
    want = {(tuple(b for b in some if b != x), x, count(some), float(f"{count(some) / count(set(some) - {x}):.9g}"))
            for n in range(2, 7) for some in combinations("ABCDEF", n) if count(some) >= least for x in some}
    assert bool(want) == (least < 50)
    assert set(rows_of(baskets.also_bought(spark, t, least))) == want
    assert baskets.also_bought(spark, make_tables(spark)).isEmpty()


def test_sets_grow_only_from_parts_that_share_all_but_the_last_book(spark):
    held = spark.createDataFrame([(1, ["A"], "B"), (1, ["A"], "C"), (1, ["B"], "C"), (1, ["A"], "D"), (2, ["A"], "B")],
                                 "tid long, head array<string>, isbn string")
    assert set(rows_of(baskets.longer_sets(held))) == {(1, ("A", "B"), "C"), (1, ("A", "B"), "D"), (1, ("A", "C"), "D")}


def test_words_ignore_case_accents_and_punctuation(spark):
    assert search.words_of("Ficção, FICCAO «İΟΔΟΣ» x_y 3º") == ["3º", "ficcao", "iοδοσ", "x", "y"]
    assert search.words_of(None) == search.words_of(" -- ") == []
    t = make_tables(spark, books=[dict(isbn="A", title="Ficção e mar", genres=[], author_uids=[]), dict(isbn="B", title="Mar", genres=[], author_uids=[])],
                    posts=[dict(pid=1, uid=1, kind="review", posted_at=T0, club_ids=[], isbn="B", body="ficcao! Ficção?"),
                           dict(pid=2, uid=1, kind="note", posted_at=T0, club_ids=[], isbn="B", body="outro"),
                           dict(pid=3, uid=1, kind="review", posted_at=T0, club_ids=[], isbn="Z", body="outro")])
    index = search.book_search_index(spark, t)
    assert set(rows_of(index)) == {("ficcao", "A", True, 0), ("e", "A", True, 0), ("mar", "A", True, 0), ("mar", "B", True, 0), ("ficcao", "B", False, 1)}
    assert [r.isbn for r in search.find_books(index, "MAR ficção").collect()] == ["A", "B"]
    assert search.find_books(index, "?").isEmpty()


def test_a_repaired_log_needs_no_repair(spark, tmp_path):
    t = make_tables(spark, books=[dict(isbn="978", title="t", genres=[], author_uids=[])],
                    shelf_changes=[change(i, "insert", 1, isbn) for i, isbn in enumerate(["978", "9-7 8", "9-7 8", " 978", "97", None, ""])] + [change(1, "insert", 1, "9-7 8")])
    st = TableStore(spark, str(tmp_path))
    assert set(rows_of(upkeep.repair_shelf_isbns(spark, t, st))) == {("9-7 8", "978", 2), (" 978", "978", 1), ("97", None, 1), (None, None, 1), ("", None, 1)}
    log = st.read("shelf_changes")
    assert [r.isbn for r in log.orderBy("seq").collect()] == ["978"] * 4 + ["97", None, ""]
    assert {r.repaired for r in upkeep.repair_shelf_isbns(spark, t.with_tables(shelf_changes=log)).collect()} == {None}


def test_erased_users_leave_nothing_behind(spark, tmp_path):
    t = make_tables(
        spark, users=[user(u) for u in (1, 2, 3)], bookcases=cases(1, 2), shelf_changes=[change(1, "insert", 101, "A"), change(2, "insert", 102, "A")],
        books=[dict(isbn="A", title="a", genres=[], author_uids=[3, 1, None, 3]), dict(isbn="B", title="b", genres=[], author_uids=[2])],
        posts=[dict(pid=1, uid=1, kind="poll", posted_at=T0, club_ids=[], option_ids=[10, 11, None]), dict(pid=2, uid=2, kind="poll", posted_at=T0, club_ids=[], option_ids=[11])],
        votes=[dict(uid=2, option_id=o, voted_at=T0) for o in (10, 10, 11)] + [dict(uid=1, option_id=11, voted_at=T0)],
        follows=[dict(follower_uid=a, followed_uid=b, followed_at=T0) for a, b in ((1, 2), (2, 1), (2, 3))])
    st = TableStore(spark, str(tmp_path))
    report = {r.table: (r.removed, r.changed, r.remaining) for r in upkeep.erase_users(spark, t, [1, 1, 77], st).collect()}
    assert len(report) == 12
    assert {k: v for k, v in report.items() if v != (0, 0, 0)} == {
        "users": (1, 0, 2), "bookcases": (1, 0, 1), "shelf_changes": (1, 0, 1), "books": (0, 1, 2), "posts": (1, 0, 1), "votes": (3, 0, 1), "follows": (2, 0, 1)}
    assert {r.isbn: r.author_uids for r in st.read("books").collect()} == {"A": [3, None, 3], "B": [2]}
    left = Tables.of(spark, **{name: st.read(name) for name in report})
    assert all(r.removed == r.changed == 0 for r in upkeep.erase_users(spark, left, [1, 77]).collect())


def review(pid, uid, isbn, rating, at="2025-01-01"):
    return dict(pid=pid, uid=uid, kind="review", posted_at=ts(at), club_ids=[], isbn=isbn, rating=rating)


def test_adjusted_ratings_solve_the_least_squares(spark):
    draw = random.Random(2)
    posts = [review(i, 0 if i % 3 else draw.randrange(12), f"b{min(draw.randrange(20), 9)}", draw.randint(1, 5)) for i in range(150)]
    got = {r.isbn: r for r in ratings.adjusted_book_ratings(spark, make_tables(spark, posts=posts + [review(999, 1, "b1", None), review(998, 1, None, 3)]), 2.0).collect()}
    books, people = sorted({p["isbn"] for p in posts}), sorted({p["uid"] for p in posts})
    rows = np.zeros((len(posts), len(books) + len(people)))
    for i, p in enumerate(posts):
        rows[i, books.index(p["isbn"])] = rows[i, len(books) + people.index(p["uid"])] = 1
    stars = np.array([p["rating"] for p in posts], float)
    best = np.linalg.solve(rows.T @ rows + 2 * np.eye(rows.shape[1]), rows.T @ (stars - stars.mean()))
    assert set(got) == set(books)
    for i, isbn in enumerate(books):
        mine = stars[rows[:, i] == 1]
        assert (got[isbn].reviews, got[isbn].mean_rating, got[isbn].adjusted_rating) == pytest.approx((len(mine), mine.mean(), stars.mean() + best[i]), abs=1e-8)


def test_equal_ratings_need_no_adjustment(spark):
    t = make_tables(spark, posts=[review(i, i % 3, f"b{i % 4}", 4) for i in range(20)])
    assert {r.adjusted_rating for r in ratings.adjusted_book_ratings(spark, t).collect()} == {4.0}
    assert ratings.adjusted_book_ratings(spark, make_tables(spark)).isEmpty()


def test_predictions_learn_from_earlier_reviews_only(spark, tmp_path):
    past = [review(10 * u + b, u, f"b{b:02d}", 5 if b < 3 else 2) for u in range(5) for b in range(9) if (u + b) % 4]
    later = [review(900, 0, "b00", 1, "2026-01-01"), review(901, 0, "b08", 5, "2026-02-01"), review(902, 77, "new", 5, "2026-02-01")]
    st = TableStore(spark, str(tmp_path))
    got = {r.pid: r.predicted for r in upkeep.predict_ratings(spark, make_tables(spark, posts=past + later), store=st).collect()}
    mean = sum(p["rating"] for p in past) / len(past)
    assert 5 >= got[900] > got[902] == pytest.approx(mean) and mean > got[901] >= 2
    reviewed = {(p["uid"], p["isbn"]) for p in past}
    suggested = [(r.uid, r.isbn) for r in st.read("suggestions").collect()]
    assert sorted(suggested) == sorted((u, f"b{b:02d}") for u in range(5) for b in range(9) if (u, f"b{b:02d}") not in reviewed)


def test_two_hop_reach_is_the_same_with_split_users(spark, tiny):
    assert rows_of(graph.follow_reach_two_hops(spark, tiny, 50)) == rows_of(graph.follow_reach_two_hops(spark, tiny))
