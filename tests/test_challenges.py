"""Challenge progress, completions and the per-row completion rule."""

from __future__ import annotations

import random

import pytest

from builders import T0, change, d, make_tables
from comparing import rows_of
from shelfspark.operators import challenges
from shelfspark.operators.challenges import enrolment_windows, stored_completions
from shelfspark.operators.completions import apply_change_batch, replay_completions
from shelfspark.operators.shelves import change_marks, last_changes


def _case(eid=10, uid=1):
    return dict(eid=eid, uid=uid, label="x", created_at=T0)


def _challenge(did=1, goal=2, end="2024-06-30"):
    return dict(did=did, gid=None, title="c", goal=goal, end_date=d(end) if end else None)


def test_window_bounds_are_inclusive(spark):
    t = make_tables(spark, bookcases=[_case()], challenges=[_challenge()],
                    enrolments=[dict(did=1, uid=1, start_date=d("2024-01-01"), achieved=None)],
                    shelf_changes=[change(1, "insert", 10, "A", added_on="2024-01-01"),
                                   change(2, "insert", 10, "B", added_on="2024-06-30"),
                                   change(3, "insert", 10, "C", added_on="2024-07-01")])
    assert [tuple(r) for r in challenges.challenge_completions(spark, t).collect()] == [(1, 1, 2)]


def test_one_isbn_in_two_bookcases_counts_once(spark):
    t = make_tables(spark, bookcases=[_case(10), _case(11)], challenges=[_challenge()],
                    enrolments=[dict(did=1, uid=1, start_date=d("2024-01-01"), achieved=None)],
                    shelf_changes=[change(1, "insert", 10, "A"), change(2, "insert", 11, "A")])
    assert challenges.challenge_completions(spark, t).count() == 0
    assert [tuple(r) for r in challenges.challenge_progress(spark, t).collect()] == [(1, 1, 1)]


def test_goal_zero_needs_a_book_and_null_dates_match_nothing(spark):
    t = make_tables(spark, bookcases=[_case()], challenges=[_challenge(goal=0), _challenge(did=2, goal=0, end=None)],
                    enrolments=[dict(did=1, uid=1, start_date=d("2024-01-01"), achieved=None),
                                dict(did=2, uid=1, start_date=d("2024-01-01"), achieved=None)],
                    shelf_changes=[change(1, "insert", 10, "A", added_on="2023-01-01")])
    assert challenges.challenge_completions(spark, t).count() == 0


def test_upsert_replaces_recomputed_keys_and_keeps_others(spark):
    t = make_tables(spark, bookcases=[_case()], challenges=[_challenge(goal=1)],
                    enrolments=[dict(did=1, uid=1, start_date=d("2024-01-01"), achieved=5),
                                dict(did=1, uid=2, start_date=d("2024-01-01"), achieved=0)],
                    shelf_changes=[change(1, "insert", 10, "A")])
    assert sorted(tuple(r) for r in challenges.upsert_completions(spark, t).collect()) == [(1, 1, 1), (1, 2, 0)]


def test_completion_rule_is_history_dependent(spark):
    """Goal 2 reached with 3 books; deletes never fire; a later firing overwrites while at goal."""
    base = dict(bookcases=[_case()], challenges=[_challenge(goal=2)],
                enrolments=[dict(did=1, uid=1, start_date=d("2024-01-01"), achieved=None)])
    log = [change(1, "insert", 10, "A"), change(2, "insert", 10, "B"), change(3, "insert", 10, "C"),
           change(4, "delete", 10, "C")]
    t = make_tables(spark, shelf_changes=log, **base)

    def run(tt):
        return sorted(tuple(r) for r in replay_completions(
            tt.shelf_changes, tt.bookcases, enrolment_windows(tt), stored_completions(tt)).collect())

    assert run(t) == [(1, 1, 3)]
    log.append(change(5, "insert", 10, "Z", added_on="2025-01-01"))
    assert run(make_tables(spark, shelf_changes=log, **base)) == [(1, 1, 2)]
    log.append(change(6, "delete", 10, "B"))
    log.append(change(7, "insert", 10, "Y", shelf="Favoritos"))
    assert run(make_tables(spark, shelf_changes=log, **base)) == [(1, 1, 2)]


def simulate(changes, cases, windows, start):
    """The completion rule applied row by row, in plain Python."""
    state, done = {}, dict(start)
    seen = set()
    for r in sorted(changes, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        key = (r["eid"], r["isbn"], r["shelf"])
        if r["op"] == "delete":
            state.pop(key, None)
        else:
            state[key] = r["added_on"]
        if r["op"] in ("insert", "update") and r["shelf"] == "Lidos" and r["eid"] in cases:
            uid = cases[r["eid"]]
            for (did, u), (start_d, end_d, goal) in windows.items():
                if u != uid:
                    continue
                books = {i for (e, i, s), a in state.items()
                         if s == "Lidos" and cases.get(e) == uid and i is not None and a is not None
                         and start_d is not None and end_d is not None and start_d <= a <= end_d}
                if books and goal is not None and len(books) >= goal:
                    done[(did, uid)] = len(books)
    return done


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_replay_equals_row_by_row_rule(spark, seed):
    rnd = random.Random(seed)
    cases = {10: 1, 11: 1, 12: 2, 13: 3}
    chal = [_challenge(did=k, goal=rnd.choice([0, 1, 2, 3]), end=rnd.choice(["2024-03-31", "2024-06-30", None]))
            for k in (1, 2, 3)]
    enr = [dict(did=k, uid=u, start_date=rnd.choice([d("2024-01-01"), d("2024-02-15"), None]),
                achieved=rnd.choice([None, 1, 7])) for k in (1, 2, 3) for u in (1, 2, 3) if rnd.random() < 0.8]
    log = []
    for seq in range(1, 80):
        log.append(change(seq, rnd.choice(["insert", "insert", "update", "delete"]), rnd.choice([10, 11, 12, 13, 99]),
                          rnd.choice(["A", "B", "C", "D", None]), shelf=rnd.choice(["Lidos", "Lidos", "Favoritos"]),
                          added_on=rnd.choice(["2024-01-10", "2024-03-01", "2024-05-01", "2024-08-01", None])))
        if rnd.random() < 0.1:
            log.append(dict(log[-1]))
    rnd.shuffle(log)
    t = make_tables(spark, bookcases=[_case(e, u) for e, u in cases.items()], challenges=chal,
                    enrolments=enr, shelf_changes=log)
    windows = {}
    ends = {c["did"]: (c["end_date"], c["goal"]) for c in chal}
    for e in enr:
        key = (e["did"], e["uid"])
        starts = [x["start_date"] for x in enr if (x["did"], x["uid"]) == key and x["start_date"] is not None]
        windows[key] = (min(starts) if starts else None, *ends[e["did"]])
    start = {(e["did"], e["uid"]): e["achieved"] for e in enr if e["achieved"] is not None}
    want = simulate(log, cases, windows, start)
    for bits in (2, 16):
        got = {(r.did, r.uid): r.achieved for r in replay_completions(
            t.shelf_changes.distinct(), t.bookcases, enrolment_windows(t), stored_completions(t),
            bucket_bits=bits).collect()}
        assert got == want


def test_one_batch_statement_equals_fresh_completions_for_inserts(spark):
    """From empty completions and inserts only, applying the log in batches equals the batch result."""
    log = [change(s, "insert", 10 + s % 2, f"B{s}", added_on=f"2024-0{1 + s % 5}-15") for s in range(1, 12)]
    t = make_tables(spark, bookcases=[_case(10), _case(11)], challenges=[_challenge(goal=3)],
                    enrolments=[dict(did=1, uid=1, start_date=d("2024-01-01"), achieved=None)],
                    shelf_changes=log)
    last = spark.createDataFrame([], "eid BIGINT, isbn STRING, shelf STRING, seq BIGINT, deleted BOOLEAN, added_on DATE")
    done = spark.createDataFrame([], "did BIGINT, uid BIGINT, achieved INT")
    for lo, hi in [(1, 4), (4, 9), (9, 12)]:
        batch = t.shelf_changes.filter(f"seq >= {lo} AND seq < {hi}")
        last, done = apply_change_batch(t, last, done, batch)
        last, done = last.cache(), done.cache()
    assert rows_of(done) == rows_of(challenges.challenge_completions(spark, t))
    assert rows_of(last.filter("NOT deleted").select("eid", "isbn", "shelf", "added_on")) == rows_of(
        last_changes(change_marks(t.shelf_changes)).filter("NOT deleted").select("eid", "isbn", "shelf", "added_on"))
