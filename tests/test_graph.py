"""Graph queries against brute-force computations in plain Python and numpy."""

from __future__ import annotations

import numpy as np
import pytest

from shelfspark.operators import graph, polls, shelves
from shelfspark.session import stored
from shelfspark.sources.tables import Tables


def _edges(spark, folder):
    return [(r.follower_uid, r.followed_uid) for r in Tables(spark, folder).follows.collect()]


def test_communities_match_union_find(spark, odd):
    pairs = _edges(spark, odd)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        for x in (a, b):
            if x is not None:
                find(x)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.uid: (r.community, r.size) for r in graph.follower_communities(spark, odd).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, tiny):
    pairs = _edges(spark, tiny)
    nodes = sorted({x for p in pairs for x in p if x is not None})
    idx = {x: i for i, x in enumerate(nodes)}
    edges = {(a, b) for a, b in pairs if a is not None and b is not None and a != b}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        c = np.zeros(n)
        for a, b in edges:
            c[idx[b]] += r[idx[a]] / out[idx[a]]
        new = 0.15 / n + 0.85 * (c + r[out == 0].sum() / n)
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    got = {row.uid: row.rank for row in graph.reader_influence_rank(spark, tiny).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) <= 1e-6 * r[idx[x]]


def test_approximate_counts_stay_within_five_percent(spark, small):
    from comparing import duck_rows
    for query, sql in [(shelves.approx_distinct_readers, shelves.APPROX_DISTINCT_READERS_EXACT_SQL),
                       (polls.approx_poll_voters, polls.APPROX_POLL_VOTERS_EXACT_SQL)]:
        _, exact = duck_rows(small, sql)
        exact = dict(exact.keys())
        got = {r[0]: r[1] for r in query(spark, small).collect()}
        assert set(got) == set(exact)
        for k, v in exact.items():
            assert abs(got[k] - v) <= max(1, -(-v * 5 // 100)) and got[k] >= 1


def test_pagerank_warm_start_reaches_the_same_ranks(spark, tiny):
    cold = graph.reader_influence_rank(spark, tiny)
    coldmap = {r.uid: r.rank for r in cold.collect()}
    warm = {r.uid: r.rank for r in graph.reader_influence_rank(spark, tiny, initial=cold).collect()}
    assert set(warm) == set(coldmap)
    for uid, rank in coldmap.items():
        assert abs(warm[uid] - rank) <= 1e-7 * rank


def test_a_long_randomly_numbered_chain_is_one_community(spark):
    order = np.random.default_rng(7).permutation(1200).tolist()
    follows = spark.createDataFrame([(a, b, None) for a, b in zip(order, order[1:])],
                                    "follower_uid long, followed_uid long, followed_at timestamp")
    got = graph.follower_communities(spark, Tables.of(spark, follows=follows)).collect()
    assert {(r.community, r.size) for r in got} == {(0, 1200)} and len(got) == 1200


def test_ranks_that_have_not_settled_are_not_returned(spark, tiny):
    with pytest.raises(RuntimeError, match="still change"):
        graph.reader_influence_rank(spark, tiny, max_iter=2)


def test_a_rank_step_shuffles_only_what_users_pass_on(spark):
    follows = spark.createDataFrame([(a, b) for a in range(40) for b in (a + 1, a + 7)], "src long, dst long")
    ranks = spark.range(50).selectExpr("id as uid", "if(id < 40, 2L, null) as deg", "0.02D as rank")
    with graph._fixed_layout(spark, 100_000):
        follows, ranks = (stored(df.repartition(key).sortWithinPartitions(key)) for df, key in ((follows, "src"), (ranks, "uid")))
        step = graph.next_ranks(follows, ranks, 0.003, 0.85)
        plan = step._jdf.queryExecution().executedPlan().toString()
        got = {r.uid: r.rank for r in step.collect()}
    assert plan.count("Exchange") == 1
    assert got[0] == pytest.approx(0.003) and got[1] == pytest.approx(0.0115) and got[20] == pytest.approx(0.02)
