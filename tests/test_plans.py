"""Plan shape: no Cartesian products or Python evaluation, and filters reach the scans."""

from __future__ import annotations

import re

import pytest

from comparing import rows_of
from shelfspark.operators import catalogue, challenges, community, graph, polls, quality, sales, shelves
from shelfspark.operators.completions import refresh_completions

QUERIES = [
    challenges.challenge_progress, challenges.challenge_completions, refresh_completions,
    challenges.challenge_leaderboard, challenges.high_attainment_challenges,
    community.members_of_all_clubs, community.prolific_posters, community.user_stats,
    community.active_users_by_followers, community.silent_members, community.club_activity,
    catalogue.multi_genre_authors, catalogue.book_popularity_by_genre, catalogue.author_popularity,
    polls.popular_polls, polls.poll_results, sales.top_buyers, sales.monthly_sales,
    shelves.most_favourited_books, shelves.co_read_books, shelves.user_reading_summary,
    graph.follow_reach_two_hops, graph.mutual_follows, quality.validate_references,
    quality.reject_shelf_rows,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_product_or_python(spark, tiny, query):
    plan = plan_text(query(spark, tiny))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "SortAggregate"):
        assert bad not in plan, bad


def test_lookup_filters_reach_the_scan(spark, tiny):
    plan = plan_text(shelves.books_read(spark, tiny, uid=10000000000001))
    assert "PushedFilters: [IsNotNull(uid), EqualTo(uid,10000000000001)" in plan


def test_scans_read_only_needed_columns(spark, tiny):
    plan = plan_text(sales.monthly_sales(spark, tiny))
    assert "ReadSchema: struct<tid:bigint,uid:bigint,isbn:string,quantity:int,unit_price_cents:bigint," in plan
    plan = plan_text(community.members_of_all_clubs(spark, tiny))
    assert "body" not in plan


def test_rankings_limit_each_partition_before_the_shuffle(spark, tiny):
    for query in (challenges.challenge_leaderboard, catalogue.top_books_per_genre):
        assert "WindowGroupLimit" in plan_text(query(spark, tiny))


def test_shelf_state_aggregates_partially_and_read_shelf_filter_reaches_the_scan(spark, tiny):
    plan = plan_text(challenges.challenge_progress(spark, tiny))
    assert "partial_max_by" in plan
    assert "EqualTo(shelf,Lidos)" in plan


def test_the_log_is_compacted_in_one_shuffle_without_a_join(spark, tiny):
    plan = plan_text(shelves.compact_shelf_changes(spark, tiny))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_user_totals_are_counted_in_one_pass(spark, tiny):
    assert plan_text(community.user_stats(spark, tiny)).count("Join") == 1


def test_readers_are_dealt_out_by_their_number_of_pairs(spark, small):
    few, many = (shelves.co_read_books(spark, small, pairs_per_task=n) for n in (10**9, 1000))
    parts = [int(re.search(r"hashpartitioning\(uid#\d+L, salt#\d+, (\d+)\), REPARTITION_BY_NUM", plan_text(df))[1]) for df in (few, many)]
    assert parts[0] == spark.sparkContext.defaultParallelism < parts[1]
    assert rows_of(few) == rows_of(many)
