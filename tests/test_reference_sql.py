"""Every query with a reference statement matches DuckDB on the clean and the dirty snapshot."""

from __future__ import annotations

import pytest

from comparing import assert_same
from shelfspark.operators import (
    baskets,
    catalogue,
    challenges,
    community,
    completions,
    discovery,
    graph,
    journeys,
    overlap,
    polls,
    quality,
    readers,
    sales,
    search,
    shelves,
)
from shelfspark.plans import incremental, jobs, populate, sql, upkeep
from shelfspark.sources.tables import LOAD_TABLES_SQL, load_tables
from shelfspark.streaming import shelf_stream

CASES = [
    (challenges.challenge_progress, challenges.CHALLENGE_PROGRESS_SQL),
    (challenges.challenge_completions, challenges.CHALLENGE_COMPLETIONS_SQL),
    (completions.refresh_completions, completions.REFRESH_COMPLETIONS_SQL),
    (challenges.challenge_enrolment_summary, challenges.CHALLENGE_ENROLMENT_SUMMARY_SQL),
    (graph.followers_of_user, graph.FOLLOWERS_OF_USER_SQL),
    (community.club_members, community.CLUB_MEMBERS_SQL),
    (community.user_posts, community.USER_POSTS_SQL),
    (challenges.challenge_participants, challenges.CHALLENGE_PARTICIPANTS_SQL),
    (catalogue.author_nationality_summary, catalogue.AUTHOR_NATIONALITY_SUMMARY_SQL),
    (community.shared_emails, community.SHARED_EMAILS_SQL),
    (quality.reject_votes, quality.REJECT_VOTES_SQL),
    (graph.follow_reach_two_hops, graph.FOLLOW_REACH_TWO_HOPS_SQL),
    (shelves.co_read_books, shelves.CO_READ_BOOKS_SQL),
    (load_tables, LOAD_TABLES_SQL),
    (quality.validate_references, quality.VALIDATE_REFERENCES_SQL),
    (shelves.shelf_state, shelves.SHELF_STATE_SQL),
    (quality.reject_shelf_rows, quality.REJECT_SHELF_ROWS_SQL),
    (incremental.add_read_books, incremental.ADD_READ_BOOKS_SQL),
    (challenges.upsert_completions, challenges.UPSERT_COMPLETIONS_SQL),
    (community.user_stats, community.USER_STATS_SQL),
    (sql.run_sql, sql.RUN_SQL_SQL),
    (challenges.list_challenges, challenges.LIST_CHALLENGES_SQL),
    (shelves.books_read, shelves.BOOKS_READ_SQL),
    (challenges.completed_challenges, challenges.COMPLETED_CHALLENGES_SQL),
    (community.clubs_missing_for_user, community.CLUBS_MISSING_FOR_USER_SQL),
    (graph.follower_counts, graph.FOLLOWER_COUNTS_SQL),
    (shelves.shelf_state_as_of, shelves.SHELF_STATE_AS_OF_SQL),
    (shelves.compact_shelf_changes, shelves.COMPACT_SHELF_CHANGES_SQL),
    (quality.reject_purchase_lines, quality.REJECT_PURCHASE_LINES_SQL),
    (incremental.refresh_user_stats, community.USER_STATS_SQL),
    (shelves.user_reading_summary, shelves.USER_READING_SUMMARY_SQL),
    (challenges.challenge_leaderboard, challenges.CHALLENGE_LEADERBOARD_SQL),
    (community.club_membership_growth, community.CLUB_MEMBERSHIP_GROWTH_SQL),
    (catalogue.rating_distribution, catalogue.RATING_DISTRIBUTION_SQL),
    (community.posts_by_month, community.POSTS_BY_MONTH_SQL),
    (polls.popular_polls, polls.POPULAR_POLLS_SQL),
    (catalogue.genre_popularity, catalogue.GENRE_POPULARITY_SQL),
    (community.club_activity, community.CLUB_ACTIVITY_SQL),
    (polls.poll_results, polls.POLL_RESULTS_SQL),
    (shelves.reading_by_month, shelves.READING_BY_MONTH_SQL),
    (shelves.book_shelf_counts, shelves.BOOK_SHELF_COUNTS_SQL),
    (graph.mutual_follows, graph.MUTUAL_FOLLOWS_SQL),
    (sales.book_sales, sales.BOOK_SALES_SQL),
    (catalogue.author_popularity, catalogue.AUTHOR_POPULARITY_SQL),
    (catalogue.top_books_per_genre, catalogue.TOP_BOOKS_PER_GENRE_SQL),
    (sales.monthly_sales, sales.MONTHLY_SALES_SQL),
    (shelf_stream.stream_read_counts, shelf_stream.STREAM_READ_COUNTS_SQL),
    (shelf_stream.stream_shelf_state, shelves.SHELF_STATE_SQL),
    (shelf_stream.stream_challenge_progress, challenges.CHALLENGE_PROGRESS_SQL),
    (jobs.publish_shelf_state, shelves.SHELF_STATE_SQL),
    (jobs.publish_refreshed_completions, completions.REFRESH_COMPLETIONS_SQL),
    (jobs.quarantine_shelf_rows, quality.REJECT_SHELF_ROWS_SQL),
    (jobs.publish_reference_report, quality.VALIDATE_REFERENCES_SQL),
    (shelves.reading_streaks, shelves.READING_STREAKS_SQL),
    (graph.follower_communities, graph.FOLLOWER_COMMUNITIES_SQL),
    (discovery.home_feed, discovery.HOME_FEED_SQL),
    (discovery.recommend_books, discovery.RECOMMEND_BOOKS_SQL),
    (discovery.similar_readers, discovery.SIMILAR_READERS_SQL),
    (overlap.club_reading_overlap, overlap.CLUB_READING_OVERLAP_SQL),
    (readers.reader_retention, readers.READER_RETENTION_SQL),
    (readers.year_in_books, readers.YEAR_IN_BOOKS_SQL),
    (populate.populate_tables, populate.POPULATE_TABLES_SQL),
    (completions.challenge_completion_times, completions.CHALLENGE_COMPLETION_TIMES_SQL),
    (journeys.reading_funnel, journeys.READING_FUNNEL_SQL),
    (journeys.reading_cascades, journeys.READING_CASCADES_SQL),
    (baskets.also_bought, baskets.ALSO_BOUGHT_SQL),
    (upkeep.publish_search_index, search.BOOK_SEARCH_INDEX_SQL),
    (upkeep.repair_shelf_isbns, upkeep.REPAIR_SHELF_ISBNS_SQL),
    (upkeep.erase_users, upkeep.ERASE_USERS_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_on_tiny(spark, tiny, query, reference):
    assert_same(query(spark, tiny), tiny, reference)


@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_on_odd_rows(spark, odd, query, reference):
    assert_same(query(spark, odd), odd, reference)
