"""The nightly report run: every report over one snapshot, published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import catalogue, challenges, community, polls, sales, shelves
from shelfspark.plans.jobs import open_store
from shelfspark.sources.store import TableStore
from shelfspark.sources.tables import Tables, tables

# Report name -> query, each run with its default parameters.
NIGHTLY_REPORTS = {
    "list_challenges": challenges.list_challenges,
    "members_of_all_clubs": community.members_of_all_clubs,
    "multi_genre_authors": catalogue.multi_genre_authors,
    "prolific_posters": community.prolific_posters,
    "book_popularity_by_genre": catalogue.book_popularity_by_genre,
    "high_attainment_challenges": challenges.high_attainment_challenges,
    "active_users_by_followers": community.active_users_by_followers,
    "popular_polls": polls.popular_polls,
    "top_buyers": sales.top_buyers,
    "most_favourited_books": shelves.most_favourited_books,
    "silent_members": community.silent_members,
    "user_stats": community.user_stats,
}


def nightly_reports(spark: SparkSession, source: "str | Tables",
                    store: "TableStore | str | None" = None, parallelism: int = 4) -> DataFrame:
    """Compute every report over one snapshot, write each to its own folder, publish them together.

    All reports read the same :class:`Tables`, so shared inputs are planned from one definition;
    the per-user statistics, read by two reports, are persisted for the run. Up to
    ``parallelism`` reports are written concurrently, so small reports share the cluster instead
    of queueing. The reports are written into one new version and committed at once: a failed run
    leaves the previous version readable, and a rerun over the same input writes the same rows.
    Returns (report, rows) counted from what was written.
    """
    t = tables(spark, source)
    st = open_store(spark, store, "nightly_reports")
    stats = community.user_stats(spark, t).persist()
    try:
        st.publish({name: query(spark, t) for name, query in NIGHTLY_REPORTS.items()},
                   parallelism=parallelism)
    finally:
        stats.unpersist()
    counts = [st.read(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
              for name in NIGHTLY_REPORTS]
    return reduce(DataFrame.unionByName, counts)
