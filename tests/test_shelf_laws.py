"""Laws of the shelf state and its derived tables on the dirty snapshot."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from comparing import rows_of
from shelfspark.operators import community, shelves
from shelfspark.operators.shelves import change_marks, entries_of, last_changes, shelf_state_from
from shelfspark.sources.tables import Tables


def test_as_of_the_end_equals_the_state(spark, odd):
    end = Tables(spark, odd).shelf_changes.agg(F.max("changed_at")).first()[0]
    assert rows_of(shelves.shelf_state_as_of(spark, odd, as_of=end)) == rows_of(shelves.shelf_state(spark, odd))


def test_compacted_log_gives_the_same_state(spark, odd):
    compacted = shelves.compact_shelf_changes(spark, odd)
    assert compacted.groupBy("seq").count().filter("count > 1").count() == 0
    assert rows_of(shelf_state_from(compacted)) == rows_of(shelves.shelf_state(spark, odd))


def test_batches_merged_in_any_cut_give_the_same_state(spark, odd):
    log = Tables(spark, odd).shelf_changes
    want = rows_of(shelves.shelf_state(spark, odd))
    for parts in (2, 5):
        cut = log.withColumn("part", F.ntile(parts).over(Window.orderBy("seq"))).cache()
        last = spark.createDataFrame([], "eid BIGINT, isbn STRING, shelf STRING, seq BIGINT, deleted BOOLEAN, "
                                         "added_on DATE")
        for p in range(1, parts + 1):
            last = last_changes(last.unionByName(change_marks(cut.filter(F.col("part") == p)))).cache()
        assert rows_of(entries_of(last)) == want
        cut.unpersist()


def test_membership_growth_never_falls(spark, odd):
    growth = community.club_membership_growth(spark, odd)
    w = Window.partitionBy("gid").orderBy("month")
    bad = growth.withColumn("prev", F.lag("total_members").over(w)).filter(
        (F.col("total_members") < F.col("prev")) | (F.col("new_members") > F.col("total_members")))
    assert bad.count() == 0
