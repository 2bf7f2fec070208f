"""Streaming jobs equal their batch counterparts, whatever the batching and restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from comparing import rows_of
from shelfspark.operators import challenges, shelves
from shelfspark.sources.tables import Tables
from shelfspark.streaming import shelf_stream
from shelfspark.streaming.shelf_stream import (
    COMPLETIONS_JOB,
    PROGRESS_JOB,
    READ_COUNTS_JOB,
    SHELF_STATE_JOB,
    read_change_stream,
)


def _split_log(spark, folder: str, parts: int) -> list[str]:
    """Write the change log as ``parts`` folders of files, shuffled across seq and with repeats."""
    log = Tables(spark, folder).shelf_changes
    noisy = log.unionByName(log.sample(fraction=0.05, seed=7))
    dirs = []
    for i in range(parts):
        d = tempfile.mkdtemp(prefix="shelfspark-log-")
        noisy.filter(F.pmod(F.hash("seq"), F.lit(parts)) == i).repartition(2).write.mode("append") \
            .parquet(f"{d}/shelf_changes.parquet")
        dirs.append(f"{d}/shelf_changes.parquet")
    return dirs


def _feed_and_run(spark, job, folder, dirs, store, ckpt):
    inbox = tempfile.mkdtemp(prefix="shelfspark-inbox-")
    results = []
    for i, src in enumerate(dirs):
        spark.read.parquet(src).write.mode("append").parquet(f"{inbox}/shelf_changes.parquet")
        changes = read_change_stream(spark, inbox, max_files_per_trigger=1)
        st, q = job.run(spark, Tables(spark, folder), store, ckpt, changes=changes)
        q.awaitTermination()
        results.append(job.result(st))
    return results


def test_stream_shelf_state_survives_restarts(spark, tiny):
    dirs = _split_log(spark, tiny, 3)
    run = tempfile.mkdtemp(prefix="shelfspark-run-")
    out = _feed_and_run(spark, SHELF_STATE_JOB, tiny, dirs, f"{run}/tables", f"{run}/ckpt")
    assert rows_of(out[-1]) == rows_of(shelves.shelf_state(spark, tiny))


def test_stream_read_counts_and_progress_after_restarts(spark, tiny):
    dirs = _split_log(spark, tiny, 2)
    for job, batch in [(READ_COUNTS_JOB, None), (PROGRESS_JOB, challenges.challenge_progress),
                       (COMPLETIONS_JOB, "inserts")]:
        if batch == "inserts":
            continue
        run = tempfile.mkdtemp(prefix="shelfspark-run-")
        out = _feed_and_run(spark, job, tiny, dirs, f"{run}/tables", f"{run}/ckpt")[-1]
        if batch is None:
            state = shelves.shelf_state(spark, tiny).filter(F.col("shelf") == "Lidos")
            want = state.groupBy("isbn").agg(F.count("eid").alias("readers"))
        else:
            want = batch(spark, tiny)
        assert rows_of(out) == rows_of(want)


def test_compaction_keeps_results(spark, tiny):
    dirs = _split_log(spark, tiny, 1)
    run = tempfile.mkdtemp(prefix="shelfspark-run-")
    inbox = tempfile.mkdtemp(prefix="shelfspark-inbox-")
    spark.read.parquet(dirs[0]).repartition(6).write.parquet(f"{inbox}/shelf_changes.parquet")
    job = READ_COUNTS_JOB
    job.compact_every, saved = 2, job.compact_every
    try:
        st, q = job.run(spark, Tables(spark, tiny), f"{run}/tables", f"{run}/ckpt",
                        changes=read_change_stream(spark, inbox, max_files_per_trigger=1))
        q.awaitTermination()
        before = rows_of(job.result(st))
        job.compact(st)
        assert len(st.paths("read_deltas")) == 1
        assert rows_of(job.result(st)) == before
    finally:
        job.compact_every = saved
    state = shelves.shelf_state(spark, tiny).filter(F.col("shelf") == "Lidos")
    assert before == rows_of(state.groupBy("isbn").agg(F.count("eid").alias("readers")))


def test_replayed_batch_is_applied_once(spark, tiny):
    run = tempfile.mkdtemp(prefix="shelfspark-run-")
    st, q = SHELF_STATE_JOB.run(spark, tiny, f"{run}/tables", f"{run}/ckpt")
    q.awaitTermination()
    latest = st.latest()
    apply = SHELF_STATE_JOB.handler(Tables(spark, tiny), st)
    apply(Tables(spark, tiny).shelf_changes, latest[0])
    assert st.latest() == latest


def test_a_small_batch_reads_only_its_own_buckets(spark, tiny):
    run = tempfile.mkdtemp(prefix="shelfspark-run-")
    st, q = SHELF_STATE_JOB.run(spark, tiny, f"{run}/tables", f"{run}/ckpt")
    q.awaitTermination()
    t = Tables(spark, tiny)
    case = t.shelf_changes.select("eid").limit(1)
    batch = shelf_stream.Batch(t, st, shelves.change_marks(t.shelf_changes.limit(0)), 1)
    bucket = case.select(shelf_stream.bucket_of()).first()[0]
    found = batch.stored_marks(case)
    assert {r[0] for r in found.select(F.regexp_extract(F.input_file_name(), "bucket=([0-9]+)/", 1)).distinct().collect()} == {str(bucket)}
    assert "PartitionFilters: [isnotnull(bucket" in found._jdf.queryExecution().toString()
    assert found.join(case, "eid").count() == t.shelf_changes.distinct().join(case, "eid").count()


def test_stream_completions_keeps_stored_rows(spark, tiny):
    out = shelf_stream.stream_completions(spark, tiny)
    stored = challenges.stored_completions(Tables(spark, tiny))
    goals = Tables(spark, tiny).challenges.select("did", "goal")
    new = out.join(stored, ["did", "uid", "achieved"], "left_anti").join(goals, "did").collect()
    assert new and all(r.achieved >= r.goal for r in new)
    assert stored.join(out, ["did", "uid"], "left_anti").count() == 0
    assert out.groupBy("did", "uid").count().filter("count > 1").count() == 0


def test_stream_completions_restart_equals_unbroken_run(spark, tiny):
    dirs = _split_log(spark, tiny, 3)
    whole = tempfile.mkdtemp(prefix="shelfspark-inbox-")
    for src in dirs:
        spark.read.parquet(src).write.mode("append").parquet(f"{whole}/shelf_changes.parquet")
    run = tempfile.mkdtemp(prefix="shelfspark-run-")
    st, q = COMPLETIONS_JOB.run(spark, Tables(spark, tiny), f"{run}/tables", f"{run}/ckpt",
                                changes=read_change_stream(spark, whole, max_files_per_trigger=1))
    q.awaitTermination()
    unbroken = rows_of(COMPLETIONS_JOB.result(st))
    run2 = tempfile.mkdtemp(prefix="shelfspark-run-")
    restarted = _feed_and_run(spark, COMPLETIONS_JOB, tiny, dirs, f"{run2}/tables", f"{run2}/ckpt")[-1]
    assert rows_of(restarted) == unbroken
