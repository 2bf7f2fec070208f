"""Structured Streaming jobs fed by the shelf change log.

The change log is read as a file stream (rows may arrive out of seq order and more than once).
Each micro-batch runs in ``foreachBatch`` as one statement over tables kept in a
:class:`TableStore`, and every table grows by runs, so a batch writes only what it changed:

* ``shelf_marks``: change marks (eid, isbn, shelf, seq, deleted, added_on). The shelf state is
  the highest seq per key over all runs, so repeats and late rows with a lower seq change
  nothing, and no row is dropped for lateness (there is no watermark). Marks lie in folders by a
  hash of eid, and a batch reads only the folders of the bookcases it needs.
* one derived table per job, also kept as runs: additive per-book deltas for the read counts,
  and versioned rows for enrolment progress (replaced per touched owner) and for completions
  (upserted per key).

A batch's runs are committed together as version ``batch_id``; a batch whose version is already
committed is skipped, so a batch retried after a failure is applied once, and the stream's
checkpoint makes a restarted query resume after the last committed batch. Every
``compact_every`` batches the runs are folded into a new base, which bounds the number of runs a
reader scans.
"""

from __future__ import annotations

import posixpath
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.operators.challenges import (
    completions_from,
    enrolment_windows,
    progress_from,
    stored_completions,
)
from shelfspark.operators.shelves import READ_SHELF, SHELF_KEY, change_marks, entries_of, last_changes
from shelfspark.schemas import schema_of
from shelfspark.session import new_run_dir
from shelfspark.sources.store import Attempt, TableStore
from shelfspark.sources.tables import Tables, tables

MARKS_DDL = "eid BIGINT, isbn STRING, shelf STRING, seq BIGINT, deleted BOOLEAN, added_on DATE, bucket INT"
# Folders that the marks are dealt to. Marks already stored are found by this number: never change it for them.
BUCKETS = 64
READ_DELTAS_DDL = "isbn STRING, delta BIGINT"
PROGRESS_ROWS_DDL = "uid BIGINT, version BIGINT, did BIGINT, achieved BIGINT"
COMPLETION_ROWS_DDL = "did BIGINT, uid BIGINT, version BIGINT, achieved INT"


def read_change_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``root/shelf_changes.parquet`` (a folder of files, or one file) with its declared schema."""
    path = f"{root.rstrip('/')}/shelf_changes.parquet"
    schema = schema_of("shelf_changes")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    name = posixpath.basename(path)
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        # A single file: the file source needs a folder, so stream the parent and keep only it.
        return reader.option("pathGlobFilter", name).parquet(posixpath.dirname(path))
    return reader.parquet(path)


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def _null_safe_semi(df: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    return df.join(keys, [df[c].eqNullSafe(keys[c]) for c in cols], "left_semi")


def bucket_of(eid: str = "eid") -> Column:
    """The folder that holds a bookcase's marks."""
    return F.pmod(F.xxhash64(eid), F.lit(BUCKETS)).cast("int")


def write_marks(attempt: Attempt, marks: DataFrame) -> None:
    """Write marks by bucket, each bucket in one file of the run."""
    attempt.write("shelf_marks", marks.withColumn("bucket", bucket_of()).repartition("bucket"), ["bucket"])


class Batch:
    """What one micro-batch sees: the tables, the stored marks, and the batch's own marks.

    ``marks`` are read back from the batch's own run, already written, so everything computed
    from them is an ordinary batch query: adaptive execution applies, and the streaming source
    is never read twice.
    """

    def __init__(self, t: Tables, store: TableStore, marks: DataFrame, version: int):
        self.t = t
        self.store = store
        self.version = version
        self.marks = marks
        self.all_marks = store.read("shelf_marks", MARKS_DDL) or _empty(t.spark, MARKS_DDL)

    def stored_marks(self, cases: DataFrame) -> DataFrame:
        """Stored marks in the buckets of the given bookcases (eid); the other folders are not read."""
        wanted = [row.bucket for row in cases.select(bucket_of().alias("bucket")).distinct().collect()]
        return self.all_marks.filter(F.col("bucket").isin(wanted))

    def firing_owners(self) -> DataFrame:
        """Owners of the batch's inserts and updates onto the read shelf of known bookcases."""
        fired = self.marks.filter((F.col("shelf") == F.lit(READ_SHELF)) & ~F.col("deleted"))
        return fired.join(self.t.bookcases.select("eid", "uid"), "eid").select("uid").distinct()

    def last_before(self, keys: DataFrame) -> DataFrame:
        """Last change per key, before this batch, for the given (eid, isbn, shelf) keys."""
        return last_changes(_null_safe_semi(self.stored_marks(keys), keys, SHELF_KEY))

    def last_after(self, keys: DataFrame) -> DataFrame:
        """Last change per key, including this batch, for the given keys."""
        return last_changes(_null_safe_semi(self.stored_marks(keys).unionByName(self.marks), keys, SHELF_KEY))

    def owner_reads(self, owners: DataFrame) -> DataFrame:
        """Read-shelf entries (eid, isbn, added_on, uid) of the owners, including this batch."""
        cases = self.t.bookcases.select("eid", "uid").join(owners, "uid", "left_semi")
        marks = (self.stored_marks(cases).unionByName(self.marks).filter(F.col("shelf") == F.lit(READ_SHELF))
                 .join(cases.select("eid"), "eid", "left_semi"))
        return entries_of(last_changes(marks)).join(cases, "eid")


class ShelfChangeJob:
    """A streaming job: shelf marks plus one derived table, both grown by runs.

    ``delta(batch)`` returns the derived run for a batch; ``view(store_table)`` turns all runs
    of the derived table into the job's result; ``initial(t)`` is the derived base before the
    first batch.
    """

    def __init__(self, name: str, table: str | None, ddl: str | None,
                 delta: Callable[[Batch], DataFrame] | None, view: Callable[[DataFrame], DataFrame],
                 initial: Callable[[Tables], DataFrame] | None = None, compact_every: int = 20):
        self.name = name
        self.table = table
        self.ddl = ddl
        self.delta = delta
        self.view = view
        self.initial = initial
        self.compact_every = compact_every

    def handler(self, t: Tables, store: TableStore):
        def apply(batch: DataFrame, batch_id: int) -> None:
            latest = store.latest()
            if latest is None and self.initial is not None:
                # The derived table's starting rows, fixed once as its base.
                store.publish({self.table: self.initial(t)}, version=-1)
            elif latest is not None and latest[0] >= batch_id:
                # Versions only grow, so this batch was committed before a restart.
                return
            attempt = store.begin(batch_id)
            write_marks(attempt, change_marks(batch.distinct()))
            b = Batch(t, store, attempt.read("shelf_marks", MARKS_DDL), batch_id)
            if self.table:
                attempt.write(self.table, self.delta(b))
            attempt.commit(appended=set(attempt.written))
            if (batch_id + 1) % self.compact_every == 0:
                self.compact(store)

        return apply

    def compact(self, store: TableStore) -> None:
        """Fold all runs into a new base: the last mark per key, and the derived result."""
        marks = store.read("shelf_marks", MARKS_DDL)
        if marks is None:
            return
        attempt = store.begin(store.latest()[0])
        write_marks(attempt, last_changes(marks))
        if self.table:
            attempt.write(self.table, self.compacted(store.read(self.table, self.ddl) or _empty(store.spark, self.ddl)))
        attempt.commit()

    def compacted(self, runs: DataFrame) -> DataFrame:
        return COMPACTIONS[self.table](runs)

    def run(self, spark: SparkSession, source: "str | Tables", store: "TableStore | str | None" = None,
            checkpoint: str | None = None, changes: DataFrame | None = None,
            max_files_per_trigger: int | None = None, available_now: bool = True,
            processing_time: str | None = None):
        """Start the stream; with ``available_now`` it processes what exists and stops.

        ``changes`` may be any streaming DataFrame of change rows; by default the change log
        under ``source`` is streamed. Returns (store, streaming query).
        """
        t = tables(spark, source)
        if store is None or checkpoint is None:
            run_dir = new_run_dir(spark, self.name)
            store = store if store is not None else f"{run_dir}/tables"
            checkpoint = checkpoint if checkpoint is not None else f"{run_dir}/checkpoint"
        st = store if isinstance(store, TableStore) else TableStore(spark, store)
        if changes is None:
            if t.root is None:
                raise ValueError("a streaming source of changes is needed when tables were given as frames")
            changes = read_change_stream(spark, t.root, max_files_per_trigger)
        writer = (changes.writeStream.foreachBatch(self.handler(t, st))
                  .option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return st, writer.start()

    def result(self, store: TableStore) -> DataFrame | None:
        """The job's output over everything committed so far (None before the first batch)."""
        stored = store.read(self.table or "shelf_marks", self.ddl or MARKS_DDL)
        return None if stored is None else self.view(stored)


# ---------------------------------------------------------------------------------------------
# Read counts: additive deltas per book.


def _read_deltas(b: Batch) -> DataFrame:
    """Per isbn, read-shelf entries present after the batch minus those present before it."""
    keys = b.marks.filter(F.col("shelf") == F.lit(READ_SHELF)).select(*SHELF_KEY).distinct()

    def present(last: DataFrame, sign: int) -> DataFrame:
        return last.filter(~F.col("deleted")).select("isbn", F.lit(sign).cast("bigint").alias("delta"))

    both = present(b.last_after(keys), 1).unionByName(present(b.last_before(keys), -1))
    return both.groupBy("isbn").agg(F.sum("delta").alias("delta")).filter(F.col("delta") != 0)


def _read_counts_view(deltas: DataFrame) -> DataFrame:
    return (deltas.groupBy("isbn").agg(F.sum("delta").cast("bigint").alias("readers"))
            .filter(F.col("readers") > 0))


def _compact_read_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("isbn").agg(F.sum("delta").alias("delta")).filter(F.col("delta") != 0)


# ---------------------------------------------------------------------------------------------
# Progress: all rows of a touched owner are replaced by the batch's version.


def _touched_owners(b: Batch) -> DataFrame:
    return (b.marks.filter(F.col("shelf") == F.lit(READ_SHELF)).select("eid").distinct()
            .join(b.t.bookcases.select("eid", "uid"), "eid").select("uid").distinct())


def _progress_delta(b: Batch) -> DataFrame:
    """Fresh progress of the touched owners, plus one marker row per owner (did null)."""
    owners = _touched_owners(b)
    fresh = progress_from(enrolment_windows(b.t).join(owners, "uid", "left_semi"), b.owner_reads(owners))
    version = F.lit(b.version).cast("bigint")
    markers = owners.select("uid", version.alias("version"), F.lit(None).cast("bigint").alias("did"),
                            F.lit(None).cast("bigint").alias("achieved"))
    rows = fresh.select("uid", version.alias("version"), "did", F.col("achieved").cast("bigint"))
    return markers.unionByName(rows)


def _latest_per_owner(rows: DataFrame) -> DataFrame:
    newest = Window.partitionBy("uid")
    return (rows.withColumn("_newest", F.max("version").over(newest))
            .filter(F.col("version") == F.col("_newest")).drop("_newest"))


def _progress_view(rows: DataFrame) -> DataFrame:
    return (_latest_per_owner(rows).filter(F.col("did").isNotNull())
            .select("did", "uid", "achieved"))


def _compact_progress(rows: DataFrame) -> DataFrame:
    return _latest_per_owner(rows).filter(F.col("did").isNotNull())


# ---------------------------------------------------------------------------------------------
# Completions: the completion rule once per batch, upserted per (did, uid).


def _initial_completions(t: Tables) -> DataFrame:
    return stored_completions(t).select("did", "uid", F.lit(-1).cast("bigint").alias("version"), "achieved")


def _completion_delta(b: Batch) -> DataFrame:
    owners = b.firing_owners()
    fresh = completions_from(
        progress_from(enrolment_windows(b.t).join(owners, "uid", "left_semi"), b.owner_reads(owners)),
        b.t.challenges)
    return fresh.select("did", "uid", F.lit(b.version).cast("bigint").alias("version"), "achieved")


def _latest_completion(rows: DataFrame) -> DataFrame:
    return rows.groupBy("did", "uid").agg(F.max("version").alias("version"),
                                         F.max_by("achieved", "version").alias("achieved"))


def _completions_view(rows: DataFrame) -> DataFrame:
    return _latest_completion(rows).select("did", "uid", F.col("achieved").cast("int"))


COMPACTIONS = {
    "read_deltas": _compact_read_deltas,
    "progress_rows": _compact_progress,
    "completion_rows": lambda rows: _latest_completion(rows).select("did", "uid", "version", "achieved"),
}

SHELF_STATE_JOB = ShelfChangeJob("shelf_state", None, None, None, lambda marks: entries_of(last_changes(marks)))
READ_COUNTS_JOB = ShelfChangeJob("read_counts", "read_deltas", READ_DELTAS_DDL, _read_deltas, _read_counts_view)
PROGRESS_JOB = ShelfChangeJob("challenge_progress", "progress_rows", PROGRESS_ROWS_DDL, _progress_delta,
                              _progress_view)
COMPLETIONS_JOB = ShelfChangeJob("completions", "completion_rows", COMPLETION_ROWS_DDL, _completion_delta,
                                 _completions_view, initial=_initial_completions)


def _run_to_end(job: ShelfChangeJob, spark: SparkSession, source, store, checkpoint,
                max_files_per_trigger) -> DataFrame:
    st, query = job.run(spark, source, store, checkpoint, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    out = job.result(st)
    if out is None:
        t = tables(spark, source)
        base = job.initial(t) if job.initial else _empty(spark, job.ddl or MARKS_DDL)
        return job.view(base)
    return out


def stream_shelf_state(spark: SparkSession, source: "str | Tables", store=None, checkpoint=None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the shelf state from the change stream; returns the state once the input is consumed."""
    return _run_to_end(SHELF_STATE_JOB, spark, source, store, checkpoint, max_files_per_trigger)


def stream_read_counts(spark: SparkSession, source: "str | Tables", store=None, checkpoint=None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain per-book counts of bookcases holding it on the read shelf from the change stream."""
    return _run_to_end(READ_COUNTS_JOB, spark, source, store, checkpoint, max_files_per_trigger)


def stream_challenge_progress(spark: SparkSession, source: "str | Tables", store=None, checkpoint=None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain per-enrolment reading progress from the change stream, touched owners only."""
    return _run_to_end(PROGRESS_JOB, spark, source, store, checkpoint, max_files_per_trigger)


def stream_completions(spark: SparkSession, source: "str | Tables", store=None, checkpoint=None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep completions current from the change stream, one statement per micro-batch."""
    return _run_to_end(COMPLETIONS_JOB, spark, source, store, checkpoint, max_files_per_trigger)


STREAM_READ_COUNTS_SQL = """
SELECT isbn, count(DISTINCT eid) AS readers FROM (
  SELECT *, row_number() OVER (PARTITION BY eid, isbn, shelf ORDER BY seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM shelf_changes)
) WHERE rn = 1 AND op <> 'delete' AND shelf = 'Lidos'
GROUP BY isbn
"""
