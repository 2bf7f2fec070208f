"""Jobs that compute a table and publish it, alone or with others, as one new version.

Every job takes a ``store``: a :class:`TableStore` or its root folder. Without one, the job
writes into a fresh folder below the session's ``spark.checkpoint.dir``. Jobs return the
published table read back from the store, so callers see exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import challenges, community, quality, shelves
from shelfspark.operators.completions import refresh_completions
from shelfspark.session import new_run_dir
from shelfspark.sources.store import TableStore
from shelfspark.sources.tables import Tables, tables


def open_store(spark: SparkSession, store: "TableStore | str | None", job: str) -> TableStore:
    """The given store, a store at the given folder, or a fresh one for this run."""
    if isinstance(store, TableStore):
        return store
    return TableStore(spark, store if store else new_run_dir(spark, job))


def publish_shelf_state(spark: SparkSession, source: "str | Tables",
                        store: "TableStore | str | None" = None) -> DataFrame:
    """Rebuild the shelf state from the change log (repeats dropped) and publish it."""
    st = open_store(spark, store, "shelf_state")
    st.publish({"shelf_state": shelves.shelf_state(spark, source)})
    return st.read("shelf_state")


def publish_compacted_log(spark: SparkSession, source: "str | Tables",
                          store: "TableStore | str | None" = None) -> DataFrame:
    """Write the compacted change log as a new version; the original log is only read."""
    st = open_store(spark, store, "compact_shelf_changes")
    st.publish({"shelf_changes": shelves.compact_shelf_changes(spark, source)})
    return st.read("shelf_changes")


def publish_user_stats(spark: SparkSession, source: "str | Tables",
                       store: "TableStore | str | None" = None) -> DataFrame:
    """Write the user_stats table the reports read."""
    st = open_store(spark, store, "user_stats")
    st.publish({"user_stats": community.user_stats(spark, source)})
    return st.read("user_stats")


def publish_upserted_completions(spark: SparkSession, source: "str | Tables",
                                 store: "TableStore | str | None" = None) -> DataFrame:
    """Merge fresh completions into the stored ones and publish the result as a new version.

    Rerunning with the same inputs publishes the same rows again; the merge is idempotent.
    """
    st = open_store(spark, store, "upsert_completions")
    st.publish({"completions": challenges.upsert_completions(spark, source)})
    return st.read("completions")


def publish_refreshed_completions(spark: SparkSession, source: "str | Tables",
                                  store: "TableStore | str | None" = None) -> DataFrame:
    """Replay the change log with the completion rule; publish shelf state and completions together."""
    t = tables(spark, source)
    st = open_store(spark, store, "refresh_completions")
    st.publish({"shelf_state": shelves.shelf_state(spark, t),
                "completions": refresh_completions(spark, t)})
    return st.read("completions")


def _quarantine(spark: SparkSession, checked: DataFrame, rejected_cols: list[str],
                store: "TableStore | str | None", job: str) -> DataFrame:
    """Write checked rows once, laid out as status=accepted and status=rejected folders.

    Accepted rows are passed on from the accepted folder; the rejected folder is the quarantine,
    with each row's reason. Returns the rejected rows, read by partition pruning.
    """
    st = open_store(spark, store, job)
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    st.publish({"rows": checked.withColumn("status", status)}, partition_by={"rows": ["status"]})
    return st.read("rows").filter(F.col("status") == F.lit("rejected")).select(*rejected_cols)


def quarantine_shelf_rows(spark: SparkSession, source: "str | Tables",
                          store: "TableStore | str | None" = None) -> DataFrame:
    """Split shelf changes into accepted rows and rejected (seq, reason) inserts and updates.

    Deletes pass unchecked: without them, a state built from the accepted rows would bring deleted
    entries back.
    """
    t = tables(spark, source)
    columns = ["seq", "op", "eid", "isbn", "shelf", "added_on", "changed_at", "reason"]
    deletes = (t.shelf_changes.filter(F.col("op") == F.lit("delete")).distinct()
               .withColumn("reason", F.lit(None).cast("string")))
    checked = quality.shelf_row_checks(t).select(*columns).unionByName(deletes.select(*columns))
    return _quarantine(spark, checked, ["seq", "reason"], store, "reject_shelf_rows")


def quarantine_purchase_lines(spark: SparkSession, source: "str | Tables",
                              store: "TableStore | str | None" = None) -> DataFrame:
    """Split distinct purchase lines into accepted lines and rejected (tid, isbn, quantity, reason)."""
    checked = quality.purchase_line_checks(tables(spark, source)).select(
        "tid", "uid", "isbn", "quantity", "unit_price_cents", "purchased_at", "reason")
    return _quarantine(spark, checked, ["tid", "isbn", "quantity", "reason"], store,
                       "reject_purchase_lines")


def quarantine_votes(spark: SparkSession, source: "str | Tables",
                     store: "TableStore | str | None" = None) -> DataFrame:
    """Split distinct votes into accepted votes and rejected (uid, option_id, reason)."""
    checked = quality.vote_checks(tables(spark, source)).select("uid", "option_id", "voted_at", "reason")
    return _quarantine(spark, checked, ["uid", "option_id", "reason"], store, "reject_votes")


def publish_reference_report(spark: SparkSession, source: "str | Tables",
                             store: "TableStore | str | None" = None) -> DataFrame:
    """Write the per-reference violation counts, and the offending rows, whole and with the value that
    points at nothing, in a quarantine laid out as one folder per reference (table=.../column=...)."""
    t = tables(spark, source)
    st = open_store(spark, store, "validate_references")
    # One folder per reference: each of the searches for its rows reads only its own values, whose size is known.
    path = new_run_dir(spark, "dangling_values")
    quality.dangling_references(t).write.partitionBy("table", "column").parquet(path)
    dangling = spark.read.schema("value STRING, occurrences BIGINT, table STRING, column STRING").parquet(path)
    st.publish({
        "violations": quality.reference_counts(spark, dangling),
        "quarantine": quality.dangling_rows(t, dangling),
    }, parallelism=2, partition_by={"quarantine": ["table", "column"]})
    return st.read("violations")
