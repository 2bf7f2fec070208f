"""A folder of table versions published atomically through a commit log.

Layout below ``root``::

    data/<table>/run=<version>-<attempt>/   Parquet files of one table of one version
    commits/                                Parquet commit log: version, attempt, tables, appended,
                                            committed_at

A version is written into a fresh attempt folder and becomes visible only when its commit row is
appended, which Spark's file committer makes all-or-nothing. Readers take the latest committed
version, so a failed or half-written run leaves the previous outputs readable, and a rerun of the
same version simply commits a new attempt. Nothing is ever deleted or overwritten.

A table can also grow by runs: a commit that lists it under ``appended`` adds its files to the
table instead of replacing it. Reading such a table returns its last full write plus every run
committed after it, so an incremental job writes only what a batch changed, and an occasional
full write (a compaction) starts a new base.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("attempt", T.StringType(), False),
    T.StructField("tables", T.ArrayType(T.StringType()), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("appended", T.ArrayType(T.StringType()), True),
])


class TableStore:
    """Versioned tables under one root folder (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        log = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits")
        if not log.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(log):
            return None
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")

    def latest(self) -> tuple[int, str, list[str]] | None:
        """(version, attempt, tables) of the newest commit, or None when nothing is published."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.orderBy(F.desc("version"), F.desc("committed_at")).select(
            "version", "attempt", "tables").first()
        return None if row is None else (row.version, row.attempt, list(row.tables))

    def has_version(self, version: int) -> bool:
        commits = self._commits()
        return commits is not None and not commits.filter(F.col("version") == version).isEmpty()

    def next_version(self) -> int:
        latest = self.latest()
        return 0 if latest is None else latest[0] + 1

    def begin(self, version: int | None = None) -> "Attempt":
        """Start writing a version; nothing is visible until :meth:`Attempt.commit`."""
        return Attempt(self, self.next_version() if version is None else version)

    def publish(self, frames: dict[str, DataFrame], version: int | None = None,
                parallelism: int = 1, appended: "set[str] | None" = None,
                partition_by: "dict[str, list[str]] | None" = None) -> int:
        """Write every frame under one new attempt, then commit them together.

        Frames named in ``appended`` are added to their table as runs; the others replace it.
        ``partition_by`` names columns a table is laid out by, one folder per value. With
        ``parallelism`` > 1 the frames are written by concurrent Spark jobs. Any failed write
        raises before the commit, so nothing of the attempt becomes visible.
        """
        attempt = self.begin(version)
        attempt.write_all(frames, parallelism, partition_by)
        return attempt.commit(appended)

    def paths(self, name: str) -> list[str]:
        """Folders holding ``name``: its last full write and the runs committed after it.

        The last full write is found by an aggregate over the commit log, so only that commit
        and the runs after it (bounded by the writer's compaction interval) reach the driver.
        """
        commits = self._commits()
        if commits is None:
            return []
        mine = (commits.filter(F.array_contains("tables", name))
                .withColumn("run", F.coalesce(F.array_contains("appended", name), F.lit(False)))
                .withColumn("at", F.struct("version", "committed_at")))
        base = mine.filter(~F.col("run")).agg(F.max("at").alias("at")).scalar()
        rows = (mine.filter(F.coalesce(F.col("at") >= base, F.lit(True))).orderBy("version", "committed_at")
                .select("attempt", "run").collect())
        picked: list[str] = []
        for row in rows:
            if row.run:
                picked.append(row.attempt)
            else:
                picked = [row.attempt]
        return [f"{self.root}/data/{name}/run={a}" for a in picked]

    def read(self, name: str, schema: str | T.StructType | None = None) -> DataFrame | None:
        """The table ``name`` as of the latest commit holding it, or None."""
        paths = self.paths(name)
        if not paths:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if len(paths) == 1:
            return reader.parquet(*paths)
        # Runs laid out by a column share this folder; without it Spark takes them for unrelated tables.
        return reader.option("basePath", f"{self.root}/data/{name}").parquet(*paths).drop("run")


class Attempt:
    """One attempt at writing a version: tables written so far, committed together at the end."""

    def __init__(self, store: TableStore, version: int):
        self.store = store
        self.version = version
        self.name = f"{version:012d}-{uuid.uuid4().hex}"
        self.written: list[str] = []

    def path(self, table: str) -> str:
        return f"{self.store.root}/data/{table}/run={self.name}"

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        self.written.append(table)

    def write_all(self, frames: dict[str, DataFrame], parallelism: int = 1,
                  partition_by: "dict[str, list[str]] | None" = None) -> None:
        """Write several tables, ``parallelism`` of them at a time."""
        layout = partition_by or {}
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(lambda item: self.write(*item, layout.get(item[0])), frames.items()))

    def read(self, table: str, schema: str | T.StructType | None = None) -> DataFrame:
        """A table written in this attempt, read back as a plain batch DataFrame."""
        reader = self.store.spark.read if schema is None else self.store.spark.read.schema(schema)
        return reader.parquet(self.path(table))

    def commit(self, appended: "set[str] | None" = None) -> int:
        """Make every table written in this attempt visible at once."""
        spark = self.store.spark
        names = lambda tables: F.array(*map(F.lit, sorted(tables))).cast("array<string>")
        commit = spark.range(0, 1, 1, 1).select(
            F.lit(self.version).cast("bigint").alias("version"), F.lit(self.name).alias("attempt"), names(self.written).alias("tables"),
            F.current_timestamp().alias("committed_at"), names(appended or ()).alias("appended"))
        commit.write.mode("append").parquet(f"{self.store.root}/commits")
        return self.version
