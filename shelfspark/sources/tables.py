"""The raw tables of one snapshot, read with their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.schemas import TABLE_NAMES, schema_of


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def _read_parquet(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read ``root/name.parquet`` (a file or a folder of files), else ``root/name``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(f"{root}/{name}.parquet")
    except AnalysisException as first:
        try:
            return reader.parquet(f"{root}/{name}")
        except AnalysisException:
            raise first from None


def stored_columns(spark: SparkSession, file: str) -> set[str]:
    """The column names in one Parquet file's footer."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        return {field.getName() for field in reader.getFileMetaData().getSchema().getFields()}
    finally:
        reader.close()


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail unless every file of the table has exactly the declared columns and types.

    The footers of all files are merged in a distributed job, which shows columns too many and types
    that differ. A column that some file lacks does not show there, so the names in each footer are
    compared as well.
    """
    declared = schema_of(name)
    merged = _read_parquet_merged(spark, root, name)
    want = [(f.name, f.dataType) for f in declared.fields]
    have = [(f.name, f.dataType) for f in merged.schema.fields]
    if sorted(want, key=lambda x: x[0]) != sorted(have, key=lambda x: x[0]):
        raise SchemaMismatch(
            f"table {name}: stored schema {merged.schema.simpleString()} differs from declared "
            f"{declared.simpleString()}"
        )
    files = merged.inputFiles()
    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, columns in zip(files, pool.map(lambda f: stored_columns(spark, f), files)):
            if missing := set(declared.names) - columns:
                raise SchemaMismatch(f"table {name}: {file} lacks {', '.join(sorted(missing))}")


def _read_parquet_merged(spark: SparkSession, root: str, name: str) -> DataFrame:
    reader = spark.read.option("mergeSchema", "true")
    try:
        return reader.parquet(f"{root}/{name}.parquet")
    except AnalysisException as first:
        try:
            return reader.parquet(f"{root}/{name}")
        except AnalysisException:
            raise first from None


class Tables:
    """Lazily read raw tables of one snapshot.

    ``Tables(spark, root)`` reads ``root/<table>.parquet``; ``Tables.of(spark, users=df, ...)``
    wraps DataFrames built elsewhere (tests, streams, other stores). Each table is read once per
    object, with its declared schema, so filters and column pruning reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, strict: bool = False,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.strict = strict
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[str, DataFrame] = {}
        self._preset: set[str] = set()

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames=frames)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy in which the given tables are replaced."""
        other = Tables(self.spark, self.root, self.strict, {**self._frames, **frames})
        return other

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            if self.strict:
                check_schema(self.spark, self.root, name)
            self._frames[name] = _read_parquet(self.spark, self.root, name, schema_of(name))
        return self._frames[name]

    def derived(self, key: str, build) -> DataFrame:
        """Memoise a DataFrame derived from these tables (e.g. the shelf state)."""
        if key not in self._derived:
            self._derived[key] = build(self)
        return self._derived[key]

    def preset(self, **derived: DataFrame) -> "Tables":
        """Supply derived tables instead of building them, e.g. ``shelf_state=`` a maintained one.

        Lookups and reports on a preset shelf state read that table instead of aggregating the
        whole change log. Known keys: ``shelf_state`` (eid, isbn, shelf, added_on),
        ``user_stats``, ``challenge_progress`` and ``completions`` (both did, uid, achieved).
        """
        self._derived.update(derived)
        self._preset.update(derived)
        return self

    def is_preset(self, key: str) -> bool:
        """Whether a derived table was supplied by :meth:`preset`."""
        return key in self._preset

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)


def tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept a snapshot folder or an already built :class:`Tables`."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, source)


# Canonical row text: nulls written out, timestamps to the microsecond in UTC.
_CANONICAL_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                   "timeZone": "UTC"}


def row_json(df: DataFrame) -> Column:
    """The whole row as canonical JSON."""
    return F.to_json(F.struct(*df.columns), _CANONICAL_JSON)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of the row's canonical JSON: equal rows share it, distinct rows differ."""
    return F.sha2(row_json(df), 256)


def load_tables(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Read every raw table with its declared schema; report rows and distinct rows per table.

    For a folder, every file's schema is checked against the declaration first and a mismatch
    raises :class:`SchemaMismatch`. Each table is counted in one pass: rows are grouped on the
    SHA-256 digest of a canonical encoding of the whole row (JSON with explicit nulls,
    microsecond timestamps and arrays in order), so the shuffle carries 32 bytes per row instead
    of the row itself (post bodies run to thousands of characters). The group sizes sum to
    ``rows`` and the number of groups is ``distinct_rows``.
    """
    if isinstance(source, Tables):
        t = source
    else:
        t = Tables(spark, source, strict=True)
    parts = []
    for name in TABLE_NAMES:
        df = t.table(name)
        counted = (
            df.groupBy(row_digest(df).alias("digest")).count()
            .agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(name).alias("table"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.col("distinct_rows").cast("bigint"))
        )
        parts.append(counted)
    return reduce(DataFrame.unionByName, parts)


# Reference answer for ``load_tables`` in DuckDB, over views named after the tables.
LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", (SELECT count(*) FROM {name}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows"
    for name in TABLE_NAMES
)
