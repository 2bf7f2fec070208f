"""Reading the raw tables from a relational database over JDBC.

Each table is read in ``num_partitions`` parallel range scans on its integer key. The key's
bounds come from one ``MIN``/``MAX`` query that the database answers from its index. Columns are
aligned to the declared schema. A missing column fails the read; a column whose JDBC type
differs is cast only when the cast is a widening (for example INTEGER to BIGINT) and fails
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.schemas import TABLE_NAMES, schema_of
from shelfspark.sources.tables import SchemaMismatch, Tables

# Integer key each table is range-partitioned on.
PARTITION_KEYS = {
    "users": "uid", "clubs": "gid", "challenges": "did", "memberships": "uid", "posts": "pid",
    "votes": "option_id", "follows": "followed_uid", "bookcases": "eid", "enrolments": "uid",
    "purchase_items": "tid", "shelf_changes": "seq",
}

_WIDENINGS = {
    (T.IntegerType(), T.LongType()), (T.ShortType(), T.IntegerType()), (T.ShortType(), T.LongType()),
    (T.ByteType(), T.IntegerType()), (T.ByteType(), T.LongType()), (T.FloatType(), T.DoubleType()),
}


def _bounds(spark: SparkSession, url: str, table: str, key: str, options: dict[str, str]):
    reader = spark.read.format("jdbc").option("url", url).option(
        "query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
    for k, v in options.items():
        reader = reader.option(k, v)
    row = reader.load().first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def align(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in order, widening integer types where needed."""
    declared = schema_of(name)
    have = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        got = have.get(field.name.lower())
        if got is None:
            raise SchemaMismatch(f"table {name}: column {field.name} is missing")
        if got.dataType == field.dataType:
            cols.append(F.col(got.name).alias(field.name))
        elif (got.dataType, field.dataType) in _WIDENINGS or (
                isinstance(got.dataType, T.DecimalType) and got.dataType.scale == 0
                and isinstance(field.dataType, T.LongType) and got.dataType.precision <= 18):
            cols.append(F.col(got.name).cast(field.dataType).alias(field.name))
        else:
            raise SchemaMismatch(
                f"table {name}: column {field.name} is {got.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return df.select(*cols)


def read_jdbc_table(spark: SparkSession, url: str, name: str, table: str | None = None,
                    num_partitions: int = 1, options: dict[str, str] | None = None) -> DataFrame:
    """One raw table from a database, range-partitioned on its key when ``num_partitions`` > 1."""
    options = dict(options or {})
    table = table or name
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in options.items():
        reader = reader.option(k, v)
    key = PARTITION_KEYS.get(name)
    if key and num_partitions > 1:
        lo, hi = _bounds(spark, url, table, key, options)
        if lo is not None and hi is not None and hi > lo:
            reader = (reader.option("partitionColumn", key).option("lowerBound", str(lo))
                      .option("upperBound", str(hi)).option("numPartitions", str(num_partitions)))
    return align(reader.load(), name)


def jdbc_tables(spark: SparkSession, url: str, names: list[str] | None = None,
                num_partitions: int = 1, options: dict[str, str] | None = None,
                table_names: dict[str, str] | None = None) -> Tables:
    """A :class:`Tables` whose tables are read from a database.

    ``table_names`` maps our table names to the database's when they differ. List columns
    (books.genres, books.author_uids, posts.club_ids, posts.option_ids) need a database with array
    types; tables that lack them work everywhere.
    """
    table_names = table_names or {}
    frames = {n: read_jdbc_table(spark, url, n, table_names.get(n), num_partitions, options)
              for n in (names or TABLE_NAMES)}
    return Tables.of(spark, **frames)
