"""Caller-supplied SQL with bound parameters over the tables of one snapshot."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators.shelves import state
from shelfspark.schemas import TABLE_NAMES
from shelfspark.sources.tables import Tables, tables

# The default statement: buyers of more than :more_than books, with their purchases.
DEFAULT_SQL = """
SELECT u.uid, u.name, count(DISTINCT p.tid) AS purchases, sum(p.quantity) AS books
FROM users u JOIN purchase_items p ON p.uid = u.uid
GROUP BY u.uid, u.name
HAVING sum(p.quantity) > :more_than
"""
DEFAULT_ARGS = {"more_than": 2}


def register_views(spark: SparkSession, source: "str | Tables") -> Tables:
    """Register the raw tables, and the derived ``shelf_state``, as temporary views."""
    t = tables(spark, source)
    for name in TABLE_NAMES:
        t.table(name).createOrReplaceTempView(name)
    state(t).createOrReplaceTempView("shelf_state")
    return t


def run_sql(spark: SparkSession, source: "str | Tables", sql: str = DEFAULT_SQL,
            args: "dict[str, Any] | list | None" = None) -> DataFrame:
    """Run ``sql`` with named (``:name``) or positional (``?``) parameters bound from ``args``.

    Parameters are bound as literals by Spark's parser, never spliced into the text. Views are
    registered per session, so the statement sees the snapshot given here.
    """
    register_views(spark, source)
    if args is None and sql is DEFAULT_SQL:
        args = DEFAULT_ARGS
    return spark.sql(sql, args=args)


RUN_SQL_SQL = """
SELECT u.uid, u.name, count(DISTINCT p.tid) AS purchases, sum(p.quantity) AS books
FROM users u JOIN purchase_items p ON p.uid = u.uid
GROUP BY u.uid, u.name
HAVING sum(p.quantity) > 2
"""
