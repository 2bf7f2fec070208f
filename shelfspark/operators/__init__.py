"""Queries over the raw tables: each ``query(spark, source, **params) -> DataFrame``."""
