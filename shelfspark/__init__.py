"""shelfspark: reports, lookups and maintained tables for a social reading platform, on Spark.

Every query is a function ``query(spark, source, **params) -> DataFrame`` where ``source`` is the
folder holding the raw Parquet tables or an already loaded :class:`shelfspark.sources.Tables`.
"""

from shelfspark.sources.tables import Tables, tables

__all__ = ["Tables", "tables"]
