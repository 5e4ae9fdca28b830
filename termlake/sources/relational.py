"""Relational sources: a table read with a column list, a predicate and optional distinct.

The source is a table name in the session catalog, or a JDBC URL with a table. Through
JDBC the column list and the predicate reach the database (they show as the scan's
``PushedFilters``); the distinct runs in Spark as a partial and a final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_relational(
    spark: SparkSession,
    source: str,
    fields: Sequence[str],
    where: str | None = None,
    distinct: bool = False,
    jdbc_url: str | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``fields`` of table ``source`` where ``where`` holds, distinct if asked.

    With ``jdbc_url`` the table is read from that database (``properties`` carries the
    driver and credentials, and ``preferTimestampNTZ`` keeps dates unzoned); otherwise
    ``source`` names a catalog table or view.
    """
    if jdbc_url:
        opts = {"preferTimestampNTZ": "true", **(properties or {})}
        df = spark.read.options(**opts).jdbc(jdbc_url, source)
    else:
        df = spark.table(source)
    if where:
        df = df.where(F.expr(where))
    df = df.select(*fields)
    return df.distinct() if distinct else df
