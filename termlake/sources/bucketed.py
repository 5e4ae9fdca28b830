"""Parquet folders bucketed by key, written and read by path.

Rows of one key lie in one bucket, so a later merge or join on the key needs no shuffle of the
table. Spark keeps a table's buckets in its catalog alone; the entry made here to write or read
a folder is dropped at once, and the folder stays.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def columns_ddl(df: DataFrame) -> str:
    """The columns of ``df`` as SQL, to read a folder with that may hold no file."""
    quoted = [(f.name.replace("`", "``"), f.dataType.simpleString()) for f in df.schema]
    return ", ".join(f"`{name}` {kind}" for name, kind in quoted)


def _entry() -> str:
    return f"bucketed_{uuid.uuid4().hex}"


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` to the new folder ``path``, one sorted file for each bucket that has rows.

    Rows must lie in as many partitions, by hash of the key; if not, each task writes a file of
    its own for every bucket, which is right but slow to read.
    """
    name = _entry()
    df.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")


@contextmanager
def bucketed_entry(spark: SparkSession, path: str, columns: str, key: str, buckets: int) -> Iterator[str]:
    """A catalog name for a bucketed folder, to read it or add rows to it. The name goes, the
    folder stays."""
    name, place = _entry(), path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def read_bucketed(spark: SparkSession, path: str, columns: str, key: str, buckets: int) -> DataFrame:
    """The rows of a folder that ``write_bucketed`` has written, with ``columns`` as SQL."""
    with bucketed_entry(spark, path, columns, key, buckets) as name:
        return spark.table(name)  # resolved here, so that the entry isn't needed any more
