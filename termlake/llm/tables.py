"""Small helpers that the operators share: written intermediate tables and column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.workspace import new_run_dir


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the session's shared folder and read back.

    This cuts the lineage, so a lost executor costs no more than the step at hand, and tells
    Spark the table's true size when it picks a join. The step's shuffle files go with it:
    otherwise those of all steps would lie on the executors' disks until the job's end.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, label)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def column(name: str) -> Column:
    """A column by its exact name, which may hold dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(columns: list[str], base: str) -> str:
    """``base``, with underscores in front until no column has that name."""
    taken = {c.lower() for c in columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def with_new_text(docs: DataFrame, text: str, new: str) -> DataFrame:
    """``docs`` with ``text`` taken from the column ``new`` where that isn't null, and the
    text's length in ``n_chars``, if there is such a column, brought up to date."""
    changed = column(new).isNotNull()
    columns = {text: F.coalesce(column(new), column(text))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(changed, F.length(column(new))).otherwise(column("n_chars"))
    return docs.withColumns(columns)
