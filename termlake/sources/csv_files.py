"""Headered CSV exports: write a table as CSV and read CSV back, columns bound by name.

The dialect keeps text exact: fields are quoted with ``"`` and a quote inside a field is
doubled, fields may span lines, and outer spaces are neither trimmed on write nor on read.
A null is written as an empty field.

Spark's CSV reader binds columns by position, so a file whose header lists the columns in
another order would swap values. :func:`read_records` therefore looks at each file's first line
and gives every cell to the column that the file's own header names; all files are read in one
native scan. Files whose fields span lines can't be split, so parallelism comes from the number
of files; each is read as a stream, whatever its size.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from termlake.columns import q
from termlake.functions.nulls import NULL_TOKENS
from termlake.operators.schema import ColumnSpec, typed_cell

# Writer and reader options of the export dialect.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

# Files whose first lines are read at the same time.
_HEADERS_AT_ONCE = 16


def export_text(df: DataFrame) -> DataFrame:
    """Every column as its export text: booleans ``True``/``False``, the rest as Spark
    writes them (timestamps ISO-8601 with an offset, integers plain decimals)."""
    out = []
    for f in df.schema.fields:
        c = q(f.name)
        if f.dataType.typeName() == "boolean":
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        out.append(c.alias(f.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as headered CSV files under ``path`` (a new folder by default)."""
    export_text(df).write.mode(mode).options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read headered CSV with every cell as text, taking the header of each file as given
    (positional); empty fields are null."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (
        spark.read.options(**READ_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )


def file_headers(spark: SparkSession, path: str | Sequence[str]) -> dict[str, list[str]]:
    """The column names in the first line of each file under ``path``, plain or compressed.

    Only that line is read. Files without a line are left out.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("_metadata.file_path")
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()

    def header(file: str) -> list[str]:
        place = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        stream = place.getFileSystem(conf).open(place)
        try:
            codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(place)
            text = codec.createInputStream(stream) if codec else stream
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
        finally:
            stream.close()
        return next(csv.reader([line.removeprefix("\ufeff")]), []) if line else []

    files = [row["file_path"] for row in listed.collect()]  # names alone
    with ThreadPoolExecutor(_HEADERS_AT_ONCE) as pool:
        return {file: names for file, names in zip(files, pool.map(header, files)) if names}


def read_records(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """The records of the CSV files under ``path``, plain or compressed, as text.

    Each column of ``columns`` is bound by the name in the file's own header, where dots count
    as underscores; one that the file lacks is null, as is an empty field. ``file`` and
    ``record`` keep the order of arrival: the file's path, and a number that grows within it.
    A file without a ``required`` column stops the job. An empty file has no records.
    """
    headers = file_headers(spark, path)
    rows = []
    for file, names in headers.items():
        place = {name.replace(".", "_"): i for i, name in enumerate(names)} | {name: i for i, name in enumerate(names)}
        if lacking := [c for c in required if c not in place]:
            raise ValueError(f"{file} has no column {', '.join(lacking)}")
        rows.append((file, [place.get(c, -1) for c in columns]))
    places = spark.createDataFrame(rows, "file string, place array<int>")
    if not rows:
        return places.select(*[F.lit(None).cast("string").alias(c) for c in columns], "file", F.lit(0).cast("bigint").alias("record"))
    cells = [f"cell{i}" for i in range(max(map(len, headers.values())))]
    scan = (
        spark.read.options(**READ_OPTIONS)
        .options(header="true", lineSep="\n", recursiveFileLookup="true")
        .schema(", ".join(f"{c} string" for c in cells))
        .csv(path)
    )
    read = scan.select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("record"))
    found = [F.get("cells", F.get("place", F.lit(i))) for i in range(len(columns))]
    return read.join(places, "file").select(*[F.when(v != "", v).alias(c) for c, v in zip(columns, found)], "file", "record")


def read_csv_by_name(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read headered CSV files, plain or compressed, as text, binding each wanted column by its
    header name; a column absent from a file is null for that file's rows."""
    return read_records(spark, path, columns).select(*[q(c) for c in columns])


def read_typed_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[ColumnSpec],
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read headered CSV files typed by ``columns``, bound by header name.

    A cell equal to a null token is null; a cell failing its declared type is null.
    """
    text = read_csv_by_name(spark, path, [c.name for c in columns])
    return text.select(
        *[typed_cell(q(c.name), c.spark_type, tokens)[0].cast(c.spark_type).alias(c.name) for c in columns]
    )
