"""Reading transaction files and writing result tables.

Reads take the files' own schema (Parquet, ORC, JSON, CSV or Avro).  Writes
are CSV with a header, readable back to the same typed rows: quotes inside
text are doubled, NULL is an empty unquoted field, dates are ``YYYY-MM-DD``
and timestamps keep their microseconds.  Writers run in parallel, one file
per task, unless a single file is asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # The writer trims spaces by default, which would change ids such as 'GUEST '.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: How text files are read so that NULL and empty text, line breaks and microseconds survive.
TEXT_OPTIONS = {
    # Only an unquoted empty field is NULL; a quoted empty field is empty text.
    # The reader reports unquoted empty fields as its null marker, so the marker
    # must differ from the empty text that quoted fields give.
    "csv": {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "nullValue": "\u0000"},
    "json": {"mode": "FAILFAST", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"},
}


def read_transactions(
    spark: SparkSession, path: str | list[str], fmt: str = "parquet", schema: StructType | str | None = None, **options: str
) -> DataFrame:
    """Read transaction files with their own schema, or with ``schema``.

    CSV files have a header; without a schema the types of CSV and JSON are
    inferred.  A value that does not fit its type stops the read.  For Avro, files without the ``.avro`` extension are skipped (as the Avro
    input format does by default), and the built-in reader is found by class
    name when the short name is not registered.
    """
    fmt = fmt.lower()
    if fmt == "avro":
        opts = {"pathGlobFilter": "*.avro", **options}
        try:
            return spark.read.format("avro").options(**opts).load(path)
        except Exception:
            return spark.read.format(AVRO_CLASS).options(**opts).load(path)
    reader = spark.read.format(fmt).options(**{**TEXT_OPTIONS.get(fmt, {}), **options})
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt == "csv":
        reader = reader.option("inferSchema", options.get("inferSchema", "true"))
    return reader.load(path)


def read_archives(spark: SparkSession, archives: dict[str, str | list[str]], schema: StructType | str) -> DataFrame:
    """All rows of archives kept in different formats, ``{format: path}``, with the same columns and types."""
    parts = [read_transactions(spark, path, fmt, schema=schema) for fmt, path in archives.items()]
    return reduce(DataFrame.unionByName, parts)


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Avro files, finding the built-in writer by class name when needed."""
    try:
        df.write.format("avro").mode(mode).save(path)
    except Exception:
        df.write.format(AVRO_CLASS).mode(mode).save(path)


def write_csv(df: DataFrame, path: str, mode: str = "append", single_file: bool = False, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as CSV with a header line.

    ``single_file`` shuffles the rows into one writer task (the upstream plan
    stays parallel); by default every task writes its own part file.  With
    ``partition_by``, each value of those columns gets a folder of its own.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).partitionBy(*partition_by).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` back into typed rows."""
    return spark.read.schema(schema).options(**TEXT_OPTIONS["csv"]).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    """Write a Parquet table; with ``partition_by``, overwrite replaces only the partitions written."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
