"""File sources and sinks: CSV, multi-line JSON and Parquet, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.json import json_object
from stratus.operators.predicates import json_entries

CORRUPT = "_corrupt_record"
# Wall-clock values keep their microseconds in text files.
NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
NTZ_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TS_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"
TS_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

# RFC 4180 style: quotes inside a quoted value are doubled.
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             **options) -> DataFrame:
    """Read CSV with a header; typed by ``schema``, or inferred only when none is given.

    Column names may contain spaces and quoted values line breaks; spaces around a value
    belong to it.  An unquoted empty field reads as NULL and a
    quoted empty field as empty text, so NULL and '' survive a round trip.
    """
    # An unquoted empty field is NULL; with no text standing for NULL, a quoted empty
    # field ("") stays empty text.
    reader = (spark.read.options(**_CSV_OPTIONS).option("nullValue", "\u0000").option("multiLine", "true")
              .option("timestampNTZFormat", NTZ_FORMAT))
    reader = reader.option("timestampFormat", TS_FORMAT).options(**options)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_export(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header, comma delimiter and quoting where needed.

    The output is a folder of part files; when ``df`` is sorted, part order follows it.
    """
    (df.write.mode(mode).options(**_CSV_OPTIONS)
     .option("timestampNTZFormat", NTZ_WRITE_FORMAT).option("timestampFormat", TS_WRITE_FORMAT)
     .csv(path))


def json_scan(spark: SparkSession, path: str, schema: T.StructType,
              multi_line: bool = True) -> DataFrame:
    """Read JSON documents (one array or object per file) with a schema.

    Malformed input is kept in a ``_corrupt_record`` column instead of failing;
    files are read in parallel.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.schema(full).option("multiLine", str(multi_line).lower())
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).json(path))


def keyed_json_scan(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Files that each hold one JSON object keyed by record name: (records, invalid files).

    Records have file_name, record_key and the fields of ``schema``, NULL where absent or of
    another type; the keys need not be known.  A file that is not exactly one JSON object
    gives no records and is listed by name with its text.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))
    records = json_entries(files, "text", schema, "record_key").select("file_name", "record_key", "entry.*")
    return records, files.where(json_object("text").isNull())


def parquet_roundtrip(df: DataFrame, path: str, sort_within: list[str] | None = None) -> DataFrame:
    """Write Parquet (optionally sorted within files for min/max skipping) and read it back."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, by: str, mode: str = "append",
                      dynamic_overwrite: bool = False) -> None:
    """Write ``df`` partitioned by column ``by`` with few, large files per partition value.

    Rows are range-partitioned on ``by`` and then a hash of the row, so each task holds a
    contiguous run of values and writes to only a few partition folders (instead of every
    task writing a small file into every folder), while a value with many rows is cut
    into several ranges and written by several tasks.
    """
    writer = df.repartitionByRange(by, F.xxhash64(*df.columns)).write.mode(mode)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(by).parquet(path)
