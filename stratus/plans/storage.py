"""File and storage jobs: the city catalog CSV, CSV-to-lake loading, log search,
storage footprint and codec comparison."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators import weather as w
from stratus.session import run_dir, prepare_session
from stratus.sources import files, footprint, logs
from stratus.sources.tables import read_table, table_path
from stratus.streaming.decode import utc_text_to_instant

LOG = logging.getLogger(__name__)

CATALOG_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType()),
    T.StructField("country", T.StringType())])

READINGS_CSV_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("utc_timestamp", T.StringType()),
    T.StructField("temp", T.DoubleType()), T.StructField("humidity", T.IntegerType())])

STORED_TABLES = ("city_list", "weather_polls", "weather_messages", "category", "film",
                 "film_category", "store", "inventory", "rental_customer", "rental", "payment",
                 "people")


def city_catalog(spark: SparkSession, root: str, country: str = "IN") -> DataFrame:
    """Flatten one country's cities from the nested city list into the fetchers' CSV catalog.

    The list is read with its explicit nested schema; the catalog is written as
    quoted CSV with a header and returned as read back.
    """
    prepare_session(spark)
    path = run_dir(spark, "city-catalog")
    files.csv_export(w.city_catalog(read_table(spark, root, "city_list"), country), path)
    return files.csv_scan(spark, path, CATALOG_SCHEMA)


def readings_csv_to_lake(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load raw readings CSV (text UTC timestamps), parse them strictly, write typed Parquet.

    A timestamp that does not parse fails the job rather than dropping the row.
    """
    prepare_session(spark)
    raw = files.csv_scan(spark, csv_path, READINGS_CSV_SCHEMA)
    parsed = utc_text_to_instant("utc_timestamp")
    checked = F.when(parsed.isNull() & F.col("utc_timestamp").isNotNull(),
                     F.raise_error(F.concat(F.lit("unparseable utc_timestamp: "),
                                            F.col("utc_timestamp")))).otherwise(parsed)
    typed = raw.select("city", checked.cast("timestamp").alias("utc_timestamp"), "temp", "humidity")
    typed = typed.select("city", "utc_timestamp", F.to_date("utc_timestamp").alias("day"),
                         "temp", "humidity")
    typed.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def find_log_errors(spark: SparkSession, log_paths, pattern: str = "ERROR") -> DataFrame:
    """Error lines of the fetcher's daily log files."""
    return logs.log_errors(spark, log_paths, pattern)


def keyed_people(spark: SparkSession, folder: str) -> DataFrame:
    """The people in JSON files keyed by record name; files that are no JSON object are logged."""
    prepare_session(spark)
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    records, invalid = files.keyed_json_scan(spark, folder, schema)
    for row in invalid.select("file_name").toLocalIterator():
        LOG.warning("not a JSON object: %s", row.file_name)
    return records


def table_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Rows, bytes and readable size of every stored table, largest first."""
    return footprint.table_footprint(spark, {t: table_path(root, t) for t in STORED_TABLES})


def codec_footprint(spark: SparkSession, root: str) -> DataFrame:
    """The weather topic stored under several codecs and writer versions, with sizes."""
    prepare_session(spark)
    msgs = read_table(spark, root, "weather_messages").sortWithinPartitions("partition", "offset")
    return footprint.codec_footprint(msgs, run_dir(spark, "codecs"))
