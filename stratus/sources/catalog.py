"""Catalog access: register a schema's tables, discover them, load and bulk-write tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ensure_tables(spark: SparkSession, database: str, schemas: Mapping[str, T.StructType],
                  root: str, location: str | None = None) -> None:
    """Create the database and its external Parquet tables when they are missing.

    Tables point at ``<root>/<name>.parquet``; existing definitions are left alone.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    for name, schema in schemas.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", path=f"{root.rstrip('/')}/{name}.parquet",
                                      source="parquet", schema=schema)


def load_database(spark: SparkSession, database: str,
                  tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Discover a database's tables from the catalog and load each (name -> DataFrame)."""
    found = [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]
    wanted = [t for t in found if tables is None or t in tables]
    return {name: spark.table(f"`{database}`.`{name}`") for name in sorted(wanted)}


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              **options) -> DataFrame:
    """Load one database table over JDBC, split into ``partitions`` ranges of a numeric key."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count, as a single distributed job."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bulk_load(df: DataFrame, target: str, mode: str = "append", as_table: bool = False,
              partition_by: list[str] | None = None) -> None:
    """Load rows into a table (catalog name) or a Parquet folder, replacing or appending."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if as_table:
        writer.saveAsTable(target)
    else:
        writer.parquet(target)
