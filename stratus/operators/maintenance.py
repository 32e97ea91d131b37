"""Table maintenance on plain Parquet: insert-ignore, replace, upsert, defaults, versions.

The merge operators are pure functions from DataFrames to a DataFrame; the writers
around them (``plans``) stage results before replacing stored data, because a job
must not overwrite a path it is still reading.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators.keys import first_per_key


def _key_match(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def rows_to_insert(target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence,
                   not_null: Sequence[str] = ()) -> DataFrame:
    """Incoming rows that an insert-ignore would add: valid, first per key, key not stored yet."""
    valid = rows.dropna(subset=list(not_null)) if not_null else rows
    first = first_per_key(valid, key, order)
    return first.join(target.select(*key), list(key), "left_anti")


def insert_ignore(target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence,
                  not_null: Sequence[str] = ()) -> DataFrame:
    """First write wins: stored rows stay, new keys are added once (earliest by ``order``).

    Rows with a NULL in a ``not_null`` column are skipped, as a NOT NULL table would.
    """
    new = rows_to_insert(target, rows, key, order, not_null).select(*target.columns)
    return target.unionByName(new)


def insert_replace(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Incoming rows replace whole stored rows with the same key; other stored rows stay."""
    kept = target.join(rows.select(*key), list(key), "left_anti")
    return kept.unionByName(rows.select(*target.columns), allowMissingColumns=False)


def upsert(target: DataFrame, rows: DataFrame, key: Sequence[str],
           update_cols: Sequence[str]) -> DataFrame:
    """Insert new keys; for known keys take only ``update_cols`` from the incoming row.

    An incoming NULL overwrites (no ``coalesce``); other columns keep the stored value.
    Presence flags tell matched, stored-only and incoming-only rows apart.
    """
    key = list(key)
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_t"))
    r = rows.select(*[F.col(c).alias(f"r_{c}") for c in target.columns], F.lit(True).alias("_r"))
    cond = None
    for k in key:
        c = F.col(f"t_{k}") == F.col(f"r_{k}")
        cond = c if cond is None else cond & c
    j = t.join(r, cond, "full_outer")
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.coalesce(F.col(f"t_{c}"), F.col(f"r_{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(F.col("_r").isNotNull(), F.col(f"r_{c}"))
                       .otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(F.col("_t").isNotNull(), F.col(f"t_{c}"))
                       .otherwise(F.col(f"r_{c}")).alias(c))
    return j.select(*out)


def surrogate_id(*key_cols) -> Column:
    """A stable 64-bit id computed from the natural key alone (xxHash64 of the key columns).

    It does not depend on other rows, partitioning or run, unlike sequences or
    ``monotonically_increasing_id``.  Distinct keys collide with probability about
    n^2 / 2^65 for n keys; ``with_defaults`` stops the job if any do.
    """
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in key_cols])


def with_defaults(df: DataFrame, key: Sequence[str], defaults: Mapping[str, Column],
                  id_col: str = "id") -> DataFrame:
    """Add a surrogate id from the natural key and fill default columns (e.g. a load time).

    Rows meet by their id, and two different keys with one id fail the job.
    """
    own = F.struct(*key)
    same_id = Window.partitionBy("_id")
    clash = F.raise_error(F.concat(F.lit("two keys share the id "), F.col("_id").cast("string")))
    checked = (df.withColumn("_id", surrogate_id(*key))
               .withColumn("_alone", F.min(own).over(same_id).eqNullSafe(F.max(own).over(same_id))))
    return checked.select(F.when(F.col("_alone"), F.col("_id")).otherwise(clash.cast("long")).alias(id_col),
                          *df.columns).withColumns(dict(defaults))


def constraint_violations(df: DataFrame, row_id: str, *, not_null: Sequence[str] = (),
                          unique: Sequence[str] = (),
                          references: Mapping[str, tuple[DataFrame, str]] | None = None,
                          unique_rule: str | None = None) -> DataFrame:
    """Rows breaking NOT NULL, UNIQUE or FOREIGN KEY rules, as (row_id, rule) pairs.

    A row id is listed once for each rule it breaks.  A repeated key breaks UNIQUE on every row carrying it; a NULL foreign key
    breaks no reference rule.  Counts per key are partial aggregates joined back,
    and reference checks are anti joins against the parent keys.
    """
    parts: list[DataFrame] = []
    for c in not_null:
        parts.append(df.where(F.col(c).isNull())
                     .select(F.col(row_id).alias("row_id"), F.lit(f"not_null:{c}").alias("rule")))
    if unique:
        ukey = list(unique)
        dup = (df.groupBy(*ukey).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
        rule = unique_rule or ("unique" if ukey == [row_id] else "unique:" + ",".join(ukey))
        parts.append(df.join(dup, ukey, "left_semi")
                     .select(F.col(row_id).alias("row_id"), F.lit(rule).alias("rule")))
    for c, (parent, pcol) in (references or {}).items():
        keys = parent.select(F.col(pcol).alias(c)).where(F.col(c).isNotNull()).distinct()
        parts.append(df.where(F.col(c).isNotNull()).join(keys, [c], "left_anti")
                     .select(F.col(row_id).alias("row_id"), F.lit(f"fk:{c}").alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def unique_ignore_case(df: DataFrame, col: str, order: str) -> DataFrame:
    """Case-insensitive uniqueness: per lower-cased value the row first by ``order`` is accepted.

    Its spelling is kept; every other row of the group is flagged ``accepted = false``.
    The winner per group is a partial aggregate joined back on the lower-cased value.
    """
    keyed = df.where(F.col(col).isNotNull()).withColumn("_k", F.lower(F.col(col)))
    winners = keyed.groupBy("_k").agg(F.min(order).alias("_first"))
    return (keyed.join(winners, "_k", "inner")
            .withColumn("accepted", F.col(order) == F.col("_first"))
            .drop("_k", "_first"))


def update_where(df: DataFrame, column: str, condition: Column, value,
                 data_type: T.DataType | None = None) -> DataFrame:
    """Set ``column`` to ``value`` where ``condition`` holds (adding it as nullable if missing).

    Rows where the condition is false or NULL keep the old value (NULL for a new column).
    """
    v = value if isinstance(value, Column) else F.lit(value)
    if data_type is not None:
        v = v.cast(data_type)
    if column in df.columns:
        old = F.col(column)
    else:
        old = F.lit(None).cast(data_type or T.StringType())
    return df.withColumn(column, F.when(condition, v).otherwise(old))


# ---- versioned tables --------------------------------------------------------------------

VERSION_COL = "version"


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Versions present, from the partition folders of the table's files (no data read)."""
    files = spark.read.parquet(path).inputFiles()
    found = set()
    for f in files:
        for part in f.split("/"):
            if part.startswith(f"{VERSION_COL}="):
                found.add(int(part.split("=", 1)[1]))
    return sorted(found)


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND" or "Path does not exist" in str(exc):
            return None
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    return read_parquet_or_none(spark, path) is not None


def append_version(spark: SparkSession, df: DataFrame, path: str, mode: str = "append") -> int:
    """Write ``df`` as a new version of the table at ``path`` and return the version number.

    ``mode='create'`` is the first write and fails if the table exists.  An append
    is cast to the stored schema (e.g. text days become dates) and lands in its own
    ``version=N`` partition, so older versions stay readable and unchanged.
    Single writer.
    """
    if mode == "create":
        (df.withColumn(VERSION_COL, F.lit(0).cast("long"))
         .write.mode("errorifexists").partitionBy(VERSION_COL).parquet(path))
        return 0
    stored = spark.read.parquet(path)
    schema = [f for f in stored.schema.fields if f.name != VERSION_COL]
    version = max(_versions(spark, path)) + 1
    cast = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
    (cast.withColumn(VERSION_COL, F.lit(version).cast("long"))
     .write.mode("append").partitionBy(VERSION_COL).parquet(path))
    return version


def read_version(spark: SparkSession, path: str, version: int | None = None,
                 keep_version: bool = False) -> DataFrame:
    """The table as of ``version`` (all versions up to it); the latest when ``version`` is None.

    The version filter is on the partition column, so older files are pruned at planning.
    """
    df = spark.read.parquet(path)
    if version is not None:
        df = df.where(F.col(VERSION_COL) <= F.lit(version))
    return df if keep_version else df.drop(VERSION_COL)


def version_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per version and column: rows added, null count, min and max as text (like commit stats).

    One grouped aggregate computes every statistic; the wide row is then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"),
                 F.min(c).cast("string").alias(f"_lo{i}"), F.max(c).cast("string").alias(f"_hi{i}")]
    wide = df.groupBy(VERSION_COL).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                              F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"))
                     for i, c in enumerate(columns)])
    return (wide.select(F.col(VERSION_COL).cast("long").alias("version"), F.col("_rows").alias("rows"),
                        F.inline(rows))
            .select("version", "column_name", "rows", "null_count", "min_value", "max_value"))


def refresh_summary(build: DataFrame, path: str) -> DataFrame:
    """Store a query result as a summary table; it stays stale until refreshed again.

    A refresh rebuilds the whole table (full overwrite) from ``build``.
    """
    build.write.mode("overwrite").parquet(path)
    return build.sparkSession.read.parquet(path)


def latest_per_key(df: DataFrame, key: Sequence[str], version: Sequence) -> DataFrame:
    """Newest row per key by ``version`` columns, as a replacing table keeps after merging."""
    return first_per_key(df, key, version, largest=True)
