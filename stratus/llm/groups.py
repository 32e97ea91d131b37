"""Totals over groups of equal rows that may be as large as the table itself."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_group_totals(rows: DataFrame, keys: list[str], members: list[str], **totals) -> DataFrame:
    """Rows with totals over all rows that are equal in `keys`.

    Each task first folds its own equal rows into one, so that a key's rows cross the
    network once per task and never meet in one list, however many copies there are.
    `totals` maps a name to (what each task folds, how the tasks' values combine).
    """
    local = (rows.withColumn("_task", F.spark_partition_id()).groupBy(*keys, "_task")
             .agg(F.collect_list(F.struct(*members)).alias("_members"),
                  *(fold.alias(name) for name, (fold, _) in totals.items())))
    same = Window.partitionBy(*keys)
    return (local.select("_members", *(whole(name).over(same).alias(name)
                                       for name, (_, whole) in totals.items()))
            .select(F.explode("_members").alias("_member"), *totals).select("_member.*", *totals))


def join_group_totals(rows: DataFrame, keys: list[str], members: list[str], **totals) -> DataFrame:
    """The `members` of all rows with totals (name = aggregate) over the rows equal in `keys`.

    For short keys that are never null.  Totals are folded in each task first; a key's rows
    are dealt to slices by their content and its totals go to every slice that has some, so
    a key that holds a third of the table is still joined by many tasks.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(*members), F.lit(slices)).cast("int"))
    whole = (dealt.groupBy(*keys).agg(F.collect_set("_slice").alias("_slices"),
                                      *(total.alias(name) for name, total in totals.items()))
             .select(*keys, F.explode("_slices").alias("_slice"), *totals))
    return dealt.join(whole, [*keys, "_slice"]).select(*members, *totals)


def pair_units(cells: DataFrame, size: str, limit: int) -> DataFrame:
    """Deal the members of each cell (columns id, cell and a size) to units (cell, u, v).

    Any two members of a cell meet in a unit.  A cell of at most `limit` is one unit; a
    larger one is cut into blocks and every pair of blocks makes a unit, so no task has to
    hold a cell however large it is.  Cells of one member are left out.
    """
    blocks = (cells.groupBy("cell").agg(F.count("*").alias("n"), F.sum(size).alias("size")).where("n > 1")
              .select("cell", F.ceil(F.col("size") / limit).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (cells.join(blocks, "cell").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("id", "cell", F.least("own", "other").alias("u"), F.greatest("own", "other").alias("v")))


def whole_units(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int]]]:
    """(rows, cuts) of some whole units at a time, from rows that are sorted by cell, u and v."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        cuts = _cuts(held)
        if len(cuts) > 2:  # the last unit may go on in the next batch
            yield held.slice(0, cuts[-2]), cuts[:-1]
            held = held.slice(cuts[-2])
    if held is not None:
        yield held, _cuts(held)


def _cuts(rows: pa.Table) -> list[int]:
    unit = np.stack([rows.column(c).to_numpy() for c in ("cell", "u", "v")])
    return [0, *(np.flatnonzero((unit[:, 1:] != unit[:, :-1]).any(0)) + 1).tolist(), rows.num_rows]
