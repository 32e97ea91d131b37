"""Totals of groups, one of which holds most rows."""

from pyspark.sql import functions as F

from stratus.llm.groups import join_group_totals


def test_large_group_is_joined_by_several_tasks(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(3000).select("id", F.when(F.col("id") % 3 < 2, 0).otherwise(F.col("id")).alias("key"))
        out = (join_group_totals(rows, ["key"], ["id", "key"], least=F.min("id"), n=F.count("*"))
               .withColumn("task", F.spark_partition_id()).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r.id for r in out) == list(range(3000))
    assert {(r.least, r.n) for r in out if r.key == 0} == {(0, 2000)}
    assert all((r.least, r.n) == (r.id, 1) for r in out if r.key)
    assert len({r.task for r in out if r.key == 0}) > 3
