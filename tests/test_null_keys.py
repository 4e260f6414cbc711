"""Rows without a key must not meet in one task of a shuffled lookup."""

from pyspark.sql import functions as F

from strata.operators.relational import lookup_join, salted_left_join


def test_null_keys_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    big = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, F.col("id") % 500).alias("key"))
    lookup = spark.range(300).select(F.col("id").alias("code"), (F.col("id") * 2).alias("value"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = salted_left_join(big, lookup, F.col("key"), F.col("code"), [])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 1500
        plain = big.join(lookup, F.col("key") == F.col("code"), "left")
        assert sorted(map(str, joined.collect())) == sorted(map(str, plain.collect()))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_unique_lookup_keys_read_the_rows_once(spark):
    big, lookup = spark.range(7001).withColumn("key", F.col("id") % 3000), spark.range(3000).select(F.col("id").alias("code"))
    joined = lookup_join(big, lookup, "key", "code", max_broadcast_rows=0, salt_by=["id"])
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 7001") == 1
    assert joined.filter(F.col("key") == F.col("code")).count() == 7001
