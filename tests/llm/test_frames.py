"""Tests that lookup joins stay balanced when the join key is skewed."""

from pyspark.sql.functions import col, count_if, spark_partition_id

from barweave.llm.frames import ROWS_PER_SHARD, salted_lookup_join


def test_salted_lookup_join_spreads_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    num_rows = 60 * ROWS_PER_SHARD
    skewed_df = spark.range(num_rows).selectExpr("id", "if(id % 3 = 0, 0, id) AS node")
    joined_df = salted_lookup_join(
        skewed_df,
        spark.range(num_rows).selectExpr("id AS node", "-id AS label"),
        "node",
        spread_by="id",
    )
    correct_count = count_if(col("label") == -col("node"))
    hot_key_count = count_if(col("node") == 0)
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(correct_count.alias("right"), hot_key_count.alias("hot"))
        .toPandas()
    )
    assert (
        partition_stats["right"].sum() == num_rows
        and partition_stats["hot"].max() < partition_stats["hot"].sum() / 2
    )
