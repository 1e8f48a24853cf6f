"""Test that salted joins return the same rows as regular joins, with balanced partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tillwise.llm.hot_keys import salted_join

NUM_ROWS = 24_000


@pytest.fixture(autouse=True)
def plain_shuffles(settings):
    """Disable automatic broadcast joins and AQE so that Spark cannot mitigate skew itself."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot", [7, -1, None], ids=["known", "unknown", "null"])
def test_salted_join_reduces_skew_and_matches_regular_join(spark, how, hot):
    join_key = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(hot)
    skewed_df = spark.range(0, NUM_ROWS, 1, 16).select(
        join_key.alias("key"), F.lit("own").alias("salt")
    )
    lookup_df = spark.range(NUM_ROWS // 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(
        skewed_df, lookup_df, "key", skewed_df.groupBy("key").count(), how
    )
    assert joined_df.columns == ["key", "salt", "value"]
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert max_partition_size(joined_df) < NUM_ROWS / 2


def test_single_partition_input_is_salted_by_spread_column(spark):
    skewed_df = spark.range(0, NUM_ROWS, 1, 1).withColumn("key", F.col("id") % 2)
    lookup_df = spark.range(2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(
        skewed_df,
        lookup_df,
        "key",
        skewed_df.groupBy("key").count(),
        spread=F.col("id"),
    )
    assert joined_df.count() == NUM_ROWS
    assert max_partition_size(joined_df) < NUM_ROWS / 2
