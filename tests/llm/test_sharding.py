"""Tests for lookup table balance and stability, and shard assignment using only Spark built-ins."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, write_tables
from tillwise.llm import queries, sharding
from tillwise.sizing import create_small_dataframe


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    shards = sharding.make_shard_names(37)
    table = sharding.build_lookup_table(shards)
    assert set(Counter(table).values()) == {len(table) // 37, len(table) // 37 + 1}
    assert sharding.build_lookup_table(shards[::-1]) == table


def test_removing_a_shard_reassigns_few_other_slots():
    shards = sharding.make_shard_names(50)
    before = sharding.build_lookup_table(shards)
    after = sharding.build_lookup_table(shards[:20] + shards[21:])
    num_reassigned = sum(
        old != new and old != shards[20] for old, new in zip(before, after)
    )
    assert num_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size", [("ab", 9), ("aa", 7), ("", 7), ("abc", 2), ("a", 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        sharding.build_lookup_table(list(shards), size)


def test_assigns_rows_to_shards_by_hash_slot(spark, tmp_path):
    shards = ["north", "south, far", "east's"]
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "b"), *[(3, "again")] * 20]
    docs_df = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    conflicting_df = docs_df.withColumns(
        dict.fromkeys(["shard", "slot", "owner"], F.lit("old"))
    )
    sharded_df = sharding.assign_shards(conflicting_df, ["doc_id"], shards, 101)

    table = sharding.build_lookup_table(shards, 101)
    actual = sharded_df.withColumn("hash", F.xxhash64("doc_id")).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(
        row.shard == table[row.hash % 101] and row.owner == "old" for row in actual
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD", "hashpartitioning")
    )

    sharding.write(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    assert Counter(stored_df.collect()) == Counter(sharded_df.collect())


def test_documents_round_trip_through_shard_partitions(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), *[(3, "again")] * 20]
    data_dir = write_tables(
        spark, tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    docs_df = queries.read(spark, data_dir, "documents")
    stored_df = queries.document_shards(spark, data_dir)
    sharded_df = sharding.assign_shards(
        docs_df, ["doc_id"], sharding.make_shard_names(queries.SHARDS)
    )
    assert stored_df.columns == sharded_df.columns
    assert Counter(stored_df.collect()) == Counter(sharded_df.collect())
    files = stored_df.select("shard", F.input_file_name()).collect()
    assert all(f"/shard={shard}/" in file for shard, file in files)
