"""Salted joins for skewed join keys."""

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import temp_column_name
from tillwise.sizing import get_partition_count

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 256

# Salted keys are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 8


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    key_counts: DataFrame,
    how: str = "inner",
    spread: Column | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda lookup: lookup,
) -> DataFrame:
    """Inner- or left-join ``df`` to ``lookup``, salting hot keys to distribute them across tasks.

    ``key_counts`` has two columns: a key and its row count. It only affects load balancing, never
    the result. The salt is derived from ``spread`` or, by default, from the source partition id,
    which can also separate identical rows. Only the hot keys' rows in ``lookup`` are replicated,
    and ``prepare`` is applied to the lookup table after replication.
    """
    salt_col = temp_column_name()
    num_salts = _salt_counts(F.col(join_key), key_counts)
    salt_source = F.spark_partition_id() if spread is None else spread
    salted = df.withColumn(salt_col, F.pmod(salt_source, num_salts).cast("int"))
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(prepare(replicated), [join_key, salt_col], how).drop(salt_col)


def _salt_counts(key: Column, key_counts: DataFrame) -> Column:
    """Build an expression for each key's salt count, collecting at most ``MAX_HOT_KEYS`` keys."""
    candidates = key_counts.toDF("key", "size").filter(F.col("size") >= ROWS_PER_SALT)
    hot_keys = candidates.orderBy(F.desc("size"), "key").take(MAX_HOT_KEYS)
    max_salts = SALTS_PER_PARTITION * get_partition_count(key_counts)
    num_salts = F.lit(1)
    for salt_bits, group in groupby(
        hot_keys, lambda row: (row.size // ROWS_PER_SALT).bit_length()
    ):
        keys = [row.key for row in group]
        in_group = key.isin(keys) | key.isNull() if None in keys else key.isin(keys)
        num_salts = F.when(in_group, min(1 << salt_bits, max_salts)).otherwise(
            num_salts
        )
    return num_salts
