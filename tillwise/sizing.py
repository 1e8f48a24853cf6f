"""Partition sizing and size checks for collects and broadcasts."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20


def get_partition_count(frame: DataFrame) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    spark = frame.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_fanout(baskets: DataFrame) -> DataFrame:
    """Repartition to full parallelism ahead of a roughly 100x row fan-out.

    Adaptive query execution (AQE) would otherwise size the tasks by their small input.
    """
    return baskets.repartition(get_partition_count(baskets), F.xxhash64("basket_id"))


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a config or model parameter table, raising if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if it is within the size limits.

    The size is measured on the executors. Larger inputs fall back to a shuffle join, where AQE
    can split skewed partitions.
    """
    materialized = materialize(frame)
    return (
        F.broadcast(materialized)
        if materialized.agg(_is_broadcastable()).first()[0]
        else materialized
    )


def _is_broadcastable() -> Column:
    estimated_bytes = F.zeroifnull(F.sum(F.octet_length(F.struct("*").cast("string"))))
    return (F.count("*") <= MAX_BROADCAST_ROWS) & (
        estimated_bytes <= MAX_BROADCAST_BYTES
    )


class IdFilter:
    """Filters large tables by a single-column DataFrame of ``ids``, broadcast if it is small."""

    def __init__(self, ids: DataFrame):
        (self.column,) = ids.columns
        distinct_ids = materialize(ids.dropna().distinct())
        bounds = F.min(self.column), F.max(self.column)
        self.is_small, self._low, self._high = distinct_ids.agg(
            _is_broadcastable(), *bounds
        ).first()
        self.ids = F.broadcast(distinct_ids) if self.is_small else distinct_ids

    def apply(self, table: DataFrame) -> DataFrame:
        """Semi-join ``table`` with the ids, pushing their min/max range down to the scan."""
        in_range = table.where(F.col(self.column).between(self._low, self._high))
        return in_range.join(self.ids, self.column, "left_semi").select(table.columns)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a config or model parameter DataFrame via Arrow, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
