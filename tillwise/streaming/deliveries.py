"""Shared helpers for starting streams and processing each micro-batch exactly once.

Late data is always accepted, so there are no watermarks. State is kept in stored tables rather
than in the executors' state store. A micro-batch reads only the files that may contain its keys,
and writes only those keys.

Spark replays an interrupted micro-batch with the same batch id. Every table records the last batch
id it committed, and derived tables are written before the state table. A replay therefore sees the
same state as the first attempt and skips writes that were already committed.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.sources.stored import Table
from tillwise.workspace import materialize


def create_stream_writer(
    stream: DataFrame, checkpoint_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a checkpointed stream writer that triggers every ``trigger_interval``.

    Without an interval, it processes the available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch id."""
    return (
        create_stream_writer(stream, f"{output_dir}/checkpoint", trigger_interval)
        .foreachBatch(process_batch)
        .start()
    )


def upsert_totals(
    table: Table,
    changes: DataFrame,
    measure_cols: Sequence[str],
    derived_cols: Mapping[str, Column],
    batch_id: int,
) -> None:
    """Add signed ``changes`` to a table of running totals and recompute ``derived_cols``.

    Only the changed keys are written. A key is deleted when its first measure drops to 0.
    """
    if table.progress >= batch_id:
        return

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(table.key).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )

    totals = materialize(sum_by_key(changes))
    if table.exists():
        existing_totals = table.read().join(totals, table.key, "left_semi")
        totals = sum_by_key(totals.unionByName(existing_totals.select(totals.columns)))
    has_positive_total = F.col(measure_cols[0]) > 0
    upserts = totals.filter(has_positive_total).withColumns(dict(derived_cols))
    table.upsert(upserts, deleted=totals.filter(~has_positive_total), progress=batch_id)


def to_signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union ``before`` as retractions (``sign`` -1) with ``after`` as additions (``sign`` 1)."""
    return before.withColumn("sign", F.lit(-1)).unionByName(
        after.withColumn("sign", F.lit(1))
    )
