"""Streaming ingestion of receipt lines from CSV exports and the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwise.plans.ingest import get_malformed_records, get_valid_records
from tillwise.plans.refresh import LineStore
from tillwise.streaming.deliveries import start_foreach_batch, create_stream_writer


def load_exports(
    exports: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Append valid records to ``lines`` and malformed records to ``quarantine``, as Parquet.

    A stream cannot tell when a file is complete, so a malformed record does not cause its whole
    file to be rejected. Spark's file sink guarantees exactly-once appends.
    """
    outputs = {
        "lines": get_valid_records(exports),
        "quarantine": get_malformed_records(exports),
    }
    return [
        create_stream_writer(
            records, f"{output_dir}/checkpoint/{name}", trigger_interval
        ).start(f"{output_dir}/{name}", "parquet")
        for name, records in outputs.items()
    ]


def apply_change_feed(
    feed: DataFrame,
    store: LineStore,
    checkpoint_root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of the change feed into ``store``. The merge is idempotent."""
    return start_foreach_batch(
        feed,
        lambda batch_df, _: store.merge(batch_df),
        checkpoint_root,
        trigger_interval,
    )
