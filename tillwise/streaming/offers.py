"""Streaming queries for the point of sale: add-on rankings and suggestions for unpaid carts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.lines import aggregate_item_sales, keep_items
from tillwise.operators.ordering import get_latest_records
from tillwise.operators.ranking import rank_by_sales
from tillwise.plans.upsell import Upseller
from tillwise.sizing import IdFilter
from tillwise.sources.stored import Table
from tillwise.streaming.deliveries import start_foreach_batch, create_stream_writer
from tillwise.workspace import materialize


def rank_candidates(
    lines: DataFrame,
    candidates: Sequence[str],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Overwrite the ``rankings`` table after each micro-batch. State is one row per candidate."""

    def write_rankings(sales_df: DataFrame, batch_id: int) -> None:
        rankings = Table(lines.sparkSession, f"{output_dir}/rankings")
        # Materializing evaluates every partition of the aggregation, which commits its state.
        rankings.replace(rank_by_sales(materialize(sales_df), candidates), batch_id)

    writer = create_stream_writer(
        aggregate_item_sales(keep_items(lines, candidates)),
        f"{output_dir}/checkpoint",
        trigger_interval,
    )
    return writer.outputMode("complete").foreachBatch(write_rankings).start()


def start_cart_suggestions(
    carts: DataFrame,
    upseller: Upseller,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each cart's suggestions to the ``suggestions`` table, skipping carts already in it."""
    path = f"{output_dir}/suggestions"
    suggestions = Table(
        carts.sparkSession, path, key=["cart_id", "rank"], lookups=["cart_id"]
    )

    def append_suggestions(batch_df: DataFrame, batch_id: int) -> None:
        if suggestions.exists():
            latest_carts_df = materialize(
                get_latest_records(batch_df, ["cart_id"], "ts")
            )
            existing_df = suggestions.read(
                only=IdFilter(latest_carts_df.select("cart_id"))
            )
            batch_df = latest_carts_df.join(existing_df, "cart_id", "left_anti")
        suggestions.append(upseller.suggest_for_carts(batch_df), batch_id)

    return start_foreach_batch(carts, append_suggestions, output_dir, trigger_interval)
