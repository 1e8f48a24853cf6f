"""Assemble baskets from a stream of receipt lines and update downstream metrics and models.

A late-arriving line changes a basket that was already counted. Each micro-batch therefore yields
the before and after state of its baskets, so consumers can retract the old rows and add the new.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.calendar import hour_start
from tillwise.functions.draws import is_test
from tillwise.models import naive_bayes
from tillwise.operators.baskets import assemble_baskets, extend_baskets
from tillwise.operators.datasets import build_candidate_examples, build_pair_cohorts
from tillwise.sizing import IdFilter
from tillwise.sources.stored import Table
from tillwise.streaming.deliveries import (
    upsert_totals,
    start_foreach_batch,
    to_signed_changes,
)
from tillwise.workspace import materialize

BatchCallback = Callable[[DataFrame, DataFrame, int], None]


def track_baskets(
    lines: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    followers: Sequence[BatchCallback] = (),
) -> StreamingQuery:
    """Upsert the baskets affected by each micro-batch into the ``baskets`` table.

    Each callback in ``followers`` is first called with the before and after state of those baskets
    and the batch id, so all consumers can share one stream and one basket table.
    """
    baskets_table = Table(
        lines.sparkSession,
        f"{output_dir}/baskets",
        ["basket_id"],
        lookups=["basket_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if baskets_table.progress >= batch_id:
            return
        if baskets_table.exists():
            before = materialize(
                baskets_table.read(only=IdFilter(batch_df.select("basket_id")))
            )
            after = extend_baskets(before, batch_df)
        else:
            after = assemble_baskets(batch_df)
            before = after.limit(0)
        if followers:
            after = materialize(after)
        for callback in followers:
            callback(before, after, batch_id)
        baskets_table.upsert(after, progress=batch_id)

    return start_foreach_batch(lines, process_batch, output_dir, trigger_interval)


def start_hourly_attach_rates(
    pairs: Sequence[tuple[str, str]], path: str
) -> BatchCallback:
    """Return a callback that updates hourly basket counts and attach rates per (anchor, target)."""

    def update_attach_rates(before: DataFrame, after: DataFrame, batch_id: int) -> None:
        changes = build_pair_cohorts(
            to_signed_changes(before, after).dropna(subset="ts"), pairs
        ).withColumns(
            {
                "hour_start": hour_start("ts"),
                "n_anchor": F.col("sign"),
                "n_both": F.expr("sign * label"),
            }
        )
        hourly_table = Table(
            after.sparkSession, path, key=["anchor_item", "target_item", "hour_start"]
        )
        derived_cols = {"attach_rate": F.col("n_both") / F.col("n_anchor")}
        upsert_totals(
            hourly_table, changes, ["n_anchor", "n_both"], derived_cols, batch_id
        )

    return update_attach_rates


def start_bayes_training(candidates: Sequence[str], path: str) -> BatchCallback:
    """Return a callback that incrementally trains a naive Bayes model on the training baskets.

    The complete model is published after each micro-batch.
    """

    def update_model(before: DataFrame, after: DataFrame, batch_id: int) -> None:
        model_table = Table(after.sparkSession, path)
        if model_table.progress >= batch_id:
            return
        removed = build_candidate_examples(before.filter(~is_test()), candidates)
        added = build_candidate_examples(after.filter(~is_test()), candidates)
        if model_table.exists():
            model_table.replace(
                naive_bayes.update(model_table.read(), removed, added), batch_id
            )
        else:
            model_table.replace(naive_bayes.fit(added), batch_id)

    return update_model
