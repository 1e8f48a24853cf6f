"""Monitor deployed models with daily metrics that compare streamed scores to actual purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.baskets import build_item_sets
from tillwise.operators.metrics import with_prediction
from tillwise.operators.ordering import get_latest_records
from tillwise.operators.score_log import (
    SCORE_KEY,
    get_latest_scores,
    join_basket_labels,
)
from tillwise.sizing import IdFilter
from tillwise.sources.stored import Table
from tillwise.streaming.deliveries import (
    upsert_totals,
    start_foreach_batch,
    to_signed_changes,
)
from tillwise.workspace import materialize


def monitor_scores(
    scores: DataFrame,
    lines: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain score, purchase and correct prediction counts per scorer and day in ``days``.

    The ``scores`` table holds the latest score for each basket, scorer and candidate, so that a
    rescore can retract exactly what the previous score contributed.
    """
    spark = lines.sparkSession
    receipts_table = Table(
        spark, f"{output_dir}/receipts", key=["basket_id"], lookups=["basket_id"]
    )
    scores_table = Table(
        spark, f"{output_dir}/scores", key=SCORE_KEY, lookups=["basket_id"]
    )
    daily_table = Table(spark, f"{output_dir}/days", key=["scorer", "day"])
    if not receipts_table.exists():
        receipts_table.replace(build_item_sets(lines).dropna(subset="ts"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if scores_table.progress >= batch_id:
            return
        new_scores = materialize(get_latest_scores(batch_df))
        basket_filter = IdFilter(new_scores.select("basket_id"))
        after = join_basket_labels(
            new_scores, receipts_table.read(only=basket_filter)
        ).select(*SCORE_KEY, "score_no", "p", "label", F.to_date("ts").alias("day"))
        before = after.limit(0)
        if scores_table.exists():
            existing_scores = scores_table.read(only=basket_filter)
            before = materialize(
                existing_scores.join(new_scores, list(SCORE_KEY), "left_semi")
            )
            after = get_latest_records(before.unionByName(after), SCORE_KEY, "score_no")
        after = materialize(after)
        _update_daily_metrics(daily_table, to_signed_changes(before, after), batch_id)
        scores_table.upsert(after, progress=batch_id)

    return start_foreach_batch(scores, process_batch, output_dir, trigger_interval)


def _update_daily_metrics(
    daily_table: Table, changes: DataFrame, batch_id: int
) -> None:
    measures = {
        "n": F.col("sign"),
        "n_positive": F.expr("sign * label"),
        "n_correct": F.expr("if(prediction = label, sign, 0)"),
        # Sum as a decimal so that retracting a score leaves no floating-point error.
        "total_prob": F.expr("sign * p").cast("decimal(38,22)"),
    }
    derived_cols = {"mean_prob": F.col("total_prob").cast("double") / F.col("n")}
    deltas = with_prediction(changes).withColumns(measures)
    upsert_totals(daily_table, deltas, list(measures), derived_cols, batch_id)
