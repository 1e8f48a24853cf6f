"""Tests that streaming results match batch results regardless of micro-batching or failures."""

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tillwise.plans.refresh import LineStore
from tillwise.queries import changes_sql, streams, streams_sql
from tillwise.sources.exports import HEADER
from tillwise.sources.files import Location
from tillwise.sources.stored import Table
from tillwise.sources.tables import read_attach_pairs, stream_table
from tillwise.streaming import baskets

# Maps each query to its streaming source table and the tables it writes per micro-batch.
STREAMS = {
    "stream_csv_load": ("till_exports", []),
    "stream_line_upsert": ("line_feed", ["lines"]),
    "stream_basket_table": ("receipt_lines", ["baskets"]),
    "stream_hourly_attach_rate": ("receipt_lines", ["hours", "baskets"]),
    "stream_bayes_model": ("receipt_lines", ["model", "baskets"]),
    "stream_candidate_rankings": ("receipt_lines", ["rankings"]),
    "stream_cart_upsell": ("open_carts", ["suggestions"]),
    "stream_score_monitor": ("outside_scores", ["days", "scores"]),
}


def inject_crash_after_commit(monkeypatch, table: str) -> None:
    commit = Location.create_json

    def commit_then_crash(location, content):
        commit(location, content)
        if f"/{table}/" in location.name:
            raise ConnectionError("lost the cluster")

    monkeypatch.setattr(Location, "create_json", commit_then_crash)


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_recover_from_crash_after_each_commit(
    spark, odd_dir, tmp_path, name
):
    (source_table, sink_tables), tables = (
        STREAMS[name],
        made_up.generate_edge_case_tables(),
    )
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    query = getattr(streams, name)
    rows = tables.pop(source_table)
    for table, table_rows in tables.items():
        made_up.write_table(source / f"{table}.parquet", table, table_rows)

    for batch_id in range(3):
        path = source / f"{source_table}.parquet" / f"{batch_id}.parquet"
        made_up.write_table(path, source_table, rows[batch_id::3])
        for table in sink_tables if batch_id == 1 else ():
            with pytest.MonkeyPatch.context() as patch:
                inject_crash_after_commit(patch, table)
                with pytest.raises(StreamingQueryException, match="lost the cluster"):
                    query(spark, str(source), output)
        result = query(spark, str(source), output)

    assert_matches_sql(result, getattr(streams_sql, name.upper()), odd_dir)
    if source_table == "line_feed":
        merged = LineStore(spark, f"{output}/lines").lines()
        assert_matches_sql(merged, changes_sql.LINE_FEED_MERGE, odd_dir)


def test_polling_stream_fans_out_to_multiple_consumers(spark, odd_dir, tmp_path):
    rows = made_up.generate_edge_case_tables()["receipt_lines"]
    for batch_id in range(2):
        path = tmp_path / "receipt_lines.parquet" / f"{batch_id}.parquet"
        made_up.write_table(path, "receipt_lines", rows[batch_id::2])
    consumers = [
        baskets.start_hourly_attach_rates(
            read_attach_pairs(spark, odd_dir), f"{tmp_path}/hours"
        ),
        baskets.start_bayes_training(made_up.CANDIDATES, f"{tmp_path}/model"),
    ]
    lines = stream_table(spark, str(tmp_path), "receipt_lines", files_per_delivery=1)
    query = baskets.track_baskets(lines, str(tmp_path), "1 second", consumers)
    query.processAllAvailable()
    query.stop()

    hours = Table(spark, f"{tmp_path}/hours")
    model = Table(spark, f"{tmp_path}/model")
    assert hours.version == model.version == 2
    assert_matches_sql(hours.read(), streams_sql.STREAM_HOURLY_ATTACH_RATE, odd_dir)
    assert_matches_sql(model.read(), streams_sql.STREAM_BAYES_MODEL, odd_dir)


def test_csv_files_are_loaded_incrementally(spark, tmp_path):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    source.mkdir()
    # Synthetic records, one of which is intentionally malformed.
    (source / "a.csv").write_text(f"{HEADER}\n1,,Tea,2\n1,,Tea,2\nx,,Pie,3\n")
    assert streams.stream_csv_load(spark, str(source), output).count() == 2
    (source / "b.csv").write_text(f"{HEADER}\n2,,Jam,1\n")
    loaded = streams.stream_csv_load(spark, str(source), output).select(
        "file_name", "item"
    )
    assert_same_rows(loaded, [("a.csv", "Tea"), ("a.csv", "Tea"), ("b.csv", "Jam")])
    quarantined = spark.read.parquet(f"{output}/quarantine")
    assert_same_rows(quarantined, [("a.csv", "x,,Pie,3", "basket_id")])
