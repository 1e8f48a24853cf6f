"""Stored tables, the shared folder, and the jobs that follow the change feed."""

import logging
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tillwise import workspace
from tillwise.plans import refresh
from tillwise.queries import changes, changes_sql, receipts, receipts_sql, upsell_sql
from tillwise.sizing import IdFilter, create_small_dataframe
from tillwise.sources import stored
from tillwise.sources.stored import Table
from tillwise.sources.tables import read_lines, read_table


def test_a_failed_write_leaves_the_earlier_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
        )
    assert (table.version, table.read().count()) == (1, 3)
    table.replace(spark.range(5), progress=7)
    assert (table.version, table.progress, table.read().count()) == (2, 7, 5)
    assert table.read(version=1).count() == 3
    unused = table.unused_folders()
    assert (len(unused), len(table.unused_folders(keep_versions=2))) == (2, 1)
    assert not any(
        folder in file for folder in unused for file in table.read().inputFiles()
    )


@pytest.mark.parametrize(
    "size", [10, 20_000], ids=["changes rival the table", "changes are small"]
)
def test_upserts_and_deletions_survive_folding(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 3)
    rng, expected = random.Random(5), {key: key for key in range(size)}
    table = Table(spark, str(tmp_path), key=["id"], lookups=["id", "value"])
    table.replace(spark.range(size).selectExpr("id", "id AS value"))
    for _ in range(6):
        keys = rng.sample(range(14), 7)
        written = {key: rng.choice([None, rng.randrange(99)]) for key in keys[:4]}
        deleted = create_small_dataframe(spark, zip(keys[4:]), "id long")
        table.upsert(
            create_small_dataframe(spark, written.items(), "id long, value long"),
            deleted,
        )
        expected = {
            key: value for key, value in expected.items() if key not in keys
        } | written
        assert_same_rows(Table(spark, str(tmp_path)).read(), expected.items())
    for place, column in enumerate(["id", "value"]):
        wanted = [row for row in expected.items() if row[place] in range(5, 60)]
        assert_same_rows(
            table.read(only=IdFilter(spark.range(5, 60).toDF(column))), wanted
        )


def test_appends_are_folded_into_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 4)
    table = Table(spark, str(tmp_path))
    for start in range(0, 90, 10):
        table.append(spark.range(start, start + 10))
    assert_same_rows(table.read(), spark.range(90))
    assert len({Path(file).parent for file in table.read().inputFiles()}) < 4


def test_a_lookup_in_many_blocks_of_ids_opens_no_other_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "ROWS_PER_FILE", 100)
    rows = spark.range(6000).selectExpr(
        "shiftleft(id, 21) AS id", "-shiftleft(id, 21) AS other"
    )
    table = Table(spark, str(tmp_path), key=["id"], lookups=["id", "other"])
    wanted = table.replace(rows).where("shiftright(id, 21) % 1000 < 250")
    needed = {file for (file,) in wanted.select("_metadata.file_name").collect()}
    assert wanted.count() == 1500 and len(needed) < len(table.read().inputFiles()) / 3

    for column in table.lookups:
        found = table.read(only=IdFilter(wanted.select(column)))
        assert {Path(file).name for file in found.inputFiles()} == needed
        assert_same_rows(found, wanted)
    nothing = table.read(only=IdFilter(spark.range(1, 9)))
    assert nothing.inputFiles() == [] and nothing.isEmpty()


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_a_session_must_name_its_shared_folder(master, monkeypatch):
    monkeypatch.delenv(workspace.SHARED_DIR_ENV_VAR, raising=False)
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    named = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.resolve_output_dir(named, None).startswith("hdfs:///shared/")


def test_matrix_columns_map_back_to_exact_item_names(spark, odd_dir, tmp_path):
    receipts.item_count_matrix(spark, odd_dir, str(tmp_path))
    totals = Table(spark, f"{tmp_path}/matrix").read().toPandas().sum()
    legend = Table(spark, f"{tmp_path}/matrix_columns").read().collect()
    sold = (
        read_lines(spark, odd_dir)
        .dropna(subset=["basket_id", "item"])
        .groupBy("item")
        .count()
    )
    assert_same_rows(sold, [(item, int(totals[column])) for column, item in legend])


def test_the_columns_and_the_size_of_the_features_are_reported(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "tillwise"):
        receipts.receipt_preview(spark, odd_dir)
        baskets = receipts.feature_table(spark, odd_dir).collect()
    items = {item for basket in baskets for item in basket.item_names}
    assert "columns line_no, basket_id, ts, item, price" in caplog.text
    assert (
        f"stored {len(baskets)} baskets with {len(items) + 6} features" in caplog.text
    )


def test_a_feed_in_overlapping_pieces_out_of_order_equals_a_rebuild(
    spark, odd_dir, tmp_path
):
    store = refresh.LineStore.starting_from(
        read_lines(spark, odd_dir), f"{tmp_path}/lines"
    )
    baskets = refresh.build_baskets(store, f"{tmp_path}/baskets")
    model = refresh.build_bayes_model(store, made_up.CANDIDATES, f"{tmp_path}/model")
    feed = read_table(spark, odd_dir, "line_feed")
    for pieces in (["feed_no > 200"], ["feed_no % 2 = 0", "feed_no < 250"]):
        for piece in pieces:
            store.merge(feed.where(piece))
        refresh.refresh_baskets(store, baskets)
        refresh.refresh_bayes_model(store, made_up.CANDIDATES, model)

    assert_matches_sql(store.lines(), changes_sql.LINE_FEED_MERGE, odd_dir)
    rebuilt = run_sql(changes_sql.BASKET_TABLE_REFRESH, odd_dir)
    assert_same_rows(baskets.read(), rebuilt.drop_columns("change"))
    assert_matches_sql(model.read(), changes_sql.BAYES_MODEL_REFRESH, odd_dir)
    assert_matches_sql(baskets.read(1), receipts_sql.BASKET_TABLE, odd_dir)
    assert_matches_sql(model.read(1), upsell_sql.BAYES_MODEL, odd_dir)


def test_applying_the_same_feed_again_changes_nothing(spark, odd_dir, tmp_path):
    def twice(query):
        return [query(spark, odd_dir, f"{tmp_path}/{query.__name__}") for _ in range(2)]

    assert_same_rows(*twice(changes.line_feed_merge))
    assert_same_rows(*twice(changes.bayes_model_refresh))
    for refreshed in twice(changes.basket_table_refresh):
        assert_matches_sql(refreshed, changes_sql.BASKET_TABLE_REFRESH, odd_dir)
    assert Table(spark, f"{tmp_path}/basket_table_refresh/baskets").version == 2
    assert Table(spark, f"{tmp_path}/bayes_model_refresh/model").version == 2
