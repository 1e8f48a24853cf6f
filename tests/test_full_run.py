"""Tests for the resumable end-to-end pipeline over a directory of CSV files."""

import pytest

from tests import brute_force, made_up
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples, run_sql
from tillwise.plans import addon, attach, full_run, ingest
from tillwise.queries import ANCHOR, TARGET, receipts_sql, upsell_sql
from tillwise.sources.stored import Table


@pytest.fixture
def export_folder(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for _, name, text in sorted(made_up.generate_edge_case_tables()["till_exports"]):
        with open(
            export_dir / name.replace("Big", "second"), "a", encoding="utf-8"
        ) as file:
            print(text or "", file=file)
    return export_dir


def test_interrupted_run_resumes_and_reports_every_stage(
    spark, export_folder, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")

    def run_pipeline():
        return full_run.run(
            spark, str(export_folder), output_dir, made_up.CANDIDATES, ANCHOR, TARGET
        )

    def fail_after_partial_write(lines, candidates, folder, settings):
        Table(spark, f"{folder}/report").replace(spark.range(1))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(addon, "run", fail_after_partial_write)
        run_pipeline()
    monkeypatch.delattr(ingest, "load")
    monkeypatch.delattr(attach, "run")
    summary_df = run_pipeline()

    lines = to_tuples(
        Table(spark, f"{output_dir}/1_load/lines").read().drop("file_name")
    )
    tables = made_up.generate_edge_case_tables()
    assert len(lines) == len(tables["receipt_lines"]) + 12
    loaded_dir = made_up.write_tables(
        tmp_path / "loaded", {**tables, "receipt_lines": lines}
    )
    baskets_df = Table(spark, f"{output_dir}/3_baskets/baskets").read()
    assert_matches_sql(baskets_df, receipts_sql.BASKET_TABLE, loaded_dir)

    baskets = brute_force.read_baskets(loaded_dir)
    splits = brute_force.stratified_train_test_split(baskets, ANCHOR, TARGET)
    train = brute_force.Dataset(splits[0], TARGET)
    test = brute_force.Dataset(splits[1], TARGET, train.names)
    predictions = (
        test.standardized(train) @ brute_force.fit_gradient_descent(train, 1000)[0] >= 0
    )
    ranks = brute_force.trial_ranks(
        loaded_dir, brute_force.logistic_scores, False, with_hour=False
    )
    upsell_metrics = {
        row[:2]: row[-1]
        for row in to_tuples(run_sql(upsell_sql.UPSELL_REPORT, loaded_dir))
    }
    expected = [
        (1, "load", len(lines), None),
        (2, "profile", 1, None),
        (3, "baskets", len(baskets), None),
        (4, "features", sum(bool(basket.items) for basket in baskets), None),
        (5, "attach", 3, (predictions == test.y).mean()),
        (6, "addon", 3, sum(rank <= 3 for rank in ranks) / len(ranks)),
        (7, "upsell", 9, upsell_metrics["naive_bayes", 3]),
    ]
    assert_same_rows(summary_df, expected)
    assert_same_rows(run_pipeline(), expected)
    with pytest.raises(ValueError, match="other settings"):
        full_run.run(
            spark, str(export_folder), output_dir, made_up.ADDON_ITEMS, ANCHOR, TARGET
        )
