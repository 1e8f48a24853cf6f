"""Tests for reading CSV files from disk. All records, including malformed ones, are synthetic."""

import gzip
import logging
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests import made_up
from tests.comparing import assert_same_rows
from tillwise.plans import prepare
from tillwise.queries import exports, streams
from tillwise.sources.exports import (
    HEADER,
    TYPED_COLUMNS,
    with_record_numbers,
    parse_records,
    read_csv_lines,
    read_exports,
)
from tillwise.sources.stored import Table
from tillwise.workspace import materialize


def parse_texts(spark, texts):
    return parse_records(
        made_up.create_df(spark, "till_exports", [(0, "f", text) for text in texts])
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_typed_values_or_reports_first_validation_error(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    valid_df = parse_texts(spark, made_up.VALID_RECORDS).select(
        "raw_line", "verdict", *TYPED_COLUMNS
    )
    assert_same_rows(
        valid_df, [(text, "good", *row) for text, row in made_up.VALID_RECORDS.items()]
    )

    expected = [
        (text, "bad", reason)
        for reason, texts in made_up.INVALID_RECORDS.items()
        for text in texts
    ]
    expected += [(text, "skipped", None) for text in (None, "", HEADER)]
    excluded_df = parse_texts(spark, [text for text, *_ in expected])
    assert_same_rows(excluded_df.select("raw_line", "verdict", "reason"), expected)


def test_record_numbers_follow_file_order_across_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    texts = [HEADER, *(f"{n},,Tea,1" for n in range(300))]
    (tmp_path / "a.csv").write_text("\r\n".join(texts), encoding="utf-8-sig")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("\n".join(texts).encode()))
    (tmp_path / "till 3.csv").write_text("\n".join(texts) + "\n")
    (tmp_path / "notes.txt").write_text("not an export")
    records = [
        (name, text) for name in ("a.csv", "b.csv.gz", "till 3.csv") for text in texts
    ]
    expected = [(record_no, *record) for record_no, record in enumerate(records, 1)]
    assert_same_rows(with_record_numbers(read_exports(spark, str(tmp_path))), expected)


def test_rejected_file_is_reported_and_loads_once_fixed(spark, tmp_path, caplog):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(f"{HEADER}\n1,,Tea,2\n1,,Tea,2\n")
    (input_dir / "b.csv").write_text(f"{HEADER}\n2,,Pie,3\n2,,Jam,1,50\n")
    with caplog.at_level(logging.ERROR):
        loaded_df = exports.csv_load(spark, str(input_dir), output_dir).select("item")
    assert_same_rows(loaded_df, zip(["Tea", "Tea"]))
    assert "refused b.csv" in caplog.text
    assert_same_rows(
        Table(spark, f"{output_dir}/refused_files").read(), [("b.csv", 1, 6, "shape")]
    )

    (input_dir / "b.csv").write_text(f"{HEADER}\n2,,Pie,3\n2,,Jam,1.50\n")
    loaded_df = exports.csv_load(spark, str(input_dir), output_dir).select("item")
    assert_same_rows(loaded_df, zip(["Tea", "Tea", "Pie", "Jam"]))


@pytest.fixture
def untidy_folder(tmp_path) -> str:
    """Create nested exports with mixed-case names, a duplicate base name and a non-export file."""
    records = {
        "a.csv": "1,,Tea,2",
        "B.CSV": "2,,Pie,3",
        "sub folder/c+d.Csv.GZ": "3,,Jam,1",
        "till=1/day.csv": "4,,Bun,1",
        "till=2/day.csv": "5,,Ale,1\n5,,Ale,1,50",
        "old/e.csv.bak": "6,,Fig,1",
    }
    for name, record in records.items():
        path = tmp_path / "in 1" / name
        content = f"{HEADER}\n{record}\n".encode()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith("GZ") else content)
    return str(tmp_path / "in 1")


def test_batch_loads_or_reports_every_file(spark, untidy_folder, tmp_path, caplog):
    loaded_df = exports.csv_load(spark, untidy_folder, f"{tmp_path}/out").select(
        "file_name", "item"
    )
    names = ["a.csv", "B.CSV", "sub folder/c+d.Csv.GZ", "till=1/day.csv"]
    assert_same_rows(loaded_df, zip(names, ["Tea", "Pie", "Jam", "Bun"]))
    assert_same_rows(
        Table(spark, f"{tmp_path}/out/ignored_files").read(), [("old/e.csv.bak",)]
    )
    assert [record.getMessage().split(" (")[0] for record in caplog.records] == [
        "ignored old/e.csv.bak",
        "refused till=2/day.csv",
    ]

    statuses = dict.fromkeys(names, "loaded")
    statuses |= {"till=2/day.csv": "refused", "old/e.csv.bak": "ignored"}
    report_df = exports.csv_file_report(spark, untidy_folder).select(
        "file_name", "status"
    )
    assert_same_rows(report_df, statuses.items())
    bad_records_df = exports.csv_bad_records(spark, untidy_folder)
    assert_same_rows(bad_records_df, [(11, "till=2/day.csv", "5,,Ale,1,50", "shape")])


def test_stream_loads_or_reports_every_file(spark, untidy_folder, tmp_path):
    loaded_df = streams.stream_csv_load(spark, untidy_folder, f"{tmp_path}/out")
    assert_same_rows(loaded_df.select("item"), zip(["Tea", "Pie", "Jam", "Bun", "Ale"]))
    assert_same_rows(
        Table(spark, f"{tmp_path}/out/ignored_files").read(), [("old/e.csv.bak",)]
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "file_name"
    )
    assert_same_rows(quarantined_df, [("till=2/day.csv",)])


def test_rejected_files_log_one_error_without_materializing_raw_lines(
    spark, tmp_path, caplog, monkeypatch
):
    for i in range(12):
        (tmp_path / f"{i}.csv").write_text("cut short")
    materialized_columns = set()

    def materialize_spy(df):
        materialized_columns.update(df.columns)
        return materialize(df)

    monkeypatch.setattr("tillwise.sources.exports.materialize", materialize_spy)
    assert exports.csv_load(spark, str(tmp_path)).isEmpty()
    assert len(caplog.records) == 1 and "12 in all" in caplog.text
    assert "item" in materialized_columns and "raw_line" not in materialized_columns


def test_read_csv_lines_maps_columns_by_header(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text(
        "till,gross.price,retail_product_name,data_bon,id_bon\n"
        'x,4.5,"Pie, 12"" \\ `hot`",2024-03-10 02:30:00,7\n'
        "y,,,2024-01-05T08:00,\n"
    )
    expected = [
        (1, 7, made_up.DST_GAP_TIMESTAMP, 'Pie, 12" \\ `hot`', Decimal("4.5")),
        (2, None, datetime(2024, 1, 5, 8), None, None),
    ]
    assert_same_rows(
        read_csv_lines(spark, str(path), {"price": "gross.price"}), expected
    )


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("ts", "yesterday"),
        ("ts", "2024"),
        ("ts", "2024-02-30 10:00:00"),
        ("ts", "2024-02-05 10:00:00+09:00"),
        ("price", "4.505"),
        ("basket_id", "R-7"),
    ],
)
def test_read_csv_lines_raises_on_invalid_or_lossy_cast(spark, tmp_path, column, value):
    path = tmp_path / "sales.csv"
    record = dict.fromkeys(TYPED_COLUMNS, "") | {column: value}
    path.write_text(f"{HEADER}\n{','.join(record.values())}\n")
    with pytest.raises(
        SparkRuntimeException, match=re.escape(f"malformed {column}: {value}")
    ):
        read_csv_lines(spark, str(path))


def test_external_export_supports_string_ids_line_numbers_and_multiline_fields(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x.csv").write_text(
        f"line_no,{HEADER}\n"
        '9,R 7,2024-03-09 10:00:00,"Hot\nPie ",4.500\n'
        '2,R 7,2024-03-10 02:30:00,"",1\n'
        "3,other,,,1\n"
    )
    for _ in range(2):
        features_df = prepare.store_foreign_features(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    result_df = features_df.select("basket_id", "item_names", "total_value", "ts")
    assert_same_rows(
        result_df, [("R 7", ["Hot\nPie "], Decimal("5.5"), made_up.DST_GAP_TIMESTAMP)]
    )
