"""Read and validate the tills' CSV exports.

Exports are read as ``file_name`` and ``raw_line``, one record per line of text, and are validated
against the fields declared below. Spark's own CSV parser is lenient about stray quotes and number
formats, so it cannot reliably detect malformed records.

An export is any file in or below the input directory whose name ends in ``.csv`` or ``.csv.gz``
(case-insensitive). It is identified by its path relative to that directory. As usual in Spark,
empty files and names that start with a dot or an underscore are ignored.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.sizing import broadcast_if_small, create_small_dataframe
from tillwise.sources.files import Location
from tillwise.sources.tables import has_table, read_table, stream_table
from tillwise.workspace import materialize


class ExportField(NamedTuple):
    """An export field's CSV header name, target column, Spark type and validation regex."""

    heading: str
    column: str
    type: str
    pattern: str | None


FIELDS = (
    ExportField("id_bon", "basket_id", "bigint", r"\d{1,18}"),
    ExportField(
        "data_bon", "ts", "timestamp_ntz", r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    ),
    ExportField("retail_product_name", "item", "string", None),
    ExportField(
        "SalePriceWithVAT", "price", "decimal(18,2)", r"-?\d{1,16}(?:\.\d\d?)?"
    ),
)
HEADER = ",".join(field.heading for field in FIELDS)
TYPED_COLUMNS = tuple(field.column for field in FIELDS)

# An RFC 4180 field is quoted, with embedded quotes doubled, or has no quote, comma or line break.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'

# Formats accepted in third-party CSV files: only those that cast exactly to each type.
_STRICT_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6}0*)?)?",
    "decimal(18,2)": r"[+-]?\d*(?:\.\d{0,2}0*)?",
}

_LANDING_TABLE = "till_exports"
_ALL_FILES_OPTIONS = {"recursiveFileLookup": True}
_CSV_FILES_OPTIONS = {
    **_ALL_FILES_OPTIONS,
    "pathGlobFilter": "*.[cC][sS][vV]{,.[gG][zZ]}",
}


def read_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw export records, with the columns that :func:`with_record_numbers` needs.

    If ``input_dir`` contains the landing table ``till_exports`` (one row per line of text), that
    table is read instead of the CSV files.
    """
    if has_table(spark, input_dir, _LANDING_TABLE):
        return read_table(spark, input_dir, _LANDING_TABLE)
    return spark.read.text(input_dir, **_CSV_FILES_OPTIONS).select(
        *_text_columns(spark, input_dir), *_position_columns()
    )


def stream_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream raw export records, without record numbers, as files arrive in ``input_dir``."""
    if has_table(spark, input_dir, _LANDING_TABLE):
        return stream_table(spark, input_dir, _LANDING_TABLE).drop("record_no")
    return spark.readStream.text(input_dir, **_CSV_FILES_OPTIONS).select(
        *_text_columns(spark, input_dir)
    )


def list_ignored_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``file_name`` of each non-export file in ``input_dir``, without reading it."""
    if has_table(spark, input_dir, _LANDING_TABLE):
        return create_small_dataframe(spark, [], "file_name string")
    all_files, csv_files = (
        spark.read.load(input_dir, "binaryFile", **options).select(
            _file_name(spark, input_dir)
        )
        for options in (_ALL_FILES_OPTIONS, _CSV_FILES_OPTIONS)
    )
    return all_files.subtract(csv_files)


def with_record_numbers(records: DataFrame, output_col: str = "record_no") -> DataFrame:
    """Materialize all records of a set of files and number them by file name and line order.

    Files stay splittable: each split's numbering continues from the previous split. Drop the raw
    text first if it is no longer needed.
    """
    materialized = materialize(records)
    if output_col in materialized.columns:
        return materialized
    split_key = ["file_name", "_at"]
    split_stats = materialized.groupBy(split_key).agg(
        F.count("*").alias("n"), F.max("_id").alias("last")
    )
    offset = F.sum("n").over(Window.orderBy(split_key)) - F.col("last")
    offsets = broadcast_if_small(split_stats.select(*split_key, offset.alias("_shift")))
    record_number = (F.col("_id") + F.col("_shift")).alias(output_col)
    return materialized.join(offsets, split_key).select(
        record_number, *materialized.drop("_at", "_id").columns
    )


def parse_records(exports: DataFrame) -> DataFrame:
    """Add the typed columns, a ``verdict`` (skipped, good or bad) and a rejection ``reason``.

    Blank lines and headers are skipped. Fields are unquoted but not trimmed, and empty fields
    become null. The reason is ``shape`` for a malformed CSV structure, otherwise the name of the
    first invalid column. The typed columns are only meaningful for valid records.
    """
    raw_line = F.col("raw_line")
    text_fields = _extract_fields()
    typed_fields = {
        field.column: text_fields[field.column].try_cast(field.type) for field in FIELDS
    }
    field_patterns = [
        (
            f'(?:{field.pattern}|"{field.pattern}"|""|)'
            if field.pattern
            else _CSV_FIELD_PATTERN
        )
        for field in FIELDS
    ]

    def matches_fields(patterns: list[str], suffix: str) -> Column:
        return raw_line.rlike(r"\A" + ",".join(patterns) + suffix)

    is_skipped = raw_line.isNull() | raw_line.isin("", HEADER)
    is_valid_ts = text_fields["ts"].isNull() | typed_fields["ts"].isNotNull()
    # Valid records need a single regex match. Only invalid ones reach the remaining checks.
    reason = (
        F.when(is_skipped | (matches_fields(field_patterns, r"\z") & is_valid_ts), None)
        .when(~matches_fields([_CSV_FIELD_PATTERN] * len(FIELDS), r"\z"), "shape")
        .when(~matches_fields(field_patterns[:1], ","), "basket_id")
        .when(~(matches_fields(field_patterns[:2], ",") & is_valid_ts), "ts")
        .otherwise("price")
    )
    verdict = (
        F.when(is_skipped, "skipped")
        .when(F.col("reason").isNull(), "good")
        .otherwise("bad")
    )
    return exports.withColumns({**typed_fields, "reason": reason}).withColumn(
        "verdict", verdict
    )


def read_csv_lines(
    spark: SparkSession,
    path: str,
    column_mapping: Mapping[str, str] | None = None,
    text_ids: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Read receipt lines from arbitrary CSV files with a header, ignoring extra columns.

    ``column_mapping`` maps target columns to CSV header names that differ from the till format.
    Lines are numbered in file order unless it includes ``line_no``. ``text_ids`` keeps
    ``basket_id`` as a string. ``line_breaks`` allows multiline quoted fields, but makes files
    unsplittable.

    Empty fields become null, quoted or not. A value that cannot be cast exactly, such as a price
    of 4.505, a timestamp with a time zone or a date without a time, fails the job.
    """
    csv_options = {
        "escape": '"',
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": line_breaks,
    }
    raw_records = spark.read.csv(path, header=True, **csv_options, **_ALL_FILES_OPTIONS)
    column_mapping = {field.column: field.heading for field in FIELDS} | dict(
        column_mapping or {}
    )
    types = {"line_no": "bigint"} | {field.column: field.type for field in FIELDS}
    types |= {"basket_id": "string"} if text_ids else {}
    columns = [
        _strict_cast(column_mapping[name], name, types[name])
        for name in types
        if name in column_mapping
    ]
    if "line_no" in column_mapping:
        return raw_records.select(columns)
    with_positions = raw_records.select(
        *columns, _file_name(spark, path), *_position_columns()
    )
    return with_record_numbers(with_positions, "line_no").drop("file_name")


def _strict_cast(source_col: str, target_col: str, data_type: str) -> Column:
    raw_value = F.col("`{}`".format(source_col.replace("`", "``")))
    if data_type == "string":
        return raw_value.alias(target_col)
    value = F.when(
        raw_value.rlike(rf"\A *{_STRICT_TYPE_PATTERNS[data_type]} *\z"),
        raw_value.try_cast(data_type),
    )
    error = F.raise_error(F.concat(F.lit(f"malformed {target_col}: "), raw_value))
    return F.coalesce(value, F.when(raw_value.isNotNull(), error)).alias(target_col)


def _text_columns(spark: SparkSession, input_dir: str) -> list[Column]:
    return [_file_name(spark, input_dir), F.col("value").alias("raw_line")]


def _file_name(spark: SparkSession, base_path: str) -> Column:
    """Return the path relative to ``base_path``, or the full path if the base is a file or glob."""
    # Spark reports file paths URI-encoded.
    encoded_path = F.regexp_replace("_metadata.file_path", "^[^/]*(?://[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    root = Location(spark, base_path).absolute_path().rstrip("/") + "/"
    relative_path = F.when(path.startswith(root), F.substr(path, F.lit(len(root) + 1)))
    return relative_path.otherwise(path).alias("file_name")


def _position_columns() -> list[Column]:
    split_start = F.col("_metadata.file_block_start").alias("_at")
    return [split_start, F.monotonically_increasing_id().alias("_id")]


def _extract_fields() -> dict[str, Column]:
    """Extract and unquote the fields of a valid record, where only the item can contain commas."""
    head = "substring_index(raw_line, ',', 2)"
    tail = "substring_index(raw_line, ',', -1)"
    item_length = f"length(raw_line) - length({head}) - length({tail}) - 2"
    field_exprs = {
        "basket_id": "substring_index(raw_line, ',', 1)",
        "ts": f"substring_index({head}, ',', -1)",
        "item": f"substr(raw_line, length({head}) + 2, {item_length})",
        "price": tail,
    }
    return {column: _unquote(expr) for column, expr in field_exprs.items()}


def _unquote(expr: str) -> Column:
    unquoted = f"""replace(substr({expr}, 2, length({expr}) - 2), '""', '"')"""
    return F.expr(f"""nullif(if(startswith({expr}, '"'), {unquoted}, {expr}), '')""")
