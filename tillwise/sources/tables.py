"""Schemas and batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.sizing import collect_bounded
from tillwise.sources.files import Location

LINE_COLUMNS = ("line_no", "basket_id", "ts", "item", "price")

_LINE_SCHEMA = "line_no bigint, basket_id bigint, ts timestamp_ntz, item string, price decimal(18,2)"

SCHEMAS = {
    "receipt_lines": _LINE_SCHEMA,
    "line_feed": f"feed_no bigint, {_LINE_SCHEMA}, voided boolean",
    "till_exports": "record_no bigint, file_name string, raw_line string",
    "open_carts": (
        "cart_id bigint, ts timestamp_ntz, "
        "cart_lines array<struct<item: string, price: decimal(18,2)>>"
    ),
    "outside_scores": (
        "score_no bigint, scorer string, basket_id bigint, candidate string, prob double"
    ),
    "addon_candidates": "candidate string, list_pos bigint",
    "attach_pairs": "anchor_item string, target_item string",
}

# The add-on candidates and attach pairs are manually maintained config, so they stay small.
MAX_CONFIG_ROWS = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return Location(spark, table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_delivery: int = 1000
) -> DataFrame:
    """Stream an input table, reading up to ``files_per_delivery`` new files per micro-batch."""
    path = table_path(data_dir, name)
    if not Location(spark, path).is_folder():
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_delivery).parquet(path)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the receipt lines, one row per unit sold."""
    return read_table(spark, data_dir, "receipt_lines")


def read_candidates(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the add-on candidates in tie-breaking order."""
    candidates = read_table(spark, data_dir, "addon_candidates").select(
        "list_pos", "candidate"
    )
    return [
        name
        for _, name in sorted(
            collect_bounded(candidates, MAX_CONFIG_ROWS, "candidates")
        )
    ]


def read_attach_pairs(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """Return the (anchor, target) pairs configured for attach rate analysis."""
    pairs = read_table(spark, data_dir, "attach_pairs")
    return sorted(map(tuple, collect_bounded(pairs, MAX_CONFIG_ROWS, "attach pairs")))
