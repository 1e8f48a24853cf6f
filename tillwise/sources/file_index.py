"""A data-skipping index that maps ids to the Parquet files that may contain them.

Each data directory has a small index table with the min and max id per file and id block. It works
for any integer column, whether or not the files are sorted by it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sizing import IdFilter

BLOCK_BITS = 10

# Rows whose ids differ only in these low-order bits are written by the same task.
CLUSTER_BITS = 16

_SCHEMA = "name string, block bigint, file string, low bigint, high bigint"

# The leading underscore hides the index from readers of the data directory.
_INDEX_PATH = "_index/blocks"


def cluster_by_id(df: DataFrame, column: str) -> DataFrame:
    """Cluster rows by id range so that nearby ids are written to the same files."""
    with_cluster_key = df.withColumn("_cluster", F.shiftright(column, CLUSTER_BITS))
    return with_cluster_key.hint("rebalance", "_cluster").drop("_cluster")


def write(df: DataFrame, root: str, data_dir: str, columns: Sequence[str]) -> None:
    """Write the index for ``columns``; ``df`` must be read from ``data_dir`` under ``root``."""
    file_path = F.concat(F.lit(f"{data_dir}/"), "_metadata.file_name").alias("file")
    ids = df.select(file_path, *(F.col(name).cast("bigint") for name in columns))
    entries = ids.unpivot("file", list(columns), "name", "id").dropna()
    by_block = entries.groupBy(
        "name", F.shiftright("id", BLOCK_BITS).alias("block"), "file"
    )
    index = by_block.agg(F.min("id").alias("low"), F.max("id").alias("high"))
    index.write.parquet(f"{root}/{data_dir}/{_INDEX_PATH}")


def find_matching_files(
    spark: SparkSession, root: str, data_dirs: Sequence[str], id_filter: IdFilter
) -> list[str]:
    """Return the files that may contain any of the ids, never more than a full scan would list."""
    index = spark.read.schema(_SCHEMA).parquet(
        *(f"{root}/{name}/{_INDEX_PATH}" for name in data_dirs)
    )
    lookup_ids = id_filter.ids.toDF("id")
    is_in_range = F.expr(
        f"block = shiftright(id, {BLOCK_BITS}) AND id BETWEEN low AND high"
    )
    matches = index.filter(F.col("name") == id_filter.column).join(
        lookup_ids, is_in_range, "left_semi"
    )
    return [f"{root}/{file}" for (file,) in matches.select("file").distinct().collect()]
