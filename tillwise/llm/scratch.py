"""Temporary shared storage for a job's intermediate tables, cleaned up when the job ends."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from tillwise.workspace import resolve_output_dir

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows contain full documents, so use small row groups to limit writer and reader memory.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}


class Scratch:
    """A new folder of its own under ``spark.checkpoint.dir``, removed on leaving the block.

    Like a checkpoint, a table here outlives the executors that computed it. Unlike one it is
    columnar, so later steps read only the columns that they need.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = resolve_output_dir(spark, None)
        self._numbers = itertools.count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, cleaning up upstream shuffle files."""
        path = f"{self.folder}/{next(self._numbers)}"
        conf = self._spark.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.options(**PARQUET_OPTIONS).parquet(path)
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
        return self._spark.read.schema(df.schema).parquet(path)
