"""Checkpoint intermediate results to a shared directory so that jobs survive executor loss."""

import os
import threading
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import run_concurrently

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHARED_DIR_ENV_VAR = "TILLWISE_SHARED_DIR"

_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, the context's checkpoint folder or ``$TILLWISE_SHARED_DIR`` stands in. The
    library never picks a folder itself, because it cannot know which ones the executors share.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or checkpoint_dir
            or os.environ.get(SHARED_DIR_ENV_VAR)
        )
        if not shared_dir:
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/tillwise-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory to avoid recomputing it on reuse."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    return run_concurrently(*(partial(materialize, frame) for frame in frames))
