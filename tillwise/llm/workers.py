"""Cache expensive objects in each Python worker for reuse across tasks."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

Built = TypeVar("Built")

MAX_SOURCE_BYTES = 256 << 20


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], Built], source: bytes
) -> Callable[[], Built]:
    """Return a getter that lazily builds and caches ``factory(source)`` in each worker.

    The object is stored in the worker's copy of a broadcast value, so Spark frees both together.
    """
    if len(source) > MAX_SOURCE_BYTES:
        raise ValueError(f"cannot broadcast more than {MAX_SOURCE_BYTES:,} bytes")
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create
