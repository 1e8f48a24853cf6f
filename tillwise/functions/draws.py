"""Deterministic hash-based sampling that depends only on the basket ID and a seed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TEST_PERCENT = 20


def draw(seed: int = SEED) -> Column:
    """Return the basket's sampling key: the MD5 hex digest of ``<seed>:<basket_id>``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("basket_id").cast("string")))


def sampling_hash(seed: int = SEED) -> Column:
    """Return the first 32 bits of the sampling key as an unsigned integer."""
    return F.conv(F.substring(draw(seed), 1, 8), 16, 10).cast("bigint")


def is_test(test_percent: int = TEST_PERCENT, seed: int = SEED) -> Column:
    """Return whether the row's basket is in the test set, or null if ``basket_id`` is null.

    Works on receipt lines as well as baskets, so rows can be filtered to one split before any
    shuffle.
    """
    return sampling_hash(seed) % 100 < test_percent


def split_label(held_out: Column) -> Column:
    """Return ``test`` for held-out rows and ``train`` otherwise."""
    return F.when(held_out, "test").otherwise("train")
