"""Majority-class baseline for the classifiers: always predict the most frequent training class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def score(train: DataFrame, examples: DataFrame) -> DataFrame:
    """Set ``p`` to the positive rate of ``train``; return no rows if ``train`` is empty."""
    (positive_rate,) = train.agg(F.avg("label")).first()
    scored = examples.select(
        "basket_id", "label", F.lit(positive_rate).cast("double").alias("p")
    )
    return scored.filter(F.lit(positive_rate is not None))
