"""Window operations, such as global running totals, that avoid a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sizing import get_partition_count

BUCKET_COLUMN = "_band"
MAX_BUCKETS = 1 << 16


def get_bucket_count(df: DataFrame) -> int:
    """Return the number of buckets needed to spread rows evenly across shuffle partitions."""
    return min(4 * get_partition_count(df), MAX_BUCKETS)


def with_descending_buckets(df: DataFrame, column: str) -> DataFrame:
    """Split ``column`` into similarly sized quantile buckets, ordered from highest value to lowest."""
    num_buckets = get_bucket_count(df)
    quantiles = df.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    )
    boundaries = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    bucketed = Bucketizer(
        splits=boundaries, inputCol=column, outputCol=BUCKET_COLUMN
    ).transform(df)
    return bucketed.withColumn(BUCKET_COLUMN, -F.col(BUCKET_COLUMN).cast("int"))


def with_running_totals(
    bucketed: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running total as ``<name>`` and its group total as ``<name>_total``.

    ``bucketed`` must have a ``BUCKET_COLUMN`` that is non-decreasing in ``order_by`` order. Rows
    are sorted only within their bucket and offset by the sum of the preceding buckets, so even a
    group that spans the whole table is distributed across the cluster. The input is read twice.
    """
    keys = [*group_cols, BUCKET_COLUMN]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(BUCKET_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    bucket_sums = bucketed.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    offsets = bucket_sums.select(
        *keys,
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    # The join keys match the window's partition keys, so both share one shuffle.
    return bucketed.join(offsets.hint("shuffle_hash"), keys).withColumns(
        {
            name: F.col(name) + F.sum(value).over(running_window)
            for name, value in measures.items()
        }
    )


def with_lead(
    bucketed: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the next row's ``value`` in ``order_by`` order, including across bucket boundaries."""
    keys = [*group_cols, BUCKET_COLUMN]
    first_values = bucketed.groupBy(*keys).agg(
        F.min_by(value, order_by).alias(output_col)
    )
    next_bucket_values = first_values.withColumn(
        output_col,
        F.lead(output_col).over(Window.partitionBy(*group_cols).orderBy(BUCKET_COLUMN)),
    )
    lead_in_bucket = F.lead(value).over(Window.partitionBy(*keys).orderBy(order_by))
    joined = bucketed.join(next_bucket_values.hint("shuffle_hash"), keys)
    return joined.withColumn(output_col, F.coalesce(lead_in_bucket, output_col))


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], sequence_col: str
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row with the highest ``sequence_col``.

    Each task keeps one row per key before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.desc(sequence_col))
    )
    return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")
