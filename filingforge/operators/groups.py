"""Skew-tolerant aggregation and ranking. Large groups are partially aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, struct, when, xxhash64

from filingforge.operators.lookup import fits_broadcast
from filingforge.session import shuffle_partitions

ROWS_PER_TASK = 500_000
_NUM_BUCKETS = 4_096


def aggregate_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Aggregate by nearly unique ``keys``, in partitions of about ``ROWS_PER_TASK`` rows.

    Map-side aggregation saves nothing for such keys and makes each task buffer its entire input, so rows are
    repartitioned first, in a single shuffle. Rows are eagerly counted per hash bucket of the key, and skewed buckets
    still use map-side aggregation so that a hot key never ends up in a single task.

    Args:
        sized_by: a DataFrame with similar keys that is cheaper to count. Affects partitioning only, never the result.
    """
    sized_by = rows if sized_by is None else sized_by
    if fits_broadcast(sized_by):
        return rows.groupBy(*keys).agg(*agg_exprs)
    bucket = pmod(xxhash64(*keys), lit(_NUM_BUCKETS))
    bucket_sizes = dict(sized_by.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    num_partitions = max(
        total_rows // ROWS_PER_TASK + 1, shuffle_partitions(rows.sparkSession)
    )
    is_skewed = bucket.isin(
        [
            i
            for i, size in bucket_sizes.items()
            if size > total_rows / _NUM_BUCKETS + ROWS_PER_TASK
        ]
    )
    non_skewed_df = (
        rows.filter(~is_skewed)
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    return non_skewed_df.union(rows.filter(is_skewed).groupBy(*keys).agg(*agg_exprs))


def max_row_per_group(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str | Column]
) -> DataFrame:
    """Return the row of each group that sorts highest on ``columns``, compared in order with nulls lowest."""
    return (
        rows.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_greatest"))
        .select(*keys, "_greatest.*")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based ``rank_no``.

    For limits of up to 1,000, Spark applies the limit both before and after the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= count)


def top(rows: DataFrame, order: Sequence[str | Column], count: int) -> DataFrame:
    """Return the top ``count`` rows overall, with a 1-based ``rank_no``. The limit is applied before the window."""
    return (
        rows.orderBy(*order)
        .limit(count)
        .withColumn("rank_no", row_number().over(Window.orderBy(*order)))
    )


def most_frequent(name: str, count: str) -> Column:
    """Aggregate pre-counted rows to the non-null ``name`` with the highest ``count``. Ties go to the smallest value."""
    sort_key = struct(-col(count), col(name))
    return F.min(when(col(name).isNotNull(), sort_key))[name]
