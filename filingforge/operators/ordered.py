"""Window calculations over ordered groups of any size.

A standard window sends a whole group to one task. ``with_window_measures`` instead range-partitions by the
group and sort keys, splitting a large group into consecutive slices, one per partition. Partial aggregates
provide each slice with a carry value from the others, and a window within the slice computes the result.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from filingforge.session import materialize

_SLICE, _ORDINAL = "_slice", "_ordinal"


class WindowMeasure(NamedTuple):
    """A window calculation in three steps.

    Attributes:
        summary: the partial aggregate over one slice of a group.
        carry: computes the value carried into a slice, given the summary and a window over the group's slices.
        value: computes the result, given the carry and a window over the slice. The carry is null for unsplit groups.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    value: Callable[[Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within each group."""
    return WindowMeasure(
        count("*"),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda carry, window: coalesce(carry, lit(0)) + row_number().over(window),
    )


def group_size() -> WindowMeasure:
    """Return a measure for the row count of each group."""
    return WindowMeasure(
        count("*"),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda carry, window: coalesce(
            carry, count("*").over(_unbounded_frame(window))
        ),
    )


def group_total(column: str) -> WindowMeasure:
    """Return a measure for the sum of ``column`` over each group."""
    return WindowMeasure(
        F.sum(column),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda carry, window: coalesce(
            carry, F.sum(column).over(_unbounded_frame(window))
        ),
    )


def preceding_total(column: str) -> WindowMeasure:
    """Return a measure for the running sum of ``column``, excluding the current row; 0 for a group's first row."""
    return WindowMeasure(
        F.sum(column),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda carry, window: coalesce(carry, lit(0))
        + coalesce(F.sum(column).over(_preceding_frame(window)), lit(0)),
    )


def lag_value(column: str) -> WindowMeasure:
    """Return a measure for the previous row's ``column``; null for a group's first row."""
    return _offset_measure(column, max_by, lag)


def lead_value(column: str) -> WindowMeasure:
    """Return a measure for the next row's ``column``; null for a group's last row."""
    return _offset_measure(column, min_by, lead)


def _offset_measure(
    column: str, boundary_agg: Callable[..., Column], shift: Callable[..., Column]
) -> WindowMeasure:
    return WindowMeasure(
        boundary_agg(column, _ORDINAL),
        lambda summary, window: shift(summary).over(window),
        lambda carry, window: when(
            shift(_ORDINAL).over(window).isNull(), carry
        ).otherwise(shift(column).over(window)),
    )


def last_non_null(column: str) -> WindowMeasure:
    """Return a measure that forward-fills ``column``. Over the union of two tables this is an as-of join."""
    return WindowMeasure(
        max_by(column, when(col(column).isNotNull(), col(_ORDINAL))),
        lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda carry, window: coalesce(
            last(column, ignorenulls=True).over(_cumulative_frame(window)), carry
        ),
    )


def with_window_measures(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed within ``group_by`` groups sorted by ``order_by``.

    An empty ``group_by`` treats the whole table as one group. ``df`` is materialized eagerly to keep
    the partition boundaries stable for the later steps.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .select(
            "*",
            spark_partition_id().alias(_SLICE),
            monotonically_increasing_id().alias(_ORDINAL),
        )
    )
    slice_key = [_SLICE, *group_by]
    group_window = Window.partitionBy(*group_by).orderBy(_SLICE)
    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    carries = (
        partitioned.groupBy(*slice_key)
        .agg(*[measure.summary.alias(name) for name, measure in measures.items()])
        .select(
            *[col(name).alias(f"_cut_{name}") for name in slice_key],
            *[
                measure.carry(col(name), group_window).alias(f"_carry_{name}")
                for name, measure in measures.items()
            ],
            count("*").over(_unbounded_frame(group_window)).alias("_slice_count"),
        )
        .filter(col("_slice_count") > 1)
    )
    join_condition = [col(name).eqNullSafe(col(f"_cut_{name}")) for name in slice_key]
    slice_window = Window.partitionBy(*slice_key).orderBy(_ORDINAL)
    return partitioned.join(broadcast(carries), join_condition, "left").select(
        *df.columns,
        *[
            measure.value(col(f"_carry_{name}"), slice_window).alias(name)
            for name, measure in measures.items()
        ],
    )


def flag_median_rows(
    df: DataFrame, group_by: Sequence[str], value_col: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Add ``is_middle``, flagging the one or two rows per group whose mean ``value_col`` is the exact median.

    ``tie_breakers`` distinguishes rows with equal values, so a very frequent value can also span partitions.
    """
    ranked = with_window_measures(
        df,
        group_by,
        [value_col, *tie_breakers],
        _position=position(),
        _size=group_size(),
    )
    is_middle = F.abs(2 * col("_position") - col("_size") - 1) <= 1
    return ranked.select(*df.columns, is_middle.alias("is_middle"))
