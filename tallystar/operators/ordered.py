"""Window functions over groups too large for one task, up to a whole table.

A plain window sends each group to a single task. Here the sorted rows are split into slices, one
per range partition. Windows run within each slice, and per-slice aggregates carry state over to
later slices. Only the group at a slice boundary can continue into the adjacent slice, so there is
at most one carryover row per partition, and these rows are safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallystar.sources.workspace import checkpoint

GROUP = "_group"
SLICE = "_slice"
POSITION = "_position"

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def sort_into_slices(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Sort each `by` group, or the whole table, into slices for the functions of this module.

    Callers may filter rows and add columns between those calls. The result is checkpointed
    because range boundaries are sampled and would differ if it were recomputed.
    """
    # The source partition is the last sort key so that even identical rows spread over slices.
    sorted_df = df.withColumn(SLICE, spark_partition_id()).orderBy(
        *by, *order_by, SLICE
    )
    metadata_columns = {
        GROUP: struct(*by) if by else lit(0),
        SLICE: spark_partition_id(),
        POSITION: monotonically_increasing_id() % _ROWS_PER_PARTITION,
    }
    return checkpoint(sorted_df.withColumns(metadata_columns))


def add_row_numbers(
    df: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Prepend a column of consecutive row numbers, starting at 1 in the given order."""
    sliced = sort_into_slices(df, order_by)
    row_number = zeroifnull("_carried_rows") + col(POSITION) + 1
    return _with_slice_offsets(sliced, {"rows": lit(1)}).select(
        row_number.alias(name), *df.columns
    )


def with_running_totals(sliced: DataFrame, **amounts: Column) -> DataFrame:
    """Add a per-group running total of each non-null amount, including the current row."""
    running_window = _slice_window(asc(POSITION)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = {
        name: F.sum(amount).over(running_window) + zeroifnull(f"_carried_{name}")
        for name, amount in amounts.items()
    }
    with_offsets = _with_slice_offsets(sliced, amounts)
    return with_offsets.withColumns(totals).drop(
        *(f"_carried_{name}" for name in amounts)
    )


def with_previous(sliced: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the last non-null `value` before the row in its group."""
    return _with_nearest_non_null(sliced, name, value, direction=1)


def with_next(sliced: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the first non-null `value` after the row in its group."""
    return _with_nearest_non_null(sliced, name, value, direction=-1)


def _with_nearest_non_null(
    sliced: DataFrame, name: str, value: Column, direction: int
) -> DataFrame:
    position = col(POSITION) * direction
    boundary_values = sliced.groupBy(GROUP, SLICE).agg(
        max_by(value, when(value.isNotNull(), position)).alias("edge")
    )
    preceding_slices = _before(
        Window.partitionBy(GROUP).orderBy(col(SLICE) * direction)
    )
    carryover = boundary_values.select(
        GROUP, SLICE, last("edge", True).over(preceding_slices).alias("_carried")
    )
    nearest = coalesce(
        last(value, True).over(_before(_slice_window(position))), "_carried"
    )
    return (
        _join_slice_carryover(sliced, carryover)
        .withColumn(name, nearest)
        .drop("_carried")
    )


def _with_slice_offsets(sliced: DataFrame, amounts: dict[str, Column]) -> DataFrame:
    slice_totals = sliced.groupBy(GROUP, SLICE).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_slices = _before(Window.partitionBy(GROUP).orderBy(SLICE))
    offsets = [
        F.sum(name).over(preceding_slices).alias(f"_carried_{name}") for name in amounts
    ]
    return _join_slice_carryover(sliced, slice_totals.select(GROUP, SLICE, *offsets))


def _join_slice_carryover(sliced: DataFrame, carryover: DataFrame) -> DataFrame:
    non_null_carryover = carryover.filter(col(carryover.columns[-1]).isNotNull())
    return sliced.join(broadcast(non_null_carryover), [GROUP, SLICE], "left")


def _slice_window(order_by: Column) -> WindowSpec:
    return Window.partitionBy(GROUP, SLICE).orderBy(order_by)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
