"""Running totals and row numbers over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunkhouse.storage.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum for each entry in `totals`, ordered by `order_cols` and including the current row.

    Sums restart for each group of the `within` columns, which must be non-null. A plain window would sort
    an entire group in one task. Instead, rows are range-partitioned, each partition is summed
    independently, and the totals of the preceding partitions are added as an offset.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_cols = [*within, "_range"]

    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *partition_cols,
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in totals
            ),
        )
        .dropna(how="all", subset=[f"_carried_{name}" for name in totals])
    )

    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (F.sum(value).over(running_window) + F.zeroifnull(f"_carried_{name}")).alias(
            name
        )
        for name, value in totals.items()
    )
    # Only a partition's first group can continue from an earlier one, so there is at most one offset row per partition.
    return partitioned.join(F.broadcast(offsets), partition_cols, "left").select(
        *df.columns, *running_totals
    )


def with_row_numbers(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each group, ordered by `order_cols`."""
    return with_running_totals(df, order_cols, {output_col: F.lit(1)}, within)
