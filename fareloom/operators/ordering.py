"""Global ranks and row numbers without moving the whole table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.literals import constant
from fareloom.sources.scratch import checkpoint_with_stats

# monotonically_increasing_id stores the position within a partition in the low 33 bits and the partition id in the rest.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    sql_type: str = "int",
) -> DataFrame:
    """Add consecutive 1-based row numbers as ``output_column``, sorted by ``order_by``, which should have no ties.

    The rows are globally sorted and checkpointed, so the numbers are stable across task retries. Only the
    partition sizes are collected to the driver.
    """
    partition_id = F.shiftright("_place", _POSITION_BITS).cast("int")
    sorted_df = df.orderBy(*order_by).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    checkpointed = checkpoint_with_stats(sorted_df, last_partition=F.max(partition_id))
    last_partition = checkpointed.figures["last_partition"] or 0
    partition_sizes = (
        dict(checkpointed.frame.groupBy(partition_id).count().collect())
        if last_partition
        else {}
    )
    partition_starts = accumulate(
        (partition_sizes.get(index, 0) for index in range(last_partition)), initial=1
    )
    offsets = [
        start - (index << _POSITION_BITS)
        for index, start in enumerate(partition_starts)
    ]
    row_number = F.col("_place") + F.get(
        constant(offsets, "array<bigint>"), partition_id
    )
    return checkpointed.frame.withColumn(output_column, row_number.cast(sql_type)).drop(
        "_place"
    )


def take_top_n(
    df: DataFrame, order_by: Sequence[Column | str], count: int, output_column: str
) -> DataFrame:
    """Return the top ``count`` rows by ``order_by``, ranked in ``output_column``. Each task keeps only its top N."""
    if count < 1:
        raise ValueError(f"A top list needs room for at least one row, got {count}")
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn(output_column, F.row_number().over(Window.orderBy(*order_by)))
    )
