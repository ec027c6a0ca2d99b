"""Exact group statistics, including quantiles, for groups of any size.

Spark's ``median`` and ``percentile`` collect all distinct values of a group in one task. Here the first scan
only counts each group's values in narrow histogram *buckets*, which allows map-side aggregation. The cumulative
counts identify the buckets that contain the target ranks, and the next scan considers only those buckets.
A bucket that is still too large to sort is split again; one with a single distinct value is resolved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.operators.joins import join_lookup
from fareloom.operators.reshape import stack_columns
from fareloom.sources.scratch import SizedCheckpoint, checkpoint_with_stats

MEDIAN = {"median_value": 0.5}
QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

# Maximum number of sub-buckets per bucket, which also bounds the rows that a task sorts for it.
MAX_PIECES = 2**18
# Buckets per doubling of the value: coarse when there are many groups, fine when there are only a few.
COARSE, FINE = 16, 2048

_MOMENTS = (
    "row_count",
    "value_count",
    "mean_value",
    "std_value",
    "min_value",
    "max_value",
)
_EXTENT = ("count(_value) as _size", "min(_value) as _low", "max(_value) as _high")


def describe(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float] = MEDIAN,
    resolution: int = COARSE,
) -> DataFrame:
    """Compute statistics of the ``value`` column grouped by ``keys``, including groups with null keys.

    The output has the keys, ``row_count`` and, over the non-null values, ``value_count``, ``mean_value``,
    ``std_value`` (sample), ``min_value``, ``max_value`` and one column per entry of ``quantiles``. Quantile
    p of n sorted values is taken at position p * (n - 1), with linear interpolation.
    """
    values = frame.select(*keys, F.col(value).cast("double").alias("_value"))
    positions = {
        name: f"{probability!r}D * (value_count - 1)"
        for name, probability in quantiles.items()
    }
    contains_quantile = " or ".join(
        f"(_below <= ceil({position}) and floor({position}) < _below + _size)"
        for position in positions.values()
    )
    max_unresolved_size = F.expr("coalesce(max(if(_low < _high, _size, 0)), 0)")

    buckets = checkpoint_with_stats(
        _build_initial_buckets(values, keys, resolution).where(
            f"value_count = 0 or {contains_quantile}"
        ),
        fullest=max_unresolved_size,
    )
    bucket_dfs = [buckets.frame]
    while buckets.figures["fullest"] > MAX_PIECES:
        buckets = checkpoint_with_stats(
            _refine_buckets(values, buckets, keys).where(contains_quantile),
            fullest=max_unresolved_size,
        )
        bucket_dfs.append(buckets.frame)
    if buckets.figures["fullest"]:
        bucket_dfs.append(
            _refine_buckets(values, buckets, keys).where(contains_quantile)
        )

    all_buckets_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        bucket_dfs,
    )
    moment_exprs = [F.expr(f"max({name}) as {name}") for name in _MOMENTS]
    return all_buckets_df.groupBy(*keys).agg(
        *moment_exprs,
        *(
            _interpolate_quantile(position).alias(name)
            for name, position in positions.items()
        ),
    )


def describe_columns(
    frame: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Run :func:`describe` on whole columns: one row per ``column_name``, with its null count in ``missing_count``."""
    numeric_df = frame.selectExpr(
        *(f"double(`{name}`) as `{name}`" for name in columns)
    )
    # Add an all-null row so that every column has a group even if the table is empty.
    padding_df = frame.sparkSession.range(1, numPartitions=1).select()
    stacked_df = stack_columns(
        numeric_df.unionByName(padding_df, allowMissingColumns=True), columns
    )
    stats_df = describe(stacked_df, ["column_name"], "value", quantiles, FINE)
    return stats_df.withColumn(
        "missing_count", F.expr("row_count - 1 - value_count")
    ).drop("row_count")


def with_fences(quartiles_df: DataFrame) -> DataFrame:
    """Add Tukey's fences, 1.5 interquartile ranges below ``q1`` and above ``q3``."""
    return quartiles_df.selectExpr(
        "*", "q1 - 1.5D * (q3 - q1) as fence_low", "q3 + 1.5D * (q3 - q1) as fence_high"
    )


def stable_mean_sql(mean: str, low: str, high: str) -> str:
    """Build SQL for a mean that is safe to rank: equal means tie regardless of summation order.

    The last two digits of a floating-point sum depend on that order, so they are rounded off.
    """
    return f"if({low} < {high}, double(format_string('%.13e', {mean})), {low})"


def _build_initial_buckets(
    values: DataFrame, keys: Sequence[str], resolution: int
) -> DataFrame:
    """Bucket values on a log scale, which needs no prior scan, and attach the group's moments to each bucket."""
    bucket_keys = [
        F.expr("sign(_value) as _sign"),
        F.expr(f"floor(log2(abs(_value)) * {resolution}) as _step"),
    ]
    agg_exprs = [
        "count(*) as _rows",
        "sum(_value) as _sum",
        "var_pop(_value) as _variance",
    ]
    buckets_df = values.groupBy(*keys, *bucket_keys).agg(
        *map(F.expr, [*_EXTENT, *agg_exprs])
    )
    partition_by = _partition_by_sql(keys)
    totals_df = buckets_df.selectExpr(
        "*",
        f"sum(_rows) over ({partition_by}) as row_count",
        f"sum(_size) over ({partition_by}) as value_count",
        f"try_divide(sum(_sum) over ({partition_by}), sum(_size) over ({partition_by})) as _mean",
        f"min(_low) over ({partition_by}) as min_value",
        f"max(_high) over ({partition_by}) as max_value",
    )
    sum_squares = f"sum(_size * (_variance + pow(try_divide(_sum, _size) - _mean, 2))) over ({partition_by})"
    return totals_df.selectExpr(
        "*",
        f"{stable_mean_sql('_mean', 'min_value', 'max_value')} as mean_value",
        f"sqrt(try_divide(if(min_value = max_value, 0, {sum_squares}), value_count - 1)) as std_value",
        f"sum(_size) over ({partition_by} order by _low) - _size as _below",
    ).select(*keys, *_MOMENTS, "_below", "_size", "_low", "_high")


def _refine_buckets(
    values: DataFrame, buckets: SizedCheckpoint, keys: Sequence[str]
) -> DataFrame:
    """Split each unresolved bucket by distinct value or, if it is too large, into equal-width sub-buckets."""
    passthrough_columns = [*keys, "row_count", "value_count", "_below"]
    unresolved_df = buckets.frame.where("_low < _high").select(
        *passthrough_columns, "_size", "_low", "_high"
    )
    joined_df = join_lookup(
        values, buckets.narrowed_to(unresolved_df), keys, weight="row_count"
    )
    in_range_df = joined_df.where("_value between _low and _high")
    sub_bucket_key = f"if(_size <= {MAX_PIECES}, _value, floor((_value - _low) / (_high - _low) * {MAX_PIECES}))"
    sub_buckets_df = in_range_df.groupBy(
        *passthrough_columns, F.expr(f"{sub_bucket_key} as _piece")
    ).agg(*map(F.expr, _EXTENT))
    rank_offset = F.expr(
        f"_below + sum(_size) over ({_partition_by_sql([*keys, '_below'])} order by _low) - _size"
    )
    return sub_buckets_df.withColumn("_below", rank_offset).drop("_piece")


def _interpolate_quantile(position: str) -> Column:
    lower, upper = (
        f"max(if(_low = _high and {round_func}({position}) - _below between 0 and _size - 1, _low, null))"
        for round_func in ("floor", "ceil")
    )
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def _partition_by_sql(keys: Sequence[str]) -> str:
    return "partition by " + ", ".join(f"`{key}`" for key in keys)
