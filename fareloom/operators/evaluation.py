"""Error metrics and residual analysis for fare predictions.

The input is a predictions DataFrame with ``actual_fare``, ``estimated_fare``, ``is_test`` and any grouping columns.
Rows missing either fare are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.operators.distributions import (
    BINS,
    bin_edges,
    bin_number,
    histogram,
    value_ranges,
)
from fareloom.operators.joins import join_lookup
from fareloom.operators.quantiles import stable_mean_sql
from fareloom.schema import FARE, field_names
from fareloom.sources.scratch import checkpoint_with_stats

SPLIT_CONDITIONS = {"train": "not is_test", "test": "is_test"}
BASE_METRICS = ("r2", "mae", "rmse")
METRICS = tuple(
    f"{split}_{name}" for split in SPLIT_CONDITIONS for name in BASE_METRICS
)
GAP_EXPRESSIONS = {
    "r2_gap": "train_r2 - test_r2",
    "mae_gap": "test_mae - train_mae",
    "rmse_gap": "test_rmse - train_rmse",
}


def with_errors(predictions_df: DataFrame) -> DataFrame:
    """Drop rows missing either fare and add the ``residual`` (actual minus predicted), absolute and squared error."""
    residuals_df = predictions_df.dropna(
        subset=["actual_fare", "estimated_fare"]
    ).selectExpr("*", "actual_fare - estimated_fare as residual")
    return residuals_df.selectExpr(
        "*", "abs(residual) as absolute_error", "residual * residual as squared_error"
    )


def compute_prediction_errors(
    predictions_df: DataFrame, id_column: str, target_name: str = FARE
) -> DataFrame:
    """Build the table of test predictions and errors that accompanies a trained model."""
    (target,) = field_names([target_name])
    return with_errors(predictions_df.where("is_test")).selectExpr(
        id_column,
        f"actual_fare as `actual_{target}`",
        f"estimated_fare as `predicted_{target}`",
        "residual",
        "absolute_error",
        "squared_error",
    )


def base_metrics_sql(condition: str = "true") -> dict[str, str]:
    """Return SQL aggregates for ``rows`` and ``BASE_METRICS`` over :func:`with_errors` rows matching ``condition``."""
    filter_clause = f"filter (where {condition})"
    r2 = f"""case
        when count(*) {filter_clause} < 2 then null
        when min(actual_fare) {filter_clause} = max(actual_fare) {filter_clause} then if(max(absolute_error) {filter_clause} = 0, 1, 0)
        else 1 - try_divide(avg(squared_error) {filter_clause}, var_pop(actual_fare) {filter_clause}) end"""
    error_metrics = {
        "mae": f"avg(absolute_error) {filter_clause}",
        "rmse": f"sqrt(avg(squared_error) {filter_clause})",
    }
    return {"rows": f"count(*) {filter_clause}", "r2": r2, **error_metrics}


def compute_error_metrics(
    predictions_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's row count, R2, MAE and RMSE per split, and the train/test gaps.

    A positive gap means the test split performs worse. R2 requires at least two rows; if all actual fares are
    equal, it is 1 for perfect predictions and 0 otherwise.
    """
    aggregates = [
        f"{sql} as {split}_{name}"
        for split, condition in SPLIT_CONDITIONS.items()
        for name, sql in base_metrics_sql(condition).items()
    ]
    metrics_df = (
        with_errors(predictions_df).groupBy(*keys).agg(*map(F.expr, aggregates))
    )
    gap_exprs = [
        f"{difference} as {name}" for name, difference in GAP_EXPRESSIONS.items()
    ]
    return metrics_df.selectExpr(*keys, "train_rows", "test_rows", *METRICS, *gap_exprs)


def build_leaderboard(
    predictions_df: DataFrame, group_column: str, model_column: str
) -> DataFrame:
    """Rank models within each ``group_column`` value by ascending test RMSE, breaking ties by name."""
    mse_sql = stable_mean_sql(
        "avg(squared_error)", "min(squared_error)", "max(squared_error)"
    )
    scores_df = (
        with_errors(predictions_df.where("is_test"))
        .groupBy(group_column, model_column)
        .agg(F.count("*").alias("test_rows"), F.expr(f"sqrt({mse_sql}) as test_rmse"))
    )
    rank = F.row_number().over(
        Window.partitionBy(group_column).orderBy("test_rmse", model_column)
    )
    return scores_df.withColumn("model_rank", rank).withColumn(
        "is_best", F.expr("model_rank = 1")
    )


def residual_histogram(
    predictions_df: DataFrame, keys: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute a histogram of each group's test residuals."""
    return histogram(
        with_errors(predictions_df.where("is_test")),
        keys,
        "residual",
        "pair_count",
        bins,
    )


def bin_residuals_by_prediction(
    predictions_df: DataFrame, keys: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Summarize each group's test residuals over equal-width bins of predicted fare. Empty bins are omitted."""
    points_df = with_errors(predictions_df.where("is_test")).selectExpr(
        *keys, "estimated_fare as value", "residual"
    )
    with_ranges_df = join_lookup(
        points_df, value_ranges(points_df, keys), keys, weight="size"
    )
    aggregates = {
        "pair_count": "count(*)",
        "mean_residual": "avg(residual)",
        "min_residual": "min(residual)",
        "max_residual": "max(residual)",
        "rmse": "sqrt(avg(residual * residual))",
    }
    grouped = with_ranges_df.groupBy(
        *keys, "low", "high", bin_number("value", "low", "high", bins).alias("bin_no")
    )
    summary_df = grouped.agg(
        *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )
    return summary_df.selectExpr(*keys, "bin_no", *bin_edges(bins), *aggregates)


def bin_actual_vs_predicted(
    predictions_df: DataFrame, keys: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute each group's 2D histogram of actual vs. predicted test fares, for a scatter plot of bounded size.

    Both axes use the same bounds, so exact predictions lie on the diagonal. Empty bins are omitted.
    """
    points_df = with_errors(predictions_df.where("is_test")).select(
        *keys, "actual_fare", "estimated_fare"
    )
    bounds_df = points_df.groupBy(*keys).agg(
        F.expr("min(least(actual_fare, estimated_fare)) as axis_min"),
        F.expr("max(greatest(actual_fare, estimated_fare)) as axis_max"),
        F.count("*").alias("size"),
    )
    bin_columns = {
        f"{axis}_bin": bin_number(f"{axis}_fare", "axis_min", "axis_max", bins)
        for axis in ("actual", "estimated")
    }
    binned_df = join_lookup(
        points_df, checkpoint_with_stats(bounds_df), keys, weight="size"
    ).withColumns(bin_columns)
    counts_df = binned_df.groupBy(*keys, *bin_columns, "axis_min", "axis_max").agg(
        F.count("*").alias("pair_count")
    )
    return counts_df.select(*keys, *bin_columns, "pair_count", "axis_min", "axis_max")
