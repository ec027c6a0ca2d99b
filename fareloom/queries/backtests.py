"""Error diagnostics for previously backtested models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators import evaluation
from fareloom.queries import sql_parts as sql
from fareloom.sources.tables import read_table

_MODEL_KEYS = ("backtest", "model_name")
_PREDICTION_PAIRS_SQL = """(
    select *, actual_fare - estimated_fare as error from backtest_pairs
    where isfinite(actual_fare) and isfinite(estimated_fare))"""


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's R2, MAE and RMSE on the train and test splits, and the gaps between the splits."""
    return evaluation.compute_error_metrics(
        read_table(spark, data_dir, "backtest_pairs"), _MODEL_KEYS
    )


BACKTEST_METRICS_SQL = f"""
with sides as (
    select backtest, model_name, is_test, count(*) as size, avg(abs(error)) as mae, sqrt(avg(error * error)) as rmse,
        case
            when count(*) < 2 then null
            when count(distinct actual_fare) = 1 then if(bool_and(error = 0), 1, 0)
            else 1 - avg(error * error) / var_pop(actual_fare) end as r2
    from {_PREDICTION_PAIRS_SQL} group by backtest, model_name, is_test)
select backtest, model_name, coalesce(train.size, 0) as train_rows, coalesce(test.size, 0) as test_rows,
    train.r2 as train_r2, train.mae as train_mae, train.rmse as train_rmse,
    test.r2 as test_r2, test.mae as test_mae, test.rmse as test_rmse,
    train.r2 - test.r2 as r2_gap, test.mae - train.mae as mae_gap, test.rmse - train.rmse as rmse_gap
from (from sides where not is_test) train full join (from sides where is_test) test using (backtest, model_name)"""


def backtest_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models in each backtest by test RMSE and flag the best one."""
    return evaluation.build_leaderboard(
        read_table(spark, data_dir, "backtest_pairs"), *_MODEL_KEYS
    )


BACKTEST_LEADERBOARD_SQL = f"""
select backtest, model_name, count(*) as test_rows, sqrt(avg(error * error)) as test_rmse,
    cast(row_number() over (partition by backtest order by round(test_rmse, 7), model_name) as int) as model_rank,
    model_rank = 1 as is_best
from {_PREDICTION_PAIRS_SQL} where is_test group by backtest, model_name"""


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of each model's test residuals."""
    return evaluation.residual_histogram(
        read_table(spark, data_dir, "backtest_pairs"), _MODEL_KEYS
    )


RESIDUAL_HISTOGRAM_SQL = f"""
with errors as (
    select backtest, model_name, error, if(min(error) over model = max(error) over model, 0.5, 0) as margin,
        min(error) over model - margin as low, max(error) over model + margin as high
    from {_PREDICTION_PAIRS_SQL} where is_test window model as (partition by backtest, model_name)),
bins as (
    select *, cast(unnest(range(40)) as int) as bin_no
    from (select distinct backtest, model_name, low, high from errors))
select backtest, model_name, bin_no, low + bin_no * (high - low) / 40 as bin_low,
    low + (bin_no + 1) * (high - low) / 40 as bin_high, count(error) as pair_count
from bins
left join (select backtest, model_name, error, {sql.bin_index("error", "low", "high")} as bin_no from errors)
    using (backtest, model_name, bin_no)
group by all"""


def actual_vs_predicted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's test predictions on a 40 by 40 grid of actual versus predicted fare."""
    return evaluation.bin_actual_vs_predicted(
        read_table(spark, data_dir, "backtest_pairs"), _MODEL_KEYS
    )


ACTUAL_VS_PREDICTED_GRID_SQL = f"""
select backtest, model_name, {sql.bin_index("actual_fare", "axis_min", "axis_max")} as actual_bin,
    {sql.bin_index("estimated_fare", "axis_min", "axis_max")} as estimated_bin, count(*) as pair_count, axis_min, axis_max
from (
    select *, min(least(actual_fare, estimated_fare)) over model as axis_min,
        max(greatest(actual_fare, estimated_fare)) over model as axis_max
    from {_PREDICTION_PAIRS_SQL} where is_test window model as (partition by backtest, model_name))
group by all"""


def residuals_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's bias and error on the test split across 40 bins of predicted fare."""
    return evaluation.bin_residuals_by_prediction(
        read_table(spark, data_dir, "backtest_pairs"), _MODEL_KEYS
    )


RESIDUALS_VS_PREDICTED_SQL = f"""
select backtest, model_name, bin_no, low + bin_no * (high - low) / 40 as bin_low,
    low + (bin_no + 1) * (high - low) / 40 as bin_high, count(*) as pair_count, avg(error) as mean_residual,
    min(error) as min_residual, max(error) as max_residual, sqrt(avg(error * error)) as rmse
from (
    select *, {sql.bin_index("estimated_fare", "low", "high")} as bin_no
    from (
        select *, if(min(estimated_fare) over model = max(estimated_fare) over model, 0.5, 0) as margin,
            min(estimated_fare) over model - margin as low, max(estimated_fare) over model + margin as high
        from {_PREDICTION_PAIRS_SQL} where is_test window model as (partition by backtest, model_name)))
group by backtest, model_name, bin_no, low, high"""
