"""Column profiling queries on the raw tickets and the fare history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators import distributions, profiling
from fareloom.plans.profile import profile_tickets
from fareloom.queries import sql_parts as sql
from fareloom.queries.cleaning import read_raw
from fareloom.schema import FARE, NUMERIC_FIELDS, NUMERIC_INPUTS
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.tables import read_table, repartition_tickets

_SUMMARY_STATS_SQL = """
    avg(value) as mean_value, stddev_samp(value) as std_value, min(value) as min_value,
    quantile_cont(value, 0.25) as q1, median(value) as median_value, quantile_cont(value, 0.75) as q3,
    max(value) as max_value"""

_UNPIVOTED_NUMERIC_SQL = f"""(
    select fare_id, column_name, value
    from (select *, {sql.CALENDAR_COLUMNS} from {sql.HISTORY})
    unpivot include nulls (value for column_name in ({sql.comma_join((FARE, *NUMERIC_INPUTS))})))"""


def profile_raw_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, duplicate rows, summary statistics and outliers for the raw ticket columns."""
    return profile_tickets(
        read_raw(spark, data_dir), new_scratch_path(spark, "profile")
    )


PROFILE_RAW_TICKETS_SQL = f"""
with tickets as (select * exclude (row_id) from {sql.NULLIFIED_RAW_TICKETS}),
cells as (from tickets unpivot include nulls (cell for column_name in (columns(*)))),
numbers as (select column_name, {sql.number("cell")} as value from cells where column_name in {NUMERIC_FIELDS}),
spreads as (select column_name, count(value) as number_count, {_SUMMARY_STATS_SQL} from numbers group by column_name),
outliers as (
    select column_name,
        count(*) filter (value < q1 - 1.5 * (q3 - q1) or value > q3 + 1.5 * (q3 - q1)) as outlier_count
    from numbers join spreads using (column_name) group by column_name),
counts as (
    select column_name, count(*) as row_count,
        count(*) - (select count(*) from (select distinct * from tickets)) as duplicate_count,
        count(*) - count(cell) as missing_count
    from cells group by column_name)
select column_name, row_count, duplicate_count, round_even(1e6 * duplicate_count / row_count, 0) / 1e4 as duplicate_pct,
    missing_count, round_even(1e6 * missing_count / row_count, 0) / 1e4 as missing_pct,
    spreads.* exclude (column_name), outlier_count
from counts left join spreads using (column_name) left join outliers using (column_name)"""


def approx_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile outliers in each raw numeric column using approximate quartiles."""
    return profiling.approximate_outlier_profile(read_raw(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality, which indicates how wide a one-hot encoding would be."""
    return profiling.approximate_distinct_values(
        read_table(spark, data_dir, "raw_tickets")
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and exact quartiles of each numeric fare history column."""
    return profiling.summarize_numeric_columns(
        profiling.numeric_columns(read_table(spark, data_dir, "fare_history"))
    )


NUMERIC_SUMMARY_SQL = f"""
select column_name, count(value) as value_count, {_SUMMARY_STATS_SQL} from {_UNPIVOTED_NUMERIC_SQL} group by column_name"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of numeric fare history columns."""
    return profiling.compute_correlations(
        profiling.numeric_columns(
            repartition_tickets(read_table(spark, data_dir, "fare_history"))
        )
    )


CORRELATION_MATRIX_SQL = f"""
select x.column_name as column_x, y.column_name as column_y, count(x.value + y.value) as pair_count,
    {sql.finite_or_null("corr(x.value, y.value)")} as correlation
from {_UNPIVOTED_NUMERIC_SQL} x join {_UNPIVOTED_NUMERIC_SQL} y using (fare_id)
group by all"""


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of historical fares with 40 equal-width bins."""
    return distributions.histogram(
        read_table(spark, data_dir, "fare_history"), [], FARE, "fare_count"
    )


FARE_HISTOGRAM_SQL = f"""
with fares as (
    select fare, if(min(fare) over () = max(fare) over (), 0.5, 0) as margin,
        min(fare) over () - margin as low, max(fare) over () + margin as high
    from {sql.PRICES} where fare is not null),
bins as (select low, high, cast(unnest(range(40)) as int) as bin_no from (select distinct low, high from fares))
select bin_no, low + bin_no * (high - low) / 40 as bin_low, low + (bin_no + 1) * (high - low) / 40 as bin_high,
    count(fare) as fare_count
from bins left join (select fare, {sql.bin_index("fare", "low", "high")} as bin_no from fares) using (bin_no)
group by all"""


def fare_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth fare density at 200 points to overlay on the histogram."""
    return distributions.density_curve(
        read_table(spark, data_dir, "fare_history"), FARE
    )
