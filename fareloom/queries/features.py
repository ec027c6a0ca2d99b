"""Queries that prepare the fare history for modelling: validation, imputation, encoding, sampling and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.models.encoding import Encoding, EncodingRules
from fareloom.models.matrix import FeatureMatrix
from fareloom.operators import sampling
from fareloom.operators.model_inputs import model_rows, summarize_readiness
from fareloom.queries import sql_parts as sql
from fareloom.schema import (
    CATEGORICAL_INPUTS,
    FARE,
    HEADERS,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
)
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.tables import read_table, repartition_tickets


def read_matrix(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    """Read the fare history as a feature matrix, with the default encoding fitted on the train split."""
    return FeatureMatrix.from_tickets(
        repartition_tickets(read_table(spark, data_dir, "fare_history")), "fare_id"
    )


def read_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fare history rows used for training."""
    return model_rows(read_table(spark, data_dir, "fare_history")).where("not is_test")


def _unpivot_inputs_sql(input_names: tuple[str, ...]) -> str:
    return sql.union_all(
        f"select fare_id, is_test, {index} as input_no, '{HEADERS[name]}' as input_name, {name} as value from used"
        for index, name in enumerate(input_names)
    )


_FITTED_ENCODING_SQL = f"""
with used as {sql.MODEL_ROWS},
numbers as ({_unpivot_inputs_sql(NUMERIC_INPUTS)}),
texts as ({_unpivot_inputs_sql(CATEGORICAL_INPUTS)}),
numeric_inputs as (
    select input_no, input_name, count(value) as train_count, count(*) - count(value) as missing_count, fill_number,
        avg(filled) as mean_value, stddev_pop(filled) as std_value, min(filled) as min_value, max(filled) as max_value
    from (
        select *, median(value) over (partition by input_no) as fill_number, coalesce(value, fill_number) as filled
        from numbers where not is_test)
    group by input_no, input_name, fill_number),
categories as (
    select input_no, input_name, value as category, count(*) as train_count
    from texts where not is_test and value is not null group by all),
categorical_inputs as (
    select input_name, first(category order by train_count desc, category) as fill_text, count(*) as category_count
    from categories group by input_name),
vocabulary as (
    select cast(row_number() over (order by category is not null, input_no, category) - 1 as int) as feature_index,
        coalesce('cat__' || input_name || '_' || category, 'num__' || input_name) as feature_name,
        input_name, category, train_count
    from (from numeric_inputs where train_count > 0 union all by name from categories))"""


def _fitted_stat_sql(expression: str, name: str) -> str:
    stats_cte = "numeric_inputs" if name in NUMERIC_INPUTS else "categorical_inputs"
    return (
        f"(select {expression} from {stats_cte} where input_name = '{HEADERS[name]}')"
    )


def validate_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each split, count the rows missing a label or departure time and the inputs that need imputation."""
    return summarize_readiness(read_table(spark, data_dir, "fare_history"))


VALIDATE_MODEL_INPUTS_SQL = f"""
select side, count(fare_id) as row_count, count(fare_id) - count(total_fare_bdt) as missing_label_rows,
    count(fare_id) - count(departure_at) as missing_departure_rows, count(gaps) as model_rows,
    count(*) filter (gaps > 0) as incomplete_rows, cast(coalesce(sum(gaps), 0) as bigint) as missing_cells,
    row_count > 0 and model_rows = row_count and incomplete_rows = 0 as is_ready
from (values ('train', false), ('test', true)) sides (side, is_test)
left join {sql.HISTORY} using (is_test)
left join (
    select fare_id, {" + ".join(f"cast({name} is null as int)" for name in MODEL_INPUTS)} as gaps from {sql.MODEL_ROWS}
) using (fare_id)
group by side"""


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the encoding, and return its imputation values, scaling statistics and category counts."""
    encoding = Encoding.fit(read_train_rows(spark, data_dir))
    encoding.save(new_scratch_path(spark, "encoding"))
    return encoding.summary()


FIT_PREPROCESSOR_SQL = f"""{_FITTED_ENCODING_SQL}
select input_name, 'numeric' as input_type, * exclude (input_no, input_name, train_count) from numeric_inputs
union all by name
select input_name, 'categorical' as input_type, count(*) - count(value) as missing_count, fill_text,
    coalesce(category_count, 0) as category_count
from texts left join categorical_inputs using (input_name) where not is_test group by all"""


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index, name and training support of each column in the feature matrix."""
    return Encoding.fit(read_train_rows(spark, data_dir)).vocabulary


FEATURE_VOCABULARY_SQL = f"{_FITTED_ENCODING_SQL} select * from vocabulary"


def impute_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing inputs in both splits with the training median (numeric) or mode (categorical)."""
    inputs_df = model_rows(read_table(spark, data_dir, "fare_history"))
    return (
        Encoding.fit(inputs_df.where("not is_test"))
        .fill(inputs_df)
        .select("fare_id", "is_test", *MODEL_INPUTS)
    )


IMPUTE_MODEL_INPUTS_SQL = f"""{_FITTED_ENCODING_SQL}
select fare_id, is_test,
    {sql.comma_join(f"coalesce({name}, {_fitted_stat_sql('fill_number', name)}) as {name}" for name in NUMERIC_INPUTS[:2])},
    departure_month, departure_day, departure_weekday,
    {sql.comma_join(f"coalesce({name}, {_fitted_stat_sql('fill_text', name)}) as {name}" for name in CATEGORICAL_INPUTS)}
from used"""


def scale_inputs_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-impute and min-max scale the numeric inputs of both splits using training statistics."""
    numeric_df = model_rows(read_table(spark, data_dir, "fare_history")).select(
        "fare_id", "is_test", *NUMERIC_INPUTS
    )
    encoding = Encoding.fit(
        numeric_df.where("not is_test"),
        EncodingRules(numeric_fill="mean", scaler="minmax"),
    )
    return encoding.encode(numeric_df, ["fare_id", "is_test"])


def _minmax_sql(name: str) -> str:
    train_mean, train_min, train_max = (
        f"{agg_func}({name}) filter (not is_test) over ()"
        for agg_func in ("avg", "min", "max")
    )
    return f"(coalesce({name}, {train_mean}) - {train_min}) / if({train_max} = {train_min}, 1, {train_max} - {train_min}) as scaled_{name}"


SCALE_INPUTS_MINMAX_SQL = f"""
select fare_id, is_test, {sql.comma_join(map(_minmax_sql, NUMERIC_INPUTS))} from {sql.MODEL_ROWS}"""


def encode_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both splits as imputed, standardised numeric features and one-hot category indexes."""
    return read_matrix(spark, data_dir).with_hot_indexes(
        new_scratch_path(spark, "matrix")
    )


def _standardised_sql(name: str) -> str:
    scaled_expr = f"(coalesce({name}, fill_number) - mean_value) / if(min_value = max_value, 1, std_value)"
    return f"{_fitted_stat_sql(scaled_expr, name)} as scaled_{name}"


ENCODE_FEATURE_MATRIX_SQL = f"""{_FITTED_ENCODING_SQL},
hot as (
    select fare_id, list(feature_index order by feature_index) as hot_indexes
    from (select *, coalesce(value, fill_text) as category from texts join categorical_inputs using (input_name))
    join vocabulary using (input_name, category) group by fare_id)
select fare_id, is_test, total_fare_bdt as label, {sql.comma_join(map(_standardised_sql, NUMERIC_INPUTS))},
    coalesce(hot_indexes, []) as hot_indexes, (select cast(count(*) as int) from vocabulary) as feature_count
from used left join hot using (fare_id)"""


def tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids and labels of the deterministic 25% training sample used for hyperparameter tuning."""
    return sampling.sample(read_train_rows(spark, data_dir), "fare_id").select(
        "fare_id", FARE
    )


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows, ordered by id, to three contiguous folds of equal size."""
    return sampling.with_consecutive_folds(
        read_train_rows(spark, data_dir).select("fare_id"), "fare_id"
    )


KFOLD_ASSIGNMENT_SQL = f"""
select fare_id, row_number() over (order by fare_id) as row_position,
    cast(ntile(3) over (order by fare_id) - 1 as int) as fold
from {sql.TRAIN_ROWS}"""
