"""Select tickets usable for training and check model inputs for missing values and unseen categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.travel import calendar_features
from fareloom.operators.reshape import stack_columns
from fareloom.schema import (
    CATEGORICAL_INPUTS,
    DEPARTURE,
    FARE,
    HEADERS,
    MODEL_INPUTS,
    existing_columns,
    require_columns,
)
from fareloom.sources.scratch import checkpoint_with_stats


def model_rows(tickets_df: DataFrame) -> DataFrame:
    """Filter typed tickets to those with a departure and a fare, and add calendar features."""
    valid_df = require_columns(tickets_df, [DEPARTURE, FARE]).dropna(
        subset=[DEPARTURE, FARE]
    )
    return valid_df.withColumns(calendar_features(DEPARTURE))


def summarize_readiness(tickets_df: DataFrame) -> DataFrame:
    """Count unusable rows and input values that need imputation for the train and test splits (``side``)."""
    null_count_sql = (
        " + ".join(
            f"int({name} is null)"
            for name in existing_columns(tickets_df, MODEL_INPUTS)
        )
        or "0"
    )
    flagged_df = require_columns(tickets_df, [DEPARTURE, FARE, "is_test"]).selectExpr(
        "*",
        f"if({DEPARTURE} is null or {FARE} is null, null, {null_count_sql}) as gaps",
    )

    def build_counts_sql(split: str, condition: str) -> str:
        return f"""struct(
            '{split}' as side,
            count_if({condition}) as row_count,
            count_if({condition} and {FARE} is null) as missing_label_rows,
            count_if({condition} and {DEPARTURE} is null) as missing_departure_rows,
            count_if({condition} and gaps is not null) as model_rows,
            count_if({condition} and gaps > 0) as incomplete_rows,
            coalesce(sum(gaps) filter (where {condition}), 0) as missing_cells)"""

    splits_df = flagged_df.selectExpr(
        f"array({build_counts_sql('train', 'not is_test')}, {build_counts_sql('test', 'is_test')}) as sides"
    )
    is_ready = F.expr(
        "row_count > 0 and model_rows = row_count and incomplete_rows = 0"
    )
    return splits_df.selectExpr("inline(sides)").withColumn("is_ready", is_ready)


def find_unseen_categories(inputs_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return categories in ``inputs_df`` but not in ``train_df``, with the count and percentage of affected rows.

    Both tables are unioned and aggregated once, avoiding a join that a frequent category could skew.
    """
    columns = {HEADERS[name]: name for name in CATEGORICAL_INPUTS}
    input_categories_df = inputs_df.select(
        *CATEGORICAL_INPUTS, F.lit(False).alias("is_train")
    )
    train_categories_df = train_df.select(
        *existing_columns(train_df, CATEGORICAL_INPUTS), F.lit(True).alias("is_train")
    )
    unpivoted_df = stack_columns(
        input_categories_df.unionByName(train_categories_df, allowMissingColumns=True),
        columns,
        "input_name",
        "category",
        ["is_train"],
    )
    counts_df = unpivoted_df.groupBy("input_name", "category").agg(
        F.expr("count_if(not is_train) as row_count"),
        F.bool_or("is_train").alias("is_seen"),
    )
    categories = checkpoint_with_stats(counts_df, cells=F.sum("row_count"))
    input_row_count = (categories.figures["cells"] or 0) // len(columns)
    unseen_df = categories.frame.where("category is not null and not is_seen").drop(
        "is_seen"
    )
    return unseen_df.withColumn("row_pct", F.col("row_count") * 100.0 / input_row_count)
