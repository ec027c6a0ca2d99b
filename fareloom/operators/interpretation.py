"""Extract best models, input schemas and feature importances from training run artifacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.json_values import (
    get_json_number,
    get_json_string,
    with_json_object,
)
from fareloom.functions.literals import string_array_literal
from fareloom.functions.text import readable_feature
from fareloom.schema import LEAKY_HEADERS, require_columns

IMPACT_COLUMNS = (
    "impact_id",
    "run_id",
    "feature_name",
    "importance",
    "importance_type",
)
UNKNOWN_MODEL = "Unknown"


def fare_drivers(importances_df: DataFrame, count: int = 20) -> DataFrame:
    """Return each run's top ``count`` features by absolute importance, with display names and share of the total.

    Target-leaking features are removed before shares are computed. Both the totals and the top-N filter are
    partially evaluated map-side, so the input may be arbitrarily skewed towards one run.
    """
    features_df = require_columns(importances_df, IMPACT_COLUMNS).withColumns(
        {
            "readable_feature": readable_feature(F.col("feature_name")),
            "abs_importance": F.abs("importance"),
        }
    )
    non_leaky_df = features_df.where(~F.col("readable_feature").isin(*LEAKY_HEADERS))
    importance_window = Window.partitionBy("run_id").orderBy(
        F.desc("abs_importance"), "feature_name", "impact_id"
    )
    ranked_df = non_leaky_df.withColumn(
        "driver_rank", F.row_number().over(importance_window)
    )
    totals_df = non_leaky_df.groupBy("run_id").agg(
        F.sum("abs_importance").alias("total")
    )
    return (
        ranked_df.where(F.col("driver_rank") <= count)
        .join(totals_df.hint("merge"), "run_id")
        .selectExpr(
            "run_id",
            "driver_rank",
            "feature_name",
            "readable_feature",
            "importance",
            "abs_importance",
            "if(total > 0, abs_importance / total * 100, 0) as importance_pct",
            "importance_type",
        )
    )


def extract_best_models(runs_df: DataFrame) -> DataFrame:
    """Extract each run's best model name and metrics. A summary that is not a valid JSON object is treated as empty."""
    return with_json_object(runs_df, "summary_json", "summary").select(
        "run_id",
        F.col("summary").isNotNull().alias("is_readable"),
        F.coalesce(
            get_json_string("summary", "$.best_model.model_name"), F.lit(UNKNOWN_MODEL)
        ).alias("model_name"),
        F.coalesce(
            get_json_number("summary", "$.best_model.test_metrics.rmse"), F.lit(0.0)
        ).alias("test_rmse"),
        get_json_number("summary", "$.best_model.test_metrics.r2").alias("test_r2"),
        get_json_number("summary", "$.best_model.test_metrics.mae").alias("test_mae"),
        get_json_number("summary", "$.best_model.train_metrics.rmse").alias(
            "train_rmse"
        ),
    )


def extract_input_schemas(runs_df: DataFrame) -> DataFrame:
    """Extract each run's model input schema, or a ``status`` explaining why the run cannot be packaged."""
    empty_array = string_array_literal([])
    features_by_type = {
        feature_type: F.coalesce(
            F.try_variant_get(
                "report",
                f"$.preprocessing.{feature_type}_feature_columns",
                "array<string>",
            ),
            empty_array,
        )
        for feature_type in ("numeric", "categorical")
    }
    expected_fields = F.concat("numeric", "categorical")
    leaky_fields = F.array_intersect(
        string_array_literal(LEAKY_HEADERS), expected_fields
    )
    status = (
        F.when(F.col("report").isNull(), "unreadable")
        .when(F.size(expected_fields) == 0, "no_columns")
        .when(F.size(leaky_fields) > 0, "leaky")
        .otherwise("ok")
    )
    reports_df = (
        with_json_object(runs_df, "preprocessing_json", "report")
        .withColumns(features_by_type)
        .withColumn("status", status)
    )
    field_names = F.when(F.col("status") == "ok", expected_fields).otherwise(
        empty_array
    )
    field_types = F.transform(
        field_names,
        lambda name: F.when(F.array_contains("numeric", name), "numeric").otherwise(
            "categorical"
        ),
    )
    return reports_df.select(
        "run_id",
        "status",
        leaky_fields.alias("leaky_fields"),
        field_names.alias("field_names"),
        field_types.alias("field_types"),
    )
