"""Monitor the accuracy of a released model package on tickets sold after it was trained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.models.package import Package
from fareloom.operators import cleaning
from fareloom.operators.evaluation import base_metrics_sql, with_errors
from fareloom.schema import DEPARTURE, FARE
from fareloom.sources import storage
from fareloom.sources.tables import write_parquet

MONTHLY_TABLE = "monthly_accuracy"


def monitor_accuracy(
    package_folder: str, raw_df: DataFrame, folder: str, id_column: str = "row_id"
) -> DataFrame:
    """Clean and score raw tickets, then write and return ``monthly_accuracy``: error metrics by departure month.

    ``unseen_count`` counts the tickets with a category that the model was not trained on, an early sign of drift.
    """
    package = Package.load(raw_df.sparkSession, package_folder)
    encoding = package.model.encoding
    actuals_struct = F.struct(
        F.year(DEPARTURE).alias("departure_year"),
        "departure_month",
        F.col(FARE).alias("actual_fare"),
    )
    tickets = cleaning.clean(raw_df, id_column).withColumn("_sold", actuals_struct)
    encoded_df = encoding.encode(
        package.model_inputs(tickets, ["_sold"]), ["_sold", *encoding.input_names]
    )
    unseen_conditions = [
        F.col(feature.name).isNotNull() & F.col(feature.column).isNull()
        for feature in encoding.categorical
    ]
    predictions_df = package.model.regressor.predict(encoded_df, encoding).select(
        "_sold.*",
        F.col("prediction").alias("estimated_fare"),
        F.array_contains(F.array(F.lit(False), *unseen_conditions), True).alias(
            "is_unseen"
        ),
    )
    metric_exprs = base_metrics_sql()
    monthly_df = (
        with_errors(predictions_df)
        .groupBy("departure_year", "departure_month")
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_if("is_unseen").alias("unseen_count"),
            F.avg("actual_fare").alias(f"avg_{FARE}"),
            F.avg("residual").alias("mean_residual"),
            *(F.expr(metric_exprs[name]).alias(name) for name in ("mae", "rmse", "r2")),
        )
    )
    return write_parquet(monthly_df, storage.join(folder, MONTHLY_TABLE))
