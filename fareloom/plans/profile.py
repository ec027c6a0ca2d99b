"""Stage 1: profile the raw tickets before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fareloom.functions.literals import create_report_df
from fareloom.operators.cleaning import nullify_missing_markers
from fareloom.operators.profiling import PROFILE_SCHEMA, profile_columns
from fareloom.schema import require_columns
from fareloom.session import run_concurrently
from fareloom.sources import storage


def profile_tickets(
    raw_df: DataFrame, folder: str, id_column: str = "row_id", head_rows: int = 5
) -> DataFrame:
    """Write ``profile.json`` with shape, types, first rows and column figures; return one row per column."""
    spark = require_columns(raw_df).sparkSession
    preview_df = nullify_missing_markers(
        raw_df.orderBy(id_column).limit(head_rows)
    ).drop(id_column)
    column_stats, preview_rows = run_concurrently(
        spark, [lambda: profile_columns(raw_df, id_column), preview_df.collect]
    )
    profile = {
        "shape": {"rows": column_stats[0]["row_count"], "columns": len(column_stats)},
        "column_types": dict(preview_df.dtypes),
        "first_rows": [row.asDict() for row in preview_rows],
        "columns": column_stats,
    }
    storage.write_json(spark, storage.join(folder, "profile.json"), profile)
    return create_report_df(spark, column_stats, PROFILE_SCHEMA)
