"""Helpers for embedding small Python collections in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def constant(value: Any, sql_type: str) -> Column:
    """Build one literal from a list or dict. Catalyst constant-folds it; ``F.lit`` would call the JVM per element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return constant(list(values), "array<string>")


def create_report_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few pre-aggregated rows. Keys not in ``schema`` are ignored."""
    return spark.range(1, numPartitions=1).select(
        F.inline(constant(list(rows), f"array<struct<{schema}>>"))
    )
