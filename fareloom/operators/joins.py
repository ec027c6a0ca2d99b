"""Lookup joins that attach per-key statistics to rows, handling high-cardinality and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.literals import constant
from fareloom.sources.scratch import SizedCheckpoint, checkpoint, checkpoint_with_stats

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 1_000_000
# Maximum number of keys to salt. Any key outside the top HOT_KEYS accounts for less than 1/100,000 of all rows.
HOT_KEYS = 100_000
INLINE_VALUES = 4096


def join_lookup(
    rows: DataFrame,
    lookup: SizedCheckpoint,
    keys: Sequence[str],
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``rows`` (``inner`` or ``left``) on ``keys`` using null-safe equality.

    A lookup whose measured size is small enough is broadcast to avoid shuffling the rows. A larger one uses a
    sort-merge join, with each hot key salted in proportion to its row count. ``weight`` names a lookup column
    holding the row count per key; without it, the rows are counted first.
    With no keys, the lookup must be a single-row global aggregate, and its values are added as literals.
    """
    if not keys:
        (lookup_row,) = lookup.frame.take(2)
        return rows.withColumns(
            {
                name: F.lit(lookup_row[name]).cast(dtype)
                for name, dtype in lookup.frame.dtypes
            }
        )
    if lookup.byte_count <= BROADCAST_BYTES:
        return _null_safe_join(rows, F.broadcast(lookup.frame), keys, how)

    key_hash = F.xxhash64(*keys).alias("_key_hash")
    if weight:
        key_counts_df = (
            lookup.frame.where(F.col(weight) > ROWS_PER_SALT)
            .groupBy(key_hash)
            .agg(F.max(weight).alias("count"))
        )
    else:
        key_counts_df = (
            rows.groupBy(key_hash).count().where(F.col("count") > ROWS_PER_SALT)
        )
    hot_keys_df = key_counts_df.orderBy(F.desc("count")).limit(HOT_KEYS)
    salt_counts_df = checkpoint(
        hot_keys_df.selectExpr(
            "_key_hash", f"int(ceil(count / {ROWS_PER_SALT})) as _salts"
        )
    )

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = (
            df.select("*", key_hash)
            .join(F.broadcast(salt_counts_df), "_key_hash", "left")
            .fillna(1, "_salts")
        )
        return joined_df.select(*df.columns, F.expr(salt_sql).alias("_salt"))

    salted_df = with_salt(rows, "spark_partition_id() % _salts")
    replicated_lookup_df = with_salt(lookup.frame, "explode(sequence(0, _salts - 1))")
    return _null_safe_join(
        salted_df, replicated_lookup_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def lookup_by_index(
    rows: DataFrame, index: str, values: Sequence[float], start: int = 0
) -> tuple[DataFrame, Column]:
    """Return the rows and an expression that looks up each row's ``index`` in ``values``, indexed from ``start``.

    Short lists are inlined in the plan as an array literal. Longer ones are joined, which adds a column to the rows.
    """
    if len(values) <= INLINE_VALUES:
        return rows, F.get(
            constant(list(values), "array<double>"), F.col(index) - start
        )
    value_column = f"_value_at_{index}"
    table = pa.table(
        {
            index: pa.array(range(start, start + len(values)), pa.int32()),
            value_column: values,
        }
    )
    return join_lookup(
        rows,
        checkpoint_with_stats(rows.sparkSession.createDataFrame(table)),
        [index],
        "left",
    ), F.col(value_column)


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_matched_{key}" for key in keys}
    condition = F.expr(
        " and ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
