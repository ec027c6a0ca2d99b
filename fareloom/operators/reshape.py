"""DataFrame reshaping helpers that produce more efficient query plans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_columns(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    label: str = "column_name",
    value: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and column, keeping nulls, so that one aggregation can cover many columns.

    ``columns`` may be a mapping from label to column name. Unlike ``unpivot``, this generates the same compact
    code for any number of columns.
    """
    columns_by_label = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    values_sql = ", ".join(f"`{name}`" for name in columns_by_label.values())
    labels_sql = ", ".join(f"'{text}'" for text in columns_by_label)
    exploded_df = df.selectExpr(
        *keep, f"posexplode(array({values_sql})) as (_column_no, {value})"
    )
    return exploded_df.selectExpr(
        *keep, f"get(array({labels_sql}), _column_no) as {label}", value
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but evaluate large or expensive expressions, such as parsers, in a single-row generator.

    Catalyst pushes a filter below a projection by inlining the projected expressions once per reference, but it
    cannot push one below a generator. A generator is also compiled into its own method, which keeps a stage's
    methods under the JVM's size limit for JIT compilation.
    """
    if not columns:
        return df
    names_by_alias = {f"_computed_{name}": name for name in columns}
    computed_struct = F.struct(
        *(columns[name].alias(alias) for alias, name in names_by_alias.items())
    )
    output_columns = dict.fromkeys([*df.columns, *columns])
    generated_df = df.select("*", F.inline(F.array(computed_struct)))
    return generated_df.selectExpr(
        *(
            f"`_computed_{name}` as `{name}`" if name in columns else f"`{name}`"
            for name in output_columns
        )
    )
