"""Feature encoding for model inputs: imputation, scaling and one-hot encoding, all fitted on the training split.

Encoded rows use a compact layout: one ``scaled_<input>`` column per numeric input and one ``hot_<input>``
column per categorical input, holding the index of the active feature, or null for an unseen category.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.literals import constant, create_report_df, string_array_literal
from fareloom.operators.joins import join_lookup
from fareloom.operators.ordering import with_row_number
from fareloom.operators.quantiles import MEDIAN, describe_columns
from fareloom.operators.reshape import stack_columns
from fareloom.schema import (
    CATEGORICAL_INPUTS,
    NUMERIC_INPUTS,
    CustomColumns,
    get_display_name,
    existing_columns,
)
from fareloom.session import run_concurrently
from fareloom.sources import storage
from fareloom.sources.scratch import checkpoint_with_stats

RULE_CHOICES = {
    "numeric_fill": ("median", "mean", "most_frequent", "constant"),
    "categorical_fill": ("most_frequent", "constant"),
    "scaler": ("standard", "minmax"),
}
# Fill values for the "constant" imputation strategy.
CONSTANT_NUMBER = 0.0
CONSTANT_CATEGORY = "missing_value"

# An input within both limits has its categories inlined as a literal in the query plan; larger ones use a lookup join.
INLINE_CATEGORIES = 256
INLINE_BYTES = 64 * 2**10

VOCABULARY_SCHEMA = "feature_index int, feature_name string, input_name string, category string, train_count bigint"
SUMMARY_SCHEMA = """
    input_name string, input_type string, missing_count bigint, fill_number double, mean_value double,
    std_value double, min_value double, max_value double, fill_text string, category_count bigint"""


@dataclass(frozen=True)
class EncodingRules:
    """Imputation and scaling strategies."""

    numeric_fill: str = "median"
    categorical_fill: str = "most_frequent"
    scaler: str = "standard"

    def __post_init__(self) -> None:
        for rule, choice in asdict(self).items():
            if choice not in RULE_CHOICES[rule]:
                raise ValueError(
                    f"{rule} must be one of {', '.join(RULE_CHOICES[rule])}, got {choice!r}"
                )


@dataclass(frozen=True)
class NumericInput:
    """A fitted numeric input. Statistics are computed after imputation and are None if all values are missing."""

    name: str
    missing_count: int
    value_count: int = 0
    fill_number: float | None = None
    mean_value: float | None = None
    std_value: float | None = None
    min_value: float | None = None
    max_value: float | None = None

    @property
    def column(self) -> str:
        return f"scaled_{self.name}"

    def scaled(self, scaler: str) -> Column:
        if not self.value_count:
            return F.lit(None).cast("double")
        if scaler == "standard":
            offset, scale = self.mean_value, self.std_value
        else:
            offset = self.min_value
            scale = self.max_value - self.min_value
        return F.expr(
            f"(coalesce(double(`{self.name}`), {self.fill_number!r}D) - {offset!r}D) / {scale or 1.0!r}D"
        )


@dataclass(frozen=True)
class CategoricalInput:
    """A fitted categorical input.

    For low-cardinality inputs, ``offsets`` maps each category to its offset from ``first_index``, most frequent first.
    """

    name: str
    missing_count: int = 0
    fill_text: str | None = None
    category_count: int = 0
    first_index: int = 0
    offsets: dict[str, int] | None = None

    @property
    def column(self) -> str:
        return f"hot_{self.name}"

    def filled(self) -> Column:
        return F.coalesce(F.col(self.name).cast("string"), F.lit(self.fill_text))

    def hot_index(self) -> Column:
        """Return the feature index of each row's category, using a linear search of ``offsets``."""
        indexes = [
            None,
            *(self.first_index + offset for offset in self.offsets.values()),
        ]
        return F.get(
            constant(indexes, "array<int>"),
            F.array_position(string_array_literal(self.offsets), self.filled()),
        )


@dataclass(frozen=True)
class Encoding:
    """A fitted encoding. ``vocabulary`` has one row per feature and stays distributed regardless of its size."""

    rules: EncodingRules
    numeric: tuple[NumericInput, ...]
    categorical: tuple[CategoricalInput, ...]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        rules: EncodingRules = EncodingRules(),
        custom_columns: CustomColumns = CustomColumns(),
    ) -> Encoding:
        """Fit an encoding on the standard model inputs present in ``train``, followed by ``custom_columns``."""
        numeric_df = train.select(
            existing_columns(train, NUMERIC_INPUTS + custom_columns.numeric)
        )
        categorical_columns = existing_columns(
            train, CATEGORICAL_INPUTS + custom_columns.categorical
        )
        categorical_df = train.select(
            [F.col(name).cast("string") for name in categorical_columns]
        )
        numeric, (categorical, categories_df) = run_concurrently(
            train.sparkSession,
            [
                lambda: _fit_numeric(numeric_df, rules),
                lambda: _fit_categorical(categorical_df, rules),
            ],
        )
        scaled_inputs = [entry for entry in numeric if entry.value_count]
        numeric_vocab_rows = [
            {
                "feature_index": index,
                "feature_name": f"num__{get_display_name(entry.name)}",
                "input_name": get_display_name(entry.name),
                "train_count": entry.value_count,
            }
            for index, entry in enumerate(scaled_inputs)
        ]
        categorical_vocab_df = categories_df.withColumn(
            "feature_index", F.col("feature_index") + len(scaled_inputs)
        )
        reindexed_categorical = tuple(
            replace(entry, first_index=entry.first_index + len(scaled_inputs))
            for entry in categorical
        )
        return cls(
            rules,
            numeric,
            reindexed_categorical,
            create_report_df(
                train.sparkSession, numeric_vocab_rows, VOCABULARY_SCHEMA
            ).union(categorical_vocab_df),
        )

    @classmethod
    def unchanged(cls, spark: SparkSession, features: Mapping[str, str]) -> Encoding:
        """Create a passthrough encoding from a mapping of numeric column names to feature names."""
        numeric = tuple(
            NumericInput(name, 0, 1, fill_number=0.0, mean_value=0.0, std_value=1.0)
            for name in features
        )
        vocab_rows = [
            {
                "feature_index": index,
                "feature_name": feature_name,
                "input_name": get_display_name(name),
            }
            for index, (name, feature_name) in enumerate(features.items())
        ]
        return cls(
            EncodingRules(numeric_fill="constant"),
            numeric,
            (),
            create_report_df(spark, vocab_rows, VOCABULARY_SCHEMA),
        )

    @property
    def input_names(self) -> tuple[str, ...]:
        return tuple(entry.name for entry in self.numeric + self.categorical)

    @property
    def scaled_columns(self) -> list[str]:
        """The scaled columns for features 0, 1, ...; an input with no training values produces no feature."""
        return [entry.column for entry in self.numeric if entry.value_count]

    @property
    def one_hot_inputs(self) -> list[CategoricalInput]:
        return [entry for entry in self.categorical if entry.category_count]

    @property
    def feature_count(self) -> int:
        return len(self.scaled_columns) + sum(
            entry.category_count for entry in self.categorical
        )

    def inline_feature_names(self) -> list[str] | None:
        """Return all feature names in index order, or None if any input exceeds the inline limits."""
        if any(entry.offsets is None for entry in self.categorical):
            return None
        names = [
            f"num__{get_display_name(entry.name)}"
            for entry in self.numeric
            if entry.value_count
        ]
        for entry in self.categorical:
            names += [
                f"cat__{get_display_name(entry.name)}_{category}"
                for category in sorted(entry.offsets, key=entry.offsets.get)
            ]
        return names

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing inputs without scaling or encoding them."""
        numeric_fills = {
            entry.name: entry.fill_number for entry in self.numeric if entry.value_count
        }
        categorical_fills = {
            entry.name: entry.fill_text for entry in self.one_hot_inputs
        }
        return (
            df.fillna(numeric_fills | categorical_fills)
            if numeric_fills or categorical_fills
            else df
        )

    def encode(self, df: DataFrame, keep: Sequence[Column | str]) -> DataFrame:
        """Return the ``keep`` columns followed by the encoded inputs."""
        scaled_exprs = [
            entry.scaled(self.rules.scaler).alias(entry.column)
            for entry in self.numeric
        ]
        inline_lookups = {
            entry.column: entry.hot_index()
            for entry in self.categorical
            if entry.offsets is not None
        }
        if len(inline_lookups) > 1:
            # Multiple lookups run much slower when whole-stage codegen fuses them into one method with the scan.
            # A lambda keeps the projection separate, and wrapping the smallest lookup adds the least overhead.
            _, smallest_lookup = min(
                (len(entry.offsets), entry.column)
                for entry in self.categorical
                if entry.column in inline_lookups
            )
            inline_lookups[smallest_lookup] = F.transform(
                F.array(inline_lookups[smallest_lookup]), lambda index: index
            )[0]
        encoded_df = df.withColumns(inline_lookups)
        for entry in self.categorical:
            if entry.offsets is None:
                input_vocab_df = self.vocabulary.where(
                    F.col("input_name") == get_display_name(entry.name)
                )
                lookup = checkpoint_with_stats(
                    input_vocab_df.select("category", "feature_index").toDF(
                        "_category", entry.column
                    )
                )
                encoded_df = join_lookup(
                    encoded_df.withColumn("_category", entry.filled()),
                    lookup,
                    ["_category"],
                    "left",
                )
        return encoded_df.select(
            *keep, *scaled_exprs, *(entry.column for entry in self.categorical)
        )

    def summary(self) -> DataFrame:
        """Return one row of fitted statistics per input."""
        summary_rows = [
            {
                "input_name": get_display_name(entry.name),
                "input_type": input_type,
                **asdict(entry),
                "offsets": None,
            }
            for input_type, group in (
                ("numeric", self.numeric),
                ("categorical", self.categorical),
            )
            for entry in group
        ]
        return create_report_df(
            self.vocabulary.sparkSession, summary_rows, SUMMARY_SCHEMA
        )

    def save(self, folder: str) -> None:
        self.vocabulary.write.mode("overwrite").parquet(
            storage.join(folder, "vocabulary")
        )
        payload = {
            "rules": asdict(self.rules),
            "numeric": [asdict(entry) for entry in self.numeric],
            "categorical": [asdict(entry) for entry in self.categorical],
        }
        storage.write_json(
            self.vocabulary.sparkSession, storage.join(folder, "inputs.json"), payload
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoding:
        payload = storage.read_json(spark, storage.join(folder, "inputs.json"))
        return cls(
            EncodingRules(**payload["rules"]),
            tuple(NumericInput(**entry) for entry in payload["numeric"]),
            tuple(CategoricalInput(**entry) for entry in payload["categorical"]),
            spark.read.schema(VOCABULARY_SCHEMA).parquet(
                storage.join(folder, "vocabulary")
            ),
        )


def _fit_numeric(train: DataFrame, rules: EncodingRules) -> tuple[NumericInput, ...]:
    columns = train.columns
    if not columns:
        return ()
    stats_by_column = {
        row.column_name: row
        for row in describe_columns(train, columns, MEDIAN).collect()
    }
    if rules.numeric_fill == "most_frequent":
        counts_df = stack_columns(
            train.select([F.col(name).cast("double") for name in columns]), columns
        ).dropna()
        counts_df = counts_df.groupBy("column_name", "value").count()
        fill_values = dict(
            counts_df.groupBy("column_name")
            .agg(F.expr(_mode_sql("value", "count")))
            .collect()
        )
    elif rules.numeric_fill == "constant":
        fill_values = dict.fromkeys(columns, CONSTANT_NUMBER)
    else:
        fill_values = {
            name: row[f"{rules.numeric_fill}_value"]
            for name, row in stats_by_column.items()
        }
    return tuple(
        _stats_after_imputation(stats_by_column[name], fill_values.get(name))
        for name in columns
    )


def _stats_after_imputation(stats: Row, fill_value: float | None) -> NumericInput:
    """Derive post-imputation statistics from the observed statistics and fill value, avoiding a second scan."""
    name = stats.column_name
    value_count = stats.value_count
    missing_count = stats.missing_count
    if not value_count:
        return NumericInput(name, missing_count)
    delta = fill_value - stats.mean_value
    mean = stats.mean_value + delta * missing_count / (value_count + missing_count)
    sum_sq_dev = (stats.std_value or 0.0) ** 2 * (
        value_count - 1
    ) + delta**2 * value_count * missing_count / (value_count + missing_count)
    extremes = [
        stats.min_value,
        stats.max_value,
        *([fill_value] if missing_count else []),
    ]
    stddev = math.sqrt(sum_sq_dev / (value_count + missing_count))
    return NumericInput(
        name,
        missing_count,
        value_count,
        fill_value,
        mean,
        stddev,
        min(extremes),
        max(extremes),
    )


def _fit_categorical(
    train: DataFrame, rules: EncodingRules
) -> tuple[tuple[CategoricalInput, ...], DataFrame]:
    """Return the fitted categorical inputs and their vocabulary rows, with feature indexes starting at 0."""
    columns = train.columns
    if not columns:
        return (), create_report_df(train.sparkSession, [], VOCABULARY_SCHEMA)
    constant_fill = CONSTANT_CATEGORY if rules.categorical_fill == "constant" else None
    counts_df = (
        stack_columns(train, columns)
        .groupBy(
            "column_name", F.coalesce("value", F.lit(constant_fill)).alias("category")
        )
        .agg(
            F.count("value").alias("train_count"),
            F.expr("count_if(value is null) as missing_count"),
        )
    )
    sort_keys = [
        F.isnull("category"),
        F.array_position(string_array_literal(columns), F.col("column_name")),
        "category",
    ]
    numbered_df = with_row_number(counts_df, sort_keys, "place")
    categories_df = numbered_df.where("category is not null")
    column_stats_df = numbered_df.groupBy("column_name").agg(
        F.sum("missing_count").alias("missing_count"),
        F.expr(f"{_mode_sql('category', 'train_count')} as commonest"),
        F.count("category").alias("category_count"),
        F.min("place").alias("first_place"),
        F.expr(
            f"count(category) <= {INLINE_CATEGORIES} and coalesce(sum(octet_length(category)), 0) <= {INLINE_BYTES}"
        ).alias("is_small"),
    )
    fitted_inputs = {name: CategoricalInput(name, offsets={}) for name in columns}
    for (
        name,
        missing_count,
        mode,
        category_count,
        first_row_number,
        can_inline,
    ) in column_stats_df.collect():
        fill_value = constant_fill or mode
        fitted_inputs[name] = CategoricalInput(
            name,
            missing_count,
            fill_value,
            category_count,
            first_row_number - 1,
            {} if can_inline else None,
        )
    inline_columns = [
        name for name, entry in fitted_inputs.items() if entry.offsets is not None
    ]
    for row in sorted(
        categories_df.where(F.col("column_name").isin(inline_columns)).collect(),
        key=lambda row: -row.train_count,
    ):
        entry = fitted_inputs[row.column_name]
        entry.offsets[row.category] = row.place - 1 - entry.first_index

    display_names = constant(
        {name: get_display_name(name) for name in columns}, "map<string,string>"
    )
    vocab_df = categories_df.withColumn(
        "input_name", display_names[F.col("column_name")]
    ).selectExpr(
        "place - 1 as feature_index",
        "concat('cat__', input_name, '_', category) as feature_name",
        "input_name",
        "category",
        "train_count",
    )
    return tuple(fitted_inputs.values()), vocab_df


def _mode_sql(value: str, count: str) -> str:
    """Build a SQL expression for the most frequent non-null value, breaking ties by smallest value."""
    return (
        f"(min(struct(-{count}, {value})) filter (where {value} is not null)).{value}"
    )
