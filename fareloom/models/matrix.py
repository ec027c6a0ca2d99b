"""The labelled feature matrix used for model training and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.models.encoding import Encoding, EncodingRules
from fareloom.operators.model_inputs import model_rows
from fareloom.schema import (
    FARE,
    SchemaError,
    get_display_name,
    classify_custom_columns,
    require_columns,
)
from fareloom.session import run_concurrently
from fareloom.sources import storage
from fareloom.sources.tables import read_parquet, write_parquet

# Maps each split's directory name to its is_test value.
IS_TEST_BY_SPLIT = {"train": False, "test": True}


@dataclass(frozen=True)
class FeatureMatrix:
    """Rows of id, ``is_test``, ``label`` and encoded inputs, with the encoding that defines their features.

    Labels are stored in the same row as their features, so downstream steps never need to join or align them.
    """

    rows: DataFrame
    encoding: Encoding
    target_name: str = get_display_name(FARE)

    @classmethod
    def from_tickets(
        cls,
        tickets_df: DataFrame,
        id_column: str,
        rules: EncodingRules = EncodingRules(),
        keep: Sequence[str] = (),
        target: str = FARE,
    ) -> FeatureMatrix:
        """Encode typed tickets with an ``is_test`` column, fitting the encoding on the training split only.

        Uses the standard inputs plus any custom columns, classified as numeric or categorical by data type. The
        ``target`` column is the label and the ``keep`` columns are passed through; none of these becomes a feature.
        """
        labelled_df = require_columns(model_rows(tickets_df), [target]).dropna(
            subset=[target]
        )
        train_df = labelled_df.where("not is_test").drop(id_column, target, *keep)
        encoding = Encoding.fit(train_df, rules, classify_custom_columns(train_df))
        label = F.col(target).cast("double").alias("label")
        return cls(
            encoding.encode(labelled_df, [id_column, "is_test", label, *keep]),
            encoding,
            get_display_name(target),
        )

    @property
    def id_column(self) -> str:
        return self.rows.columns[0]

    @property
    def train(self) -> DataFrame:
        return self.rows.where("not is_test")

    def with_hot_indexes(self, folder: str) -> DataFrame:
        """Return the rows with their one-hot indexes combined into one ascending array, plus the feature count.

        Writes the feature names to a new ``vocabulary`` table in ``folder``. The array's column metadata holds the
        table path and, if the vocabulary is small enough to inline, the names themselves.
        """
        vocab_path = storage.join(folder, "vocabulary")
        self.encoding.vocabulary.write.parquet(vocab_path)
        one_hot_columns = [entry.column for entry in self.encoding.categorical]
        new_columns = {
            "hot_indexes": F.array_compact(F.array(*one_hot_columns)),
            "feature_count": F.lit(self.encoding.feature_count),
        }
        df = self.rows.withColumns(new_columns).drop(*one_hot_columns)
        feature_names = self.encoding.inline_feature_names()
        inline_metadata = {"feature_names": feature_names} if feature_names else {}
        return df.withMetadata(
            "hot_indexes", {"vocabulary": vocab_path, **inline_metadata}
        )

    def check(self) -> dict[str, int]:
        """Return the ``train_rows`` and ``test_rows`` counts, or raise if training or evaluation is not possible."""
        if not self.encoding.feature_count:
            raise ValueError("The train side yields no features")
        has_null = " or ".join(
            f"`{column}` is null" for column in ["label", *self.encoding.scaled_columns]
        )
        train_count, test_count, incomplete_count = self.rows.selectExpr(
            "count_if(not is_test)", "count_if(is_test)", f"count_if({has_null})"
        ).first()
        if not (train_count and test_count):
            raise ValueError(
                f"Neither side may be empty, got {train_count} train rows and {test_count} test rows"
            )
        if incomplete_count:
            raise ValueError(f"{incomplete_count} rows lack their label or a feature")
        return {"train_rows": train_count, "test_rows": test_count}

    def save(self, folder: str) -> None:
        """Write the ``train`` and ``test`` tables, a separate label table for each, and the encoding."""

        def write_split(split: str) -> None:
            split_df = self.rows.where(
                F.col("is_test") == IS_TEST_BY_SPLIT[split]
            ).drop("is_test")
            written_df = write_parquet(split_df, storage.join(folder, split))
            write_parquet(
                written_df.select(self.id_column, "label"),
                storage.join(folder, f"{split}_labels"),
            )

        write_tasks = [partial(write_split, split) for split in IS_TEST_BY_SPLIT]
        run_concurrently(
            self.rows.sparkSession,
            [
                *write_tasks,
                partial(self.encoding.save, storage.join(folder, "encoding")),
            ],
        )
        storage.write_json(
            self.rows.sparkSession,
            storage.join(folder, "target.json"),
            self.target_name,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureMatrix:
        encoding = Encoding.load(spark, storage.join(folder, "encoding"))
        train_df, test_df = (
            read_parquet(spark, storage.join(folder, split)).withColumn(
                "is_test", F.lit(is_test)
            )
            for split, is_test in IS_TEST_BY_SPLIT.items()
        )
        if train_df.columns != test_df.columns:
            raise SchemaError(
                f"The sides differ in their features: {sorted(set(train_df.columns) ^ set(test_df.columns))}"
            )
        columns = [
            "is_test",
            "label",
            *(entry.column for entry in encoding.numeric + encoding.categorical),
        ]
        combined_df = (
            require_columns(train_df, columns)
            .union(test_df)
            .select(train_df.columns[0], *columns)
        )
        return cls(
            combined_df,
            encoding,
            storage.read_json(spark, storage.join(folder, "target.json")),
        )
