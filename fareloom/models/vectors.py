"""Convert encoded rows to sparse feature vectors for Spark ML."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.models.encoding import Encoding


def with_feature_vector(encoded_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Add a ``features`` vector column ordered by the encoding's vocabulary. Does not trigger a Spark job."""
    inputs = encoding.one_hot_inputs
    index_columns = [f"_level_{entry.name}" for entry in inputs]
    one_hot_columns = [f"_block_{entry.name}" for entry in inputs]
    # Unseen categories map to an extra last index, which the one-hot encoder turns into all zeros.
    # Declaring the cardinality in column metadata saves the encoder a scan to compute it.
    index_exprs = [
        F.expr(
            f"coalesce(`{entry.column}` - {entry.first_index}, {entry.category_count})"
        ).alias(
            index_column,
            metadata={
                "ml_attr": {"type": "nominal", "num_vals": entry.category_count + 1}
            },
        )
        for entry, index_column in zip(inputs, index_columns)
    ]
    df = encoded_df.select("*", *index_exprs)
    if inputs:
        df = (
            OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns)
            .fit(df)
            .transform(df)
        )
    assembler = VectorAssembler(
        inputCols=[*encoding.scaled_columns, *one_hot_columns], outputCol="features"
    )
    return assembler.transform(df).drop(*index_columns, *one_hot_columns)
