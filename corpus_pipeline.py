"""Five-stage pipeline from raw documents to packed training sequences, with each stage's output saved as Parquet."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm import jaccard, mixing, packing, pii, queries, toxicity
from fareloom.session import start_session
from fareloom.sources import storage
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.tables import read_table, repartition_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, queries.toxicity_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and empty texts are always kept."""
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    redacted_df = pii.redact_pii(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target. Rows keep their ids and appear at most twice."""
    return mixing.mix(docs, queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates, returning chunks with their token ids and positions.

    A null text produces only the end-of-text token.
    """
    packed_df = packing.pack(queries.token_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each writes a new table, by default in the shared scratch directory.

    Extra columns pass through every stage except the last. Empty input produces an empty result.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage(spark, repartition_documents(docs), sf_dir).write.parquet(
            storage.join(output_dir, stage_name)
        )
        docs = spark.read.parquet(storage.join(output_dir, stage_name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder that receives a table for each stage",
    )
    options = parser.parse_args()
    run(start_session(), options.input, options.output)


if __name__ == "__main__":
    main()
