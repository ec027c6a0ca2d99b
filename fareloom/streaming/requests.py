"""Streaming jobs that score pricing requests and count accepted and rejected requests.

Both streams keep every ``request_id`` in state, so redeliveries are deduplicated no matter how late they arrive.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareloom.models.fare_model import PREDICTED_FARE
from fareloom.models.package import Package
from fareloom.models.scoring import price_request_records
from fareloom.operators.requests import (
    count_statuses_by_hour,
    parse_request_inputs,
    with_status,
)
from fareloom.session import run_concurrently
from fareloom.sources import storage
from fareloom.sources.scratch import working_folder
from fareloom.sources.tables import write_parquet
from fareloom.streaming import sinks, state

PREDICTION_TABLE = "predictions"
REFUSED_TABLE = "refused"
STATUS_TABLE = "hourly_status"

_PREDICTION_SCHEMA = f"""
    request_id bigint, record_no int, prediction_id bigint, {PREDICTED_FARE} double, model_name string,
    package_version string"""
_REJECTED_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, payload string, reason string"
)
_STATUS_SCHEMA = (
    "hour_start timestamp_ntz, status string, request_count bigint, record_count bigint"
)


def start_scoring(
    package_dir: str, requests: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each record's predicted fare to ``predictions``, and invalid requests with a reason to ``refused``."""
    package = Package.load(requests.sparkSession, package_dir)

    def score_batch(df: DataFrame, batch_id: int) -> None:
        # Both outputs read the batch, so materialize it to run stateful deduplication and parsing only once.
        with working_folder(df.sparkSession, "requests") as temp_dir:
            parsed_df = write_parquet(
                parse_request_inputs(
                    df, package.own_inputs, ["received_at", "payload"]
                ),
                temp_dir,
            )
            rejected_df = parsed_df.where("status <> 'ok'")
            outputs = {
                PREDICTION_TABLE: price_request_records(
                    package, parsed_df.where("record_no is not null")
                ),
                REFUSED_TABLE: rejected_df.selectExpr(
                    "request_id", "received_at", "payload", "status as reason"
                ),
            }
            write_actions = [
                partial(
                    sinks.append_batch, output_df, batch_id, storage.join(folder, table)
                )
                for table, output_df in outputs.items()
            ]
            run_concurrently(df.sparkSession, write_actions)

    writer = state.deduplicate_stream(requests, "request_id").writeStream.foreachBatch(
        score_batch
    )
    return state.start(requests.sparkSession, writer, folder, interval)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_sink_table(
        spark, storage.join(folder, PREDICTION_TABLE), _PREDICTION_SCHEMA
    )


def read_rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_sink_table(
        spark, storage.join(folder, REFUSED_TABLE), _REJECTED_SCHEMA
    )


def start_status_counts(
    requests: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert request counts into ``hourly_status``. Late requests count toward their ``received_at`` hour."""

    def upsert(updates_df: DataFrame, batch_id: int) -> None:
        month = F.year("hour_start") * 100 + F.month("hour_start")
        batch_key = state.get_batch_key(updates_df.sparkSession, folder, batch_id)
        sinks.upsert_batch(
            updates_df,
            batch_key,
            storage.join(folder, STATUS_TABLE),
            ["hour_start", "status"],
            month,
        )

    counts_df = count_statuses_by_hour(
        state.deduplicate_stream(with_status(requests).drop("payload"), "request_id")
    )
    writer = counts_df.writeStream.outputMode("update").foreachBatch(upsert)
    return state.start(requests.sparkSession, writer, folder, interval)


def read_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_sink_table(
        spark, storage.join(folder, STATUS_TABLE), _STATUS_SCHEMA
    )
