"""Tests for export ingestion, using Python's CSV reader as the reference. The malformed files are synthetic."""

import random
from pathlib import Path

import pytest

from fareloom.inputs import read_raw_tickets
from fareloom.operators import exports
from fareloom.operators.cleaning import clean
from fareloom.plans import ingest
from fareloom.queries import files
from fareloom.schema import LEAKY_HEADERS, REQUIRED_HEADERS
from fareloom.sources.tables import read_table
from tests.by_hand import csv_rows, parse_export, parse_timestamps
from tests.compare import assert_same_rows
from tests.samples import HEADER, frame, read_rows


@pytest.fixture(params=["medium_dir", "rough_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_export_texts(data_dir: str) -> dict:
    return dict(
        sorted(
            (row["file_id"], row["csv_text"])
            for row in read_rows(data_dir, "ticket_exports")
        )
    )


def reference_records(texts: dict) -> list[tuple]:
    return [
        (file_id, record_number, *ticket)
        for file_id, text in texts.items()
        for record_number, ticket in enumerate(parse_export(text)[1], 1)
    ]


def reference_merge(texts: dict) -> tuple[list[tuple], list[tuple]]:
    merge_log, merged = [], {}
    for file_id, text in texts.items():
        reason, tickets = parse_export(text)
        count_before = len(merged)
        for record_number, ticket in enumerate(tickets, 1):
            merged.setdefault(ticket, (file_id, record_number, *ticket))
        inserted = len(merged) - count_before
        merge_log.append(
            (file_id, reason is None, len(tickets), inserted, len(tickets) - inserted)
        )
    return merge_log, list(merged.values())


def snapshot_mtimes(directory: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_ingested_records(spark, data_dir):
    assert_same_rows(
        files.ingest_ticket_exports(spark, data_dir),
        reference_records(read_export_texts(data_dir)),
    )


def test_repartitioning_large_files_preserves_records(spark, rough_dir, monkeypatch):
    monkeypatch.setattr(exports, "LARGE_FILE_BYTES", 1000)
    assert_same_rows(
        files.ingest_ticket_exports(spark, rough_dir),
        reference_records(read_export_texts(rough_dir)),
    )


def test_rejected_files(spark, data_dir):
    reasons = [
        (file_id, parse_export(text)[0])
        for file_id, text in read_export_texts(data_dir).items()
    ]
    rejected_df = files.rejected_export_files(spark, data_dir).select(
        "file_id", "reason"
    )
    assert_same_rows(
        rejected_df, [(file_id, reason) for file_id, reason in reasons if reason]
    )


def test_header_validation(spark, data_dir):
    expected = []
    for file_id, text in read_export_texts(data_dir).items():
        header = (csv_rows(text) or [[]])[0]
        missing = sorted(set(REQUIRED_HEADERS) - set(header))
        normalized = {name: name.strip().lower() for name in header}
        index_columns = [
            name
            for name in header
            if not name
            or normalized[name].startswith("unnamed")
            or normalized[name] == "index"
        ]
        expected.append(
            (
                file_id,
                len(header),
                not missing,
                missing,
                index_columns,
                sorted(set(LEAKY_HEADERS) & set(header)),
            )
        )
    assert_same_rows(files.validate_export_headers(spark, data_dir), expected)


def test_merged_counts(spark, data_dir):
    assert_same_rows(
        files.merge_ticket_exports(spark, data_dir),
        reference_merge(read_export_texts(data_dir))[0],
    )


def test_fuzzed_csv_matches_reference_parser(spark):
    rng = random.Random(3)
    tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "NA", "\\"]
    texts = {
        file_id: f"{HEADER}\n" + "".join(rng.choices(tokens, k=rng.randrange(25)))
        for file_id in range(2000)
    }
    exports_df = frame(spark, "file_id bigint, csv_text string", list(texts.items()))
    assert_same_rows(
        exports.parse_ticket_records(exports.inspect_exports(exports_df)),
        reference_records(texts),
    )


def test_ingest_overwrites_previous_output(spark, tmp_path):
    schema = "file_id bigint, file_name string, csv_text string"
    ingest.ingest_exports(
        frame(spark, schema, [(1, "a.csv", f"{HEADER}\nA"), (2, "b.csv", None)]),
        str(tmp_path),
    )
    second_batch = [
        (3, "c.csv", f"{HEADER}\nB"),
        (4, "d.csv", "Source,Airline,Total Fare (BDT)"),
    ]
    ingest.ingest_exports(frame(spark, schema, second_batch), str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "raw_tickets")).select("file_id", "airline"),
        [(3, "B")],
    )
    rejected = [
        (
            4,
            "d.csv",
            "missing_required_headers",
            ["Departure Date & Time", "Destination"],
        )
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "rejected_files")), rejected)


def test_incremental_merge_recovers_from_failure_and_matches_single_run(
    spark, rough_dir, tmp_path, monkeypatch
):
    exports_df = read_table(spark, rough_dir, "ticket_exports")
    store_dir = str(tmp_path)
    expected_log, expected_tickets = reference_merge(read_export_texts(rough_dir))
    ingest.merge_exports(exports_df.where("file_id < 10"), store_dir)
    ingest.merge_exports(exports_df.where(f"file_id < {10**12 + 8}"), store_dir)
    count_before_failure = ingest.read_merged_tickets(spark, store_dir).count()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "verdicts", lambda _: 1 / 0)
        ingest.merge_exports(exports_df, store_dir)
    assert (tmp_path / "tickets" / "load=3").exists()
    assert ingest.read_merged_tickets(spark, store_dir).count() == count_before_failure

    assert_same_rows(ingest.merge_exports(exports_df, store_dir), expected_log)
    assert_same_rows(ingest.read_merged_tickets(spark, store_dir), expected_tickets)
    mtimes_before_rerun = snapshot_mtimes(tmp_path)
    assert_same_rows(ingest.merge_exports(exports_df, store_dir), expected_log)
    assert snapshot_mtimes(tmp_path) == mtimes_before_rerun


def test_out_of_order_merge_attributes_tickets_to_lowest_file_id(spark, tmp_path):
    texts = {
        1: f"{HEADER}\nB\nA",
        2: f"{HEADER}\nA\nC",
        3: f"{HEADER}\nA\nC\nD",
        4: f"{HEADER}\nA",
    }
    exports_df = frame(
        spark, "file_id bigint, csv_text string", list(texts.items())
    ).selectExpr("*", "'' as file_name")
    for file_id in (3, 2, 4, 1):
        actual_log = ingest.merge_exports(
            exports_df.where(f"file_id = {file_id}"), str(tmp_path)
        )
    expected_log, expected_tickets = reference_merge(texts)
    assert_same_rows(actual_log, expected_log)
    assert_same_rows(ingest.read_merged_tickets(spark, str(tmp_path)), expected_tickets)


def test_infers_timestamp_format_per_file(spark, data_dir):
    expected = []
    for file_id, text in read_export_texts(data_dir).items():
        tickets = parse_export(text)[1]
        departures, arrivals = (
            parse_timestamps([ticket[field] for ticket in tickets]) for field in (5, 6)
        )
        expected += [
            (file_id, n, *departure, *arrival)
            for n, (departure, arrival) in enumerate(zip(departures, arrivals), 1)
        ]
    assert_same_rows(files.infer_time_formats(spark, data_dir), expected)


def test_ingested_and_merged_tickets_match_after_cleaning(spark, rough_dir, tmp_path):
    exports_df = read_table(spark, rough_dir, "ticket_exports")
    ingest.ingest_exports(exports_df, str(tmp_path / "ingested"))
    ingest.merge_exports(exports_df, str(tmp_path / "merged"))
    ingested_df, merged_df = (
        read_raw_tickets(spark, str(tmp_path / name))
        for name in ("ingested/raw_tickets", "merged")
    )
    sorted_rows = [row[1:] for row in ingested_df.orderBy("row_id").collect()]
    assert sorted_rows == [
        record[2:] for record in reference_records(read_export_texts(rough_dir))
    ]
    assert_same_rows(clean(merged_df).drop("row_id"), clean(ingested_df).drop("row_id"))
