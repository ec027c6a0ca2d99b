"""Test data builders. All tickets, files and requests here are synthetic, and many are deliberately corrupted."""

from __future__ import annotations

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.sources.tables import TABLE_SCHEMAS

TABLES = (
    "raw_tickets",
    "fare_history",
    "ticket_exports",
    "scoring_inputs",
    "predict_requests",
    "quote_forms",
    "training_runs",
    "feature_impacts",
    "backtest_pairs",
)
NON_FINITE = (float("nan"), float("inf"), float("-inf"))

RAW_TICKET = {
    "airline": "Heron Air",
    "source_code": "DAC",
    "source_name": "Dhaka",
    "destination_code": "CXB",
    "destination_name": "Cox's Bazar",
    "departure_at": "2025-06-02 10:00:00",
    "arrival_at": "2025-06-02 11:00:00",
    "duration_hrs": "1.0",
    "stopovers": "Direct",
    "aircraft_type": "Tiller 9",
    "cabin_class": "Economy",
    "booking_source": "Web",
    "base_fare_bdt": "4000",
    "tax_surcharge_bdt": "600",
    "total_fare_bdt": "4600",
    "seasonality": "Regular",
    "days_before_departure": "12",
}
TYPED_TICKET = RAW_TICKET | {
    "departure_at": datetime(2024, 6, 3, 10),
    "arrival_at": datetime(2024, 6, 3, 11),
    "duration_hrs": 1.0,
    "total_fare_bdt": 4600.0,
    "days_before_departure": 12.0,
    "is_test": False,
}

HEADER = "Airline,Source,Destination,Departure Date & Time,Total Fare (BDT)"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
EDGE_CASE_FILES = (
    None,
    "",
    BYTE_ORDER_MARK,
    "\n\r\n",
    HEADER,
    f"{BYTE_ORDER_MARK}\r\n\n{HEADER}\r\n\r\nA,B,C,D,1\r\n\n\nA,B,C,D,1",
    f',{HEADER}, INDEX ,Airline,\n0,"A ""x"", y","B\nb",C,D,NA,7,other,\n1,A\n,,,\n""\n ',
    f"{HEADER}\nA,B,C,D,1,\n",
    f'{HEADER}\n"A,,,,,",B,C,D,"1\r\n\r\n2"\n',
    f'{HEADER}\nA,B,C,D,1\n"A',
    f'{HEADER}\nA,B,C,D,"1""\n',
    f'{HEADER}\n5" seat,B,C,"D"d,1\nA,"","NA", NA,nan\n',
    f'{HEADER},"Base Fare (BDT)',
    '"Airline","Source",destination,Tax & Surcharge (BDT),Unnamed: 0\nA,B,C,1,2',
    f'{HEADER}, ,"\t",""\nA,B,C,D,1\n',
    f'{HEADER}\n"{"long, " * 40_000}",B,C,D,1\n',
)
EDGE_CASE_PAYLOADS = (
    None,
    "",
    "null",
    "{}",
    '{"record": {}} and more',
    '{"record": {}}, {"record": {}}',
    '{"record": {}}]',
    "{'record': {}}",
    ' \n{"record": {}}\n',
    '{"record": "{}"}',
    '{"records": "[{}]"}',
    '{"records": ["{}"]}',
    '{"records": [{}, null]}',
    '{"records": [[]]}',
    '{"records": []}',
    '{"record": false, "records": 0}',
    '{"record": null, "records": [{}, {}]}',
    '{"Record": {}}',
    '{"record": {"_": {"nested": [1]}, "airline": "wrong case", "Airline": "NA", "Stopovers": 1}}',
    '{"records": [{"Duration (hrs)": 5}, {"Duration (hrs)": "5"}, {"Duration (hrs)": 5, "Class": null, "Note": 1}]}',
    '{"records": [{"Duration (hrs)": true}, {"Duration (hrs)": " 1e1 "}, {"Departure Month": 6.5, "Source": " "}]}',
    '{"records": [{"Departure Date & Time": null}, {"Departure Month": 3}]}',
    '{"records": [{"Airline": "x"}, {"Departure Date & Time": "2027-03-01 08:00:00", "Departure Season": "winter"}]}',
)


def frame(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def raw_tickets(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one raw ticket per dict of ``RAW_TICKET`` overrides, with IDs starting at 1."""
    rows = [
        RAW_TICKET | {"row_id": row_id, "unnamed_0": str(row_id)} | override
        for row_id, override in enumerate(overrides, 1)
    ]
    return frame(spark, TABLE_SCHEMAS["raw_tickets"], rows)


def history(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one typed ticket per dict of ``TYPED_TICKET`` overrides, with IDs starting at 1."""
    rows = [
        TYPED_TICKET | {"fare_id": fare_id} | override
        for fare_id, override in enumerate(overrides, 1)
    ]
    return frame(spark, TABLE_SCHEMAS["fare_history"], rows)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_with_source_schema(
    source_dir: str, name: str, rows: list[dict], output_dir: Path, part: int = 0
) -> None:
    """Write ``rows`` as a part file of table ``name`` in ``output_dir``, using its schema from ``source_dir``."""
    schema = pq.ParquetDataset(Path(source_dir) / f"{name}.parquet").schema
    table_dir = Path(output_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part}.parquet"
    )


def write_dirty_tables(source_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    tables = {name: read_rows(source_dir, name) for name in TABLES}

    def inject_values(name: str, columns: list[str], values: tuple) -> None:
        for column in columns:
            for row, value in zip(rng.sample(tables[name], len(values)), values):
                row[column] = value

    def inject_skew(name: str, columns: list[str]) -> None:
        for row in tables[name][::3]:
            row.update({column: tables[name][3][column] for column in columns})

    edge_case_numbers = (
        "1e999",
        "-0",
        ".5",
        "5.",
        "+",
        "1_000",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "\N{EM SPACE}7\xa0",
        "7\n",
        "0",
    )
    edge_case_timestamps = (
        "2025-03-30 02:30:00",
        "2025-01-01 24:00:00",
        "2025-01-01T10:00:00",
        "2025-01-01 10:00:00\n",
        "1582-10-10 00:00:00",
    )
    edge_case_strings = (
        "\N{IDEOGRAPHIC SPACE}",
        "nan",
        "NA",
        " BARISAL\t",
        "a  b-c_d",
        "x\r\ny",
        "\r",
        "\\",
        '"',
        "#1",
        "007",
        "😀z",
        "ｚ",
    )
    airport_columns = [
        "source_code",
        "source_name",
        "destination_code",
        "destination_name",
    ]
    for name in ("raw_tickets", "scoring_inputs"):
        inject_skew(name, list(tables[name][0])[1:])
        inject_values(
            name,
            ["duration_hrs", "base_fare_bdt", "days_before_departure"],
            edge_case_numbers,
        )
        inject_values(name, ["departure_at", "arrival_at"], edge_case_timestamps)
        inject_values(name, ["airline", *airport_columns], edge_case_strings)
    inject_values("raw_tickets", ["total_fare_bdt"], edge_case_numbers)

    inject_skew("fare_history", ["airline", *airport_columns])
    inject_values("fare_history", ["airline", *airport_columns], edge_case_strings)
    inject_values(
        "fare_history",
        ["duration_hrs", "total_fare_bdt", "days_before_departure"],
        (*NON_FINITE, 0.0, -3.5, None),
    )
    for row in tables["fare_history"]:
        row["seasonality"] = None
    inject_values("backtest_pairs", ["actual_fare", "estimated_fare"], NON_FINITE * 4)
    inject_skew("feature_impacts", ["run_id"])
    inject_values("feature_impacts", ["importance"], NON_FINITE)
    inject_values(
        "feature_impacts",
        ["feature_name"],
        ("cat__", "cat__a", "cat___a_b", "num__a_b", "Base_Fare_(BDT)", "NUM__a"),
    )
    inject_values(
        "quote_forms", ["source_code", "destination_code"], ("qdf", " QDF", "nan", None)
    )
    wrong_types = {
        "best_model": {
            "model_name": 5,
            "test_metrics": {"rmse": "9", "r2": True, "mae": 3},
        }
    }
    inject_values(
        "training_runs",
        ["summary_json"],
        (json.dumps(wrong_types), '{"best_model": []}', "{} {}", '"{}"'),
    )

    timestamp = datetime(2026, 3, 29, 2, 30)
    tables["ticket_exports"] += [
        {
            "file_id": 10**12 + i,
            "file_name": "odd.csv",
            "exported_at": timestamp,
            "csv_text": text,
        }
        for i, text in enumerate(EDGE_CASE_FILES * 2)
    ]
    tables["predict_requests"] += [
        {"request_id": 10**12 + i, "received_at": timestamp, "payload": payload}
        for i, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    tables["predict_requests"] += tables["predict_requests"][-1:] * 60

    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_with_source_schema(source_dir, name, rows[part::3], output_dir, part)
    return str(output_dir)
