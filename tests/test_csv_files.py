import csv
import random

import pytest

from fareloom.inputs import read_raw_tickets
from fareloom.operators.cleaning import clean
from fareloom.schema import TICKET_HEADERS
from fareloom.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.samples import BYTE_ORDER_MARK, HEADER, history, read_rows

RECORD = "A,DAC,CXB,2025-01-01 10:00:00,900"


# Synthetic files, deliberately corrupted for this test.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            f"{HEADER}\n{RECORD}\nA,DAC,CXB,2025-01-01 10:00:00,4,600.00\n",
            "has more cells than headers in record 2",
        ),
        (
            "\n".join([HEADER, *[RECORD] * 10, '"A', *[RECORD] * 989]),
            "has a quote that stays open in record 11",
        ),
        ("", "is empty"),
        (f"{BYTE_ORDER_MARK}\r\n\n", "is empty"),
        (
            "Total Fare (BDT),Departure Date & Time\n",
            "lacks required columns: Airline, Destination, Source",
        ),
    ],
    ids=["surplus cell", "stray quote", "no bytes", "no header", "absent columns"],
)
def test_malformed_file_raises_error_with_file_name(spark, tmp_path, text, complaint):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{RECORD}\n")
    (tmp_path / "b.csv").write_bytes(text.encode())
    with pytest.raises(ValueError, match=f"b.csv {complaint}$"):
        read_raw_tickets(spark, str(tmp_path))


def test_reads_export_with_index_columns_and_crlf_line_endings(spark, tmp_path):
    lines = [
        f"{BYTE_ORDER_MARK},Unnamed: 0.1,{HEADER}",
        *(f"{n},{n},A,dac,CXB,2025-01-01 10:00:00,900" for n in range(2)),
    ]
    (tmp_path / "tickets.csv").write_bytes("\r\n".join(lines).encode())
    raw_df = read_raw_tickets(spark, str(tmp_path / "tickets.csv"))
    assert raw_df.columns[:4] == ["row_id", "unnamed", "unnamed_0_1", "airline"]
    assert_same_rows(
        clean(raw_df).select("row_id", "source_code", "total_fare_bdt"),
        [(1, "DAC", 900.0)],
    )


def test_cleaned_csv_files_match_cleaned_source_table(spark, small_dir, tmp_path):
    rows = sorted(read_rows(small_dir, "raw_tickets"), key=lambda row: row["row_id"])
    for name, part in (
        ("a.csv", rows[:100]),
        ("b.csv", []),
        ("c.csv", rows[100:900]),
        ("d.csv", rows[900:]),
    ):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [
                    TICKET_HEADERS.values(),
                    *([row[field] for field in TICKET_HEADERS] for row in part),
                ]
            )
    positions = {row["row_id"]: position for position, row in enumerate(rows, 1)}
    expected = [
        (positions[row_id], *rest)
        for row_id, *rest in clean(
            read_table(spark, small_dir, "raw_tickets")
        ).collect()
    ]
    assert_same_rows(clean(read_raw_tickets(spark, str(tmp_path))), expected)
