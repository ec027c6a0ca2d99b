"""Validate and parse ticket CSV exports from sales desks. Each input row holds one file with its own header.

Each file is validated and split into records within its row, so loading needs no join or aggregation. Only records
from very large files are shuffled, to spread their parsing across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.csv_text import (
    csv_cells,
    csv_records,
    first_csv_record,
    has_more_cells,
    has_open_quote,
    unquoted,
)
from fareloom.functions.literals import string_array_literal
from fareloom.functions.text import row_digest, trim_whitespace
from fareloom.operators.cleaning import nullify_missing_markers
from fareloom.operators.joins import join_lookup
from fareloom.operators.reshape import with_columns_evaluated_once
from fareloom.schema import (
    INDEX_NAME_PATTERN,
    LEAKY_HEADERS,
    REQUIRED_HEADERS,
    TICKET_FIELDS,
    TICKET_HEADERS,
)
from fareloom.sources.scratch import checkpoint, checkpoint_with_stats

LARGE_FILE_BYTES = 2 * 2**20


def check_headers(exports_df: DataFrame) -> DataFrame:
    """Report each file's missing required headers, along with its index and target-leaking columns."""
    headers_df = exports_df.select("file_id", _parse_headers().alias("headers"))
    missing_headers = _missing_required_headers()
    return headers_df.select(
        "file_id",
        F.size("headers").alias("header_count"),
        (F.size(missing_headers) == 0).alias("is_valid"),
        missing_headers.alias("missing_required"),
        F.filter("headers", _is_index_name).alias("artifact_columns"),
        F.array_intersect(string_array_literal(LEAKY_HEADERS), "headers").alias(
            "leaky_columns"
        ),
    )


def inspect_exports(exports_df: DataFrame) -> DataFrame:
    """Replace each file's text with its ``headers``, ``records``, ``byte_count`` and rejection ``reason``, if any."""
    files_df = with_columns_evaluated_once(
        exports_df, {"headers": _parse_headers(), "records": csv_records("csv_text")}
    )
    reason = (
        F.when(F.size(_missing_required_headers()) > 0, "missing_required_headers")
        .when(has_open_quote(F.try_element_at("records", F.lit(-1))), "open_quote")
        .when(
            F.exists(
                "records", lambda record: has_more_cells(record, F.size("headers"))
            ),
            "too_many_cells",
        )
    )
    return with_columns_evaluated_once(
        files_df, {"reason": reason, "byte_count": F.octet_length("csv_text")}
    ).drop("csv_text")


def verdicts(files_df: DataFrame) -> DataFrame:
    """Return the rejection ``reason``, if any, and accepted record count for each file from :func:`inspect_exports`."""
    return files_df.select(
        "file_id",
        "file_name",
        "reason",
        _missing_required_headers().alias("missing_required"),
        F.expr("bigint(if(reason is null, size(records) - 1, 0)) as record_count"),
    )


def rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the :func:`verdicts` rows for files that failed validation."""
    return verdicts(files_df).where("reason is not null").drop("record_count")


def parse_ticket_records(files_df: DataFrame) -> DataFrame:
    """Parse the valid files from :func:`inspect_exports` into raw tickets, with every field as a nullable string."""
    is_large = F.col("byte_count") > LARGE_FILE_BYTES
    rebalanced_df = _extract_data_records(files_df.where(is_large)).hint(
        "rebalance", "file_id", "offset"
    )
    records = _extract_data_records(files_df.where(~is_large)).union(rebalanced_df)
    quoted_df = records.withColumn("cells", csv_cells("record")).selectExpr(
        "file_id",
        "offset + 1 as record_no",
        *(
            f"get(cells, positions[{index}]) as {field}"
            for index, field in enumerate(TICKET_FIELDS)
        ),
    )
    return nullify_missing_markers(
        quoted_df.withColumns(
            {field: unquoted(F.col(field)) for field in TICKET_FIELDS}
        )
    )


def keep_first_occurrences(records: DataFrame) -> DataFrame:
    """Deduplicate ``records`` by ticket ``digest``, keeping the first occurrence by file id and record number."""
    first_occurrence = F.min(F.struct("file_id", "record_no", *TICKET_FIELDS)).alias(
        "first"
    )
    return (
        records.groupBy(row_digest(TICKET_FIELDS).alias("digest"))
        .agg(first_occurrence)
        .select("digest", "first.*")
    )


def compute_file_checksums(exports_df: DataFrame) -> DataFrame:
    """Compute each file's size and SHA-256, and find the ``first_file_id`` with identical content."""
    checksums_df = checkpoint(
        exports_df.selectExpr(
            "file_id",
            "file_name",
            "bigint(octet_length(csv_text)) as byte_count",
            "sha2(csv_text, 256) as sha256",
        )
    )
    checksum_counts_df = checksums_df.groupBy("sha256").agg(
        F.min("file_id").alias("earliest"), F.count("*").alias("copies")
    )
    duplicates = checkpoint_with_stats(checksum_counts_df.where("copies > 1"))
    return join_lookup(
        checksums_df, duplicates, ["sha256"], "left", weight="copies"
    ).selectExpr(
        *checksums_df.columns,
        "if(sha256 is null, null, coalesce(earliest, file_id)) as first_file_id",
    )


def _parse_headers() -> Column:
    return F.coalesce(
        F.transform(csv_cells(first_csv_record("csv_text")), unquoted),
        string_array_literal([]),
    )


def _is_index_name(header: Column) -> Column:
    return (header == "") | F.lower(trim_whitespace(header)).rlike(INDEX_NAME_PATTERN)


def _missing_required_headers() -> Column:
    return F.array_except(string_array_literal(REQUIRED_HEADERS), "headers")


def _extract_data_records(files_df: DataFrame) -> DataFrame:
    """Explode valid files into one unparsed data ``record`` per row, with the ``positions`` of its ticket fields."""
    positions = F.transform(
        string_array_literal(TICKET_HEADERS.values()),
        lambda name: F.array_position("headers", name) - 1,
    )
    files_df = files_df.withColumn("positions", positions.cast("array<int>"))
    data_records_sql = "if(reason is null, slice(records, 2, size(records)), null)"
    return files_df.selectExpr(
        "file_id", "positions", f"posexplode({data_records_sql}) as (offset, record)"
    )
