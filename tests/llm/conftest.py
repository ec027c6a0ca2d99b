from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def table(medium_dir):
    """Return a function that reads a test table by name as a list of dicts."""
    return lambda name: pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def documents(spark):
    """Return a function that builds a DataFrame from texts, with sequential ``doc_id`` values starting at 0."""
    return lambda texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )
