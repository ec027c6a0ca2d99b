"""Helpers to run CLI commands and to run small queries concurrently, since each alone leaves most cores idle."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from fareloom import cli


def run(command: str, **options) -> None:
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def count_spark_jobs(spark, action: Callable, *args) -> int:
    """Return the number of Spark jobs triggered by ``action(*args)``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action(*args)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def run_all(
    action: Callable[[Any], Any], cases: Iterable[Hashable]
) -> Callable[[Any], Any]:
    """Run ``action`` on all cases concurrently. Return a function that gets a case's result or raises its exception."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {case: pool.submit(action, case) for case in cases}
    return lambda case: futures[case].result()
