"""Check executed plans using Spark's event log, which also covers stages upstream of a checkpoint or table write."""

import json
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest

from fareloom.queries import files, prices, pricing, profiling
from fareloom.session import start_session

# Maps each query to its largest table and the maximum number of scans allowed on it.
SCANS = {
    prices.fare_kpi_report: ("fare_history", 6),
    profiling.profile_raw_tickets: ("raw_tickets", 3),
    files.ingest_ticket_exports: ("ticket_exports", 1),
    files.merge_ticket_exports: ("ticket_exports", 1),
    pricing.score_requests: ("predict_requests", 1),
}
UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


def run_with_event_log(data_dir: str, log_dir: str) -> None:
    log_options = {
        "enabled": "true",
        "dir": log_dir,
        "compress": "false",
        "rolling.enabled": "false",
    }
    conf = {f"spark.eventLog.{name}": value for name, value in log_options.items()}
    spark = start_session("local[4]", conf | {"spark.sql.shuffle.partitions": "4"})
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    for query in SCANS:
        spark.sparkContext.setJobGroup(query.__name__, query.__name__)
        query(spark, data_dir).collect()
    spark.stop()


def flatten_plan(plan: dict) -> list[dict]:
    return [plan, *(node for child in plan["children"] for node in flatten_plan(child))]


@pytest.fixture(scope="module")
def executed(medium_dir, tmp_path_factory) -> dict[str, list[dict]]:
    """Return each query's plan nodes, listed once per stage in which they ran."""
    log_dir = tmp_path_factory.mktemp("events")
    # Event logging is configured at Spark startup, so it needs a separate process.
    command = [sys.executable, "-m", __name__, medium_dir, str(log_dir)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    node_by_acc_id, job_groups, nodes = {}, {}, defaultdict(list)
    for event in map(
        json.loads, next(log_dir.glob("local-*")).read_bytes().splitlines()
    ):
        if "sparkPlanInfo" in event:
            metrics = (
                (metric, node)
                for node in flatten_plan(event["sparkPlanInfo"])
                for metric in node["metrics"]
            )
            node_by_acc_id |= {
                metric["accumulatorId"]: node
                for metric, node in metrics
                if metric["name"] == "number of output rows"
            }
        elif event["Event"] == "SparkListenerStageSubmitted":
            job_groups[event["Stage Info"]["Stage ID"]] = event["Properties"][
                "spark.jobGroup.id"
            ]
        elif event["Event"] == "SparkListenerStageCompleted":
            acc_ids = (acc["ID"] for acc in event["Stage Info"]["Accumulables"])
            nodes[job_groups[event["Stage Info"]["Stage ID"]]] += [
                node_by_acc_id[acc_id] for acc_id in acc_ids if acc_id in node_by_acc_id
            ]
    return nodes


@pytest.mark.parametrize("query", SCANS)
def test_table_scan_count_is_within_limit(executed, query):
    table, max_scans = SCANS[query]
    nodes = executed[query.__name__]
    assert (
        0
        < sum(
            f"/{table}.parquet" in node["metadata"].get("Location", "")
            for node in nodes
        )
        <= max_scans
    )
    assert not UNSCALABLE_OPERATORS & {node["nodeName"] for node in nodes}


if __name__ == "__main__":
    run_with_event_log(*sys.argv[1:])
