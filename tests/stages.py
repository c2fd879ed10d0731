"""Collect per-stage input, shuffle and output metrics from the Spark event log during tests."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class Stage:
    """Metrics summed over a stage's tasks, plus the maximum shuffle rows read by any one task."""

    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    most_rows_fetched: int = 0
    result_bytes: int = 0


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return the Spark configuration required by ``watch_stages``."""
    plan_events = (
        "SparkListenerSQLExecutionStart",
        "SparkListenerSQLAdaptiveExecutionUpdate",
    )
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.{event}" for event in plan_events
        ),
    }


@contextmanager
def watch_stages(spark: SparkSession) -> Iterator[list[Stage]]:
    """Yield a list that is populated with stage metrics from the event log when the block exits."""
    [log_path] = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "[!.]*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    start_offset, stages = log_path.stat().st_size, []
    yield stages
    listener_bus.waitUntilEmpty()

    stages_by_id = defaultdict(Stage)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        task_events = [
            json.loads(line)
            for line in log_file
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ]
    for event in task_events:
        stage = stages_by_id[event["Stage ID"]]
        metrics = event["Task Metrics"]
        stage.rows_read += metrics["Input Metrics"]["Records Read"]
        stage.rows_written += metrics["Output Metrics"]["Records Written"]
        stage.rows_shuffled += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        stage.result_bytes += metrics["Result Size"]
        shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
        stage.most_rows_fetched = max(stage.most_rows_fetched, shuffle_rows_read)
    stages += stages_by_id.values()
