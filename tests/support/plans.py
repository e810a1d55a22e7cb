"""Capture a job's executed plans and stage metrics from the Spark status store."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    plans: list[str] = field(default_factory=list)
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    bytes_shuffled: int = 0

    def scans_of(self, folder: str, column: str) -> int:
        """Count the executions that scan `column` from files in `folder`."""
        scan_pattern = rf"Location: [^\n]*{re.escape(folder)}[^\n]*\n(?:P[^\n]*\n)*ReadSchema: [^\n]*\b{column}:"
        return sum(bool(re.search(scan_pattern, plan)) for plan in self.plans)


@contextmanager
def watched(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics for the SQL executions run inside the block. They are populated only when the block exits."""
    sc = spark._jsc.sc()
    sql_status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first() -> Iterator:
        sc.listenerBus().waitUntilEmpty()
        executions = sql_status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    metrics = ExecutionMetrics()
    last_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield metrics
    stage_ids = set()
    for execution in iter_executions_newest_first():
        if execution.executionId() <= last_id:
            break
        metrics.plans.append(execution.physicalPlanDescription())
        stage_ids.update(map(int, execution.stages().mkString(" ").split()))
    for stage in map(sc.statusStore().lastStageAttempt, stage_ids):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.rows_written += stage.outputRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
