"""Streaming monitors for the fetch log.

Late attempts must always be counted, so there are no watermarks. Running totals are kept in Spark's state store.
Each batch publishes the rows it updated and never reads the published table.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from crawlshelf.functions import times, urls
from crawlshelf.functions.columns import percentage
from crawlshelf.operators.attempts import MAX_RETRIES, blocked, is_retryable, succeeded
from crawlshelf.streaming.runner import (
    TriggerConfig,
    StreamJob,
    deduplicate_locally,
    deduplicate_stream,
)

# Alert threshold: how long a worker may be inactive or a request unanswered.
ALERT_SECONDS = 5 * times.MINUTE
_ALERT_MICROSECONDS = ALERT_SECONDS * 1_000_000
# Sentinel that sorts after any timestamp.
_OPEN_RUN_KEY = (1 << 63) - 1

RETRY_LEDGER_SCHEMA = "url string, refused bigint, retries int, gave_up boolean, gave_up_at timestamp_ntz, last_refused_at timestamp_ntz"
HOURLY_HOST_STATS_SCHEMA = (
    "host string, hour_start timestamp_ntz, attempts bigint, successes bigint, blocked bigint, "
    "unanswered bigint, availability_pct double"
)
WORKER_RUNS_SCHEMA = (
    "node string, started_at timestamp_ntz, ended_at timestamp_ntz, attempts bigint, successes bigint, "
    "resumed_at timestamp_ntz, absorbed boolean"
)
MONITORED_REQUESTS_SCHEMA = (
    "request_id bigint, url string, kind string, queued_at timestamp_ntz"
)
TIMELY_ATTEMPTS_SCHEMA = "request_id bigint, event_id bigint, status int"


def stream_attempt_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track each URL's refused attempt count, and when its retries were exhausted, in `url_ledger`."""
    job = StreamJob(
        "attempt_ledger", spark, input_dir, output_dir, checkpoint_dir, pace
    )
    ledger_table = job.own_table("url_ledger", RETRY_LEDGER_SCHEMA)
    job.for_each_batch(
        lambda: _ledger_updates(job.stream("fetch_log").where(is_retryable())),
        ledger_table.append,
    )
    return ledger_table.read()


def _ledger_updates(fetch_log: DataFrame) -> DataFrame:
    refusals = deduplicate_stream(
        fetch_log.select(
            "event_id", "url", times.to_microseconds(F.col("ts")).alias("at")
        ),
        "event_id",
    )
    state_schema = "refused long, moments array<long>"
    return (
        refusals.mapInPandas(_summarize_refusals, "url string, at long, refused long")
        .groupBy("url")
        .applyInPandasWithState(
            _update_ledger,
            f"url string, {state_schema}",
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            "url",
            "refused",
            F.least("refused", F.lit(MAX_RETRIES)).cast("int").alias("retries"),
            (F.col("refused") > MAX_RETRIES).alias("gave_up"),
            times.from_microseconds(F.get("moments", MAX_RETRIES)).alias("gave_up_at"),
            times.from_microseconds(F.array_max("moments")).alias("last_refused_at"),
        )
    )


def _summarize_refusals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-aggregate before the shuffle: keep each URL's first MAX_RETRIES + 1 refusals and one row for the rest."""
    for refusals in batches:
        rank = (
            refusals.groupby("url")["at"]
            .rank(method="first")
            .clip(upper=MAX_RETRIES + 2)
            .rename("place")
        )
        yield refusals.groupby(["url", rank])["at"].agg(
            at="max", refused="size"
        ).reset_index("url")


def _update_ledger(
    key: tuple[str], summaries: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new refusals into a URL's state and emit the updated row.

    A late refusal can change when retries were exhausted, so the state holds the first MAX_RETRIES + 1 timestamps
    as well as the latest.
    """
    refusal_count, timestamps = state.getOption or (0, [])
    for summary in summaries:
        refusal_count += int(summary["refused"].sum())
        timestamps = sorted([*timestamps, *summary["at"].tolist()])
        del timestamps[MAX_RETRIES + 1 : -1]
    state.update((refusal_count, timestamps))
    yield pd.DataFrame(
        {"url": key, "refused": [refusal_count], "moments": [timestamps]}
    )


def stream_host_availability(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track each host's hourly success rate in `host_hours`."""
    job = StreamJob(
        "host_availability", spark, input_dir, output_dir, checkpoint_dir, pace
    )
    hourly_stats_table = job.own_table("host_hours", HOURLY_HOST_STATS_SCHEMA)
    job.for_each_batch(
        lambda: _aggregate_hourly_totals(job.stream("fetch_log")),
        hourly_stats_table.append,
    )
    return hourly_stats_table.read()


def _aggregate_hourly_totals(fetch_log: DataFrame) -> DataFrame:
    attempts = fetch_log.select(
        "event_id",
        urls.host(F.col("url")).alias("host"),
        times.period_start(F.col("ts"), times.HOUR).alias("hour_start"),
        "status",
    )
    return (
        deduplicate_stream(attempts, "event_id")
        .groupBy("host", "hour_start")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(succeeded()).alias("successes"),
            F.count_if(blocked()).alias("blocked"),
            F.count_if(F.isnull("status")).alias("unanswered"),
        )
        .withColumn(
            "availability_pct", percentage(F.col("successes"), F.col("attempts"))
        )
    )


def stream_worker_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each worker's attempts into `worker_runs`, splitting runs at gaps longer than ALERT_SECONDS.

    A late attempt can merge two runs or move a run's start; the superseded row is marked `absorbed`.
    """
    job = StreamJob(
        "worker_activity", spark, input_dir, output_dir, checkpoint_dir, pace
    )
    runs_table = job.own_table("worker_runs", WORKER_RUNS_SCHEMA)
    job.for_each_batch(
        lambda: _worker_run_updates(job.stream("fetch_log")), runs_table.append
    )
    return runs_table.read().where("not absorbed").drop("absorbed")


def _worker_run_updates(fetch_log: DataFrame) -> DataFrame:
    event_time = times.to_microseconds(F.col("ts")).alias("at")
    success_flag = succeeded().cast("long").alias("ok")
    return (
        deduplicate_stream(
            fetch_log.select("event_id", "node", event_time, success_flag), "event_id"
        )
        .mapInPandas(
            _aggregate_attempt_spans,
            "node string, start long, end long, attempts long, successes long",
        )
        .groupBy("node")
        .transformWithStateInPandas(
            _WorkerRuns(),
            "node string, run array<long>, absorbed boolean",
            "Update",
            "None",
        )
        .select(
            "node",
            times.from_microseconds(F.get("run", 0)).alias("started_at"),
            times.from_microseconds(F.get("run", 1)).alias("ended_at"),
            F.get("run", 2).alias("attempts"),
            F.get("run", 3).alias("successes"),
            times.from_microseconds(F.get("run", 4)).alias("resumed_at"),
            "absorbed",
        )
    )


def _aggregate_attempt_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-aggregate attempts into one span per worker and tumbling window of ALERT_SECONDS.

    Attempts in the same window always belong to the same run, so a worker needs at most 288 spans per day.
    """
    for attempts in batches:
        windows = attempts.groupby(["node", attempts["at"] // _ALERT_MICROSECONDS])
        spans = windows.agg(
            start=("at", "min"),
            end=("at", "max"),
            attempts=("ok", "size"),
            successes=("ok", "sum"),
        )
        yield spans.reset_index("node")


class _WorkerRuns(StatefulProcessor):
    """Maintains a worker's runs, each [start, end, attempts, successes], as a linked list in map state.

    Each run is keyed by the start of the next one, and the latest by _OPEN_RUN_KEY. A batch traverses the list
    backwards as far as its earliest attempt and writes only the entries that change.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.chain = handle.getMapState(
            "runs",
            "resumed long",
            "start long, end long, attempts long, successes long",
        )

    def handleInputRows(
        self, key: tuple[str], rows: Iterator[pd.DataFrame], _: TimerValues
    ) -> Iterator[pd.DataFrame]:
        new_spans: list[list[int]] = []
        for summary in rows:
            new_spans = _merge_spans(
                new_spans + summary.drop(columns="node").values.tolist()
            )
        old_entries = self._since(new_spans[0][0])
        runs = _merge_spans(new_spans + list(old_entries.values()))
        new_entries = dict(zip([*(run[0] for run in runs[1:]), _OPEN_RUN_KEY], runs))
        updates = {
            next_start: run
            for next_start, run in new_entries.items()
            if old_entries.get(next_start) != run
        }
        for next_start in old_entries.keys() - new_entries.keys():
            self.chain.removeKey((next_start,))
        for next_start, run in updates.items():
            self.chain.updateValue((next_start,), tuple(run))
        starts = {run[0] for run in runs}
        output_rows = [
            (*key, run if next_start == _OPEN_RUN_KEY else [*run, next_start], False)
            for next_start, run in updates.items()
        ]
        output_rows += [
            (*key, run, True) for run in old_entries.values() if run[0] not in starts
        ]
        yield pd.DataFrame(output_rows, columns=["node", "run", "absorbed"])

    def _since(self, timestamp: int) -> dict[int, list[int]]:
        """Return the state entries for the last run that starts at or before `timestamp` and all later runs.

        Attempts from `timestamp` onwards cannot change that run's start or any earlier entry.
        """
        entries, next_start = {}, _OPEN_RUN_KEY
        while next_start > timestamp and (run := self.chain.getValue((next_start,))):
            entries[next_start], next_start = list(run), run[0]
        return entries


def _merge_spans(spans: list[list[int]]) -> list[list[int]]:
    runs = []
    for start, end, attempts, successes in sorted(spans):
        if runs and start - (last := runs[-1])[1] <= _ALERT_MICROSECONDS:
            runs[-1] = [
                last[0],
                max(last[1], end),
                last[2] + attempts,
                last[3] + successes,
            ]
        else:
            runs.append([start, end, attempts, successes])
    return runs


def stream_overdue_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join the request and attempt streams and return the requests not fetched successfully within ALERT_SECONDS.

    Each batch appends to `watched_requests` and `timely_attempts`. An attempt may arrive before its request.
    """
    job = StreamJob(
        "overdue_requests", spark, input_dir, output_dir, checkpoint_dir, pace
    )
    requests_table = job.own_table("watched_requests", MONITORED_REQUESTS_SCHEMA)
    attempts_table = job.own_table("timely_attempts", TIMELY_ATTEMPTS_SCHEMA)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        attempts_table.append(
            batch_df.where(F.isnotnull("event_id")).select(
                "request_id", "event_id", "status"
            ),
            label,
        )
        requests_table.append(
            batch_df.where(F.isnull("event_id")).drop("event_id", "status"), label
        )

    job.for_each_batch(
        lambda: _union_requests_and_timely_attempts(job), write_batch, mode="append"
    )
    agg_exprs = [
        F.count_distinct("event_id").alias("timely_attempts"),
        F.bool_or(succeeded()).alias("served"),
    ]
    attempt_stats = attempts_table.read().groupBy("request_id").agg(*agg_exprs)
    requests_with_stats = (
        requests_table.read()
        .dropDuplicates(["request_id"])
        .join(attempt_stats, "request_id", "left")
    )
    return (
        requests_with_stats.where("served is not true")
        .drop("served")
        .fillna({"timely_attempts": 0})
    )


def _union_requests_and_timely_attempts(job: StreamJob) -> DataFrame:
    requests = job.stream("queued_requests").select(
        "request_id", "url", "kind", "queued_at"
    )
    attempts = (
        job.stream("fetch_log")
        .where(F.isnotnull("request_id"))
        .select("request_id", "event_id", "ts", "status")
    )
    # Include the period in the join key to avoid skew from a request that is retried indefinitely.
    queued_at = F.col("queued_at")
    period = times.period_number(queued_at, ALERT_SECONDS)
    request_periods = requests.select(
        "request_id",
        "queued_at",
        F.explode(F.array(period, period + 1)).alias("period"),
    )
    timely_attempts = (
        deduplicate_locally(attempts, "event_id")
        .withColumn("period", times.period_number(F.col("ts"), ALERT_SECONDS))
        .join(request_periods, ["request_id", "period"])
        .where(F.col("ts").between(queued_at, queued_at + times.seconds(ALERT_SECONDS)))
        .select("request_id", "event_id", "status")
    )
    return requests.unionByName(timely_attempts, allowMissingColumns=True)
