"""Optimistic concurrency control for jobs that publish the next version of the same table.

Each job writes to its own directory and then claims the version number. A claim is the directory `_claims/<number>`,
which is created by a rename and contains the version name. Exactly one job wins on file systems with atomic directory
renames, such as HDFS and local disks. Only the winning version is ever marked as committed.
"""

import logging
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from crawlshelf.sources import files

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 10

Result = TypeVar("Result")


class ConcurrentWrite(RuntimeError):
    """Another job committed a version that this write is not based on. The failed write left the table unchanged."""

    def __init__(self, table: str):
        super().__init__(
            f"another job has changed {table} meanwhile; run this one again"
        )


def retry_on_conflict(write: Callable[[], Result]) -> Result:
    """Retry a write, including the reads it depends on, after a conflict. Makes at most `MAX_ATTEMPTS` attempts."""
    for _ in range(MAX_ATTEMPTS - 1):
        try:
            return write()
        except ConcurrentWrite as conflict:
            log.info("repeating a write: %s", conflict)
    return write()


def next_version_number(spark: SparkSession, table: str, last: int) -> int:
    """Return the version number to claim after `last`. Numbers of deleted versions are not reused."""
    number = last + 1
    while (holder := _get_claim_holder(spark, table, number)) and not files.exists(
        spark, f"{table}/{holder}"
    ):
        number += 1
    return number


def finish(spark: SparkSession, table: str, number: int, name: str) -> None:
    """Commit the written version `name`, or raise `ConcurrentWrite` if another version has claimed its number.

    The losing job also writes the winner's success marker, so a crash right after a claim does not block other jobs.
    """
    staging_path = f"{table}/_claims/draft-{uuid.uuid4().hex}"
    files.touch(spark, f"{staging_path}/{name}")
    # If the claim already exists, the rename nests the staging directory inside it, where it is ignored.
    files.move(spark, staging_path, _claim_path(table, number))
    if not (holder := _get_claim_holder(spark, table, number)):
        raise OSError(f"could not rename {staging_path}")
    if holder == name or files.exists(spark, f"{table}/{holder}"):
        files.touch(spark, f"{table}/{holder}/{files.SUCCESS_MARKER}")
    if holder != name:
        raise ConcurrentWrite(table)


def _claim_path(table: str, number: int) -> str:
    return f"{table}/_claims/{number:09d}"


def _get_claim_holder(spark: SparkSession, table: str, number: int) -> str | None:
    names = files.list_folder(spark, _claim_path(table, number))
    return next((name for name in names if name.startswith("version=")), None)
