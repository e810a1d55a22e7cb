"""File system utilities for any Hadoop-compatible file system that Spark can access."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# With these writer options, Spark creates this marker in a directory once all of its data is written.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
NO_SUCCESS_MARKER_OPTIONS = dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")
# Without this option, a stream silently skips files over a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return sorted(status.getPath().getName() for status in statuses)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist, tolerating concurrent creation by another job."""
    fs, hadoop_path = _locate(spark, path)
    try:
        fs.createNewFile(hadoop_path)
    except Py4JJavaError:
        if not fs.exists(hadoop_path):
            raise


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move `path` to `target`, or into it if `target` is a directory, like the shell's `mv`."""
    fs, hadoop_path = _locate(spark, path)
    fs.rename(hadoop_path, _locate(spark, target)[1])


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory created by `make_temporary_folder` before exit. No-op for any other path."""
    fs, hadoop_path = _locate(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
