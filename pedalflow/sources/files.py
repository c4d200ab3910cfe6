"""File stream setup and file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream(
    spark: SparkSession,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataStreamReader:
    """Return a stream reader for new files of any age. Batch limits defer files without dropping them."""
    limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    reader = spark.readStream.options(
        **{name: limit for name, limit in limits.items() if limit}
    )
    # By default, Spark skips files modified more than a week before the newest file it has seen.
    return reader.option("maxFileAge", "36500d")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file, rather than a directory, glob or nonexistent path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_file_if_absent(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` unless one already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def move_file(spark: SparkSession, path: str, target_dir: str) -> None:
    """Move a file into an existing directory on the same file system."""
    file_system, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, f"{target_dir}/{source.getName()}")
    if not file_system.rename(source, target):
        raise OSError(f"{path} could not be moved to {target_dir}.")


@contextmanager
def own_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique temporary directory starting with ``prefix``. It is deleted only if the block succeeds."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    yield path
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
