"""Hadoop FileSystem helpers that work on any storage Spark is configured for."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the file paths, sizes and modification times under `path`, without reading content."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    hash_expr = "hex(zeroifnull(bit_xor(xxhash64(path, length, modificationTime))))"
    return files_df.selectExpr(hash_expr).first()[0]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    temp_path = f"{path}.{uuid4().hex}.pending"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _move(spark, temp_path, path)


def replace_output(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> str:
    """Call `write` on a staging path, move the output to `folder/name` and return that path.

    Any previous output stays in place until the write completes, and is then archived under
    `_superseded`. Spark's overwrite mode would delete it before the job has succeeded.
    """
    attempt_name = f"{name}.{uuid4().hex[:12]}"
    path = f"{folder}/{name}"
    write(f"{folder}/_pending/{attempt_name}")
    if exists(spark, path):
        _move(spark, path, f"{folder}/_superseded/{attempt_name}")
    _move(spark, f"{folder}/_pending/{attempt_name}", path)
    return path


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(target)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/tallystar-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named folder in `parent` and delete it when the context exits."""
    path = create_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        remove_owned_folder(spark, path)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. It must be a uniquely named one the caller created this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def delete_checkpoint_on_exit(checkpointed_df: DataFrame) -> None:
    """Mark a newly checkpointed DataFrame's files for deletion when the application exits."""
    path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    fs, hadoop_path = _get_fs_and_path(checkpointed_df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
