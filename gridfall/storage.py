"""Shared file system utilities: temporary work folders, versioned folders and file listing."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Writer options that enable the _SUCCESS marker file, which some clusters disable.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_open_scopes: list[list["WorkFolder"]] = []


class WorkFolder:
    """A new, uniquely named folder for intermediate tables, accessible to all executors.

    As a context manager, it returns its path on entry and is deleted on exit.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._path = unique_path(spark, label)
        for scope in _open_scopes:
            scope.append(self)

    @property
    def path(self) -> str:
        return self._path

    def __enter__(self) -> str:
        return self._path

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete this folder recursively. Call only after all reads from it have finished."""
        file_system, path = _resolve_hadoop_path(self._spark, self._path)
        file_system.delete(path, True)


@contextmanager
def discarding_work() -> Iterator[None]:
    """Track the work folders this process creates within the block and delete them on exit.

    Results are read lazily from their work folders, so consume or save them inside the block.
    """
    _open_scopes.append([])
    try:
        yield
    finally:
        for folder in _open_scopes.pop():
            folder.discard()


def unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's folder on shared storage."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_root(spark)}/gridfall-{app_id}/{label}-{uuid.uuid4().hex}"


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write `content` to a small file, overwriting it if it exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()


def resolve_output_folder(spark: SparkSession, folder: str | None, label: str) -> str:
    """Return the fully qualified output folder, or a new work folder if none is given."""
    return qualify_path(spark, folder) if folder else WorkFolder(spark, label).path


def versions(spark: SparkSession, folder: str) -> list[str]:
    """List the `version-N` subfolders of `folder`, oldest first. Each supersedes the previous."""
    return sorted(find(spark, folder, "version-[0-9]*"), key=_version_number)


def create_version(spark: SparkSession, folder: str) -> str:
    """Create an empty folder for the next version and return its path."""
    next_version = max(map(_version_number, versions(spark, folder)), default=0) + 1
    return make_folder(spark, f"{folder}/version-{next_version}")


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a folder if it doesn't exist and return its fully qualified path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def get_or_create_version(spark: SparkSession, folder: str) -> str:
    """Return the latest version folder, creating one if none exists."""
    existing_versions = versions(spark, folder)
    return existing_versions[-1] if existing_versions else create_version(spark, folder)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as an absolute path including the file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark and Hadoop treat the path literally."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def _version_number(path: str) -> int:
    return int(path.rpartition("-")[2])


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="gridfall-"))
    return context.getCheckpointDir()
