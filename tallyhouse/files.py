"""File utilities for any Hadoop-compatible file system configured in Spark."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A local, HDFS or object store directory. `name` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        """Return whether the path is a file. The path must exist."""
        return self._fs.getFileStatus(self._resolve(name)).isFile()

    def children(self, name: str = "") -> list[str]:
        """List the names of a subdirectory's direct children; empty if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            item.getPath().getName()
            for item in self._fs.listStatus(self._resolve(name))
        )

    def files(self, name: str) -> dict[str, int]:
        """Map each file at or below `name` to its size; empty if the path doesn't exist."""
        if not self.exists(name):
            return {}
        file_sizes = {}
        stack = [(name, self._fs.getFileStatus(self._resolve(name)))]
        while stack:
            name, status = stack.pop()
            if status.isFile():
                file_sizes[name] = status.getLen()
            else:
                children = self._fs.listStatus(status.getPath())
                stack += [
                    (f"{name}/{item.getPath().getName()}", item) for item in children
                ]
        return file_sizes

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        destination = self._resolve(new_name)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._resolve(name), destination
        ):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Only use on paths created by the current run."""
        self._fs.delete(self._resolve(name), True)

    def make_folder(self, name: str) -> None:
        """Create a subdirectory if it doesn't exist."""
        self._fs.mkdirs(self._resolve(name))

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a unique subdirectory, deleted when its scratch scope or the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        temp_path = self._resolve(name)
        self._fs.mkdirs(temp_path)
        if scope := _scope.get():
            scope.callback(self._fs.delete, temp_path, True)
        else:
            self._fs.deleteOnExit(temp_path)
        return self / name

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._resolve(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self / name)

    def _resolve(self, name: str):
        return self._path_class(self / name)


def path_of(uri: str) -> str:
    """Decode a URI from `DataFrame.inputFiles` into a path that Spark readers accept."""
    return unquote(uri)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share the driver's file system."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory accessible to all executors.

    It is created under `spark.checkpoint.dir` and, outside a `scratch_scope`, lasts until Spark
    exits. The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).make_temporary_folder(f"tallyhouse-{label}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so they don't accumulate.

    DataFrames that read from these directories must not be used after the block exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
