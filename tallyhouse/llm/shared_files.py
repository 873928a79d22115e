"""Helpers for tasks that read and write custom file formats on a shared file system."""

import os
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tallyhouse.files import Folder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(folder) / name)


def require_empty_dir(spark: SparkSession, path: str) -> Folder:
    """Return the folder at `path`, creating it if needed. Raise `FileExistsError` if not empty."""
    folder = Folder(spark, path)
    if folder.children():
        raise FileExistsError(f"{folder.path} is not empty")
    folder.make_folder("")
    return folder


def write_part(folder: str, part_number: int, suffix: str, content: bytes) -> str:
    """Write a numbered part file for the current task and return its name.

    The write is atomic. A retried task writes the same file names, so losing an executor does not
    produce duplicate rows.
    """
    name = f"part-{TaskContext.get().partitionId():07d}-{part_number:05d}{suffix}"
    fs, root = _resolve_filesystem(folder)
    temp_path = f"{root}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{root}/{name}")
    return name


def open_file(path: str) -> pa.NativeFile:
    """Open an input stream for a Hadoop-style path. A `.gz` file is decompressed on read."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_stream(fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
