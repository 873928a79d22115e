"""Replace files through staged writes, so that a failed write leaves existing data unchanged.

Spark's overwrite mode deletes the old files before writing the new ones. This module stages all
output in a work directory, records the required renames in a plan file, and then executes them. If
the process crashes partway through the renames, the next reader or writer completes the plan.

Replaced files are deleted only if the current process wrote them. Files from earlier runs or other
tools are retained in the work directory until they are explicitly cleaned up.
"""

import json
import logging
import re
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame

from tallyhouse.files import Folder

PENDING_PLAN_FILE = "pending.json"
# Spark includes the same UUID in the name of every file produced by a single write.
WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")

log = logging.getLogger(__name__)
_lock = threading.RLock()
_own_writes: set[str] = set()


class Swap:
    """A staged file replacement under `root`. Cleans up its work directory on context exit."""

    def __init__(self, root: Folder, work: str):
        self._root = root
        self._work = work
        self._own = f"{work}/{uuid4().hex}"
        self._unfinished = False

    def __enter__(self) -> "Swap":
        return self

    def __exit__(self, *_: object) -> None:
        if self._unfinished:
            return
        replaced_paths = [
            f"{self._own}/old/{name}"
            for name in self._root.children(f"{self._own}/old")
        ]
        owned_paths = [name for name in replaced_paths if self._was_written_here(name)]
        if owned_paths == replaced_paths:
            self._root.remove(self._own)
            return
        log.info(
            "replaced files that this run did not write are in %s",
            self._root / self._own,
        )
        for name in (f"{self._own}/new", *owned_paths):
            self._root.remove(name)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write `df` to a new staging directory and return its relative path."""
        staging_dir = f"{self._own}/new/{uuid4().hex}"
        df.write.parquet(
            self._root / staging_dir, partitionBy=list(partition_by) or None
        )
        _own_writes.update(
            WRITE_ID_PATTERN.findall(" ".join(self._file_names(staging_dir)))
        )
        return staging_dir

    def write_json(self, content: object) -> str:
        """Write `content` as JSON to a new staging directory and return its relative path."""
        staging_dir = f"{self._own}/new/{uuid4().hex}"
        write_id = str(uuid4())
        self._root.create_text(f"{staging_dir}/{write_id}.json", json.dumps(content))
        _own_writes.add(write_id)
        return staging_dir

    def commit(self, steps: Sequence[tuple[str | None, str]]) -> None:
        """For each (staged, target) pair, move the target to backup and promote any staged path."""
        with settled(self._root, self._work):
            plan = {"aside": f"{self._own}/old", "steps": steps}
            self._root.create_text(
                f"{self._work}/{PENDING_PLAN_FILE}", json.dumps(plan)
            )
            self._unfinished = True
            _execute_swap(self._root, self._work, plan)
            self._unfinished = False

    def _was_written_here(self, name: str) -> bool:
        matches = [
            WRITE_ID_PATTERN.search(file)
            for file in self._file_names(name)
            if file != "_SUCCESS"
        ]
        return bool(matches) and all(
            match and match[0] in _own_writes for match in matches
        )

    def _file_names(self, name: str) -> list[str]:
        return [path.rpartition("/")[2] for path in self._root.files(name)]


@contextmanager
def settled(root: Folder, work: str) -> Iterator[None]:
    """Complete any interrupted swap and hold the process-wide swap lock during the block."""
    with _lock:
        if root.exists(f"{work}/{PENDING_PLAN_FILE}"):
            _execute_swap(
                root, work, json.loads(root.read_text(f"{work}/{PENDING_PLAN_FILE}"))
            )
        yield


def _execute_swap(root: Folder, work: str, plan: dict) -> None:
    for staged_path, target_path in plan["steps"]:
        if staged_path and not root.exists(staged_path):
            continue
        if root.exists(target_path):
            root.move(target_path, f"{plan['aside']}/{target_path.replace('/', '-')}")
        if staged_path:
            root.move(staged_path, target_path)
    root.move(f"{work}/{PENDING_PLAN_FILE}", f"{plan['aside']}.json")
