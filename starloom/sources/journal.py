"""A commit log stored as numbered JSON files on any file system that Spark can write to."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from starloom.runtime import hadoop_path


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has concurrently written to the same location."""


class CommitLog:
    """An append-only log of immutable, atomically written entries, with versions starting at 1."""

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._file_system, self._folder = hadoop_path(spark, log_dir)

    def last_number(self) -> int:
        """Return the latest version, or 0 if empty. Exponential search avoids listing the log."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_free
        )

    def read(self, version: int) -> dict[str, Any]:
        """Read the entry for ``version``."""
        stream = self._file_system.open(self._entry(version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, version: int, entry: dict[str, Any]) -> None:
        """Commit ``entry`` as ``version``, which must be the next version and not exist yet."""
        temp_path = self._folder.suffix(f"/draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if not (
            self._is_free(version)
            and self._file_system.rename(temp_path, self._entry(version))
        ):
            raise ConcurrentWriteError(
                f"entry {version} of {self._folder} already exists"
            )

    def _entry(self, version: int) -> Any:
        return self._folder.suffix(f"/{version:010d}.json")

    def _is_free(self, version: int) -> bool:
        return not self._file_system.exists(self._entry(version))
