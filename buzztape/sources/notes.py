"""Commit log that persists job state between steps: one small JSON file each, numbered from 0."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from buzztape.sources.folders import exists, move, read_bytes, write_bytes


@dataclass(frozen=True)
class CommitLog:
    """Per-step metadata. Each step writes its entry last, marking its tables as complete."""

    spark: SparkSession
    path: str

    def __contains__(self, step: int) -> bool:
        return exists(self.spark, self._file(step))

    def __len__(self) -> int:
        """Count committed steps using binary search instead of a directory listing."""
        bound = 1
        while bound - 1 in self:
            bound *= 2
        return bisect_left(
            range(bound), True, bound // 2, key=lambda step: step not in self
        )

    def read(self, step: int, default: Any = None) -> Any:
        """Return the entry for `step`, or `default` if there is none."""
        return (
            json.loads(read_bytes(self.spark, self._file(step)))
            if step in self
            else default
        )

    def write(self, step: int, entry: Any) -> None:
        """Atomically write the entry for `step`. Entries are immutable."""
        temp_path = f"{self.path}/_{uuid.uuid4().hex}"
        write_bytes(self.spark, temp_path, json.dumps(entry).encode())
        move(self.spark, temp_path, self._file(step))

    def _file(self, step: int) -> str:
        return f"{self.path}/{step}.json"
