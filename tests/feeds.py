"""Helpers for writing stream input files and verifying that a job does not read other files."""

from __future__ import annotations

import os
import time
from pathlib import Path

from buzztape.plans.streams import StreamOptions
from buzztape.streaming.runner import StreamJob
from tests.helpers import write_rows


class StreamHarness:
    """Writes input files one at a time and runs a stream over them, reusing the same paths."""

    def __init__(self, spark, data_dir: str, base_dir: Path, table: str):
        self.spark = spark
        self.data_dir = data_dir
        self.table = table
        self.landing = base_dir / "landing"
        self.landing.mkdir()
        self.options = StreamOptions(
            str(self.landing), str(base_dir / "out"), files_per_batch=1
        )
        self.job = StreamJob(spark, self.options.output_dir, "")

    def land(self, rows: list[dict]) -> None:
        """Add a file atomically with an increasing mtime, so streams see it complete and in order."""
        temp_file = self.landing.parent / f"{len(os.listdir(self.landing))}.parquet"
        write_rows(temp_file, self.table, rows)
        os.utime(temp_file, (0, time.time() + int(temp_file.stem)))
        temp_file.rename(self.landing / temp_file.name)

    def run(self, stream_fn, **kwargs):
        """Process the files available in the landing directory."""
        return stream_fn(self.spark, self.data_dir, self.options, **kwargs)


def corrupt_parquet_files(*directories: Path) -> dict[Path, bytes]:
    """Zero out the Parquet files under `directories` and return their original contents."""
    files = (file for directory in directories for file in directory.rglob("*.parquet"))
    originals = {file: file.read_bytes() for file in files}
    assert originals
    for file, content in originals.items():
        file.write_bytes(bytes(len(content)))
    return originals


def restore_files(originals: dict[Path, bytes]) -> None:
    """Restore the files overwritten by `corrupt_parquet_files`."""
    for file, content in originals.items():
        file.write_bytes(content)
