"""Versioned model storage under a single folder."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import SparkSession

from buzztape.sources.folders import list_committed_folders, mark_committed, list_folder

_PREFIX = "version="


class Savable(Protocol):
    """An MLlib model, or any other model that can be saved to a new folder."""

    def save(self, path: str) -> None:
        """Save the model to `path`."""


def save_version(spark: SparkSession, model: Savable, folder: str) -> None:
    """Save a model as the next version in `folder`. It becomes visible only once committed."""
    path = f"{folder}/{_PREFIX}{max(_parse_version_numbers(list_folder(spark, folder)), default=-1) + 1}"
    model.save(path)
    mark_committed(spark, path)


def has_version(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a committed version."""
    return bool(_parse_version_numbers(list_committed_folders(spark, folder)))


def latest_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version."""
    versions = _parse_version_numbers(list_committed_folders(spark, folder))
    if not versions:
        raise FileNotFoundError(f"No model has been saved in {folder}.")
    return f"{folder}/{_PREFIX}{max(versions)}"


def _parse_version_numbers(names: Iterable[str]) -> list[int]:
    return [
        int(name.removeprefix(_PREFIX)) for name in names if name.startswith(_PREFIX)
    ]
