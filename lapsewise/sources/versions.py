"""Publish outputs that change between runs as immutable versions.

Each version is written to its own directory and then published with a small commit record. Readers
only see committed versions, so an interrupted run has no visible effect and can be retried.
Directories are never renamed or deleted, which makes this safe on object stores. Assumes a single
writer at a time.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from lapsewise.sources.files import list_names, read_json, write_json

Writer = Callable[[str], dict[str, Any] | None]


@dataclass(frozen=True)
class Version:
    """A committed output directory, with its writer-supplied metadata and write duration."""

    label: str
    path: str
    details: dict[str, Any]
    seconds: float


class VersionStore:
    """Publishes and reads versions under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._records = f"{root}/_published"

    def _record_names(self) -> list[str]:
        return [
            name
            for name in list_names(self._spark, self._records)
            if name.endswith(".json")
        ]

    def _read(self, name: str) -> Version:
        record = read_json(self._spark, f"{self._records}/{name}")
        path = f"{self._root}/{record['folder']}"
        return Version(record["label"], path, record["details"], record["seconds"])

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._record_names())

    def newest_first(self) -> Iterator[Version]:
        """Iterate over all versions, newest first. Commit records are read lazily."""
        return (self._read(name) for name in reversed(self._record_names()))

    def latest(self) -> Version:
        """Return the most recently published version."""
        version = next(self.newest_first(), None)
        if version is None:
            raise FileNotFoundError(f"nothing is published under {self._root}")
        return version

    def find(self, label: str) -> Version | None:
        """Return the latest version with this label, or ``None`` if there is none."""
        return next(
            (version for version in self.newest_first() if version.label == label), None
        )

    def publish(self, label: str, write_fn: Writer) -> Version:
        """Call ``write_fn`` with a new directory path, then commit it as the latest version.

        ``write_fn`` may return a small metadata dict to store with the version.
        """
        version_id = f"{len(self._record_names()) + 1:09d}"
        folder = f"{version_id}-{uuid4().hex[:8]}"
        start_time = time.monotonic()
        details = write_fn(f"{self._root}/{folder}") or {}
        seconds = time.monotonic() - start_time
        record = {
            "label": label,
            "folder": folder,
            "details": details,
            "seconds": seconds,
        }
        write_json(self._spark, f"{self._records}/{version_id}.json", record)
        return self._read(f"{version_id}.json")

    def publish_once(self, label: str, write_fn: Writer) -> Version:
        """Publish idempotently: if a version with this label exists, return it instead."""
        return self.find(label) or self.publish(label, write_fn)
