"""Atomic, non-destructive overwrites using versioned directories.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed job loses
both. Here, each write goes to a new subdirectory and is committed by writing its manifest.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import SparkSession

from tallyloom.sources import filesystem

_MANIFEST = "_MANIFEST"
_MAX_MANIFEST_BYTES = 16 << 20


@dataclass(frozen=True)
class VersionedFolder:
    """Numbered versions of one output under ``path``. Not safe for concurrent writers."""

    spark: SparkSession
    path: str

    def versions(self) -> dict[int, str]:
        """Map committed version numbers to their directories, in ascending order.

        If a version was written twice (e.g. by a replayed micro-batch), the first commit is used.
        """
        committed_dirs: dict[int, str] = {}
        for manifest_path in filesystem.glob_paths(
            self.spark, self.path, f"v[0-9]*/{_MANIFEST}"
        ):
            version_dir = manifest_path.rpartition("/")[0]
            committed_dirs.setdefault(
                int(version_dir.rpartition("/v")[2].partition("-")[0]), version_dir
            )
        return committed_dirs

    def version(self, version: int) -> str | None:
        """Return a version's directory, or None if uncommitted, without listing other versions."""
        committed_dirs = (
            attempt_dir
            for attempt_dir in self._attempts(version)
            if filesystem.exists(self.spark, f"{attempt_dir}/{_MANIFEST}")
        )
        return next(committed_dirs, None)

    def current(self) -> str:
        """Return the directory of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return versions[max(versions)]

    def manifest(self, version_dir: str) -> str:
        """Read the contents of a version's manifest."""
        path = f"{version_dir}/{_MANIFEST}"
        return filesystem.read_bytes(self.spark, path, _MAX_MANIFEST_BYTES).decode()

    @contextmanager
    def new_version(
        self, version: int | None = None, manifest: str = ""
    ) -> Iterator[str]:
        """Yield an unused output path and commit it as a version if the block succeeds."""
        if version is None:
            version = max(self.versions(), default=0) + 1
        attempt_dir = self._attempt(version, len(self._attempts(version)))
        yield attempt_dir
        filesystem.write_bytes(
            self.spark, f"{attempt_dir}/{_MANIFEST}", manifest.encode()
        )

    def note(self, manifest: str, version: int | None = None) -> None:
        """Commit a metadata-only version, with a manifest and no data files."""
        with self.new_version(version, manifest):
            pass

    def _attempts(self, version: int) -> list[str]:
        attempt_dirs = (self._attempt(version, attempt) for attempt in count())
        return list(
            takewhile(lambda path: filesystem.exists(self.spark, path), attempt_dirs)
        )

    def _attempt(self, version: int, attempt: int) -> str:
        return f"{self.path}/v{version:010d}-{attempt:04d}"
