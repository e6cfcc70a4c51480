"""A commit log of versioned manifests that list a table's folders. The highest version is the current one."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from quaybook.runtime.filesystem import FileSystem

Manifest = dict[str, Any]


class CommitLog:
    """Commits each manifest with a folder rename, so only one concurrent writer can commit a given version.

    This requires atomic folder renames (HDFS, POSIX, ADLS). On a plain object store, run one
    writer per table at a time.
    """

    def __init__(self, fs: FileSystem, folder: str) -> None:
        self._fs = fs
        self._folder = folder
        self._known: tuple[int, Manifest | None] = (0, None)

    def latest(self) -> tuple[int, Manifest | None]:
        """Return the current version and its manifest, or `(0, None)` before the first commit."""
        cached = self._known
        # Versions are contiguous, so an exponential search finds the latest without listing the whole log.
        version, stride = cached[0], 1
        while stride:
            if self._fs.exists(self._manifest_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != cached[0]:
            cached = self._known = (version, self.manifest(version))
        return cached

    def try_commit(self, version: int, manifest: Manifest) -> bool:
        """Commit `manifest` as `version`. Return False if another writer committed that version first."""
        if self._fs.exists(self._manifest_path(version)):
            return False
        attempt_id = f"attempt-{uuid4().hex}"
        manifest = {**manifest, "attempt": attempt_id}
        self._fs.write_text(
            f"{self._folder}/{attempt_id}/manifest.json", json.dumps(manifest)
        )
        self._fs.move(f"{self._folder}/{attempt_id}", f"{self._folder}/{version:012d}")
        # A rename onto an existing folder reports success and nests inside it, so verify the committed attempt ID.
        if self.manifest(version)["attempt"] != attempt_id:
            return False
        self._known = (version, manifest)
        return True

    def manifest(self, version: int) -> Manifest:
        return json.loads(self._fs.read_text(self._manifest_path(version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}/manifest.json"
