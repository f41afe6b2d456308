"""A commit log that publishes data folders atomically, without affecting concurrent readers.

Spark writes new data to a staging folder (a *draft*) that readers cannot see. A small numbered
commit file then references it, and readers use the latest commit. If a writer fails at any point,
all earlier commits and folders remain intact. Committed data is never modified or deleted.
"""

from __future__ import annotations

import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from capweave.sources import files

CommitMetadata = dict[str, Any]

_COMMIT_LOCK = threading.Lock()


class CommitLog(Sequence[CommitMetadata]):
    """The commits under a path, oldest first, and the data folders they reference."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._drafts: set[str] = set()

    def __len__(self) -> int:
        """Count commits by exponential search, which relies on commit numbers having no gaps."""
        low, high = 0, 0
        while not self._lacks(high):
            low, high = high + 1, 2 * high + 1
        return bisect_left(range(high), True, low, key=self._lacks)

    def __getitem__(self, commit_number: int) -> CommitMetadata:
        metadata = files.read_metadata(self.spark, self._note_path(commit_number))
        if metadata is None:
            raise IndexError(f"{self.path} has no commit {commit_number}")
        return metadata

    def latest(self) -> CommitMetadata | None:
        """Return the latest commit, or None if the log is empty."""
        count = len(self)
        return self[count - 1] if count else None

    def last(self, count: int) -> list[CommitMetadata]:
        """Return the last ``count`` commits, oldest first, always including the latest."""
        return [
            self[commit_number] for commit_number in range(len(self))[-max(count, 1) :]
        ]

    def folder(self, name: str) -> str:
        """Return a data folder's path. Commits hold only names, so tables can be copied or moved."""
        return f"{self.path}/data/{name}"

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield an unused staging folder name, and delete the folder if the block raises."""
        name = uuid.uuid4().hex
        self._drafts.add(name)
        try:
            yield name
        except Exception:
            self.discard(name)
            raise

    def discard(self, name: str) -> None:
        """Delete a folder only if this instance staged it since its last commit."""
        if name in self._drafts:
            files.remove_own_folder(self.spark, self.folder(name))

    def commit(
        self, build_metadata: Callable[[CommitMetadata | None], CommitMetadata]
    ) -> int:
        """Append the commit that ``build_metadata`` derives from the latest, and return its number.

        If another writer takes that number first, the callback is retried with that writer's commit.
        Concurrent applications need a file system whose rename never overwrites, such as HDFS.
        """
        self._drafts.clear()
        with _COMMIT_LOCK:
            while True:
                commit_number = len(self)
                metadata = build_metadata(
                    self[commit_number - 1] if commit_number else None
                )
                if files.create_note(
                    self.spark, self._note_path(commit_number), metadata
                ):
                    return commit_number

    def folders_besides(self, names: Iterable[str]) -> list[str]:
        """List paths of folders not in ``names``: older commits, aborted writes and active ones."""
        retained_folders = {name.partition("/")[0] for name in names}
        if not files.exists(self.spark, self.folder("")):
            return []
        existing_folders = files.list_folder(self.spark, self.folder(""))
        return [
            self.folder(name)
            for name in existing_folders
            if name not in retained_folders
        ]

    def _note_path(self, commit_number: int) -> str:
        return f"{self.path}/log/{commit_number:010}.json"

    def _lacks(self, commit_number: int) -> bool:
        return not files.exists(self.spark, self._note_path(commit_number))
