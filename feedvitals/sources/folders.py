"""File system operations that the DataFrame API lacks, for any storage that Spark can access."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MOVE_THREADS = 16
# Below this many files, task startup takes longer than the renames.
_MOVES_PER_TASK = 250


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._context = spark.sparkContext
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports file paths."""
        return self._files.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the absolute OS path if the directory is on a mounted POSIX file system, otherwise None."""
        uri = self._files.makeQualified(self._path).toUri()
        return (
            uri.getPath() if uri.getScheme() == "file" and os.name == "posix" else None
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._new_path(self._path, name))

    def paths(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, sorted and relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._new_path(self._path, pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def make_folder(self, name: str) -> None:
        """Create a subdirectory and its parents if they do not exist."""
        self._files.mkdirs(self._new_path(self._path, name))

    def move(self, targets_by_source: Mapping[str, str]) -> None:
        """Move files to target paths that must not exist, using OS renames if mounted and a thread pool otherwise."""
        if mount_path := self.mounted_path():
            self._move_on_disk(mount_path, list(targets_by_source.items()))
            return

        def move_file(source: str) -> None:
            target = self._new_path(self._path, targets_by_source[source])
            self._files.mkdirs(target.getParent())
            if not self._files.rename(self._new_path(self._path, source), target):
                raise OSError(f"Could not move {source} to {target.toString()}.")

        with ThreadPoolExecutor(_MOVE_THREADS) as pool:
            list(pool.map(move_file, targets_by_source))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._new_path(self._path, name)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was created by another writer.")

    def _move_on_disk(self, mount_path: str, moves: list[tuple[str, str]]) -> None:
        """Rename files, distributing large batches across Spark tasks. Retried tasks skip files already moved."""

        def rename_files(path_pairs: Iterable[tuple[str, str]]) -> None:
            for source, target in path_pairs:
                os.makedirs(os.path.dirname(f"{mount_path}/{target}"), exist_ok=True)
                try:
                    os.rename(f"{mount_path}/{source}", f"{mount_path}/{target}")
                except FileNotFoundError:
                    if not os.path.exists(f"{mount_path}/{target}"):
                        raise

        num_tasks = min(
            len(moves) // _MOVES_PER_TASK, 2 * self._context.defaultParallelism
        )
        if num_tasks > 1:
            self._context.parallelize(moves, num_tasks).foreachPartition(rename_files)
        else:
            rename_files(moves)
