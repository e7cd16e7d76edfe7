"""Folder operations and atomic publishing on any Hadoop file system.

Jobs write to a hidden staging folder and rename it on completion, so readers never see a partial
write. This requires storage with atomic folder renames, such as HDFS, NFS or an object store with
a hierarchical namespace. This module never deletes a caller's data.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

STAGING = "_staging"
# Hidden metadata files that writers create alongside their data files.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(common_)?metadata|_(started|committed)_.*|\..*\.crc"
)


def as_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class ConcurrentWriteError(RuntimeError):
    """Another writer published to the same path first; no part of this write is visible."""


class Folder:
    """A path on the file system that Spark reads from."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not str(path):
            raise ValueError("a path is required")
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def absolute(self) -> str:
        """Return the fully qualified path. The catalog resolves relative paths in its warehouse."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self.exists() and self._files.getFileStatus(self._location).isFile()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob; empty if the folder is missing."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order. Cost barely depends on the match count."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        glob = Folder(self.spark, f"{as_glob(self.path)}/{pattern}")
        return self._files.globStatus(glob._location) or ()

    def files_passed_over(self) -> Iterator[dict[str, object]]:
        """Yield the ``path``, ``size`` and ``modified`` time of each file Spark's readers skip.

        These are empty files and files whose name starts with ``_`` or ``.``. Like Spark's readers,
        this treats the path as a glob and lists the contents of matching folders.
        """

        def visit(
            entry: JavaObject, is_glob_match: bool
        ) -> Iterator[dict[str, object]]:
            path = entry.getPath().toString()
            size = entry.getLen()
            name = path.rpartition("/")[2]
            if (is_glob_match or "=" in name) and entry.isDirectory():
                for child in self._files.listStatus(entry.getPath()):
                    yield from visit(child, False)
            elif name.startswith(("_", ".")) == (size > 0) and entry.isFile():
                if not _METADATA_FILE_PATTERN.fullmatch(name):
                    yield {
                        "path": path,
                        "size": size,
                        "modified": entry.getModificationTime(),
                    }

        for match in self._files.globStatus(self._location) or ():
            yield from visit(match, True)

    def refuse_hidden_files(self) -> None:
        """Raise an error if reading this path or glob would skip a non-empty file."""
        for file in self.files_passed_over():
            if file["size"]:
                raise OSError(
                    f"{file['path']} would be skipped for its name; rename it"
                )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file in this folder."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file in this folder; it must not exist yet."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this folder; ``new_name`` must not exist yet."""
        if not self._files.rename((self / name)._location, (self / new_name)._location):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def new_staging(self) -> Folder:
        """Return a unique staging subfolder that is hidden from Spark's readers."""
        return self / f"{STAGING}/_{uuid.uuid4().hex}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Create a temporary subfolder, and delete only that subfolder on exit."""
        temp_folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(temp_folder._location)
        try:
            yield temp_folder
        finally:
            self._files.delete(temp_folder._location, True)

    def publish_as(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not exist."""
        self._files.mkdirs(target._location.getParent())
        if target.exists():
            raise ConcurrentWriteError(f"{target.path} was published by another writer")
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")
        # If the target was created concurrently, Hadoop moves this folder inside it, where its
        # name keeps it hidden from readers.
        if (target / self.name).exists():
            raise ConcurrentWriteError(f"{target.path} was published by another writer")

    @contextmanager
    def creating(self) -> Iterator[Folder]:
        """Yield a hidden staging folder under the parent, and publish it to this path on success."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")
        staging = Folder(self.spark, self.absolute().rpartition("/")[0]).new_staging()
        yield staging
        staging.publish_as(self)


class VersionedFolder:
    """Immutable, atomically published version folders: ``v00000001``, ``v00000002`` and so on."""

    PATTERN = "v" + "[0-9]" * 8

    def __init__(self, root: Folder) -> None:
        self.root = root

    def latest(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        name = self.root.last_name(self.PATTERN)
        return int(name[1:]) if name else 0

    def folder(self, version: int) -> Folder:
        """Return the folder for a version, whether or not it has been published."""
        return self.root / f"v{version:08d}"

    def current(self) -> Folder:
        """Return the folder of the latest published version."""
        version = self.latest()
        if not version:
            raise FileNotFoundError(f"nothing has been published in {self.root.path}")
        return self.folder(version)

    @contextmanager
    def publishing(self) -> Iterator[tuple[Folder, Folder]]:
        """Yield the staging and target folders for the next version, and publish it on success.

        Publishing is a single rename, so the latest version is complete even if a job is interrupted.
        """
        staging = self.root.new_staging()
        target = self.folder(self.latest() + 1)
        yield staging, target
        staging.publish_as(target)
