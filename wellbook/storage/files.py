"""Folder listings and small control file I/O through Spark's Hadoop file system.

This module handles only markers, headers and manifests, never table data.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder. ``uri`` matches the format of Spark's ``_metadata.file_path`` column."""

    name: str
    path: str
    uri: str
    is_folder: bool
    size: int


class ManagedFolder(NamedTuple):
    """A folder created by this application, and therefore safe for it to ``remove``."""

    path: str
    remove: Callable[[], None]


def join(folder: str, *names: str) -> str:
    """Join path segments onto a local folder or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith((".", "_"))


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


class HadoopFileSystem:
    """File operations using a session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._class("org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, target = self._resolve(path)
        return fs.exists(target)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with the file system scheme Spark resolves it to."""
        fs, target = self._resolve(path)
        return fs.makeQualified(target).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, target = self._resolve(path)
        return fs.getContentSummary(target).getLength()

    def names(self, folder: str, hidden: bool = False) -> list[str]:
        """Return the sorted names in a folder. Set ``hidden`` to include those that Spark skips."""
        fs, target = self._resolve(folder)
        if not fs.exists(target):
            return []
        # Concatenate the paths in the JVM to keep the number of Py4J calls constant.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(target)
        )
        wrap_array = self._class("scala.collection.immutable.ArraySeq").unsafeWrapArray
        names = (
            path.rpartition("/")[2]
            for path in wrap_array(paths).mkString("\0").split("\0")
            if path
        )
        return sorted(name for name in names if hidden or not is_hidden(name))

    def entry(self, folder: str, name: str) -> FileEntry:
        """Return the metadata of the named file or folder."""
        fs, target = self._resolve(join(folder, name))
        status = fs.getFileStatus(target)
        path = status.getPath().toString()
        uri = self._path(path).toUri().toString()
        return FileEntry(name, path, uri, status.isDirectory(), status.getLen())

    def marked_folders(self, parent: str, marker: str) -> list[str]:
        """Return the names of the folders in ``parent`` that contain the ``marker`` file."""
        fs, pattern = self._resolve(join(literal(parent), "*", marker))
        matches = fs.globStatus(pattern) or []
        return [status.getPath().getParent().getName() for status in matches]

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents."""
        fs, target = self._resolve(folder)
        fs.mkdirs(target)

    def make_unique_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create a folder under ``parent`` named with ``prefix`` and a random suffix."""
        path = join(parent, f"{prefix}-{uuid.uuid4().hex[:12]}")
        fs, target = self._resolve(path)
        fs.mkdirs(target)
        return ManagedFolder(path, lambda: fs.delete(target, True))

    def make_transient_folder(self, parent: str) -> ManagedFolder:
        """Create a hidden temporary folder under ``parent`` that is deleted on application exit."""
        folder = self.make_unique_folder(parent, "_transient")
        fs, target = self._resolve(folder.path)
        fs.deleteOnExit(target)

        def remove() -> None:
            folder.remove()
            fs.cancelDeleteOnExit(target)

        return ManagedFolder(folder.path, remove)

    @contextmanager
    def numbered_folder(self, parent: str) -> Iterator[str]:
        """Create and yield the next numbered folder in ``parent``, deleting it on failure."""
        prefixes = (name.partition("-")[0] for name in self.names(parent))
        next_number = max(map(int, filter(str.isdigit, prefixes)), default=0) + 1
        folder = self.make_unique_folder(parent, f"{next_number:06}")
        try:
            yield folder.path
        except BaseException:
            folder.remove()
            raise

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder. The destination must not already exist."""
        fs, target = self._resolve(destination)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(self._path(source), target):
            raise OSError(f"cannot move {source} to {destination}")

    def read_lines(self, path: str) -> Iterator[str]:
        """Lazily yield the lines of a UTF-8 file."""
        fs, target = self._resolve(path)
        decoder = self._class("java.io.InputStreamReader")(fs.open(target), "UTF-8")
        reader = self._class("java.io.BufferedReader")(decoder)
        try:
            while (line := reader.readLine()) is not None:
                yield line
        finally:
            reader.close()

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        fs, target = self._resolve_unchecked(path)
        stream = fs.open(target)
        try:
            return stream.readAllBytes().decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file to a temporary path, then rename it to prevent partial reads."""
        fs, target = self._resolve_unchecked(path)
        temp_path = self._path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if not fs.rename(temp_path, target):
            # HDFS and object stores reject a plain rename onto an existing file.
            rename_option = self._class("org.apache.hadoop.fs.Options$Rename")
            options = self._gateway.new_array(rename_option, 1)
            options[0] = rename_option.OVERWRITE
            context = self._class("org.apache.hadoop.fs.FileContext")
            context.getFileContext(fs.getUri(), self._conf).rename(
                temp_path, target, options
            )

    def _class(self, name: str):
        return getattr(self._jvm, name)

    def _resolve(self, path: str):
        target = self._path(str(path))
        return target.getFileSystem(self._conf), target

    def _resolve_unchecked(self, path: str):
        """Resolve a path on the raw file system, bypassing checksums.

        On local disks, Hadoop stores checksums in a sidecar file, which makes renames non-atomic.
        """
        fs, target = self._resolve(path)
        if is_instance_of(self._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
            return fs.getRawFileSystem(), target
        return fs, target
