"""Folder and file operations on any file system Spark is configured for: local, HDFS or object store."""

from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class DirectoryEntry(NamedTuple):
    """Metadata for a file or subfolder in a directory listing."""

    name: str
    is_directory: bool
    modified_ms: int
    size: int


class Storage:
    """A wrapper around the Hadoop FileSystem API that accepts string paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return True if a file or folder exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def mounted_path(self, path: str) -> str | None:
        """Return the absolute path for direct file I/O, or None if it is not on a local or mounted disk."""
        scheme, _, local_path = self.qualified(path).partition(":")
        return local_path if scheme == "file" else None

    def uri_path(self, path: str) -> str:
        """Return the percent-encoded path component of the qualified URI, without a trailing slash."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/")

    def list_folder(self, path: str) -> Iterator[DirectoryEntry]:
        """List a folder non-recursively, fetching entries page by page."""
        fs, hadoop_path = self._resolve(path)
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            yield DirectoryEntry(
                name,
                status.isDirectory(),
                status.getModificationTime(),
                status.getLen(),
            )

    def last_match(self, folder: str, name_glob: str) -> str | None:
        """Return the lexicographically last path in ``folder`` matching ``name_glob``, or None."""
        fs, hadoop_path = self._resolve(f"{folder}/{name_glob}")
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder, failing if the destination exists."""
        fs, destination_path = self._resolve(destination)
        if fs.exists(destination_path):
            raise FileExistsError(destination)
        fs.mkdirs(destination_path.getParent())
        source_path = self._path_class(source)
        if (
            ":" in source_path.getName() + destination_path.getName()
            and fs.getScheme() == "file"
        ):
            # Hadoop's local file system cannot build a checksum path for a name containing a colon.
            fs = fs.getRawFileSystem()
        if not fs.rename(source_path, destination_path):
            raise OSError(f"Could not move {source} to {destination}")

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a UTF-8 text file using :meth:`create_file`."""
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        parent, _, name = path.rpartition("/")
        temp_path = f"{parent}/_{name}.draft"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def claim(self, path: str) -> None:
        """Mark a path as an output that reruns may overwrite. Fail if it already exists without a marker."""
        parent, _, name = path.rpartition("/")
        marker = f"{parent}/_{name}.ovenlog"
        if self.exists(marker):
            return
        if self.exists(path):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier run."
            )
        self.create_text(marker, "")

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
